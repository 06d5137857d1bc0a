"""Example-based tests for the hospital stay reports."""

from tests.support import (
    day,
    make_lab_test,
    patient,
    collect_sorted_rows,
    stay,
    write_inputs,
)
from wardflow.functions.dates import Period
from wardflow.plans import rooms, stays


def test_readmission_window_is_1_to_30_days_after_discharge(spark, tmp_path):
    intervals = [(1, 5), (5, 6), (36, 37), (36, 36), (68, 69), (70, 69)]
    folder = write_inputs(
        tmp_path,
        admissions=[
            stay(a_id, 1, *interval) for a_id, interval in enumerate(intervals)
        ],
    )
    assert collect_sorted_rows(stays.readmissions_30_days(spark, folder)) == [
        (0, 1, 2, 31, False),
        (1, 1, 2, 30, True),
        (2, 1, 4, 31, False),
        (3, 1, 4, 32, False),
        (4, 1, None, None, False),
    ]


def test_admission_joins_latest_positive_test_as_of_admission_date(spark, tmp_path):
    results = {
        12: (5, "Positive"),
        11: (5, "Positive"),
        13: (6, "positive"),
        14: (7, "Negative"),
        15: (9, "Positive"),
    }
    folder = write_inputs(
        tmp_path,
        lab_tests=[make_lab_test(t_id, 1, *result) for t_id, result in results.items()],
        admissions=[stay(day_num, 1, day_num, 20) for day_num in (4, 6, 7, 9)],
    )
    expected = [
        (4, 1, None, None, False),
        (6, 1, 11, 1, True),
        (7, 1, 11, 2, False),
        (9, 1, 15, 0, True),
    ]
    assert collect_sorted_rows(stays.wait_for_admission(spark, folder)) == expected


def test_daily_census_includes_carried_over_stays_and_days_without_events(
    spark, tmp_path
):
    folder = write_inputs(
        tmp_path,
        rooms=[(1, 1, 1, "Renal\r"), (2, 1, 2, "Renal")],
        admissions=[
            stay(1, 1, -5, 2),
            stay(2, 2, 2, 2),
            stay(3, 3, 2, 9, 2),
            stay(4, 4, 3, 1),
            stay(5, 5, 1, 9, 8),
        ],
    )
    assert collect_sorted_rows(
        rooms.daily_census(spark, folder, period=Period(day(1), day(3)))
    ) == [
        ("Renal", day(1), 0, 0, 1, 6, 1 / 6),
        ("Renal", day(2), 2, 2, 1, 6, 1 / 6),
        ("Renal", day(3), 0, 0, 1, 6, 1 / 6),
    ]


def test_flags_stays_outside_quarter(spark, tmp_path):
    intervals = [(-9, -2), (-2, 3), (80, 99), (95, 99)]
    folder = write_inputs(
        tmp_path,
        admissions=[
            stay(a_id, 1, *interval) for a_id, interval in enumerate(intervals)
        ],
    )
    assert collect_sorted_rows(stays.clamp_stays_strictly(spark, folder)) == [
        (0, day(1), day(1), True, True),
        (1, day(1), day(3), True, False),
        (2, day(80), day(86), True, False),
        (3, day(90), day(90), True, True),
    ]


def test_length_of_stay_and_monthly_admissions(spark, tmp_path):
    intervals = [(1, 1), (2, 4), (70, 80), (71, 70)]
    admissions = [stay(a_id, 1, *interval) for a_id, interval in enumerate(intervals)]
    folder = write_inputs(
        tmp_path, patients=[patient(1, "Renal")], admissions=admissions
    )
    assert collect_sorted_rows(
        stays.length_of_stay(spark, folder).drop("p90_days")
    ) == [("Renal", 3, 4.0, 2.0, 10)]
    monthly_rows = collect_sorted_rows(stays.monthly_admissions(spark, folder))
    assert monthly_rows == [
        ("Renal", "2025-01", 2, 1, 2),
        ("Renal", "2025-03", 2, 1, 2),
    ]


def test_time_to_readmission_censors_recent_discharges(spark, tmp_path):
    patient_stays = [
        (1, 1, 10),
        (1, 12, 95),
        (2, 1, 87),
        (2, 93, 95),
        (3, 1, 10),
        (3, 15, 95),
        (4, 1, 10),
    ]
    folder = write_inputs(
        tmp_path,
        admissions=[stay(a_id, *fields) for a_id, fields in enumerate(patient_stays)],
    )
    assert collect_sorted_rows(
        stays.time_to_readmission(spark, folder).drop("department")
    ) == [
        (2, 4, 1, 0, 0.25),
        (3, 3, 0, 1, 0.25),
        (5, 2, 1, 0, 0.625),
        (80, 1, 0, 1, 0.625),
    ]
