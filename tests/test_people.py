"""Example-based tests for longitudinal and cross-table reports. All personal data is synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import (
    assert_matches_sql,
    day,
    make_lab_test,
    noon,
    patient,
    collect_sorted_rows,
    stay,
    write_inputs,
)
from wardflow.operators import skew
from wardflow.plans import laboratory, people, people_sql, prenatal, tobacco

REGULAR_DRINKER_ANSWER = "Currently a regular drinker"


def make_questionnaire(
    q_id: int,
    p_id: int | None,
    day_number: int,
    q4: str = "No",
    q5: str | None = None,
    q9: str = "No",
) -> tuple:
    """Build a questionnaire row dated `day(day_number)`. Risky answers to q4, q5 and q9 score 20, 40 and 5."""
    return (
        q_id,
        p_id,
        noon(day_number),
        "Female",
        170,
        70,
        30,
        q4,
        q5,
        None,
        None,
        None,
        q9,
        [],
    )


def visit(ph_id: int, p_id: int, day_number: int | None) -> tuple:
    return ph_id, p_id, 1, 1, None, day_number and day(day_number), noon(1)


def test_patient_timeline_and_summary(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        patients=[patient(1, "Renal"), patient(2)],
        lab_tests=[make_lab_test(9, 1, 3, "Positive")] * 2,
        admissions=[stay(8, 1, 3, 7), (6, 1, 1, 1, 1, "soon", None)],
        patient_history=[visit(5, 1, 7), visit(4, 1, None)],
    )
    assert sorted(
        collect_sorted_rows(people.patient_timeline(spark, input_dir)),
        key=lambda event: event[4],
    ) == [
        ("test", 9, 1, day(3), 1, None),
        ("admission", 8, 1, day(3), 2, 0),
        ("visit", 5, 1, day(7), 3, 4),
        ("discharge", 8, 1, day(7), 4, 0),
    ]
    assert collect_sorted_rows(people.patient_summary(spark, input_dir)) == [
        (1, "Renal", 1, 1, 0, 2, 4, 2, day(3), day(7)),
        (2, None, 0, 0, 0, 0, 0, 0, None, None),
    ]


def test_patient_timeline_bounds_partition_size_on_skewed_input(
    spark, tmp_path, without_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    lab_tests = [
        make_lab_test(i, i % 900 if i % 3 else 1, i % 50 + 1, "Negative")
        for i in range(4000)
    ]
    input_dir = write_inputs(
        tmp_path,
        lab_tests=lab_tests + lab_tests[:100] + lab_tests[:1] * 1000,
        admissions=[stay(i, i % 300, i % 50 + 1, i % 50 + 3) for i in range(500)],
        patient_history=[visit(i, i % 700, i % 50 or None) for i in range(1000)],
    )
    timeline_df = people.patient_timeline(spark, input_dir)
    assert_matches_sql(timeline_df, people_sql.PATIENT_TIMELINE, input_dir)
    partition_stats = (
        timeline_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("event_no"))
        .collect()
    )
    assert max(n for _, n, _ in partition_stats) < 3 * 200


def test_care_cascade_counts_drop_off_at_each_stage(spark, tmp_path):
    results_by_patient = {
        1: [(1, "Negative")],
        2: [(1, "Positive"), (2, "Negative")],
        3: [(1, "Positive"), (1, "Negative")],
        4: [(1, "Positive"), (2, "Negative"), (2, "Positive")],
        5: [(1, "Positive"), (2, "Negative"), (3, "Pending")],
    }
    lab_results = [
        (p_id, *result)
        for p_id, results in results_by_patient.items()
        for result in results
    ]
    input_dir = write_inputs(
        tmp_path,
        test_catalog=[(0, "01-1", None, None), (1, "01-1", None, None)],
        lab_tests=[
            make_lab_test(t_id, *result, l_id=t_id % 2)
            for t_id, result in enumerate(lab_results)
        ],
        drugs=[
            (p_id, p_id, "1-1" if p_id == 2 else "01-1", None, None, None)
            for p_id in results_by_patient
        ],
    )
    assert collect_sorted_rows(laboratory.care_cascade(spark, input_dir)) == [
        ("01-1", 5, 4, 3, 2, 1)
    ]


def test_rolling_positivity_uses_window_of_seven_calendar_days(spark, tmp_path):
    results = [(1, "Positive"), (1, "Pending"), (7, "Negative"), (8, "Negative")]
    lab_tests = [
        make_lab_test(t_id, 1, *result) for t_id, result in enumerate(results)
    ] * 2
    input_dir = write_inputs(
        tmp_path, test_catalog=[(1, "01-1", None, None)], lab_tests=lab_tests
    )
    assert collect_sorted_rows(laboratory.rolling_positivity(spark, input_dir)) == [
        ("01-1", day(1), 1, 1, 1, 1, 1.0),
        ("01-1", day(7), 1, 0, 2, 1, 0.5),
        ("01-1", day(8), 1, 0, 2, 0, 0.0),
    ]


def test_positivity_alerts_fire_until_baseline_includes_outbreak(spark, tmp_path):
    positives_by_day = {
        day_number: 8 if day_number > 20 else 1 for day_number in range(1, 41)
    }
    results = [
        (day_number, "Positive" if i < n else "Negative")
        for day_number, n in positives_by_day.items()
        for i in range(10)
    ]
    lab_tests = [make_lab_test(t_id, 1, *result) for t_id, result in enumerate(results)]
    input_dir = write_inputs(
        tmp_path, test_catalog=[(1, "01-1", None, None)], lab_tests=lab_tests
    )
    alert_dates = [
        row.test_date
        for row in laboratory.positivity_alerts(spark, input_dir).collect()
        if row.alert
    ]
    assert (
        {day(21), day(22), day(23)}
        <= set(alert_dates)
        <= {day(day_number) for day_number in range(21, 33)}
    )


def test_prenatal_follow_up_risk_transitions_and_factor_impact(spark, tmp_path):
    high_risk = ("Yes", REGULAR_DRINKER_ANSWER, "Yes")
    moderate_risk = ("Yes", REGULAR_DRINKER_ANSWER)
    questionnaires = [
        make_questionnaire(1, 1, 2, *moderate_risk),
        make_questionnaire(3, 1, 5, *high_risk),
        make_questionnaire(2, 1, 9, *high_risk),
        make_questionnaire(4, 2, 5, *high_risk),
    ]
    visits = [
        visit(1, 1, 4),
        visit(3, 1, 5),
        visit(2, 1, 5),
        visit(4, 2, 4),
        visit(5, 2, None),
    ]
    input_dir = write_inputs(
        tmp_path,
        questionnaires=[
            *questionnaires,
            *questionnaires,
            make_questionnaire(5, None, 1, *high_risk),
        ],
        patient_history=visits,
    )
    assert collect_sorted_rows(prenatal.high_risk_follow_up(spark, input_dir)) == [
        (1, 3, day(5), 2, 0),
        (2, 4, day(5), None, None),
    ]
    assert collect_sorted_rows(prenatal.risk_band_transitions(spark, input_dir)) == [
        ("High Risk", "High Risk", 1, 1),
        ("Moderate Risk", "High Risk", 1, 1),
    ]
    impact_rows = collect_sorted_rows(
        prenatal.risk_factor_impact(spark, input_dir).filter("n_forms > 0")
    )
    assert impact_rows == [("q4", 5, 100, 4), ("q5", 5, 200, 5), ("q9", 4, 20, 4)]


def test_tobacco_use_transitions_and_weighted_prevalence(spark, tmp_path):
    responses = [
        (1, 2010, 0, 1.0),
        (1, 2011, 0, 0.0),
        (1, 2011, 6, 1.0),
        (2, 2010, 10, 3.0),
        (2, 2011, 99, 1.0),
    ]
    survey_rows = [
        (i, student_id, 1, year, None, "Male", usage, 0.0, weight)
        for i, (student_id, year, usage, weight) in enumerate(responses)
    ]
    input_dir = write_inputs(tmp_path, tobacco_survey=survey_rows)
    assert collect_sorted_rows(tobacco.student_use_transitions(spark, input_dir)) == [
        (2011, 1, 0, 0, 0, 1.0, None)
    ]
    assert collect_sorted_rows(tobacco.weighted_prevalence(spark, input_dir)) == [
        (2010, "(unknown)", "Male", 2, 4.0, 0.75, 10.0),
        (2011, "(unknown)", "Male", 1, 1.0, 1.0, 6.0),
    ]
