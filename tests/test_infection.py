"""Tests for contact clustering and exposure tracing."""

from tests.support import day, noon, collect_sorted_rows, write_inputs
from wardflow.plans import infection


def ward(tmp_path, stays: list[tuple], cases: dict[int, int]) -> str:
    """Write the input tables for a ward scenario and return their directory.

    `stays` holds (patient, room, admission day, discharge day) tuples. `cases` maps each patient to the day of their
    positive influenza test.
    """
    return write_inputs(
        tmp_path,
        admissions=[
            (i, p_id, 1, 1, room, str(day(start)), str(day(end)))
            for i, (p_id, room, start, end) in enumerate(stays)
        ],
        test_catalog=[(1, None, "Influenza A", None)],
        lab_tests=[
            (p_id, p_id, 1, 1, day(test_day), "Positive", noon(test_day))
            for p_id, test_day in cases.items()
        ],
    )


def test_clusters_span_rooms_but_do_not_link_non_overlapping_stays(spark, tmp_path):
    stays = [
        (5, 1, 1, 9),
        (2, 1, 2, 3),
        (7, 1, 8, 10),
        (1, 1, 10, 12),
        (7, 2, 20, 22),
        (9, 2, 21, 25),
        (4, 2, 21, 21),
    ]
    clusters = infection.room_contact_clusters(spark, ward(tmp_path, stays, {}))
    assert collect_sorted_rows(clusters) == [
        (1, 1, 1),
        (2, 2, 4),
        (5, 2, 4),
        (7, 2, 4),
        (9, 2, 4),
    ]


def test_exposure_propagates_one_hop_per_day_and_only_forward_in_time(spark, tmp_path):
    chained_stays = [
        (p_id, room, 1, 30) for p_id in range(9) for room in (p_id, p_id + 1)
    ]
    unexposed_stay = (20, 3, 1, 13)
    exposures = infection.trace_influenza_exposure(
        spark, ward(tmp_path, [*chained_stays, unexposed_stay], {0: 10, 8: 25})
    )
    assert collect_sorted_rows(exposures) == [
        (p_id, day(10 + p_id), p_id in (0, 8)) for p_id in range(9)
    ]


def test_roommates_of_cases_counts_distinct_exposure_days(spark, tmp_path):
    stays = [
        (1, 1, 1, 8),
        (2, 1, 6, 9),
        (1, 1, 20, 22),
        (3, 1, 2, 21),
        (4, 1, 1, 5),
        (5, 1, 9, 20),
        (6, 2, 1, 30),
    ]
    roommates = infection.roommates_of_cases(spark, ward(tmp_path, stays, {1: 5, 2: 1}))
    assert collect_sorted_rows(roommates) == [(3, 3, 1, day(5), day(20), 5)]
