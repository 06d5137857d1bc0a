"""Tests for interval overlap joins, room availability and room assignment."""

import random
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support import day, query, collect_sorted_rows
from wardflow.operators.intervals import overlap_join, overlap_self_join
from wardflow.operators.placement import assign_rooms_to_stays
from wardflow.operators.vacancy import count_free_rooms, pick_free_room
from wardflow.plans import rooms
from wardflow.plans.common_sql import DOCTORS, ROOMS, STAYS
from wardflow.plans.rooms_sql import ROOM_OPTIONS

STAY_DATES_SCHEMA = "admission_date date, discharge_date date"


def make_stays_df(spark, stays):
    rows = [
        (a_id, room, day(start), day(end))
        for a_id, (room, start, end) in enumerate(stays)
    ]
    return spark.createDataFrame(
        rows, f"a_id bigint, room_id bigint, {STAY_DATES_SCHEMA}"
    )


def make_requests_df(spark, intervals):
    rows = [
        (a_id, "ward", day(start), day(end))
        for a_id, (start, end) in enumerate(intervals)
    ]
    return spark.createDataFrame(
        rows, f"a_id bigint, department string, {STAY_DATES_SCHEMA}"
    )


def make_rooms_df(spark, n_rooms):
    return spark.range(n_rooms).selectExpr("id AS room_id", "'ward' AS department")


def assert_valid_placement(assignments, requests, rooms_by_department, stays):
    """Assert that no assignment exceeds room capacity and no unassigned request fits a room in its department.

    Intervals are (start, end) date pairs.
    """

    def day_ordinals(interval):
        return range(interval[0].toordinal(), interval[1].toordinal())

    assert sorted(a_id for a_id, _, _ in assignments) == sorted(requests)
    all_stays = [
        *stays,
        *[(room, requests[a_id]) for a_id, _, room in assignments if room is not None],
    ]
    occupancy = Counter(
        (room, ordinal)
        for room, interval in all_stays
        for ordinal in day_ordinals(interval)
    )
    for a_id, department, room in assignments:
        peaks = {
            r: max(occupancy[r, n] for n in day_ordinals(requests[a_id]))
            for r in rooms_by_department.get(department, [])
        }
        assert (
            all(peak >= 3 for peak in peaks.values())
            if room is None
            else peaks[room] <= 3
        )


def test_overlap_join_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_stays():
        starts = rng.choices(range(30), k=70)
        return [
            (rng.choice([1, 2, None]), start, start + rng.randrange(-3, 16))
            for start in starts
        ]

    left, right = generate_stays(), generate_stays()
    expected = [
        (i, j)
        for i, (room, start, end) in enumerate(left)
        for j, (other_room, other_start, other_end) in enumerate(right)
        if room is not None
        and room == other_room
        and start < other_end
        and other_start < end
    ]
    pairs_df = overlap_join(
        make_stays_df(spark, left), make_stays_df(spark, right), "room_id"
    )
    assert collect_sorted_rows(pairs_df.select("left.a_id", "right.a_id")) == expected


def test_overlap_self_join_emits_each_pair_once_for_skewed_key(
    spark, without_broadcast
):
    pairs_df = overlap_self_join(
        make_stays_df(spark, [(1, 3 + n % 2, 6) for n in range(1200)]),
        "room_id",
        "a_id",
    )
    assert pairs_df.count() == pairs_df.distinct().count() == 1200 * 1199 // 2


def test_non_concurrent_stays_count_toward_room_cap(spark):
    stays_df = make_stays_df(spark, [(0, 1, 2), (0, 3, 4), (0, 5, 6)])
    counts_df = count_free_rooms(
        make_requests_df(spark, [(1, 7), (1, 5), (2, 7)]),
        make_rooms_df(spark, 2),
        stays_df,
        cap=3,
    )
    assert [row[-3:] for row in collect_sorted_rows(counts_df)] == [
        (2, 1, 1),
        (2, 2, 0),
        (2, 2, 0),
    ]


@pytest.mark.parametrize("cap", [1, 3, 4])
def test_count_free_rooms_matches_brute_force(spark, cap):
    rng = random.Random(3)
    intervals = [
        (start, start + rng.randrange(-2, 12))
        for start in rng.choices(range(30), k=200)
    ]
    stays = [(rng.randrange(25), *interval) for interval in intervals]
    counts_df = count_free_rooms(
        make_requests_df(spark, intervals),
        make_rooms_df(spark, 25),
        make_stays_df(spark, stays),
        cap,
    )
    for (start, end), row in zip(
        intervals, collect_sorted_rows(counts_df), strict=True
    ):
        overlap_counts = Counter(
            room
            for room, stay_start, stay_end in stays
            if stay_start < end and stay_end > start
        )
        free_rooms = [room for room in range(25) if overlap_counts[room] < cap]
        assert row[-3:] == (25, len(free_rooms), min(free_rooms, default=None))


def test_free_room_plans_avoid_python_udfs_and_cross_joins(
    spark, without_broadcast, capsys
):
    input_dfs = (
        make_requests_df(spark, [(1, 7)]),
        make_rooms_df(spark, 2),
        make_stays_df(spark, [(0, 1, 2)]),
    )
    count_free_rooms(*input_dfs, cap=3).explain()
    pick_free_room(*input_dfs, "a_id", cap=3).explain()
    assert not re.search(
        "Pandas|Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_open_ended_stays_are_not_exploded_by_day(spark):
    max_day = date.max.toordinal() - day(0).toordinal()
    requests_df = make_requests_df(spark, [(5, max_day)])
    stays_df = make_stays_df(spark, [(0, 1, max_day)] * 3)
    assert (
        pick_free_room(requests_df, make_rooms_df(spark, 2), stays_df, "a_id", cap=3)
        .first()
        .room_id
        == 1
    )
    assert (
        assign_rooms_to_stays(
            requests_df, make_rooms_df(spark, 2), stays_df, "a_id", cap=3
        )
        .first()
        .room_id
        == 1
    )


@pytest.mark.parametrize("rooms_per_page", [2, 1024])
def test_pick_free_room_samples_uniformly(spark, rooms_per_page):
    stays_df = make_stays_df(
        spark, [(0, 1, 9)] * 3 + [(1, 5, 9)] * 3 + [(2, 7, 9)] * 3 + [(3, 7, 9)] * 3
    )
    requests_df = make_requests_df(spark, [(2, 5)] * 6000)
    picked_df = pick_free_room(
        requests_df,
        make_rooms_df(spark, 7),
        stays_df,
        "a_id",
        cap=3,
        rooms_per_page=rooms_per_page,
    )
    assert Counter(row.room_id for row in picked_df.collect()) == dict.fromkeys(
        range(1, 7), pytest.approx(1000, abs=120)
    )


def test_pick_room_returns_exactly_the_requests_with_a_free_room(
    spark, data_dir, configure
):
    free_options = set(
        query(
            data_dir,
            f"SELECT * EXCLUDE (free) FROM {ROOM_OPTIONS} WHERE free AND room_id IS NOT NULL",
        )
    )
    picked_rows = collect_sorted_rows(rooms.pick_room(spark, data_dir))
    assert set(picked_rows) <= free_options
    assert [row[0] for row in picked_rows] == sorted({row[0] for row in free_options})
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_sorted_rows(rooms.pick_room(spark, data_dir)) == picked_rows


def test_place_waiting_stays_returns_valid_assignments(spark, data_dir):
    waiting_stays = query(
        data_dir,
        f"SELECT a_id, department, a, d FROM {STAYS} LEFT JOIN {DOCTORS} USING (d_id) WHERE room_id IS NULL AND a < d",
    )
    rooms_by_department = defaultdict(list)
    for room, department in query(
        data_dir,
        f"SELECT room_id, department FROM {ROOMS} WHERE department IS NOT NULL",
    ):
        rooms_by_department[department].append(room)
    stays = [
        (room, interval)
        for room, *interval in query(data_dir, f"SELECT room_id, a, d FROM {STAYS}")
    ]
    assignments = collect_sorted_rows(rooms.place_waiting_stays(spark, data_dir))
    assert {row[:2] for row in assignments} == {row[:2] for row in waiting_stays}
    assert_valid_placement(
        assignments,
        {a_id: interval for a_id, _, *interval in waiting_stays},
        rooms_by_department,
        stays,
    )


def test_overbooked_multi_block_department_is_filled_deterministically(
    spark, configure
):
    rng = random.Random(2)
    intervals = [(10, 12)] * 60 + [
        (start := rng.randrange(20), start + rng.randrange(1, 6)) for _ in range(150)
    ]
    stays = [
        (rng.randrange(9), start := rng.randrange(20), start + rng.randrange(8))
        for _ in range(60)
    ]
    requests_df = make_requests_df(spark, intervals)

    def assign_rooms(df):
        assigned_df = assign_rooms_to_stays(
            df,
            make_rooms_df(spark, 9),
            make_stays_df(spark, stays),
            "a_id",
            cap=3,
            rooms_per_block=3,
        )
        return collect_sorted_rows(assigned_df.select("a_id", "department", "room_id"))

    assignments = assign_rooms(requests_df)
    requests = {
        a_id: (day(start), day(end)) for a_id, (start, end) in enumerate(intervals)
    }
    assert_valid_placement(
        assignments,
        requests,
        {"ward": range(9)},
        [(room, (day(a), day(d))) for room, a, d in stays],
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert assign_rooms(requests_df.repartition(5)) == assignments
