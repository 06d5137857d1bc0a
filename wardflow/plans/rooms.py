"""Bed management: room occupancy, capacity breaches and room assignment for waiting stays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from wardflow.functions.columns import all_not_null
from wardflow.functions.dates import REPORTING_QUARTER, Period
from wardflow.functions.draws import DEFAULT_SEED
from wardflow.operators.counting import sum_by, value_counts
from wardflow.operators.intervals import (
    END_COL,
    START_COL,
    daily_occupancy,
    overlap_self_join,
    find_runs_above_limit,
    stay_length,
)
from wardflow.operators.joins import lookup_join, union_all
from wardflow.operators.placement import assign_rooms_to_stays
from wardflow.operators.vacancy import count_free_rooms, pick_free_room
from wardflow.plans.policy import DEFAULT_POLICY
from wardflow.plans.views import (
    read_departments,
    read_stays,
    select_non_null_departments,
)
from wardflow.sources.inputs import read_input
from wardflow.sources.scratch import Staging, materialize

BEDS_PER_ROOM = DEFAULT_POLICY.stays_per_room


def room_occupancy(
    spark: SparkSession, data_dir: str, cap: int = BEDS_PER_ROOM
) -> DataFrame:
    """Count the stays per room and day, and flag the days over capacity.

    A stay occupies a bed from the admission date (inclusive) to the discharge date (exclusive).
    """
    return daily_occupancy(read_stays(spark, data_dir), "room_id").withColumn(
        "over_limit", col("occupants") > cap
    )


def room_breach_runs(
    spark: SparkSession, data_dir: str, cap: int = BEDS_PER_ROOM
) -> DataFrame:
    """Report each run of consecutive days on which a room was over capacity."""
    return find_runs_above_limit(read_stays(spark, data_dir), "room_id", cap)


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of stays that overlap in the same room, with the number of shared days.

    Back-to-back stays do not overlap. A zero-day stay strictly inside another overlaps it with zero shared days.
    """
    stays = read_stays(spark, data_dir).select("a_id", "room_id", START_COL, END_COL)
    return overlap_self_join(stays, "room_id", "a_id").selectExpr(
        "least(earlier.a_id, later.a_id) AS a_id_1",
        "greatest(earlier.a_id, later.a_id) AS a_id_2",
        "later.room_id",
        f"greatest(datediff(least(earlier.{END_COL}, later.{END_COL}), later.{START_COL}), 0) AS shared_days",
    )


def available_rooms(
    spark: SparkSession, data_dir: str, cap: int = BEDS_PER_ROOM
) -> DataFrame:
    """For each stay waiting for a room, count the available rooms in its doctor's department.

    A room is unavailable once `cap` of its stays overlap the waiting stay, even if they do not overlap each other.
    """
    stays = read_stays(spark, data_dir)
    rooms = read_departments(spark, data_dir, "rooms")
    with Staging(spark) as stage:
        requests = stage(_get_waiting_stays(spark, data_dir, stays))
        return materialize(
            count_free_rooms(requests, rooms, stays, cap, stage).drop(
                START_COL, END_COL
            )
        )


def pick_room(
    spark: SparkSession,
    data_dir: str,
    cap: int = BEDS_PER_ROOM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pick a random available room in each waiting stay's department. Picks are independent and reserve no capacity."""
    stays = read_stays(spark, data_dir)
    rooms = read_departments(spark, data_dir, "rooms")
    with Staging(spark) as stage:
        requests = stage(_get_waiting_stays(spark, data_dir, stays))
        return materialize(
            pick_free_room(requests, rooms, stays, "a_id", cap, seed, stage).drop(
                START_COL, END_COL
            )
        )


def place_waiting_stays(
    spark: SparkSession,
    data_dir: str,
    cap: int = BEDS_PER_ROOM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign rooms to waiting stays without exceeding capacity on any day, counting the new assignments too.

    A stay remains unassigned only if no room in its doctor's department has capacity left for it.
    """
    stays = read_stays(spark, data_dir)
    rooms = read_departments(spark, data_dir, "rooms")
    requests = _get_waiting_stays(spark, data_dir, stays.filter(stay_length() > 0))
    return assign_rooms_to_stays(requests, rooms, stays, "a_id", cap, seed).drop(
        START_COL, END_COL
    )


def daily_census(
    spark: SparkSession,
    data_dir: str,
    cap: int = BEDS_PER_ROOM,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Report admissions, discharges, occupied beds and utilization for each department and day of the period.

    Includes days with no activity and stays that began before the period. Utilization can exceed 1 when rooms are
    over capacity.
    """
    rooms = select_non_null_departments(read_input(spark, data_dir, "rooms"))
    stays = (
        read_stays(spark, data_dir)
        .filter(stay_length() >= 0)
        .select("room_id", START_COL, END_COL)
    )
    events = lookup_join(stays, rooms, "room_id", "inner").selectExpr(
        "department",
        f"stack(2, {START_COL}, 1, 0, {END_COL}, 0, 1) AS (census_date, admitted, discharged)",
    )
    beds = value_counts(rooms, "department").select(
        "department", (col("n") * cap).alias("beds")
    )
    date_spine = beds.withColumn("census_date", explode(period.days()))

    count_cols = ["admitted", "discharged"]
    daily_totals = sum_by(
        union_all([events, date_spine]),
        ["department", "census_date"],
        [*count_cols, "beds"],
    ).fillna(0, count_cols)
    cumulative_window = Window.partitionBy("department").orderBy("census_date")
    census = daily_totals.withColumn(
        "occupied", F.sum(col("admitted") - col("discharged")).over(cumulative_window)
    )
    return census.filter(all_not_null("beds")).selectExpr(
        "department",
        "census_date",
        *count_cols,
        "occupied",
        "beds",
        "occupied / beds AS utilization",
    )


def _get_waiting_stays(
    spark: SparkSession, data_dir: str, stays: DataFrame
) -> DataFrame:
    """Return the stays with no assigned room, joined to their doctor's department."""
    waiting_stays = stays.filter("room_id IS NULL").select(
        "a_id", "d_id", START_COL, END_COL
    )
    with_department = lookup_join(
        waiting_stays, read_departments(spark, data_dir, "doctors"), "d_id"
    )
    return with_department.select("a_id", "department", START_COL, END_COL)
