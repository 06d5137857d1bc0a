"""Interval operators for stays: rows with an `admission_date` and a `discharge_date`.

A stay is the half-open interval [admission, discharge), so zero-length and reversed stays cover no days. Every window
runs over rows pre-aggregated to one per key and day, so partition size is bounded by the date range even if the data
is heavily skewed towards one room.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from wardflow.functions.columns import all_not_null
from wardflow.operators.counting import count_having
from wardflow.operators.joins import lookup_join
from wardflow.operators.skew import get_task_count

START_COL = "admission_date"
END_COL = "discharge_date"

# Overlap joins bucket stays by key and week. This is the target number of stays starting in a bucket per salt value.
STARTS_PER_SALT = 500
# Only the largest buckets are salted. The rest hold too small a share of the work to cause stragglers.
MAX_SALTED_CELLS = 100_000


def stay_length() -> Column:
    """Return the number of days from admission to discharge."""
    return datediff(END_COL, START_COL)


def filter_nonempty_stays(stays: DataFrame, key: str) -> DataFrame:
    """Return the stays that have a non-null `key` and cover at least one day."""
    return stays.filter(isnotnull(key) & (stay_length() > 0))


def daily_occupancy(stays: DataFrame, key: str) -> DataFrame:
    """Count `occupants` per key and occupied `stay_date`. Also supports streaming DataFrames."""
    days = explode(sequence(unix_date(START_COL), unix_date(END_COL) - 1))
    stay_days = filter_nonempty_stays(stays, key).select(key, days.alias("_day"))
    return stay_days.groupBy(key, date_from_unix_date("_day").alias("stay_date")).agg(
        count("*").alias("occupants")
    )


def occupancy_periods(stays: DataFrame, key: str) -> DataFrame:
    """Return each key's occupied intervals between consecutive admissions or discharges, as stays with `occupants`."""
    events = array(
        struct(col(START_COL), lit(1).alias("change")),
        struct(col(END_COL).alias(START_COL), lit(-1).alias("change")),
    )
    deltas = (
        filter_nonempty_stays(stays, key)
        .select(key, inline(events))
        .groupBy(key, START_COL)
        .agg(F.sum("change").alias("change"))
    )
    date_window = Window.partitionBy(key).orderBy(START_COL)
    periods = deltas.select(
        key,
        START_COL,
        lead(START_COL).over(date_window).alias(END_COL),
        F.sum("change").over(date_window).alias("occupants"),
    )
    return periods.filter("occupants > 0")


def find_runs_above_limit(stays: DataFrame, key: str, limit: int) -> DataFrame:
    """Return maximal runs of days with occupancy above `limit`, with `first_day`, `last_day`, `n_days` and `peak`."""
    over_limit_df = occupancy_periods(stays, key).filter(col("occupants") > limit)
    date_window = Window.partitionBy(key).orderBy(START_COL)
    is_run_start = ~lag(END_COL).over(date_window).eqNullSafe(col(START_COL))
    runs = over_limit_df.withColumn(
        "first_day", F.max(when(is_run_start, col(START_COL))).over(date_window)
    )
    return runs.groupBy(key, "first_day").agg(
        date_sub(F.max(END_COL), 1).alias("last_day"),
        datediff(F.max(END_COL), "first_day").alias("n_days"),
        F.max("occupants").alias("peak"),
    )


def with_spells(stays: DataFrame, key: str, member_col: str) -> DataFrame:
    """Assign each non-empty stay to a spell: a maximal chain of overlapping stays with the same key.

    Adds the spell's start date (`spell`) and its `lowest` and `highest` non-null `member_col` values. Spells capture
    connectivity in one row per stay, whereas the number of overlapping pairs is quadratic.
    """
    stays = (
        filter_nonempty_stays(stays, key)
        .filter(all_not_null(member_col))
        .select(member_col, key, START_COL, END_COL)
    )
    daily_admissions = stays.groupBy(key, START_COL).agg(
        F.max(END_COL).alias(END_COL),
        F.min(member_col).alias("lowest"),
        F.max(member_col).alias("highest"),
    )
    date_window = Window.partitionBy(key).orderBy(START_COL)
    spell_window = Window.partitionBy(key, "spell")
    overlaps_previous = F.max(END_COL).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    ) > col(START_COL)
    spells = daily_admissions.withColumn(
        "spell",
        F.max(when(overlaps_previous, None).otherwise(col(START_COL))).over(
            date_window
        ),
    )
    member_bounds = {
        "lowest": F.min("lowest").over(spell_window),
        "highest": F.max("highest").over(spell_window),
    }
    return lookup_join(
        stays,
        spells.withColumns(member_bounds).drop(END_COL),
        [key, START_COL],
        "inner",
    )


def overlap_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join stays with the same key where each starts before the other ends, returning structs `left` and `right`.

    Adjacent stays do not overlap, but a zero-length stay strictly inside another does.
    """
    left_later = _join_on_start_within(left, right, key).toDF("left", "right")
    right_later = _join_on_start_within(right, left, key).toDF("right", "left")
    return left_later.unionByName(
        right_later.filter(col(f"left.{START_COL}") != col(f"right.{START_COL}"))
    )


def overlap_self_join(stays: DataFrame, key: str, id_col: str) -> DataFrame:
    """Self-join stays as in `overlap_join`, returning each pair once as structs `later` and `earlier`."""
    return _join_on_start_within(stays, stays, key).filter(
        f"earlier.{START_COL} < later.{START_COL} OR earlier.{id_col} < later.{id_col}"
    )


def _join_on_start_within(later: DataFrame, earlier: DataFrame, key: str) -> DataFrame:
    """Return the overlapping pairs in which `later` starts on a day that `earlier` covers.

    Each pair matches only in the week bucket of that start date, so no deduplication is needed.
    """

    def week_index(day: Column) -> Column:
        return floor(unix_date(day) / 7)

    bucket_cols = [key, "_week"]
    n_tasks = get_task_count(later.sparkSession)
    starts = later.filter(all_not_null(key)).select(
        key, week_index(col(START_COL)).alias("_week"), struct("*").alias("later")
    )
    weeks = explode(
        sequence(week_index(col(START_COL)), week_index(date_sub(END_COL, 1)))
    )
    spans = filter_nonempty_stays(earlier, key).select(
        key, weeks.alias("_week"), struct("*").alias("earlier")
    )

    # Join cost is quadratic within a bucket, so salt hot buckets by row count, which AQE does not take into account.
    hot_buckets = count_having(starts, bucket_cols, STARTS_PER_SALT + 1, "_starts")
    hot_buckets = broadcast(
        hot_buckets.orderBy(desc("_starts"), *bucket_cols).limit(MAX_SALTED_CELLS)
    )
    n_salts = least(
        coalesce(ceil(col("_starts") / STARTS_PER_SALT), lit(1)), lit(n_tasks)
    )
    starts = starts.join(hot_buckets, bucket_cols, "left").withColumn(
        "_salt", pmod(F.hash("later"), n_salts)
    )
    spans = spans.join(hot_buckets, bucket_cols, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )

    pairs = (
        starts.repartition(n_tasks, *bucket_cols, "_salt")
        .join(spans, [*bucket_cols, "_salt"])
        .select("later", "earlier")
    )
    return pairs.filter(
        f"earlier.{START_COL} <= later.{START_COL} AND later.{START_COL} < earlier.{END_COL} AND earlier.{START_COL} < later.{END_COL}"
    )
