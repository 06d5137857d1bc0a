"""Skew-tolerant many-to-one joins and DataFrame unions."""

import logging
from collections.abc import Iterable
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from wardflow.functions.columns import ColumnNames, as_name_list, all_not_null
from wardflow.operators.skew import KeySample, key_hash, get_task_count
from wardflow.sources.scratch import Stage, unstaged

logger = logging.getLogger(__name__)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`, so that it will broadcast."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def materialize_for_lookup(aggregated_df: DataFrame, stage: Stage) -> DataFrame:
    """Prepare an aggregate that is expected to be small, such as one row per department, for `lookup_join`.

    Spark estimates an aggregate's size from its input, and would shuffle all rows on a handful of keys before seeing
    the actual size. An aggregate estimated as too large to broadcast is staged first so the planner has accurate stats.
    """
    return aggregated_df if fits_broadcast(aggregated_df) else stage(aggregated_df)


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: ColumnNames,
    how: JoinType = "left",
    sample_from: DataFrame | KeySample | None = None,
    stage: Stage = unstaged,
) -> DataFrame:
    """Perform a many-to-one join against a dimension table of any size. Null keys never match.

    A small dimension is broadcast. Otherwise both sides are shuffled, hot keys are salted across all tasks, and their
    dimension rows are replicated for each salt. Hot keys are detected by sampling. To avoid recomputing an expensive
    `rows` for the sample, pass a cheap table with the same keys as `sample_from`, or a `stage` to materialize it.
    """
    keys = as_name_list(on)
    if fits_broadcast(dimension):
        return rows.join(dimension, keys, how)
    if sample_from is None:
        rows = sample_from = stage(rows)
    hot_key_hashes = (
        sample_from
        if isinstance(sample_from, KeySample)
        else KeySample(sample_from, keys)
    ).hot(keys)
    if not hot_key_hashes:
        return rows.join(dimension, keys, how)

    logger.info("Salting %d hot values of %s", len(hot_key_hashes), keys)
    is_hot = key_hash(
        [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    ).isin(hot_key_hashes)
    n_salts = when(is_hot, get_task_count(rows.sparkSession)).otherwise(1)
    # The first non-key column is usually the row ID. The partition ID spreads out rows that share that value and,
    # unlike a random number, is stable across task retries.
    row_id = rows.drop(*keys).columns[:1]
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *row_id), n_salts)
    )
    replicated_df = dimension.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_nearest_event(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    date_col: str,
    direction: Literal["on_or_before", "on_or_after", "after"],
    few_per_key: bool = False,
) -> DataFrame:
    """As-of join: add the `event_id` and `event_day` nearest to `date_col` in `direction`, or nulls if none matches.

    `events` must have the columns `key`, `event_day` and `event_id`. It is deduplicated to the lowest ID per key and
    day, so each key's event array is bounded by the date range. If `rows` is similarly bounded per key, set
    `few_per_key` to skip hot key detection.
    """
    if direction == "on_or_before":
        nearest = array_max(
            F.filter("_events", lambda event: event["event_day"] <= col(date_col))
        )
    elif direction == "on_or_after":
        nearest = array_min(
            F.filter("_events", lambda event: event["event_day"] >= col(date_col))
        )
    elif direction == "after":
        nearest = array_min(
            F.filter("_events", lambda event: event["event_day"] > col(date_col))
        )
    else:
        raise ValueError(
            f"direction must be 'on_or_before', 'on_or_after' or 'after', not {direction!r}"
        )
    daily_events = (
        events.filter(all_not_null(key, "event_day"))
        .groupBy(key, "event_day")
        .agg(F.min("event_id").alias("event_id"))
    )
    events_by_key = daily_events.groupBy(key).agg(
        collect_list(struct("event_day", "event_id")).alias("_events")
    )
    joined_df = (
        rows.join(events_by_key, key, "left")
        if few_per_key
        else lookup_join(rows, events_by_key, key)
    )
    return joined_df.withColumn("_nearest", nearest).select(*rows.columns, "_nearest.*")
