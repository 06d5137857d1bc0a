"""Partition sizing and hot key detection for skewed data.

Key frequencies are estimated from a small sample, which triggers Spark jobs while the plan is being built. The
estimates only affect how rows are partitioned, never the results.
"""

import math
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardflow.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_name_list,
)

MAX_TASKS = 8192
ROWS_PER_TASK = 500_000
SAMPLE_ROWS_PER_TASK = 32
# A key is hot once it would fill half a task on its own.
HOT_KEY_MIN_SAMPLE_ROWS = SAMPLE_ROWS_PER_TASK // 2
SAMPLE_ROWS_PER_SLICE = 4
# In small tables, this cap limits detection to keys with well over 1,000 rows; smaller keys are not worth splitting.
MAX_SAMPLE_FRACTION = 0.01


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to spread a hot key over: the shuffle partition count, capped at `MAX_TASKS`."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_TASKS,
    )


def repartition_by_keys(rows: DataFrame, keys: ColumnNames, n_rows: int) -> DataFrame:
    """Repartition an estimated `n_rows` rows by `keys`, averaging at most `ROWS_PER_TASK` rows per partition.

    By default, Spark coalesces partitions by compressed size. Narrow rows take about 30 times that much memory in
    downstream hash tables and sorts.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*as_name_list(keys))
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *as_name_list(keys)
    )


def key_hash(keys: Sequence[ColumnOrName]) -> Column:
    """Return a 64-bit hash of the key columns. `keys` may be empty."""
    return xxhash64(lit(0), *keys)


def estimate_key_stats(rows: DataFrame, key: ColumnNames) -> tuple[int, list[int]]:
    """Estimate in one pass the row count and the `key_hash` of each key with at least `ROWS_PER_TASK / 2` rows."""
    fraction = SAMPLE_ROWS_PER_TASK / ROWS_PER_TASK
    key_counts_df = (
        rows.sample(fraction=fraction, seed=0)
        .groupBy(key_hash(as_name_list(key)).alias("key"))
        .count()
    )
    hot_key = when(col("count") >= HOT_KEY_MIN_SAMPLE_ROWS, col("key"))
    n_sampled, hot_keys = key_counts_df.agg(
        F.sum("count"), collect_list(hot_key)
    ).first()
    return round((n_sampled or 0) / fraction), hot_keys


class KeySample:
    """A lazily collected sample of a DataFrame, shared across all of its join keys."""

    def __init__(self, rows: DataFrame, *keys: ColumnNames):
        self._rows = rows
        self._keys = [as_name_list(key) for key in keys]

    def hot(self, key: ColumnNames) -> list[int]:
        """Return the `key_hash` of each hot value of `key`, including null. There are at most about two per task."""
        key_index = self._keys.index(as_name_list(key))
        return _find_hot_keys(hashes[key_index] for (hashes,) in self._sampled)

    @cached_property
    def _sampled(self) -> list:
        return _sample(
            self._rows.select(array(*map(key_hash, self._keys)).alias("keys")), "keys"
        ).collect()


class HotKeySlicer:
    """Range-partition each hot group into similarly sized slices by ascending `order`, nulls first.

    Slice ids increase with the sort order, tied rows share a slice, and a group that is not hot forms a single slice.
    A slice id depends only on the row's values, so it is valid for any DataFrame with these columns and is
    deterministic across task retries.
    """

    def __init__(
        self, rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
    ):
        self._position = struct(
            *[
                as_column(column).alias(f"c{i}")
                for i, column in enumerate([*group, *order])
            ]
        )
        positions_df = rows.select(
            key_hash(group).alias("key"), self._position.alias("position")
        )
        self.n_rows = positions_df.count()
        n_tasks = max(
            get_task_count(rows.sparkSession),
            min(math.ceil(self.n_rows / ROWS_PER_TASK), MAX_TASKS),
        )
        sample_df = _sample(positions_df, "position", self.n_rows, n_tasks)
        sample_rows = sample_df.select(
            "key", to_json("position"), key_hash(["position"])
        ).collect()
        hot_keys = set(_find_hot_keys(key for key, _, _ in sample_rows))
        hot_ties = _find_hot_keys(position_hash for _, _, position_hash in sample_rows)
        self._cuts = [position for key, position, _ in sample_rows if key in hot_keys][
            ::SAMPLE_ROWS_PER_SLICE
        ]
        self._cuts_type = ArrayType(positions_df.schema["position"].dataType)
        self.is_hot = key_hash(group).isin(sorted(hot_keys))
        self.has_hot_groups = bool(hot_keys)
        self.is_hot_tie = key_hash([self._position]).isin(hot_ties)
        self.has_hot_ties = bool(hot_ties)

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add a `_slice` id by binary search over the slice boundaries, resolving one bit of the id per step."""
        slice_id = col("_slice")
        rows = rows.withColumns(
            {"_slice": lit(0), "_position": when(self.is_hot, self._position)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            midpoint = get(
                from_json(lit(f"[{','.join(midpoints)}]"), self._cuts_type), slice_id
            )
            rows = rows.withColumn(
                "_slice",
                slice_id * 2 + when(midpoint <= col("_position"), 1).otherwise(0),
            )
        return rows.drop("_position")


def _sample(
    rows: DataFrame, order: str, n_rows: int | None = None, n_tasks: int | None = None
) -> DataFrame:
    """Return a sorted sample of about `SAMPLE_ROWS_PER_TASK` rows per task, capped at twice that size."""
    target_size = SAMPLE_ROWS_PER_TASK * (n_tasks or get_task_count(rows.sparkSession))
    fraction = min(
        target_size / max(rows.count() if n_rows is None else n_rows, 1),
        MAX_SAMPLE_FRACTION,
    )
    return rows.sample(fraction=fraction, seed=0).orderBy(order).limit(2 * target_size)


def _find_hot_keys(sampled_keys: Iterable[Hashable]) -> list:
    return [
        value
        for value, count in Counter(sampled_keys).items()
        if count >= HOT_KEY_MIN_SAMPLE_ROWS
    ]
