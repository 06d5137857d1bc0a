"""Consecutive row numbers and lagged values, without sorting a whole table or a hot group in a single task.

A plain window sends each group to one task. These operators split the sort order into slices, run the window within
each slice, and apply offsets from earlier slices using a table with one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    when,
)

from wardflow.functions.columns import ColumnOrName, ColumnNames, as_name_list
from wardflow.functions.draws import DEFAULT_SEED, SEEDED_HASH_BITS, seeded_hash
from wardflow.operators.skew import HotKeySlicer, repartition_by_keys, get_task_count

SLICES_PER_TASK = 8


def add_row_number_by_slice(
    df: DataFrame,
    slice_expr: Column,
    order: Sequence[ColumnOrName],
    name: str,
    group: ColumnNames = (),
) -> DataFrame:
    """Number the rows of each group from 1, sorted by `slice_expr` and then by `order`, which must break all ties.

    Rows with a null group are dropped.
    """
    group = as_name_list(group)
    partition_cols = [*group, "_slice"]
    sliced_df = df.withColumn("_slice", slice_expr)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group).orderBy("_slice")
    ) - col("count")
    offsets = (
        sliced_df.groupBy(partition_cols)
        .count()
        .select(*partition_cols, preceding_count.alias("_before"))
    )
    numbered_df = sliced_df.withColumn(
        name, row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
    )
    return numbered_df.join(offsets, partition_cols).select(
        *df.columns, (col(name) + col("_before")).alias(name)
    )


def assign_shuffled_ids(
    df: DataFrame,
    key: ColumnNames,
    name: str,
    seed: int = DEFAULT_SEED,
    group: ColumnNames = (),
) -> DataFrame:
    """Number the rows of each group from 1 in a seeded random order. `key` must be unique within each group.

    The high bits of a uniform hash give evenly sized slices, so no sampling is needed.
    """
    key = as_name_list(key)
    sort_hash = seeded_hash(f"order.{name}", key, seed)
    slice_bits = (SLICES_PER_TASK * get_task_count(df.sparkSession) - 1).bit_length()
    return add_row_number_by_slice(
        df,
        shiftright(sort_hash, SEEDED_HASH_BITS - slice_bits),
        [sort_hash, *key],
        name,
        group,
    )


def add_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    group: ColumnNames = (),
    previous: Mapping[str, str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Number the rows of each group from 1 by `order` (ascending, nulls first), which must break all ties.

    `previous` maps output column names to the source columns to lag by one row. With `distinct`, duplicate rows are
    removed before numbering. Larger inputs increase the number of tasks rather than their size.
    """
    group, previous = as_name_list(group), previous or {}
    slicer = HotKeySlicer(df, group, order)
    partition_cols = [*group, "_slice"] if slicer.has_hot_groups else group
    if distinct and slicer.has_hot_ties:
        # Deduplication reuses the window's shuffle. Only heavily duplicated rows need to be deduplicated before it.
        df = df.filter(~slicer.is_hot_tie).unionByName(
            df.filter(slicer.is_hot_tie).distinct()
        )
    sliced_df = slicer.with_slices(df)
    if partition_cols:
        sliced_df = repartition_by_keys(sliced_df, partition_cols, slicer.n_rows)
    if distinct:
        sliced_df = sliced_df.distinct()

    slice_window = Window.partitionBy(*partition_cols).orderBy(*order)
    lag_cols = {
        target: lag(source).over(slice_window) for target, source in previous.items()
    }
    numbered_df = sliced_df.withColumns(
        {name: row_number().over(slice_window).cast("bigint"), **lag_cols}
    )
    if not slicer.has_hot_groups:
        return numbered_df.drop("_slice")

    # Safe to broadcast: there is one row per slice of a hot group, and the slices come from a bounded sample.
    carryover_df = broadcast(
        _get_slice_carryover(
            sliced_df.filter(slicer.is_hot), group, order, list(previous.values())
        )
    )
    is_first_in_slice = col(name) == 1
    return numbered_df.join(
        carryover_df, struct(*partition_cols) == col("_cell"), "left"
    ).select(
        *df.columns,
        (col(name) + coalesce("_before", lit(0))).alias(name),
        *[
            when(is_first_in_slice, col("_last")[source])
            .otherwise(col(target))
            .alias(target)
            for target, source in previous.items()
        ],
    )


def _get_slice_carryover(
    sliced_df: DataFrame,
    group: list[str],
    order: Sequence[ColumnOrName],
    value_cols: list[str],
) -> DataFrame:
    """Return the row offset (`_before`) and preceding row's `value_cols` (`_last`) per group and slice (`_cell`)."""
    last_values = max_by(struct(*dict.fromkeys(value_cols)), struct(*order))
    slice_stats = sliced_df.groupBy(*group, "_slice").agg(
        count("*").alias("_rows"), last_values.alias("_last")
    )
    group_window = Window.partitionBy(*group).orderBy("_slice")
    return slice_stats.select(
        struct(*group, "_slice").alias("_cell"),
        (F.sum("_rows").over(group_window) - col("_rows")).alias("_before"),
        lag("_last").over(group_window).alias("_last"),
    )
