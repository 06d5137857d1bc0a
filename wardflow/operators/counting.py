"""Frequency tables, proportions and ranks."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
)

from wardflow.functions.columns import ColumnNames, as_name_list, all_not_null
from wardflow.functions.text import ALL_LABEL
from wardflow.operators.joins import lookup_join, materialize_for_lookup, union_all
from wardflow.sources.scratch import Stage, unstaged


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count `n` for each non-null value of `column`."""
    return df.filter(all_not_null(column)).groupBy(column).agg(count("*").alias("n"))


def crosstab(
    df: DataFrame, group: ColumnNames, column: str, values: Mapping[str, Any]
) -> DataFrame:
    """Pivot `column` into counts per group. `values` maps each output column name to the value it counts."""
    counts = [
        count_if(col(column) == value).alias(name) for name, value in values.items()
    ]
    return df.groupBy(as_name_list(group)).agg(*counts)


def sum_by(df: DataFrame, group: ColumnNames, columns: Sequence[str]) -> DataFrame:
    """Sum `columns` by group, keeping their names."""
    return df.groupBy(as_name_list(group)).agg(
        *[F.sum(column).alias(column) for column in columns]
    )


def count_having(
    df: DataFrame, group: ColumnNames, min_count: int, output_col: str = "n"
) -> DataFrame:
    """Return the groups with at least `min_count` rows, along with their counts."""
    return (
        df.groupBy(as_name_list(group))
        .agg(count("*").alias(output_col))
        .filter(col(output_col) >= min_count)
    )


def join_counts(dfs: Mapping[str, DataFrame], key: ColumnNames) -> DataFrame:
    """Count rows per non-null key, with one column per named DataFrame. The count is 0 where a key is absent."""
    key = as_name_list(key)
    unioned_df = union_all(
        df.select(*key, lit(i).alias("_frame")) for i, df in enumerate(dfs.values())
    )
    return crosstab(
        unioned_df.filter(all_not_null(*key)),
        key,
        "_frame",
        {name: i for i, name in enumerate(dfs)},
    )


def share_within_group(count_col: str, group: ColumnNames) -> Column:
    """Return a count as a fraction of its group total. Intended for frequency tables with few rows per group."""
    return col(count_col) / F.sum(count_col).over(
        Window.partitionBy(*as_name_list(group))
    )


def with_percent_of_total(
    counts: DataFrame, count_col: str, output_col: str
) -> DataFrame:
    """Add each count's percentage of the grand total, truncated to an integer."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(
        output_col, call_function("div", col(count_col) * 100, total).cast("int")
    )


def with_subtotals(
    df: DataFrame, dimensions: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate over the cube of `dimensions`, which must be non-null string columns.

    Rolled-up dimensions are labelled `(all)`. `totals` is their grouping ID bitmask, with the last dimension as bit 0.
    """
    cube = df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totals"), *aggregates
    )
    return cube.select(
        "totals", *[name for name in cube.columns if name != "totals"]
    ).fillna(ALL_LABEL, list(dimensions))


def rank_by_count(
    df: DataFrame, group: str, count_col: str, output_col: str, stage: Stage = unstaged
) -> DataFrame:
    """Rank rows within each non-null group by `count_col` descending. Ties share a rank.

    The window runs over each group's distinct counts, so it stays small even for large groups.
    """
    tie_counts = df.groupBy(group, count_col).agg(count("*").alias("_tied"))
    rank = (
        F.sum("_tied").over(Window.partitionBy(group).orderBy(desc(count_col)))
        - col("_tied")
        + 1
    )
    ranks = materialize_for_lookup(
        tie_counts.select(group, count_col, rank.alias(output_col)), stage
    )
    return lookup_join(df, ranks, [group, count_col]).select(*df.columns, output_col)
