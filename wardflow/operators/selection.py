"""Row selection: deduplication, top-k, pagination and sampling, globally or per key.

Spark applies each of these limits map-side before the shuffle, so a hot key shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, floor, isnull, row_number

from wardflow.functions.columns import ColumnOrName, ColumnNames, as_name_list
from wardflow.functions.draws import DEFAULT_SEED, seeded_hash
from wardflow.operators.joins import fits_broadcast
from wardflow.operators.numbering import add_row_number
from wardflow.operators.skew import estimate_key_stats, key_hash, repartition_by_keys


def deduplicate_rows(df: DataFrame, partition_key: ColumnNames) -> DataFrame:
    """Drop exact duplicate rows with bounded task sizes. `partition_key`, such as an id, only affects partitioning.

    Rows with hot keys are processed separately so that each task deduplicates them before the shuffle.
    """
    if fits_broadcast(df):
        return df.distinct()
    n_rows, hot_keys = estimate_key_stats(df, partition_key)
    if not hot_keys:
        return repartition_by_keys(df, partition_key, n_rows).distinct()
    is_hot = key_hash(as_name_list(partition_key)).isin(hot_keys)
    return (
        repartition_by_keys(df.filter(~is_hot), partition_key, n_rows)
        .distinct()
        .unionByName(df.filter(is_hot).distinct())
    )


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first `k` rows sorted by `order`, with a 1-based row number in `rank_col`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def get_latest_distinct_rows(
    df: DataFrame, date_col: str, key: str, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the latest `k` distinct rows by `date_col`, with nulls last and ties broken by ascending `key`.

    The latest `k` dates contain at least `k` distinct rows, so earlier dates are neither read in full nor shuffled.
    """
    cutoff = (
        df.select(date_col)
        .distinct()
        .orderBy(desc_nulls_last(date_col))
        .limit(k)
        .agg(F.min(date_col))
        .scalar()
    )
    candidates_df = df.filter((col(date_col) >= cutoff) | isnull(date_col)).distinct()
    return top_k(candidates_df, [desc_nulls_last(date_col), key], k, rank_col)


def pages(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    page_size: int,
    first_page: int = 1,
    n_pages: int = 1,
) -> DataFrame:
    """Return consecutive pages of distinct rows in ascending `order`, with 1-based `page_no` and `row_no`.

    Starting at the first page uses a top-k. Otherwise all rows are numbered in slices, so no single task has to
    process all the skipped rows.
    """
    offset = (first_page - 1) * page_size
    limit = n_pages * page_size
    if offset:
        numbered_df = add_row_number(df, order, "_place", distinct=True)
    else:
        numbered_df = top_k(df.distinct(), order, limit, "_place")
    row_index = col("_place") - 1
    return numbered_df.filter(row_index.between(offset, offset + limit - 1)).select(
        (floor(row_index / page_size) + 1).cast("int").alias("page_no"),
        (row_index % page_size + 1).cast("int").alias("row_no"),
        *df.columns,
    )


def sample_n(
    df: DataFrame,
    key: ColumnNames,
    n: int,
    seed: int = DEFAULT_SEED,
    rank_col: str = "place",
) -> DataFrame:
    """Sample exactly `n` distinct rows, or all if there are fewer. `key` identifies a row and its duplicates."""
    hashed_df = df.distinct().withColumn(
        "_lot", seeded_hash("sample", as_name_list(key), seed)
    )
    return top_k(hashed_df, ["_lot", *as_name_list(key)], n, rank_col).drop("_lot")


def top_k_per_key(
    df: DataFrame,
    group: ColumnNames,
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group sorted by `order`, with a 1-based row number in `rank_col`."""
    window = Window.partitionBy(*as_name_list(group)).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, group: ColumnNames, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group sorted by `order`."""
    return top_k_per_key(df, group, order, 1, "_place").drop("_place")


def sample_k_per_key(
    df: DataFrame,
    group: ColumnNames,
    key: ColumnNames,
    k: int,
    tag: str,
    seed: int = DEFAULT_SEED,
    rank_col: str = "slot",
) -> DataFrame:
    """Sample up to `k` rows per group, with a 1-based row number in `rank_col`. `key` identifies a row."""
    key = as_name_list(key)
    return top_k_per_key(df, group, [seeded_hash(tag, key, seed), *key], k, rank_col)


def sample_one_per_key(
    df: DataFrame,
    group: ColumnNames,
    key: ColumnNames,
    tag: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one row per group. Duplicate rows share a hash, so they do not bias the sample."""
    return sample_k_per_key(df, group, key, 1, tag, seed, "_place").drop("_place")
