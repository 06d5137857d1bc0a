"""Shared helpers for the corpus operators: word splitting, null text handling and row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from wardflow.functions.columns import ColumnOrName, as_column, with_pushdown_barrier

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def assign_fold(key: ColumnOrName, n_folds: int) -> Column:
    """Assign a zero-based fold from the CRC-32 of the key cast to string. A null key returns null."""
    return crc32(as_column(key).cast("string").cast("binary")) % n_folds


def row_key(df: DataFrame, id_col: str) -> Column:
    """Build a row key that sorts by `id_col`, nulls last, and is shared only by exact duplicate rows.

    The key is never null. It is used to join results computed on narrow tables back to the full rows, even when IDs
    are null or duplicated.
    """
    columns = [col("`" + name.replace("`", "``") + "`") for name in df.columns]
    content_hash = xxhash64(
        *[
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        ]
    )
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        content_hash.alias("content"),
    )


def to_keyed_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return each row's `key` and a `row` struct of its columns, which avoids name collisions with internal columns."""
    # Keys read back from Parquet have nullable fields. Matching that type lets the join and window share one shuffle.
    key = row_key(df, id_col)
    key = key.cast(df.select(key).schema[0].dataType.toNullable())
    # As a plain alias, a key over n columns makes the optimizer infer 2^n constraints once the row is unpacked.
    return df.select(with_pushdown_barrier(key).alias("key"), struct("*").alias("row"))
