"""Parse raw CSV deliveries from upstream systems: no quoting, arbitrary headers and possibly malformed lines.

A delivery is represented as a DataFrame of `(file_id, line_no, line_text)`, whether it comes from a landing folder or
from the `csv_lines` archive. Spark's CSV reader is not used, because it silently drops blank lines and cannot report
the line number of a rejected record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from wardflow.functions.columns import with_pushdown_barrier, all_not_null
from wardflow.functions.parsing import try_parse
from wardflow.functions.rules import first_match
from wardflow.operators.constraints import type_problem
from wardflow.sources.inputs import read_input
from wardflow.sources.schema import TableSpec

LINE_COLUMNS = ["file_id", "line_no", "line_text"]


def read_archived_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the lines of all archived files of the given kind."""
    return (
        read_input(spark, data_dir, "csv_lines")
        .filter(col("kind") == kind)
        .select(LINE_COLUMNS)
    )


def read_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the lines of all files under a landing folder. `file_id` is the file path."""
    return add_line_numbers(scan_files(spark.read, landing_dir))


def scan_files(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """Read each line under a folder, along with its file path and the start offset of its input split."""
    raw_lines = reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    with_metadata = raw_lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return with_metadata.toDF("file_id", "split", "line_text")


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of `scan_files` without shuffling the lines.

    Lines within a split are read in order, so their numbers follow from the line counts of the file's earlier splits.
    The counts are safe to broadcast: there is one per split, so they are no larger than Spark's own split listing.
    """
    split_keys = ["file_id", "split"]
    row_id = col("_read")
    with_row_id = lines.withColumn("_read", monotonically_increasing_id())
    counts = with_row_id.groupBy(split_keys).agg(
        count("*").alias("n"), F.max(row_id).alias("last")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("file_id").orderBy("split"))
    offsets = broadcast(
        counts.select(*split_keys, (cumulative_count - col("last")).alias("shift"))
    )
    return (
        with_row_id.join(offsets, split_keys)
        .withColumn("line_no", row_id + col("shift"))
        .select(LINE_COLUMNS)
    )


def line_content() -> Column:
    """Return `line_text` without the trailing CR of a CRLF line ending."""
    line = col("line_text")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def line_fields() -> Column:
    """Split the line into an array of raw field values."""
    return split(line_content(), ",")


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each line after the header, mapping its fields to `spec` by position.

    Adds the typed columns, with empty fields as null, and `reason`: the first validation error, or null if valid.
    """
    fields = col("_fields")
    split_df = lines.filter("line_no != 1").withColumn(
        "_fields", with_pushdown_barrier(line_fields())
    )
    raw_df = split_df.withColumns(
        {name: nullif(get(fields, i), lit("")) for i, name in enumerate(spec.columns)}
    )
    line_error = first_match(
        [
            (col("line_text").isin("", "\r"), "blank_line"),
            (size(fields) != len(spec.fields), "wrong_field_count"),
            (isnull(spec.key), "missing_key"),
        ]
    )
    field_errors = [
        concat(type_problem(field), lit(f":{field.name}")) for field in spec.fields
    ]
    return raw_df.select(
        *LINE_COLUMNS,
        *[
            try_parse(field.name, field.data_type).alias(field.name)
            for field in spec.fields
        ],
        with_pushdown_barrier(coalesce(line_error, *field_errors)).alias("reason"),
    )


def refused_lines(judged: DataFrame) -> DataFrame:
    """Return the rejected lines (non-null `reason`) in the quarantine schema.

    `file_id` is cast to string, since it may be either a path or a numeric id.
    """
    return judged.filter(all_not_null("reason")).selectExpr(
        "string(file_id) AS file_id", "line_no", "line_text", "reason"
    )
