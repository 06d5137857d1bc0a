"""Load well-formed CSV files by position or by header, and write lossless exports.

Values may be quoted as in RFC 4180 and span multiple lines, so each file is read by a single task. An empty field is
null, and `""` is the empty string. For files that may contain malformed lines, use `wardflow.sources.deliveries`.
"""

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    flatten,
    min_by,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.types import StructType

from wardflow.functions.parsing import parse_strict
from wardflow.operators.joins import union_all
from wardflow.sources.schema import SchemaMismatchError

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# With the default `nullValue`, the reader would also turn `""` into null. This sentinel never matches real data.
_SENTINEL_VALUE = uuid4().hex


@dataclass(frozen=True)
class CsvLayout:
    """The files under `path` that share a header line. Column matching ignores case, whitespace and underscores."""

    path: str
    header: str
    files: list[str]

    @property
    def names(self) -> list[str]:
        return [
            _normalize_column_name(name)
            for name in next(csv.reader([self.header.replace("\r", "")]))
        ]

    def missing(self, columns: Sequence[str]) -> list[str]:
        """Return the columns that are missing from the header."""
        return [
            column
            for column in columns
            if _normalize_column_name(column) not in self.names
        ]

    def keeps_order(self, columns: Sequence[str]) -> bool:
        """Return whether every column found in the header has the same position there as in `columns`."""
        names = self.names
        return all(
            names.index(name) == i
            for i, name in enumerate(map(_normalize_column_name, columns))
            if name in names
        )

    def read(
        self, spark: SparkSession, columns: Sequence[str], mode: str = "FAILFAST"
    ) -> DataFrame:
        """Read `columns` as strings, plus the source `file` and, in PERMISSIVE mode, any corrupt record in `broken`."""
        names = self.names
        schema = ", ".join(
            [*[f"field{i} string" for i in range(len(names))], "broken string"]
        )
        reader = _create_csv_reader(
            spark, ends_with_lf=not self.header.endswith("\r")
        ).option("recursiveFileLookup", True)
        df = reader.csv(
            self.path, schema, mode=mode, columnNameOfCorruptRecord="broken"
        )
        fields = [
            col(f"field{names.index(_normalize_column_name(column))}").alias(column)
            for column in columns
        ]
        file_path = col("_metadata.file_path")
        return df.filter(file_path.isin(self.files)).select(
            *fields, file_path.alias("file"), "broken"
        )


def find_layouts(spark: SparkSession, path: str) -> list[CsvLayout]:
    """Group the files at or under `path` by header. Only file paths and headers are collected to the driver."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    numbered = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
    )
    # Alongside `collect_set`, Spark uses object hash aggregation and keeps one line per file. On its own, `min_by` over
    # a string column would sort all lines.
    first_line = min_by("value", "place").alias("header")
    file_paths = collect_set("file_path").alias("files")
    headers = numbered.groupBy("file_path").agg(first_line, file_paths)
    header_groups = (
        headers.groupBy("header")
        .agg(sort_array(flatten(collect_list("files"))))
        .collect()
    )
    return [CsvLayout(path, header, files) for header, files in sorted(header_groups)]


def load_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files by column position, ignoring header names. A malformed record fails the job."""
    return _create_csv_reader(spark).csv(path, schema, mode="FAILFAST")


def load_by_header(
    spark: SparkSession, path: str, schema: StructType, or_by_position: bool = False
) -> DataFrame:
    """Read the columns of `schema`, resolving them against each file's header. A type mismatch fails the job.

    A column missing from a header is an error. With `or_by_position`, the files are read by position instead,
    provided that every recognised column name is in its expected position.
    """
    layouts = find_layouts(spark, path)
    incomplete = [layout for layout in layouts if layout.missing(schema.names)]
    if not layouts or (
        incomplete
        and or_by_position
        and all(layout.keeps_order(schema.names) for layout in layouts)
    ):
        return load_csv(spark, path, schema)
    if incomplete:
        raise SchemaMismatchError(
            f"{incomplete[0].files[0]} has no column {', '.join(incomplete[0].missing(schema.names))}"
        )
    raw_df = union_all(layout.read(spark, schema.names) for layout in layouts)
    return raw_df.select(
        *[
            parse_strict(field.name, field.dataType.simpleString()).alias(field.name)
            for field in schema
        ]
    )


def load_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, inferring the schema. Inference requires an extra pass over the data."""
    return spark.read.csv(
        path, inferSchema=True, enforceSchema=False, multiLine=True, **_CSV_OPTIONS
    )


def write_export(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` to a new folder as CSV files with headers."""
    writer = df.write.partitionBy(*partition_by).options(lineSep="\n", **_CSV_OPTIONS)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_export` losslessly."""
    return _create_csv_reader(spark, ends_with_lf=True).csv(
        path, schema, mode="FAILFAST"
    )


def _create_csv_reader(
    spark: SparkSession, ends_with_lf: bool = False
) -> DataFrameReader:
    """Create a multiline CSV reader.

    An explicit line separator preserves line breaks inside values. An auto-detected one is normalised to LF there too.
    """
    reader = spark.read.options(
        multiLine=True, nullValue=_SENTINEL_VALUE, **_CSV_OPTIONS
    )
    return reader.option("lineSep", "\n") if ends_with_lf else reader


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\s_﻿]", "", name).lower()
