"""Schemas and readers for the raw tables in an input folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.concurrency import run_concurrently
from wardflow.functions.text import clean_text
from wardflow.sources.csv_files import load_by_header
from wardflow.sources.editions import get_current_snapshot, has_snapshot
from wardflow.sources.files import Folder
from wardflow.sources.schema import (
    DIMENSIONS,
    DRUGS,
    HISTORY,
    LAB_TESTS,
    SchemaMismatchError,
    TableSpec,
)
from wardflow.sources.tables import Table

# Unlike the warehouse tables, feeds have an entry timestamp and may contain duplicates, and stay dates are strings.
INPUT_SCHEMAS = {
    **{spec.name: spec.ddl for spec in (*DIMENSIONS, DRUGS)},
    "lab_tests": f"{LAB_TESTS.ddl}, recorded_at timestamp_ntz",
    "patient_history": f"{HISTORY.ddl}, recorded_at timestamp_ntz",
    "admissions": (
        "a_id bigint, p_id bigint, d_id bigint, n_id bigint, room_id bigint, "
        "admission_date string, discharge_date string"
    ),
    "questionnaires": (
        "q_id bigint, p_id bigint, submitted_at timestamp_ntz, sex string, height_cm int, weight_kg int, age int, "
        "q4 string, q5 string, q6 string, q7 string, q8 string, q9 string, q10 array<string>"
    ),
    "tobacco_survey": (
        "response_id bigint, student_id bigint, school_id bigint, survey_year int, cohort string, sex string, "
        "days_used int, nicotine_mg double, sample_weight double"
    ),
    "csv_lines": "file_id bigint, line_no bigint, kind string, line_text string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema, from the first of these sources found in `data_dir`.

    - `name.parquet`, a file or folder.
    - `name.csv`, a well-formed file or folder. Columns are matched by header, or by position if the names differ.
    - `name`, a stored table, so that every report also runs on a built warehouse.
    - A CSV export that contains the table.

    CSV files and warehouse tables have no `recorded_at` timestamp, so it is read as null.
    """
    folder = Folder(spark, data_dir)
    if folder.has(f"{name}.parquet"):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{folder.path}/{name}.parquet"
        )
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    csv_schema = StructType([field for field in schema if field.name != "recorded_at"])
    if folder.has(f"{name}.csv"):
        return load_by_header(
            spark, f"{folder.path}/{name}.csv", csv_schema, or_by_position=True
        ).to(schema)
    if folder.has(name):
        return Table(folder / name).read().to(schema)
    if has_snapshot(folder) and get_current_snapshot(folder).has(name):
        return load_by_header(
            spark, (get_current_snapshot(folder) / name).path, csv_schema
        ).to(schema)
    raise FileNotFoundError(
        f"{folder.path} has no {name}.parquet, {name}.csv, stored table or export of {name}"
    )


def read_timestamped_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed for a job that requires `recorded_at`, and fail if it is null in any row."""
    feed = read_input(spark, data_dir, name)
    if not feed.select("recorded_at").filter("recorded_at IS NULL").isEmpty():
        raise SchemaMismatchError(
            f"{name}: recorded_at is missing, but this job needs the times of entry"
        )
    return feed


def read_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dimension (patients, staff, tests or rooms) with `department` cleaned for use as a join key."""
    return read_input(spark, data_dir, name).withColumn(
        "department", clean_text("department")
    )


def read_parent_tables(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> dict[str, DataFrame]:
    """Read the tables referenced by the foreign keys of `spec`, keyed by name."""
    return {
        parent: read_input(spark, data_dir, parent)
        for parent in spec.foreign_keys.values()
    }


def read_verified_inputs(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Run `read_verified` on several inputs concurrently and return the results keyed by name."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, [partial(read_verified, spark, data_dir, name) for name in names]
            ),
        )
    )


def read_verified(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input and, if it is Parquet, validate that it has all declared columns with the expected types.

    `read_input` avoids the cost of reading the file schema, but silently fills a missing column with nulls.
    """
    folder = Folder(spark, data_dir)
    df = read_input(spark, data_dir, name)
    if not folder.has(f"{name}.parquet"):
        return df
    actual_types = dict(spark.read.parquet(f"{folder.path}/{name}.parquet").dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {data_type}"
        for column, data_type in df.dtypes
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df
