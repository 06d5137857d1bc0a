"""Table maintenance jobs: cleaning, export, denormalization and incremental refresh."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    map_keys,
    map_values,
    struct,
    to_date,
    trunc,
    try_element_at,
)

from wardflow.concurrency import run_concurrently
from wardflow.functions.columns import all_not_null
from wardflow.functions.dates import month_label
from wardflow.functions.text import clean_text
from wardflow.operators.joins import lookup_join, union_all
from wardflow.operators.skew import KeySample
from wardflow.plans.policy import NEGATIVE, POSITIVE
from wardflow.plans.views import select_deduplicated
from wardflow.sources.csv_files import read_export, write_export
from wardflow.sources.editions import new_edition
from wardflow.sources.files import Folder
from wardflow.sources.inputs import (
    read_verified_inputs,
    read_dimension,
    read_input,
    read_timestamped_feed,
)
from wardflow.sources.schema import (
    DIMENSIONS,
    HISTORY,
    LAB_TESTS,
    RECORDED_FACTS,
    TableSpec,
)
from wardflow.sources.scratch import Staging
from wardflow.sources.tables import Table, resolve_output_folder

_DAILY_KEY = ["test_date", "l_id"]
_DAILY_COUNT_COLUMNS = ["n", "positive", "negative"]
_DAILY_RESULTS_SCHEMA = (
    "test_date date, l_id bigint, n bigint, positive bigint, negative bigint, last_increment string, "
    "by_increment map<string, struct<n: bigint, positive: bigint, negative: bigint>>"
)
_TEST_MONTH_EXPR = "date_format(test_date, 'yyyy-MM')"


class IncompleteExportError(RuntimeError):
    """Raised when the row count read back from an export differs from the row count written."""


def clean_departments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five dimension tables and normalize their department names so that they match across tables.

    Returns each row's stored department and a `changed` flag.
    """
    output = resolve_output_folder(spark, output_dir)

    def clean_table(spec: TableSpec) -> DataFrame:
        table = Table(output / spec.name).replace(
            read_input(spark, data_dir, spec.name)
        )
        before = table.read().select(spec.key, col("department").alias("before"))
        after = table.update_column("department", clean_text("department")).read()
        return after.join(before, spec.key).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            "department",
            "department IS DISTINCT FROM before AS changed",
        )

    return union_all(
        run_concurrently(spark, [partial(clean_table, spec) for spec in DIMENSIONS])
    )


def export_tables(
    inputs: Mapping[str, DataFrame], specs: Sequence[TableSpec], output: Folder
) -> Folder:
    """Deduplicate each input, export it as a folder of CSV files, and return the folder of the new edition.

    The previous edition is replaced only if every table passes a read-back row count check. Jobs can use `output` as
    their input folder.
    """

    def export_table(spec: TableSpec, folder: Folder) -> None:
        df = select_deduplicated(inputs[spec.name], spec.columns)
        observation = Observation()
        write_export(df.observe(observation, count("*").alias("n")), folder.path)
        n_read = read_export(output.spark, folder.path, df.schema).count()
        if n_read != observation.get["n"]:
            raise IncompleteExportError(
                f"{spec.name}: wrote {observation.get['n']} rows, but read back {n_read}"
            )

    with new_edition(output) as edition:
        run_concurrently(
            output.spark,
            [partial(export_table, spec, edition / spec.name) for spec in specs],
        )
    return edition


def export_fact_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the fact tables losslessly as folders of CSV files with headers.

    The previous export is replaced only if every table passes a read-back row count check. Returns the patient history
    as read back from the export.
    """
    inputs = read_verified_inputs(
        spark, data_dir, [spec.name for spec in RECORDED_FACTS]
    )
    edition = export_tables(
        inputs, RECORDED_FACTS, resolve_output_folder(spark, output_dir)
    )
    return read_export(spark, (edition / HISTORY.name).path, HISTORY.ddl)


def enrich_lab_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of lab tests with patient, doctor and catalog attributes, for use by dashboards."""
    tests = read_input(spark, data_dir, "lab_tests")
    dimension_columns = {
        "patients": ["p_id", "age", "gender", "department AS patient_department"],
        "doctors": ["d_id", "department AS doctor_department"],
        "test_catalog": ["l_id", "loinc", "test_name"],
    }
    wide = tests.select(LAB_TESTS.columns).distinct()
    sample = KeySample(tests, *LAB_TESTS.foreign_keys)
    for name, columns in dimension_columns.items():
        wide = lookup_join(
            wide,
            read_dimension(spark, data_dir, name).selectExpr(columns),
            columns[0],
            sample_from=sample,
        )
    fact_columns = ["t_id", "p_id", "d_id", "test_date", "test_result"]
    reordered = wide.select(*fact_columns, *wide.drop(*LAB_TESTS.columns).columns)
    return (
        Table(resolve_output_folder(spark, output_dir) / "lab_tests_wide")
        .replace(reordered)
        .read()
    )


def refresh_daily_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through_month: str | None = None,
) -> DataFrame:
    """Incrementally refresh the table of lab result counts per day and test, one `recorded_at` month at a time.

    Each month is upserted together with a checkpoint of its source row count. If that count grows, the month is
    reprocessed and its earlier counts are replaced. A late-arriving record updates the row for its test date. The table
    is partitioned by test month, and only the affected partitions and rows are read and written. Months after
    `through_month` (yyyy-MM) are deferred to a later run.
    """
    table = Table(
        resolve_output_folder(spark, output_dir) / "daily_results",
        partition_by=_TEST_MONTH_EXPR,
    )
    if not table.exists():
        table.create(_DAILY_RESULTS_SCHEMA)

    feed = read_timestamped_feed(spark, data_dir, "lab_tests")
    checkpoint = dict(table.notes.get("increments", {}))
    row_counts = (
        feed.groupBy(_recorded_month())
        .count()
        .select(month_label("entered"), "count")
        .collect()
    )
    pending = {
        month: n
        for month, n in sorted(row_counts)
        if n > checkpoint.get(month, 0) and month <= (through_month or month)
    }
    if pending:
        with Staging(spark) as stage:
            increments = stage(
                _count_increments(
                    feed.filter(col("recorded_at") >= _month_start(min(pending)))
                )
            )
            partitions = dict(
                increments.groupBy("last_increment")
                .agg(collect_set(expr(_TEST_MONTH_EXPR)))
                .collect()
            )
            for month, n_rows in pending.items():
                increment = increments.filter(col("last_increment") == month)
                checkpoint[month] = n_rows
                changes = _changed_rows(
                    increment, table.read(partitions.get(month, []))
                )
                table.upsert(changes, _DAILY_KEY, notes={"increments": checkpoint})
    return table.read().drop("by_increment")


def _month_start(month: str) -> Column:
    return to_date(lit(month), "yyyy-MM").cast("timestamp_ntz")


def _recorded_month() -> Column:
    return trunc(col("recorded_at").cast("date"), "month").alias("entered")


def _count_increments(feed: DataFrame) -> DataFrame:
    """Count results for all pending months in one pass. Duplicates share `recorded_at`, so they never span months."""
    tests = feed.filter(all_not_null(*_DAILY_KEY)).select(
        "t_id", *_DAILY_KEY, "test_result", _recorded_month()
    )
    counts = (
        tests.distinct()
        .groupBy(*_DAILY_KEY, "entered")
        .agg(
            count("*").alias("n"),
            count_if(col("test_result") == POSITIVE).alias("positive"),
            count_if(col("test_result") == NEGATIVE).alias("negative"),
        )
    )
    return counts.withColumn("last_increment", month_label("entered")).drop("entered")


def _changed_rows(increment: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows that the increment adds or changes, replacing that month's counts and recomputing the totals."""
    month = col("last_increment")
    counts = struct(*_DAILY_COUNT_COLUMNS)
    joined = increment.join(
        stored.select(*_DAILY_KEY, "by_increment"), _DAILY_KEY, "left"
    )
    changed = joined.filter(~try_element_at("by_increment", month).eqNullSafe(counts))
    new_entry = create_map(month, counts)
    other_entries = map_filter("by_increment", lambda key, _: key != month)
    merged = changed.withColumn(
        "by_increment", coalesce(map_concat(other_entries, new_entry), new_entry)
    )

    def sum_increments(name: str) -> Column:
        return aggregate(
            map_values("by_increment")[name],
            lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )

    totals = {name: sum_increments(name) for name in _DAILY_COUNT_COLUMNS}
    return merged.withColumns(
        {**totals, "last_increment": array_max(map_keys("by_increment"))}
    )
