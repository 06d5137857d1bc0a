"""Streaming jobs that process lab results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, struct
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.columns import all_not_null
from wardflow.operators.joins import union_all
from wardflow.plans.views import (
    filter_conclusive_tests,
    filter_positive_tests,
    result_count_aggregates,
    get_treatable_tests,
    select_non_null_departments,
)
from wardflow.sources.deliveries import add_line_numbers, parse_lines, refused_lines
from wardflow.sources.files import Folder
from wardflow.sources.schema import LAB_TESTS
from wardflow.sources.tables import Table, get_quarantine_table
from wardflow.streaming.runner import (
    append_sink,
    deduplicate_stream,
    aggregate_sink,
    start,
    upsert_sink,
)


def count_results(
    lab_tests: DataFrame, patients: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain the `live_results` table: positive and negative result counts per patient department."""
    last_recorded_at = F.max("last_recorded_at").alias("last_recorded_at")

    def count_by_patient(batch: DataFrame) -> DataFrame:
        counts_df = batch.groupBy("p_id").agg(
            *result_count_aggregates(), F.max("recorded_at").alias("last_recorded_at")
        )
        return counts_df.join(select_non_null_departments(patients), "p_id").drop(
            "p_id"
        )

    def sum_by_department(counts_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(column).alias(column) for column in ("positive", "negative")]
        return counts_df.groupBy("department").agg(*sum_exprs, last_recorded_at)

    results_df = deduplicate_stream(
        filter_conclusive_tests(lab_tests).select(
            "t_id", "p_id", "is_positive", "recorded_at"
        )
    )
    return start(
        results_df,
        [
            aggregate_sink(
                Table(output / "live_results"), count_by_patient, sum_by_department
            )
        ],
        every,
    )


def order_drugs(
    lab_tests: DataFrame, catalog: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Append one order to the `drug_orders` table for each positive result of a treatable test."""
    orders_df = filter_positive_tests(lab_tests).join(
        get_treatable_tests(catalog), "l_id"
    )
    deduplicated_df = deduplicate_stream(
        orders_df.select("t_id", "p_id", "drug_name", "ndc_code", "recorded_at")
    )
    return start(deduplicated_df, [append_sink(Table(output / "drug_orders"))], every)


def track_latest_results(
    lab_tests: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain the `latest_results` table: the latest result per patient and test, and whether any was positive.

    A max aggregate is unaffected by duplicates and arrival order, so no deduplication state is needed.
    """
    key_columns = ["p_id", "l_id"]
    results_df = filter_conclusive_tests(lab_tests).filter(
        all_not_null(*key_columns, "test_date")
    )
    latest_result = F.max(
        struct("test_date", "recorded_at", "t_id", "test_result")
    ).alias("newest")
    aggregated_df = results_df.groupBy(key_columns).agg(
        latest_result, bool_or("is_positive").alias("ever_positive")
    )
    latest_df = aggregated_df.select(
        *key_columns,
        "newest.t_id",
        "newest.test_date",
        "newest.test_result",
        "ever_positive"
    )
    return start(
        latest_df, [upsert_sink(Table(output / "latest_results"), key_columns)], every
    )


def ingest_result_files(
    files: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Ingest each lab result file from `read_csv_lines_stream` once into `lab_landing`, quarantining invalid lines.

    Types and lengths are validated. Keys are not, and duplicate lines are not removed.
    """

    def select_valid_lines(lines_df: DataFrame) -> DataFrame:
        return lines_df.filter("reason IS NULL").select(
            "file_id", "line_no", *LAB_TESTS.columns
        )

    sinks = [
        append_sink(Table(output / "lab_landing"), select_valid_lines),
        append_sink(get_quarantine_table(output, "lab_landing"), refused_lines),
    ]
    return start(
        files,
        sinks,
        every,
        prepare=lambda batch: parse_lines(add_line_numbers(batch), LAB_TESTS),
    )


def summarise_ingested_files(output: Folder) -> DataFrame:
    """Return loaded and rejected line counts and the test date range for each file processed by `ingest_result_files`."""
    lines_df = union_all(
        [
            Table(output / "lab_landing").read(),
            get_quarantine_table(output, "lab_landing").read(),
        ]
    )
    return lines_df.groupBy("file_id").agg(
        count("t_id").alias("n_loaded"),
        count("reason").alias("n_rejected"),
        F.min("test_date").alias("first_date"),
        F.max("test_date").alias("last_date"),
    )
