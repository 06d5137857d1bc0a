"""Build the executive dashboard tables, individually or as one atomically published set."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, bround, col, desc, format_string, size

from wardflow.functions.dates import month_label, trimester_label
from wardflow.functions.parsing import try_parse_date
from wardflow.functions.rules import range_label
from wardflow.functions.text import UNKNOWN_LABEL
from wardflow.operators.counting import (
    sum_by,
    value_counts,
    with_percent_of_total,
    with_subtotals,
)
from wardflow.operators.joins import union_all
from wardflow.operators.selection import deduplicate_rows, get_latest_distinct_rows
from wardflow.plans.maintenance import export_tables
from wardflow.plans.views import (
    filter_conclusive_tests,
    result_count_aggregates,
    visit_tags,
    select_non_null_departments,
)
from wardflow.sources.editions import publish_tables, read_published
from wardflow.sources.inputs import read_verified_inputs, read_dimension, read_input
from wardflow.sources.schema import HISTORY, PATIENTS, RECORDED_FACTS
from wardflow.sources.tables import resolve_output_folder

RECENT_NOTES = 10
AGE_BANDS = ((0, 17), (18, 39), (40, 64), (65, 100))
PERIOD_LABELS = {"trimester": trimester_label, "month": month_label}

_RESULT_COLUMNS = ["positive", "negative"]


def build_results_panel(lab_tests: DataFrame, patients: DataFrame) -> DataFrame:
    """Count positive and negative results per patient department, with percentages rounded to one decimal."""
    patient_results = _count_results_per_patient(lab_tests).join(
        select_non_null_departments(patients), "p_id"
    )
    total = col("positive") + col("negative")
    percentages = {
        f"{result}_pct": bround(col(result) * 100 / total, 1)
        for result in _RESULT_COLUMNS
    }
    return sum_by(patient_results, "department", _RESULT_COLUMNS).withColumns(
        percentages
    )


def build_drugs_panel(drugs: DataFrame) -> DataFrame:
    """Return each drug's count, truncated percentage of the total and `name (count)` label, by descending count."""
    drug_counts = with_percent_of_total(value_counts(drugs, "drug_name"), "n", "pct")
    return drug_counts.withColumn(
        "label", format_string("%s (%d)", "drug_name", "n")
    ).orderBy(desc("n"), "drug_name")


def build_recent_notes_panel(history: DataFrame, k: int = RECENT_NOTES) -> DataFrame:
    """Return the `k` most recent notes with their rank (`place`) and visit tags."""
    latest_notes = get_latest_distinct_rows(
        history.select(HISTORY.columns), "note_date", "ph_id", k
    )
    return latest_notes.select(
        "place", *HISTORY.columns, array_join(visit_tags(), " ").alias("tags")
    )


def build_visits_panel(history: DataFrame) -> DataFrame:
    """Count visits grouped by the full note text."""
    return value_counts(
        deduplicate_rows(history.select("ph_id", "note"), "ph_id"), "note"
    )


def build_admissions_panel(
    admissions: DataFrame, period: Literal["trimester", "month"] = "trimester"
) -> DataFrame:
    """Count admissions per period, sorted by period. Rows with unparseable dates are dropped."""
    admission_periods = admissions.select(
        PERIOD_LABELS[period](try_parse_date("admission_date")).alias(period)
    )
    return value_counts(admission_periods, period).orderBy(period)


def results_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative lab results per patient department.

    Only results that exactly match Positive or Negative are counted, and only for known patients with a department.
    """
    return build_results_panel(
        read_input(spark, data_dir, "lab_tests"),
        read_input(spark, data_dir, "patients"),
    )


def drug_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of the total for each dispensed drug."""
    return build_drugs_panel(read_input(spark, data_dir, "drugs"))


def recent_notes(
    spark: SparkSession, data_dir: str, k: int = RECENT_NOTES
) -> DataFrame:
    """List the most recent patient notes with their visit tags."""
    return build_recent_notes_panel(read_input(spark, data_dir, "patient_history"), k)


def visit_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per note text.

    Notes are grouped by exact match, so each free-text note gets its own row. Use `tag_notes` to extract visit types.
    """
    return build_visits_panel(read_input(spark, data_dir, "patient_history"))


def admissions_by_trimester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions in the dashboard's three periods: January, February and all other months."""
    return build_admissions_panel(read_input(spark, data_dir, "admissions"))


def admissions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per calendar month, for data that spans more than the first quarter."""
    return build_admissions_panel(read_input(spark, data_dir, "admissions"), "month")


def tag_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every note with all the visit types it mentions."""
    tagged = read_input(spark, data_dir, "patient_history").select(
        "ph_id", visit_tags().alias("tags")
    )
    # Tag before deduplicating to avoid shuffling the long note texts.
    return tagged.select(
        "ph_id", array_join("tags", " ").alias("tags"), size("tags").alias("n_tags")
    ).distinct()


def results_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lab results by department, gender and age band, with all subtotals, for the dashboard's filters.

    Rolled-up dimensions are labelled `(all)`. `totals` is the grouping id, with bit values 4, 2 and 1 respectively.
    """
    dimensions = ["department", "gender", "age_band"]
    patients = read_dimension(spark, data_dir, "patients").withColumn(
        "age_band", range_label("age", AGE_BANDS)
    )
    patient_results = _count_results_per_patient(
        read_input(spark, data_dir, "lab_tests")
    ).join(patients, "p_id")
    base_counts = sum_by(
        patient_results.fillna(UNKNOWN_LABEL, dimensions), dimensions, _RESULT_COLUMNS
    )
    cube = with_subtotals(
        base_counts,
        dimensions,
        *[F.sum(result).alias(result) for result in _RESULT_COLUMNS],
    )
    return cube.withColumn(
        "positive_rate", col("positive") / (col("positive") + col("negative"))
    )


def publish_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the five dashboard tables and publish them atomically.

    An interrupted refresh leaves the last complete set in place. Returns the published metrics as `panel, label, n`.
    """
    inputs = read_verified_inputs(
        spark,
        data_dir,
        ["lab_tests", "patients", "drugs", "patient_history", "admissions"],
    )
    output = resolve_output_folder(spark, output_dir)
    publish_tables(
        output,
        {
            "results_by_department": build_results_panel(
                inputs["lab_tests"], inputs["patients"]
            ),
            "drug_shares": build_drugs_panel(inputs["drugs"]),
            "recent_notes": build_recent_notes_panel(inputs["patient_history"]),
            "visit_counts": build_visits_panel(inputs["patient_history"]),
            "admissions_by_period": build_admissions_panel(inputs["admissions"]),
        },
    )
    published = read_published(output)

    def select_metrics(panel: str, table: str, label: str, n: str) -> DataFrame:
        return published[table].selectExpr(
            f"'{panel}' AS panel", f"string({label}) AS label", f"bigint({n}) AS n"
        )

    panels = [
        select_metrics(
            "positive", "results_by_department", label="department", n="positive"
        ),
        select_metrics(
            "negative", "results_by_department", label="department", n="negative"
        ),
        select_metrics("drugs", "drug_shares", label="drug_name", n="n"),
        select_metrics("recent", "recent_notes", label="ph_id", n="place"),
        select_metrics("visits", "visit_counts", label="note", n="n"),
        select_metrics("admissions", "admissions_by_period", label="trimester", n="n"),
    ]
    return union_all(panels).filter("n > 0")


def dashboard_from_export(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the patient and fact tables to CSV, then publish the dashboard using only the exported files.

    The metrics match those of `publish_dashboard`, which shows that the export is sufficient to rebuild the dashboard.
    """
    specs = (PATIENTS, *RECORDED_FACTS)
    export_folder = resolve_output_folder(spark, export_dir)
    export_tables(
        read_verified_inputs(spark, data_dir, [spec.name for spec in specs]),
        specs,
        export_folder,
    )
    return publish_dashboard(spark, export_folder.path, output_dir)


def _count_results_per_patient(lab_tests: DataFrame) -> DataFrame:
    """Pre-aggregate results to one row per patient, so placeholder patients with many tests do not skew the join."""
    tests = deduplicate_rows(
        filter_conclusive_tests(lab_tests).select("t_id", "p_id", "is_positive"), "t_id"
    )
    return tests.groupBy("p_id").agg(*result_count_aggregates())
