"""Hospital stay reports: admission counts, length of stay, wait times and readmissions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    least,
    lit,
    min_by,
    month,
    percentile,
    product,
    struct,
    trunc,
    year,
)

from wardflow.functions.columns import all_not_null
from wardflow.functions.dates import REPORTING_QUARTER, clamp_stay, month_label
from wardflow.functions.text import UNKNOWN_LABEL
from wardflow.operators.intervals import END_COL, START_COL, stay_length
from wardflow.operators.joins import lookup_join, join_nearest_event
from wardflow.plans.policy import DEFAULT_POLICY, CarePolicy
from wardflow.plans.views import (
    filter_positive_tests,
    read_admissions,
    read_departments,
    read_stays,
)
from wardflow.sources.inputs import read_input

READMISSION_DAYS = 30
PROMPT_ADMISSION_DAYS = 1


def clamp_stays(
    spark: SparkSession, data_dir: str, policy: CarePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Clamp stays to the reporting quarter and a six-day maximum, closing out those that start in its last week."""
    return _clamp_stay_dates(read_stays(spark, data_dir), policy, "close_out").drop(
        "outside_period"
    )


def clamp_stays_strictly(
    spark: SparkSession, data_dir: str, policy: CarePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Clamp stays to the reporting quarter and a six-day maximum, without extending any or leaving dates reversed.

    A stay entirely outside the quarter is flagged `outside_period` and becomes a zero-day stay at the quarter
    boundary. It should be excluded from counts.
    """
    return _clamp_stay_dates(read_stays(spark, data_dir), policy, "strict").drop(
        "reversed"
    )


def monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions and patients per department and month, with the change from the previous calendar month.

    Admissions whose patient is unknown or has no department are counted under `(unknown)`.
    """
    admissions = read_admissions(spark, data_dir)
    patient_counts = admissions.groupBy(
        "p_id", trunc(START_COL, "month").alias("month")
    ).count()
    with_department = patient_counts.join(
        read_departments(spark, data_dir, "patients"), "p_id", "left"
    )
    monthly_counts = (
        with_department.fillna(UNKNOWN_LABEL, "department")
        .groupBy("department", "month")
        .agg(F.sum("count").alias("n"), count("p_id").alias("n_patients"))
    )
    month_index = year("month") * 12 + month("month")
    prev_month_window = (
        Window.partitionBy("department").orderBy(month_index).rangeBetween(-1, -1)
    )
    change = col("n") - coalesce(F.sum("n").over(prev_month_window), lit(0))
    return monthly_counts.select(
        "department",
        month_label("month").alias("admission_month"),
        "n",
        "n_patients",
        change.alias("n_change"),
    )


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise length of stay per patient department, with exact percentiles. Negative lengths are excluded."""
    stays = (
        read_stays(spark, data_dir)
        .select("a_id", "p_id", stay_length().alias("days"))
        .filter("days >= 0")
    )
    with_department = lookup_join(
        stays, read_departments(spark, data_dir, "patients"), "p_id"
    ).fillna(UNKNOWN_LABEL, "department")
    # Lengths are whole days, so their frequency table is small and gives exact percentiles.
    frequencies = with_department.groupBy("department", "days").count()
    return frequencies.groupBy("department").agg(
        F.sum("count").alias("n"),
        (F.sum(col("days") * col("count")) / F.sum("count")).alias("mean_days"),
        percentile("days", 0.5, col("count")).alias("median_days"),
        percentile("days", 0.9, col("count")).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def first_admission_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's earliest admission and total admission count."""
    admissions = read_admissions(spark, data_dir).filter(all_not_null("p_id"))
    first_admission = min_by(
        struct("a_id", START_COL, "d_id", "n_id", "room_id"), struct(START_COL, "a_id")
    )
    patients = admissions.groupBy("p_id").agg(
        first_admission.alias("first"), count("*").alias("n_admissions")
    )
    return patients.select("p_id", "first.*", "n_admissions")


def readmissions_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each stay that is followed by a readmission within 30 days of discharge.

    Overlapping stays and transfers on the day of discharge are not readmissions.
    """
    stays = (
        read_stays(spark, data_dir)
        .filter(stay_length() >= 0)
        .filter(all_not_null("p_id"))
    )
    admissions = stays.selectExpr(
        "p_id", f"{START_COL} AS event_day", "a_id AS event_id"
    )
    with_next_admission = join_nearest_event(
        stays.select("a_id", "p_id", END_COL), admissions, "p_id", END_COL, "after"
    )
    gap_days = datediff("event_day", END_COL)
    return with_next_admission.select(
        "a_id",
        "p_id",
        col("event_id").alias("next_a_id"),
        gap_days.alias("gap_days"),
        coalesce(gap_days <= READMISSION_DAYS, lit(False)).alias("readmitted"),
    )


def time_to_readmission(
    spark: SparkSession, data_dir: str, observed_until: date = REPORTING_QUARTER.last
) -> DataFrame:
    """Estimate the cumulative readmission probability by days since discharge, per patient department.

    A naive rate would count recent discharges as never readmitted, so this uses the Kaplan-Meier estimator with stays
    right-censored at `observed_until`. Returns one row per department and day with a readmission or censoring event.
    """
    stays = read_stays(spark, data_dir).filter(
        all_not_null("p_id") & (stay_length() >= 0) & (col(START_COL) <= observed_until)
    )
    admissions = stays.selectExpr(
        "p_id", f"{START_COL} AS event_day", "a_id AS event_id"
    )
    discharges = (
        stays.filter(col(END_COL) < observed_until).groupBy("p_id", END_COL).count()
    )
    with_department = discharges.join(
        read_departments(spark, data_dir, "patients"), "p_id", "left"
    )
    with_next_admission = join_nearest_event(
        with_department.fillna(UNKNOWN_LABEL, "department"),
        admissions,
        "p_id",
        END_COL,
        "after",
        few_per_key=True,
    )
    days = datediff(coalesce("event_day", lit(observed_until)), END_COL).alias("days")
    event_counts = with_next_admission.groupBy("department", days).agg(
        F.sum("count").alias("n_exits"),
        F.sum(expr("if(event_day IS NULL, 0, count)")).alias("n_readmitted"),
    )
    department_window = Window.partitionBy("department")
    n_readmitted = col("n_readmitted")
    at_risk = event_counts.withColumn(
        "n_at_risk", F.sum("n_exits").over(department_window.orderBy(desc("days")))
    )
    survival_prob = product(1 - n_readmitted / col("n_at_risk")).over(
        department_window.orderBy("days")
    )
    return at_risk.select(
        "department",
        "days",
        "n_at_risk",
        n_readmitted,
        (col("n_exits") - n_readmitted).alias("n_censored"),
        (1 - survival_prob).alias("readmitted_share"),
    )


def wait_for_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each admission to the patient's latest positive test on or before it, and compute the wait in days.

    An admission is `prompt` if it occurred on the day of the test or the day after.
    """
    admissions = (
        read_admissions(spark, data_dir)
        .select("a_id", "p_id", START_COL)
        .filter(all_not_null("p_id"))
    )
    positive_tests = filter_positive_tests(read_input(spark, data_dir, "lab_tests"))
    test_events = positive_tests.selectExpr(
        "p_id", "test_date AS event_day", "t_id AS event_id"
    )
    wait_days = datediff(START_COL, "event_day")
    return join_nearest_event(
        admissions, test_events, "p_id", START_COL, "on_or_before"
    ).select(
        "a_id",
        "p_id",
        col("event_id").alias("t_id"),
        wait_days.alias("wait_days"),
        coalesce(wait_days <= PROMPT_ADMISSION_DAYS, lit(False)).alias("prompt"),
    )


def continuity_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each doctor's share of admissions where they had tested the patient on or before the admission date."""
    join_keys = ["p_id", "d_id"]
    first_tests = (
        read_input(spark, data_dir, "lab_tests")
        .groupBy(join_keys)
        .agg(F.min("test_date").alias("first_test"))
    )
    admissions = (
        read_admissions(spark, data_dir)
        .select("a_id", *join_keys, START_COL)
        .filter(all_not_null(*join_keys))
    )
    counts = (
        lookup_join(admissions, first_tests, join_keys)
        .groupBy("d_id")
        .agg(
            count("*").alias("n_admissions"),
            count_if(col("first_test") <= col(START_COL)).alias("n_tested"),
        )
    )
    return counts.withColumn("continuity", col("n_tested") / col("n_admissions"))


def _clamp_stay_dates(stays: DataFrame, policy: CarePolicy, mode: str) -> DataFrame:
    period = policy.period
    clamped_start, clamped_end = clamp_stay(
        START_COL, END_COL, period, policy.max_stay_days, mode
    )
    return stays.select(
        "a_id",
        clamped_start.alias(START_COL),
        clamped_end.alias(END_COL),
        ((clamped_start != col(START_COL)) | (clamped_end != col(END_COL))).alias(
            "changed"
        ),
        (clamped_end < clamped_start).alias("reversed"),
        (
            (greatest(START_COL, END_COL) < period.first)
            | (least(START_COL, END_COL) > period.last)
        ).alias("outside_period"),
    )
