"""Laboratory jobs: worklists, random samples, treatment costs and trends."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
    trunc,
    unix_date,
    when,
)

from wardflow.functions.columns import all_not_null
from wardflow.functions.dates import month_label, week_start
from wardflow.functions.draws import DEFAULT_SEED
from wardflow.functions.text import UNKNOWN_LABEL
from wardflow.operators.counting import sum_by, with_subtotals
from wardflow.operators.joins import lookup_join
from wardflow.operators.numbering import add_row_number
from wardflow.operators.selection import (
    sample_k_per_key,
    sample_one_per_key,
    pages,
    sample_n,
)
from wardflow.plans.views import (
    filter_conclusive_tests,
    filter_positive_tests,
    read_departments,
    get_treatable_tests,
)
from wardflow.sources.inputs import read_input, read_timestamped_feed
from wardflow.sources.tables import Table, resolve_output_folder

# 2^14 registers: sketches of at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
DELAY_PERCENTILES = (50, 90, 99)
# The relative rank error of each percentile is at most 1 / accuracy.
DELAY_PERCENTILE_ACCURACY = 2000
ALERT_Z_THRESHOLD = 3
ALERT_MIN_POSITIVES = 3


def number_lab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to distinct lab tests, ordered by date (nulls last) and then by ID."""
    tests = read_input(spark, data_dir, "lab_tests").select("t_id", "test_date")
    return add_row_number(
        tests, [isnull("test_date"), "test_date", "t_id"], "row_no", distinct=True
    )


def page_positive_tests(
    spark: SparkSession,
    data_dir: str,
    first_page: int = 1,
    n_pages: int = 2,
    page_size: int = 500,
) -> DataFrame:
    """Return the requested pages of the positive test worklist, oldest first."""
    tests = filter_positive_tests(read_input(spark, data_dir, "lab_tests")).select(
        "t_id", "p_id", "d_id", "test_date"
    )
    return pages(
        tests,
        [isnull("test_date"), "test_date", "t_id"],
        page_size,
        first_page,
        n_pages,
    )


def sample_positive_tests(
    spark: SparkSession, data_dir: str, n: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample `n` positive tests for manual review."""
    tests = filter_positive_tests(read_input(spark, data_dir, "lab_tests")).select(
        "t_id", "p_id", "l_id", "test_date"
    )
    return sample_n(tests, "t_id", n, seed, "pick_no").select("pick_no", *tests.columns)


def sample_tests_per_doctor(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample up to `k` lab tests per doctor, regardless of workload skew."""
    tests = (
        read_input(spark, data_dir, "lab_tests")
        .select("d_id", "t_id", "p_id")
        .filter(all_not_null("d_id"))
        .distinct()
    )
    test_counts = tests.groupBy("d_id").agg(count("*").alias("n_tests"))
    sampled = sample_k_per_key(tests, "d_id", "t_id", k, "doctor.sample", seed)
    return sampled.join(test_counts, "d_id").select(
        "d_id", "slot", "n_tests", "t_id", "p_id"
    )


def sample_positive_per_patient(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample one positive test per patient, so that frequently tested patients are not overrepresented."""
    tests = filter_positive_tests(read_input(spark, data_dir, "lab_tests")).select(
        "p_id", "t_id", "d_id", "l_id", "test_date"
    )
    return sample_one_per_key(
        tests.filter(all_not_null("p_id")), "p_id", "t_id", "patient.sample", seed
    )


def treatment_cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the prescription costs of positive tests by ordering department and month, with a running total."""
    positives = filter_positive_tests(read_input(spark, data_dir, "lab_tests")).filter(
        all_not_null("test_date")
    )
    tests = positives.select(
        "t_id", "d_id", "l_id", trunc("test_date", "month").alias("month")
    )
    prices = get_treatable_tests(read_input(spark, data_dir, "test_catalog")).select(
        "l_id", "price"
    )
    priced_tests = lookup_join(tests, prices, "l_id", "inner").distinct()
    per_doctor = priced_tests.groupBy("d_id", "month").agg(
        count("*").alias("n"), F.sum("price").alias("cost")
    )
    with_department = per_doctor.join(
        read_departments(spark, data_dir, "doctors"), "d_id", "left"
    )
    monthly_costs = sum_by(
        with_department.fillna(UNKNOWN_LABEL, "department"),
        ["department", "month"],
        ["n", "cost"],
    )
    running_total = F.sum("cost").over(
        Window.partitionBy("department").orderBy("month")
    )
    return monthly_costs.select(
        "department",
        month_label("month").alias("test_month"),
        "n",
        "cost",
        running_total.alias("cost_to_date"),
    )


def rolling_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily result counts and the rolling seven-day positivity rate per test code, for disease surveillance.

    Catalog entries with the same LOINC code are pooled, and only Positive and Negative results are counted.
    """
    daily_counts = _count_daily_results(spark, data_dir)
    window_7d = (
        Window.partitionBy("loinc").orderBy(unix_date("test_date")).rangeBetween(-6, 0)
    )
    rolling = daily_counts.withColumns(
        {f"{name}_7d": F.sum(name).over(window_7d) for name in ("n", "positive")}
    )
    return rolling.withColumn("rate_7d", col("positive_7d") / col("n_7d"))


def positivity_alerts(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, guard_days: int = 2
) -> DataFrame:
    """Flag possible outbreaks: days on which a test code had far more positives than its baseline rate predicts.

    The baseline covers the preceding `baseline_days` days, excluding the last `guard_days` so that an outbreak's onset
    does not inflate it. `z` is the excess in binomial standard errors. `alert` requires z >= 3 and at least 3 positives.
    """
    baseline = Window.partitionBy("loinc").orderBy(unix_date("test_date"))
    baseline = baseline.rangeBetween(-baseline_days, -guard_days - 1)
    n = col("n")
    positive = col("positive")
    n_baseline = F.sum("n").over(baseline)
    # A pseudocount of 0.5 per outcome avoids rates of 0 and 1. The last variance factor covers the rate's sampling error.
    rate = (F.sum(positive).over(baseline) + 0.5) / (n_baseline + 1)
    z = (positive - n * rate) / sqrt(n * rate * (1 - rate) * (1 + n / n_baseline))
    scored = _count_daily_results(spark, data_dir).withColumns(
        {"expected": n * rate, "z": z}
    )
    return scored.withColumn(
        "alert",
        (
            (col("z") >= ALERT_Z_THRESHOLD) & (positive >= ALERT_MIN_POSITIVES)
        ).eqNullSafe(True),
    )


def care_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the care funnel per test code: the number of patients tested, positive, treated, retested and cleared.

    Each step is a subset of the previous one. Treated means any drug was dispensed for that code, retested means there
    is a test after the date of the first positive, and cleared means the latest test is negative. Only dated tests
    whose result is exactly Positive or Negative are counted.
    """
    case_key = ["p_id", "loinc"]
    conclusive = filter_conclusive_tests(
        read_input(spark, data_dir, "lab_tests")
    ).filter(all_not_null("p_id", "test_date"))
    codes = (
        read_input(spark, data_dir, "test_catalog")
        .select("l_id", "loinc")
        .filter(all_not_null("loinc"))
    )
    tests = lookup_join(
        conclusive.select("t_id", "p_id", "l_id", "test_date", "is_positive"),
        codes,
        "l_id",
        "inner",
    )
    cases = tests.groupBy(case_key).agg(
        F.min(when(col("is_positive"), col("test_date"))).alias("first_positive"),
        F.max(struct("test_date", "t_id", "is_positive")).alias("latest"),
    )
    treated = (
        read_input(spark, data_dir, "drugs")
        .select(*case_key, lit(True).alias("has_drug"))
        .distinct()
    )
    steps = {
        "n_tested": lit(True),
        "n_positive": isnotnull("first_positive"),
        "n_treated": isnotnull("has_drug"),
        "n_retested": col("latest.test_date") > col("first_positive"),
        "n_cleared": ~col("latest.is_positive"),
    }
    counts = [
        count_if(condition).alias(name)
        for name, condition in zip(steps, accumulate(steps.values(), and_))
    ]
    return cases.join(treated, case_key, "left").groupBy("loinc").agg(*counts)


def approx_patients_tested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct patients tested per ordering department and week, with all subtotals.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. One sketch per department and week is
    stored in the `patient_sketches` table, and all totals are computed from those without rescanning the tests.
    """
    lab_tests = read_input(spark, data_dir, "lab_tests").filter(
        all_not_null("p_id", "test_date")
    )
    tests = lab_tests.select(
        "t_id", "p_id", "d_id", week_start("test_date").alias("week_start")
    )
    enriched = lookup_join(
        tests, read_departments(spark, data_dir, "doctors"), "d_id"
    ).fillna(UNKNOWN_LABEL, "department")
    dimensions = ["department", "week_start"]
    sketches = enriched.groupBy(dimensions).agg(
        hll_sketch_agg("p_id", HLL_PRECISION).alias("patients")
    )
    stored = (
        Table(resolve_output_folder(spark, output_dir) / "patient_sketches")
        .replace(sketches)
        .read()
    )
    estimate = hll_sketch_estimate(hll_union_agg("patients")).alias("n_patients")
    return with_subtotals(
        stored.withColumn("week_start", col("week_start").cast("string")),
        dimensions,
        estimate,
    )


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay percentiles per catalog test, in hours from the start of `test_date` to `recorded_at`.

    Each estimate is an observed delay, not interpolated. Results recorded before their test date have a negative delay.
    """
    feed = read_timestamped_feed(spark, data_dir, "lab_tests").filter(
        all_not_null("l_id", "test_date")
    )
    tests = feed.selectExpr(
        "t_id", "l_id", "recorded_at - CAST(test_date AS timestamp_ntz) AS delay"
    ).distinct()
    delays = percentile_approx(
        "delay", [pct / 100 for pct in DELAY_PERCENTILES], DELAY_PERCENTILE_ACCURACY
    )
    summary = tests.groupBy("l_id").agg(count("*").alias("n"), delays.alias("delay"))
    percentiles = summary.withColumn("pct", lit(list(DELAY_PERCENTILES)))
    return percentiles.select(
        "l_id", "n", inline(arrays_zip("pct", "delay"))
    ).selectExpr(
        "l_id",
        "pct",
        "n",
        "double(CAST(delay AS decimal(20, 6))) / 3600 AS delay_hours",
    )


def _count_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conclusive results (`n`) and positive results (`positive`) per `loinc` and `test_date`."""
    conclusive = filter_conclusive_tests(
        read_input(spark, data_dir, "lab_tests")
    ).filter(all_not_null("test_date"))
    tests = conclusive.select("t_id", "l_id", "test_date", "is_positive").distinct()
    counts = count("*").alias("n"), count_if("is_positive").alias("positive")
    per_catalog_entry = tests.groupBy("l_id", "test_date").agg(*counts)
    codes = (
        read_input(spark, data_dir, "test_catalog")
        .select("l_id", "loinc")
        .filter(all_not_null("loinc"))
    )
    return sum_by(
        per_catalog_entry.join(codes, "l_id"), ["loinc", "test_date"], ["n", "positive"]
    )
