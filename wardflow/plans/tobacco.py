"""Analyses of tobacco use among middle and high school students, based on an annual school survey."""

from math import exp

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    try_divide,
    when,
)

from wardflow.functions.columns import all_not_null
from wardflow.functions.draws import DEFAULT_SEED
from wardflow.functions.rules import first_match
from wardflow.functions.text import UNKNOWN_LABEL
from wardflow.operators.cohorts import (
    bootstrap_means,
    mann_whitney,
    one_way_anova,
    pairwise_t_tests,
    trend,
)
from wardflow.operators.counting import sum_by
from wardflow.operators.joins import union_all
from wardflow.operators.regression import fit_logistic
from wardflow.sources.editions import publish_tables, read_published
from wardflow.sources.inputs import read_verified_inputs, read_input
from wardflow.sources.scratch import Staging
from wardflow.sources.tables import resolve_output_folder

MIDDLE_SCHOOL = "Middle School"
HIGH_SCHOOL = "High School"
FIRST_YEAR = 2010
LAST_YEAR = 2017
SIGNIFICANCE_LEVEL = 0.05


def tobacco_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on the raw responses and atomically publish its exclusions, trend table and significance tests.

    The responses are scanned once to build a frequency table, from which all results are derived.
    Returns the results of the four tests.
    """
    responses = read_verified_inputs(spark, data_dir, ["tobacco_survey"])[
        "tobacco_survey"
    ]
    year = col("survey_year")
    exclusion_reason = first_match(
        [
            (isnull("days_used"), "days_used_missing"),
            (~_has_valid_days_used(), "days_used_out_of_range"),
            (isnull("cohort") | ~_in_school_cohort(), "other_cohort"),
            (~year.between(FIRST_YEAR, LAST_YEAR), "other_year"),
        ]
    )
    output = resolve_output_folder(spark, output_dir)
    with Staging(spark) as stage:
        grouped = responses.groupBy(
            exclusion_reason.alias("reason"), "cohort", "survey_year", "days_used"
        )
        frequencies = stage(grouped.agg(count("*").alias("n_rows")))
        included = frequencies.filter("reason IS NULL")

        def run_mann_whitney(in_group_a: Column, in_group_b: Column) -> DataFrame:
            result = mann_whitney(
                included,
                "days_used",
                in_group_a,
                in_group_b,
                frequency="n_rows",
                few_values=True,
            )
            return result.selectExpr(
                "n1 + n2 AS n", "if(z IS NULL, NULL, u) AS statistic", "p_value"
            )

        def run_anova(group_col: str) -> DataFrame:
            result = one_way_anova(included, group_col, "days_used", frequency="n_rows")
            return result.selectExpr("n", "f AS statistic", "p_value")

        tests = {
            "rank_cohorts": run_mann_whitney(
                col("cohort") == MIDDLE_SCHOOL, col("cohort") == HIGH_SCHOOL
            ),
            "rank_years": run_mann_whitney(year == FIRST_YEAR, year == LAST_YEAR),
            "anova_cohorts": run_anova("cohort"),
            "anova_years": run_anova("survey_year"),
        }
        results = union_all(
            test.select(lit(name).alias("test_name"), "*")
            for name, test in tests.items()
        )
        publish_tables(
            output,
            {
                "exclusions": sum_by(
                    frequencies.filter(all_not_null("reason")), "reason", ["n_rows"]
                ),
                "trend": _compute_days_used_trend(included, frequency="n_rows"),
                "tests": results.withColumn(
                    "significant", col("p_value") < SIGNIFICANCE_LEVEL
                ),
            },
        )
    return read_published(output)["tests"]


def cohort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean days of tobacco use per cohort and year, and its year-over-year change.

    As in all reports on days of use, only values from 0 to 30 are included; other values are refusal codes.
    """
    return _compute_days_used_trend(_read_valid_responses(spark, data_dir))


def mann_whitney_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test in each year whether middle and high school students differ in their days of tobacco use."""
    cohorts = col("cohort") == MIDDLE_SCHOOL, col("cohort") == HIGH_SCHOOL
    return mann_whitney(
        _read_valid_responses(spark, data_dir),
        "days_used",
        *cohorts,
        by=["survey_year"],
        few_values=True
    )


def mann_whitney_nicotine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether nicotine intake shifted between the first and the second half of the study.

    Intake is a high-cardinality column. Its values are ranked exactly, without binning.
    """
    responses = read_input(spark, data_dir, "tobacco_survey").filter(
        _is_finite("nicotine_mg") & (col("nicotine_mg") >= 0)
    )
    year = col("survey_year")
    mid_year = (FIRST_YEAR + LAST_YEAR) // 2
    return mann_whitney(
        responses,
        "nicotine_mg",
        year.between(FIRST_YEAR, mid_year),
        year.between(mid_year + 1, LAST_YEAR),
    )


def anova_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test in each cohort whether mean tobacco use differs across years."""
    responses = _read_valid_responses(spark, data_dir).filter(all_not_null("cohort"))
    return one_way_anova(responses, "survey_year", "days_used", by=["cohort"])


def anova_year_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which pairs of years differ in mean tobacco use.

    Runs pairwise t-tests using the variance pooled over all years, with Bonferroni-adjusted p-values.
    """
    pairs = pairwise_t_tests(
        _read_valid_responses(spark, data_dir), "survey_year", "days_used"
    )
    return pairs.withColumnsRenamed({"a": "year_a", "b": "year_b"})


def weighted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the prevalence of tobacco use by year, cohort and sex, using the sampling weights."""
    weight = col("sample_weight")
    days = col("days_used")
    responses = _read_valid_responses(spark, data_dir).filter(
        _is_finite("sample_weight") & (weight > 0)
    )
    total_user_weight = F.sum(when(days > 0, weight).otherwise(0.0))
    return (
        responses.fillna(UNKNOWN_LABEL, ["cohort", "sex"])
        .groupBy("survey_year", "cohort", "sex")
        .agg(
            count("*").alias("n"),
            F.sum(weight).alias("population"),
            (total_user_weight / F.sum(weight)).alias("prevalence"),
            try_divide(F.sum(weight * days), total_user_weight).alias("user_mean_days"),
        )
    )


def student_use_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who start, stop or continue using tobacco from one year to the next.

    If a student has several valid responses in a year, the one with the highest `response_id` is used.
    """
    responses = _read_valid_responses(spark, data_dir).filter(
        all_not_null("student_id")
    )
    yearly = responses.groupBy("student_id", "survey_year").agg(
        (max_by("days_used", "response_id") > 0).alias("uses")
    )
    prev_year_window = (
        Window.partitionBy("student_id").orderBy("survey_year").rangeBetween(-1, -1)
    )
    transitions = yearly.withColumn(
        "used", F.max("uses").over(prev_year_window)
    ).filter(all_not_null("used"))
    was_user, is_user = col("used"), col("uses")
    counts = transitions.groupBy("survey_year").agg(
        count_if(~was_user & is_user).alias("started"),
        count_if(was_user & ~is_user).alias("stopped"),
        count_if(was_user & is_user).alias("continued"),
        count_if(~was_user & ~is_user).alias("neither"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(started, started + neither) AS start_rate",
        "try_divide(stopped, stopped + continued) AS stop_rate",
    )


def bootstrap_cohort_means(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the mean days of tobacco use per cohort and year."""
    responses = _read_valid_responses(spark, data_dir).filter(_in_school_cohort())
    intervals = bootstrap_means(
        responses, ["cohort", "survey_year"], "days_used", seed=seed
    )
    return intervals.withColumnRenamed("mean", "mean_days")


def tobacco_use_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly change in the odds of tobacco use, adjusted for school level and sex.

    The odds ratios come from an unpenalised logistic regression and are null if it has no unique finite solution.
    """
    responses = _read_valid_responses(spark, data_dir).filter(
        _in_school_cohort() & col("sex").isin("Female", "Male")
    )
    features = {
        "year": col("survey_year") - FIRST_YEAR,
        "high_school": col("cohort") == HIGH_SCHOOL,
        "male": col("sex") == "Male",
    }
    is_user = (col("days_used") > 0).cast("int")
    fit = fit_logistic(
        responses.withColumns(features),
        list(features),
        successes=is_user,
        trials=lit(1),
    )
    terms = ["intercept", *features]
    odds_ratios = pa.array(
        [exp(fit.coefficients[term]) if fit.coefficients else None for term in terms],
        pa.float64(),
    )
    return spark.createDataFrame(
        pa.table({"term": terms, "n": [fit.n] * len(terms), "odds_ratio": odds_ratios})
    )


def _has_valid_days_used() -> Column:
    """Check that `days_used` is from 0 to 30. It covers the last 30 days, so any other value is a refusal code."""
    return col("days_used").between(0, 30)


def _in_school_cohort() -> Column:
    return col("cohort").isin(MIDDLE_SCHOOL, HIGH_SCHOOL)


def _is_finite(column: str) -> Column:
    """Check that a column is finite. Spark orders NaN above infinity, so a single comparison excludes both."""
    return F.abs(column) < float("inf")


def _read_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "tobacco_survey").filter(_has_valid_days_used())


def _compute_days_used_trend(
    responses: DataFrame, frequency: str | None = None
) -> DataFrame:
    means = trend(responses, "cohort", "survey_year", "days_used", frequency)
    return means.withColumnsRenamed({"mean": "mean_days", "change": "mean_change"})
