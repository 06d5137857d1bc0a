"""Models that train on rows before a cutoff date and score the rest, returning predictions alongside actual outcomes.

Training aggregates the rows into small count tables in one pass, and scoring is a join or a row-wise expression.
Estimates for small groups are shrunk towards those of their parent group.
"""

import re
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    isnull,
    lit,
    log,
    regexp_replace,
    struct,
    when,
)

from wardflow.functions.columns import with_pushdown_barrier, all_not_null
from wardflow.functions.dates import REPORTING_QUARTER, Period
from wardflow.functions.rules import map_values
from wardflow.functions.text import UNKNOWN_LABEL
from wardflow.operators.counting import sum_by
from wardflow.operators.forecasting import forecast_by_weekday
from wardflow.operators.intervals import START_COL, stay_length
from wardflow.operators.joins import lookup_join
from wardflow.operators.naive_bayes import classify_text
from wardflow.operators.regression import fit_logistic
from wardflow.plans.policy import MAX_AGE, NEGATIVE, POSITIVE, VISIT_TYPES
from wardflow.plans.views import (
    read_admissions,
    visit_tags,
    select_non_null_departments,
    with_stay_dates,
)
from wardflow.sources.inputs import read_dimension, read_input
from wardflow.sources.scratch import Stage, Staging, materialize

TRAINING_CUTOFF = date(2025, 3, 1)
FORECAST_PERIOD = Period(
    REPORTING_QUARTER.last - timedelta(days=13), REPORTING_QUARTER.last
)

# Prior weights: the sample size at which a group's own data carries the same weight as its parent group's estimate.
CODE_PRIOR_WEIGHT = 10
ENTRY_PRIOR_WEIGHT_GRID = (2, 8, 32, 128, 512, 2048)
DEPARTMENT_PRIOR_WEIGHT = 3
AGE_PRIOR_DAYS = 200

TYPICAL_AGE = 45
PATIENT_EFFECT_PENALTY = 25.0


def predict_positive_results(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a positive result for lab tests on or after `cutoff`, training on earlier tests.

    Each catalog entry has a base rate, which a logistic regression adjusts for the patient's age and gender. Tests
    with a null `l_id` share a separate base rate.
    """
    features = {
        "decades": F.round((_valid_age() - TYPICAL_AGE) / 10),
        "sex": map_values("gender", {"Female": -1, "Male": 1}),
    }
    patients = (
        read_input(spark, data_dir, "patients")
        .withColumns(features)
        .select("p_id", *features)
    )

    def build_features(date_filter: Column) -> DataFrame:
        label = map_values("test_result", {POSITIVE: 1, NEGATIVE: 0}).alias("actual")
        tests = (
            read_input(spark, data_dir, "lab_tests")
            .filter(date_filter)
            .select("t_id", "p_id", "l_id", label)
        )
        enriched = lookup_join(
            tests.distinct(), patients, "p_id", sample_from=tests
        ).fillna(0, list(features))
        return enriched.withColumn("entry", _null_safe_catalog_key())

    train_df = build_features(col("test_date") < cutoff).filter(all_not_null("actual"))
    counts = train_df.groupBy("entry", *features).agg(
        F.sum("actual").alias("hits"), F.count("*").alias("n")
    )
    with Staging(spark) as stage:
        stats = stage(counts)
        positives, n = stats.agg(F.sum("hits"), F.sum("n")).fillna(0).first()
        global_rate = (positives + 1) / (n + 2)
        base_rates = _estimate_base_rates(
            stats, read_input(spark, data_dir, "test_catalog"), global_rate, stage
        )

        def with_offset(df: DataFrame) -> DataFrame:
            rate = coalesce("rate", lit(global_rate))
            return lookup_join(df, base_rates, "entry", stage=stage).withColumn(
                "base", log(rate / (1 - rate))
            )

        model = fit_logistic(
            with_offset(stats),
            list(features),
            col("hits"),
            col("n"),
            "base",
            PATIENT_EFFECT_PENALTY,
        )
        probability = 1 / (1 + exp(-col("base") - model.log_odds()))
        scoring_df = with_offset(build_features(col("test_date") >= cutoff))
        return materialize(
            scoring_df.select("t_id", "actual", probability.alias("p_positive"))
        )


def predict_stay_length(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict length of stay from `cutoff` onward as the department mean times an age factor, fit on earlier stays."""
    decade = floor(_valid_age() / 10).alias("decade")
    patients = read_dimension(spark, data_dir, "patients").select(
        "p_id", "department", decade
    )
    label = when(stay_length() >= 0, stay_length()).alias("actual_days")
    admissions = with_stay_dates(read_input(spark, data_dir, "admissions")).select(
        "a_id", "p_id", START_COL, label
    )

    def build_features(condition: Column) -> DataFrame:
        return lookup_join(admissions.filter(condition), patients, "p_id").fillna(
            {"department": UNKNOWN_LABEL, "decade": -1}
        )

    train_df = build_features((col(START_COL) < cutoff) & all_not_null("actual_days"))
    agg_exprs = F.sum("actual_days").alias("days"), F.count("*").alias("n")
    with Staging(spark) as stage:
        stats = stage(train_df.groupBy("department", "decade").agg(*agg_exprs))
        global_mean = lit(stats.agg(F.sum("days") / F.sum("n")).fillna(0).first()[0])
        mean = _smoothed_mean(
            F.sum("days"), F.sum("n"), global_mean, DEPARTMENT_PRIOR_WEIGHT
        )
        department_means = stats.groupBy("department").agg(mean.alias("mean"))
        factor = _smoothed_mean(
            F.sum("days"), F.sum(col("n") * col("mean")), lit(1.0), AGE_PRIOR_DAYS
        )
        # Safe to broadcast: there are at most twelve age buckets.
        age_factors = broadcast(
            stats.join(department_means, "department")
            .groupBy("decade")
            .agg(factor.alias("factor"))
        )

        scoring_df = lookup_join(
            build_features(col(START_COL) >= cutoff),
            department_means,
            "department",
            stage=stage,
        )
        predicted = (
            coalesce("mean", global_mean) * coalesce("factor", lit(1.0))
        ).alias("predicted_days")
        return materialize(
            scoring_df.join(age_factors, "decade", "left").select(
                "a_id", "actual_days", predicted
            )
        )


def classify_untagged_notes(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the visit type of notes that keyword tagging misses, training on the free text of tagged notes.

    The model is naive Bayes, with the tag phrases stripped from its input to prevent label leakage. Notes on or after
    `cutoff` that have exactly one tag are also classified, as a holdout set for measuring accuracy.
    """
    with Staging(spark) as stage:
        notes = stage(
            _get_free_text_notes(read_input(spark, data_dir, "patient_history"))
        )
        train_df = notes.filter(
            all_not_null("actual_type") & (col("note_date") < cutoff)
        )
        scoring_df = notes.filter(
            isnull("actual_type") | (col("note_date") >= cutoff)
        ).drop("note_date")
        predictions = classify_text(
            scoring_df,
            train_df,
            "body",
            "actual_type",
            VISIT_TYPES,
            "predicted_type",
            stage,
        )
        return materialize(predictions)


def forecast_daily_admissions(
    spark: SparkSession, data_dir: str, period: Period = FORECAST_PERIOD
) -> DataFrame:
    """Forecast each department's daily admissions for `period` from all of its earlier admissions.

    Weeks are weighted by recency and by similarity to the latest week, so the forecast tracks level shifts, such as a
    ward opening or closing, and is robust to single-day outliers. A department without significant day-of-week
    seasonality falls back to the hospital-wide pattern.
    """
    admissions = read_admissions(spark, data_dir).selectExpr(
        "a_id", "p_id", f"{START_COL} AS forecast_date"
    )
    enriched = lookup_join(
        admissions,
        select_non_null_departments(read_input(spark, data_dir, "patients")),
        "p_id",
        "inner",
    )
    keys = ["department", "forecast_date"]
    with Staging(spark) as stage:
        daily_counts = stage(enriched.groupBy(keys).agg(F.count("*").alias("actual")))
        forecasts = forecast_by_weekday(daily_counts, *keys, "actual", period, stage)
        return materialize(
            forecasts.join(daily_counts, keys, "left")
            .fillna(0, "actual")
            .select(*keys, "actual", "forecast")
        )


def _valid_age() -> Column:
    return when(col("age").between(0, MAX_AGE), col("age"))


def _null_safe_catalog_key() -> Column:
    """Wrap `l_id` in a struct to get a null-safe join key."""
    return struct("l_id")


def _smoothed_mean(
    total: Column, weight: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the mean `total / weight`, smoothed with `prior_weight` pseudo-observations whose mean is `prior`."""
    return (total + prior * prior_weight) / (weight + prior_weight)


def _estimate_base_rates(
    stats: DataFrame, catalog: DataFrame, global_rate: float, stage: Stage
) -> DataFrame:
    """Estimate each catalog entry's positivity `rate`, shrinking entries to their test code and codes to `global_rate`.

    The entry-level prior weight is chosen by leave-one-out likelihood, which can be computed from the counts alone.
    """
    positives = col("hits")
    n = col("n")
    code_rate = col("code_rate")
    entries = sum_by(stats, "entry", ["hits", "n"]).join(
        catalog.withColumn("entry", _null_safe_catalog_key()), "entry", "full"
    )
    with_code = entries.selectExpr(
        "entry", "hits", "n", "coalesce(loinc, test_name, string(entry)) AS code"
    ).fillna(0)
    pooled_rate = _smoothed_mean(
        F.sum(positives), F.sum(n), lit(global_rate), CODE_PRIOR_WEIGHT
    )
    with_code_rate = stage(
        with_code.join(
            with_code.groupBy("code").agg(pooled_rate.alias("code_rate")), "code"
        )
    )

    def leave_one_out(count: Column) -> Column:
        return greatest(count - 1, lit(0))

    def log_likelihood(prior_weight: int) -> Column:
        outcomes = (positives, code_rate), (n - positives, 1 - code_rate)
        return F.sum(
            sum(
                k * log(_smoothed_mean(leave_one_out(k), n - 1, rate, prior_weight))
                for k, rate in outcomes
            )
        )

    scores = with_code_rate.agg(
        *[
            log_likelihood(weight).alias(str(weight))
            for weight in ENTRY_PRIOR_WEIGHT_GRID
        ]
    )
    _, best_weight = max(zip(scores.fillna(0).first(), ENTRY_PRIOR_WEIGHT_GRID))
    return with_code_rate.select(
        "entry", _smoothed_mean(positives, n, code_rate, best_weight).alias("rate")
    )


def _get_free_text_notes(history: DataFrame) -> DataFrame:
    """Return distinct notes with at most one tag (`actual_type`) and text (`body`) left after stripping tag phrases."""
    # Most notes consist only of a tag phrase, so filter those out before running any text search.
    tagged = history.filter(~col("note").isin(*VISIT_TYPES)).withColumn(
        "tags", with_pushdown_barrier(visit_tags())
    )
    tag_pattern = "|".join(re.escape(phrase) for phrase in VISIT_TYPES)
    stripped = tagged.withColumn(
        "body",
        with_pushdown_barrier(regexp_replace("note", f"(?iu){tag_pattern}", " ")),
    )
    free_text_notes = stripped.filter("size(tags) <= 1 AND body RLIKE '[A-Za-z]'")
    return free_text_notes.selectExpr(
        "ph_id", "note_date", "get(tags, 0) AS actual_type", "body"
    ).distinct()
