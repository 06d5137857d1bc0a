"""Prenatal alcohol-risk screening. The score is educational and is not a diagnosis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from wardflow.functions.columns import ColumnOrName, as_column, all_not_null
from wardflow.functions.rules import first_match, range_label
from wardflow.functions.text import UNKNOWN_LABEL
from wardflow.operators.counting import share_within_group
from wardflow.operators.joins import join_nearest_event
from wardflow.operators.numbering import add_row_number
from wardflow.operators.scorecard import (
    AnswerPoints,
    Band,
    CountPoints,
    InRange,
    OneOf,
    RangePoints,
    Scorecard,
    SubsetOf,
    get_failed_columns,
)
from wardflow.operators.selection import first_per_key
from wardflow.sources.inputs import read_input
from wardflow.sources.tables import Table, resolve_output_folder

DISCLAIMER = "This score is educational and is not a diagnosis."

# Validation rules (allowed ranges and options) for each field, in form order.
HEIGHT_RULE = InRange("height_cm", 1, 250)
WEIGHT_RULE = InRange("weight_kg", 1, 300)
PARTNER_DRINKS_RULE = OneOf("q7", ("Yes",))
FORM_RULES = (
    OneOf("sex", ("Female", "Male")),
    HEIGHT_RULE,
    WEIGHT_RULE,
    InRange("age", 0, 100),
    OneOf("q4", ("No", "Yes")),
    OneOf(
        "q5",
        (
            "More than 1 year ago / Never",
            "3 to 12 months ago",
            "Less than 3 months ago",
            "Currently a regular drinker",
        ),
    ),
    OneOf("q6", ("Yes, definitely", "Unsure / Difficult", "No, I need help")),
    OneOf("q7", ("No / No Partner", "Yes")),
    OneOf(
        "q8",
        ("Light (1–7 drinks)", "Moderate (8–14 drinks)", "Heavy (15+ drinks)"),
        only_if=PARTNER_DRINKS_RULE,
    ),
    OneOf("q9", ("No", "Yes")),
    SubsetOf("q10", ("Tobacco/Nicotine", "THC/Cannabis")),
)

# Risk factors: alcohol use disorder (q4), recency of regular drinking (q5), ability to stop (q6), partner's
# drinking (q8), interacting medication (q9), other substances (q10) and being underweight (bmi).
SCORECARD = Scorecard(
    factors=(
        AnswerPoints("q4", {"Yes": 20}),
        AnswerPoints(
            "q5",
            {
                "Currently a regular drinker": 40,
                "Less than 3 months ago": 25,
                "3 to 12 months ago": 10,
            },
        ),
        AnswerPoints("q6", {"No, I need help": 20, "Unsure / Difficult": 10}),
        AnswerPoints(
            "q8",
            {"Heavy (15+ drinks)": 10, "Moderate (8–14 drinks)": 5},
            only_if=PARTNER_DRINKS_RULE,
        ),
        AnswerPoints("q9", {"Yes": 5}),
        CountPoints("q10", tiers=(0, 5, 10)),
        RangePoints("bmi", above=0, below=18.5, value=5),
    ),
    bands=(
        Band(33, "green", "Low Risk", f"Keep up your healthy habits. {DISCLAIMER}"),
        Band(
            64,
            "yellow",
            "Moderate Risk",
            f"Talk with your partner about what you could change. {DISCLAIMER}",
        ),
        Band(100, "red", "High Risk", f"See a specialist now. {DISCLAIMER}"),
    ),
)

AGE_BANDS = ((1, 19), (20, 29), (30, 39), (40, 100))


def bmi(height_cm: ColumnOrName, weight_kg: ColumnOrName) -> Column:
    """Return the body mass index rounded half-even to two decimals, or 0 if the height is 0."""
    height_cm = as_column(height_cm)
    return when(height_cm == 0, 0.0).otherwise(
        bround(as_column(weight_kg) / (height_cm / 100) ** 2, 2)
    )


def score_forms(forms: DataFrame, scorecard: Scorecard = SCORECARD) -> DataFrame:
    """Add `bmi` and `raw_score`. Forms with an invalid height or weight get a rejection reason in `refusal` instead."""
    rejection_reason = first_match(
        (
            ~rule.passes().eqNullSafe(True),
            f"{rule.column} must be from {rule.low} to {rule.high}",
        )
        for rule in (HEIGHT_RULE, WEIGHT_RULE)
    )
    is_valid = isnull("refusal")
    with_bmi = forms.withColumn("refusal", rejection_reason).withColumn(
        "bmi", when(is_valid, bmi("height_cm", "weight_kg"))
    )
    return with_bmi.withColumn("raw_score", when(is_valid, scorecard.raw_score()))


def describe_scores(scores: DataFrame, scorecard: Scorecard = SCORECARD) -> DataFrame:
    """Derive the ten-point `score` and the risk band's `color`, `label` and `advice` from `raw_score`."""
    raw_score = col("raw_score")
    band_cols = {
        name: scorecard.describe(raw_score, name)
        for name in ("color", "label", "advice")
    }
    return scores.withColumns({"score": scorecard.out_of_ten(raw_score), **band_cols})


def assess_risk(forms: DataFrame, scorecard: Scorecard = SCORECARD) -> DataFrame:
    """Score, band and validate each form, listing invalid fields in `errors`. Also supports streaming DataFrames."""
    return describe_scores(score_forms(forms, scorecard), scorecard).withColumn(
        "errors", get_failed_columns(FORM_RULES)
    )


def assess_prenatal_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all questionnaires, with BMI, band and advice. The score is educational and is not a diagnosis.

    Overwrites the `risk_assessments` table, which also stores the reason for each rejected form in `refusal`.
    """
    scores = score_forms(read_input(spark, data_dir, "questionnaires")).select(
        "q_id", "refusal", "bmi", "raw_score"
    )
    table = Table(resolve_output_folder(spark, output_dir) / "risk_assessments")
    assessments = table.replace(
        describe_scores(scores.distinct()), notes={"disclaimer": DISCLAIMER}
    ).read()
    return assessments.select(
        "q_id",
        isnull("refusal").alias("scored"),
        *assessments.drop("q_id", "refusal").columns,
    )


def validate_questionnaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every questionnaire against the form's required fields, ranges and options.

    `errors` lists the invalid fields in form order.
    """
    validated = read_input(spark, data_dir, "questionnaires").select(
        "q_id", get_failed_columns(FORM_RULES).alias("failed")
    )
    return validated.selectExpr(
        "q_id", "array_join(failed, ',') AS errors", "size(failed) AS n_errors"
    ).distinct()


def risk_bands_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of screenings across risk bands for each age group."""
    forms = (
        _read_scored_forms(spark, data_dir)
        .select("q_id", "age", "raw_score")
        .distinct()
    )
    grouped = forms.groupBy(
        range_label("age", AGE_BANDS, UNKNOWN_LABEL).alias("age_band"),
        _risk_band_label("raw_score").alias("label"),
    )
    counts = grouped.agg(
        count("*").alias("n"), avg("raw_score").alias("mean_raw_score")
    )
    return counts.select(
        "age_band",
        "label",
        "n",
        share_within_group("n", "age_band").alias("share"),
        "mean_raw_score",
    )


def risk_factor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the points each factor contributes, and count the forms that would drop to a lower band without it."""
    factor_points = {factor.column: factor.points() for factor in SCORECARD.factors}
    forms = (
        _read_scored_forms(spark, data_dir)
        .withColumns(factor_points)
        .select("q_id", *factor_points)
        .distinct()
    )
    total = expr(" + ".join(factor_points))
    with_margin = forms.withColumn("margin", total - SCORECARD.bound_below(total))

    def aggregate_impact(factor: str) -> Column:
        return struct(
            lit(factor).alias("factor"),
            count_if(col(factor) > 0).alias("n_forms"),
            coalesce(F.sum(factor), lit(0)).alias("points"),
            count_if(col(factor) >= col("margin")).alias("n_lower"),
        )

    return with_margin.agg(
        array(*map(aggregate_impact, factor_points)).alias("factors")
    ).select(inline("factors"))


def risk_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the risk band transitions between each patient's consecutive screenings.

    Anonymous and rejected forms are excluded.
    """
    forms = (
        _read_scored_forms(spark, data_dir)
        .filter(all_not_null("p_id"))
        .select("q_id", "p_id", "submitted_at", "raw_score")
    )
    screenings = add_row_number(
        forms,
        ["submitted_at", "q_id"],
        "form_no",
        group="p_id",
        previous={"before": "raw_score"},
        distinct=True,
    )
    transitions = screenings.filter(all_not_null("before"))
    by_bands = transitions.groupBy(
        _risk_band_label("before").alias("from_label"),
        _risk_band_label("raw_score").alias("to_label"),
    )
    return by_bands.agg(
        count("*").alias("n"), count_distinct("p_id").alias("n_patients")
    )


def high_risk_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join high-risk patients to their next visit, to identify those with no follow-up.

    Uses each patient's first high-risk form; a same-day visit counts as a follow-up. Without a visit, `ph_id` and
    `wait_days` are null. The score is educational and is not a diagnosis.
    """
    forms = _read_scored_forms(spark, data_dir).filter(
        all_not_null("p_id")
        & (_risk_band_label("raw_score") == SCORECARD.bands[-1].label)
    )
    first_forms = first_per_key(
        forms.select("p_id", "q_id", "submitted_at"), "p_id", ["submitted_at", "q_id"]
    )
    screenings = first_forms.select(
        "p_id", "q_id", col("submitted_at").cast("date").alias("screened_date")
    )
    history = read_input(spark, data_dir, "patient_history")
    visits = history.selectExpr("p_id", "note_date AS event_day", "ph_id AS event_id")
    with_next_visit = join_nearest_event(
        screenings, visits, "p_id", "screened_date", "on_or_after", few_per_key=True
    )
    wait_days = datediff("event_day", "screened_date").alias("wait_days")
    return with_next_visit.select(
        *screenings.columns, col("event_id").alias("ph_id"), wait_days
    )


def _read_scored_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_forms(
        read_input(spark, data_dir, "questionnaires").filter(
            HEIGHT_RULE.passes() & WEIGHT_RULE.passes()
        )
    )


def _risk_band_label(score_col: str) -> Column:
    return SCORECARD.describe(col(score_col), "label")
