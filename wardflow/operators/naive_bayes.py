"""Multinomial naive Bayes text classifier. The model has one row per word, so vocabulary size is not limited."""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    floor,
    greatest,
    lit,
    lower,
    regexp_extract_all,
)

from wardflow.functions.rules import first_match
from wardflow.operators.counting import crosstab, sum_by
from wardflow.operators.joins import lookup_join
from wardflow.sources.scratch import Stage

# Smoothing pseudocount per word, split across the classes in proportion to their total word counts.
PRIOR_WORDS = 5
# Log probabilities are summed as integer multiples of this value, so summation order cannot change a prediction.
SCORE_RESOLUTION = 1e-6


def classify_text(
    df: DataFrame,
    training_df: DataFrame,
    text_col: str,
    label_col: str,
    classes: Sequence[str],
    output_col: str,
    stage: Stage,
) -> DataFrame:
    """Replace `text_col` with the predicted class in `output_col`, using a model trained on `training_df`.

    The remaining columns must uniquely identify a row. Case is ignored, and ties resolve to the class listed first.
    """

    def tokenize(text_df: DataFrame) -> DataFrame:
        tokens = regexp_extract_all(lower(text_col), lit(r"\p{L}+"), 0)
        return text_df.withColumn("_word", explode_outer(tokens)).drop(text_col)

    class_cols = {f"_class_{i}": label for i, label in enumerate(classes)}
    word_counts = stage(crosstab(tokenize(training_df), "_word", label_col, class_cols))
    word_shares = _compute_smoothed_proportions(
        sum_by(word_counts, [], list(class_cols))
    )
    class_priors = _compute_smoothed_proportions(
        crosstab(training_df, [], label_col, class_cols)
    )

    word_frequency = sum(map(col, class_cols))
    log_likelihood_ratios = {
        column: floor(
            F.log((col(column) / share + PRIOR_WORDS) / (word_frequency + PRIOR_WORDS))
            / SCORE_RESOLUTION
        )
        for column, share in word_shares.items()
    }
    key_cols = df.drop(text_col).columns
    scores_df = sum_by(
        lookup_join(
            tokenize(df), word_counts.withColumns(log_likelihood_ratios), "_word"
        ),
        key_cols,
        list(class_cols),
    )
    log_posteriors = [
        coalesce(column, lit(0)) * SCORE_RESOLUTION + log(prior)
        for column, prior in class_priors.items()
    ]
    max_score = greatest(*log_posteriors)
    return scores_df.select(
        *key_cols,
        first_match(
            zip([score == max_score for score in log_posteriors], classes)
        ).alias(output_col),
    )


def _compute_smoothed_proportions(totals: DataFrame) -> dict[str, float]:
    """Convert a single row of counts to proportions, using add-one smoothing to avoid zeros."""
    smoothed = {
        column: (count or 0) + 1 for column, count in totals.first().asDict().items()
    }
    return {
        column: count / sum(smoothed.values()) for column, count in smoothed.items()
    }
