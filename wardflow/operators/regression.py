"""Logistic regression using Newton's method.

Rows are first aggregated into success and failure counts per feature combination. Each iteration then runs one Spark
aggregation over those counts, which returns the loss, gradient and Hessian as a single row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardflow.sources.scratch import Staging

MAX_ITERATIONS = 100
TOLERANCE = 1e-9
# With counts capped at one per outcome and feature combination, a finite fit has a far lower condition number.
MAX_CONDITION_NUMBER = 1e11


@dataclass(frozen=True)
class LogisticFit:
    """A logistic regression model fitted on `n` trials.

    `coefficients` is keyed by `intercept` and the feature names, or is None if no unique finite solution exists.
    """

    n: int
    coefficients: dict[str, float] | None

    def log_odds(self) -> Column:
        """Return the predicted log odds from the feature columns, excluding any offset."""
        terms = [
            col(name) * weight
            for name, weight in self.coefficients.items()
            if name != "intercept"
        ]
        return sum(terms, lit(self.coefficients["intercept"]))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    successes: Column,
    trials: Column,
    offset: str | None = None,
    ridge: float = 0.0,
) -> LogisticFit:
    """Fit by maximum likelihood. `offset` names a column added to the log odds, and `ridge` is the L2 penalty."""
    design_cols = [lit(1), *map(col, features)]
    group_cols = [
        term.cast("double").alias(f"x{i}") for i, term in enumerate(design_cols)
    ]
    grouped = df.groupBy(
        *group_cols, (col(offset) if offset else lit(0.0)).alias("base")
    )
    with Staging(df.sparkSession) as stage:
        counts_df = stage(
            grouped.agg(
                F.sum(successes).alias("hits"),
                F.sum(trials - successes).alias("misses"),
            )
        )
        n_trials = counts_df.agg(expr("sum(hits + misses)")).first()[0] or 0
        weights = (
            _solve_newton(counts_df, len(design_cols), ridge)
            if ridge or _has_finite_mle(counts_df, len(design_cols))
            else None
        )
    return LogisticFit(
        n_trials,
        (
            None
            if weights is None
            else dict(zip(["intercept", *features], weights.tolist()))
        ),
    )


def _has_finite_mle(counts_df: DataFrame, n_params: int) -> bool:
    """Check that the features are linearly independent and that no linear combination separates the outcomes.

    This depends only on which outcomes occur for each feature combination (Albert and Anderson, 1984), so the check
    fits orthonormalized features with counts capped at one.
    """
    gram = _sum_terms(counts_df, _outer_product_terms("1", n_params)).reshape(
        n_params, n_params
    )
    norms = np.sqrt(gram.diagonal())
    if (
        not norms.all()
        or np.linalg.cond(gram / np.outer(norms, norms)) >= MAX_CONDITION_NUMBER
    ):
        return False
    basis = [
        f"{_linear_predictor_sql(row)} AS x{i}"
        for i, row in enumerate(np.linalg.inv(np.linalg.cholesky(gram)))
    ]
    outcomes_df = counts_df.selectExpr(
        *basis, "0D AS base", "sign(hits) AS hits", "sign(misses) AS misses"
    )
    return (
        _solve_newton(
            outcomes_df, n_params, ridge=0.0, max_condition=MAX_CONDITION_NUMBER
        )
        is not None
    )


def _solve_newton(
    counts_df: DataFrame, n_params: int, ridge: float, max_condition: float = np.inf
) -> np.ndarray | None:
    """Minimize the penalized negative log likelihood with step halving. Return None if it does not converge."""
    weights = np.zeros(n_params)
    step = np.zeros(n_params)
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            counts_df, weights + step, ridge
        )
        if loss > best_loss * (1 + TOLERANCE):
            step /= 2
            continue
        if np.linalg.cond(hessian) >= max_condition:
            return None
        weights = weights + step
        step = -np.linalg.solve(hessian, gradient)
        best_loss = loss
        if np.abs(step).max() < TOLERANCE:
            return weights + step
    return None


def _compute_loss_and_derivatives(
    counts_df: DataFrame, weights: np.ndarray, ridge: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss, gradient and Hessian at `weights`."""
    n_params = len(weights)
    log_loss_df = counts_df.selectExpr(
        "*", f"base + {_linear_predictor_sql(weights)} AS z"
    ).selectExpr(
        "*",
        "greatest(-z, 0) + log1p(exp(-abs(z))) AS by_hit",
        "greatest(z, 0) + log1p(exp(-abs(z))) AS by_miss",
    )
    gradient_terms = [
        f"(misses * exp(-by_hit) - hits * exp(-by_miss)) * x{i}"
        for i in range(n_params)
    ]
    hessian_terms = _outer_product_terms(
        "(hits + misses) * exp(-by_hit - by_miss)", n_params
    )
    sums = _sum_terms(
        log_loss_df,
        ["hits * by_hit + misses * by_miss", *gradient_terms, *hessian_terms],
    )
    (loss,), gradient, hessian = np.split(sums, [1, 1 + n_params])
    l2_gradient = ridge * weights
    return (
        loss + l2_gradient @ weights / 2,
        gradient + l2_gradient,
        hessian.reshape(n_params, n_params) + ridge * np.eye(n_params),
    )


def _linear_predictor_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}D * x{i}" for i, weight in enumerate(weights.tolist())
    )


def _outer_product_terms(factor: str, n_params: int) -> list[str]:
    return [
        f"{factor} * x{min(i, j)} * x{max(i, j)}"
        for i in range(n_params)
        for j in range(n_params)
    ]


def _sum_terms(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    return np.array(
        df.selectExpr(*[f"coalesce(sum({term}), 0)" for term in terms]).first(), float
    )
