"""Cohort comparisons: trends, the Mann-Whitney test, one-way ANOVA and bootstrap confidence intervals.

Rows with a null value are excluded. Where an operator takes a `frequency` column, it is used as a frequency weight.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from wardflow.functions.columns import all_not_null
from wardflow.functions.distributions import (
    f_upper_tail,
    normal_two_sided_p_value,
    clamp_p_value,
    t_two_sided_p_value,
)
from wardflow.functions.draws import DEFAULT_SEED, seeded_hash
from wardflow.operators.skew import HotKeySlicer


def compute_group_moments(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    frequency: str | None = None,
) -> DataFrame:
    """Return each group's size `n`, `mean` and sum of squared deviations from the mean, `ss`."""
    df = df.dropna(subset=value_col)
    x = col(value_col)
    if frequency is None:
        n = count("*")
        return df.groupBy(*group_cols).agg(
            n.alias("n"), avg(x).alias("mean"), (var_pop(x) * n).alias("ss")
        )
    weight = col(frequency)
    group_window = Window.partitionBy(*group_cols)
    with_mean = df.withColumn(
        "mean", F.sum(weight * x).over(group_window) / F.sum(weight).over(group_window)
    )
    sum_squares = F.sum(weight * (x - col("mean")) ** 2)
    return with_mean.groupBy(*group_cols).agg(
        F.sum(weight).alias("n"), F.max("mean").alias("mean"), sum_squares.alias("ss")
    )


def trend(
    df: DataFrame,
    cohort_col: str,
    period_col: str,
    value_col: str,
    frequency: str | None = None,
) -> DataFrame:
    """Return `n` and `mean` per cohort and period, and the mean's `change` since the cohort's previous observed period."""
    means = compute_group_moments(
        df.where(all_not_null(cohort_col, period_col)),
        [cohort_col, period_col],
        value_col,
        frequency,
    )
    change = col("mean") - lag("mean").over(
        Window.partitionBy(cohort_col).orderBy(period_col)
    )
    return means.select(cohort_col, period_col, "n", "mean", change.alias("change"))


def mann_whitney(
    df: DataFrame,
    value_col: str,
    in_first_group: Column,
    in_second_group: Column,
    by: Sequence[str] = (),
    frequency: str | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Run the rank-sum test (Mann and Whitney, 1947) between the rows matching `in_first_group` and `in_second_group`.

    Returns `n1`, `n2`, the first group's `u`, `z` (with tie correction, without continuity correction) and the
    two-sided `p_value`. Undefined statistics are null. For each row in the first group, U counts the second group's rows
    with a lower value plus half of the ties, so only a cumulative count over the distinct values is needed. That count
    is computed in parallel over slices of the value range, unless `few_values` indicates that they fit in one task.
    """
    df = df.dropna(subset=value_col).where(in_first_group | in_second_group)
    weight = col(frequency) if frequency else lit(1)
    value_counts = df.groupBy(*by, value_col).agg(
        F.sum(when(in_first_group, weight).otherwise(0)).alias("n1"),
        F.sum(when(in_second_group, weight).otherwise(0)).alias("n2"),
    )
    n1 = col("n1").cast("double")
    n2 = col("n2").cast("double")
    n = n1 + n2
    partials = value_counts.withColumns(
        {"u": n1 * n2 / 2, "tie_term": n**3 - n, "n_values": lit(1)}
    )

    def merge_partials(
        partials: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        n2_below = (
            F.sum("n2").over(Window.partitionBy(*group_cols).orderBy(order_col)) - n2
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("n1", "n2", "u", "tie_term", "n_values")
        ]
        return (
            partials.withColumn("u", col("u") + n1 * n2_below)
            .groupBy(*group_cols)
            .agg(*sums)
        )

    if few_values:
        totals = merge_partials(partials, by, value_col)
    else:
        sliced = HotKeySlicer(df, by, [value_col]).with_slices(partials)
        totals = merge_partials(
            merge_partials(sliced, [*by, "_slice"], value_col), by, "_slice"
        )

    u = when(n1 * n2 > 0, col("u"))
    variance = n1 * n2 / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    z = when(col("n_values") > 1, try_divide(u - n1 * n2 / 2, sqrt(variance)))
    test_stats = totals.select(*by, "n1", "n2", u.alias("u"), z.alias("z")).fillna(
        0, ["n1", "n2"]
    )
    return test_stats.withColumn(
        "p_value", clamp_p_value(normal_two_sided_p_value(col("z")))
    )


def one_way_anova(
    df: DataFrame,
    group_col: str,
    value_col: str,
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Run the F-test (Fisher, 1925) for equal means across the non-null values of `group_col`.

    Returns `n`, the between- and within-group degrees of freedom and sums of squares, `f` and `p_value`. The last two
    are null if undefined.
    """
    moments = compute_group_moments(
        df.where(all_not_null(group_col)), [*by, group_col], value_col, frequency
    )
    n = col("n")
    mean = col("mean")
    by_window = Window.partitionBy(*by)
    centred = moments.withColumn(
        "_offset", mean - F.sum(n * mean).over(by_window) / F.sum(n).over(by_window)
    )
    anova_table = centred.groupBy(*by).agg(
        coalesce(F.sum(n), lit(0)).alias("n"),
        (count("*") - 1).alias("df_between"),
        (F.sum(n) - count("*")).alias("df_within"),
        F.sum(n * col("_offset") ** 2).alias("ss_between"),
        F.sum("ss").alias("ss_within"),
    )
    df_between = col("df_between")
    df_within = col("df_within")
    f = try_divide(
        try_divide("ss_between", df_between), try_divide("ss_within", df_within)
    )
    return anova_table.withColumn("f", f).withColumn(
        "p_value", clamp_p_value(f_upper_tail(col("f"), df_between, df_within))
    )


def pairwise_t_tests(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Run post-hoc pooled-variance t-tests for each pair of groups `a` < `b`. Intended for a small number of groups.

    Returns `mean_diff` (b minus a), `t` and the Bonferroni-adjusted `p_adjusted`.
    """
    moments = compute_group_moments(
        df.where(all_not_null(group_col)), [group_col], value_col
    )
    pooled = moments.agg(
        sort_array(
            collect_list(struct(col(group_col).alias("name"), "n", "mean"))
        ).alias("groups"),
        (F.sum("n") - count("*")).alias("df"),
        F.sum("ss").alias("ss"),
    )
    k = size("groups")
    pairs = (
        pooled.withColumn("a", explode("groups"))
        .withColumn("b", explode("groups"))
        .where("a.name < b.name")
    )
    mean_diff = col("b.mean") - col("a.mean")
    t = try_divide(
        mean_diff, sqrt(try_divide("ss", "df") * (1 / col("a.n") + 1 / col("b.n")))
    )
    return pairs.select(
        col("a.name").alias("a"),
        col("b.name").alias("b"),
        mean_diff.alias("mean_diff"),
        t.alias("t"),
        clamp_p_value(t_two_sided_p_value(t, col("df")) * k * (k - 1) / 2).alias(
            "p_adjusted"
        ),
    )


def bootstrap_means(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    resamples: int = 4000,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each group's `n`, `mean` and percentile bootstrap CI (`ci_low`, `ci_high`) for a low-cardinality measure.

    Sampling n rows with replacement is equivalent to one multinomial draw from the group's frequency table. The rows
    are therefore counted once, and the cost of resampling is independent of the row count.
    """
    group_cols = list(group_cols)

    def bootstrap_group(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values(value_col)
        values = counts[value_col].to_numpy(float)
        weights = counts["count"].to_numpy()
        n = weights.sum()
        means = (
            np.random.default_rng(counts["_seed"].iloc[0]).multinomial(
                n, weights / n, resamples
            )
            @ values
            / n
        )
        low, high = np.quantile(means, [(1 - level) / 2, (1 + level) / 2])
        return (
            counts[group_cols]
            .head(1)
            .assign(n=n, mean=weights @ values / n, ci_low=low, ci_high=high)
        )

    counts = df.dropna(subset=value_col).groupBy(*group_cols, value_col).count()
    seeded = counts.withColumn("_seed", seeded_hash("bootstrap", group_cols, seed))
    stats_schema = StructType.fromDDL(
        "n bigint, mean double, ci_low double, ci_high double"
    )
    return seeded.groupBy(group_cols).applyInPandas(
        bootstrap_group, StructType([*counts.select(group_cols).schema, *stats_schema])
    )
