"""Forecasting of daily counts with weekly seasonality.

Each day in a group's history is weighted by recency and by the similarity of its week to the latest week (Tukey's
biweight of the difference in standard errors). The weighted weekday means are then shrunk towards the pooled pattern
of all groups, to the extent that sampling variance explains their deviation from it (James and Stein, 1961). Window
partitions hold at most one row per day, so their size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from wardflow.functions.dates import Period
from wardflow.sources.scratch import Stage, unstaged

WEEKLY_DECAY = 0.8
# Standard biweight tuning constant: a week at least this many standard errors from the latest week gets zero weight.
BIWEIGHT_TUNING_CONSTANT = 4.685
DECIMALS = 6


def forecast_by_weekday(
    counts: DataFrame,
    group: str,
    date_col: str,
    count_col: str,
    period: Period,
    stage: Stage = unstaged,
) -> DataFrame:
    """Return a `forecast` for each day of `period` and each group with prior data. Only earlier counts are used.

    `counts` must have at most one row per group and day. A group's history starts at its first count or one week
    before the period, whichever is earlier. Missing days count as 0.
    """
    history = counts.select(
        group,
        datediff(lit(period.first), date_col).alias("age"),
        col(count_col).alias("n"),
    )
    means = stage(
        _compute_weekday_means(
            _build_weighted_history(history.filter("age > 0"), group), group
        )
    )

    weekday_mean = col("mean")
    group_window = Window.partitionBy(group)
    weekday_totals = means.agg(
        array(*[F.sum(when(col("weekday") == i, weekday_mean)) for i in range(7)])
    ).first()[0]
    weekday_shares = lit(
        [total / sum(weekday_totals) if total else 0.0 for total in weekday_totals]
    )
    pooled_df = means.withColumn(
        "pooled",
        F.sum(weekday_mean).over(group_window) * get(weekday_shares, "weekday"),
    )
    residual = weekday_mean - col("pooled")
    shrinkage = least(
        try_divide(
            F.sum("noise").over(group_window),
            F.sum(residual * residual).over(group_window),
        ),
        lit(1.0),
    )
    forecasts = pooled_df.select(
        group,
        "weekday",
        F.round(weekday_mean - shrinkage * residual, DECIMALS).alias("forecast"),
    )

    daily_df = forecasts.withColumn(date_col, explode(period.days()))
    return daily_df.filter(
        datediff(date_col, lit(period.first)) % 7 == col("weekday")
    ).select(group, date_col, "forecast")


def _build_weighted_history(history: DataFrame, group: str) -> DataFrame:
    """Return one row per group and day of history, with its `age` in days, zero-filled count `n` and `weight`."""
    ages = history.groupBy(group).agg(
        sequence(lit(1), greatest(F.max("age"), lit(7))).alias("age")
    )
    daily_df = (
        ages.withColumn("age", explode("age"))
        .join(history, [group, "age"], "left")
        .fillna(0, "n")
    )
    daily_df = daily_df.withColumn("week", floor((col("age") - 1) / 7))
    week_total = 7 * avg("n").over(
        Window.partitionBy(group).orderBy("week").rangeBetween(0, 0)
    )
    latest_week_total = F.sum(when(col("week") == 0, col("n"))).over(
        Window.partitionBy(group)
    )
    squared_z_score = (week_total - latest_week_total) ** 2 / greatest(
        week_total + latest_week_total, lit(1)
    )
    biweight = greatest(1 - squared_z_score / BIWEIGHT_TUNING_CONSTANT**2, lit(0)) ** 2
    return daily_df.withColumn("weight", WEEKLY_DECAY ** col("week") * biweight)


def _compute_weekday_means(daily_df: DataFrame, group: str) -> DataFrame:
    """Return the weighted `mean` and its variance (`noise`) per `weekday`, where 0 is the period's first weekday."""
    moments = daily_df.groupBy(group, pmod(-col("age"), 7).alias("weekday")).agg(
        expr("sum(weight * n) / sum(weight) AS mean"),
        expr("sum(weight * n * n) / sum(weight) AS mean_square"),
        expr("pow(sum(weight), 2) / sum(weight * weight) AS n_weeks"),
    )
    variance = expr("greatest(try_divide(mean_square - mean * mean, n_weeks - 1), 0)")
    return moments.select(group, "weekday", "mean", variance.alias("noise"))
