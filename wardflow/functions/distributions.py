"""Tail probabilities, computed in the JVM by Apache Commons Math, which ships with Spark."""

from math import sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reflect, when

MIN_P_VALUE = 1e-300


def normal_two_sided_p_value(z: Column) -> Column:
    """Return P(|Z| > |z|) for a standard normal Z."""
    return when(z.isNotNull(), _call_commons_math("Erf", "erfc", F.abs(z) / sqrt(2)))


def f_upper_tail(f: Column, df1: Column, df2: Column) -> Column:
    """Return P(F > f) for an F distribution with `df1` and `df2` degrees of freedom."""
    return when(
        f.isNotNull(),
        _call_commons_math(
            "Beta", "regularizedBeta", df2 / (df2 + df1 * f), df2 / 2, df1 / 2
        ),
    )


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return P(|T| > |t|) for Student's t distribution with `dof` degrees of freedom."""
    return f_upper_tail(t * t, lit(1), dof)


def clamp_p_value(p: Column) -> Column:
    """Cap a p-value at 1 and report values below `MIN_P_VALUE`, which are close to double underflow, as 0."""
    return when(p < MIN_P_VALUE, 0.0).when(p > 1, 1.0).otherwise(p)


def _call_commons_math(class_name: str, method: str, *args: Column) -> Column:
    return reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *args
    ).cast("double")
