"""CASE WHEN expressions built from declarative rules."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from wardflow.functions.columns import ColumnOrName, as_column


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching `(condition, value)` rule, or `default` if none matches."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_values(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in a small mapping by exact match. Unmapped values and nulls return `default`."""
    column = as_column(column)
    return first_match(
        ((column == key, value) for key, value in mapping.items()), default
    )


def bucketize(
    column: ColumnOrName, upper_bounds: Sequence[float], values: Sequence[Any]
) -> Column:
    """Return the value for the first matching inclusive upper bound, else the extra last value. Nulls are preserved."""
    if len(values) != len(upper_bounds) + 1:
        raise ValueError("there must be one more value than there are bounds")
    column = as_column(column)
    conditions = [column <= bound for bound in upper_bounds] + [column.isNotNull()]
    return first_match(zip(conditions, values))


def range_label(
    column: ColumnOrName, ranges: Sequence[tuple[int, int]], default: str | None = None
) -> Column:
    """Return the `low-high` label of the first inclusive range containing the value, or `default` if none does."""
    column = as_column(column)
    return first_match(
        ((column.between(low, high), f"{low}-{high}") for low, high in ranges), default
    )
