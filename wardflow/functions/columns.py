"""Small helpers for column arguments and expressions."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, isnotnull, transform

ColumnOrName = Column | str
ColumnNames = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, passing an existing `Column` through unchanged."""
    return col(column) if isinstance(column, str) else column


def as_name_list(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this filter is pushed down to Parquet."""
    return reduce(and_, map(isnotnull, names))


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown through an expensive `withColumn` expression that is later filtered or joined on.

    Spark pushes a filter through a projection by inlining the expression into the filter. It cannot do that through a
    generator, and this one yields exactly one row with the same value. Filters on other columns still reach the scan.
    """
    return explode(array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it repeatedly or inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]
