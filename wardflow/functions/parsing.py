"""Strict parsing of exported text.

Spark's built-in casts accept padding, signs and short forms such as `2025-1-5`. In an export these indicate a
malformed field, so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)

from wardflow.functions.columns import ColumnOrName, as_column

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def try_parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format, returning null for anything else."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def try_parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as `data_type`, returning null if malformed or out of range."""
    text = as_column(text)
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def try_parse(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as a `string`, `date`, `int` or `bigint`, returning null for invalid values."""
    if data_type == "string":
        return as_column(text)
    if data_type == "date":
        return try_parse_date(text)
    if data_type in ("int", "bigint"):
        return try_parse_integer(text, data_type)
    raise ValueError(f"no strict parser for type {data_type!r}")


def parse_strict(column: str, data_type: str) -> Column:
    """Parse like `try_parse`, but fail the job on invalid text, reporting the column and value. Nulls are preserved."""
    if data_type == "string":
        return col(column)
    parse_error = raise_error(parse_error_message(column, data_type))
    return when(isnotnull(column), coalesce(try_parse(column, data_type), parse_error))


def parse_date(column: str) -> Column:
    """Parse a string column as dates, failing on any non-null value that is not a valid yyyy-MM-dd date."""
    return parse_strict(column, "date")


def parse_error_message(column: str, data_type: str) -> Column:
    """Build the error message for a value that cannot be parsed as `data_type`."""
    expected = {
        "date": "a yyyy-MM-dd date",
        "int": "a 32-bit integer",
        "bigint": "a 64-bit integer",
    }[data_type]
    return concat(lit(f"{column} is not {expected}: "), column)
