"""Reporting periods and helpers for clamping hospital stays to them."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    greatest,
    least,
    lit,
    month,
    sequence,
    trunc,
    when,
)

from wardflow.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> Column:
        """Return an array of all dates in the period."""
        return sequence(lit(self.first), lit(self.last))


REPORTING_QUARTER = Period(date(2025, 1, 1), date(2025, 3, 31))


def month_label(day: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return date_format(as_column(day).cast("date"), "yyyy-MM")


def trimester_label(
    day: ColumnOrName, year: int = REPORTING_QUARTER.first.year
) -> Column:
    """Return the dashboard period: `year`-1 for January, `year`-2 for February and `year`-3 for any other month."""
    day = as_column(day)
    return when(day.isNotNull(), concat(lit(f"{year}-"), least(month(day), lit(3))))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def clamp_stay(
    start: ColumnOrName,
    end: ColumnOrName,
    period: Period = REPORTING_QUARTER,
    max_days: int = 6,
    mode: Literal["close_out", "strict"] = "close_out",
) -> tuple[Column, Column]:
    """Clamp a stay to a reporting period and to `max_days`, and return its admission and discharge dates.

    `close_out` sets discharge to the period's last day whenever `start + max_days` reaches it, even if this extends
    the stay. It does not cap the admission date or fix reversed dates. `strict` clamps both dates to the period and
    guarantees that discharge is not before admission. If either input date is null, both results are null.
    """
    start, end = as_column(start), as_column(end)
    period_start = lit(period.first)
    period_end = lit(period.last)
    if mode == "close_out":
        admission = greatest(start, period_start)
        max_discharge = date_add(start, max_days)
        discharge = when(
            max_discharge < period_end, least(end, max_discharge)
        ).otherwise(period_end)
    elif mode == "strict":
        admission = least(greatest(start, period_start), period_end)
        discharge = greatest(
            admission, least(end, date_add(admission, max_days), period_end)
        )
    else:
        raise ValueError(f"mode must be 'close_out' or 'strict', not {mode!r}")
    has_both_dates = start.isNotNull() & end.isNotNull()
    return when(has_both_dates, admission), when(has_both_dates, discharge)
