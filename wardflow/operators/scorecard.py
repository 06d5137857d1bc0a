"""Declarative rules for validating and scoring forms. All expressions are row-wise and also work on streams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    array_size,
    bround,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    size,
    when,
)

from wardflow.functions.rules import bucketize, map_values


@dataclass(frozen=True)
class InRange:
    """Require a number between `low` and `high`, inclusive."""

    column: str
    low: int
    high: int

    def passes(self) -> Column:
        return col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class OneOf:
    """Require one of `options`. If `only_if` is set, only rows that pass that rule are checked."""

    column: str
    options: tuple[str, ...]
    only_if: "OneOf | None" = None

    def passes(self) -> Column:
        is_allowed = col(self.column).isin(*self.options)
        return (
            when(self.only_if.passes(), is_allowed).otherwise(True)
            if self.only_if
            else is_allowed
        )


@dataclass(frozen=True)
class SubsetOf:
    """Accept null or an array of distinct values from `options`."""

    column: str
    options: tuple[str, ...]

    def passes(self) -> Column:
        distinct_valid_values = array_intersect(self.column, lit(list(self.options)))
        return isnull(self.column) | (size(distinct_valid_values) == size(self.column))


@dataclass(frozen=True)
class AnswerPoints:
    """Score answers by exact match. If `only_if` is set, only rows that pass that rule get points."""

    column: str
    by_answer: Mapping[str, int]
    only_if: OneOf | None = None

    def points(self) -> Column:
        points = map_values(self.column, self.by_answer, default=0)
        return (
            when(self.only_if.passes(), points).otherwise(0) if self.only_if else points
        )


@dataclass(frozen=True)
class CountPoints:
    """Score an array by its length, which indexes `tiers`. Longer arrays use the last tier; null counts as empty."""

    column: str
    tiers: tuple[int, ...]

    def points(self) -> Column:
        return bucketize(
            coalesce(array_size(self.column), lit(0)),
            range(len(self.tiers) - 1),
            self.tiers,
        )


@dataclass(frozen=True)
class RangePoints:
    """Score `value` points for a number strictly between `above` and `below`."""

    column: str
    above: float
    below: float
    value: int

    def points(self) -> Column:
        number = col(self.column)
        return when(
            (number > self.above) & (number < self.below), self.value
        ).otherwise(0)


Rule = InRange | OneOf | SubsetOf
Factor = AnswerPoints | CountPoints | RangePoints


@dataclass(frozen=True)
class Band:
    """A score band with the inclusive upper bound `up_to`."""

    up_to: int
    color: str
    label: str
    advice: str


@dataclass(frozen=True)
class Scorecard:
    """Additive scoring factors and bands in ascending order. The last band's upper bound caps the score."""

    factors: tuple[Factor, ...]
    bands: tuple[Band, ...]

    def raw_score(self) -> Column:
        """Return the sum of all factor points, capped at the maximum score."""
        return least(
            reduce(add, [factor.points() for factor in self.factors]),
            lit(self.bands[-1].up_to),
        )

    def out_of_ten(self, raw_score: Column) -> Column:
        """Scale a raw score to the range 1 to 10, rounded to one decimal place. Nulls are preserved."""
        scaled = bround(raw_score * 10 / self.bands[-1].up_to, 1)
        return when(raw_score.isNotNull(), greatest(scaled, lit(1.0)))

    def describe(self, score: Column, attribute: str) -> Column:
        """Return the `color`, `label` or `advice` of the band containing `score`. Nulls are preserved."""
        return bucketize(
            score, self._bounds(), [getattr(band, attribute) for band in self.bands]
        )

    def bound_below(self, score: Column) -> Column:
        """Return the upper bound of the next lower band, or null if `score` is in the lowest band."""
        return bucketize(score, self._bounds(), [None, *self._bounds()])

    def _bounds(self) -> list[int]:
        return [band.up_to for band in self.bands[:-1]]


def get_failed_columns(rules: Sequence[Rule]) -> Column:
    """Return an array of the column names that fail validation, in rule order."""
    return array_remove(
        array(*[when(rule.passes(), "").otherwise(rule.column) for rule in rules]), ""
    )
