"""Deterministic pseudo-random values.

`F.rand(seed)` depends on partitioning and row order, so a task retry or a resized cluster can change its output.
These functions hash the seed, a tag and the row's key columns instead. Different tags give independent values.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit, shiftrightunsigned, xxhash64

from wardflow.functions.columns import ColumnOrName
from wardflow.functions.dates import Period
from wardflow.functions.rules import bucketize

DEFAULT_SEED = 42
SEEDED_HASH_BITS = 63


def seeded_hash(
    tag: str, keys: Sequence[ColumnOrName], seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed non-negative integer of `SEEDED_HASH_BITS` bits. The keys must not be null."""
    return shiftrightunsigned(
        xxhash64(lit(f"{seed}|{tag}"), *keys), 64 - SEEDED_HASH_BITS
    )


def seeded_int(
    tag: str,
    keys: Sequence[ColumnOrName],
    low: int,
    high: int,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Sample an integer uniformly from `low` to `high`, inclusive."""
    return (seeded_hash(tag, keys, seed) % (high - low + 1) + low).cast("int")


def seeded_date(
    tag: str, keys: Sequence[ColumnOrName], period: Period, seed: int = DEFAULT_SEED
) -> Column:
    """Sample a date uniformly from `period`."""
    return date_add(
        lit(period.first), seeded_int(tag, keys, 0, period.n_days - 1, seed)
    )


def seeded_choice(
    tag: str,
    keys: Sequence[ColumnOrName],
    weights: Mapping[Any, int],
    seed: int = DEFAULT_SEED,
) -> Column:
    """Sample a key of `weights` with probability proportional to its integer weight."""
    *upper_bounds, total_weight = accumulate(weights.values())
    return bucketize(
        seeded_int(tag, keys, 1, total_weight, seed), upper_bounds, list(weights)
    )
