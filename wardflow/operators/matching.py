"""Random matching within groups, such as assigning patients to doctors in their department.

Joining on the group alone would generate every possible pair only to keep a few. Instead, each group's candidates are
numbered, each row samples an index, and an equi-join fetches that candidate. This gives the same distribution at linear
cost and spreads large groups across all tasks. `key` identifies a row and `candidate_key` identifies a candidate.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_mod,
    when,
)

from wardflow.functions.columns import ColumnNames, as_name_list, with_pushdown_barrier
from wardflow.functions.draws import DEFAULT_SEED, seeded_hash
from wardflow.operators.counting import join_counts
from wardflow.operators.joins import JoinType, fits_broadcast, lookup_join
from wardflow.operators.numbering import assign_shuffled_ids
from wardflow.operators.skew import get_task_count
from wardflow.sources.scratch import Stage, unstaged

# Candidates expected to match more rows than this are replicated across several tasks.
ROWS_PER_COPY = 10_000


def assign_random_candidate(
    df: DataFrame,
    candidates: DataFrame,
    group: ColumnNames,
    key: str,
    candidate_key: str,
    seed: int = DEFAULT_SEED,
    stage: Stage = unstaged,
) -> DataFrame:
    """Add the columns of one uniformly sampled candidate from each row's group, or nulls if the group has none."""
    return assign_random_candidates(
        df, {candidate_key: candidates}, group, key, seed, stage
    )


def assign_random_candidates(
    df: DataFrame,
    pools: Mapping[str, DataFrame],
    group: ColumnNames,
    key: str,
    seed: int = DEFAULT_SEED,
    stage: Stage = unstaged,
) -> DataFrame:
    """Apply `assign_random_candidate` independently to each pool. `pools` maps candidate keys to candidates."""
    sampler = _CandidateSampler(df, pools, group, key, seed, stage)
    sampled_df = sampler.with_sizes(df, "left")
    for candidate_key in pools:
        index = (
            try_mod(
                seeded_hash(f"partner.{candidate_key}", [key], seed),
                _size(candidate_key),
            )
            + 1
        )
        sampled_df = sampler.fetch(
            sampled_df.withColumn("_number", index), candidate_key, "left"
        )
    return sampled_df.drop("_sizes")


def sample_candidates(
    df: DataFrame,
    candidates: DataFrame,
    group: ColumnNames,
    key: str,
    candidate_key: str,
    k: int,
    seed: int = DEFAULT_SEED,
    stage: Stage = unstaged,
) -> DataFrame:
    """Sample `k` candidates (or all, if fewer) from each row's group without replacement, numbered from 1 in `slot`.

    Sampling is uniform and independent across rows, so a candidate may be matched to several rows or to none.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sampler = _CandidateSampler(
        df, {candidate_key: candidates}, group, key, seed, stage
    )
    pool_size = _size(candidate_key)

    def sample_remaining_index(slot: Column) -> Column:
        return (
            seeded_hash(f"partners.{candidate_key}", [key, slot], seed)
            % (pool_size - slot + 1)
            + 1
        )

    slot, index = col("slot"), col("_number")
    slots = explode(sequence(lit(1), least(pool_size, lit(k)).cast("int")))
    sampled_df = (
        sampler.with_sizes(df, "inner").filter(pool_size > 0).withColumn("slot", slots)
    )
    sampled_df = sampled_df.withColumn("_number", sample_remaining_index(slot))
    # Each index is relative to the remaining candidates. Shift it past earlier picks, in reverse, to make it absolute.
    for earlier_slot in range(k - 1, 0, -1):
        offset = (index >= sample_remaining_index(lit(earlier_slot))).cast("int")
        sampled_df = sampled_df.withColumn(
            "_number",
            with_pushdown_barrier(
                index + when(slot > earlier_slot, offset).otherwise(0)
            ),
        )
    return sampler.fetch(sampled_df, candidate_key, "inner").drop("_sizes")


def _size(candidate_key: str) -> Column:
    return col("_sizes")[candidate_key]


class _CandidateSampler:
    """Computes group sizes once, joins them to the input rows, and looks up the sampled candidates.

    Small pools are broadcast. For large pools, the input rows are also counted per group. Sampling is uniform, so the
    two counts give the expected rows per candidate without inspecting the samples.
    """

    def __init__(
        self,
        df: DataFrame,
        pools: Mapping[str, DataFrame],
        group: ColumnNames,
        key: str,
        seed: int,
        stage: Stage,
    ):
        self._pools = pools
        self._group = as_name_list(group)
        self._key = key
        self._seed = seed
        # Counting and numbering add no rows but inflate Spark's size estimates, so check the original pools.
        self._is_small = all(map(fits_broadcast, pools.values()))
        dfs_to_count = pools if self._is_small else {**pools, "_rows": df}
        sizes = join_counts(dfs_to_count, group).select(
            *self._group, struct(*dfs_to_count).alias("_sizes")
        )
        self._sizes = sizes if self._is_small else stage(sizes)

    def with_sizes(self, df: DataFrame, how: JoinType) -> DataFrame:
        if self._is_small:
            return df.join(broadcast(self._sizes), self._group, how)
        return lookup_join(df, self._sizes, self._group, how)

    def fetch(
        self, sampled_df: DataFrame, candidate_key: str, how: JoinType
    ) -> DataFrame:
        pool = self._pools[candidate_key]
        join_keys = [*self._group, "_number"]
        if self._is_small:
            indexed_pool = assign_shuffled_ids(
                pool, candidate_key, "_number", self._seed, self._group
            )
            return sampled_df.join(broadcast(indexed_pool), join_keys, how).drop(
                "_number"
            )

        extra_replicas = floor(
            _size("_rows") / greatest(_size(candidate_key), lit(1)) / ROWS_PER_COPY
        )
        # Rows with a null group have null sizes and are salted across all tasks.
        n_replicas = least(
            extra_replicas + 1, lit(get_task_count(sampled_df.sparkSession))
        )
        indexed_pool = assign_shuffled_ids(
            self.with_sizes(pool, "inner"),
            candidate_key,
            "_number",
            self._seed,
            self._group,
        )
        replicated_df = indexed_pool.withColumn(
            "_copy", explode(sequence(lit(0), n_replicas - 1))
        ).drop("_sizes")
        salted_df = sampled_df.withColumn("_copy", pmod(F.hash(self._key), n_replicas))
        return salted_df.join(replicated_df, [*join_keys, "_copy"], how).drop(
            "_number", "_copy"
        )
