"""Mix sources according to target weights and distribute them over shuffled shards, using only built-in functions.

1. Weights are converted to target word counts. What a source cannot supply within `max_epochs` is redistributed.
2. A source's documents, in seeded random order and repeated for each epoch, form a stream of words. The stream is
   truncated at the target and split into blocks: the source's quota. A document goes whole to its midpoint's block.
3. A hypergeometric splitting tree allocates the quotas to shards, as disjoint ranges of each source's permuted blocks.
4. Each shard shuffles its own documents.

Planning uses only ids and sizes. Texts are not shuffled until `DataMix.documents` is used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, fsum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wardflow.functions.draws import DEFAULT_SEED, SEEDED_HASH_BITS, seeded_hash
from wardflow.llm.corpus import to_keyed_rows, row_key, word_count
from wardflow.llm.hypergeometric import split_quotas
from wardflow.operators.joins import lookup_join
from wardflow.operators.numbering import SLICES_PER_TASK, add_row_number
from wardflow.operators.selection import first_per_key
from wardflow.operators.skew import get_task_count
from wardflow.sources.scratch import Staging, materialize

# Either a mapping from source name to weight, or a sequence of weights cycled over the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]

WORDS_PER_SHARD = 1 << 24
MIN_SHARDS = 64
# A prime larger than any quota, so that multiplying by it modulo the quota permutes the blocks.
BLOCK_STRIDE = 6_364_136_223_846_793_061


@dataclass(frozen=True)
class DataMix:
    """A planned data mix. `plan` has one row per input row, and `ranges` holds the leaves of the splitting tree."""

    docs: DataFrame
    id_col: str
    plan: DataFrame
    ranges: DataFrame
    n_shards: int
    block_words: int
    seed: int

    def report(self) -> DataFrame:
        """Return each input row's id, `size`, its source's `source_size` and `target`, and the words `taken` from it.

        These are followed by its `source` and the `shards` that contain a copy of it.
        """
        doc_shards = (
            self._draws()
            .groupBy("key", "copy")
            .agg(sort_array(collect_list("shard")).alias("shards"))
        )
        shards = coalesce("shards", array().cast("array<bigint>"))
        return self.plan.join(doc_shards, ["key", "copy"], "left").select(
            col("key.id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (col("size") * size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )

    def documents(self, shard_col: str | None = "shard") -> DataFrame:
        """Return each input row once per time it is sampled, with one partition per shard, in shuffled order.

        If `shard_col` is set, the shard number is written to it, replacing any existing column of that name.
        """
        rows = first_per_key(to_keyed_rows(self.docs, self.id_col), "key", ["key"])
        sort_key = seeded_hash("mix.order", ["key", "copy", "epoch"], self.seed)
        sharded = (
            self._draws()
            .join(rows, "key")
            .repartitionById(self.n_shards, col("shard").cast("int"))
        )
        row = col("row").withField(shard_col, col("shard")) if shard_col else col("row")
        return (
            sharded.sortWithinPartitions("shard", sort_key)
            .select(row.alias("row"))
            .select("row.*")
        )

    def _draws(self) -> DataFrame:
        """Return the assigned `shard` for each `epoch` in which a row is sampled."""
        n_epochs = F.ceil((col("target") - col("middle")) / col("source_size"))
        sampled = self.plan.filter("size > 0 AND middle < target")
        sampled = sampled.withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        block = floor(
            (col("epoch") * col("source_size") + col("middle")) / self.block_words
        )
        offset = seeded_hash("mix.blocks", ["source_no"], self.seed)
        position = (
            (block.cast("decimal(18)") * BLOCK_STRIDE + offset) % col("quota")
        ).cast("bigint")
        doc_positions = sampled.select(
            "key", "copy", "epoch", "source_no", position.alias("place")
        )
        block_positions = explode(
            sequence("start", col("start") + col("count") - 1)
        ).alias("place")
        # Force a sort-merge join: Spark would estimate the size from the unexploded ranges and broadcast the blocks.
        blocks = self.ranges.select("source_no", block_positions, "shard").hint("merge")
        return doc_positions.join(blocks, ["source_no", "place"]).drop(
            "source_no", "place"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    n_shards: int | None = None,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataMix:
    """Plan a mix of `budget` times the word count of `docs`, sampling each document at most `max_epochs` times.

    Each source's word count is within half a document of its target. The result depends only on the rows and arguments.
    Shards hold about `WORDS_PER_SHARD` words unless `n_shards` is given. Any number of sources is supported.

    A null source is treated as a separate source, ordered last for a sequence of weights. Sources missing from a
    mapping get zero weight. Null and blank texts have size 0 and are never sampled. Every row counts as a document,
    including duplicates and rows without an id. Empty input yields an empty mix. Other columns are passed through,
    regardless of their names.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("weights must be given, and none may be negative")
    if (
        budget < 0
        or min(max_epochs, block_words, MIN_SHARDS if n_shards is None else n_shards)
        < 1
    ):
        raise ValueError(
            "budget must not be negative, and max_epochs, block_words and n_shards must be positive"
        )

    source_key = struct(col(source_col).cast("string").alias("source"))
    with Staging(docs.sparkSession) as stage:
        doc_sizes = docs.select(
            row_key(docs, id_col), source_key, word_count(text_col)
        ).toDF("key", "origin", "size")
        copy_number = explode(sequence(lit(1), "count")).alias("copy")
        doc_sizes = stage(
            doc_sizes.groupBy(doc_sizes.columns)
            .count()
            .select(*doc_sizes.columns, copy_number)
        )
        source_sizes = stage(
            doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        sources = _with_targets(
            stage(_with_weights(source_sizes, weights)), budget, max_epochs
        )
        sources = sources.withColumn("quota", F.ceil(col("target") / block_words))
        plan = lookup_join(
            _with_stream_midpoint(doc_sizes, seed),
            sources,
            "origin",
            sample_from=doc_sizes,
        )
        plan = materialize(plan.select("*", "origin.source").drop("origin"))

        n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
        n_shards = n_shards or max(
            MIN_SHARDS, ceil(n_blocks * block_words / WORDS_PER_SHARD)
        )
        ranges = materialize(split_quotas(sources, n_blocks, n_shards, seed))
    return DataMix(docs, id_col, plan, ranges, n_shards, block_words, seed)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's `weight` and its zero-based `source_no`, ordered by name with nulls last."""
    name = col("origin.source")
    numbered = add_row_number(sources, [name.isNull(), name], "place").withColumn(
        "source_no", col("place") - 1
    )
    return numbered.withColumn(
        "weight", _get_source_weight(name, col("source_no"), weights)
    )


def _get_source_weight(name: Column, source_no: Column, weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return get(lit([float(weight) for weight in weights]), source_no % len(weights))
    map_args = [
        lit(item) for entry in weights.items() if entry[0] is not None for item in entry
    ]
    mapped_weight = try_element_at(
        create_map(*map_args).cast("map<string, double>"), name
    )
    return when(name.isNull(), float(weights.get(None, 0))).otherwise(
        coalesce(mapped_weight, lit(0.0))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count: its weight times a common scale factor, capped at its capacity.

    Uses water-filling: each iteration redistributes by weight the budget left over by exhausted sources, until no
    further source is exhausted. Each iteration collects one row per distinct weight to the driver.
    """
    weight, scale = col("weight"), 0.0
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    while True:
        is_exhausted = capacity <= weight * scale
        totals_by_weight = sources.groupBy(weight).agg(
            F.sum("source_size").alias("words"),
            F.sum(when(is_exhausted, capacity).otherwise(0)).alias("supplied"),
            count_if(~is_exhausted).alias("n_open"),
        )
        rows = totals_by_weight.collect()
        remaining_budget = budget * sum(row.words for row in rows) - sum(
            row.supplied for row in rows
        )
        active_weight = fsum(row.weight * row.n_open for row in rows)
        if not active_weight or remaining_budget / active_weight <= scale:
            target = least(capacity.cast("double"), weight * scale)
            return sources.select(
                "origin", "source_no", "source_size", target.alias("target")
            )
        scale = remaining_budget / active_weight


def _with_stream_midpoint(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `middle`, the word offset of each document's midpoint within its source's first epoch.

    The cumulative sum is computed within equal-width slices of the random order, so no task sorts an entire source.
    """
    sort_key = seeded_hash("mix.stream", ["key", "copy"], seed)
    slice_bits = (
        SLICES_PER_TASK * get_task_count(doc_sizes.sparkSession) - 1
    ).bit_length()
    sliced = doc_sizes.withColumn(
        "slice", shiftright(sort_key, SEEDED_HASH_BITS - slice_bits)
    )
    slice_cols = ["origin", "slice"]
    offset = F.sum("words").over(Window.partitionBy("origin").orderBy("slice")) - col(
        "words"
    )
    offsets = (
        sliced.groupBy(slice_cols)
        .agg(F.sum("size").alias("words"))
        .select(*slice_cols, offset.alias("before"))
    )
    cumulative = sliced.withColumn(
        "through",
        F.sum("size").over(
            Window.partitionBy(*slice_cols).orderBy(sort_key, "key", "copy")
        ),
    )
    return cumulative.join(offsets, slice_cols).select(
        *doc_sizes.columns, expr("before + through - size / 2").alias("middle")
    )
