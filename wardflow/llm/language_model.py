"""Text scoring with a hashed maximum-entropy language model (Goodman, 2001; Mikolov et al., 2011).

Each word's prior is its smoothed count over the training set. Hashed n-gram and skip-gram features reweight the prior
through a class-factored softmax (see `maxent`), in which rare words with the same suffix share weights. The result is
a normalized distribution over all known words plus one unknown word per suffix bucket.

Training splits the texts into a few large batches. For each batch, tasks compute partial gradients, Spark sums them,
and the weights are updated once. Every training token is used, and the weight table has a fixed size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log10,
    md5,
    posexplode,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from wardflow.functions.columns import ColumnNames, as_name_list
from wardflow.functions.draws import seeded_hash
from wardflow.llm.batches import slice_texts
from wardflow.llm.corpus import text_or_empty
from wardflow.llm.maxent import (
    MaxEntModel,
    ModelConfig,
    encode_events,
    assign_slots,
    tokenize,
)
from wardflow.operators.joins import lookup_join
from wardflow.sources.scratch import Stage, Staging, materialize

AGGREGATION_BATCH_BYTES = 8 << 20
GRADIENT_BLOCKS = 256
# Shrinks a weight's update until its observed or expected count in a batch reaches roughly this value.
DAMPING = 4.0


@dataclass(frozen=True)
class Unigrams:
    """Unigram statistics sent to every task: the totals, plus the most frequent tokens and their counts."""

    n_tokens: int
    n_types: int
    smoothing: float
    frequent: pa.Array
    frequent_counts: np.ndarray

    @property
    def total(self) -> float:
        """The sum of all smoothed counts, including the unknown token's."""
        return self.n_tokens + self.smoothing * (self.n_types + 1)

    def top(self, n: int) -> "Unigrams":
        """Return the same totals with only the top `n` tokens, copied so that the rest are not serialized to tasks."""
        return replace(
            self,
            frequent=pa.concat_arrays([self.frequent[:n]]),
            frequent_counts=self.frequent_counts[:n],
        )

    def ranks(self, tokens: pa.Array, limit: int | None = None) -> np.ndarray:
        """Return each token's rank among the `limit` most frequent tokens, or -1 if it is not among them."""
        return (
            pc.index_in(tokens, value_set=self.frequent[:limit])
            .fill_null(-1)
            .to_numpy()
        )

    def slots(self, tokens: pa.Array, config: ModelConfig) -> np.ndarray:
        return assign_slots(tokens, self.ranks(tokens, config.n_own_slots), config)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the `count` of every training `token`, the per-slot `masses`, and the feature weights."""

    counts: DataFrame
    unigrams: Unigrams
    shape: ModelConfig
    masses: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, keep: ColumnNames = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score each full text and return the `keep` columns plus the following, which overwrite any of the same name.

        `n_tokens` counts the words and the end token, and `n_known` those seen in training. `base_score` is the log10
        probability under the smoothed unigram counts alone, and `score` is the log10 probability under the full model.

        A null or blank text consists of just the end token. Every row is scored, even with duplicate or missing values.
        Frequent tokens are looked up within the task and only the rest are joined with `counts`, which avoids hot keys.
        """
        texts = docs.select(struct(*as_name_list(keep)), text_or_empty(text_col)).toDF(
            "row", "text"
        )
        with Staging(docs.sparkSession) as stage:
            scored = stage(
                self._score_in_tasks(texts.withColumn("digest", unhex(md5("text"))))
            )
            # Duplicate texts have the same digest and rare tokens, so divide their sums by the number of copies.
            rare_tokens = scored.select(
                "digest", posexplode("rare").alias("place", "token")
            )
            n_copies = count_if(col("place") == 0)
            rare_stats = rare_tokens.join(self.counts, "token", "left").groupBy(
                "digest"
            )
            rare_stats = rare_stats.agg(
                (count("count") / n_copies).cast("bigint").alias("rare_known"),
                (
                    F.sum(log10(col("count") / self.unigrams.smoothing + 1)) / n_copies
                ).alias("rare_gain"),
            )
            base_score = col("base") + coalesce("rare_gain", lit(0.0))
            output_cols = {
                "n_tokens": col("n_tokens"),
                "n_known": col("n_frequent") + coalesce("rare_known", lit(0)),
                "base_score": base_score,
                "score": base_score + col("lift"),
            }
            row = col("row")
            for name, value in output_cols.items():
                row = row.withField(name, value)
            joined = lookup_join(scored.drop("rare"), stage(rare_stats), "digest")
            return materialize(joined.select(row.alias("row")).select("row.*"))

    def _score_in_tasks(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with token counts, `lift`, the `rare` tokens, and a `base` score treating those as unknown."""
        unigrams = self.unigrams
        config = self.shape
        maxent = MaxEntModel(self.shape, self.masses, self.weights)
        log_priors = np.log10(
            (np.append(unigrams.frequent_counts, 0) + unigrams.smoothing)
            / unigrams.total
        )
        unknown_correction = log(self.masses.sum() / unigrams.total)

        def score_slice(docs: pa.RecordBatch) -> pa.RecordBatch:
            tokens, lengths = tokenize(docs["text"])
            ranks = unigrams.ranks(tokens)
            starts = np.cumsum(lengths) - lengths
            lifts = (
                maxent.log_lifts(
                    encode_events(assign_slots(tokens, ranks, config), lengths, config)
                )
                - unknown_correction
            )
            n_rare = np.add.reduceat(ranks < 0, starts, dtype=np.int64)
            return pa.record_batch(
                {
                    "row": docs["row"],
                    "digest": docs["digest"],
                    "n_tokens": lengths.astype(np.int64),
                    "n_frequent": lengths - n_rare,
                    "base": np.add.reduceat(log_priors[ranks], starts),
                    "lift": np.add.reduceat(lifts, starts) / log(10),
                    "rare": pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(n_rare)), tokens.filter(ranks < 0)
                    ),
                }
            )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                score_slice(batch[row_slice])
                for batch in batches
                for row_slice in slice_texts(batch["text"])
            )

        score_schema = StructType.fromDDL(
            "n_tokens bigint, n_frequent bigint, base double, lift double, rare array<string>"
        )
        return texts.mapInArrow(
            score_partition, StructType([*texts.drop("text").schema, *score_schema])
        )


def train_language_model(
    docs: DataFrame,
    config: ModelConfig = ModelConfig(),
    steps: int = 6,
    smoothing: float = 0.1,
    n_frequent: int = 1 << 17,
    text_col: str = "text",
    stage: Stage = materialize,
) -> LanguageModel:
    """Train a model on all texts in `docs`, using `steps` gradient steps over disjoint batches.

    `smoothing` is added to every count. Tasks keep the counts of the `n_frequent` most frequent tokens in memory, which
    does not affect results. `stage` materializes the full count table, which must remain available during scoring.

    Null texts are treated as empty, and duplicate rows are each counted. With no training texts, all tokens are unknown
    and equally likely. Partitioning affects the weights only through floating-point rounding.
    """
    if smoothing <= 0 or n_frequent < config.n_own_slots:
        raise ValueError(
            "smoothing must be positive, and n_frequent must cover the words with slots of their own"
        )
    text = text_or_empty(text_col).alias("text")
    texts = docs.select(text)
    partial_counts = texts.mapInArrow(
        _count_tokens, "values string, counts bigint"
    ).toDF("token", "count")
    counts = stage(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    n_tokens, n_types = counts.agg(F.sum("count"), count("*")).first()
    top_counts = counts.orderBy(desc("count"), "token").limit(n_frequent).toArrow()
    frequent = top_counts["token"].cast(pa.string()).combine_chunks()
    unigrams = Unigrams(
        n_tokens or 0, n_types, smoothing, frequent, top_counts["count"].to_numpy()
    )

    weights = np.zeros((config.n_rows, config.width), np.float32)
    model = LanguageModel(
        counts,
        unigrams,
        config,
        _compute_slot_masses(counts, unigrams, config),
        weights,
    )
    # Each task emits a full gradient table, so give it at least a partition's worth of texts and ~1 token per weight.
    n_tasks = min(texts.rdd.getNumPartitions(), unigrams.n_tokens / weights.size)
    n_tasks = max(ceil(n_tasks / max(steps, 1)), 1)
    for step in range(steps):
        batch_df = docs.filter(
            seeded_hash("language_model.batch", [text_col]) % steps == step
        ).select(text)
        model = replace(
            model,
            weights=model.weights
            + _compute_weight_update(batch_df.coalesce(n_tasks), model),
        )
    return model


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[tuple[pa.Array, np.ndarray]]]:
    """Yield chunks of texts large enough to be worth pre-aggregating, each tokenized lazily in small slices."""
    for batch in batches:
        for chunk in slice_texts(batch["text"], AGGREGATION_BATCH_BYTES):
            texts = batch["text"][chunk]
            yield (tokenize(texts[row_slice]) for row_slice in slice_texts(texts))
            # Release Arrow's pooled memory, which neither numpy nor the worker's next task can reuse.
            pa.default_memory_pool().release_unused()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _tokenize_batches(batches):
        yield pa.RecordBatch.from_struct_array(
            pc.value_counts(pa.chunked_array([tokens for tokens, _ in chunk]))
        )


def _compute_slot_masses(
    counts: DataFrame, unigrams: Unigrams, config: ModelConfig
) -> np.ndarray:
    """Sum the smoothed token counts per slot, reserving mass for one unknown token in every shared slot."""

    def sum_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(config.n_slots)
        for batch in batches:
            slots = unigrams.slots(batch["token"].cast(pa.string()), config)
            sums += np.bincount(
                slots, batch["count"].to_numpy() + unigrams.smoothing, config.n_slots
            )
        yield pa.record_batch({"slot": np.arange(config.n_slots), "mass": sums})

    totals = (
        counts.mapInArrow(sum_by_slot, "slot bigint, mass double")
        .groupBy("slot")
        .sum("mass")
        .toArrow()
    )
    masses = np.where(
        np.arange(config.n_slots) < config.n_own_slots, 0, unigrams.smoothing
    )
    masses[totals[0].to_numpy()] += totals[1].to_numpy()
    return masses


def _compute_weight_update(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the weight update for one gradient step over `texts`.

    Each weight's gradient is divided by its damped curvature, so rare and frequent features learn at similar rates, and
    by the number of features, since all are updated at once. Updates are bounded by `2 / features` for any data.
    """
    config = model.shape
    masses = model.masses
    unigrams = model.unigrams.top(model.shape.n_own_slots)
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(model.weights)
    n_blocks = min(GRADIENT_BLOCKS, 1 << config.table_bits)

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        maxent = MaxEntModel(config, masses, broadcast_weights.value)
        stats = np.zeros((2, config.n_rows * config.width), np.float32)
        for chunk in _tokenize_batches(batches):
            events = (
                encode_events(unigrams.slots(tokens, config), lengths, config)
                for tokens, lengths in chunk
            )
            maxent.tally(
                *np.unique(np.concatenate(list(events)), return_counts=True), *stats
            )
        for block_id, block_stats in enumerate(np.split(stats, n_blocks, axis=1)):
            yield pa.record_batch(
                {"block": [block_id], "tallies": [block_stats.tobytes()]}
            )

    def compute_block_update(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            np.frombuffer(blob.as_py(), np.float32)
            for batch in batches
            for blob in batch["tallies"]
        )
        observed, expected = sum(
            partial.astype(np.float64) for partial in partials
        ).reshape(2, -1)
        update = (
            (observed - expected)
            / ((observed + expected) / 2 + DAMPING)
            / len(config.features)
        )
        yield pa.record_batch(
            {"block": [key[0].as_py()], "step": [update.astype(np.float32).tobytes()]}
        )

    stats_df = texts.mapInArrow(compute_partial_stats, "block bigint, tallies binary")
    updates = np.zeros_like(model.weights).reshape(n_blocks, -1)
    for block_id, update in (
        stats_df.groupBy("block")
        .applyInArrow(compute_block_update, "block bigint, step binary")
        .collect()
    ):
        updates[block_id] = np.frombuffer(update, np.float32)
    broadcast_weights.destroy()
    return updates.reshape(model.weights.shape)
