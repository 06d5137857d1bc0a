"""A text classifier on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Every word, word bigram and character n-gram of a text is hashed to a learned embedding. The text is represented by
their average, and a softmax layer gives the class probabilities. Tasks run SGD on shards of the labelled examples from
the same initialization, and their parameters are averaged (Zinkevich et al., 2010). Scoring is one pass with no shuffle.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col
from xxhash import xxh32_intdigest

from wardflow.functions.columns import ColumnOrName
from wardflow.functions.draws import DEFAULT_SEED, seeded_hash
from wardflow.llm.corpus import text_or_empty
from wardflow.sources.scratch import Staging

logger = logging.getLogger(__name__)

HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE_BYTE = ord(" ")
REPEAT_MARKER = "\N{DITTO MARK}".encode()
WORDS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters.

    Training uses at most `max_examples` labelled documents, sampled with `seed` and never truncated. Each task runs
    `steps` SGD steps over about `shard_examples` of them, or stops after `max_epochs` if its shard is very small.
    """

    n_classes: int = 2
    bucket_bits: int = 18
    dimensions: int = 8
    char_grams: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 16_000
    shard_examples: int = 2_000
    steps: int = 10_000
    max_epochs: int = 100
    learning_rate: float = 0.5
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Classifier:
    """Model parameters: one embedding per hash bucket, and the output layer that maps a text embedding to logits."""

    settings: ClassifierConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    n_examples: int = 0

    def probability(self, text: ColumnOrName, label: int = 1) -> Column:
        """Return the probability that the full text belongs to class `label`. Null text is treated as empty.

        The model is linear up to the softmax, so logits are precomputed per bucket and then averaged per text.
        """
        logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        bias = self.bias
        settings = self.settings

        def score_text(text: bytes) -> float:
            logit_sums, n_features = np.zeros(len(logits)), 0
            for buckets in features(text, settings):
                logit_sums += logits.take(buckets, axis=1).sum(axis=1)
                n_features += len(buckets)
            return _softmax(logit_sums / n_features + bias)[label]

        @arrow_udf("double")
        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array((score_text(text.as_py()) for text in texts), pa.float64())

        return probabilities(text_or_empty(text).cast("binary"))

    def keep(
        self, docs: DataFrame, threshold: float, label: int = 1, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows whose `probability` is at least `threshold`. An untrained classifier keeps every row."""
        return (
            docs.filter(self.probability(text_col, label) >= threshold)
            if self.n_examples
            else docs
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    settings: ClassifierConfig = ClassifierConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Classifier:
    """Train a classifier on the texts in `docs` and the zero-based class labels in `labels`, joined by id.

    Text is the only input feature. Labels that are null, out of range or have no matching document are ignored.
    Examples are deduplicated by id and label, keeping the text that sorts first. Null text is treated as empty. With no
    examples, all classes are equally likely. The model depends only on the rows and settings, not on partitioning.
    """
    texts = docs.select(col(id_col), text_or_empty(text_col).cast("binary")).toDF(
        "id", "text"
    )
    valid_labels = labels.select(col(id_col), col(label_col).try_cast("int")).toDF(
        "id", "label"
    )
    valid_labels = (
        valid_labels.filter(col("label").between(0, settings.n_classes - 1))
        .join(texts, "id", "left_semi")
        .distinct()
    )
    sample_hash = seeded_hash("classifier.sample", ["id", "label"], settings.seed)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("label", "ascending")])
        model = _train_sgd(
            shard["text"].to_pylist(), shard["label"].to_pylist(), settings
        )
        return pa.table(
            {
                "n": [len(shard)],
                "parameters": [[param.ravel() for param in _get_parameters(model)]],
            }
        )

    with Staging(docs.sparkSession) as stage:
        sample = stage(valid_labels.orderBy(sample_hash).limit(settings.max_examples))
        n_shards = max(ceil(sample.count() / settings.shard_examples), 1)
        examples = (
            texts.join(broadcast(sample), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
        )
        shards = examples.withColumn(
            "shard", (sample_hash % n_shards).cast("int")
        ).repartitionById(n_shards, "shard")
        fitted = (
            shards.groupBy("shard")
            .applyInArrow(fit_shard, "n bigint, parameters array<array<float>>")
            .toArrow()
        )

    model = _init_classifier(settings)
    n_examples = sum(fitted["n"].to_pylist())
    logger.info(
        "Trained a classifier on %d examples in %d shards", n_examples, len(fitted)
    )
    avg_params = [np.zeros_like(param) for param in _get_parameters(model)]
    for n, shard_params in zip(fitted["n"].to_pylist(), fitted["parameters"]):
        for avg_param, param in zip(avg_params, shard_params):
            avg_param += (
                n / n_examples * param.values.to_numpy().reshape(avg_param.shape)
            )
    return Classifier(settings, *avg_params, n_examples)


def features(text: bytes, settings: ClassifierConfig) -> Iterator[np.ndarray]:
    """Yield batches of hash buckets for a text's words, word bigrams, character n-grams and end-of-text marker.

    Character n-grams cover a single word and its surrounding spaces. A word equal to the previous one is replaced with
    `REPEAT_MARKER`, so the model learns repetition as one pattern rather than separately for each word.
    """

    def to_buckets(*hashes: np.ndarray) -> np.ndarray:
        return (np.concatenate(hashes) * HASH_MULTIPLIER) >> (32 - settings.bucket_bits)

    words = [
        REPEAT_MARKER if word == prev_word else word
        for prev_word, word in pairwise([b"", *text.split()])
    ]
    word_hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
    yield to_buckets(
        np.ones(1, np.uint32),
        word_hashes,
        word_hashes[:-1] * HASH_MULTIPLIER + word_hashes[1:],
    )
    for start in range(0, len(words), WORDS_PER_BATCH):
        padded_text = b" ".join([b"", *words[start : start + WORDS_PER_BATCH], b""])
        ngram_hashes = chars = np.frombuffer(
            padded_text.decode().encode("utf-32-le"), "<u4"
        )
        within_word = np.ones(len(chars), bool)
        for size in range(2, max(settings.char_grams, default=0) + 1):
            ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + chars[size - 1 :]
            within_word = within_word[:-1] & (
                size == 2 or chars[size - 2 : -1] != SPACE_BYTE
            )
            if size in settings.char_grams:
                yield to_buckets(ngram_hashes[within_word])


def _extract_hashed_features(
    text: bytes, settings: ClassifierConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    batch_counts = [
        np.unique(batch, return_counts=True) for batch in features(text, settings)
    ]
    all_buckets, counts = map(np.concatenate, zip(*batch_counts))
    buckets, inverse = np.unique(all_buckets, return_inverse=True)
    return buckets, (np.bincount(inverse, counts) / counts.sum()).astype(np.float32)


def _init_classifier(settings: ClassifierConfig) -> Classifier:
    output = np.random.default_rng(settings.seed).normal(
        size=(settings.dimensions, settings.n_classes)
    )
    output = (output / np.linalg.norm(output, axis=0)).astype(np.float32)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    return Classifier(
        settings, embeddings, output, np.zeros(settings.n_classes, np.float32)
    )


def _get_parameters(model: Classifier) -> list[np.ndarray]:
    return [model.embeddings, model.output, model.bias]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _train_sgd(
    texts: Sequence[bytes], labels: Sequence[int], settings: ClassifierConfig
) -> Classifier:
    """Minimize log loss with per-example SGD, shuffling each epoch and decaying the learning rate linearly to zero.

    Embedding updates are scaled so that the average embedding moves equally far for long and short texts.
    """
    feature_bags = [_extract_hashed_features(text, settings) for text in texts]
    rng = np.random.default_rng(settings.seed)
    n_epochs = min(ceil(settings.steps / len(feature_bags)), settings.max_epochs)
    order = np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(n_epochs)]
    )
    model = _init_classifier(settings)
    embeddings, output, bias = _get_parameters(model)
    for example_idx, lr in zip(
        order, np.linspace(settings.learning_rate, 0, len(order), dtype=np.float32)
    ):
        buckets, weights = feature_bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        text_embedding = weights @ vectors
        error = _softmax(text_embedding @ output + bias)
        error[labels[example_idx]] -= 1
        embeddings[buckets] = vectors - np.outer(
            weights * (lr / (weights @ weights)), output @ error
        )
        lr /= 10 * (1 + text_embedding @ text_embedding)
        output -= lr * np.outer(text_embedding, error)
        bias -= lr * error
    return model
