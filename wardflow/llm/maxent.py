"""NumPy routines for the maximum-entropy language model, run by each task on a batch of tokens.

A token is predicted by a two-level hierarchical softmax: first its class, then its slot within the class. Each softmax
adds one weight row per feature to its prior, looked up by hashing the feature together with the node in the tree.
A token and the history used by its features are packed into one integer, called an event, so that sorting groups
identical histories and each softmax is computed once per group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SUFFIX_BYTES = 3
EVENT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class ModelConfig:
    """Feature and output configuration for a model.

    There are `width` classes of `width` slots. The first half of the slots are dedicated to the most frequent words,
    and all other words are hashed by suffix into the second half. Each entry in `features` lists the lookback distances
    of the tokens it combines: by default a bigram, a trigram and a skip bigram. Each has `2 ** table_bits` weight rows.
    """

    width: int = 32
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    table_bits: int = 15

    def __post_init__(self):
        if self.width < 2 or self.width % 2 or not self.features:
            raise ValueError(
                "width must be even and positive, and there must be a feature"
            )
        if (self.n_slots + 1) ** (len(self.distances) + 1) >= 2**63:
            raise ValueError(
                "the features look back to more tokens than fit in an event"
            )

    @property
    def distances(self) -> list[int]:
        return sorted({distance for feature in self.features for distance in feature})

    @property
    def n_slots(self) -> int:
        return self.width**2

    @property
    def n_own_slots(self) -> int:
        return self.n_slots // 2

    @property
    def n_rows(self) -> int:
        return len(self.features) << self.table_bits


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words plus an empty end token. Return the flat tokens and per-text counts."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return tokens.flatten(), pc.list_value_length(tokens).to_numpy()


def assign_slots(
    tokens: pa.Array, ranks: np.ndarray, config: ModelConfig
) -> np.ndarray:
    """Return each token's slot given its frequency rank, which is -1 for unranked tokens."""
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        tokens.offset : tokens.offset + len(tokens) + 1
    ]
    data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
    suffix_hash = np.zeros(len(tokens), np.uint64)
    for offset_from_end in range(1, SUFFIX_BYTES + 1):
        positions = offsets[1:] - offset_from_end
        suffix_hash = _mix_hash(
            suffix_hash + data[np.where(positions >= offsets[:-1], positions, -1)]
        )
    shared_slots = config.n_own_slots + (suffix_hash >> 33).astype(np.int32) % (
        config.n_slots - config.n_own_slots
    )
    return np.where((ranks >= 0) & (ranks < config.n_own_slots), ranks, shared_slots)


def encode_events(
    slots: np.ndarray, lengths: np.ndarray, config: ModelConfig
) -> np.ndarray:
    """Pack each token's history and slot into a mixed-radix integer, using `n_slots` as start-of-text padding."""
    positions = np.arange(len(slots)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    histories = np.zeros(len(slots), np.int64)
    for distance in config.distances:
        histories *= config.n_slots + 1
        histories += np.where(
            positions >= distance, np.roll(slots, distance), config.n_slots
        )
    return histories * config.n_slots + slots


class MaxEntModel:
    """The conditional distribution over slots. With all-zero `weights`, probabilities are proportional to `masses`."""

    def __init__(self, config: ModelConfig, masses: np.ndarray, weights: np.ndarray):
        self._shape, self._weights = config, weights
        masses_by_class = np.maximum(masses, 1e-30).reshape(config.width, config.width)
        priors = np.vstack([masses_by_class.sum(axis=1), masses_by_class])
        self._log_priors = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self._ones = np.ones(config.width, np.float32)

    def log_lifts(self, events: np.ndarray) -> np.ndarray:
        """Return, for each event, the natural log of the ratio of the token's conditional probability to its prior."""
        unique_events, inverse = np.unique(events, return_inverse=True)
        lifts = np.zeros(len(unique_events))
        for batch, context_ids, targets, nodes, rows in self._decisions(unique_events):
            logits = self._logits(nodes, rows)
            target_scores = (
                logits[context_ids, targets]
                - self._log_priors[nodes[context_ids], targets]
            )
            lifts[batch] += (
                target_scores - np.log(np.exp(logits) @ self._ones)[context_ids]
            )
        return lifts[inverse]

    def tally(
        self,
        events: np.ndarray,
        counts: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate, in place, the observed and model-expected count of each weight's (feature, target) pair.

        `events` must be sorted and unique. `observed - expected` is the gradient of the log likelihood.
        """
        width = self._shape.width
        counts = counts.astype(np.float32)
        # Adding two floats as one complex number halves the indexing. The views also give both operands the same
        # dtype object, which an unpickled array lacks and without which `add.at` is ten times slower.
        expected_pairs = expected.view(np.complex64)
        pair_offsets = np.arange(width // 2)
        for batch, context_ids, targets, nodes, rows in self._decisions(events):
            scores = np.exp(self._logits(nodes, rows))
            scores *= (
                np.bincount(context_ids, counts[batch]).astype(np.float32)
                / (scores @ self._ones)
            )[:, None]
            for feature_rows in rows:
                np.add.at(
                    observed, feature_rows[context_ids] * width + targets, counts[batch]
                )
                np.add.at(
                    expected_pairs,
                    (feature_rows[:, None] * len(pair_offsets) + pair_offsets).ravel(),
                    scores.view(np.complex64).ravel(),
                )

    def _logits(self, nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        logits = self._log_priors.take(nodes, axis=0)
        for feature_rows in rows:
            logits += self._weights.take(feature_rows, axis=0)
        return logits

    def _decisions(self, events: np.ndarray) -> Iterator[tuple]:
        """Iterate over sorted events in batches, yielding once for the class softmax and once for the slot softmax.

        Each item contains the batch slice, each event's context id and target, and each distinct context's tree node
        and weight row per feature.
        """
        width = self._shape.width
        for start in range(0, len(events), EVENT_BATCH_SIZE):
            batch = slice(start, start + EVENT_BATCH_SIZE)
            slot_contexts, slot_ids = _fast_divmod(events[batch], width)
            histories, classes = _fast_divmod(slot_contexts, width)
            for contexts, nodes, targets in (
                (histories, 0 * classes, classes),
                (slot_contexts, classes + 1, slot_ids),
            ):
                is_new = np.diff(contexts, prepend=-1) != 0
                yield batch, is_new.cumsum() - 1, targets, nodes[is_new], self._rows(
                    histories[is_new], nodes[is_new]
                )

    def _rows(self, histories: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        config = self._shape
        slots_by_distance = {}
        histories = histories.astype(np.uint64)
        for distance in reversed(config.distances):
            histories, slots_by_distance[distance] = _fast_divmod(
                histories, config.n_slots + 1
            )
        rows = np.empty((len(config.features), len(nodes)), np.int64)
        for i, distances in enumerate(config.features):
            hashes = nodes.astype(np.uint64)
            for distance in distances:
                hashes = _mix_hash(hashes) + slots_by_distance[distance]
            rows[i] = ((hashes * HASH_MULTIPLIER) >> (64 - config.table_bits)) + (
                i << config.table_bits
            )
        return rows


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute `divmod` using floor division, for which numpy has a fast path."""
    quotient = values // divisor
    return quotient, values - quotient * divisor


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * HASH_MULTIPLIER
    return product ^ (product >> 32)
