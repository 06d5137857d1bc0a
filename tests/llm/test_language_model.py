"""Tests for the maximum-entropy language model: exact counts, normalization and held-out likelihood gain."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_rows,
    sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir
from wardflow.llm.jobs import score_likelihood
from wardflow.llm.language_model import train_language_model
from wardflow.llm.maxent import MaxEntModel, ModelConfig, encode_events

SMALL_CONFIG = ModelConfig(width=4, table_bits=10)


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(train_texts: list, rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    doc_freqs = [
        (doc_id, [counts[token] for token in reference_tokenize(text)])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((freq + 0.1) / smoothed_total) for freq in freqs),
        )
        for doc_id, freqs in doc_freqs
    ]


def test_sample_base_scores_are_exact_and_model_beats_baseline(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_table("documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    scored_rows = score_likelihood(spark, sample_dir("sf0.01")).collect()
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored_rows],
        reference_unigram_scores(train_texts, rows),
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(reference_tokenize(text)) for text in train_texts)
    }
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.1
    )


def test_edge_case_counts_are_exact_with_shuffle_join(spark, without_broadcast):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (50, "never seen " * 500, None)])
    )
    model = train_language_model(
        docs.filter("NOT doc_id <=> 50"), SMALL_CONFIG, steps=0, n_frequent=8
    )
    scored_df = model.score(docs, keep=["doc_id", "score"])
    assert scored_df.columns == ["doc_id", "score", "n_tokens", "n_known", "base_score"]
    expected = reference_unigram_scores(
        [text for _, text, _ in edge_case_rows()],
        [(r.doc_id, r.text) for r in docs.collect()],
    )
    assert_same_rows(scored_df.drop("score").collect(), expected)
    per_token_offset = log10(model.unigrams.total / (model.unigrams.total + 7 * 0.1))
    assert all(
        row.score == pytest.approx(row.base_score + row.n_tokens * per_token_offset)
        for row in scored_df.collect()
    )


def test_tiny_corpus_probabilities_sum_to_less_than_one(spark):
    docs = documents_from_texts(spark, [None, "", "word"] * 3)
    scored_rows = (
        train_language_model(docs, steps=1)
        .score(docs.filter("doc_id IN (1, 2)"))
        .collect()
    )
    assert sum(10**row.score for row in scored_rows) < 1


def test_skip_gram_features_learn_distance_two_dependencies(spark):
    rng = random.Random(0)
    pairs = [("up", "down"), ("in", "out")]

    def make_text(swapped: bool) -> str:
        indices = [rng.randrange(2) for _ in range(30)]
        return " ".join(f"{pairs[i][0]} and {pairs[i ^ swapped][1]}" for i in indices)

    train_df = documents_from_texts(spark, [make_text(False) for _ in range(200)])
    test_df = documents_from_texts(spark, [make_text(False), make_text(True)])
    model = train_language_model(
        train_df, ModelConfig(width=4, features=((1,), (2,)), table_bits=10), steps=3
    )
    unswapped_row, swapped_row = sorted(model.score(test_df).collect())
    assert (
        unswapped_row.score > unswapped_row.base_score + 20
        and unswapped_row.score > swapped_row.score + 10
    )


def test_slot_probabilities_sum_to_one_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    base_probs = rng.dirichlet(np.ones(SMALL_CONFIG.n_slots))
    weights = rng.normal(size=(SMALL_CONFIG.n_rows, SMALL_CONFIG.width)).astype(
        np.float32
    )
    model = MaxEntModel(SMALL_CONFIG, base_probs, weights)
    sequences = np.array(
        [[3, 9, last_slot] for last_slot in range(SMALL_CONFIG.n_slots)]
    )
    last_events = encode_events(
        sequences.ravel(), np.full(SMALL_CONFIG.n_slots, 3), SMALL_CONFIG
    )[2::3]
    assert base_probs @ np.exp(model.log_lifts(last_events)) == pytest.approx(1)

    events = encode_events(
        rng.integers(SMALL_CONFIG.n_slots, size=3000),
        np.array([1, 999, 2000]),
        SMALL_CONFIG,
    )
    observed, expected = np.zeros((2, weights.size), np.float32)
    model.tally(*np.unique(events, return_counts=True), observed, expected)
    direction = np.sign(observed - expected).reshape(weights.shape)
    lifts_plus, lifts_minus = (
        MaxEntModel(SMALL_CONFIG, base_probs, weights + step * direction).log_lifts(
            events
        )
        for step in (1e-3, -1e-3)
    )
    assert (lifts_plus - lifts_minus).sum() / 2e-3 == pytest.approx(
        np.abs(observed - expected).sum(), rel=1e-3
    )


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark), SMALL_CONFIG, steps=1)
    assert model.score(documents(spark)).collect() == []
    (row,) = model.score(documents_from_texts(spark, ["two words"])).collect()
    assert tuple(row) == (0, 3, 0, 0, pytest.approx(3 * log10(1 / 8)))
