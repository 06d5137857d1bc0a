"""Tests for SimHash fingerprints and the Hamming trie join, checked against reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    reference_components,
    documents_from_texts,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    sample_table,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows, sample_dir
from wardflow.llm.hamming_trie import Trie, link_near_values
from wardflow.llm.jobs import group_near_duplicates
from wardflow.llm.simhash import drop_near_duplicates, find_near_duplicates
from wardflow.sources.scratch import Staging


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def clustered_values(n: int, seed: int) -> list[int]:
    """Generate `n` distinct 64-bit values, most at Hamming distance 1 to 3 from a previously generated value."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(set(values)) < n:
        flip_mask = sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.85
            else rng.getrandbits(64)
        )
    return sorted(set(values))[:n]


def brute_force_near_pairs(
    values: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
@pytest.mark.parametrize("n", [1, 2, 3, 700])
def test_trie_finds_each_near_pair_exactly_once(n, max_distance):
    values = clustered_values(n, seed=n)
    index_pairs = [
        pair
        for batch in Trie(np.array(values, np.uint64)).near_pairs(max_distance)
        for pair in zip(*batch)
    ]
    assert sorted(
        (values[min(pair)], values[max(pair)]) for pair in index_pairs
    ) == brute_force_near_pairs(values, max_distance)


def test_finds_edges_across_subtries_of_different_depths(spark):
    values = clustered_values(900, seed=1)
    values_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in values], "value bigint"
    )
    with Staging(spark) as staging:
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in link_near_values(values_df, 2, staging, capacity=70).collect()
        ]
    assert reference_components(values, edges) == reference_components(
        values, brute_force_near_pairs(values, 2)
    )


def test_sample_clusters_match_brute_force(spark):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"]) for row in sample_table("documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]
    assert collect_sorted_rows(
        group_near_duplicates(spark, sample_dir("sf0.01"))
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in edge_case_rows()]
    expected = [
        (doc_id, f"{value:016x}", doc_id if value else 2)
        for doc_id, value in fingerprints
    ]
    assert collect_sorted_rows(find_near_duplicates(docs)) == in_order(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for doc_id, *_ in collect_sorted_rows(deduped_df)] == [
        None,
        -(2**62),
        1,
        2,
        5,
        6,
        7,
        8,
        9,
        9,
    ]


def test_keeps_one_document_from_large_cluster(spark, without_broadcast):
    duplicate_text = generate_text(3000, "hot")
    texts = [
        generate_text(30, i) if i % 3 else f"{duplicate_text} {i % 2 * 'end'}".upper()
        for i in range(150)
    ]
    assert (fingerprint(texts[0]) ^ fingerprint(texts[3])).bit_count() <= 2
    deduped_df = drop_near_duplicates(documents_from_texts(spark, texts)).select(
        "doc_id"
    )
    assert get_physical_plan(deduped_df).count("Exchange") == 2
    assert collect_sorted_rows(deduped_df) == [
        (i,) for i in range(150) if i % 3 or i == 0
    ]


def test_handles_empty_input(spark):
    assert (
        find_near_duplicates(documents(spark)).count()
        == drop_near_duplicates(documents(spark)).count()
        == 0
    )
