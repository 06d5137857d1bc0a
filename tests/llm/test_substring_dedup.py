"""Tests for substring deduplication using content-defined chunking."""

import random

import numpy as np

from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from wardflow.llm.jobs import cut_repeated_passages
from wardflow.llm.substring_dedup import (
    GEAR_TABLE,
    _compute_span_offsets,
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_passages,
)


def reference_dedup(texts: list[str]) -> list[str]:
    """Scan the spans of all texts in order and remove any span that has already been seen."""
    seen, results = set(), []
    for text in map(str.encode, texts):
        keep_mask = np.ones(len(text), bool)
        for start, end in zip(*_compute_span_offsets(text, 20, 12)):
            keep_mask[start:end] &= text[start:end] not in seen
            seen.add(text[start:end])
        results.append(np.frombuffer(text, np.uint8)[keep_mask].tobytes().decode())
    return results


def get_deduplicated_texts(docs) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            remove_repeated_passages(docs).select("doc_id", "text")
        )
    ]


def test_gear_hashes_match_rolling_reference():
    data = generate_text(40, 0).encode()
    state = 0
    expected = []
    for byte in data:
        state = (2 * state + int(GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    for length in (0, 1, 3, len(data)):
        assert (
            compute_gear_hashes(np.frombuffer(data[:length], np.uint8)).tolist()
            == expected[:length]
        )


def test_chunks_vary_in_length_and_are_stable_under_insertion():
    def get_chunks(text: str) -> set[bytes]:
        _, offsets = find_chunk_boundaries(text.encode(), 12)
        return {text.encode()[start:end] for start, end in zip(offsets, offsets[1:])}

    before, after = (
        get_chunks(generate_text(500, 1) + separator + generate_text(500, 2))
        for separator in (" ", " some inserted words ")
    )
    assert {len(chunk.split()) for chunk in before} == set(range(1, 13))
    assert len(before - after) <= 4


def test_sample_dedup_removes_only_previously_seen_spans(spark):
    texts = [
        row["text"]
        for row in sorted(sample_table("documents"), key=lambda row: row["doc_id"])
    ]
    result_rows = sorted(cut_repeated_passages(spark, sample_dir("sf0.01")).collect())
    assert [row.text for row in result_rows] == reference_dedup(texts)
    assert all(
        row.removed_bytes == len(text.encode()) - len(row.text.encode())
        for text, row in zip(texts, result_rows)
    )


def test_detects_all_51_word_duplicates_and_no_19_word_duplicates(spark):
    rng = random.Random(0)
    long_passages = [generate_text(51, i) for i in range(150)] + [
        " ".join(rng.choices("abcdefghij", k=51)) for _ in range(150)
    ]
    passages = long_passages + [generate_text(19, ("short", i)) for i in range(100)]
    doc_parts = [
        (generate_text(i % 30, ("a", i)), passage, generate_text(i % 23, ("b", i)))
        for i, passage in enumerate(passages * 2)
    ]
    texts = [" ".join(parts).strip() for parts in doc_parts]
    deduped_texts = get_deduplicated_texts(
        documents_from_texts(spark, texts).repartition(5)
    )
    for i, ((prefix, passage, suffix), text) in enumerate(
        zip(doc_parts, deduped_texts)
    ):
        if i >= len(passages) and passage in long_passages:
            assert (
                text.startswith(prefix)
                and text.endswith(suffix)
                and len(texts[i].split()) - len(text.split()) >= 20
            )
        else:
            assert text == texts[i]


def test_keeps_one_copy_of_frequent_passage_regardless_of_partitioning(
    spark, without_broadcast
):
    texts = [
        f"{generate_text(i % 40, i)}\n{generate_text(90, 'hot')}\n{generate_text(i % 7, -i)}"
        for i in range(300)
    ]
    texts += [
        texts[5],
        "again and " * 200,
        f"{generate_text(80, 'own')} {generate_text(30, 'gap')} {generate_text(80, 'own')}",
    ]
    expected = reference_dedup(texts)
    assert sum(generate_text(90, "hot") in text for text in expected) == 1
    assert (
        expected[-3] == ""
        and 0 < len(expected[-2]) < 200
        and expected[-1].count(generate_text(80, "own")) == 1
    )
    for n_partitions in (1, 7):
        assert (
            get_deduplicated_texts(
                documents_from_texts(spark, texts).repartition(n_partitions)
            )
            == expected
        )


def test_leaves_edge_case_rows_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    for input_df in (docs, docs.coalesce(1)):
        deduped_df = remove_repeated_passages(input_df, spans_col=None)
        assert deduped_df.columns == docs.columns and collect_sorted_rows(
            deduped_df
        ) == collect_sorted_rows(docs)


def test_null_doc_id_has_lowest_dedup_priority(spark):
    text = generate_text(60, 0)
    docs = documents(spark, [(None, text, "a"), (9, text, "b")]).coalesce(1)
    deduped_df = remove_repeated_passages(docs, spans_col="source")
    assert collect_sorted_rows(deduped_df) == [
        (None, "", [(0, len(text.encode()))]),
        (9, text, []),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark)).collect() == []
