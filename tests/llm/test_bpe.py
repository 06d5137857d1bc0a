"""Tests for byte-level BPE with prefix tables, using tiktoken as the reference."""

import os
import random
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from wardflow.llm.bpe import SPLIT_PATTERN, BytePairTokenizer
from wardflow.llm.bpe_prefixes import TokenMatcher, PrefixTable, Vocabulary
from wardflow.llm.jobs import VOCABULARY_FILE, verify_encoding

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def read_ranks(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def matcher():
    return TokenMatcher(Vocabulary(read_ranks(VOCABULARY_FILE)))


def test_sample_encoding_matches_tiktoken(spark):
    encode = make_tiktoken_encoder(read_ranks(VOCABULARY_FILE))
    encoded = [
        (row["doc_id"], encode(row["text"]), row["text"].encode())
        for row in sample_table("documents")
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text).hexdigest(),
        )
        for doc_id, ids, text in encoded
    ]
    result_df = verify_encoding(spark, sample_dir("sf0.01"))
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("round_trip(") == 1
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aeS'sd1٣½ \n\t\x1c\x85 　.-=é́漢😀\x00",
        "'ll",
        "<|endoftext|>",
        "the",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)] + [
        "=" * 300,
        " " * 999,
        "ab" * 5000,
    ]
    docs = with_conflicting_columns(
        documents_from_texts(spark, texts).union(documents(spark, edge_case_rows()))
    ).coalesce(2)
    tokenizer = BytePairTokenizer.from_file(name)
    encode = make_tiktoken_encoder(read_ranks(name))
    encoded = docs.select("text", tokenizer.encode("text").alias("ids")).collect()
    assert len(encoded) == len(texts) + len(edge_case_rows()) and all(
        ids == encode(text or "") for text, ids in encoded
    )
    decoded = (
        spark.createDataFrame(encoded)
        .coalesce(2)
        .select("text", tokenizer.decode("ids"))
        .collect()
    )
    assert all(data == (text or "").encode() for text, data in decoded)


def test_handles_invalid_token_ids_and_empty_input(spark):
    tokenizer = BytePairTokenizer({**BYTE_RANKS, b"ab": 300})
    ids_df = spark.createDataFrame(
        zip([None, [], [300, 255], [None], [-1], [299], [301]]), "ids array<int>"
    )
    assert [data for (data,) in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"",
        b"",
        b"ab\xff",
        *[None] * 4,
    ]
    assert documents(spark).select(tokenizer.round_trip("text")).collect() == []


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**BYTE_RANKS, b"abc": 256}])
def test_rejects_vocabulary_not_derivable_from_byte_merges(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)


def test_prefix_table_encodes_every_prefix(matcher):
    text = "aaaaaaa ------- " + generate_text(60, 0).replace("é", "").replace(" ", "")
    table = PrefixTable(matcher, text.encode())
    encode = make_tiktoken_encoder(read_ranks(VOCABULARY_FILE), ".+")
    assert [table.ids(length) for length in range(len(text))] == [
        encode(text[:length]) for length in range(len(text))
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"the", b" ", b"-" * 70, b"ing", b"\xc3"])),
        min_size=4,
        max_size=4,
    )
)
def test_incremental_updates_match_full_reencoding(matcher, parts):
    prefix, old, new, suffix = map(b"".join, parts)
    table = PrefixTable(matcher, prefix)
    table.append(old)
    table.append(suffix * 4)
    assert table.last == PrefixTable(matcher, prefix + old + suffix * 4).last
    table.replace(len(prefix), len(prefix + old), new)
    assert (table.data, table.last) == (
        prefix + new + suffix * 4,
        PrefixTable(matcher, prefix + new + suffix * 4).last,
    )


def test_replace_reencodes_only_nearby_bytes(matcher):
    table = PrefixTable(matcher, generate_text(5000, 0).encode())
    assert table.replace(1000, 1003, b"an edit") < 400
    assert table.last == PrefixTable(matcher, table.data).last
