"""Substring deduplication using content-defined chunking with a gear rolling hash (Xia et al., 2016).

A chunk boundary is placed before each word whose gear hash is the minimum of some window of `max_chunk_words` words,
so no chunk is longer than that window. Boundaries depend only on nearby bytes, so they realign after an insertion.

Chunks are deduplicated by a 128-bit digest. In a large corpus most short phrases recur by chance, so each chunk is
hashed together with enough following chunks to span `min_words`. The first occurrence of a span in the corpus is kept
and later ones are removed. Any removed text is therefore part of a verbatim repeat of at least `min_words` words.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnull,
    length,
    lit,
    rank,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest, xxh32_intdigest

from wardflow.functions.columns import let
from wardflow.llm.batches import slice_texts
from wardflow.llm.corpus import to_keyed_rows, row_key

# The hash is this many bits wide and shifts by one bit per byte, so older bytes no longer affect it.
GEAR_WINDOW_BYTES = 16
GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) >> GEAR_WINDOW_BYTES for byte in range(256)],
    np.uint16,
)
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# Each task detects duplicates locally, before the shuffle, within slices of this much text.
LOCAL_DEDUP_BYTES = 16 << 20


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    max_chunk_words: int = 12,
    spans_col: str | None = "removed",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that already occur in a document with a lower id or earlier in the same document.

    All rows and columns are returned. If set, `spans_col` holds the `start` and `end` UTF-8 byte offsets of each removed
    range and overwrites any column of that name. Only whole words are removed, along with their trailing whitespace.

    Repeats shorter than `min_words` are kept. A repeat of at least `min_words + 2 * max_chunk_words + 7` words (51 by
    default) is always detected, and is removed except for a partial chunk or two at its ends. A periodic text is
    reduced to one period, and an exact copy of a document becomes empty.

    Null, blank and short texts are unchanged. Null ids sort last. Rows that are equal in every column are treated as
    one document and get identical results. Empty input returns no rows.
    """
    if min(min_words, max_chunk_words) < 1:
        raise ValueError("min_words and max_chunk_words must be positive")
    texts = docs.select(
        row_key(docs, id_col).alias("key"), col(text_col).cast("binary").alias("text")
    )
    spans = _hash_spans(
        texts.where("text IS NOT NULL").select("key.*", "text"),
        min_words,
        max_chunk_words,
    )

    # Salt the duplicates already found locally to avoid hot keys. Only one row per digest and local slice stays unsalted.
    key = struct("unnamed", "id", "content")
    digest_window = Window.partitionBy(
        "high", "low", when(col("settled"), F.hash(key, "start"))
    )
    is_later_occurrence = (
        rank().over(digest_window.orderBy("unnamed", "id", "content", "start")) > 1
    )
    duplicate_spans = spans.withColumn(
        "repeats", col("settled") | is_later_occurrence
    ).where("repeats")
    ranges = sort_array(collect_list(struct("start", "end")))
    removals = duplicate_spans.groupBy(key.alias("key")).agg(
        let(ranges, _merge_ranges).alias("ranges")
    )

    text = col("row")[text_col].cast("string")
    deduped_text = let(
        text.cast("binary"),
        lambda text_bytes: _remove_ranges(text_bytes, col("ranges")),
    )
    row = col("row").withField(
        text_col, when(isnull("ranges"), text).otherwise(deduped_text)
    )
    if spans_col:
        row = row.withField(
            spans_col,
            coalesce("ranges", array().cast(removals.schema["ranges"].dataType)),
        )
    return (
        to_keyed_rows(docs, id_col)
        .join(removals, "key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at every byte, vectorized by doubling the window on each pass."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    text: bytes, max_chunk_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk boundaries, from the first word to the end of the text, as word indices and byte offsets."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = IS_SPACE.take(data)
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    is_boundary = np.zeros(len(word_starts) + 1, bool)
    is_boundary[[0, -1]] = True
    if len(word_starts) >= max_chunk_words:
        windows = sliding_window_view(
            compute_gear_hashes(data)[word_starts], max_chunk_words
        )
        is_boundary[windows.argmin(axis=1) + np.arange(len(windows))] = True
    return np.flatnonzero(is_boundary), np.append(word_starts, len(text))[is_boundary]


def _compute_span_offsets(
    text: bytes, min_words: int, max_chunk_words: int
) -> tuple[list[int], list[int]]:
    """Return the start and end offsets of each chunk's span, plus a final span for any uncovered trailing chunks."""
    word_indices, offsets = find_chunk_boundaries(text, max_chunk_words)
    end_indices = np.searchsorted(word_indices, word_indices + min_words)
    ends = offsets[end_indices[end_indices < len(word_indices)]].tolist()
    starts = offsets[: len(ends)].tolist()
    if ends and ends[-1] < len(text):
        starts.append(starts[-1])
        ends.append(len(text))
    return starts, ends


def _hash_spans(texts: DataFrame, min_words: int, max_chunk_words: int) -> DataFrame:
    """Return one row per span: its document key, byte range, digest, and a `settled` flag for local duplicates."""

    def hash_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
        keys = docs.drop_columns("text")
        counts = []
        starts = []
        ends = []
        digests = []
        prev_key = None
        for key, text in zip(keys.to_pylist(), docs["text"].to_pylist()):
            doc_starts, doc_ends = (
                ([], [])
                if key == prev_key
                else _compute_span_offsets(text, min_words, max_chunk_words)
            )
            digests.append(
                b"".join(
                    [
                        xxh3_128_digest(text[start:end])
                        for start, end in zip(doc_starts, doc_ends)
                    ]
                )
            )
            counts.append(len(doc_starts))
            starts.append(np.array(doc_starts, np.int32))
            ends.append(np.array(doc_ends, np.int32))
            prev_key = key
        digest_pdf = pd.DataFrame(
            np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2),
            columns=["high", "low"],
        )
        spans = {
            "start": np.concatenate(starts),
            "end": np.concatenate(ends),
            **digest_pdf,
            "settled": digest_pdf.duplicated(),
        }
        span_keys = keys.take(np.repeat(np.arange(len(docs)), counts))
        return pa.record_batch(
            {**dict(zip(span_keys.column_names, span_keys.columns)), **spans}
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], LOCAL_DEDUP_BYTES):
                yield hash_batch(
                    batch[row_slice].sort_by(
                        [("id", "ascending"), ("content", "ascending")]
                    )
                )

    span_schema = StructType.fromDDL(
        "start int, end int, high bigint, low bigint, settled boolean"
    )
    return texts.mapInArrow(
        hash_partition, StructType([*texts.drop("text").schema, *span_schema])
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges. The input must be sorted by start, with non-decreasing ends."""
    opening = F.filter(
        ranges,
        lambda span, i: coalesce(get(ranges, i - 1)["end"] < span["start"], lit(True)),
    )
    closing = F.filter(
        ranges,
        lambda span, i: coalesce(span["end"] < get(ranges, i + 1)["start"], lit(True)),
    )
    return zip_with(
        opening,
        closing,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_ranges(data: Column, ranges: Column) -> Column:
    """Remove the byte ranges from `data` and return the remainder as a string."""
    starts = concat(array(lit(0)), ranges["end"])
    ends = concat(ranges["start"], array(length(data)))
    return array_join(
        zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        ),
        "",
    )
