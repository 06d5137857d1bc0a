"""Byte-level BPE encoding and decoding of text columns, with tiktoken-compatible token IDs and no special tokens.

Each match of the split pattern (a piece) is encoded independently by `bpe_prefixes`. Most pieces repeat, so each task
keeps a size-limited cache of their encodings. No shuffle is required.

Letters and digits are classified by the Unicode version of the `regex` package. If tiktoken uses a different version,
characters defined only in the newer one may be split differently, but they still decode losslessly.
"""

import os
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce

from wardflow.functions.columns import ColumnOrName, as_column
from wardflow.llm.batches import SLICE_BYTES, slice_by_size, slice_texts
from wardflow.llm.bpe_prefixes import TokenMatcher, PrefixTable, Vocabulary
from wardflow.llm.corpus import text_or_empty

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
MAX_CACHE_BYTES = 64 << 20
BYTES_PER_PIECE = 130
ID_BYTES = 4


class BytePairTokenizer:
    """Column functions that encode and decode text with a BPE vocabulary.

    Rows are processed independently, so ties, duplicate rows, empty tables and other columns have no effect. A null
    text or ID array is treated as empty. Running time is linear in the text length, regardless of word length.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(SEPARATOR in token and token != SEPARATOR for token in ranks):
            raise ValueError("the vocabulary must have been learned from UTF-8 text")
        self._vocabulary = Vocabulary(ranks)
        self._pattern = pattern

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairTokenizer":
        """Load a `.tiktoken` file from `directory` (default: `$TOKENIZER_DIR`). Only the driver needs the file."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            },
            pattern,
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as an array of token IDs."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return encode(text_or_empty(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to bytes, which may include partial characters. Return null if any ID is null or unknown."""

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(self._vocabulary.tokens, pa.binary())
            for batch in batches:
                for row_slice in slice_by_size(
                    pc.list_value_length(batch).to_numpy(), SLICE_BYTES // ID_BYTES
                ):
                    yield _decode_ids(batch[row_slice], tokens)

        return decode(
            coalesce(as_column(ids).cast("array<int>"), array().cast("array<int>"))
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode the text in a single UDF call, returning a struct of token `ids` and `decoded` bytes."""

        @arrow_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(self._vocabulary.tokens, pa.binary())
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_ids(ids, tokens)], ["ids", "decoded"]
                )

        return round_trip(text_or_empty(text))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        pretokenize = regex.compile(self._pattern).findall
        matcher = TokenMatcher(self._vocabulary)
        cache = _PieceCache(matcher)
        for texts in batches:
            for row_slice in slice_texts(texts):
                yield cache.encode(
                    pretokenize(text, concurrent=False)
                    for text in texts[row_slice].to_pylist()
                )
                if cache.n_bytes > MAX_CACHE_BYTES:
                    cache = _PieceCache(matcher)


class _PieceCache:
    """Cache of token IDs for each distinct piece of text, indexed in insertion order."""

    def __init__(self, matcher: TokenMatcher):
        self._matcher = matcher
        self._numbers = defaultdict(count().__next__)
        self._ids = pa.array([], pa.list_(pa.int32()))

    @property
    def n_bytes(self) -> int:
        return self._ids.nbytes + BYTES_PER_PIECE * len(self._ids)

    def encode(self, texts: Iterable[list[str]]) -> pa.ListArray:
        """Return the token IDs of pre-tokenized texts, each given as a list of pieces."""
        piece_indices = [
            np.fromiter(map(self._numbers.__getitem__, text), np.int32, len(text))
            for text in texts
        ]
        new_pieces_reversed = list(
            islice(reversed(self._numbers), len(self._numbers) - len(self._ids))
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(reversed(new_pieces_reversed))]
        )
        ids = self._ids.take(np.concatenate(piece_indices))
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, piece_indices)])), ids.values
        )

    def _encode_each(self, pieces: Iterable[str]) -> pa.ListArray:
        """Encode all pieces with one prefix table. This is safe because no merge crosses the separator after each."""
        table = PrefixTable(
            self._matcher, SEPARATOR.join([*map(str.encode, pieces), b""])
        )
        ids = np.array(table.ids(), np.int32)
        ends = np.flatnonzero(
            ids == self._matcher.vocabulary.byte_tokens[ord(SEPARATOR)]
        )
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    indices = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), tokens.take(indices)
        ),
        b"",
    )
