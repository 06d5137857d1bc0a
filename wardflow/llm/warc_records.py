"""Read the WARC records that start within a byte range of an archive with one gzip member per record.

A range rarely starts on a record boundary, so the reader scans for the gzip magic number. Those bytes can also occur by
chance in compressed data, or in a nested archive that the compressor stored uncompressed. A candidate offset is
therefore accepted only if it decompresses to a WARC header and valid members continue to the end of the file or past
the maximum size of a stored deflate block. After that, members are read sequentially.
"""

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
WARC_MAGIC = b"WARC/"
MAX_STORED_BLOCK = 0xFFFF
READ_CHUNK_BYTES = 1 << 20
INFLATE_CHUNK_BYTES = 1 << 13

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains data that is not a gzip member holding exactly one complete WARC record."""


class ArchiveReader:
    """Reads records from an open archive, caching only the most recently used blocks in memory."""

    def __init__(self, name: str, file: pa.NativeFile):
        self._name, self._size = name, file.size()
        self._block = lru_cache(maxsize=3)(
            lambda block_index: file.read_at(
                READ_CHUNK_BYTES, block_index * READ_CHUNK_BYTES
            )
        )

    def records(
        self, start: int, end: int
    ) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """Yield the offset, header fields and content block of each record that starts in `[start, end)`."""
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        while offset < end:
            fields, block, next_offset = self._record_at(offset)
            yield offset, fields, block
            offset = next_offset
        # Validate past the range: the next task would mistake corruption near its start for a false match and skip it.
        self._follow(offset)

    def _first_record(self, start: int, end: int) -> int | None:
        for candidate in self._magic_numbers(start, end):
            try:
                self._follow(candidate)
            except CorruptArchiveError:
                continue
            return candidate
        return None

    def _magic_numbers(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, INFLATE_CHUNK_BYTES):
            window = self._read(
                offset, min(INFLATE_CHUNK_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, window)
            )

    def _follow(self, offset: int) -> None:
        """Raise unless valid records continue from `offset` to EOF or further than they could inside a payload."""
        lookahead_end = min(offset + MAX_STORED_BLOCK + 1, self._size)
        while offset < lookahead_end:
            _, _, offset = self._record_at(offset)

    def _record_at(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return the header fields and content block of the record at `offset`, and the offset of the next member."""
        try:
            content, next_offset = self._inflate(offset)
            fields, body = split_message(content)
            length = int(fields["content-length"])
            if (
                not content.startswith(WARC_MAGIC)
                or not 0 <= length <= len(body)
                or body[length:].strip()
            ):
                raise ValueError("the member is not one whole record")
        except (zlib.error, KeyError, ValueError) as error:
            raise CorruptArchiveError(
                f"{self._name} has no valid record at byte {offset}: {error}"
            ) from error
        return fields, body[:length], next_offset

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            compressed = self._read(offset, INFLATE_CHUNK_BYTES)
            if not compressed:
                raise ValueError("the file ends inside the member")
            offset += len(compressed)
            chunks.append(decompressor.decompress(compressed))
            if not WARC_MAGIC.startswith(chunks[0][: len(WARC_MAGIC)]):
                raise ValueError("the member has no WARC header")
        return b"".join(chunks), offset - len(decompressor.unused_data)

    def _read(self, offset: int, length: int) -> bytes:
        """Read `length` bytes from `offset`, returning fewer only at the end of the file."""
        if length <= 0 or offset >= self._size:
            return b""
        block_index, block_offset = divmod(offset, READ_CHUNK_BYTES)
        head = self._block(block_index)[block_offset : block_offset + length]
        return head + self._read(offset + len(head), length - len(head))


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, *body = _BLANK_LINE_PATTERN.split(message, maxsplit=1)
    lines = _FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    fields = {
        name.strip().lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }
    return fields, b"".join(body)
