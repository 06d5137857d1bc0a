"""Tests for writing WARC files and reading them by byte range. Test pages and corrupt archives are synthetic."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest

from tests.llm.support import generate_text, sample_table, with_conflicting_columns
from tests.support import in_order, collect_sorted_rows, sample_dir
from wardflow.llm.jobs import archive_pages
from wardflow.llm.warc import _write_archive, read_warc, write_warc
from wardflow.llm.warc_records import GZIP_MAGIC, ArchiveReader, CorruptArchiveError

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (5, "http://a.example/5 \r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "http://a.example/unnamed", "<p>same</p>"),
    (6, "http://ü.example/", None),
    (7, "", ""),
    (8, "http://a.example/8", "\r\n\r\nWARC/1.1\r\n\r\n😀\x00\r\n\r\n"),
    (9, "http://a.example/9", generate_text(400_000, 9)),
    (10, "http://a.example/twice", "twice"),
    (10, "http://a.example/twice", "twice"),
]


def expected_index(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_ids = {payload: page_id for page_id, payload in in_order(payloads)}
    return in_order(
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if page_id == max_ids[payload]
            else ("revisit", max_ids[payload])
        )
        for page_id, payload in payloads
    )


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n line\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_blocks_by_range(data: bytes, split_size: int) -> list[bytes]:
    ranges = [
        (start, min(start + split_size, len(data)))
        for start in range(0, len(data), split_size)
    ]
    return [
        block
        for bounds in ranges
        for *_, block in ArchiveReader("test", pa.BufferReader(data)).records(*bounds)
    ]


def test_sample_pages_round_trip(spark):
    pages = [tuple(row.values()) for row in sample_table("pages")]
    assert collect_sorted_rows(
        archive_pages(spark, sample_dir("sf0.01"))
    ) == expected_index(pages)


@pytest.mark.parametrize(
    "pages",
    [EDGE_CASE_PAGES + [(100 + i, "u", "hot") for i in range(300)], []],
    ids=["odd", "empty"],
)
def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcast, pages):
    with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_rows(
        archive_pages(spark, str(tmp_path), str(tmp_path / "my archives"))
    ) == expected_index(pages)


def test_archives_are_valid_gzip_and_reads_are_independent_of_split_size(
    spark, tmp_path
):
    pages = [
        (i, f"http://a.example/{i}", generate_text(i % 40, i % 60)) for i in range(300)
    ]
    write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2),
        str(tmp_path),
        min_revisit_bytes=50,
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == 300 and decompressed.endswith(
        b"\r\n\r\n"
    )

    records, split_records = (
        sorted(read_warc(spark, str(tmp_path), size).collect()) for size in (None, 2500)
    )
    assert records == split_records
    splits_df = read_warc(spark, str(tmp_path), 2500).selectExpr(
        "spark_partition_id()", "file", "offset div 2500"
    )
    split_rows = splits_df.collect()
    assert (
        len({partition_id for partition_id, *_ in split_rows})
        == len(set(split_rows))
        > 20
    )
    payload_by_id = {record.record_id: record.payload for record in records}
    html_by_url = {url: html for _, url, html in pages}
    assert len(payload_by_id) == 300
    for record in records:
        assert (
            payload_by_id[record.refers_to or record.record_id]
            == html_by_url[record.url].encode()
        )
        assert record.record_type == "response" or (
            len(payload_by_id[record.refers_to]) >= 50 and not record.payload
        )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path))


@pytest.mark.parametrize("split", [1, 2, 97, 5000, 10**6])
def test_each_record_is_read_once_despite_embedded_magic_bytes_and_nested_archives(
    split,
):
    nested = b"".join(make_gzip_member(generate_text(20, i).encode()) for i in range(4))
    blocks = [
        b"first",
        GZIP_MAGIC * 5 + gzip.compress(b"no record"),
        nested,
        b"",
        b"last",
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


def test_nested_archive_spanning_deflate_stored_blocks_is_read_as_payload():
    nested = b"".join(
        make_gzip_member(random.Random(seed).randbytes(3000)) for seed in range(500)
    )
    assert read_blocks_by_range(
        make_gzip_member(nested) + make_gzip_member(b"last"), 100_000
    ) == [nested, b"last"]


@pytest.mark.parametrize("split", [60, 10**6])
@pytest.mark.parametrize(
    "damage", [lambda data: data[:-5], lambda data: data[:300] + b"junk" + data[300:]]
)
def test_corrupt_archive_raises_error(damage, split):
    with pytest.raises(CorruptArchiveError, match="at byte"):
        read_blocks_by_range(
            damage(
                b"".join(
                    make_gzip_member(generate_text(9, i).encode()) for i in range(6)
                )
            ),
            split,
        )


def test_archive_write_is_atomic_and_idempotent(spark, tmp_path):
    record = gzip.decompress(make_gzip_member(b"kept"))

    def fail_after_first_record():
        yield record
        raise ConnectionError

    with pytest.raises(ConnectionError):
        _write_archive(tmp_path.as_uri(), "part.warc.gz", fail_after_first_record(), 1)
    assert read_warc(spark, str(tmp_path)).count() == 0
    for _ in range(2):
        _write_archive(tmp_path.as_uri(), "part.warc.gz", iter([record]), 1)
    (row,) = read_warc(spark, str(tmp_path)).collect()
    assert (row.payload, row.fields["note"], row.http_fields) == (
        b"kept",
        "folded line",
        None,
    )
