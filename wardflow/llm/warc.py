"""A writer and a splittable reader for web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Tasks open files through `pyarrow.fs`, so archives can be stored on a shared mount, HDFS, S3, GCS or Azure storage.
"""

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    format_string,
    least,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    transform,
    translate,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardflow.functions.columns import ColumnOrName, with_pushdown_barrier
from wardflow.llm.batches import SLICE_BYTES
from wardflow.llm.warc_records import GZIP_WBITS, ArchiveReader, split_message
from wardflow.operators.joins import lookup_join
from wardflow.sources.files import Folder
from wardflow.sources.scratch import Staging

WARC_SUFFIX = ".warc.gz"
# Extension header field that holds the id of the record's source page.
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, the conventional WARC digest encoding."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_groups = transform(
        hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")
    )
    return translate(array_join(base32_groups, ""), RADIX_DIGITS, BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to a new or empty directory, with one archive per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a
    response and the others as revisits of it. Records are dated `captured_at`, which defaults to now. An archive is
    renamed to its final name only once complete, so readers never see partial output from a failed task.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. Spaces and line breaks in URLs are
    percent-encoded. A null id sorts lowest, and its record has no `PAGE_ID_FIELD`. Duplicate rows produce identical
    records. Empty input produces an empty directory. Other columns are ignored.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir = folder.create()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(batch[0].to_pylist() for batch in batches)
        if first := next(records, None):
            file_name = f"part-{TaskContext.get().partitionId():05d}{WARC_SUFFIX}"
            _write_archive(
                output_dir, file_name, chain([first], records), compression_level
            )
        return iter(())

    captures = _build_captures(pages, id_col, url_col, html_col)
    with Staging(pages.sparkSession) as stage:
        dedup_candidates = stage(
            captures.where(length("payload") >= min_revisit_bytes).select(
                "digest", "id", "record_id"
            )
        )
        original_id = F.max(struct("id", "record_id"))["record_id"].alias("original")
        duplicate_digests = stage(
            dedup_candidates.groupBy("digest")
            .agg(original_id, count("*").alias("n"))
            .where("n > 1")
            .drop("n")
        )
        records = lookup_join(
            captures, duplicate_digests, "digest", sample_from=dedup_candidates
        ).select(_record(date).alias("record"))
        records.mapInArrow(write_partition, "nothing boolean").write.format(
            "noop"
        ).mode("append").save()


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the `.warc.gz` files at or under `path`, with one task per split of `split_bytes`.

    The split size defaults to `spark.sql.files.maxPartitionBytes`. A record belongs to the split containing its first
    byte. The output columns are `record_type`, `record_id`, `url` and `refers_to` (null if absent); `file` and
    `offset`; the WARC header `fields` and, for HTTP messages, `http_fields`, both keyed by lowercase name; and the raw
    `payload`, which is empty for revisits. A corrupt archive fails the job with its file name and byte offset.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{WARC_SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = listing.where("length > 0").select("path", "length", starts)
    splits = splits.select(
        "path", "start", least(col("start") + split_bytes, "length").alias("end")
    )
    partitioned_splits = splits.repartitionByRange(splits.count() or 1, "path", "start")
    records = partitioned_splits.mapInArrow(
        _read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )
    column_to_field = {
        "record_type": "type",
        "record_id": "record-id",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    return records.select(
        *[
            col("fields")[f"warc-{field}"].alias(name)
            for name, field in column_to_field.items()
        ],
        "*",
    )


def _build_captures(
    pages: DataFrame, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    """Return each page's `id`, `url`, `payload` and `digest`, and a deterministic `record_id` derived from them."""
    url = coalesce(col(url_col).cast("string"), lit("about:blank"))
    for unsafe_char in " \t\r\n":
        url = replace(url, lit(unsafe_char), lit(quote(unsafe_char)))
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    captures = pages.select(col(id_col), url, payload).toDF("id", "url", "payload")
    # Build a name-based UUID from an MD5 hash by overwriting the version and variant digits.
    name_hash = md5(concat_ws(" ", "id", "url", "digest"))
    record_id = regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", r"<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn(
        "digest", with_pushdown_barrier(payload_digest("payload"))
    ).withColumn("record_id", record_id)


def _record(date: str) -> Column:
    """Serialize a capture as a WARC record. Revisit records keep the HTTP header and omit the payload."""
    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    http_header = format_string(HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original")),
        PAGE_ID_FIELD: url_encode(col("id").cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_header) + length(body)).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    blank_line = lit(b"\r\n\r\n")
    return concat(header, blank_line, http_header, body, blank_line)


def _write_archive(
    output_dir: str, file_name: str, records: Iterator[bytes], compression_level: int
) -> None:
    """Write to a hidden temporary file and rename it. If another task attempt committed first, keep its file."""
    file_system, output_dir = _locate(output_dir)
    temp_path = f"{output_dir}/_draft-{uuid4().hex}"
    final_path = f"{output_dir}/{file_name}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        for record in records:
            compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
            file.write(compressor.compress(record) + compressor.flush())
    if file_system.get_file_info(final_path).type == FileType.NotFound:
        file_system.move(temp_path, final_path)
    else:
        file_system.delete_file(temp_path)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row, size in _read_range(**byte_range):
            rows.append(row)
            buffered_bytes += size
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_range(path: str, start: int, end: int) -> Iterator[tuple[dict, int]]:
    """Yield a row and its approximate size in bytes for each record that starts in the byte range."""
    file_system, fs_path = _locate(path)
    with file_system.open_input_file(fs_path) as file:
        for offset, fields, block in ArchiveReader(path, file).records(start, end):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_fields, payload = split_message(block) if is_http else (None, block)
            row = {
                "file": path,
                "offset": offset,
                "fields": fields,
                "http_fields": http_fields,
                "payload": payload,
            }
            yield row, len(block) + sum(map(len, fields.values()))


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI, which is unescaped and uses the `s3a` scheme for S3, to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
