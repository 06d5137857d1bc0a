"""Run streaming jobs that write each micro-batch to their tables exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wardflow.concurrency import run_concurrently
from wardflow.functions.columns import ColumnNames
from wardflow.sources.deliveries import scan_files
from wardflow.sources.inputs import INPUT_SCHEMAS
from wardflow.sources.tables import TableMetadata, Table

# State holds every ID ever seen, so default to RocksDB with changelog checkpointing unless the session overrides it.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchTransform = Callable[[DataFrame], DataFrame]


def _identity(batch: DataFrame) -> DataFrame:
    return batch


@dataclass(frozen=True)
class Sink:
    """A target table, a micro-batch transform (`rows`), and a function that commits the result with its batch ID."""

    table: Table
    rows: BatchTransform
    write: Callable[[DataFrame, TableMetadata], Table]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.write(self.rows(batch), {"batch": batch_id})

    def has_applied(self, batch_id: int) -> bool:
        return self.table.notes.get("batch", -1) >= batch_id


def append_sink(table: Table, transform: BatchTransform = _identity) -> Sink:
    """Return a sink that applies `transform` to each micro-batch and appends the result."""
    return Sink(table, transform, table.append)


def upsert_sink(table: Table, key: ColumnNames) -> Sink:
    """Return a sink that upserts each micro-batch by `key`."""
    return Sink(table, _identity, lambda df, metadata: table.upsert(df, key, metadata))


def aggregate_sink(
    table: Table, summarise: BatchTransform, combine: BatchTransform
) -> Sink:
    """Return a sink that maintains a small aggregate table.

    `summarise` is applied to each micro-batch, and `combine` reduces the union of its output and the stored rows.
    """

    def merge_batch(batch: DataFrame) -> DataFrame:
        summary_df = summarise(batch)
        return combine(
            summary_df.unionByName(table.read().select(summary_df.columns))
            if table.exists()
            else summary_df
        )

    return Sink(table, merge_batch, table.replace)


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    input_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the declared schema of `input_name`."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[input_name])
        .parquet(source_dir)
    )


def read_csv_lines_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw lines of CSV files as they arrive under `landing_dir`."""
    return scan_files(
        _create_stream_reader(spark, files_per_batch).schema("value string"),
        landing_dir,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas partial aggregation combines them before the
    shuffle. A row is new if it has been seen at only one batch timestamp. Spark reuses that timestamp on replay.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def start(
    stream_df: DataFrame,
    sinks: Sequence[Sink],
    trigger_interval: str | None = None,
    prepare: BatchTransform = _identity,
) -> StreamingQuery:
    """Start a query that writes to `sinks` at `trigger_interval` (e.g. "1 minute"), or with `availableNow` if unset.

    Each micro-batch contains the new or updated rows, and `prepare` is applied to it once for all sinks. The checkpoint
    is stored in the first sink's table folder. On restart Spark replays the last batch, and tables that have already
    committed it are skipped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch)
        pending_sinks = [sink for sink in sinks if not sink.has_applied(batch_id)]
        if not pending_sinks:
            # Force evaluation: Spark commits a batch's state only when its rows are computed.
            batch.count()
        should_cache = any(sink.rows is not _identity for sink in pending_sinks)
        with _cache_batch(batch) if should_cache else nullcontext():
            run_concurrently(
                batch.sparkSession,
                [partial(sink.apply, batch, batch_id) for sink in pending_sinks],
            )

    # Create empty tables up front so they can be read before any data arrives.
    empty_df = prepare(
        stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)
    )
    for sink in sinks:
        if not sink.table.exists():
            sink.table.create(sink.rows(empty_df).schema)

    checkpoint_folder = sinks[0].table.folder / "_progress"
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_folder.path
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, STATE_STORE_CONFIG):
        return triggered_writer.foreachBatch(write_batch).start()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that the session has not set, so a query started in the block inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def _cache_batch(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for all sinks. The planner then knows its size and can broadcast a small batch in a join."""
    try:
        batch.persist().count()
        yield
    finally:
        batch.unpersist()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
