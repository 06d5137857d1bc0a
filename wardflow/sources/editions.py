"""Publish sets of outputs as atomic snapshots, so that readers never see a mix of two versions."""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardflow.concurrency import run_concurrently
from wardflow.sources.files import Folder
from wardflow.sources.tables import CommitLog

logger = logging.getLogger(__name__)

_JOURNAL_DIR = "_editions"
_SCHEMAS_FILE = "_schemas.json"


@contextmanager
def new_edition(folder: Folder) -> Iterator[Folder]:
    """Yield a new folder to write to, and commit it as the current snapshot only if the block succeeds."""
    snapshot = folder.new_child("edition")
    yield snapshot
    CommitLog(folder / _JOURNAL_DIR).add({"folder": snapshot.name})
    logger.info("Published %s", snapshot.path)


def has_snapshot(folder: Folder) -> bool:
    """Return whether a snapshot has been published to this folder."""
    return folder.has(_JOURNAL_DIR)


def get_current_snapshot(folder: Folder) -> Folder:
    """Return the folder of the latest committed snapshot."""
    commit = CommitLog(folder / _JOURNAL_DIR).latest()
    if commit is None:
        raise FileNotFoundError(f"nothing is published at {folder.path}")
    return folder / commit["folder"]


def publish_tables(folder: Folder, tables: Mapping[str, DataFrame]) -> None:
    """Write the tables concurrently as Parquet and commit them as the current snapshot."""
    with new_edition(folder) as snapshot:
        writes = [
            partial(df.write.parquet, (snapshot / name).path)
            for name, df in tables.items()
        ]
        run_concurrently(folder.spark, writes)
        snapshot.write_text(
            _SCHEMAS_FILE,
            json.dumps({name: df.schema.jsonValue() for name, df in tables.items()}),
        )


def read_published(folder: Folder) -> dict[str, DataFrame]:
    """Read the tables of the current snapshot, keyed by name."""
    snapshot = get_current_snapshot(folder)
    return {
        name: folder.spark.read.schema(StructType.fromJson(schema)).parquet(
            (snapshot / name).path
        )
        for name, schema in json.loads(snapshot.read_text(_SCHEMAS_FILE)).items()
    }
