"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the table if the job fails midway. Instead, each write goes to a new folder
and is then committed by a small numbered JSON file listing the table's folders. A failure at any point leaves either
the old version or the new one. Jobs store their progress as commit metadata (`notes`) in the same file, so data and
progress stay consistent.

A table supports one writer at a time. Folders from earlier runs are never deleted; `unused_folders` lists them.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.types import StructType

from wardflow.functions.columns import ColumnNames, as_name_list
from wardflow.sources.files import Folder, OwnFolder
from wardflow.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

TableMetadata = Mapping[str, Any]

# Compaction threshold: the number of base folders, or of upsert folders, in one partition.
MAX_FOLDERS = 32


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder for a job's tables: `output_dir`, or a new scratch folder for a trial run without one."""
    return (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "output")
    )


class CommitLog:
    """A folder of sequentially numbered JSON records, where the latest record is the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder
        commit_numbers = [
            int(name.removesuffix(".json"))
            for name in folder.names()
            if name.endswith(".json")
        ]
        self.next_number = max(commit_numbers, default=1)
        self._latest = None

    def latest(self) -> dict | None:
        """Return the latest record, picking up any commits made by other processes since the last call."""
        while self._folder.has(self._next_name()):
            self._latest = json.loads(self._folder.read_text(self._next_name()))
            self.next_number += 1
        return self._latest

    def add(self, record: dict | None) -> None:
        """Append `record` to the log."""
        self.latest()
        self._folder.write_text(self._next_name(), json.dumps(record))

    def _next_name(self) -> str:
        return f"{self.next_number:010d}.json"


@dataclass(frozen=True)
class _Version:
    schema: dict
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    partition_by: str | None = None

    def only(self, keep: Callable[[str], bool]) -> "_Version":
        return replace(
            self,
            folders=list(filter(keep, self.folders)),
            upserts=list(filter(keep, self.upserts)),
        )


class Table:
    """A versioned Parquet table. Write methods return the table, so `.read()` can be chained.

    `partition_by` is a SQL expression that yields a short, simple value, such as a month. It takes effect only when the
    table is first written, and must be derivable from the key of any upsert.
    """

    def __init__(self, folder: Folder, partition_by: str | None = None):
        self.folder = folder
        self._partition_by = partition_by
        self._journal = CommitLog(folder / "_versions")
        self._written: list[OwnFolder] = []

    def exists(self) -> bool:
        return self._journal.latest() is not None

    @property
    def notes(self) -> TableMetadata:
        """The metadata stored with the latest commit."""
        return self._current().notes if self.exists() else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        return self._rows(
            self._current().only(
                lambda name: partitions is None
                or _parse_partition_value(name) in partitions
            )
        )

    def create(self, schema: StructType | str) -> "Table":
        """Create an empty table with the given schema."""
        if self.exists():
            raise FileExistsError(f"there is already a table at {self.folder.path}")
        return self._commit(
            self._empty(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        )

    def drop(self, if_exists: bool = False) -> None:
        """Mark the table as dropped without deleting its data files."""
        if self.exists():
            self._journal.add(None)
        elif not if_exists:
            raise FileNotFoundError(f"no table at {self.folder.path}")

    def replace(
        self,
        df: DataFrame,
        notes: TableMetadata | None = None,
        audit: Callable[[DataFrame], TableMetadata] | None = None,
    ) -> "Table":
        """Overwrite the table with `df`.

        `audit` validates the written data before the commit. It raises to abort, or returns extra commit metadata.
        """
        version = self._with_rows(self._empty(df.schema), df)
        return self._commit(
            version, {**(notes or {}), **(audit(self._rows(version)) if audit else {})}
        )

    def append(self, df: DataFrame, notes: TableMetadata | None = None) -> "Table":
        """Append `df`, matching columns by name. Create the table if it does not exist.

        When a partition reaches `MAX_FOLDERS` folders, the smaller half is compacted first, so large folders are rarely
        rewritten.
        """
        if not self.exists():
            return self.replace(df, notes)
        version = self._folded(
            self._current(), _group_by_partition(self._current().upserts)
        )
        compaction_groups = _group_by_partition(version.folders, MAX_FOLDERS).values()
        if small_folders := [
            name
            for names in compaction_groups
            for name in sorted(names, key=self._size)[: len(names) // 2 + 1]
        ]:
            version = self._with_rows(
                version.only(lambda name: name not in small_folders),
                self._scan(version.schema, small_folders),
            )
        return self._commit(self._with_rows(version, self._conform(df)), notes)

    def upsert(
        self, df: DataFrame, key: ColumnNames, notes: TableMetadata | None = None
    ) -> "Table":
        """Upsert `df`, replacing rows with the same non-null `key`. Create the table if it does not exist.

        Only the incoming rows are written (merge-on-read). When a partition reaches `MAX_FOLDERS` upsert folders, they
        are first compacted into one. Its base data is rewritten only once the upserts are at least as large.
        """
        if not self.exists():
            return self.replace(df, notes)
        version = self._current()
        if version.key != as_name_list(key):
            version = replace(
                self._folded(version, _group_by_partition(version.upserts)),
                key=as_name_list(key),
            )
        compaction_groups = _group_by_partition(version.upserts, MAX_FOLDERS)
        base_folders = _group_by_partition(version.folders)
        partitions_to_rewrite = [
            part
            for part, names in compaction_groups.items()
            if self._size(*names) >= self._size(*base_folders.get(part, []))
        ]
        version = self._folded(version, partitions_to_rewrite)
        if upserts_to_compact := [
            name
            for name in version.upserts
            if _parse_partition_value(name) in compaction_groups
        ]:
            compacted_df = self._newest(
                version.only(lambda name: name in upserts_to_compact)
            )
            version = self._with_upsert(
                version.only(lambda name: name not in upserts_to_compact),
                compacted_df,
                number=0,
            )
        return self._commit(
            self._with_upsert(version, self._conform(df), self._journal.next_number),
            notes,
        )

    def update_column(self, name: str, value: Column) -> "Table":
        """Set column `name` to `value` in every row."""
        return self.replace(self.read().withColumn(name, value), self.notes)

    def unused_folders(self) -> list[str]:
        """Return the data folder paths that the current version does not reference, for retention cleanup."""
        referenced_folders = self._used_folders()
        data_folders = [
            name for name in self.folder.names() if name.startswith("rows-")
        ]
        return [
            (self.folder / name).path
            for name in data_folders
            if name not in referenced_folders
        ]

    def _current(self) -> _Version:
        record = self._journal.latest()
        if record is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return _Version(**record)

    def _empty(self, schema: StructType) -> _Version:
        partition_by = (
            self._current().partition_by if self.exists() else self._partition_by
        )
        return _Version(schema.jsonValue(), partition_by=partition_by)

    def _used_folders(self) -> set[str]:
        record = self._journal.latest()
        return (
            {
                name.partition("/")[0]
                for name in (*record["folders"], *record["upserts"])
            }
            if record
            else set()
        )

    def _size(self, *folder_names: str) -> int:
        return sum((self.folder / name).size() for name in folder_names)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `df` to match the table schema. Raise if a column is missing."""
        schema = StructType.fromJson(self._current().schema).toNullable()
        return df.select(schema.names).to(schema)

    def _scan(self, schema: dict, folder_names: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*[(self.folder / name).path for name in folder_names])

    def _rows(self, version: _Version) -> DataFrame:
        base_df = self._scan(version.schema, version.folders)
        if not version.upserts:
            return base_df
        unchanged_df = base_df.join(
            self._scan(version.schema, version.upserts), version.key, "left_anti"
        )
        return self._newest(version).unionByName(unchanged_df)

    def _newest(self, version: _Version) -> DataFrame:
        """Return the latest upserted row for each key."""
        upsert_schema = (
            StructType.fromJson(version.schema).add("_upsert", "integer").jsonValue()
        )
        recency_rank = row_number().over(
            Window.partitionBy(*version.key).orderBy(desc("_upsert"))
        )
        return (
            self._scan(upsert_schema, version.upserts)
            .withColumn("_upsert", recency_rank)
            .filter("_upsert = 1")
            .drop("_upsert")
        )

    def _folded(self, version: _Version, partitions: Collection[str]) -> _Version:
        """Return an equivalent version with the upserts of `partitions` merged into their base data."""
        if not partitions:
            return version
        merged_df = self._rows(
            version.only(lambda name: _parse_partition_value(name) in partitions)
        )
        return self._with_rows(
            version.only(lambda name: _parse_partition_value(name) not in partitions),
            merged_df,
        )

    def _with_rows(self, version: _Version, df: DataFrame) -> _Version:
        return replace(
            version, folders=[*version.folders, *self._write(df, version.partition_by)]
        )

    def _with_upsert(self, version: _Version, df: DataFrame, number: int) -> _Version:
        upsert_df = df.withColumn("_upsert", lit(number))
        return replace(
            version,
            upserts=[*version.upserts, *self._write(upsert_df, version.partition_by)],
        )

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = self.folder.new_child("rows")
        self._written.append(folder)
        if partition_by is None:
            df.write.parquet(folder.path)
            return [folder.name]
        df.withColumn("_part", expr(partition_by)).write.partitionBy("_part").parquet(
            folder.path
        )
        return [
            f"{folder.name}/{name}"
            for name in folder.names()
            if _parse_partition_value(name)
        ]

    def _commit(self, version: _Version, notes: TableMetadata | None = None) -> "Table":
        """Commit `version`, then delete this writer's folders that neither it nor the previous version references."""
        referenced_folders = self._used_folders()
        self._journal.add(asdict(replace(version, notes=dict(notes or {}))))
        logger.info("Updated %s %s", self.folder.path, notes or "")
        referenced_folders |= self._used_folders()
        for folder in [
            folder for folder in self._written if folder.name not in referenced_folders
        ]:
            folder.remove()
            self._written.remove(folder)
        return self


def get_quarantine_table(output: Folder, name: str) -> Table:
    """Return the quarantine table that holds the rows rejected from table `name`."""
    return Table(output / f"{name}_quarantine")


def _parse_partition_value(name: str) -> str:
    return name.partition("_part=")[2]


def _group_by_partition(
    folder_names: list[str], min_folders: int = 1
) -> dict[str, list[str]]:
    """Group folder names by partition value, keeping partitions with at least `min_folders` folders."""
    folders_by_partition = defaultdict(list)
    for name in folder_names:
        folders_by_partition[_parse_partition_value(name)].append(name)
    return {
        partition: names
        for partition, names in folders_by_partition.items()
        if len(names) >= min_folders
    }
