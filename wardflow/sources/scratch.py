"""Materialize intermediate results in the cluster's shared checkpoint directory, where they survive executor loss.

Results are written as Parquet, which truncates the lineage, enables column pruning in later steps, and gives the
planner accurate size statistics.
"""

from collections.abc import Callable
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.files import Folder, OwnFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# How an operator handles an intermediate result: a job's `Staging` materializes it, `unstaged` keeps it lazy.
Stage = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that setting unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = Path(_get_local_scratch_dir().name).as_uri()
    return Folder(spark, root).new_child(f"wardflow-{label}")


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write `rows` as Parquet to a new folder, in scratch space by default, and return a DataFrame that reads it."""
    folder = folder or create_scratch_folder(rows.sparkSession, "result")
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def unstaged(rows: DataFrame) -> DataFrame:
    """Return `rows` without materializing it, so it is evaluated lazily at each use."""
    return rows


class Staging:
    """Context manager that materializes a job's intermediate results and deletes them on exit, even on failure.

    with Staging(spark) as stage:
        staged_df = stage(expensive_df)
        table.replace(self_join(staged_df))
    """

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "staging")

    def __call__(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, self.new_folder("step"))

    def new_folder(self, label: str) -> Folder:
        """Return a new subfolder for other temporary files that should be deleted when the job ends."""
        return self._folder.new_child(label)

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


@cache
def _get_local_scratch_dir() -> TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode. It is removed when the process exits."""
    return TemporaryDirectory(prefix="wardflow-", ignore_cleanup_errors=True)
