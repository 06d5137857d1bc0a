"""Build all ten hospital tables from the five raw dimensions."""

import logging
from collections.abc import Callable
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardflow.concurrency import run_concurrently
from wardflow.functions.draws import DEFAULT_SEED
from wardflow.functions.text import clean_text
from wardflow.plans import assignments
from wardflow.plans.assignments import Dimensions, write_validated_table
from wardflow.plans.policy import DEFAULT_POLICY, CarePolicy
from wardflow.sources.files import Folder
from wardflow.sources.inputs import read_verified_inputs
from wardflow.sources.schema import (
    ADMISSIONS,
    DIMENSIONS,
    DRUGS,
    FACTS,
    HISTORY,
    LAB_TESTS,
    PRESCRIPTIONS,
    TableSpec,
)
from wardflow.sources.scratch import Staging
from wardflow.sources.tables import CommitLog, Table, resolve_output_folder

logger = logging.getLogger(__name__)

_COUNT_METRICS = ("n_rows", "source_rows", "key_faults", "orphan_rows")


def build_hospital_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    policy: CarePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build all ten hospital tables from the raw patients, doctors, nurses, test catalog and rooms.

    A table is published only after its keys are validated. If the last build in `output_dir` was interrupted and used
    the same input folder, seed and policy, it resumes with the unfinished tables; otherwise all tables are dropped
    first. Returns each table's row counts and key validation metrics.
    """
    sources = read_verified_inputs(spark, data_dir, [spec.name for spec in DIMENSIONS])
    build = _WarehouseBuild(
        resolve_output_folder(spark, output_dir),
        {"data_dir": str(data_dir), "seed": seed, "policy": repr(policy)},
    )

    dimension_dfs = run_concurrently(
        spark,
        [partial(build.dimension, spec, sources[spec.name]) for spec in DIMENSIONS],
    )
    dimensions = dict(zip(sources, dimension_dfs))

    with Staging(spark) as stage:

        def generate_lab_tests() -> DataFrame:
            samples = stage(
                assignments.sample_doctors_and_tests(dimensions, stage, seed)
            )
            return assignments.build_lab_tests(samples, policy, seed)

        lab_tests = build.fact(LAB_TESTS, generate_lab_tests, dimensions)
        treatable = stage(
            assignments.find_treatable_results(
                lab_tests, dimensions["test_catalog"], policy
            )
        )

        def generate_admissions() -> DataFrame:
            requests = stage(
                assignments.build_admission_requests(
                    lab_tests, dimensions, stage, policy, seed
                )
            )
            return assignments.build_admissions(
                requests, dimensions, None, stage, policy, seed
            )

        downstream_builders = {
            PRESCRIPTIONS: partial(
                assignments.build_prescriptions, treatable, policy, seed
            ),
            DRUGS: partial(assignments.build_drugs, treatable, seed),
            ADMISSIONS: generate_admissions,
            HISTORY: partial(
                assignments.build_visits, lab_tests, dimensions, stage, policy, seed
            ),
        }
        run_concurrently(
            spark,
            [
                partial(build.fact, spec, builder, dimensions)
                for spec, builder in downstream_builders.items()
            ],
        )
    return build.finish()


class _WarehouseBuild:
    """A resumable warehouse build. Each table's metadata stores the build id, so a resumed build can skip it."""

    def __init__(self, output: Folder, settings: dict):
        self._output = output
        self._journal = CommitLog(output / "_builds")
        self._record = self._journal.latest()
        if (
            self._record
            and not self._record["finished"]
            and self._record["settings"] == settings
        ):
            logger.info("Resuming build %s", self._record["id"])
        else:
            for spec in (*FACTS, *DIMENSIONS):
                self._table(spec).drop(if_exists=True)
            self._record = {"id": uuid4().hex, "settings": settings, "finished": False}
            self._journal.add(self._record)

    def dimension(self, spec: TableSpec, source: DataFrame) -> DataFrame:
        """Return the stored dimension, first writing it from `source` with a cleaned department if not yet built."""
        if not self._has(spec):
            cleaned = source.withColumn("department", clean_text("department"))
            write_validated_table(
                cleaned,
                spec,
                {},
                self._output,
                {"build": self._record["id"], "source_rows": source.count()},
            )
        return self._table(spec).read()

    def fact(
        self, spec: TableSpec, builder: Callable[[], DataFrame], dimensions: Dimensions
    ) -> DataFrame:
        """Return the stored fact table, first writing it from the result of `builder` if not yet built."""
        if not self._has(spec):
            write_validated_table(
                builder().select(spec.columns),
                spec,
                dimensions,
                self._output,
                {"build": self._record["id"]},
            )
        return self._table(spec).read()

    def finish(self) -> DataFrame:
        """Mark the build as complete and return each table's row counts and key validation metrics."""
        self._journal.add({**self._record, "finished": True})
        rows = [
            {"table_name": spec.name, **self._table(spec).notes}
            for spec in (*DIMENSIONS, *FACTS)
        ]
        schema = pa.schema(
            [
                ("table_name", pa.string()),
                *[(name, pa.int64()) for name in _COUNT_METRICS],
            ]
        )
        return self._output.spark.createDataFrame(pa.Table.from_pylist(rows, schema))

    def _table(self, spec: TableSpec) -> Table:
        return Table(self._output / spec.name)

    def _has(self, spec: TableSpec) -> bool:
        return self._table(spec).notes.get("build") == self._record["id"]
