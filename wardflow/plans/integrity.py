"""Data integrity jobs: enforce declared types and key constraints, and merge duplicate patient ids."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, struct

from wardflow.concurrency import run_concurrently
from wardflow.functions.columns import all_not_null
from wardflow.functions.parsing import parse_strict
from wardflow.functions.rules import first_match
from wardflow.functions.text import clean_text
from wardflow.operators.constraints import (
    ConstraintViolation,
    check_primary_key,
    type_problem,
)
from wardflow.operators.joins import lookup_join, union_all
from wardflow.operators.skew import KeySample
from wardflow.plans.quality import duplicate_patients
from wardflow.plans.views import select_deduplicated
from wardflow.sources.inputs import read_verified_inputs
from wardflow.sources.schema import DIMENSIONS, RECORDED_FACTS, Field, TableSpec
from wardflow.sources.scratch import Staging
from wardflow.sources.tables import Table, resolve_output_folder, get_quarantine_table

PATIENT_FACT_TABLES = (*[spec.name for spec in RECORDED_FACTS], "questionnaires")


def enforce_hospital_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine source tables with their declared types and keys enforced, and quarantine violating rows.

    Only departments are cleaned. A row is rejected with the first reason that applies: `too_long` for a string,
    `not_a_date` for a stay date, `unknown_reference`, or `rejected_parent`. This guarantees referential integrity among
    stored rows. Quarantined rows keep their original values. Returns each row's `status`: `loaded` or its reason.
    """
    specs = (*DIMENSIONS, *RECORDED_FACTS)
    output = resolve_output_folder(spark, output_dir)
    inputs = read_verified_inputs(spark, data_dir, [spec.name for spec in specs])
    validated_tables: dict[str, DataFrame] = {}

    def validate_table(spec: TableSpec) -> None:
        df = validated_tables[spec.name] = stage(
            _with_rejection_reason(inputs[spec.name], spec, validated_tables)
        )
        if violation := check_primary_key(df.select(spec.key), spec.key).first():
            raise ConstraintViolation(
                f"{spec.name}: {spec.key} {violation[0]} does not identify one row"
            )

    def write_table(spec: TableSpec) -> DataFrame:
        df = validated_tables[spec.name]
        casts = {
            field.name: parse_strict(field.name, field.data_type)
            for field in _get_string_fields(df, spec)
        }
        valid = (
            _clean_department(df.filter("reason IS NULL"))
            .withColumns(casts)
            .select(spec.columns)
        )
        rejected = (
            get_quarantine_table(output, spec.name)
            .replace(df.filter(all_not_null("reason")))
            .read()
        )
        stored = Table(output / spec.name).replace(valid).read()
        return union_all(
            [stored.select(spec.key), rejected.select(spec.key, "reason")]
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            "coalesce(reason, 'loaded') AS status",
        )

    with Staging(spark) as stage:
        for spec_group in (DIMENSIONS, RECORDED_FACTS):
            run_concurrently(
                spark, [partial(validate_table, spec) for spec in spec_group]
            )
        return union_all(
            run_concurrently(spark, [partial(write_table, spec) for spec in specs])
        )


def merge_duplicate_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap the stored tests, drugs, stays, visits and questionnaires of duplicate patients to their lowest id.

    Patients are matched by `duplicate_patients`. A missing table is initialized with the distinct rows of its input.
    Each table gets one atomic upsert of only the remapped rows, so the merge is idempotent and resumable.
    Returns each stored row's `p_id`, its `old_p_id` in the input, and whether it was remapped (`moved`).
    """
    inputs = read_verified_inputs(spark, data_dir, PATIENT_FACT_TABLES)
    output = resolve_output_folder(spark, output_dir)

    def remap_patient_ids(name: str, id_mapping: DataFrame) -> DataFrame:
        table = Table(output / name)
        key = inputs[name].columns[0]
        if not table.exists():
            table.replace(select_deduplicated(inputs[name]))
        remapped = stage(
            lookup_join(table.read(), id_mapping, "p_id", "inner").withColumn(
                "p_id", col("master_id")
            )
        )
        if not remapped.isEmpty():
            table.upsert(remapped, key, table.notes)
        original_ids = (
            inputs[name].select(key, col("p_id").alias("old_p_id")).distinct()
        )
        report = (
            table.read()
            .join(original_ids, key, "left")
            .withColumn("moved", expr("(p_id != old_p_id) IS TRUE"))
        )
        return report.selectExpr(
            f"'{name}' AS table_name", f"{key} AS row_id", "old_p_id", "p_id", "moved"
        )

    with Staging(spark) as stage:
        id_mapping = stage(
            duplicate_patients(spark, data_dir)
            .filter("p_id != master_id")
            .select("p_id", "master_id")
        )
        return union_all(
            run_concurrently(
                spark,
                [
                    partial(remap_patient_ids, name, id_mapping)
                    for name in PATIENT_FACT_TABLES
                ],
            )
        )


def _get_string_fields(df: DataFrame, spec: TableSpec) -> list[Field]:
    """Return the fields that are string columns in `df`, regardless of their declared type."""
    return [field for field in spec.fields if dict(df.dtypes)[field.name] == "string"]


def _clean_department(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("department", clean_text("department"))
        if "department" in df.columns
        else df
    )


def _with_rejection_reason(
    source: DataFrame, spec: TableSpec, validated_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct original rows with a rejection `reason`. Parents must already be in `validated_tables`."""
    df = _clean_department(
        select_deduplicated(source).withColumn("_original", struct("*"))
    )
    key_sample = KeySample(source, *spec.foreign_keys)
    for key, parent in spec.foreign_keys.items():
        parent_status = validated_tables[parent].select(
            key, isnull("reason").alias(f"_{key}_loaded")
        )
        df = lookup_join(df, parent_status, key, sample_from=key_sample)

    ordered_fields = sorted(
        _get_string_fields(source, spec), key=lambda field: field.data_type != "string"
    )
    orphan_rules = [
        (isnotnull(key) & isnull(f"_{key}_loaded"), "unknown_reference")
        for key in spec.foreign_keys
    ]
    rejected_parent_rules = [
        (~col(f"_{key}_loaded"), "rejected_parent") for key in spec.foreign_keys
    ]
    reason = coalesce(
        *map(type_problem, ordered_fields),
        first_match([*orphan_rules, *rejected_parent_rules]),
    )
    return df.select("_original.*", reason.alias("reason"))
