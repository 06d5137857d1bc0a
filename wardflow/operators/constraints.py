"""Primary key, foreign key and data type validation. Parquet enforces none of these constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from wardflow.functions.columns import ColumnNames, as_name_list, all_not_null
from wardflow.functions.parsing import try_parse
from wardflow.functions.rules import first_match
from wardflow.operators.joins import lookup_join
from wardflow.operators.skew import KeySample
from wardflow.sources.schema import Field, TableSpec

FK_VIOLATION_BY_PARENT = {
    "patients": "unknown_patient",
    "doctors": "unknown_doctor",
    "nurses": "unknown_nurse",
    "test_catalog": "unknown_test",
    "rooms": "unknown_room",
}


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a primary or foreign key constraint."""


def check_primary_key(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return null or duplicate keys with their row count (`n_rows`) and distinct row count (`n_versions`)."""
    key = as_name_list(key)
    versions = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    key_counts = versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return key_counts.filter(
        greatest(col("n_rows") > 1, *[isnull(column) for column in key])
    )


def check_foreign_key(
    df: DataFrame, parent_df: DataFrame, on: ColumnNames
) -> DataFrame:
    """Return rows whose foreign key is missing from the parent table. Null keys are not violations."""
    keys = as_name_list(on)
    return lookup_join(
        df.filter(all_not_null(*keys)), parent_df.select(keys), keys, "left_anti"
    )


def with_foreign_key_violation(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add `parent_fault`: the first foreign key violation, such as `unknown_patient`, or null if there is none."""
    flagged_df, violations = df, []
    sample = KeySample(df if sample_from is None else sample_from, *spec.foreign_keys)
    for column, parent in spec.foreign_keys.items():
        parent_keys = parents[parent].select(
            column, lit(True).alias(f"_known_{column}")
        )
        flagged_df = lookup_join(flagged_df, parent_keys, column, sample_from=sample)
        violations.append(
            (
                isnotnull(column) & isnull(f"_known_{column}"),
                FK_VIOLATION_BY_PARENT[parent],
            )
        )
    return flagged_df.select(
        *df.columns, first_match(violations).cast("string").alias("parent_fault")
    )


def count_key_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Count total rows, rows with a null or duplicate primary key, and rows with an orphaned foreign key."""
    flagged_df = with_foreign_key_violation(
        df.select(spec.key, *spec.foreign_keys), spec, parents
    )
    key_counts = flagged_df.groupBy(spec.key).agg(
        F.count("*").alias("n"), F.count("parent_fault").alias("orphans")
    )
    totals = key_counts.agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(isnull(spec.key) | (col("n") > 1), col("n"))).alias("key_faults"),
        F.sum("orphans").alias("orphan_rows"),
    )
    return {name: count or 0 for name, count in totals.first().asDict().items()}


def enforce_key_constraints(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Return the result of `count_key_violations`, or raise `ConstraintViolation` if there are any violations."""
    counts = count_key_violations(df, spec, parents)
    if counts["key_faults"] or counts["orphan_rows"]:
        raise ConstraintViolation(
            f"{spec.name}: {counts['key_faults']} rows with a null or repeated {spec.key}, "
            f"{counts['orphan_rows']} rows with an unknown parent"
        )
    return counts


def type_problem(field: Field) -> Column:
    """Return an error code if the string value violates the type or length of `field`, else null. Nulls are valid."""
    if field.data_type == "string":
        return when(length(field.name) > lit(field.max_length), "too_long")
    is_unparseable = (
        isnotnull(field.name) & try_parse(field.name, field.data_type).isNull()
    )
    return when(
        is_unparseable, "not_a_date" if field.data_type == "date" else "not_an_integer"
    )


def check_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per string value that violates `spec`, with `row_id`, `column_name`, `problem` and `n_chars`."""
    dtypes = dict(df.dtypes)
    errors = {
        field.name: type_problem(field)
        for field in spec.fields
        if dtypes[field.name] == "string"
    }
    error_structs = [
        struct(
            lit(name).alias("column_name"),
            error.alias("problem"),
            length(name).alias("n_chars"),
        )
        for name, error in errors.items()
    ]
    error_array = array(*error_structs).cast(
        "array<struct<column_name: string, problem: string, n_chars: int>>"
    )
    invalid_df = df.filter(coalesce(*errors.values(), lit(None)).isNotNull())
    return invalid_df.select(col(spec.key).alias("row_id"), inline(error_array)).filter(
        all_not_null("problem")
    )
