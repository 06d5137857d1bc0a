"""DuckDB SQL equivalents of the data integrity jobs."""

from wardflow.plans.common_sql import dimension, parse_iso_date_sql
from wardflow.plans.quality_sql import (
    DUPLICATE_PATIENTS,
    PRIMARY_KEYS,
    MAX_LENGTHS,
    PARENT_TABLES,
)


def _rows(table: str) -> str:
    return (
        dimension(table)
        if "department" in MAX_LENGTHS.get(table, ())
        else f"(SELECT DISTINCT * FROM {table})"
    )


def _length_violation_predicates(table: str) -> list[str]:
    return [
        f"length({column}) > {limit}"
        for column, limit in MAX_LENGTHS.get(table, {}).items()
    ]


def _status_sql(table: str) -> str:
    date_columns = ("admission_date", "discharge_date") if table == "admissions" else ()
    foreign_keys = {
        PRIMARY_KEYS[parent]: parent for parent in PARENT_TABLES.get(table, ())
    }
    violations = {
        "too_long": _length_violation_predicates(table),
        "not_a_date": [
            f"({column} IS NOT NULL AND {parse_iso_date_sql(column)} IS NULL)"
            for column in date_columns
        ],
        "unknown_reference": [
            f"({key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent}))"
            for key, parent in foreign_keys.items()
        ],
        "rejected_parent": [
            f"{key} IN (SELECT {key} FROM {_rows(parent)} WHERE {' OR '.join(_length_violation_predicates(parent))})"
            for key, parent in foreign_keys.items()
        ],
    }
    cases = " ".join(
        f"WHEN {' OR '.join(checks)} THEN '{status}'"
        for status, checks in violations.items()
        if checks
    )
    return f"CASE {cases} ELSE 'loaded' END"


ENFORCE_HOSPITAL_SCHEMA = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, {_status_sql(table)} AS status FROM {_rows(table)}"
    for table in (*MAX_LENGTHS, "admissions")
)

MERGE_DUPLICATE_PATIENTS = " UNION ALL ".join(
    f"""
    SELECT DISTINCT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, fact.p_id AS old_p_id,
        coalesce(master_id, fact.p_id) AS p_id, coalesce(master_id <> fact.p_id, false) AS moved
    FROM {table} fact LEFT JOIN ({DUPLICATE_PATIENTS}) person ON person.p_id = fact.p_id
    """
    for table in (
        "lab_tests",
        "drugs",
        "admissions",
        "patient_history",
        "questionnaires",
    )
)
