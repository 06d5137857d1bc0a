"""DuckDB SQL reference queries for ingesting the archived files."""

from wardflow.plans.common_sql import (
    CSV_LINES,
    PATIENTS,
    clean_text_sql,
    parse_iso_date_sql,
)


def valid_lines_sql(kind: str, **fields: str | int) -> str:
    """Build a subquery for the valid, typed lines of one file kind. Each field maps to a SQL type or max text length."""
    select_exprs = []
    predicates = [f"len(f) = {len(fields)}", "f[1] <> ''"]
    for position, (name, type_or_length) in enumerate(fields.items(), start=1):
        raw_expr = f"nullif(f[{position}], '')"
        if isinstance(type_or_length, int):
            parsed_expr = f"(CASE WHEN length({raw_expr}) <= {type_or_length} THEN {raw_expr} END)"
        elif type_or_length == "DATE":
            parsed_expr = parse_iso_date_sql(raw_expr)
        else:
            parsed_expr = f"(CASE WHEN regexp_full_match({raw_expr}, '-?[0-9]+') THEN try_cast({raw_expr} AS {type_or_length}) END)"
        select_exprs.append(
            f"{clean_text_sql(parsed_expr) if name == 'department' else parsed_expr} AS {name}"
        )
        predicates.append(f"({raw_expr} IS NULL OR {parsed_expr} IS NOT NULL)")
    return f"""(
        SELECT file_id, line_no, {", ".join(select_exprs)}
        FROM (SELECT *, string_split(content, ',') AS f FROM {CSV_LINES} WHERE kind = '{kind}' AND line_no <> 1)
        WHERE {" AND ".join(predicates)}
    )"""


def non_conflicting_rows_sql(lines_sql: str, key: str) -> str:
    """Build a subquery with one row for each key whose valid lines all have identical values."""
    distinct_rows = f"(SELECT DISTINCT * EXCLUDE (file_id, line_no) FROM {lines_sql})"
    return f"(SELECT * FROM {distinct_rows} QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"


PATIENT_LINES = valid_lines_sql(
    "patient",
    p_id="BIGINT",
    patient_name=100,
    age="INT",
    gender=10,
    birthdate="DATE",
    department=100,
)
LAB_TEST_LINES = valid_lines_sql(
    "labtest",
    t_id="BIGINT",
    p_id="BIGINT",
    d_id="BIGINT",
    l_id="BIGINT",
    test_date="DATE",
    test_result=100,
)

APPEND_LAB_TEST_FILES = f"""
SELECT *, CASE
    WHEN t_id IN (SELECT t_id FROM lab_tests) THEN 'existing_key'
    WHEN p_id IS NOT NULL AND p_id NOT IN (SELECT p_id FROM patients) THEN 'unknown_patient'
    WHEN d_id IS NOT NULL AND d_id NOT IN (SELECT d_id FROM doctors) THEN 'unknown_doctor'
    WHEN l_id IS NOT NULL AND l_id NOT IN (SELECT l_id FROM test_catalog) THEN 'unknown_test'
    ELSE 'appended' END AS status
FROM {non_conflicting_rows_sql(LAB_TEST_LINES, "t_id")}
"""

UPSERT_PATIENT_FILES = f"""
WITH latest AS (
    SELECT * EXCLUDE (file_id, line_no) FROM {PATIENT_LINES}
    QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY file_id DESC, line_no DESC) = 1
), changed AS (SELECT * FROM latest EXCEPT SELECT * FROM {PATIENTS})
SELECT *, CASE WHEN p_id IN (SELECT p_id FROM patients) THEN 'updated' ELSE 'inserted' END AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM {PATIENTS} WHERE p_id NOT IN (SELECT p_id FROM changed)
"""

INFER_CSV_SCHEMAS = rf"""
WITH fields AS (
    SELECT file_id, line_no, len(f) AS width, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS field
    FROM (
        SELECT *, string_split(if(line_no = 1, regexp_replace(content, '^' || chr(65279), ''), content), ',') AS f
        FROM {CSV_LINES}
    )
)
SELECT h.file_id, h.column_no, h.field AS column_name,
    CASE WHEN bool_and(regexp_full_match(v.field, '-?[0-9]+') AND try_cast(v.field AS BIGINT) IS NOT NULL)
            FILTER (v.field <> '') THEN 'bigint'
        WHEN bool_and(regexp_full_match(v.field, '-?[0-9]+(\.[0-9]+)?')) FILTER (v.field <> '') THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (v.field <> '') AS n_values,
    count(*) FILTER (v.field = '') AS n_empty
FROM (FROM fields WHERE line_no = 1) h LEFT JOIN (FROM fields WHERE line_no <> 1) v USING (file_id, width, column_no)
GROUP BY h.file_id, h.column_no, h.field
"""
