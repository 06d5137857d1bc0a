"""DuckDB SQL queries for the expected output of the maintenance jobs."""

from wardflow.plans.common_sql import (
    DOCTORS,
    DISTINCT_NOTES,
    PATIENTS,
    DISTINCT_LAB_TESTS,
    clean_text_sql,
)

CLEAN_DEPARTMENTS = f"""
SELECT table_name, row_id, {clean_text_sql("raw")} AS department, department IS DISTINCT FROM raw AS changed
FROM (
    SELECT 'patients' AS table_name, p_id AS row_id, department AS raw FROM patients
    UNION ALL SELECT 'doctors', d_id, department FROM doctors
    UNION ALL SELECT 'nurses', n_id, department FROM nurses
    UNION ALL SELECT 'test_catalog', l_id, department FROM test_catalog
    UNION ALL SELECT 'rooms', room_id, department FROM rooms
)
"""

EXPORT_FACT_FILES = f"SELECT * EXCLUDE (recorded_at) FROM {DISTINCT_NOTES}"

ENRICH_LAB_TESTS = f"""
SELECT t_id, p_id, d_id, test_date, test_result, age, gender,
    p.department AS patient_department, d.department AS doctor_department, loinc, test_name
FROM {DISTINCT_LAB_TESTS} LEFT JOIN {PATIENTS} p USING (p_id) LEFT JOIN {DOCTORS} d USING (d_id) LEFT JOIN test_catalog USING (l_id)
"""

REFRESH_DAILY_RESULTS = f"""
SELECT test_date, l_id, count(*) AS n,
    count(*) FILTER (test_result = 'Positive') AS positive,
    count(*) FILTER (test_result = 'Negative') AS negative,
    strftime(max(recorded_at), '%Y-%m') AS last_increment
FROM {DISTINCT_LAB_TESTS} WHERE test_date IS NOT NULL AND l_id IS NOT NULL GROUP BY test_date, l_id
"""
