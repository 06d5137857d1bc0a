"""DuckDB SQL equivalents of the data quality checks."""

from wardflow.plans.common_sql import (
    CSV_LINES,
    DOCTORS,
    NURSES,
    PATIENTS,
    ROOMS,
    STAYS,
    DISTINCT_LAB_TESTS,
    parse_iso_date_sql,
)

PRIMARY_KEYS = {
    "patients": "p_id",
    "doctors": "d_id",
    "nurses": "n_id",
    "test_catalog": "l_id",
    "rooms": "room_id",
    "lab_tests": "t_id",
    "drugs": "c_id",
    "admissions": "a_id",
    "patient_history": "ph_id",
    "questionnaires": "q_id",
}
PARENT_TABLES = {
    "lab_tests": ("patients", "doctors", "test_catalog"),
    "admissions": ("patients", "doctors", "nurses", "rooms"),
    "patient_history": ("patients", "doctors", "nurses"),
}
MAX_LENGTHS = {
    "patients": {"patient_name": 100, "gender": 10, "department": 100},
    "doctors": {"doctor_name": 100, "department": 100, "contact": 50},
    "nurses": {"nurse_name": 100, "department": 100, "contact": 50},
    "test_catalog": {"loinc": 50, "test_name": 300, "department": 100},
    "rooms": {"department": 100},
    "lab_tests": {"test_result": 100},
    "drugs": {"loinc": 50, "drug_name": 100, "ndc_code": 50, "test_result": 50},
    "patient_history": {"note": 100},
}

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    [
        f"""
        SELECT 'csv:' || kind AS source_name, split_part(content, ',', 1) AS key_text,
            count(*) AS n_rows, count(DISTINCT content) AS n_versions
        FROM {CSV_LINES} WHERE line_no <> 1 GROUP BY source_name, key_text HAVING n_rows > 1 OR key_text = ''
        """,
        *[f"""
            SELECT '{feed}', {PRIMARY_KEYS[feed]}::VARCHAR, count(*), count(DISTINCT whole_row)
            FROM {feed} whole_row GROUP BY {PRIMARY_KEYS[feed]} HAVING count(*) > 1
            """ for feed in ("lab_tests", "patient_history", "questionnaires")],
    ]
)

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(f"""
    SELECT '{child}' AS table_name, '{PRIMARY_KEYS[parent]}' AS column_name, {PRIMARY_KEYS[parent]} AS missing_id,
        count(DISTINCT {PRIMARY_KEYS[child]}) AS n_rows, min({PRIMARY_KEYS[child]}) AS first_row_id
    FROM {child} ANTI JOIN {parent} USING ({PRIMARY_KEYS[parent]}) WHERE missing_id IS NOT NULL GROUP BY missing_id
    """ for child, parents in PARENT_TABLES.items() for parent in parents)

DECLARED_TYPE_VIOLATIONS = " UNION ".join(
    [
        *[
            f"""
            SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, '{column}' AS column_name,
                'too_long' AS problem, length({column})::INT AS n_chars
            FROM {table} WHERE length({column}) > {max_length}
            """
            for table, column_lengths in MAX_LENGTHS.items()
            for column, max_length in column_lengths.items()
        ],
        *[f"""
            SELECT 'admissions', a_id, '{column}', 'not_a_date', length({column})::INT
            FROM admissions WHERE {column} IS NOT NULL AND {parse_iso_date_sql(column)} IS NULL
            """ for column in ("admission_date", "discharge_date")],
    ]
)

DEPARTMENT_MISMATCHES = " UNION ALL ".join(
    f"""
    SELECT a_id, '{party}' AS party, {key} AS party_id,
        patient.department AS patient_department, other.department AS party_department
    FROM admissions JOIN {PATIENTS} patient USING (p_id) JOIN {table} other USING ({key})
    WHERE patient.department <> other.department
    """
    for party, table, key in (
        ("doctor", DOCTORS, "d_id"),
        ("nurse", NURSES, "n_id"),
        ("room", ROOMS, "room_id"),
    )
)

STAFF_OVER_CAP = """
SELECT duty, staff_id, count(DISTINCT p_id) AS n_patients
FROM (
    SELECT 'test_doctor' AS duty, d_id AS staff_id, p_id FROM lab_tests
    UNION ALL SELECT 'admission_nurse', n_id, p_id FROM admissions
    UNION ALL SELECT 'visit_doctor', d_id, p_id FROM patient_history
    UNION ALL SELECT 'visit_nurse', n_id, p_id FROM patient_history
) WHERE staff_id IS NOT NULL GROUP BY duty, staff_id HAVING n_patients > 5
"""

PATIENT_AGE_CONFLICTS = """
SELECT p_id, age, (2025 - year(birthdate))::INT AS implied_age,
    CASE WHEN age < 0 OR age > 100 THEN 'age_out_of_range' WHEN implied_age < 0 THEN 'future_birth'
        WHEN abs(age - implied_age) > 1 THEN 'age_mismatch' END AS problem
FROM patients WHERE problem IS NOT NULL
"""

DUPLICATE_PATIENTS = """
SELECT p_id, min(p_id) OVER person AS master_id, count(*) OVER person AS n_records
FROM patients WHERE birthdate IS NOT NULL AND trim(patient_name, ' ') <> ''
WINDOW person AS (PARTITION BY birthdate, lower(regexp_replace(trim(patient_name, ' '), ' +', ' ', 'g')))
QUALIFY n_records > 1
"""

RECONCILE_POSITIVES_WITH_DRUGS = f"""
WITH results AS (
    SELECT p_id, loinc, count(*) AS n FROM {DISTINCT_LAB_TESTS} JOIN test_catalog USING (l_id)
    WHERE test_result = 'Positive' AND loinc IN (SELECT loinc FROM drugs) GROUP BY ALL
), handed_out AS (SELECT p_id, loinc, count(*) AS n FROM drugs GROUP BY ALL)
SELECT p_id, loinc, coalesce(results.n, 0) AS n_positive, coalesce(handed_out.n, 0) AS n_drugs,
    CASE WHEN n_drugs = 0 THEN 'no_drug' WHEN n_positive = 0 THEN 'no_positive' ELSE 'count_differs' END AS finding
FROM results FULL JOIN handed_out USING (p_id, loinc)
WHERE p_id IS NOT NULL AND loinc IS NOT NULL AND n_positive <> n_drugs
"""

DOUBLE_BOOKED_PATIENTS = f"""
WITH days AS (
    SELECT p_id, day, count(*) AS n, day - row_number() OVER (PARTITION BY p_id ORDER BY day)::INT AS run
    FROM (SELECT p_id, a + unnest(range(d - a))::INT AS day FROM {STAYS} WHERE p_id IS NOT NULL)
    GROUP BY p_id, day HAVING n > 1
)
SELECT p_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days, max(n) AS peak
FROM days GROUP BY p_id, run
"""
