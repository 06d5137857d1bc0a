"""DuckDB SQL equivalents of the patient and staff views."""

from wardflow.plans.common_sql import (
    ADMISSIONS,
    DOCTORS,
    DISTINCT_NOTES,
    PATIENTS,
    DISTINCT_LAB_TESTS,
    clean_text_sql,
)

PATIENT_SUMMARY = f"""
SELECT p_id, department, coalesce(tests.n, 0) AS n_tests, coalesce(positive, 0) AS n_positive,
    coalesce(given.n, 0) AS n_drugs, coalesce(stays.n, 0) AS n_admissions, coalesce(nights, 0)::BIGINT AS bed_days,
    coalesce(visits.n, 0) AS n_visits, last_test_date, last_visit_date
FROM {PATIENTS}
LEFT JOIN (
    SELECT p_id, count(*) AS n, count(*) FILTER (test_result = 'Positive') AS positive, max(test_date) AS last_test_date
    FROM {DISTINCT_LAB_TESTS} GROUP BY p_id
) tests USING (p_id)
LEFT JOIN (SELECT p_id, count(*) AS n FROM drugs GROUP BY p_id) given USING (p_id)
LEFT JOIN (
    SELECT p_id, count(*) AS n, sum(d - a) FILTER (d > a) AS nights FROM {ADMISSIONS} GROUP BY p_id
) stays USING (p_id)
LEFT JOIN (SELECT p_id, count(*) AS n, max(note_date) AS last_visit_date FROM {DISTINCT_NOTES} GROUP BY p_id) visits USING (p_id)
"""

PATIENT_TIMELINE = f"""
SELECT event_kind, source_id, p_id, event_date, row_number() OVER in_order AS event_no,
    (event_date - lag(event_date) OVER in_order)::INT AS gap_days
FROM (
    SELECT 1 AS step, 'test' AS event_kind, t_id AS source_id, p_id, test_date AS event_date FROM lab_tests
    UNION SELECT 2, 'admission', a_id, p_id, a FROM {ADMISSIONS}
    UNION SELECT 3, 'visit', ph_id, p_id, note_date FROM patient_history
    UNION SELECT 4, 'discharge', a_id, p_id, d FROM {ADMISSIONS}
) WHERE p_id IS NOT NULL AND event_date IS NOT NULL
WINDOW in_order AS (PARTITION BY p_id ORDER BY event_date, step, source_id)
"""

TOP_DRUGS_PER_DEPARTMENT = f"""
SELECT department, row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, drug_name)::INT AS place,
    drug_name, count(*) AS n, count(DISTINCT p_id) AS n_patients,
    count(*) / sum(count(*)) OVER (PARTITION BY department) AS share
FROM drugs JOIN {PATIENTS} USING (p_id) WHERE drug_name IS NOT NULL AND department IS NOT NULL
GROUP BY department, drug_name QUALIFY place <= 3
"""

DOCTOR_WORKLOAD = f"""
SELECT *, rank() OVER (PARTITION BY department ORDER BY n_patients DESC) AS department_rank
FROM (
    SELECT d_id, coalesce(department, '(unknown)') AS department,
        count(*) FILTER (duty = 'test') AS n_tests, count(*) FILTER (duty = 'admission') AS n_admissions,
        count(*) FILTER (duty = 'visit') AS n_visits, count(DISTINCT p_id) AS n_patients
    FROM {DOCTORS} LEFT JOIN (
        SELECT 'test' AS duty, d_id, p_id FROM {DISTINCT_LAB_TESTS}
        UNION ALL SELECT 'admission', d_id, p_id FROM admissions
        UNION ALL SELECT 'visit', d_id, p_id FROM {DISTINCT_NOTES}
    ) USING (d_id) GROUP BY 1, 2
)
"""

DEPARTMENT_CAPACITY = f"""
SELECT {clean_text_sql("raw")} AS department,
    count(*) FILTER (member = 'patient') AS n_patients, count(*) FILTER (member = 'doctor') AS n_doctors,
    count(*) FILTER (member = 'nurse') AS n_nurses, count(*) FILTER (member = 'test') AS n_tests,
    count(*) FILTER (member = 'room') AS n_rooms,
    n_doctors * n_nurses AS n_pairs, greatest(n_patients - 5 * n_doctors, 0) AS shortfall
FROM (
    SELECT 'patient' AS member, department AS raw FROM patients
    UNION ALL SELECT 'doctor', department FROM doctors
    UNION ALL SELECT 'nurse', department FROM nurses
    UNION ALL SELECT 'test', department FROM test_catalog
    UNION ALL SELECT 'room', department FROM rooms
) WHERE raw IS NOT NULL GROUP BY 1
"""
