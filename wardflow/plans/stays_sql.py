"""DuckDB SQL implementations of the hospital stay reports."""

from wardflow.plans.common_sql import ADMISSIONS, PATIENTS, STAYS

CLAMP_STAYS = f"""
SELECT a_id, greatest(a, DATE '2025-01-01') AS admission_date,
    if(a + 6 < DATE '2025-03-31', least(d, a + 6), DATE '2025-03-31') AS discharge_date,
    admission_date <> a OR discharge_date <> d AS changed, discharge_date < admission_date AS reversed
FROM (SELECT a_id, a, d FROM {STAYS})
"""

CLAMP_STAYS_STRICTLY = f"""
SELECT a_id, least(greatest(a, DATE '2025-01-01'), DATE '2025-03-31') AS admission_date,
    least(greatest(d, admission_date), admission_date + 6, DATE '2025-03-31') AS discharge_date,
    admission_date <> a OR discharge_date <> d AS changed,
    greatest(a, d) < DATE '2025-01-01' OR least(a, d) > DATE '2025-03-31' AS outside_period
FROM (SELECT a_id, a, d FROM {STAYS})
"""

MONTHLY_ADMISSIONS = f"""
WITH months AS (
    SELECT coalesce(department, '(unknown)') AS department, date_trunc('month', a) AS first_day,
        count(*) AS n, count(DISTINCT p_id) AS n_patients
    FROM {ADMISSIONS} LEFT JOIN {PATIENTS} USING (p_id) WHERE a IS NOT NULL GROUP BY 1, 2
)
SELECT later.department, strftime(later.first_day, '%Y-%m') AS admission_month, later.n, later.n_patients,
    later.n - coalesce(earlier.n, 0) AS n_change
FROM months later LEFT JOIN months earlier
    ON earlier.department = later.department AND earlier.first_day + INTERVAL 1 MONTH = later.first_day
"""

LENGTH_OF_STAY = f"""
SELECT coalesce(department, '(unknown)') AS department, count(*) AS n, avg(d - a) AS mean_days,
    quantile_cont(d - a, 0.5) AS median_days, quantile_cont(d - a, 0.9) AS p90_days, max(d - a)::INT AS max_days
FROM {STAYS} LEFT JOIN {PATIENTS} USING (p_id) WHERE a <= d GROUP BY 1
"""

FIRST_ADMISSION_PER_PATIENT = f"""
SELECT p_id, a_id, a AS admission_date, d_id, n_id, room_id, count(*) OVER (PARTITION BY p_id) AS n_admissions
FROM {ADMISSIONS} WHERE p_id IS NOT NULL AND a IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY a, a_id) = 1
"""

READMISSIONS_30_DAYS = f"""
WITH counted AS (SELECT * FROM {STAYS} WHERE p_id IS NOT NULL AND a <= d)
SELECT stay.a_id, stay.p_id, later.a_id AS next_a_id, (later.a - stay.d)::INT AS gap_days,
    coalesce(gap_days <= 30, false) AS readmitted
FROM counted stay LEFT JOIN counted later ON later.p_id = stay.p_id AND later.a > stay.d
QUALIFY row_number() OVER (PARTITION BY stay.a_id ORDER BY later.a, later.a_id) = 1
"""

WAIT_FOR_ADMISSION = f"""
SELECT a_id, stay.p_id, t_id, (a - test_date)::INT AS wait_days, coalesce(wait_days IN (0, 1), false) AS prompt
FROM {ADMISSIONS} stay
LEFT JOIN lab_tests test ON test.p_id = stay.p_id AND test_result = 'Positive' AND test_date <= a
WHERE stay.p_id IS NOT NULL AND a IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a_id ORDER BY test_date DESC, t_id) = 1
"""

CONTINUITY_OF_CARE = f"""
SELECT d_id, count(*) AS n_admissions, count(*) FILTER (tested) AS n_tested, n_tested / n_admissions AS continuity
FROM (
    SELECT d_id, EXISTS (
        SELECT 1 FROM lab_tests test WHERE test.p_id = stay.p_id AND test.d_id = stay.d_id AND test_date <= a
    ) AS tested
    FROM {ADMISSIONS} stay WHERE p_id IS NOT NULL AND d_id IS NOT NULL AND a IS NOT NULL
) GROUP BY d_id
"""

TIME_TO_READMISSION = f"""
WITH seen AS (SELECT * FROM {STAYS} WHERE p_id IS NOT NULL AND a <= d AND a <= DATE '2025-03-31'),
followed AS (
    SELECT coalesce(department, '(unknown)') AS department, back, (coalesce(back, DATE '2025-03-31') - d)::INT AS days
    FROM (
        SELECT p_id, d, (SELECT min(a) FROM seen later WHERE later.p_id = stay.p_id AND later.a > stay.d) AS back
        FROM seen stay WHERE d < DATE '2025-03-31'
    ) LEFT JOIN {PATIENTS} USING (p_id)
), exits AS (
    SELECT department, days, (sum(count(*)) OVER (PARTITION BY department ORDER BY days DESC))::BIGINT AS n_at_risk,
        count(back) AS n_readmitted, count(*) - count(back) AS n_censored
    FROM followed GROUP BY department, days
)
SELECT *, 1 - product(1 - n_readmitted / n_at_risk) OVER (PARTITION BY department ORDER BY days) AS readmitted_share
FROM exits
"""
