"""DuckDB SQL equivalents of the laboratory reports that have exact results."""

from wardflow.plans.common_sql import DOCTORS, DISTINCT_LAB_TESTS, TREATED_TESTS

NUMBER_LAB_TESTS = f"""
SELECT t_id, test_date, row_number() OVER (ORDER BY test_date NULLS LAST, t_id) AS row_no FROM {DISTINCT_LAB_TESTS}
"""

PAGE_POSITIVE_TESTS = f"""
SELECT (skipped // 500 + 1)::INT AS page_no, (skipped % 500 + 1)::INT AS row_no, t_id, p_id, d_id, test_date
FROM (
    SELECT *, row_number() OVER (ORDER BY test_date NULLS LAST, t_id) - 1 AS skipped
    FROM {DISTINCT_LAB_TESTS} WHERE test_result = 'Positive'
) WHERE skipped < 1000
"""

TREATMENT_COST_BY_DEPARTMENT = f"""
SELECT *, sum(cost) OVER (PARTITION BY department ORDER BY test_month)::BIGINT AS cost_to_date
FROM (
    SELECT coalesce(department, '(unknown)') AS department, strftime(test_date, '%Y-%m') AS test_month,
        count(*) AS n, sum(price)::BIGINT AS cost
    FROM {TREATED_TESTS} LEFT JOIN {DOCTORS} USING (d_id) WHERE test_date IS NOT NULL GROUP BY 1, 2
)
"""

ROLLING_POSITIVITY = f"""
SELECT *, sum(n) OVER last_week::BIGINT AS n_7d, sum(positive) OVER last_week::BIGINT AS positive_7d,
    positive_7d / n_7d AS rate_7d
FROM (
    SELECT loinc, test_date, count(*) AS n, count(*) FILTER (test_result = 'Positive') AS positive
    FROM {DISTINCT_LAB_TESTS} JOIN test_catalog USING (l_id)
    WHERE test_result IN ('Positive', 'Negative') AND loinc IS NOT NULL AND test_date IS NOT NULL GROUP BY ALL
)
WINDOW last_week AS (PARTITION BY loinc ORDER BY test_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

CARE_CASCADE = """
WITH cases AS (
    SELECT loinc, bool_or(test_result = 'Positive') AS positive,
        positive AND EXISTS (FROM drugs WHERE drugs.p_id = t.p_id AND drugs.loinc = c.loinc) AS treated,
        max(test_date) > min(test_date) FILTER (test_result = 'Positive') AS retested,
        last(test_result ORDER BY test_date, t_id) = 'Negative' AS cleared
    FROM lab_tests t JOIN test_catalog c USING (l_id)
    WHERE test_result IN ('Positive', 'Negative') AND p_id IS NOT NULL AND test_date IS NOT NULL AND loinc IS NOT NULL
    GROUP BY t.p_id, c.loinc
)
SELECT loinc, count(*) AS n_tested, count(*) FILTER (positive) AS n_positive, count(*) FILTER (treated) AS n_treated,
    count(*) FILTER (treated AND retested) AS n_retested,
    count(*) FILTER (treated AND retested AND cleared) AS n_cleared
FROM cases GROUP BY loinc
"""

POSITIVITY_ALERTS = f"""
WITH days AS ({ROLLING_POSITIVITY}), rated AS (
    SELECT own.loinc, own.test_date, own.n, own.positive, sum(past.n) AS n_before,
        (sum(past.positive) + 0.5)::DOUBLE / (n_before + 1) AS rate
    FROM days own LEFT JOIN days past ON past.loinc = own.loinc AND own.test_date - past.test_date BETWEEN 3 AND 28
    GROUP BY 1, 2, 3, 4
)
SELECT loinc, test_date, n, positive, n * rate AS expected,
    (positive - expected) / sqrt(expected * (1 - rate) * (1 + n / n_before)) AS z,
    coalesce(z >= 3 AND positive >= 3, false) AS alert
FROM rated
"""
