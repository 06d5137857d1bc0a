"""DuckDB SQL reference queries for the dashboard tables."""

from wardflow.plans.common_sql import (
    ADMISSIONS,
    DISTINCT_NOTES,
    PATIENTS,
    TAGS,
    DISTINCT_LAB_TESTS,
)

RESULTS_BY_DEPARTMENT = f"""
SELECT department,
    count(*) FILTER (test_result = 'Positive') AS positive,
    count(*) FILTER (test_result = 'Negative') AS negative,
    round_even(1000 * positive / count(*), 0) / 10 AS positive_pct,
    round_even(1000 * negative / count(*), 0) / 10 AS negative_pct
FROM {DISTINCT_LAB_TESTS} JOIN {PATIENTS} USING (p_id)
WHERE test_result IN ('Positive', 'Negative') AND department IS NOT NULL
GROUP BY department
"""

DRUG_DISTRIBUTION = """
SELECT drug_name, n, (100 * n // sum(n) OVER ())::INT AS pct, drug_name || ' (' || n || ')' AS label
FROM (SELECT drug_name, count(*) AS n FROM drugs WHERE drug_name IS NOT NULL GROUP BY drug_name)
"""

RECENT_NOTES = f"""
SELECT row_number() OVER (ORDER BY note_date DESC NULLS LAST, ph_id)::INT AS place,
    ph_id, p_id, d_id, n_id, note, note_date, {TAGS} AS tags
FROM {DISTINCT_NOTES}
QUALIFY place <= 10
"""

VISIT_TYPE_COUNTS = f"SELECT note, count(*) AS n FROM {DISTINCT_NOTES} WHERE note IS NOT NULL GROUP BY note"

ADMISSIONS_BY_TRIMESTER = f"""
SELECT CASE month(a) WHEN 1 THEN '2025-1' WHEN 2 THEN '2025-2' ELSE '2025-3' END AS trimester, count(*) AS n
FROM {ADMISSIONS} WHERE a IS NOT NULL GROUP BY trimester
"""

ADMISSIONS_BY_MONTH = f"""
SELECT strftime(a, '%Y-%m') AS month, count(*) AS n FROM {ADMISSIONS} WHERE a IS NOT NULL GROUP BY ALL
"""

TAG_NOTES = f"SELECT ph_id, {TAGS} AS tags, (len(string_split(tags, ' ')) // 2)::INT AS n_tags FROM {DISTINCT_NOTES}"

RESULTS_BY_DEMOGRAPHICS = f"""
WITH described AS (
    SELECT coalesce(department, '(unknown)') AS d, coalesce(gender, '(unknown)') AS g, test_result,
        CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 39 THEN '18-39'
            WHEN age BETWEEN 40 AND 64 THEN '40-64' WHEN age BETWEEN 65 AND 100 THEN '65-100' ELSE '(unknown)' END AS b
    FROM {DISTINCT_LAB_TESTS} JOIN {PATIENTS} USING (p_id)
    WHERE test_result IN ('Positive', 'Negative')
)
SELECT grouping(d, g, b)::INT AS totals,
    coalesce(d, '(all)') AS department, coalesce(g, '(all)') AS gender, coalesce(b, '(all)') AS age_band,
    count(*) FILTER (test_result = 'Positive') AS positive,
    count(*) FILTER (test_result = 'Negative') AS negative,
    positive / count(*) AS positive_rate
FROM described GROUP BY CUBE (d, g, b) HAVING count(*) > 0
"""

PUBLISH_DASHBOARD = f"""
SELECT * FROM (
    SELECT 'positive' AS panel, department AS label, positive AS n FROM ({RESULTS_BY_DEPARTMENT})
    UNION ALL SELECT 'negative', department, negative FROM ({RESULTS_BY_DEPARTMENT})
    UNION ALL SELECT 'drugs', drug_name, n FROM ({DRUG_DISTRIBUTION})
    UNION ALL SELECT 'visits', note, n FROM ({VISIT_TYPE_COUNTS})
    UNION ALL SELECT 'admissions', trimester, n FROM ({ADMISSIONS_BY_TRIMESTER})
    UNION ALL SELECT 'recent', ph_id::VARCHAR, place FROM ({RECENT_NOTES})
) WHERE n > 0
"""

# The export is lossless, so the expected metrics are identical.
DASHBOARD_FROM_EXPORT = PUBLISH_DASHBOARD
