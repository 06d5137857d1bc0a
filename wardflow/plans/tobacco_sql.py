"""DuckDB SQL implementations of the descriptive tobacco reports.

The significance tests are omitted because DuckDB has no functions for tail probabilities.
"""

_VALID_RESPONSES = "(SELECT * FROM tobacco_survey WHERE days_used BETWEEN 0 AND 30)"

COHORT_TREND = f"""
SELECT cohort, survey_year, count(*) AS n, avg(days_used) AS mean_days,
    mean_days - lag(mean_days) OVER (PARTITION BY cohort ORDER BY survey_year) AS mean_change
FROM {_VALID_RESPONSES} WHERE cohort IS NOT NULL GROUP BY cohort, survey_year
"""

WEIGHTED_PREVALENCE = f"""
SELECT survey_year, coalesce(cohort, '(unknown)') AS cohort, coalesce(sex, '(unknown)') AS sex,
    count(*) AS n, sum(sample_weight) AS population,
    weighted_avg((days_used > 0)::INT, sample_weight) AS prevalence,
    sum(days_used * sample_weight) / sum(sample_weight) FILTER (days_used > 0) AS user_mean_days
FROM {_VALID_RESPONSES} WHERE isfinite(sample_weight) AND sample_weight > 0 GROUP BY 1, 2, 3
"""

STUDENT_USE_TRANSITIONS = f"""
WITH yearly AS (
    SELECT student_id, survey_year, days_used > 0 AS uses FROM {_VALID_RESPONSES}
    QUALIFY row_number() OVER (PARTITION BY student_id, survey_year ORDER BY response_id DESC) = 1
)
SELECT later.survey_year,
    count(*) FILTER (later.uses AND NOT earlier.uses) AS started,
    count(*) FILTER (earlier.uses AND NOT later.uses) AS stopped,
    count(*) FILTER (earlier.uses AND later.uses) AS continued,
    count(*) FILTER (NOT earlier.uses AND NOT later.uses) AS neither,
    started / nullif(started + neither, 0) AS start_rate,
    stopped / nullif(stopped + continued, 0) AS stop_rate
FROM yearly later JOIN yearly earlier
    ON later.student_id = earlier.student_id AND later.survey_year = earlier.survey_year + 1
GROUP BY later.survey_year
"""
