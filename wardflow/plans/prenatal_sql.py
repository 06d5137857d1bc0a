"""DuckDB SQL equivalents of the prenatal screening reports."""


def risk_label_sql(score_expr: str) -> str:
    """Return a SQL expression that maps a total score to its risk band label."""
    return f"(CASE WHEN {score_expr} <= 33 THEN 'Low Risk' WHEN {score_expr} <= 64 THEN 'Moderate Risk' ELSE 'High Risk' END)"


# Deduplicated forms with a valid height and weight, and their scorecard points for each factor.
SCORED_FORMS = f"""(
    SELECT q_id, p_id, submitted_at, age,
        printf('%.2f', weight_kg / pow(height_cm / 100, 2))::DOUBLE AS bmi,
        CASE q4 WHEN 'Yes' THEN 20 ELSE 0 END AS from_q4,
        CASE q5 WHEN 'Currently a regular drinker' THEN 40 WHEN 'Less than 3 months ago' THEN 25
            WHEN '3 to 12 months ago' THEN 10 ELSE 0 END AS from_q5,
        CASE q6 WHEN 'No, I need help' THEN 20 WHEN 'Unsure / Difficult' THEN 10 ELSE 0 END AS from_q6,
        CASE WHEN q7 = 'Yes' AND q8 = 'Heavy (15+ drinks)' THEN 10
            WHEN q7 = 'Yes' AND q8 = 'Moderate (8–14 drinks)' THEN 5 ELSE 0 END AS from_q8,
        CASE q9 WHEN 'Yes' THEN 5 ELSE 0 END AS from_q9,
        CASE WHEN len(q10) > 1 THEN 10 WHEN len(q10) = 1 THEN 5 ELSE 0 END AS from_q10,
        CASE WHEN bmi < 18.5 THEN 5 ELSE 0 END AS from_bmi,
        from_q4 + from_q5 + from_q6 + from_q8 + from_q9 + from_q10 + from_bmi AS total,
        least(total, 100) AS raw_score,
        {risk_label_sql("total")} AS label
    FROM (SELECT DISTINCT * FROM questionnaires)
    WHERE height_cm BETWEEN 1 AND 250 AND weight_kg BETWEEN 1 AND 300
)"""

ASSESS_PRENATAL_RISK = f"""
SELECT q_id, bmi IS NOT NULL AS scored, bmi, raw_score,
    CASE WHEN raw_score < 10 THEN 1 ELSE raw_score / 10 END AS score,
    CASE label WHEN 'Low Risk' THEN 'green' WHEN 'Moderate Risk' THEN 'yellow' WHEN 'High Risk' THEN 'red' END AS color,
    label,
    CASE label WHEN 'Low Risk' THEN 'Keep up your healthy habits.'
        WHEN 'Moderate Risk' THEN 'Talk with your partner about what you could change.'
        WHEN 'High Risk' THEN 'See a specialist now.'
    END || ' This score is educational and is not a diagnosis.' AS advice
FROM (SELECT DISTINCT q_id FROM questionnaires) LEFT JOIN {SCORED_FORMS} USING (q_id)
"""

VALIDATE_QUESTIONNAIRES = """
SELECT q_id, concat_ws(',',
    if(sex IN ('Female', 'Male'), NULL, 'sex'),
    if(height_cm BETWEEN 1 AND 250, NULL, 'height_cm'),
    if(weight_kg BETWEEN 1 AND 300, NULL, 'weight_kg'),
    if(age BETWEEN 0 AND 100, NULL, 'age'),
    if(q4 IN ('No', 'Yes'), NULL, 'q4'),
    if(q5 IN ('More than 1 year ago / Never', '3 to 12 months ago', 'Less than 3 months ago',
        'Currently a regular drinker'), NULL, 'q5'),
    if(q6 IN ('Yes, definitely', 'Unsure / Difficult', 'No, I need help'), NULL, 'q6'),
    if(q7 IN ('No / No Partner', 'Yes'), NULL, 'q7'),
    if(q7 IS DISTINCT FROM 'Yes' OR q8 IN ('Light (1–7 drinks)', 'Moderate (8–14 drinks)', 'Heavy (15+ drinks)'),
        NULL, 'q8'),
    if(q9 IN ('No', 'Yes'), NULL, 'q9'),
    if(q10 IS NULL OR len(q10) = list_contains(q10, 'Tobacco/Nicotine')::INT + list_contains(q10, 'THC/Cannabis')::INT,
        NULL, 'q10')
) AS errors, if(errors = '', 0, len(string_split(errors, ',')))::INT AS n_errors
FROM (SELECT DISTINCT * FROM questionnaires)
"""

RISK_BANDS_BY_AGE = f"""
SELECT age_band, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS share,
    avg(raw_score) AS mean_raw_score
FROM (
    SELECT *, CASE WHEN age BETWEEN 1 AND 19 THEN '1-19' WHEN age BETWEEN 20 AND 29 THEN '20-29'
        WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 100 THEN '40-100'
        ELSE '(unknown)' END AS age_band
    FROM {SCORED_FORMS}
) GROUP BY age_band, label
"""

RISK_FACTOR_IMPACT = " UNION ALL ".join(f"""
    SELECT '{factor}' AS factor, count(*) FILTER (from_{factor} > 0) AS n_forms,
        coalesce(sum(from_{factor}), 0)::BIGINT AS points,
        count(*) FILTER ({risk_label_sql(f"total - from_{factor}")} <> label) AS n_lower
    FROM {SCORED_FORMS}
    """ for factor in ("q4", "q5", "q6", "q8", "q9", "q10", "bmi"))

RISK_BAND_TRANSITIONS = f"""
SELECT from_label, label AS to_label, count(*) AS n, count(DISTINCT p_id) AS n_patients
FROM (
    SELECT p_id, label, lag(label) OVER (PARTITION BY p_id ORDER BY submitted_at, q_id) AS from_label
    FROM {SCORED_FORMS} WHERE p_id IS NOT NULL
) WHERE from_label IS NOT NULL GROUP BY ALL
"""

HIGH_RISK_FOLLOW_UP = f"""
SELECT form.p_id, q_id, screened_date, ph_id, (note_date - screened_date)::INT AS wait_days
FROM (
    SELECT p_id, q_id, submitted_at::DATE AS screened_date FROM {SCORED_FORMS} WHERE total > 64 AND p_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY submitted_at, q_id) = 1
) form LEFT JOIN patient_history visit ON visit.p_id = form.p_id AND note_date >= screened_date
QUALIFY row_number() OVER (PARTITION BY form.p_id ORDER BY note_date, ph_id) = 1
"""
