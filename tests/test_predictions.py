"""Test that the models cover all held-out rows, outperform simple baselines, and have no target leakage."""

from datetime import timedelta
from math import log
from statistics import mean

import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    day,
    make_lab_test,
    noon,
    patient,
    query,
    collect_sorted_rows,
    sample_dir,
    stay,
    write_inputs,
)
from wardflow.plans import predictions
from wardflow.plans.common_sql import (
    ADMISSIONS,
    DISTINCT_NOTES,
    PATIENTS,
    TAGS,
    DISTINCT_LAB_TESTS,
)

TEST_OUTCOMES_SQL = f"(SELECT *, CASE test_result WHEN 'Positive' THEN 1 WHEN 'Negative' THEN 0 END AS y FROM {DISTINCT_LAB_TESTS})"
STAY_LENGTHS_SQL = f"(SELECT *, CASE WHEN d >= a THEN d - a END AS y FROM {ADMISSIONS} LEFT JOIN {PATIENTS} USING (p_id))"
DAILY_ADMISSIONS_SQL = f"(SELECT department, a, count(*) AS n FROM {STAY_LENGTHS_SQL} WHERE department IS NOT NULL GROUP BY ALL)"


def score(spark, job, scale: str, sql: str) -> tuple:
    """Register the job's output as `predicted` in DuckDB and return the single row of the metrics query."""
    connection = connect_duckdb(sample_dir(scale))
    connection.register("predicted", job(spark, sample_dir(scale)).toArrow())
    return connection.sql(sql).fetchall()[0]


def test_predicts_probability_for_every_held_out_lab_test(spark, data_dir):
    rows = predictions.predict_positive_results(spark, data_dir).collect()
    expected = query(
        data_dir,
        f"SELECT t_id, y FROM {TEST_OUTCOMES_SQL} WHERE test_date >= '2025-03-01'",
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 < row.p_positive < 1 for row in rows)


def test_predicts_stay_length_for_every_held_out_admission(spark, data_dir):
    rows = predictions.predict_stay_length(spark, data_dir).collect()
    expected = query(
        data_dir, f"SELECT a_id, y FROM {STAY_LENGTHS_SQL} WHERE a >= '2025-03-01'"
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.predicted_days < 100 for row in rows)


def test_classifies_untagged_and_held_out_notes(spark, data_dir):
    note_body_sql = "regexp_replace(note, 'general consultation|routine checkup|emergency visit', ' ', 'gi')"
    expected = query(
        data_dir,
        f"""SELECT ph_id, nullif({TAGS}, '') AS tags FROM {DISTINCT_NOTES} WHERE regexp_matches({note_body_sql}, '[A-Za-z]')
        AND (tags IS NULL OR (len(string_split(tags, ' ')) = 2 AND note_date >= '2025-03-01'))""",
    )
    rows = predictions.classify_untagged_notes(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(row.predicted_type in predictions.VISIT_TYPES for row in rows)


def test_forecasts_14_days_for_every_known_department(spark, data_dir):
    expected = query(
        data_dir,
        f"""SELECT department, a, coalesce(n, 0) FROM (
            SELECT DISTINCT department, DATE '2025-03-18' + unnest(range(14))::INT AS a
            FROM {DAILY_ADMISSIONS_SQL} earlier WHERE earlier.a < '2025-03-18'
        ) LEFT JOIN {DAILY_ADMISSIONS_SQL} USING (department, a)""",
    )
    rows = predictions.forecast_daily_admissions(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast < 1000 for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
class TestHeldOutAccuracy:
    def test_positive_results(self, spark, scale):
        sql = f"""SELECT avg(-ln(if(actual = 1, p_positive, 1 - p_positive))),
            avg(-ln(coalesce(if(actual = 1, rate, 1 - rate), 0.5)))
        FROM predicted JOIN {DISTINCT_LAB_TESTS} test USING (t_id) LEFT JOIN (
            SELECT l_id, (count_if(y = 1) + 1) / (count(y) + 2) AS rate
            FROM {TEST_OUTCOMES_SQL} WHERE test_date < '2025-03-01' GROUP BY l_id
        ) seen ON seen.l_id IS NOT DISTINCT FROM test.l_id WHERE actual IS NOT NULL"""
        log_loss, baseline = score(
            spark, predictions.predict_positive_results, scale, sql
        )
        assert log_loss < 0.99 * baseline

    def test_stay_length(self, spark, scale):
        train_sql = f"{STAY_LENGTHS_SQL} WHERE a < '2025-03-01'"
        sql = f"""SELECT avg((predicted_days - y) ** 2), avg((coalesce(usual, (SELECT avg(y) FROM {train_sql})) - y) ** 2)
        FROM predicted JOIN {STAY_LENGTHS_SQL} USING (a_id)
        LEFT JOIN (SELECT department, avg(y) AS usual FROM {train_sql} GROUP BY 1) USING (department)"""
        mse, baseline = score(spark, predictions.predict_stay_length, scale, sql)
        assert mse < 0.99 * baseline

    def test_note_types(self, spark, scale):
        sql = "SELECT avg((actual_type = predicted_type)::INT) FROM predicted"
        assert score(spark, predictions.classify_untagged_notes, scale, sql)[0] > 0.85

    def test_daily_admissions(self, spark, scale):
        sql = f"""SELECT avg(abs(forecast - actual)), avg(abs(coalesce(n, 0) - actual))
        FROM predicted LEFT JOIN {DAILY_ADMISSIONS_SQL} last_week ON last_week.department = predicted.department
            AND a BETWEEN '2025-03-11' AND '2025-03-17' AND weekday(a) = weekday(forecast_date)"""
        mae, baseline = score(spark, predictions.forecast_daily_admissions, scale, sql)
        assert mae < 0.95 * baseline


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (predictions.predict_positive_results, "actual"),
        (predictions.predict_stay_length, "actual_days"),
        (predictions.forecast_daily_admissions, "actual"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, messy_dir, job, outcome
):
    tables = generate_messy_tables()
    tables["lab_tests"] = [
        (*t[:5], "Negative", t[6]) if t[4] and t[4] >= day(60) else t
        for t in tables["lab_tests"]
    ]
    if job is predictions.forecast_daily_admissions:
        tables["admissions"] = [
            row for row in tables["admissions"] if (row[5] or "") < "2025-03-18"
        ]
    else:
        tables["admissions"] = [
            (*row[:6], "2026-06-01") if (row[5] or "") >= "2025-03" else row
            for row in tables["admissions"]
        ]
    perturbed_df = job(spark, write_inputs(tmp_path, **tables)).drop(outcome)
    assert_same_rows(
        perturbed_df.collect(), job(spark, messy_dir).drop(outcome).collect()
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        lab_tests=[(1, None, None, None, day(80), "Pending", noon(80))],
        admissions=[
            (1, None, None, None, None, str(day(80)), str(day(80) + timedelta(days=2)))
        ],
        patient_history=[(1, None, None, None, "mild cough", None, noon(80))],
    )
    assert collect_sorted_rows(predictions.predict_positive_results(spark, folder)) == [
        (1, None, 0.5)
    ]
    assert collect_sorted_rows(predictions.predict_stay_length(spark, folder)) == [
        (1, 2, 0.0)
    ]
    assert collect_sorted_rows(predictions.classify_untagged_notes(spark, folder)) == [
        (1, None, "General Consultation")
    ]
    assert (
        collect_sorted_rows(predictions.forecast_daily_admissions(spark, folder)) == []
    )


def test_forecast_is_robust_to_single_day_outlier(spark, tmp_path):
    days = [*range(1, 77)] * 3 + [62] * 500
    folder = write_inputs(
        tmp_path,
        patients=[(1, None, None, None, None, "Renal")],
        admissions=[
            (a_id, 1, None, None, None, str(day(day_num)), None)
            for a_id, day_num in enumerate(days)
        ],
    )
    forecasts = [
        row.forecast
        for row in predictions.forecast_daily_admissions(spark, folder).collect()
    ]
    assert forecasts == pytest.approx([3] * 14)


def run_admissions_forecast(spark, folder, **days_by_ward) -> list:
    patient_days = [
        (p_id, day_num)
        for p_id, ward_days in enumerate(days_by_ward.values())
        for day_num in ward_days
    ]
    patients = [patient(p_id, ward) for p_id, ward in enumerate(days_by_ward)]
    admissions = [
        stay(a_id, p_id, day_num, day_num + 1)
        for a_id, (p_id, day_num) in enumerate(patient_days)
    ]
    data_dir = write_inputs(folder, patients=patients, admissions=admissions)
    return predictions.forecast_daily_admissions(spark, data_dir).collect()


def test_forecast_uses_per_ward_history_for_new_closed_and_weekday_only_wards(
    spark, tmp_path
):
    workdays = [day_num for day_num in range(1, 91) if day(day_num).weekday() < 5]
    wards = {
        "steady": [*range(1, 91)] * 30,
        "new": [*range(70, 91)] * 20,
        "closed": [*range(1, 70)] * 10,
    }
    rows = run_admissions_forecast(spark, tmp_path, **wards, clinic=workdays * 6)
    assert len(rows) == 4 * 14 and all(row.forecast == row.actual for row in rows)


def test_forecast_includes_earliest_weeks_of_history(spark, tmp_path):
    rows = run_admissions_forecast(
        spark, tmp_path, ward=[*range(1, 77)] * 3 + [*range(1, 14)]
    )
    assert all(3 < row.forecast < 3.2 for row in rows)


def test_lab_tests_with_null_catalog_id_get_separate_positive_rate(spark, tmp_path):
    def make_results(
        l_id: int | None, n: int, n_positive: int, day_num: int
    ) -> list[tuple]:
        return [
            (day_num, "Positive" if i < n_positive else "Negative", l_id)
            for i in range(n)
        ]

    train_counts = {None: (200, 180), **{l_id: (20, l_id % 5) for l_id in range(50)}}
    train = [
        test
        for l_id, counts in train_counts.items()
        for test in make_results(l_id, *counts, 10)
    ]
    held_out = make_results(None, 200, 180, 70) + [
        test for l_id in range(50) for test in make_results(l_id, 20, 2, 70)
    ]
    tests = [
        make_lab_test(t_id, None, *test) for t_id, test in enumerate(train + held_out)
    ]
    rows = predictions.predict_positive_results(
        spark, write_inputs(tmp_path, lab_tests=tests)
    ).collect()

    def log_loss(probabilities: list[float]) -> float:
        return mean(
            -log(prob if row.actual else 1 - prob)
            for row, prob in zip(rows, probabilities)
        )

    baseline = [
        (train_counts[tests[row.t_id][3]][1] + 1)
        / (train_counts[tests[row.t_id][3]][0] + 2)
        for row in rows
    ]
    assert log_loss([row.p_positive for row in rows]) <= log_loss(baseline)
