"""Test random samples and approximate aggregates against exact results."""

import math
from collections import Counter

import numpy as np

from tests.support import assert_same_rows, query, collect_sorted_rows, sample_dir
from wardflow.plans import laboratory, people
from wardflow.plans.common_sql import DOCTORS, DISTINCT_LAB_TESTS

POSITIVE_TESTS_SQL = f"{DISTINCT_LAB_TESTS} WHERE test_result = 'Positive'"


def test_study_numbers_are_a_permutation_uncorrelated_with_patient_ids(spark, data_dir):
    patient_ids, study_numbers = zip(
        *collect_sorted_rows(people.shuffle_patient_ids(spark, data_dir))
    )
    assert [(p_id,) for p_id in patient_ids] == query(
        data_dir, "SELECT p_id FROM patients ORDER BY 1"
    )
    assert sorted(study_numbers) == list(range(1, len(patient_ids) + 1))
    assert abs(
        np.corrcoef(range(len(patient_ids)), study_numbers)[0, 1]
    ) < 5 / math.sqrt(len(patient_ids))


def test_samples_up_to_500_distinct_positive_tests(spark, data_dir):
    population = set(
        query(data_dir, f"SELECT t_id, p_id, l_id, test_date FROM {POSITIVE_TESTS_SQL}")
    )
    sample = collect_sorted_rows(laboratory.sample_positive_tests(spark, data_dir))
    assert [row[0] for row in sample] == list(range(1, min(len(population), 500) + 1))
    assert len({row[1:] for row in sample} & population) == len(sample)


def test_sample_depends_on_seed_but_not_partitioning(spark, configure):
    folder = sample_dir("sf0.01")
    sample = collect_sorted_rows(laboratory.sample_positive_tests(spark, folder))
    assert (
        collect_sorted_rows(laboratory.sample_positive_tests(spark, folder, seed=1))
        != sample
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_rows(laboratory.sample_positive_tests(spark, folder)) == sample
    )


def test_samples_up_to_five_distinct_tests_per_doctor(spark, data_dir):
    population = set(
        query(
            data_dir,
            f"SELECT d_id, t_id, p_id FROM {DISTINCT_LAB_TESTS} WHERE d_id IS NOT NULL",
        )
    )
    sample = laboratory.sample_tests_per_doctor(spark, data_dir).collect()
    counts_by_doctor = Counter(test[0] for test in population)
    expected = [
        (d_id, i + 1, n)
        for d_id, n in counts_by_doctor.items()
        for i in range(min(n, 5))
    ]
    assert_same_rows([row[:3] for row in sample], expected)
    assert len({(row.d_id, row.t_id, row.p_id) for row in sample} & population) == len(
        sample
    )


def test_samples_one_positive_test_per_patient(spark, data_dir):
    population = set(
        query(
            data_dir,
            f"SELECT p_id, t_id, d_id, l_id, test_date FROM {POSITIVE_TESTS_SQL} AND p_id IS NOT NULL",
        )
    )
    sample = collect_sorted_rows(
        laboratory.sample_positive_per_patient(spark, data_dir)
    )
    assert set(sample) <= population and [row[0] for row in sample] == sorted(
        {test[0] for test in population}
    )


def test_approx_patient_counts_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    exact_counts = query(
        data_dir,
        f"""SELECT grouping(d, w), coalesce(d, '(all)'), coalesce(w, '(all)'), count(DISTINCT p_id) FROM (
            SELECT p_id, coalesce(department, '(unknown)') AS d, date_trunc('week', test_date)::DATE::VARCHAR AS w
            FROM lab_tests LEFT JOIN {DOCTORS} USING (d_id) WHERE p_id IS NOT NULL AND test_date IS NOT NULL
        ) GROUP BY CUBE (d, w) ORDER BY ALL""",
    )
    for estimated, (*key, n) in zip(
        collect_sorted_rows(laboratory.approx_patients_tested(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert list(estimated[:3]) == key and abs(estimated[3] - n) <= max(0.05 * n, 2)


def test_approx_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    delay_hours_sql = (
        "(epoch_us(recorded_at) - epoch_us(test_date::TIMESTAMP)) / 3600000000"
    )
    dated_tests_sql = (
        f"{DISTINCT_LAB_TESTS} WHERE l_id IS NOT NULL AND test_date IS NOT NULL"
    )
    delays = dict(
        query(
            data_dir,
            f"SELECT l_id, list({delay_hours_sql}) FROM {dated_tests_sql} GROUP BY l_id ORDER BY l_id",
        )
    )
    estimates = collect_sorted_rows(laboratory.approx_reporting_delay(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (l_id, pct, len(delays[l_id])) for l_id in delays for pct in (50, 90, 99)
    ]
    for l_id, pct, n, estimate in estimates:
        ranks = [
            rank
            for rank, delay in enumerate(sorted(delays[l_id]), start=1)
            if math.isclose(delay, estimate)
        ]
        assert any(abs(rank - n * pct / 100) <= 0.005 * n + 1 for rank in ranks)
