"""Tests for intermediate computation and staging cleanup when no table is small enough to broadcast."""

import pytest

from tests.support import sample_dir
from wardflow.operators import skew
from wardflow.plans import assignments, people, predictions, rooms, warehouse


@pytest.fixture
def scratch(tmp_path, configure, without_broadcast):
    scratch_dir = tmp_path / "scratch"
    scratch_dir.mkdir()
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(scratch_dir))
    configure("spark.sql.shuffle.partitions", 2)
    return scratch_dir


@pytest.mark.parametrize(
    ("job", "max_spark_jobs"),
    [
        (assignments.assign_lab_tests, 50),
        (assignments.assign_visits, 50),
        (assignments.assign_admissions, 90),
        (warehouse.build_hospital_warehouse, 250),
    ],
)
def test_assignments_clean_up_staging_and_run_no_joins_for_sampling(
    spark, scratch, output, monkeypatch, job, max_spark_jobs
):
    def sample_spy(df, order):
        sampled_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_sample(df, order)

    sampled_plans = []
    original_sample = skew._sample
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    monkeypatch.setattr(skew, "_sample", sample_spy)
    jobs_before = scheduler.numTotalJobs()
    job(spark, sample_dir("sf0.001"), output.path)
    assert scheduler.numTotalJobs() - jobs_before <= max_spark_jobs
    assert sampled_plans and not [
        plan for plan in sampled_plans if "Join" in plan or "Aggregate" in plan
    ]
    assert list(scratch.iterdir()) == []


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_positive_results,
        predictions.predict_stay_length,
        predictions.classify_untagged_notes,
        predictions.forecast_daily_admissions,
        people.doctor_workload,
        people.top_drugs_per_department,
        rooms.available_rooms,
    ],
)
def test_report_cleans_up_all_staged_data_except_result(spark, scratch, job):
    result_df = job(spark, sample_dir("sf0.001"))
    (remaining_dir,) = scratch.iterdir()
    assert result_df.inputFiles() and all(
        remaining_dir.name in path for path in result_df.inputFiles()
    )
