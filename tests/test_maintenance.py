"""Tests for the data persisted by the cleaning, export and incremental refresh jobs."""

import csv
from pathlib import Path

import pytest

from tests.support import (
    day,
    make_lab_test,
    noon,
    query,
    collect_sorted_rows,
    sample_dir,
    stop_at,
    write_inputs,
)
from wardflow.plans import laboratory, maintenance
from wardflow.sources.editions import get_current_snapshot
from wardflow.sources.schema import DIMENSIONS, SchemaMismatchError
from wardflow.sources.tables import Table

FEED = [
    (1, 1, 1, 7, day(30), "Positive", noon(30)),
    (2, 1, 1, 7, day(31), "Negative", noon(31)),
    (3, 1, 1, 7, day(30), "Negative", noon(45)),
    (3, 1, 1, 7, day(30), "Negative", noon(45)),
    (4, 1, 1, 7, day(30), "Pending", noon(70)),
]
EXPECTED_REFRESHED_ROWS = [
    (day(30), 7, 3, 1, 1, "2025-03"),
    (day(31), 7, 1, 0, 1, "2025-01"),
]


def test_interrupted_cleaning_preserves_all_tables(spark, output):
    input_dir = sample_dir("sf0.001")
    with stop_at(Table, "update_column", call=3):
        maintenance.clean_departments(spark, input_dir, output.path)
    for spec in DIMENSIONS:
        expected = query(
            input_dir, f"SELECT * EXCLUDE (department) FROM {spec.name} ORDER BY 1"
        )
        assert (
            collect_sorted_rows(Table(output / spec.name).read().drop("department"))
            == expected
        )


def test_exports_are_standard_csv_files_with_headers(spark, messy_dir, output):
    maintenance.export_fact_files(spark, messy_dir, output.path)
    for table, key in {
        "lab_tests": "t_id",
        "drugs": "c_id",
        "admissions": "a_id",
        "patient_history": "ph_id",
    }.items():
        exported_ids = []
        for csv_path in Path(get_current_snapshot(output).path, table).glob("*.csv"):
            with csv_path.open(newline="", encoding="utf-8") as csv_file:
                exported_ids += [(int(row[key]),) for row in csv.DictReader(csv_file)]
        assert sorted(exported_ids) == query(
            messy_dir, f"SELECT DISTINCT {key} FROM {table} ORDER BY 1"
        )


def test_incomplete_export_is_not_published(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(
        maintenance, "read_export", lambda spark, path, schema: spark.range(0)
    )
    with pytest.raises(
        maintenance.IncompleteExportError,
        match="lab_tests: wrote 4 rows, but read back 0",
    ):
        maintenance.export_fact_files(
            spark, write_inputs(tmp_path, lab_tests=FEED), output.path
        )
    with pytest.raises(FileNotFoundError):
        get_current_snapshot(output)


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_refresh_applies_each_month_exactly_once(
    spark, tmp_path, output, after
):
    input_dir = write_inputs(tmp_path, lab_tests=FEED)
    with stop_at(Table, "upsert", call=2, after=after):
        maintenance.refresh_daily_results(spark, input_dir, output.path)
    for _ in range(2):
        assert (
            collect_sorted_rows(
                maintenance.refresh_daily_results(spark, input_dir, output.path)
            )
            == EXPECTED_REFRESHED_ROWS
        )
    assert Table(output / "daily_results").notes == {
        "increments": {"2025-01": 2, "2025-02": 2, "2025-03": 1}
    }


def test_months_after_cutoff_are_deferred_to_later_refresh(spark, tmp_path, output):
    input_dir = write_inputs(tmp_path, lab_tests=FEED)
    partial_df = maintenance.refresh_daily_results(
        spark, input_dir, output.path, through_month="2025-02"
    )
    assert collect_sorted_rows(partial_df)[0] == (day(30), 7, 2, 1, 1, "2025-02")
    assert (
        collect_sorted_rows(
            maintenance.refresh_daily_results(spark, input_dir, output.path)
        )
        == EXPECTED_REFRESHED_ROWS
    )


@pytest.mark.parametrize("arrived_first", [[0], [0, 1, 2], [1, 4]])
def test_late_arriving_rows_in_processed_month_are_counted(
    spark, tmp_path, output, arrived_first
):
    initial_input_dir = write_inputs(
        tmp_path / "early", lab_tests=[FEED[i] for i in arrived_first]
    )
    maintenance.refresh_daily_results(spark, initial_input_dir, output.path)
    updated_input_dir = write_inputs(
        tmp_path / "grown",
        lab_tests=[*FEED, make_lab_test(5, 1, 31, "Positive", l_id=7)],
    )
    expected = [EXPECTED_REFRESHED_ROWS[0], (day(31), 7, 2, 1, 1, "2025-01")]
    assert (
        collect_sorted_rows(
            maintenance.refresh_daily_results(spark, updated_input_dir, output.path)
        )
        == expected
    )


def test_incremental_refresh_reads_and_writes_only_affected_partitions(
    spark, tmp_path, output, monkeypatch
):
    def get_partition_months(files) -> set[str]:
        return {Path(path).parent.name[-7:] for path in files}

    def changed_rows_spy(increment_df, stored_df):
        read_files.extend(stored_df.inputFiles())
        return original_changed_rows(increment_df, stored_df)

    lab_tests = [
        make_lab_test(1, 1, 5, "Positive"),
        make_lab_test(2, 1, 40, "Positive"),
        make_lab_test(3, 1, 41, "Negative"),
    ]
    before_df = maintenance.refresh_daily_results(
        spark, write_inputs(tmp_path / "a", lab_tests=lab_tests[:2]), output.path
    )
    read_files = []
    original_changed_rows = maintenance._changed_rows
    monkeypatch.setattr(maintenance, "_changed_rows", changed_rows_spy)
    after_df = maintenance.refresh_daily_results(
        spark, write_inputs(tmp_path / "b", lab_tests=lab_tests), output.path
    )
    written_files = set(after_df.inputFiles()) - set(before_df.inputFiles())
    assert (
        get_partition_months(read_files)
        == get_partition_months(written_files)
        == {"2025-02"}
        and spark.read.parquet(*written_files).count() == 1
    )


@pytest.mark.parametrize(
    "job", [maintenance.refresh_daily_results, laboratory.approx_reporting_delay]
)
def test_missing_recorded_at_column_raises_schema_mismatch(spark, tmp_path, job):
    (tmp_path / "lab_tests.csv").write_text(
        "t_id,p_id,d_id,l_id,test_date,test_result\n1,1,1,1,2025-01-01,Positive\n"
    )
    with pytest.raises(SchemaMismatchError, match="recorded_at"):
        job(spark, str(tmp_path))
