"""Test that streaming jobs match the batch results despite a mid-run restart and duplicates across micro-batches."""

from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    day,
    query,
    collect_sorted_rows,
    stop_at,
    write_rows,
)
from wardflow.plans.common_sql import DISTINCT_NOTES, PATIENTS, TAGS, TREATED_TESTS
from wardflow.plans.dashboard_sql import RESULTS_BY_DEPARTMENT
from wardflow.plans.prenatal_sql import SCORED_FORMS
from wardflow.plans.rooms_sql import ROOM_OCCUPANCY
from wardflow.sources.inputs import read_input
from wardflow.sources.tables import Table
from wardflow.streaming import laboratory, screening, wards
from wardflow.streaming.runner import (
    STATE_STORE_CONFIG,
    Sink,
    read_csv_lines_stream,
    read_parquet_stream,
)


@pytest.fixture
def run(spark, tmp_path, messy_dir, output, configure):
    """Return a function that runs a streaming job over three files with one injected failure.

    The job fails after a sink write but before Spark commits the batch, then restarts once the last file is added.
    """
    configure("spark.sql.shuffle.partitions", 2)

    def run_with_restart(job, source_table: str, *lookup_tables: str) -> None:
        def write_and_process(*parts: int) -> None:
            for part in parts:
                write_rows(
                    tmp_path / "feed" / f"{part}.parquet",
                    source_table,
                    generate_messy_tables()[source_table][part::3],
                )
            stream_df = read_parquet_stream(
                spark, str(tmp_path / "feed"), source_table, files_per_batch=1
            )
            job(
                stream_df,
                *[read_input(spark, messy_dir, name) for name in lookup_tables],
                output,
            ).awaitTermination()

        with stop_at(Sink, "apply", call=2, after=True):
            write_and_process(0, 1)
        write_and_process(2)

    return run_with_restart


@pytest.fixture
def check(messy_dir, output):
    """Return a function that asserts an output table matches a reference query, ignoring the columns in `without`."""
    return lambda table_name, sql, without=(): assert_same_rows(
        Table(output / table_name).read().drop(*without).collect(),
        query(messy_dir, sql),
    )


def test_results_by_department(run, check):
    run(laboratory.count_results, "lab_tests", "patients")
    check(
        "live_results",
        f"""SELECT department, positive, negative, max(recorded_at)
        FROM ({RESULTS_BY_DEPARTMENT}) JOIN {PATIENTS} USING (department) JOIN lab_tests USING (p_id)
        WHERE test_result IN ('Positive', 'Negative') GROUP BY ALL""",
    )


def test_drug_orders(run, check):
    run(laboratory.order_drugs, "lab_tests", "test_catalog")
    check(
        "drug_orders",
        f"SELECT t_id, p_id, drug_name, ndc_code, recorded_at FROM {TREATED_TESTS}",
    )


def test_latest_results(run, check):
    run(laboratory.track_latest_results, "lab_tests")
    order_by_sql = "ORDER BY test_date, recorded_at, t_id"
    check(
        "latest_results",
        f"""SELECT p_id, l_id, last(t_id {order_by_sql}), max(test_date), last(test_result {order_by_sql}),
            bool_or(test_result = 'Positive')
        FROM lab_tests WHERE test_result IN ('Positive', 'Negative')
            AND p_id IS NOT NULL AND l_id IS NOT NULL AND test_date IS NOT NULL GROUP BY p_id, l_id""",
    )


def test_risk_scores_and_rejected_forms(run, check):
    run(screening.score_questionnaires, "questionnaires")
    check("risk_scores", f"SELECT q_id, p_id, raw_score, label FROM {SCORED_FORMS}")
    rejected_sql = f"SELECT DISTINCT q_id, p_id FROM questionnaires ANTI JOIN {SCORED_FORMS} USING (q_id)"
    check("refused_forms", rejected_sql, without=["reason"])


def test_recent_notes(run, check, without_broadcast):
    run(wards.track_recent_notes, "patient_history", "patients")
    check(
        "recent_notes",
        f"""SELECT department, row_number() OVER (PARTITION BY department ORDER BY note_date DESC, ph_id) AS place,
            ph_id, p_id, note_date, {TAGS}
        FROM {DISTINCT_NOTES} JOIN {PATIENTS} USING (p_id) WHERE department IS NOT NULL QUALIFY place <= 10""",
    )


def test_weekly_visits_and_late_notes(run, check):
    run(wards.count_weekly_visits, "patient_history")
    is_late_sql = "recorded_at::DATE - note_date > 7"
    check("late_notes", f"SELECT * FROM {DISTINCT_NOTES} WHERE {is_late_sql}")
    check(
        "weekly_visits",
        f"""SELECT date_trunc('week', note_date)::DATE, count(*), count_if(tags LIKE '%General%'),
            count_if(tags LIKE '%Routine%'), count_if(tags LIKE '%Emergency%'), count_if({is_late_sql})
        FROM (SELECT *, {TAGS} AS tags FROM {DISTINCT_NOTES}) WHERE note_date IS NOT NULL GROUP BY 1""",
    )


def test_room_alerts(run, check, output):
    run(wards.alert_on_full_rooms, "admissions")
    assert any(Path(output.path).rglob("*.changelog")), "the state is not in RocksDB"
    check(
        "room_alerts",
        f"SELECT room_id, stay_date, occupants FROM ({ROOM_OCCUPANCY}) WHERE over_limit",
    )


def test_files_are_ingested_exactly_once_after_failure_between_table_writes(
    spark, tmp_path, output
):
    def ingest_available_files() -> None:
        laboratory.ingest_result_files(
            read_csv_lines_stream(spark, str(landing_dir), 1), output
        ).awaitTermination()

    # The malformed lines are synthetic test data.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_bytes(
        b"h\r\n" + b"1,,,,2025-01-05,Positive\r\n" * 2 + b"\r\n2,,,,2025-01-09,\r\n"
    )
    with stop_at(Sink, "apply", call=2):
        ingest_available_files()
    (landing_dir / "b.csv").write_bytes(b"1,1,1,1,2025-01-01,header\nx,,,,,\n\n")
    (landing_dir / "c.csv").write_bytes(b"only a header\n")
    ingest_available_files()
    counts = [
        (Path(file).name, *rest)
        for file, *rest in collect_sorted_rows(
            laboratory.summarise_ingested_files(output)
        )
    ]
    assert counts == [("a.csv", 3, 1, day(5), day(9)), ("b.csv", 0, 2, None, None)]


def test_empty_input_creates_empty_tables_and_restores_session_config(
    spark, tmp_path, output
):
    (tmp_path / "feed").mkdir()
    wards.count_weekly_visits(
        read_parquet_stream(spark, str(tmp_path / "feed"), "patient_history"), output
    ).awaitTermination()
    assert (
        Table(output / "weekly_visits").read().isEmpty()
        and Table(output / "late_notes").read().isEmpty()
    )
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_CONFIG)
