"""Tests for building and publishing the dashboard tables."""

from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    day,
    make_lab_test,
    noon,
    patient,
    collect_sorted_rows,
    sample_dir,
    write_inputs,
)
from wardflow.operators import skew
from wardflow.plans import dashboard, dashboard_sql
from wardflow.sources.editions import get_current_snapshot, read_published


def test_percentages_round_half_to_even_and_ignore_other_results(spark, tmp_path):
    results = (
        [(1, "Positive")]
        + [(1, "Negative")] * 15
        + [(2, "Positive"), (2, "Pending"), (9, "Positive")]
    )
    input_dir = write_inputs(
        tmp_path,
        patients=[
            (1, None, None, None, None, "Renal\r"),
            (2, None, None, None, None, "Heart"),
        ],
        lab_tests=[
            (t_id, p_id, 1, 1, day(1), result, noon(1))
            for t_id, (p_id, result) in enumerate(results)
        ],
    )
    expected = [("Heart", 1, 0, 100.0, 0.0), ("Renal", 1, 15, 6.2, 93.8)]
    assert (
        collect_sorted_rows(dashboard.results_by_department(spark, input_dir))
        == expected
    )


def test_drug_percentages_are_truncated_and_sorted_descending(spark):
    counts = {"Tenofovir": 94, "Lorazepam": 52, "Naltrexone": 50, "Tamiflu": 50}
    drugs = spark.createDataFrame(
        [(name,) for name, n in counts.items() for _ in range(n)], "drug_name string"
    )
    assert [row[2:] for row in dashboard.build_drugs_panel(drugs).collect()] == [
        (38, "Tenofovir (94)"),
        (21, "Lorazepam (52)"),
        (20, "Naltrexone (50)"),
        (20, "Tamiflu (50)"),
    ]


def test_trimesters_are_sorted_chronologically(spark):
    periods = dashboard.admissions_by_trimester(spark, sample_dir("sf0.001")).collect()
    assert [row.trimester for row in periods] == ["2025-1", "2025-2", "2025-3"]


def test_refresh_replaces_all_five_tables(spark, empty_dir, output):
    dashboard.publish_dashboard(spark, sample_dir("sf0.001"), output.path)
    assert [table.isEmpty() for table in read_published(output).values()] == [False] * 5
    dashboard.publish_dashboard(spark, empty_dir, output.path)
    assert [table.isEmpty() for table in read_published(output).values()] == [True] * 5


def test_dashboard_reads_plain_csv_inputs(spark, tmp_path):
    # The patient record is synthetic.
    files = {
        "patients": "1,Ada,32,Female,1993-06-18,Renal",
        "lab_tests": "1,1,5,286,2025-02-06,Negative",
        "drugs": "1,1,001-1,Tamiflu,00004-0800-07,Positive",
        "admissions": "1,1,5,7,75,2025-03-27,2025-03-31\r\n2,1,5,7,75,unknown,",
        "patient_history": "9,1,5,7,Routine Checkup,2025-01-23",
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes(f"any header\r\n{lines}\r\n".encode())
    assert collect_sorted_rows(dashboard.publish_dashboard(spark, str(tmp_path))) == [
        ("admissions", "2025-3", 1),
        ("drugs", "Tamiflu", 1),
        ("negative", "Renal", 1),
        ("recent", "9", 1),
        ("visits", "Routine Checkup", 1),
    ]


def test_large_feeds_are_exported_in_small_partitions(
    spark, tmp_path, output, without_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    tests = [
        make_lab_test(i, i % 7 or None, 1, "Negative" if i % 3 else "Positive")
        for i in range(4000)
    ]
    history = [
        (i, 1, 1, 1, f"note {i % 5}", day(i % 20 + 1), noon(30)) for i in range(4000)
    ]
    input_dir = write_inputs(
        tmp_path,
        patients=[patient(1, "Renal"), patient(2, "Heart")],
        lab_tests=tests + tests[:100] + tests[1:2] * 1000,
        patient_history=history + history[:100] + history[:1] * 1000,
    )
    metrics_df = dashboard.dashboard_from_export(spark, input_dir, output.path)
    assert_matches_sql(metrics_df, dashboard_sql.DASHBOARD_FROM_EXPORT, input_dir)
    for name in ("lab_tests", "patient_history"):
        row_counts = [
            file.read_text().count("\n") - 1
            for file in Path(get_current_snapshot(output).path, name).glob("*.csv")
        ]
        assert sum(row_counts) == 4000 and max(row_counts) < 2 * 200


def test_dashboard_from_export_preserves_edge_case_notes_and_fails_on_malformed_files(
    spark, tmp_path, output
):
    notes = [
        None,
        "",
        " ",
        "two\nlines",
        "two\r\nlines",
        '"quoted", with a comma',
        "ü😀\\",
    ]
    history = [
        (i, 1, 1, 1, note, day(i + 1), noon(9)) for i, note in enumerate(notes)
    ] * 2
    input_dir = write_inputs(tmp_path, patient_history=history)
    export_dir = output / "export"
    publish_dir = output / "dashboard"
    metrics = collect_sorted_rows(
        dashboard.dashboard_from_export(
            spark, input_dir, export_dir.path, publish_dir.path
        )
    )
    assert metrics == collect_sorted_rows(dashboard.publish_dashboard(spark, input_dir))
    assert [row[1:] for row in metrics if row[0] == "visits"] == [
        (note, 1) for note in sorted(notes[1:])
    ]

    # Synthetic malformed files, each mapped to its expected error message.
    malformed_files = {
        "ph_id,p_id,d_id,n_id,note,note_date\n99,,,,,2025-02-30\n": "note_date is not a yyyy-MM-dd date: 2025-02-30",
        "ph_id,p_id,d_id,n_id,note\n": "added.csv has no column note_date",
    }
    for content, message in malformed_files.items():
        Path(
            get_current_snapshot(export_dir).path, "patient_history", "added.csv"
        ).write_text(content)
        with pytest.raises(Exception, match=message):
            dashboard.publish_dashboard(spark, export_dir.path, publish_dir.path)
    assert read_published(publish_dir)["visit_counts"].count() == len(notes) - 1
