"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, sample_dir, write_rows
from wardflow import cli
from wardflow.sources.tables import Table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert {
        *cli.discover_batch_jobs(),
        *[job.__name__ for job in cli.STREAMING_JOBS],
    } <= set(help_tokens)


def test_every_batch_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [
        name for name in cli.discover_batch_jobs() if f"### `{name}`" not in job_docs
    ] == []


def test_job_parameters_are_exposed_as_cli_options(spark, output):
    cli.main(
        [
            "recent_notes",
            "--data-dir",
            sample_dir("sf0.001"),
            "--k",
            "3",
            "--save",
            output.path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output.path).select("place")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_streaming_job_processes_available_input_and_exits(tmp_path, output):
    stays = [(i, i, 1, 1, 7, "2025-01-01", "2025-01-02") for i in range(4)]
    write_rows(tmp_path / "in" / "a.parquet", "admissions", stays)
    cli.main(
        [
            "alert_on_full_rooms",
            "--feed-dir",
            str(tmp_path / "in"),
            "--output-dir",
            output.path,
        ]
    )
    assert collect_sorted_rows(
        Table(output / "room_alerts").read().drop("stay_date")
    ) == [(7, 4)]
