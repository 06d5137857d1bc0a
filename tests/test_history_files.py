"""Tests for loading daily batches of visit notes. The notes and malformed files are synthetic."""

from tests.support import day, collect_sorted_rows
from wardflow.plans.history_files import load_history_files
from wardflow.sources.tables import Table

HEADER = "ph_id,p_id,d_id,n_id,note,note_date\n"


def write_landing_files(landing_dir, files: dict[str, str]) -> str:
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_bytes(content.encode())
    return str(landing_dir)


def test_columns_are_mapped_by_header_and_malformed_file_fails_only_its_batch(
    spark, tmp_path, output, caplog
):
    files = {
        "2025-01-01/a.csv": f'{HEADER}1,2,3,4," a, ""b""\nc ",2025-01-01\n2,,,,"",\n',
        "2025-01-01/b.csv": "note_date,note,ward,n_id,d_id,p_id,ph_id\r\n2024-12-31,,x,7,6,5,3\r\n",
        "2025-01-02/again.csv": f'{HEADER}2,,,,"",\n',
        "2025-01-03/fine.csv": f"{HEADER}4,,,,,2025-01-03\n",
        "2025-01-03/date.csv": f"{HEADER}5,,,,,2025-1-3\n",
        "2025-01-04/fine.csv": f"{HEADER}6,,,,,\n",
        "2025-01-04/header.csv": "ph_id,p_id,d_id,n_id,note\n",
        "2025-01-05/short.csv": f"{HEADER}7,1\n",
        "2025-01-06/id.csv": f"{HEADER}8,x,,,,\n",
        "stray.csv": f"{HEADER}9,,,,,\n",
    }
    assert collect_sorted_rows(
        load_history_files(
            spark, write_landing_files(tmp_path / "in", files), output.path
        )
    ) == [
        (1, 2, 3, 4, ' a, "b"\nc ', day(1), day(1)),
        (2, None, None, None, "", None, day(1)),
        (3, 5, 6, 7, None, day(0), day(1)),
    ]
    failures = collect_sorted_rows(Table(output / "patient_history_failures").read())
    assert [
        (batch_date, message.rpartition("/")[2]) for batch_date, message in failures
    ] == [
        (None, "stray.csv: its folder is not named after a date"),
        (day(3), "date.csv: note_date is not a yyyy-MM-dd date: 2025-1-3"),
        (day(4), "header.csv: the header has no column note_date"),
        (day(5), "short.csv: a record does not have as many fields as the header"),
        (day(6), "id.csv: p_id is not a 64-bit integer: x"),
    ]
    assert all(message in caplog.text for _, message in failures)

    assert (
        collect_sorted_rows(
            load_history_files(
                spark, write_landing_files(tmp_path / "nothing", {}), output.path
            )
        )
        == []
    )
