"""Tests for file ingestion. All personal data and malformed lines are synthetic."""

from datetime import date
from pathlib import Path

from tests.support import (
    assert_matches_sql,
    day,
    noon,
    collect_sorted_rows,
    stop_at,
    write_inputs,
)
from wardflow.plans import ingest
from wardflow.plans.ingest_sql import PATIENT_LINES, non_conflicting_rows_sql
from wardflow.sources.deliveries import read_archived_lines, read_landing_lines
from wardflow.sources.schema import PATIENTS
from wardflow.sources.tables import Table, get_quarantine_table

PEOPLE = {
    "patients": [
        (1, "Ada", 30, "Female", None, " Renal\r"),
        (2, "Ben", 40, "Male", None, "Heart"),
    ],
    "doctors": [(1, "Cy", "Renal", None)],
    "test_catalog": [(1, "001-1", "Sodium", "Renal")],
}


def landing(landing_dir: Path, **files: str) -> str:
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / f"{name}.csv").write_bytes(content.encode())
    return str(landing_dir)


def make_archive_rows(kind: str, *files: list[str]) -> list[tuple]:
    return [
        (file_id, line_no, kind, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def read_quarantine_reasons(output, table_name: str) -> list[tuple]:
    return [
        (Path(file).stem, line_no, reason)
        for file, line_no, _, reason in collect_sorted_rows(
            get_quarantine_table(output, table_name).read()
        )
    ]


def test_patient_lines_are_loaded_or_quarantined_with_reason(spark, tmp_path, output):
    landing_dir = landing(
        tmp_path / "in",
        a='\ufeffAny,Header\r\n1,"Ada",30,Female,1995-01-02, Re\tnal \r\n\r\n2,Ben,x,,,\r\n3,Cy,,,,\r\n,Di,,,,\r\n',
        b=(
            '9,Looks,1,like,,data\n01,"Ada",30,Female,1995-01-02,Renal\n'
            "3,Cy,5,,,\n4,Ed\n5,,,,2025-02-30,\n6,,,undisclosed,,"
        ),
    )
    loaded_df = ingest.load_patient_files(spark, landing_dir, output.path)
    assert collect_sorted_rows(loaded_df) == [
        (1, '"Ada"', 30, "Female", date(1995, 1, 2), "Renal")
    ]
    assert read_quarantine_reasons(output, "patients") == [
        ("a", 3, "blank_line"),
        ("a", 4, "not_an_integer:age"),
        ("a", 5, "conflicting_key"),
        ("a", 6, "missing_key"),
        ("b", 3, "conflicting_key"),
        ("b", 4, "wrong_field_count"),
        ("b", 5, "not_a_date:birthdate"),
        ("b", 6, "too_long:gender"),
    ]


def test_archive_load_matches_sql(spark, data_dir, output):
    loaded_df = ingest.load_dimension(
        read_archived_lines(spark, data_dir, "patient"), PATIENTS, output
    )
    assert_matches_sql(
        loaded_df,
        f"SELECT * FROM {non_conflicting_rows_sql(PATIENT_LINES, 'p_id')}",
        data_dir,
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    landing_dir = landing(
        tmp_path / "in", big="".join(f"{n}\n" for n in range(1, 2001)), small="1\n2"
    )
    lines = read_landing_lines(spark, landing_dir).collect()
    assert len(lines) == 2002 and all(
        line.line_no == int(line.line_text) for line in lines
    )


def test_load_overwrites_previous_load(spark, tmp_path, output):
    ingest.load_room_files(
        spark, landing(tmp_path / "old", a="h\n1,1,1,Renal\nbad\n"), output.path
    )
    ingest.load_room_files(
        spark, landing(tmp_path / "new", a="Id,Flor\r\n2,01,-3,Heart\r\n"), output.path
    )
    assert collect_sorted_rows(Table(output / "rooms").read()) == [(2, 1, -3, "Heart")]
    assert read_quarantine_reasons(output, "rooms") == []


def test_catalog_codes_preserve_leading_zeros(spark, tmp_path):
    loaded_df = ingest.load_test_catalog_files(
        spark, landing(tmp_path / "in", a="h\n1,0077-4,β panel,Renal\r\n")
    )
    assert collect_sorted_rows(loaded_df) == [(1, "0077-4", "β panel", "Renal")]


def test_doctors_and_nurses_have_separate_ids_and_tables(spark, tmp_path, output):
    landing_dirs = landing(tmp_path / "d", a="h\n1,Cy,Renal,\n"), landing(
        tmp_path / "n", a="h\n1,Di,Heart,desk\n"
    )
    staff_df = ingest.load_staff_files(spark, *landing_dirs, output.path)
    assert collect_sorted_rows(staff_df) == [
        ("doctor", 1, "Cy", "Renal", None),
        ("nurse", 1, "Di", "Heart", "desk"),
    ]
    assert Table(output / "nurses").read().columns[:2] == ["n_id", "nurse_name"]


def test_prescriptions_with_unknown_foreign_keys_are_quarantined(
    spark, tmp_path, output
):
    landing_dir = landing(
        tmp_path / "in", a="h\n1,1,1,2,70\n2,9,9,1,70\n3,,9,1,70\n4,,,,\n"
    )
    outcomes_df = ingest.load_prescription_files(
        spark, write_inputs(tmp_path, **PEOPLE), landing_dir, output.path
    )
    assert [row[-1] for row in collect_sorted_rows(outcomes_df)] == [
        "loaded",
        "unknown_patient",
        "unknown_doctor",
        "loaded",
    ]
    assert collect_sorted_rows(Table(output / "prescriptions").read()) == [
        (1, 1, 1, 2, 70),
        (4, None, None, None, None),
    ]
    assert read_quarantine_reasons(output, "prescriptions") == [
        ("a", 3, "unknown_patient"),
        ("a", 4, "unknown_doctor"),
    ]


def test_append_recovers_from_failure_and_is_idempotent(spark, tmp_path, output):
    new_result = "2,1,1,1,2025-01-03,Negative"
    lines = make_archive_rows(
        "labtest", ["1,1,1,1,,", new_result, "3,1,1,9,,"], [new_result]
    )
    existing_row = (1, 1, 1, 1, day(1), "Positive")
    input_dir = write_inputs(
        tmp_path, **PEOPLE, lab_tests=[(*existing_row, noon(1))] * 2, csv_lines=lines
    )
    with stop_at(Table, "append"):
        ingest.append_lab_test_files(spark, input_dir, output.path)
    outcomes_df = ingest.append_lab_test_files(spark, input_dir, output.path)
    assert [row[-1] for row in collect_sorted_rows(outcomes_df)] == [
        "existing_key",
        "appended",
        "unknown_test",
    ]
    assert read_quarantine_reasons(output, "lab_tests") == [
        ("0", 2, "existing_key"),
        ("0", 4, "unknown_test"),
    ]

    assert collect_sorted_rows(
        ingest.append_lab_test_files(spark, input_dir, output.path)
    ) == collect_sorted_rows(outcomes_df)
    assert collect_sorted_rows(Table(output / "lab_tests").read()) == [
        existing_row,
        (2, 1, 1, 1, day(3), "Negative"),
    ]
    assert read_quarantine_reasons(output, "lab_tests") == [
        ("0", 2, "existing_key"),
        ("0", 4, "unknown_test"),
    ]

    updated_input_dir = write_inputs(
        tmp_path / "later", **PEOPLE, csv_lines=[*lines, (2, 2, "labtest", "4,,,,,")]
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            ingest.append_lab_test_files(spark, updated_input_dir, output.path)
        )
    ] == [4]
    assert read_quarantine_reasons(output, "lab_tests") == [
        ("0", 2, "existing_key"),
        ("0", 4, "unknown_test"),
    ]


def test_upsert_keeps_latest_valid_line_and_is_idempotent(spark, tmp_path, output):
    files = ["2,Benno,41,Male,,Heart", "1,Ada,30,Female,,Renal\t"], [
        "2,Ben,,,,",
        "2,Ben,x,,,",
        "3,,,,,",
    ]
    lines = make_archive_rows("patient", *files)
    input_dir = write_inputs(tmp_path, **PEOPLE, csv_lines=lines)
    with stop_at(Table, "upsert", call=2):
        ingest.upsert_patient_files(spark, input_dir, output.path)
    assert [
        row[:3] for row in collect_sorted_rows(Table(output / "patients").read())
    ] == [(1, "Ada", 30), (2, "Ben", 40)]

    merged_rows = collect_sorted_rows(
        ingest.upsert_patient_files(spark, input_dir, output.path)
    )
    assert merged_rows == [
        (1, "Ada", 30, "Female", None, "Renal", "unchanged"),
        (2, "Ben", None, None, None, None, "updated"),
        (3, None, None, None, None, None, "inserted"),
    ]
    rerun_df = ingest.upsert_patient_files(spark, input_dir, output.path)
    assert collect_sorted_rows(rerun_df) == [
        (*row[:-1], "unchanged") for row in merged_rows
    ]
    assert read_quarantine_reasons(output, "patients") == [
        ("1", 3, "not_an_integer:age")
    ]


def test_landing_files_are_upserted_over_archived_records(spark, tmp_path, output):
    input_dir = write_inputs(
        tmp_path,
        **PEOPLE,
        csv_lines=make_archive_rows("patient", ["3,Cy,,,,", "broken"]),
    )
    ingest.upsert_patient_files(spark, input_dir, output.path)
    landing_dir = landing(
        tmp_path / "in", day1="h\n3,Cyd,,,,\n\n", day2="h\n3,Cyril,,,,\n"
    )
    merged_df = ingest.upsert_patient_files(
        spark, input_dir, output.path, landing_dir=landing_dir
    )
    assert collect_sorted_rows(
        merged_df.filter("outcome != 'unchanged'").select("patient_name", "outcome")
    ) == [("Cyril", "updated")]
    assert read_quarantine_reasons(output, "patients") == [
        ("0", 3, "wrong_field_count"),
        ("day1", 3, "blank_line"),
    ]


def test_schema_inference_skips_lines_with_wrong_field_count(spark, tmp_path):
    content = "\ufeffId,Dose,Huge,Day,Void\r\n-1,2,9223372036854775808,2025-01-01,\r\nx,y\r\n,0.5,1,,\r\n"
    schemas_df = ingest.infer_csv_schemas(
        spark, str(tmp_path), landing(tmp_path / "in", a=content)
    )
    assert [row[1:] for row in collect_sorted_rows(schemas_df)] == [
        (1, "Id", "bigint", 1, 1),
        (2, "Dose", "double", 2, 0),
        (3, "Huge", "double", 2, 0),
        (4, "Day", "string", 1, 1),
        (5, "Void", "string", 0, 2),
    ]


def test_csv_without_declared_schema_is_imported_with_inferred_types(
    spark, tmp_path, output
):
    ingest.import_csv_table(
        spark,
        landing(tmp_path / "in", a='Bed,Note\r\n7,"a, b"\r\n'),
        "beds",
        output.path,
    )
    beds_df = Table(output / "beds").read()
    assert (beds_df.dtypes, collect_sorted_rows(beds_df)) == (
        [("Bed", "int"), ("Note", "string")],
        [(7, "a, b")],
    )
