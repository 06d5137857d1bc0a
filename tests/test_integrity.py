"""Tests for schema enforcement and merging duplicate patients. All personal data is synthetic."""

import pytest

from tests.support import (
    day,
    make_lab_test,
    noon,
    patient,
    collect_sorted_rows,
    stay,
    stop_at,
    write_inputs,
)
from wardflow.operators.constraints import ConstraintViolation
from wardflow.plans import integrity
from wardflow.sources.tables import Table, get_quarantine_table


def test_rows_are_cast_to_schema_or_quarantined_unchanged(spark, tmp_path, output):
    patients = [
        patient(1, " " + "d" * 100 + "\r\n"),
        patient(2, " Renal\t", name="n" * 101),
    ]
    input_dir = write_inputs(
        tmp_path,
        patients=patients,
        doctors=[(1, None, None, None)],
        nurses=[(1, None, None, None)],
        drugs=[(1, 99, None, None, None, None)],
        admissions=[
            stay(1, 1, 5, 2, room=None),
            stay(2, 2, 1, 2, room=None),
            stay(3, 2, 1, 2, room=99),
            (4, 99, None, None, None, "", None),
        ],
        patient_history=[(1, 99, None, None, "x" * 101, None, noon(1))] * 2,
    )
    assert collect_sorted_rows(
        integrity.enforce_hospital_schema(spark, input_dir, output.path)
    ) == [
        ("admissions", 1, "loaded"),
        ("admissions", 2, "rejected_parent"),
        ("admissions", 3, "unknown_reference"),
        ("admissions", 4, "not_a_date"),
        ("doctors", 1, "loaded"),
        ("drugs", 1, "loaded"),
        ("nurses", 1, "loaded"),
        ("patient_history", 1, "too_long"),
        ("patients", 1, "loaded"),
        ("patients", 2, "too_long"),
    ]
    assert collect_sorted_rows(Table(output / "admissions").read()) == [
        (1, 1, 1, 1, None, day(5), day(2))
    ]
    assert collect_sorted_rows(Table(output / "patients").read()) == [
        patient(1, "d" * 100)
    ]
    assert collect_sorted_rows(get_quarantine_table(output, "patients").read()) == [
        (*patients[1], "too_long")
    ]


def test_primary_key_conflict_fails_job_before_any_write(spark, tmp_path, output):
    input_dir = write_inputs(
        tmp_path, patients=[patient(1, "Renal"), patient(1, "Heart")]
    )
    with pytest.raises(ConstraintViolation, match="patients: p_id 1"):
        integrity.enforce_hospital_schema(spark, input_dir, output.path)
    assert output.names() == []


def test_patient_merge_resumes_after_failure_and_is_idempotent(spark, tmp_path, output):
    names_by_id = {5: "Émile  Roy ", 3: "émile roy", 4: "Emile Roy"}
    input_dir = write_inputs(
        tmp_path,
        patients=[
            patient(p_id, name=name, born=day(1)) for p_id, name in names_by_id.items()
        ],
        lab_tests=[
            make_lab_test(t_id, p_id, 1, "Positive")
            for t_id, p_id in enumerate([5, 3, 4, None, 99])
        ]
        * 2,
        admissions=[stay(7, 5, 1, 2)],
    )
    with stop_at(Table, "upsert", call=2):
        integrity.merge_duplicate_patients(spark, input_dir, output.path)
    merged_df = integrity.merge_duplicate_patients(spark, input_dir, output.path)
    assert collect_sorted_rows(merged_df) == [
        ("admissions", 7, 5, 3, True),
        ("lab_tests", 0, 5, 3, True),
        ("lab_tests", 1, 3, 3, False),
        ("lab_tests", 2, 4, 4, False),
        ("lab_tests", 3, None, None, False),
        ("lab_tests", 4, 99, 99, False),
    ]
    assert collect_sorted_rows(Table(output / "admissions").read()) == [
        stay(7, 3, 1, 2)
    ]
    rerun_df = integrity.merge_duplicate_patients(spark, input_dir, output.path)
    assert set(rerun_df.inputFiles()) == set(merged_df.inputFiles())
