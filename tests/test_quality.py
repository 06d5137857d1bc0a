"""Example-based tests for the data quality checks. All personal data is synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    day,
    make_lab_test,
    patient,
    collect_sorted_rows,
    stay,
    write_inputs,
)
from wardflow.plans import quality
from wardflow.sources.schema import SchemaMismatchError


def test_detects_key_and_type_violations(spark, tmp_path):
    lines = ["id,name", "7,a\r", "7,a", "7,b", ",c", "8,d"]
    folder = write_inputs(
        tmp_path,
        doctors=[(1, None, None, "c" * 51)],
        lab_tests=[
            make_lab_test(t_id, 9, 1, "Positive", l_id=None) for t_id in (4, 4, 5)
        ],
        admissions=[(1, None, 1, None, None, "2025-02-30", None)],
        csv_lines=[
            (1, line_no, "room", line) for line_no, line in enumerate(lines, start=1)
        ],
    )
    assert collect_sorted_rows(quality.primary_key_violations(spark, folder)) == [
        ("csv:room", "", 1, 1),
        ("csv:room", "7", 3, 2),
        ("lab_tests", "4", 2, 1),
    ]
    assert collect_sorted_rows(quality.foreign_key_orphans(spark, folder)) == [
        ("lab_tests", "p_id", 9, 2, 4)
    ]
    assert collect_sorted_rows(quality.declared_type_violations(spark, folder)) == [
        ("admissions", 1, "admission_date", "not_a_date", 10),
        ("doctors", 1, "contact", "too_long", 51),
    ]


def test_detects_department_mismatches_staff_over_cap_and_double_bookings(
    spark, tmp_path
):
    folder = write_inputs(
        tmp_path,
        patients=[patient(1, "Renal")],
        doctors=[(1, None, " Renal\r", None)],
        nurses=[(1, None, None, None)],
        rooms=[(2, 1, 1, "Heart")],
        admissions=[
            stay(0, 1, 3, 9, room=2),
            *[stay(p_id, p_id, 1, 5) for p_id in range(1, 7)],
        ],
        lab_tests=[make_lab_test(t_id, t_id % 5, 1, "Positive") for t_id in range(9)],
    )
    assert collect_sorted_rows(quality.department_mismatches(spark, folder)) == [
        (0, "room", 2, "Renal", "Heart")
    ]
    assert collect_sorted_rows(quality.staff_over_cap(spark, folder)) == [
        ("admission_nurse", 1, 6)
    ]
    assert collect_sorted_rows(quality.double_booked_patients(spark, folder)) == [
        (1, day(3), day(4), 2, 2)
    ]


def test_detects_age_conflicts_and_treatment_mismatches(spark, tmp_path):
    ages_and_birth_years = [(24, 2000), (23, 2000), (999, 2030), (0, 2030)]
    folder = write_inputs(
        tmp_path,
        patients=[
            (p_id, None, age, None, date(year, 6, 1), None)
            for p_id, (age, year) in enumerate(ages_and_birth_years)
        ],
        test_catalog=[(1, "01-1", None, None), (2, "never treated", None, None)],
        lab_tests=[
            make_lab_test(1, 1, 1, "Positive"),
            make_lab_test(2, 2, 1, "Positive"),
            make_lab_test(3, 2, 1, "Positive", 2),
        ]
        * 2,
        drugs=[(1, 2, "01-1", None, None, None), (2, 3, "01-1", None, None, None)],
    )
    assert collect_sorted_rows(quality.patient_age_conflicts(spark, folder)) == [
        (1, 23, 25, "age_mismatch"),
        (2, 999, -5, "age_out_of_range"),
        (3, 0, -5, "future_birth"),
    ]
    assert collect_sorted_rows(
        quality.reconcile_positives_with_drugs(spark, folder)
    ) == [
        (1, "01-1", 1, 0, "no_drug"),
        (3, "01-1", 0, 1, "no_positive"),
    ]


def test_quality_check_raises_on_missing_column(spark, tmp_path):
    pq.write_table(pa.table({"p_id": [1]}), tmp_path / "patients.parquet")
    with pytest.raises(SchemaMismatchError, match="age is missing"):
        quality.patient_age_conflicts(spark, str(tmp_path))
