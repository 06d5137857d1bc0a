"""Tests for the invariants of the randomized assignment jobs and for the warehouse built from them."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    day,
    query,
    collect_sorted_rows,
    sample_dir,
    stop_at,
)
from wardflow.plans import assignments, dashboard
from wardflow.plans.common_sql import (
    DOCTORS,
    NURSES,
    PATIENTS,
    ROOMS,
    STAYS,
    DISTINCT_LAB_TESTS,
    TREATED_TESTS,
    dimension,
)
from wardflow.plans.policy import DEFAULT_POLICY
from wardflow.plans.warehouse import build_hospital_warehouse
from wardflow.sources.inputs import read_input
from wardflow.sources.schema import DIMENSIONS, FACTS
from wardflow.sources.scratch import Staging
from wardflow.sources.tables import Table

VALID_PERSON_KEYS_PREDICATE = """
    (p_id IS NULL OR p_id IN (SELECT p_id FROM patients)) AND (d_id IS NULL OR d_id IN (SELECT d_id FROM doctors))
"""


def department_by_id(data_dir: str, table: str) -> dict:
    return dict(query(data_dir, f"SELECT #1, department FROM {table}"))


def assert_consecutive_ids(ids) -> None:
    ids = sorted(row_id for row_id in ids if row_id is not None)
    assert ids and ids == list(range(1, len(ids) + 1))


@pytest.fixture
def dimensions(spark):
    return {
        spec.name: read_input(spark, sample_dir("sf0.001"), spec.name)
        for spec in DIMENSIONS
    }


def test_lab_tests_respect_departments_and_doctor_cap(spark, data_dir, output):
    rows = assignments.assign_lab_tests(spark, data_dir, output.path).collect()
    doctor_depts = department_by_id(data_dir, DOCTORS)
    test_depts = department_by_id(data_dir, dimension("test_catalog"))
    assert_same_rows(
        [row[:2] for row in rows], department_by_id(data_dir, PATIENTS).items()
    )
    eligible_depts = set(doctor_depts.values()) & set(test_depts.values()) - {None}
    for row in rows:
        assert row.eligible == (row.department in eligible_depts)
        assert (
            doctor_depts[row.d_id] == test_depts[row.l_id] == row.department
            if row.eligible
            else row[3:] == (None,) * 5
        )
        assert (
            day(1) <= row.test_date <= day(90) if row.t_id else row[5:] == (None,) * 3
        )

    assigned = [row for row in rows if row.t_id]
    candidate_counts = Counter(row.d_id for row in rows if row.eligible)
    assert Counter(row.d_id for row in assigned) == {
        doctor: min(n, 5) for doctor, n in candidate_counts.items()
    }
    assert {row.test_result for row in assigned} == {"Positive", "Negative"}
    assert_consecutive_ids(row.t_id for row in assigned)
    assert Table(output / "lab_tests").notes == {
        "n_rows": len(assigned),
        "key_faults": 0,
        "orphan_rows": 0,
    }


def test_prescriptions_match_treatable_positive_results(spark, data_dir, output):
    rows = assignments.derive_prescriptions(spark, data_dir, output.path).collect()
    expected = query(
        data_dir,
        f"SELECT t_id, p_id, d_id, price FROM {TREATED_TESTS} WHERE {VALID_PERSON_KEYS_PREDICATE}",
    )
    assert_same_rows(
        [(row.t_id, row.p_id, row.d_id, row.price) for row in rows], expected
    )
    assert {row.quantity for row in rows} == {1, 2, 3}
    assert_consecutive_ids(row.r_id for row in rows)
    orphans = query(
        data_dir,
        f"SELECT t_id FROM {TREATED_TESTS} WHERE NOT ({VALID_PERSON_KEYS_PREDICATE})",
    )
    assert_same_rows(
        Table(output / "prescriptions_quarantine").read().select("t_id").collect(),
        orphans,
    )


def test_drugs_match_treatable_positive_results(spark, data_dir):
    drugs = assignments.derive_drugs(spark, data_dir)
    expected = query(
        data_dir,
        f"SELECT t_id, p_id, loinc, drug_name, ndc_code, test_result FROM {TREATED_TESTS}",
    )
    assert_same_rows(drugs.drop("c_id").collect(), expected)
    assert_consecutive_ids(row.c_id for row in drugs.collect())


def test_admissions_have_valid_dates_and_a_nurse_and_available_room_in_doctors_department(
    spark, data_dir, output
):
    rows = assignments.assign_admissions(spark, data_dir, output.path).collect()
    cases = query(
        data_dir,
        f"""SELECT p_id, t_id, d_id, test_date, d.department FROM {DISTINCT_LAB_TESTS} SEMI JOIN patients USING (p_id)
        JOIN {DOCTORS} d USING (d_id) WHERE test_result = 'Positive' AND test_date IS NOT NULL""",
    )
    cases = {case[:3]: case[3:] for case in cases}
    nurse_depts = department_by_id(data_dir, NURSES)
    room_depts = department_by_id(data_dir, ROOMS)
    stays_by_room = dict(
        query(data_dir, f"SELECT room_id, list([a, d]) FROM {STAYS} GROUP BY room_id")
    )
    assert sorted(row.p_id for row in rows) == sorted({case[0] for case in cases})

    for row in rows:
        test_date, department = cases[row[:3]]
        if row.n_id is None:
            assert row[4:] == (None,) * 4
            continue
        assert department is not None and nurse_depts[row.n_id] == department
        test_day = (test_date - day(0)).days
        valid_stays = {
            (max(a, 1), 90 if a >= 84 else d)
            for a in (test_day, test_day + 1)
            for d in range(test_day, test_day + 7)
        }
        assert (
            (row.admission_date - day(0)).days,
            (row.discharge_date - day(0)).days,
        ) in valid_stays
        available_rooms = [
            room
            for room, room_dept in room_depts.items()
            if room_dept == department
            and sum(
                a < row.discharge_date and d > row.admission_date
                for a, d in stays_by_room.get(room, [])
            )
            < 3
        ]
        assert row.room_id in (available_rooms or [None]) and (row.a_id is None) == (
            row.room_id is None
        )

    assert max(Counter(row.n_id for row in rows if row.n_id is not None).values()) <= 5
    assert_consecutive_ids(row.a_id for row in rows)
    assert Table(output / "admissions").read().count() == sum(
        row.a_id is not None for row in rows
    )


def test_visits_respect_doctor_and_nurse_caps(spark, data_dir):
    rows = assignments.assign_visits(spark, data_dir).collect()
    source_sql = f"{DISTINCT_LAB_TESTS} SEMI JOIN patients USING (p_id) JOIN {DOCTORS} USING (d_id) WHERE department IS NOT NULL"
    tests = set(
        query(data_dir, f"SELECT department, t_id, p_id, d_id FROM {source_sql}")
    )
    pool_sizes = Counter()
    for (department, _), n in Counter((test[0], test[3]) for test in tests).items():
        pool_sizes[department] += min(n, 5)
    expected_slots = [
        (nurse, slot + 1, department)
        for nurse, department in department_by_id(data_dir, NURSES).items()
        for slot in range(min(pool_sizes[department], 5))
    ]
    assert_same_rows([row[:3] for row in rows], expected_slots)
    visited = {(row.department, row.t_id, row.p_id, row.d_id) for row in rows}
    assert visited <= tests and max(Counter(test[3] for test in visited).values()) <= 5
    assert len({(row.n_id, row.t_id) for row in rows}) == len(rows)
    assert all(
        day(1) <= row.note_date <= day(90) and row.note in DEFAULT_POLICY.visit_odds
        for row in rows
    )
    assert_consecutive_ids(row.ph_id for row in rows)


def test_existing_columns_are_not_overwritten_with_random_values(spark, dimensions):
    lab_tests = read_input(spark, sample_dir("sf0.001"), "lab_tests").withColumn(
        "quantity", lit(9)
    )
    treatable = assignments.find_treatable_results(
        lab_tests, dimensions["test_catalog"]
    )
    prescriptions = collect_sorted_rows(
        assignments.build_prescriptions(treatable).select("r_id", "quantity")
    )
    assert prescriptions == [(i + 1, 9) for i in range(treatable.count())]


def test_custom_policy_and_options_are_applied(spark, dimensions):
    policy = replace(DEFAULT_POLICY, patients_per_doctor=1, result_odds={"Positive": 1})
    with Staging(spark) as stage:
        lab_tests = stage(
            assignments.build_lab_tests(
                assignments.sample_doctors_and_tests(dimensions, stage), policy
            )
        )
        assert set(Counter(lab_tests.select("d_id").collect()).values()) == {1}
        assert collect_sorted_rows(lab_tests.select("test_result").distinct()) == [
            ("Positive",)
        ]
        visits = assignments.build_visits(
            lab_tests, dimensions, stage, one_per_patient=True
        )
        assert set(Counter(visits.select("p_id").collect()).values()) == {1}


def test_warehouse_is_consistent_resumes_after_failure_and_feeds_dashboard(
    spark, output, configure
):
    def read_tables(folder) -> dict:
        return {
            spec.name: collect_sorted_rows(Table(folder / spec.name).read())
            for spec in (*DIMENSIONS, *FACTS)
        }

    source = sample_dir("sf0.001")
    summary = {
        row.table_name: row
        for row in build_hospital_warehouse(spark, source, output.path).collect()
    }
    initial_tables = read_tables(output)
    counts = {name: len(rows) for name, rows in initial_tables.items()}
    for spec in (*DIMENSIONS, *FACTS):
        source_count = (
            query(source, f"SELECT count(*) FROM {spec.name}")[0][0]
            if spec in DIMENSIONS
            else None
        )
        assert tuple(summary[spec.name]) == (
            spec.name,
            source_count or counts[spec.name],
            source_count,
            0,
            0,
        )
        assert Table(output / spec.name).read().dtypes == [
            (field.name, field.data_type) for field in spec.fields
        ]
    assert (
        0
        < counts["prescriptions"]
        == counts["drugs"]
        <= counts["lab_tests"]
        <= min(counts["patients"], 5 * counts["doctors"])
    )
    assert (
        0 < counts["admissions"] <= counts["lab_tests"]
        and 0 < counts["patient_history"] <= 5 * counts["nurses"]
    )

    totals_df = (
        dashboard.publish_dashboard(spark, output.path).groupBy("panel").sum("n")
    )
    totals = dict(totals_df.collect())
    assert (totals["positive"] + totals["negative"], totals["admissions"]) == (
        counts["lab_tests"],
        counts["admissions"],
    )

    configure("spark.sql.shuffle.partitions", 3)
    with stop_at(assignments, "build_admissions"):
        build_hospital_warehouse(spark, source, output.path)
    assert not Table(output / "admissions").exists()
    lab_test_files = Table(output / "lab_tests").read().inputFiles()
    build_hospital_warehouse(spark, source, output.path)
    assert Table(output / "lab_tests").read().inputFiles() == lab_test_files
    assert read_tables(output) == initial_tables
