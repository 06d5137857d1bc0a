"""Tests for physical query plans when no table is small enough to broadcast."""

import inspect
import re

import pytest

from tests.support import sample_dir
from wardflow.cli import discover_batch_jobs
from wardflow.plans import dashboard, laboratory, people, prenatal, quality, stays

# Other jobs return data they have already written or staged, so their final plan shows little of the computation.
LAZY_MODULES = (dashboard, laboratory, prenatal, quality, stays)
REPORTS = [
    job
    for job in discover_batch_jobs().values()
    if inspect.getmodule(job) in LAZY_MODULES
    and "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, without_broadcast, capsys):
    def explain(job) -> str:
        job(spark, sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_reports_avoid_cross_joins_and_python_udfs(plan_of, job):
    assert not [
        operator
        for operator in parse_plan_operators(plan_of(job))
        if re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", operator)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(dashboard.results_by_department)
    assert "In(test_result, [Negative,Positive])" in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "t_id:bigint,p_id:bigint,test_result:string",
        "p_id:bigint,department:string",
    ]


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (stays.clamp_stays, 0),
        (quality.patient_age_conflicts, 0),
        (laboratory.sample_positive_tests, 1),
        (laboratory.page_positive_tests, 1),
        (dashboard.tag_notes, 1),
        (prenatal.validate_questionnaires, 1),
        (quality.declared_type_violations, 1),
        (stays.first_admission_per_patient, 1),
        (people.patient_timeline, 1),
    ],
)
def test_simple_reports_have_no_unnecessary_shuffles(plan_of, job, shuffles):
    assert parse_plan_operators(plan_of(job)).count("Exchange") == shuffles


def test_per_key_limit_is_applied_before_shuffle(plan_of):
    operators = parse_plan_operators(plan_of(laboratory.sample_positive_per_patient))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_each_date_is_parsed_once(plan_of):
    assert plan_of(stays.clamp_stays).count("RLIKE") == 2
