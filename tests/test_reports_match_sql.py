"""Test that every job with a DuckDB reference query matches that query's columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from tests.support import as_if_large, assert_matches_sql, sample_dir
from wardflow.cli import discover_batch_jobs

MODULES = """dashboard infection ingest integrity laboratory maintenance people prenatal quality rooms stays
    tobacco""".split()
JOBS = discover_batch_jobs()
# Each reference query is named after its job in uppercase and defined in the sibling `_sql` module.
SQL_BY_JOB = {
    name.lower(): sql
    for module in MODULES
    for name, sql in vars(import_module(f"wardflow.plans.{module}_sql")).items()
    if name.lower() in JOBS
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    """Compare each selected job with its reference query on one dataset and return the completed futures by job.

    Small jobs spend most of their time waiting, so the comparisons run concurrently.
    """
    data_dir = (
        sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(job: str) -> None:
        assert_matches_sql(JOBS[job](spark, data_dir), SQL_BY_JOB[job], data_dir)

    with (
        as_if_large(spark) if request.param == "messy" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(compare, job) for job in selected_jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql(comparisons, job):
    comparisons[job].result()
