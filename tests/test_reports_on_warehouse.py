"""Test that reports return the same results from a loaded warehouse as from its sources."""

import inspect
from datetime import datetime

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.pool import run_cases
from tillhouse.catalogue import discover_jobs
from tillhouse.plain_sql import get_statement
from tillhouse.plans.full_load import run_full_load

REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters and get_statement(job)
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    run_full_load(spark, awkward_dir, warehouse_dir, datetime(2007, 2, 1))

    def check_report(name: str) -> None:
        assert_matches_sql(
            REPORTS[name](spark, warehouse_dir), REPORTS[name], awkward_dir
        )

    yield from run_cases(request, check_report)


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_report_matches_reference_sql(outcomes, name):
    outcomes[(name,)].result()
