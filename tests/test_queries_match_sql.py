"""Test that every query with a SQL equivalent returns the same results as that SQL, on edge-case and sample data."""

from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support.compare import assert_matches_sql
from tests.support.pool import run_cases
from tillhouse.catalogue import discover_jobs
from tillhouse.plain_sql import get_statement

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_statement(job)
}

# The edge-case data is the stricter test. Together, these queries cover every sample table.
SAMPLE_DATA_JOBS = (
    "film_list",
    "warehouse_full_load",
    "stream_fact_sale",
    "top_categories_by_revenue",
    "stocktake_variance",
)
CASES = [
    *(("sample", name) for name in SAMPLE_DATA_JOBS),
    *(("awkward", name) for name in JOBS_WITH_SQL),
]

# Physical operators that evaluate every pair of rows, or that send each row from the JVM to Python.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# Physical plans of all DataFrames written by the query under test. Threads started by the query inherit the list.
WRITTEN_PLANS: ContextVar[list[str]] = ContextVar("written_plans")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="session")
def background(request, spark, awkward_dir, data_root):
    source_dirs = {"awkward": awkward_dir, "sample": str(data_root / "sf0.001")}
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if (plans := WRITTEN_PLANS.get(None)) is not None:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def check_query(data: str, name: str) -> None:
        WRITTEN_PLANS.set(plans := [])
        result_df = JOBS_WITH_SQL[name](spark, source_dirs[data])
        assert_matches_sql(result_df, JOBS_WITH_SQL[name], source_dirs[data])
        assert not [
            operator
            for plan in (*plans, get_physical_plan(result_df))
            for operator in UNSCALABLE_OPERATORS
            if operator in plan
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield from run_cases(request, check_query)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(background, data, name):
    background[data, name].result()
