"""Test the report of placeholder dimension members against a manually populated warehouse."""

from datetime import datetime

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import create_dataframe
from tillhouse.model.aggregates import SURROGATE_KEYS
from tillhouse.plans.arrival_load import CHANGE_LOG
from tillhouse.plans.placeholder_load import (
    PLACEHOLDER_DIMENSIONS,
    sales_with_placeholders,
)
from tillhouse.sources.warehouse import Warehouse

FIRST = datetime(2005, 7, 1)
SECOND = datetime(2005, 7, 2)


def test_first_loads_join_only_to_former_and_current_placeholders(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    members = [(0, 10, 0, None), (1, 11, 0, SECOND), (2, 12, 1, None)]
    for dimension in PLACEHOLDER_DIMENSIONS:
        key_schema = f"{dimension.surrogate_key} bigint, {dimension.natural_key} bigint"
        warehouse.replace(
            dimension.name,
            create_dataframe(
                spark,
                members,
                f"{key_schema}, is_placeholder int, completed_at timestamp_ntz",
            ),
        )
    sales_df = spark.range(3).selectExpr(
        "id AS rental_id", "1 AS amount", *(f"id AS {key}" for key in SURROGATE_KEYS)
    )
    warehouse.replace("fact_sale", sales_df)
    warehouse.replace(
        CHANGE_LOG,
        sales_df.selectExpr(
            "1 AS load_no", "'insert' AS change_type", "struct(*) AS after"
        ),
    )
    warehouse.record("arrival", FIRST, {"load_no": 1})
    report_df = sales_with_placeholders(warehouse)
    all_dimensions = "customer,staff,film,store"
    actual_rows = collect_multiset(
        report_df, "film_id", "placeholders_at_first", "placeholders_now"
    )
    assert actual_rows == to_multiset(
        [(10, "", ""), (11, all_dimensions, ""), (12, all_dimensions, all_dimensions)]
    )
    assert (
        report_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("isnotnull(completed_at")
        == 4
    )
