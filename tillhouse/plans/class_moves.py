"""Track customer class transitions between consecutive loads of the customer dimension."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import total
from tillhouse.model.classes import CLASS_RULES, SPEND_TABLE, ClassRule, by_percentile
from tillhouse.model.dimensions import CUSTOMER
from tillhouse.plans import YEARLY_RUNS
from tillhouse.plans.dimension_loads import merge_customers
from tillhouse.runtime import map_concurrently
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse, create_literal_df

MOVES = "customer_class_moves"
CLASSES_BEFORE = "customer_classes_before"


def _current_classes(warehouse: Warehouse, alias: str) -> DataFrame:
    if not warehouse.table(CUSTOMER.name).exists():
        return create_literal_df(
            warehouse.spark, [], f"customer_id bigint, {alias} string"
        )
    return (
        warehouse.read(CUSTOMER.name)
        .filter("is_current = 1")
        .selectExpr("customer_id", f"customer_class AS {alias}")
    )


def _record_class_transitions(warehouse: Warehouse) -> None:
    """Record the latest dimension load's class transitions, if it has a pre-load snapshot and isn't recorded yet."""
    transitions_table = warehouse.table(MOVES)
    run_time = warehouse.table(CLASSES_BEFORE).last_load()
    if (
        run_time is None
        or run_time != warehouse.table(CUSTOMER.name).last_load()
        or transitions_table.has_load(run_time)
    ):
        return
    transitions_df = (
        _current_classes(warehouse, "new_class")
        .join(warehouse.read(CLASSES_BEFORE), "customer_id", "left")
        .join(warehouse.read(SPEND_TABLE), "customer_id", "left")
        .groupBy(expr("coalesce(old_class, 'none') AS old_class"), "new_class")
        .agg(count("*").alias("customer_count"), total("spend").alias("total_spend"))
    )
    transitions_table.append(
        transitions_df.select(timestamp_literal(run_time).alias("run_time"), "*"),
        run_time,
    )


def run_customer_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    rule: ClassRule = by_percentile,
) -> None:
    """Load the customer dimension using ``rule`` and append the class transitions to ``customer_class_moves``.

    Existing classes are snapshotted first, so transitions can be recovered if the load fails after overwriting them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _record_class_transitions(warehouse)
    if not warehouse.table(CUSTOMER.name).has_load(run_time):
        warehouse.table(CLASSES_BEFORE).overwrite(
            _current_classes(warehouse, "old_class"), run_time
        )
        merge_customers(
            Landing(spark, source_dir).extracted_before(run_time),
            warehouse,
            run_time,
            rule,
        )
        _record_class_transitions(warehouse)


def customer_class_migration(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Compare classification rules by customer count and total spend per class transition and load.

    Each rule uses a separate warehouse in a subdirectory named after it. New customers have the old class 'none'.
    """
    base_dir = Warehouse(spark, warehouse_dir).folder

    def replay_loads(rule_name: str) -> DataFrame:
        warehouse = Warehouse(spark, f"{base_dir}/{rule_name}")
        for run_time in run_times:
            run_customer_load(
                spark,
                source_dir,
                warehouse.folder,
                run_time,
                rule=CLASS_RULES[rule_name],
            )
        label_exprs = f"'{rule_name}' AS class_rule", "date(run_time) AS run_date"
        return warehouse.read(MOVES).selectExpr(*label_exprs, "* EXCEPT (run_time)")

    return reduce(DataFrame.union, map_concurrently(spark, replay_loads, CLASS_RULES))
