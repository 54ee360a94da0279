"""Handle late-arriving dimensions with placeholder members that a later load completes under the same surrogate key."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from tillhouse.model.aggregates import SURROGATE_KEYS
from tillhouse.model.classes import ClassRule, by_percentile
from tillhouse.model.dimensions import FULL_HISTORY, DimensionSet
from tillhouse.model.facts import NATURAL_IDS
from tillhouse.operators.history import Dimension, opened
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import number_rows
from tillhouse.plans import YEARLY_RUNS
from tillhouse.plans.arrival_load import CHANGE_LOG, ArrivalLoad
from tillhouse.plans.dimension_loads import dimension_table, next_surrogate_key
from tillhouse.runtime import materialize
from tillhouse.sources.landing import Landing
from tillhouse.sources.tables import conform_to_schema
from tillhouse.sources.warehouse import Warehouse

# Film and store key for rentals with an unknown inventory item. These members have no natural key to complete them by.
UNKNOWN_MEMBER_KEY = -1

PLACEHOLDER_DIMENSIONS = DimensionSet(
    *(replace(dimension, placeholders=True) for dimension in FULL_HISTORY)
)
PLACEHOLDER_METRICS = dict.fromkeys(("added", "completed", "still_open"), "bigint")


def add_placeholders(
    warehouse: Warehouse, dimension: Dimension, ids: DataFrame, run_time: datetime
) -> None:
    """Insert a placeholder for each of the distinct ``ids`` missing from an existing dimension table. Idempotent."""
    table = dimension_table(warehouse, dimension)
    key = dimension.surrogate_key
    missing = number_rows(
        table.unseen(ids, dimension.natural_key), dimension.natural_key
    )
    first_key = next_surrogate_key(table)
    if missing.count:
        placeholders = opened(
            missing.rows.withColumn(key, col("position") + first_key),
            dimension,
            run_time,
            is_placeholder=True,
        )
        table.append(
            conform_to_schema(placeholders, table.schema()),
            top_key=first_key + missing.count - 1,
        )


def add_unknown_member(
    warehouse: Warehouse, dimension: Dimension, run_time: datetime
) -> None:
    table = dimension_table(warehouse, dimension)
    if not table.note("has_unknown_member"):
        member = warehouse.spark.range(1).select(
            lit(UNKNOWN_MEMBER_KEY).alias(dimension.surrogate_key)
        )
        table.append(
            conform_to_schema(opened(member, dimension, run_time), table.schema()),
            has_unknown_member=True,
        )


class PlaceholderLoad(ArrivalLoad):
    """An arrival-based load that writes every rental to the fact table.

    A rental with a missing inventory item or film is loaded but stays pending, so it is restated when they arrive.
    """

    kind, history = "placeholder", PLACEHOLDER_DIMENSIONS

    def current_members(self, dimension: Dimension, ids: DataFrame) -> DataFrame:
        ids = materialize(ids)
        add_placeholders(self.warehouse, dimension, ids, self.run_time)
        if dimension in (self.history.product, self.history.store):
            add_unknown_member(self.warehouse, dimension, self.run_time)
        return super().current_members(dimension, ids)

    def with_members(self, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
        return (
            super()
            .with_members(rentals, inventory)
            .fillna(UNKNOWN_MEMBER_KEY, ["product_key", "store_key"])
        )

    def record(self) -> None:
        run_time_sql = f"TIMESTAMP_NTZ '{self.run_time.isoformat()}'"

        def count_placeholders(dimension: Dimension) -> DataFrame:
            members = self.warehouse.read(dimension.name).filter(
                f"is_placeholder = 1 OR completed_at = {run_time_sql}"
            )
            return members.selectExpr(
                f"'{dimension.name}'",
                f"count_if(created_at = {run_time_sql})",
                "count(completed_at)",
                "sum(is_placeholder)",
            )

        for name, *counts in reduce(
            DataFrame.union, map(count_placeholders, self.history)
        ).collect():
            metrics = {
                metric: count or 0 for metric, count in zip(PLACEHOLDER_METRICS, counts)
            }
            self.warehouse.record(f"{name}_placeholders", self.run_time, metrics)
        super().record()


def placeholder_counts(warehouse: Warehouse) -> DataFrame:
    """Return the number of placeholders added, completed and still open, per load and dimension."""
    metric_dfs = (
        warehouse.recorded(
            f"{dimension.name}_placeholders", PLACEHOLDER_METRICS
        ).withColumn("dimension", lit(dimension.name))
        for dimension in PLACEHOLDER_DIMENSIONS
    )
    return reduce(DataFrame.union, metric_dfs).select(
        "run_time", "dimension", *PLACEHOLDER_METRICS
    )


def run_placeholder_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    reclass: bool = False,
    rule: ClassRule = by_percentile,
) -> DataFrame:
    """Load data extracted before ``run_time`` into the star schema, with every rental in the fact table exactly once.

    A customer, staff member, film or store that hasn't landed gets one placeholder. The first load to see the real
    record updates it in place, without a new key or version. A rental with an unknown inventory item references the
    unknown film and store. Otherwise behaves like ``run_arrival_load``. Returns placeholder counts for each load so far.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    PlaceholderLoad.run(
        Landing(spark, source_dir).extracted_before(run_time),
        warehouse,
        run_time,
        reclass,
        rule,
    )
    return placeholder_counts(warehouse)


def _with_placeholder_list(
    warehouse: Warehouse,
    sales: DataFrame,
    output_column: str,
    condition: str,
    *,
    with_ids: bool,
) -> DataFrame:
    """Add a column listing the dimensions where a sale's member is or was a placeholder and satisfies ``condition``.

    ``with_ids`` replaces the four surrogate keys with natural keys. Only then are the full dimensions joined.
    """
    for dimension in PLACEHOLDER_DIMENSIONS:
        key, status_columns = dimension.surrogate_key, (
            "is_placeholder",
            "completed_at",
        )
        members = warehouse.read(dimension.name).select(
            key, dimension.natural_key, *status_columns
        )
        if not with_ids:
            members = members.filter(
                "is_placeholder = 1 OR completed_at IS NOT NULL"
            ).drop(dimension.natural_key)
        sales = lookup(sales, members, key, "inner" if with_ids else "left")
        sales = sales.withColumn(f"_{dimension.natural_key}", expr(condition)).drop(
            key, *status_columns
        )
    flag_labels = {f"_{key}": key.removesuffix("_id") for key in NATURAL_IDS}
    placeholder_list = concat_ws(
        ",", *(when(col(flag), label) for flag, label in flag_labels.items())
    )
    return sales.withColumn(output_column, placeholder_list).drop(*flag_labels)


def sales_with_placeholders(warehouse: Warehouse) -> DataFrame:
    """Return sales with natural keys, listing which members were placeholders at first load and which are now.

    A correction may have changed a sale's members since then, so the original ones are read from the change log.
    """
    inserts = (
        warehouse.read(CHANGE_LOG)
        .filter("change_type = 'insert'")
        .select("load_no", "after.*")
    )
    inserts_with_run_time = lookup(
        inserts, warehouse.recorded("arrival", {"load_no": "int"}), "load_no"
    )
    initial_sales = inserts_with_run_time.select(
        "rental_id", "run_time", *SURROGATE_KEYS
    )
    was_placeholder = "is_placeholder = 1 OR completed_at > run_time"
    initial_sales = _with_placeholder_list(
        warehouse,
        initial_sales,
        "placeholders_at_first",
        was_placeholder,
        with_ids=False,
    )
    sales = warehouse.read("fact_sale").select("rental_id", "amount", *SURROGATE_KEYS)
    sales = _with_placeholder_list(
        warehouse, sales, "placeholders_now", "is_placeholder = 1", with_ids=True
    )
    audit_columns = (
        "date(run_time) AS first_loaded_on",
        "placeholders_at_first",
        "placeholders_now",
    )
    return sales.join(initial_sales, "rental_id").selectExpr(
        "rental_id", *NATURAL_IDS, "amount", *audit_columns
    )


def warehouse_placeholder_members(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Run a placeholder load for each run time, and return every rental with its initial and current placeholders."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_time in run_times:
        run_placeholder_load(spark, source_dir, warehouse.folder, run_time)
    return sales_with_placeholders(warehouse)
