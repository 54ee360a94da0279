"""Dining service operations: kitchen queue, table occupancy, add-dish requests and menu maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.dining.billing import billed_lines, with_guest_name
from tillhouse.operators.joins import lookup, with_match_flag
from tillhouse.sources.landing import Landing
from tillhouse.sources.tables import conform_to_schema
from tillhouse.sources.warehouse import Warehouse

# An order accepts new dishes while it is in the kitchen, and occupies its table until it is completed or cancelled.
KITCHEN_STATUSES = ("processing", "cooking")
OPEN_ORDER_STATUSES = (*KITCHEN_STATUSES, "served")

ORDER_ITEM_KEYS = ["order_id", "item_id"]


def orders_in_kitchen(landing: Landing, *columns: str) -> DataFrame:
    return landing.latest("raw_dining_order", "status", *columns).filter(
        col("status").isin(*KITCHEN_STATUSES)
    )


def dining_kitchen_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dishes waiting or being prepared for orders still in the kitchen, regardless of order age."""
    landing = Landing(spark, source_dir)
    lines = landing.rows("dining_line").filter("status IN ('waiting', 'preparing')")
    orders = orders_in_kitchen(landing, "table_id", "ordered_at", "staff_id")
    with_waiter = lookup(
        orders.withColumnRenamed("status", "order_status"),
        landing.names("raw_staff"),
        "staff_id",
    )
    return lookup(
        lookup(lines, with_waiter, "order_id"), landing.rows("menu_item"), "item_id"
    ).selectExpr(
        "line_id",
        "order_id",
        "table_id",
        "ordered_at",
        "order_status",
        "name AS item_name",
        "category_name",
        "quantity",
        "note",
        "status AS line_status",
        "full_name AS waiter_name",
    )


def dining_table_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the occupancy of every table that has had an order: one row per open order, or a single row if free."""
    landing = Landing(spark, source_dir)
    orders = landing.latest(
        "raw_dining_order", "table_id", "customer_id", "ordered_at", "status"
    )
    is_open = col("status").isin(*OPEN_ORDER_STATUSES)
    line_counts = (
        billed_lines(landing).groupBy("order_id").agg(count("*").alias("line_count"))
    )
    busy_tables = with_guest_name(
        orders.filter(is_open).join(line_counts, "order_id", "left"), landing
    )
    free_tables = (
        orders.groupBy("table_id")
        .agg(bool_or(is_open).alias("is_busy"))
        .filter("NOT is_busy")
    )
    return busy_tables.unionByName(free_tables, allowMissingColumns=True).selectExpr(
        "table_id",
        "order_id",
        "if(order_id IS NULL, 'free', 'busy') AS occupancy",
        "ordered_at",
        "customer_name",
        "coalesce(line_count, 0) AS line_count",
    )


def evaluate_dish_requests(
    requests: DataFrame,
    stored_lines: DataFrame,
    open_orders: DataFrame,
    menu: DataFrame,
) -> DataFrame:
    """Return the ``outcome`` for each requested order and item and, if accepted, the resulting waiting line.

    Requests have ``line_id``, ``order_id``, ``item_id`` and ``quantity``. If a waiting line exists, its quantity is
    increased and its price is kept. Otherwise the first request creates a new line at the menu price.
    """
    grouped = requests.groupBy(*ORDER_ITEM_KEYS).agg(
        count("*").alias("request_count"),
        F.min("line_id").alias("line_id"),
        F.sum("quantity").alias("quantity"),
    )
    first_waiting = F.min(struct("line_id", "quantity", "unit_price", "note")).alias(
        "waiting"
    )
    waiting_lines = (
        stored_lines.filter("status = 'waiting'")
        .groupBy(*ORDER_ITEM_KEYS)
        .agg(first_waiting)
    )
    grouped = with_match_flag(
        grouped.join(waiting_lines, ORDER_ITEM_KEYS, "left"),
        open_orders,
        "order_id",
        "is_open",
    )
    grouped = lookup(
        grouped, menu.filter("active").select("item_id", "price"), "item_id", "left"
    )
    outcome = (
        when(~col("is_open"), "bad_order")
        .when(isnull("price"), "bad_item")
        .when(expr("request_count = 1 AND waiting IS NULL"), "added")
        .otherwise("merged")
    )
    merged_line = struct(
        coalesce("waiting.line_id", "line_id").alias("line_id"),
        expr("coalesce(waiting.quantity, 0) + quantity AS quantity"),
        coalesce("waiting.unit_price", "price").alias("unit_price"),
        "waiting.note",
    )
    evaluated = grouped.withColumns(
        {"outcome": outcome, "line": when(outcome.isin("added", "merged"), merged_line)}
    )
    return evaluated.select(*ORDER_ITEM_KEYS, "request_count", "outcome", "line.*")


def add_dishes(
    warehouse: Warehouse, requests: DataFrame, landing: Landing, batch: int
) -> DataFrame:
    """Upsert a batch of add-dish requests into ``dining_line`` and return the outcome per order and item.

    Batch numbers must increase. Outcomes are persisted before the lines are updated, so replaying a batch, even after
    an interruption, is idempotent and returns the same outcomes. The stored lines do not depend on how the requests
    are split into batches.
    """
    lines = warehouse.table("dining_line")
    outcomes = warehouse.table("dining_line_outcomes", cluster_by="batch")

    def read_outcomes(batch_id: int) -> DataFrame:
        return outcomes.read().filter(col("batch") == batch_id).drop("batch")

    def apply_pending_batch() -> None:
        if (last_batch := outcomes.last_load()) is not None and not lines.has_load(
            last_batch
        ):
            accepted = (
                read_outcomes(last_batch)
                .filter("line_id IS NOT NULL")
                .withColumn("status", lit("waiting"))
            )
            lines.replace_keys(
                accepted.select("line_id"),
                conform_to_schema(accepted, lines.read().schema),
                last_batch,
            )

    apply_pending_batch()
    if not outcomes.has_load(batch):
        evaluated = evaluate_dish_requests(
            requests,
            lines.read(),
            orders_in_kitchen(landing),
            landing.rows("menu_item"),
        )
        outcomes.append(evaluated.withColumn("batch", lit(batch).cast("bigint")), batch)
        apply_pending_batch()
    return read_outcomes(batch).drop("note")


def soft_delete_categories(
    menu: DataFrame, category_ids: DataFrame | None = None
) -> DataFrame:
    """Return the soft-delete outcome for each of ``category_ids`` (default: all). No rows are physically deleted."""
    if category_ids is not None:
        menu = lookup(
            menu,
            category_ids.select("category_id").distinct(),
            "category_id",
            "left_semi",
        )
    return menu.groupBy("category_id").agg(
        F.min("category_name").alias("category_name"),
        count("*").alias("item_count"),
        count_if("active").alias("active_items"),
        expr("if(any(active), 'refused', 'deactivated') AS outcome"),
        expr("any(active) AND any(category_active) AS active_after"),
    )


def menu_category_soft_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview a soft delete of each menu category: refused if it has active items, otherwise deactivated."""
    return soft_delete_categories(Landing(spark, source_dir).rows("menu_item"))
