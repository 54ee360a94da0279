"""Streaming jobs that build the sales fact and daily store revenue from rentals and payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tillhouse.functions.money import total
from tillhouse.model.facts import (
    DATE_KEYS,
    NATURAL_IDS,
    PAYMENT_COLUMNS,
    RENTAL_COLUMNS,
    with_date_keys,
    with_lateness,
)
from tillhouse.operators.joins import lookup, filter_by_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    CATCH_UP_TRIGGER,
    LatestRows,
    StreamTrigger,
    run_foreach_batch,
)
from tillhouse.streaming.paid_rentals import PaidRentals

LIVE_FACT = "live_fact_sale"
DAILY_REVENUE = "store_daily_revenue"


def _with_rental_terms(landing: Landing, rentals: DataFrame) -> DataFrame:
    """Add each rental's film, store and rental duration, filtering the inventory and film lookups to referenced keys."""
    inventory = materialize(
        filter_by_keys(landing.copies(), rentals.select("inventory_id").distinct())
    )
    raw_films = filter_by_keys(
        landing.rows("raw_film"), inventory.select("film_id").distinct()
    )
    rental_terms = lookup(
        inventory,
        latest_per_key(raw_films, "film_id", ["rental_duration"]),
        "film_id",
        "left",
    )
    return lookup(rentals, rental_terms, "inventory_id", "left")


def apply_sales_batch(
    landing: Landing, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Recompute the fact rows for rentals affected by a micro-batch.

    Rows with a ``payment_id`` are payments; all others are rentals.
    """
    rentals_and_payments = batch.filter("payment_id IS NULL"), batch.filter(
        "payment_id IS NOT NULL"
    )
    sales = PaidRentals(warehouse, LIVE_FACT, *rentals_and_payments, batch_id)
    fact_table = warehouse.table(LIVE_FACT, cluster_by="rental_id")
    if not fact_table.has_load(batch_id):
        affected_keys, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(sales.touched().distinct()),
            sales.file_payments,
        )
        fact_rows = with_date_keys(
            with_lateness(
                _with_rental_terms(landing, materialize(sales.restated(affected_keys)))
            )
        )
        fact_table.replace_keys(
            affected_keys,
            fact_rows.select(
                "rental_id", *NATURAL_IDS, *DATE_KEYS, "amount", "late_days"
            ),
            batch_id,
        )
    sales.remember()


def stream_fact_sale(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain one fact row per rental with its total payments, regardless of arrival order.

    The rental and payment streams are unioned so that the fact table has a single writer.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rentals = landing.stream("raw_rental", pace.files_per_batch, *RENTAL_COLUMNS)
    payments = landing.stream("raw_payment", pace.files_per_batch, *PAYMENT_COLUMNS)
    combined_stream = rentals.unionByName(payments, allowMissingColumns=True)
    run_foreach_batch(
        combined_stream,
        partial(apply_sales_batch, landing, warehouse),
        warehouse,
        LIVE_FACT,
        pace,
    )
    return warehouse.read(LIVE_FACT)


def apply_takings_batch(
    landing: Landing, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Add each new payment version to the daily revenue totals and retract the version it replaces.

    The state table records the store each payment was attributed to, so retractions stay correct after a staff transfer.
    """
    payment_state = LatestRows(
        warehouse,
        f"{DAILY_REVENUE}_payments",
        "payment_id",
        ("store_id", "day", "amount"),
    )
    if payment_state.table.has_load(batch_id):
        return
    enriched_payments = lookup(
        batch, landing.branch_staff(), "staff_id", "left"
    ).withColumn("day", to_date("payment_date"))
    payment_changes = payment_state.news(enriched_payments)
    revenue_table = warehouse.table(DAILY_REVENUE, cluster_by="day")
    if not revenue_table.has_load(batch_id):
        revenue_entries = payment_changes.selectExpr(
            """stack(2, store_id, day, 1L, amount, stored.store_id, stored.day, -1L, -stored.amount)
               AS (store_id, day, payment_count, revenue)"""
        ).filter("store_id IS NOT NULL")
        affected_keys = revenue_entries.select("store_id", "day").distinct()
        if not revenue_table.is_blank():
            affected_keys = materialize(affected_keys)
            revenue_entries = revenue_entries.unionByName(
                revenue_table.matching(affected_keys)
            )
        totals = revenue_entries.groupBy(*affected_keys.columns).agg(
            F.sum("payment_count").alias("payment_count"),
            total("revenue").alias("revenue"),
        )
        revenue_table.replace_keys(
            affected_keys, totals.filter("payment_count > 0"), batch_id
        )
    payment_state.remember(payment_changes, batch_id)


def stream_store_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain daily revenue per store, handling corrections and late-arriving payments.

    Each payment is attributed to the store of the staff member who processed it.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    payments = landing.stream(
        "raw_payment", pace.files_per_batch, "staff_id", "payment_date", "amount"
    )
    run_foreach_batch(
        payments,
        partial(apply_takings_batch, landing, warehouse),
        warehouse,
        DAILY_REVENUE,
        pace,
    )
    return warehouse.read(DAILY_REVENUE)
