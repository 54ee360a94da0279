"""Raise alerts as rentals become overdue, driven only by the rental stream.

Stream time is the latest update timestamp seen so far. Each open rental registers an event-time timer for the day it
becomes overdue. Timers are held in Spark's state store, keyed by rental, and fire when the watermark, which tracks
stream time, reaches them. Each batch therefore processes only its own rows and the newly overdue rentals.

The watermark never causes data loss. Rental rows bypass the state store, and a timer that is dropped as late belongs
to a rental that is already overdue, so the row itself raises the alert immediately.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, to_date, when

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.plans.upkeep import sync_table
from tillhouse.runtime import SESSION_SETTINGS, materialize, working_files
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    CATCH_UP_TRIGGER,
    LatestRows,
    StreamTrigger,
    run_foreach_batch,
)

ALERTS = "overdue_alerts"
_LOAN_COLUMNS = ("customer_id", "film_id", "store_id", "overdue_on", "returned_on")

# Timers rely on Spark's defaults: the minimum watermark applies, and advancing it runs a batch even without new files.
_REQUIRED_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB instead of Spark's default state store, which keeps all state on the executor heap."""
    original_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY)
    if original_provider.endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, SESSION_SETTINGS[_STATE_STORE_PROVIDER_KEY]
        )
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, original_provider)


def _to_event_time(column: str) -> Column:
    """Map a local date to a timestamp that is independent of time zone and later than the initial watermark (1970)."""
    return expr(
        f"timestamp_seconds((datediff({column}, DATE '0001-01-01') + 1) * 86400L)"
    )


def _with_backlog_event_time(
    rentals: DataFrame, landing: Landing, pace: StreamTrigger
) -> DataFrame:
    """Advance ``last_update`` to the backlog's maximum if all landed files fit in the first batch.

    Nearly every historical rental was once open, and would otherwise register a timer that expires in that same batch.
    """
    if landing.files("raw_rental").count() > pace.files_per_batch:
        return rentals
    (max_ts,) = landing.rows("raw_rental").agg(F.max("last_update")).first()
    return (
        rentals.withColumn(
            "last_update", greatest("last_update", timestamp_literal(max_ts))
        )
        if max_ts
        else rentals
    )


def with_timer_events(loans: DataFrame) -> DataFrame:
    """Union the rental stream with timer events: rows with only ``rental_id`` set, emitted when a timer fires."""
    event_time = _to_event_time("last_update")
    due_time = when(isnull("returned_on"), _to_event_time("overdue_on"))
    events = loans.withColumn("clock", event_time).withWatermark("clock", "0 seconds")
    # The timer watermark includes every row's event time, so it never lags the other watermark, even after a restart.
    timer_input = loans.withColumn(
        "alarm", greatest(due_time, event_time)
    ).withWatermark("alarm", "0 seconds")
    timers = (
        timer_input.filter(col("alarm").eqNullSafe(due_time))
        .groupBy("rental_id", "alarm")
        .count()
    )
    return events.drop("clock").unionByName(
        timers.select("rental_id"), allowMissingColumns=True
    )


def apply_overdue_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Raise, close or retract alerts for the rentals with a row or timer event in the batch."""
    # Consuming the batch commits the state store, so always read it once, even on replay.
    metrics = WriteMetrics(to_date(F.max("last_update")).alias("newest"))
    # A stateful stream's session disables adaptive query execution, which the joins and writes below depend on.
    batch = materialize(metrics.on(batch), reader=warehouse.spark)
    alerts = warehouse.table(ALERTS, cluster_by="rental_id")
    rental_state = LatestRows(
        warehouse, f"{ALERTS}_rentals", "rental_id", _LOAN_COLUMNS
    )
    if rental_state.table.has_load(batch_id):
        return
    changes = rental_state.news(batch.filter("raw_id IS NOT NULL"))
    if not alerts.has_load(batch_id):
        as_of = max(
            alerts.note("today") or "",
            (metrics.figures["newest"] or date.min).isoformat(),
        )
        ids = batch.select("rental_id").distinct()
        overdue = rental_state.with_news(changes, ids).filter(
            f"coalesce(returned_on, DATE '{as_of}') >= overdue_on"
        )
        status = "if(returned_on IS NULL, 'overdue', 'returned_late') AS status"
        alerts.replace_keys(
            ids,
            overdue.selectExpr("rental_id", *_LOAN_COLUMNS, status),
            batch_id,
            today=as_of,
        )
    rental_state.remember(changes, batch_id)


def overdue_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the stored alerts. Days overdue are computed on read, as of stream time, to avoid daily rewrites."""
    alerts = warehouse.table(ALERTS)
    days_overdue = f"datediff(coalesce(returned_on, DATE '{alerts.note('today')}'), overdue_on) + 1 AS days_overdue"
    return alerts.read().selectExpr("* EXCEPT (returned_on)", days_overdue)


def stream_overdue_rentals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain an alert for each rental, open or returned, that has exceeded its film's rental duration.

    An alert is raised once stream time reaches ``overdue_on``, even if the rental has no further updates. A late return
    closes it, and an on-time return or a correction retracts it. Rental terms come from a snapshot of inventory and
    films taken at stream startup. Rows with no matching inventory item or film raise no alert.
    """
    if unmet := {
        name: value
        for name, value in _REQUIRED_SETTINGS.items()
        if spark.conf.get(name).lower() != value
    }:
        raise RuntimeError(f"alarms need the settings {unmet}")
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    terms = warehouse.table("copy_terms", cluster_by="inventory_id")
    with working_files(spark):
        sync_table(
            terms,
            lookup(
                landing.copies(),
                landing.latest("raw_film", "rental_duration"),
                "film_id",
            ),
        )
    columns = (
        "customer_id",
        "inventory_id",
        "rental_date",
        "return_date",
        "last_update",
    )
    rentals = landing.stream("raw_rental", pace.files_per_batch, *columns)
    if not warehouse.table(ALERTS).exists():
        rentals = _with_backlog_event_time(rentals, landing, pace)
    overdue_on = expr("date_add(date(rental_date), rental_duration + 1)")
    loans = lookup(rentals, terms.read(), "inventory_id", "left").withColumns(
        {"overdue_on": overdue_on, "returned_on": to_date("return_date")}
    )
    with _use_rocksdb_state_store(spark):
        run_foreach_batch(
            with_timer_events(loans),
            partial(apply_overdue_batch, warehouse),
            warehouse,
            ALERTS,
            pace,
        )
    return overdue_alerts(warehouse)
