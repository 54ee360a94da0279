"""Maintain the customer history and film text tables from change streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.aggregates import REGION_COLUMNS
from tillhouse.operators.history import Dimension, build_versions_from_log
from tillhouse.operators.latest import LANDING_ORDER, latest_per_key
from tillhouse.runtime import materialize
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    CATCH_UP_TRIGGER,
    LatestRows,
    StreamTrigger,
    run_foreach_batch,
)

LIVE_CUSTOMER = Dimension(
    "live_dim_customer", "customer_id", tracked=REGION_COLUMNS, overwritten=("email",)
)
FILM_TEXT = "film_text"


def apply_customer_batch(
    landing: Landing, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Append a batch to the customer change log and rebuild the history of the affected customers.

    A late row can split or merge existing versions. That requires the intermediate rows, so the log retains them.
    """
    change_log = warehouse.table(f"{LIVE_CUSTOMER.name}_log", cluster_by="customer_id")
    history = warehouse.table(LIVE_CUSTOMER.name, cluster_by="customer_id")
    if not change_log.has_load(batch_id):
        enriched = landing.with_address(batch, *REGION_COLUMNS)
        change_log.append(
            enriched.select("customer_id", *LANDING_ORDER, *REGION_COLUMNS, "email"),
            batch_id,
        )
    if history.has_load(batch_id):
        return
    customer_ids = materialize(batch.select("customer_id").distinct())
    changes = change_log.matching(customer_ids)
    deduped = latest_per_key(
        changes,
        ("customer_id", "extracted_at"),
        (*REGION_COLUMNS, "email"),
        order=["raw_id"],
    )
    versions = build_versions_from_log(
        deduped, LIVE_CUSTOMER, "extracted_at"
    ).selectExpr(
        "customer_id",
        "extracted_at AS effective_from",
        "valid_to AS expires_at",
        "is_current",
        *REGION_COLUMNS,
        "email",
    )
    history.replace_keys(customer_ids, versions, batch_id)


def stream_dim_customer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain an SCD Type 2 customer dimension that tracks city and country and handles late-arriving rows.

    Versions are effective from their extraction time, and each takes the email from its latest row.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    customers = landing.stream(
        "raw_customer", pace.files_per_batch, "address_id", "email"
    )
    run_foreach_batch(
        customers,
        partial(apply_customer_batch, landing, warehouse),
        warehouse,
        LIVE_CUSTOMER.name,
        pace,
    )
    return warehouse.read(LIVE_CUSTOMER.name)


def apply_film_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Apply a batch of inserts, updates and deletes. Tombstones prevent older rows from restoring deleted films."""
    film_state = LatestRows(warehouse, f"{FILM_TEXT}_versions", "film_id")
    if film_state.table.has_load(batch_id):
        return
    changes = film_state.news(batch, "title", "description", "deleted_at")
    target = warehouse.table(FILM_TEXT, cluster_by="film_id")
    if not target.has_load(batch_id):
        upserts = changes.filter("deleted_at IS NULL").select(
            "film_id", "title", "description"
        )
        target.replace_keys(changes.select("film_id"), upserts, batch_id)
    film_state.remember(changes, batch_id)


def stream_film_text_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Keep a table of titles and descriptions in sync with the film catalog."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = Landing(spark, source_dir).stream(
        "raw_film", pace.files_per_batch, "title", "description", "deleted_at"
    )
    run_foreach_batch(
        changes, partial(apply_film_batch, warehouse), warehouse, FILM_TEXT, pace
    )
    return warehouse.read(FILM_TEXT)
