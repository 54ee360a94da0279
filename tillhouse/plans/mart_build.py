"""Build six staging models and six incremental marts from the landing tables, preserving natural keys."""

from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import Period, sunday_week
from tillhouse.model.calendar import build_calendar
from tillhouse.model.dimensions import MART_HISTORY, with_inventory_count
from tillhouse.operators.history import Dimension
from tillhouse.operators.latest import LANDING_ORDER
from tillhouse.plans import YEARLY_RUNS
from tillhouse.plans.dimension_loads import merge_dimension
from tillhouse.plans.mart_facts import append_unseen_sales
from tillhouse.plans.mart_staging import (
    STAGING_MODELS,
    build_staging,
    filter_staged_after,
)
from tillhouse.quality.counts import row_counts
from tillhouse.runtime import run_concurrently, working_files
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

MART_CALENDAR = Period(date(2005, 1, 1), date(2007, 1, 1))

LAYERS = {
    "staging": STAGING_MODELS,
    "marts": ("dim_date", *(dimension.name for dimension in MART_HISTORY), "fact_sale"),
}
DIMENSION_MODELS = {
    MART_HISTORY.customer: "stg_customer",
    MART_HISTORY.staff: "stg_staff",
    MART_HISTORY.store: "stg_store",
    MART_HISTORY.product: "stg_film",
}


def build_marts(
    landing: Landing, warehouse: Warehouse, run_time: datetime, calendar: Period
) -> None:
    """Incrementally load the marts from the staging models, which must have been built for the same ``run_time``.

    Each mart processes the rows staged since its own last run, and reads only its range partitions for those keys.
    """
    if all(warehouse.table(name).has_load(run_time) for name in LAYERS["marts"]):
        return
    if stale_models := [
        name
        for name in LAYERS["staging"]
        if warehouse.table(name).last_load() != run_time
    ]:
        raise ValueError(f"not staged for {run_time}: {', '.join(stale_models)}")
    inventory = landing.copies()

    def read_increment(mart: str, model: str) -> DataFrame:
        return filter_staged_after(
            warehouse.read(model), warehouse.table(mart).last_load()
        )

    def load_dimension(dimension: Dimension) -> None:
        members = read_increment(dimension.name, DIMENSION_MODELS[dimension]).drop(
            *LANDING_ORDER
        )
        updates = (
            with_inventory_count(members, inventory)
            if dimension == MART_HISTORY.product
            else members
        )
        merge_dimension(
            warehouse,
            dimension,
            updates,
            run_time,
            ids=members.select(dimension.natural_key),
        )

    dates = build_calendar(warehouse.spark, calendar, week=sunday_week, holidays={})
    sales = warehouse.table("fact_sale", cluster_by="rental_id")
    payments = warehouse.table("stg_payment")
    rentals = read_increment("fact_sale", "stg_rental")
    films = warehouse.read("stg_film")
    run_concurrently(
        warehouse.spark,
        partial(
            append_unseen_sales, sales, rentals, payments, inventory, films, run_time
        ),
        partial(
            warehouse.table("dim_date").insert_missing, dates, "date_key", run_time
        ),
        *(partial(load_dimension, dimension) for dimension in MART_HISTORY),
    )


def run_mart_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    layers: Collection[str] = tuple(LAYERS),
    calendar: Period = MART_CALENDAR,
) -> None:
    """Run the ``staging`` layer, the ``marts`` layer or both, and record each model's row count in the load log.

    Models already loaded for this run are skipped, so reruns are idempotent, even after an interruption.
    """
    if not layers or not set(layers) <= set(LAYERS):
        raise ValueError(f"layers must be some of {', '.join(LAYERS)}")
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if "staging" in layers:
        build_staging(landing, warehouse, run_time)
    if "marts" in layers:
        with working_files(spark):
            build_marts(landing, warehouse, run_time, calendar)
    counts = {
        name: warehouse.table(name).note("row_count")
        for layer in layers
        for name in LAYERS[layer]
    }
    counts |= row_counts(
        {name: warehouse.read(name) for name, count in counts.items() if count is None}
    )
    for layer in layers:
        warehouse.record(
            layer, run_time, {name: counts[name] for name in LAYERS[layer]}
        )


def warehouse_mart_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Build staging and marts for each run time, and return each model's row count after each run."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_time in run_times:
        run_mart_build(spark, source_dir, warehouse.folder, run_time)
    counts = warehouse.load_log().filter("step IN ('staging', 'marts')")
    return counts.selectExpr(
        "date(run_time) AS run_date", "figure AS model", "bigint(value) AS row_count"
    )
