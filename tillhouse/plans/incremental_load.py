"""Incrementally load source changes since the last successful run."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.dates import timestamp_literal
from tillhouse.model import dimensions
from tillhouse.model.classes import ClassRule, by_percentile
from tillhouse.model.dimensions import FULL_HISTORY, DimensionSet
from tillhouse.model.facts import (
    NATURAL_IDS,
    PAYMENT_COLUMNS,
    RENTAL_COLUMNS,
    with_payments,
)
from tillhouse.operators.history import Dimension
from tillhouse.operators.latest import get_latest_referencing, get_latest_matching
from tillhouse.plans import YEARLY_RUNS
from tillhouse.plans.aggregate_loads import rebuild_basic_aggregates
from tillhouse.plans.calendar_loads import write_calendar_if_empty
from tillhouse.plans.dimension_loads import merge_customers, merge_dimension
from tillhouse.plans.fact_index import refresh_fact_index_if_exists
from tillhouse.plans.fact_loads import (
    LOAD_NOTE,
    StagedRentals,
    stage_rentals,
    upsert_fact,
)
from tillhouse.plans.watermarks import NEVER_LOADED, advance_watermarks, read_watermarks
from tillhouse.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    working_files,
)
from tillhouse.sources.landing import Landing, changed_at
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.warehouse import Warehouse


def run_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    history: DimensionSet = FULL_HISTORY,
    rule: ClassRule = by_percentile,
) -> None:
    """Merge the changes between each table's watermark and ``run_time`` into the star schema.

    Films and stores are compared in full, because their inventory and addresses can change without updating their own
    records. The same applies to customer addresses and classes. A rental is reloaded only when its own record changes;
    a payment alone doesn't trigger a reload. The ledgers are used to prune landed rental and payment files, and only
    monthly partitions with reloaded rentals are rewritten in the fact and its aggregates. Each table commits atomically
    and the watermarks advance last, so a failed run can be retried without data loss or duplicates.
    """
    landing = Landing(spark, source_dir).changed_by(run_time)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.table("fact_sale").note(LOAD_NOTE):
        raise ValueError(
            f"{warehouse.folder} is kept by arrival; start over with a full load to use watermarks"
        )
    watermarks = read_watermarks(warehouse)
    if min(watermarks.values()) >= run_time:
        return
    rental_ledger, payment_ledger = map_concurrently(
        spark,
        partial(Ledger.updated, landing, warehouse),
        ("raw_rental", "raw_payment"),
    )

    def get_watermark(table_name: str) -> datetime:
        """Return the effective watermark. A table can be ahead of its stored one if a run failed after loading it."""
        return max(
            watermarks[table_name],
            warehouse.table(table_name).last_load() or NEVER_LOADED,
        )

    def is_after_watermark(table_name: str) -> Column:
        return changed_at() > timestamp_literal(get_watermark(table_name))

    def build_change_filter(dimension: Dimension) -> Column | None:
        return (
            None
            if warehouse.table(dimension.name).is_blank()
            else is_after_watermark(dimension.name)
        )

    def merge(dimension: Dimension, staged_df: DataFrame) -> None:
        merge_dimension(warehouse, dimension, staged_df, run_time)

    def merge_changed_customers() -> None:
        merge_options = {
            "dimension": history.customer,
            "where": build_change_filter(history.customer),
        }
        merge_customers(
            landing, warehouse, run_time, rule, payments=payment_ledger, **merge_options
        )

    def stage_changed_rentals() -> StagedRentals:
        is_changed = is_after_watermark("fact_sale")
        recent_df = rental_ledger.since(get_watermark("fact_sale"))
        changed_df = materialize(
            get_latest_matching(
                recent_df,
                "rental_id",
                is_changed,
                RENTAL_COLUMNS,
                rivals=rental_ledger.since,
            )
        )
        payments_df = get_latest_referencing(
            payment_ledger.matching,
            "payment_id",
            changed_df.select("rental_id"),
            PAYMENT_COLUMNS,
        )
        return stage_rentals(with_payments(changed_df, payments_df))

    with working_files(spark):
        staged, *_ = run_concurrently(
            spark,
            stage_changed_rentals,
            merge_changed_customers,
            lambda: merge(
                history.staff,
                dimensions.staff_rows(
                    landing, where=build_change_filter(history.staff)
                ),
            ),
            lambda: merge(history.store, dimensions.store_rows(landing)),
            lambda: merge(history.product, dimensions.product_rows(landing)),
            lambda: write_calendar_if_empty(warehouse),
        )
        upsert_fact(landing, warehouse, staged, run_time)
    rebuild_basic_aggregates(warehouse)
    refresh_fact_index_if_exists(warehouse)
    advance_watermarks(warehouse, run_time)


def warehouse_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Run incremental loads in sequence and return the fact rows with their natural keys and load dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_time in run_times:
        run_incremental_load(spark, source_dir, warehouse.folder, run_time)
    return warehouse.read("fact_sale").select(
        "rental_id", *NATURAL_IDS, "return_date_key", "amount", "loaded_on"
    )
