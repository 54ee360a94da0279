"""Build the strict warehouse in a single run: complete dimension rows, paid rentals, coverage and seven aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.functions.dates import UNKNOWN_DATE_KEY, Period, monday_week
from tillhouse.model import dimensions
from tillhouse.model.aggregates import detailed_table
from tillhouse.model.calendar import build_calendar, with_unknown_member
from tillhouse.model.classes import ClassRule, by_decile
from tillhouse.model.dimensions import PRODUCT, STAFF, STORE
from tillhouse.model.facts import (
    COVERAGE_PERIOD,
    STOCK_TABLE,
    build_monthly_coverage,
    get_rentals_with_payments,
)
from tillhouse.model.star import StoredStar
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import lookup
from tillhouse.plans.aggregate_loads import write_detailed_aggregates
from tillhouse.plans.dimension_loads import merge_customers, merge_dimension
from tillhouse.plans.fact_loads import StagedRentals, replace_fact, stage_rentals
from tillhouse.plans.full_load import DIMENSION_TABLES, clear_warehouse, register_views
from tillhouse.quality.counts import table_totals
from tillhouse.runtime import run_concurrently, working_files
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

STRICT_PERIOD = Period.years(2005, 2006)


def _stores_with_managers(landing: Landing) -> DataFrame:
    managers = landing.names("raw_staff").toDF("manager_staff_id", "manager_name")
    return lookup(
        dimensions.store_rows(landing, complete_only=True), managers, "manager_staff_id"
    )


def _stage_paid_rentals(landing: Landing, period: Period) -> StagedRentals:
    """Stage rentals made and first paid within the period. Return dates outside it map to the unknown date key."""
    paid_rentals = get_rentals_with_payments(landing, keep_unpaid=False).filter(
        period.holds("rental_date") & period.holds("payment_date")
    )
    return_key = when(period.holds("return_date"), col("return_date_key")).otherwise(
        UNKNOWN_DATE_KEY
    )
    staged = stage_rentals(paid_rentals)
    return staged._replace(rows=staged.rows.withColumn("return_date_key", return_key))


def run_one_shot_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    period: Period = STRICT_PERIOD,
    coverage_period: Period = COVERAGE_PERIOD,
    rule: ClassRule = by_decile,
) -> DataFrame:
    """Overwrite any existing warehouse with the strict one, and return each table's row count and total amount.

    Customers, staff and stores require a complete address, stores a manager, and films a language. A sale must have
    been made and first paid within ``period``, which is also the range of the date dimension. The seven aggregates are
    stored as ``detailed_by_store`` and so on, and reported without that prefix.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    clear_warehouse(warehouse)

    def load_dimension(dimension: Dimension, df: DataFrame) -> None:
        merge_dimension(warehouse, dimension, df, run_time)

    with working_files(spark):
        staged, *_ = run_concurrently(
            spark,
            lambda: _stage_paid_rentals(landing, period),
            lambda: merge_customers(
                landing, warehouse, run_time, rule, complete_only=True
            ),
            lambda: load_dimension(
                PRODUCT, dimensions.product_rows(landing, complete_only=True)
            ),
            lambda: load_dimension(
                STAFF, dimensions.staff_rows(landing, complete_only=True)
            ),
            lambda: load_dimension(STORE, _stores_with_managers(landing)),
            lambda: warehouse.replace(
                "dim_date",
                with_unknown_member(build_calendar(spark, period, week=monday_week)),
            ),
        )
        replace_fact(landing, warehouse, staged, run_time)
    aggregates, _ = run_concurrently(
        spark,
        lambda: write_detailed_aggregates(StoredStar(warehouse), warehouse),
        lambda: warehouse.replace(
            "fact_film_coverage",
            build_monthly_coverage(warehouse.read(STOCK_TABLE), coverage_period),
        ),
    )
    register_views(warehouse, [detailed_table(name) for name in aggregates])
    star_tables = register_views(
        warehouse, ("dim_date", *DIMENSION_TABLES, "fact_sale", "fact_film_coverage")
    )
    return table_totals(star_tables | aggregates)


def warehouse_one_shot_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the strict fourteen-table warehouse as of now, and return each table's row count and total amount."""
    return run_one_shot_build(
        spark, source_dir, Warehouse(spark, warehouse_dir).folder, datetime.now()
    )
