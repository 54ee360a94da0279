"""Rebuild the whole star schema from the four source subsystems."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import UNKNOWN_DATE_KEY
from tillhouse.model.aggregates import (
    DETAILED_AGGREGATES,
    basic_grains,
    basic_table,
    detailed_table,
)
from tillhouse.model.calendar import CALENDAR_PERIOD, register_date_views
from tillhouse.model.classes import SPEND_TABLE, ClassRule, by_percentile
from tillhouse.model.dimensions import DIMENSION_SOURCES
from tillhouse.model.facts import STOCK_TABLE
from tillhouse.operators.joins import lookup
from tillhouse.plans.aggregate_loads import rebuild_basic_aggregates
from tillhouse.plans.calendar_loads import write_calendar
from tillhouse.plans.fact_index import refresh_fact_index_if_exists
from tillhouse.plans.fact_loads import SOURCE_NOTE, load_dimensions_and_fact
from tillhouse.plans.watermarks import CONTROL_TABLE, advance_watermarks
from tillhouse.quality.counts import (
    TOTALS_SCHEMA,
    CheckFailed,
    require_counts,
    row_counts,
    table_totals,
)
from tillhouse.reports.routines import register_routines, find_referenced_routines
from tillhouse.runtime import run_concurrently
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse, create_literal_df

DIMENSION_TABLES = tuple(DIMENSION_SOURCES)
STAR_TABLES = ("dim_date", *DIMENSION_TABLES, "fact_sale", *basic_grains())
DERIVED_TABLES = (
    *basic_grains(),
    *map(basic_table, basic_grains()),
    *map(detailed_table, DETAILED_AGGREGATES),
    "fact_film_coverage",
    STOCK_TABLE,
    SPEND_TABLE,
)


def clear_warehouse(warehouse: Warehouse) -> None:
    """Truncate the aggregates, fact and dimensions in that order, so a failure never leaves orphaned foreign keys.

    Watermarks are cleared first, as they would mark deleted rows as loaded. The date dimension keeps its unknown member.
    """
    existing_tables = warehouse.table_names()
    for name in (CONTROL_TABLE, *DERIVED_TABLES, "fact_sale", *DIMENSION_TABLES):
        if name in existing_tables:
            warehouse.table(name).truncate()
    calendar = warehouse.table("dim_date")
    if not calendar.is_blank():
        calendar.overwrite(calendar.read().filter(col("date_key") == UNKNOWN_DATE_KEY))


def register_views(
    warehouse: Warehouse, table_names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Register tables (default: all) and the three date views as temporary views, and return the tables.

    The ``by_customer`` view looks up ``customer_class`` in the dimension, because any load may overwrite a class.
    """
    tables = {
        name: warehouse.read(name) for name in table_names or warehouse.table_names()
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if "by_customer" in tables:
        classes_df = warehouse.read("dim_customer").select(
            "customer_key", "customer_class"
        )
        lookup(
            tables["by_customer"], classes_df, "customer_key", "left"
        ).createOrReplaceTempView("by_customer")
    if "dim_date" in tables:
        register_date_views(tables["dim_date"])
    return tables


def query_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    statement: str,
    *,
    source_dir: str | None = None,
) -> DataFrame:
    """Run a SQL statement over a warehouse's tables and its rental, return and payment date views.

    The statement may call the stock and balance routines of ``query_sources``. These need all inventory, rental and
    payment records, so they read the sources in ``source_dir``, which defaults to where the fact was loaded from.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    register_views(warehouse)
    source_dir = source_dir or warehouse.table("fact_sale").note(SOURCE_NOTE)
    if source_dir and (referenced_routines := find_referenced_routines(statement)):
        register_routines(Landing(spark, source_dir), referenced_routines)
    return spark.sql(statement)


def ensure_loaded(landing: Landing, warehouse: Warehouse) -> None:
    """Load the calendar, dimensions and fact unless the fact table already exists."""
    if not warehouse.table("fact_sale").exists():
        run_concurrently(
            warehouse.spark,
            lambda: load_dimensions_and_fact(landing, warehouse, datetime.now()),
            lambda: write_calendar(warehouse),
        )


def check_totals(totals: list[Row], expected_counts: dict[str, int]) -> dict[str, int]:
    """Return the written row counts. Raise if a count is unexpected or an aggregate doesn't reconcile with the fact."""
    counts = {row.table_name: row.row_count for row in totals}
    require_counts(counts, expected_counts)
    amounts = {
        row.table_name: row.total_amount
        for row in totals
        if row.total_amount is not None
    }
    if len(set(amounts.values())) > 1:
        raise CheckFailed(
            f"the fact and its aggregates differ in their amounts: {amounts}"
        )
    return counts


def run_full_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    rule: ClassRule = by_percentile,
) -> DataFrame:
    """Rebuild the calendar, dimensions, fact and aggregates from scratch. A failed run is safe to retry.

    Returns the row count and total amount of each written table. Raises on an unexpected row count.
    Subsequent incremental loads can resume from ``run_time``.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    clear_warehouse(warehouse)
    sale_count, member_counts, _ = run_concurrently(
        spark,
        lambda: load_dimensions_and_fact(landing, warehouse, run_time, rule=rule),
        lambda: row_counts(
            {name: landing.ids(source) for name, source in DIMENSION_SOURCES.items()}
        ),
        lambda: write_calendar(warehouse),
    )
    rebuild_basic_aggregates(warehouse)
    refresh_fact_index_if_exists(warehouse)
    totals = table_totals(register_views(warehouse, STAR_TABLES)).collect()
    counts = check_totals(
        totals,
        {
            "dim_date": CALENDAR_PERIOD.days + 1,
            "fact_sale": sale_count,
            **member_counts,
        },
    )
    warehouse.record("full_load", run_time, counts)
    advance_watermarks(warehouse, run_time)
    return create_literal_df(spark, [row.asDict() for row in totals], TOTALS_SCHEMA)


def warehouse_full_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a full load at the current time and return the row count and total amount of each written table."""
    return run_full_load(
        spark, source_dir, Warehouse(spark, warehouse_dir).folder, datetime.now()
    )
