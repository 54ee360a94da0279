"""Load the sales fact table, its rejected records and the inventory coverage."""

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, when

from tillhouse.functions.dates import Period, timestamp_literal
from tillhouse.functions.money import MONEY_TYPE, total
from tillhouse.model.aggregates import SURROGATE_KEYS
from tillhouse.model.calendar import CALENDAR_PERIOD
from tillhouse.model.classes import ClassRule, by_percentile
from tillhouse.model.facts import (
    COVERAGE_PERIOD,
    DATE_KEYS,
    LOOKUPS,
    MEASURES,
    NATURAL_IDS,
    PAYMENT_COLUMNS,
    RENTAL_COLUMNS,
    STOCK_TABLE,
    Members,
    build_monthly_coverage,
    get_rentals_with_payments,
    join_at_payment_grain,
    with_date_keys,
    with_lateness,
    with_payments,
)
from tillhouse.model.star import SourceStar, StoredStar
from tillhouse.operators.ranking import number_rows
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.plans.dimension_loads import merge_all_dimensions, max_key_write_options
from tillhouse.plans.upkeep import sync_table
from tillhouse.quality.summaries import fact_metrics
from tillhouse.runtime import run_concurrently, materialize, working_files
from tillhouse.sources.landing import Landing
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Surrogate keys are assigned in this order to keep loads deterministic.
KEY_ORDER = ("rental_date_key", "rental_id")
# Fact table metadata keys: the source directory and, for arrival-based loads, the latest load number.
SOURCE_NOTE, LOAD_NOTE = "source_dir", "load_no"

# Metrics recorded by a full fact load, with their data types.
LOAD_METRICS = {
    "taken": "bigint",
    "unmatched": "bigint",
    "unmatched_amount": MONEY_TYPE,
    "row_count": "bigint",
    "revenue": MONEY_TYPE,
    "avg_days_held": "double",
    "late_count": "bigint",
    "unreturned_count": "bigint",
}


class StagedRentals(NamedTuple):
    """Materialized rentals with payments and date keys, plus the row count and total amount observed on write."""

    rows: DataFrame
    taken: int
    amount: Decimal


def _fact_table(warehouse: Warehouse) -> Table:
    return warehouse.table("fact_sale", partition_by="rental_month")


def fact_rows(sales_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build fact rows, without ``sale_key``, from rentals enriched with dimension keys and rental terms.

    Natural keys are stored alongside the surrogate keys, so most reports avoid shuffling the whole fact table to join
    a large dimension.
    """
    metadata_exprs = (
        f"DATE '{run_time.date()}' AS loaded_on",
        "int(rental_date_key div 100) AS rental_month",
    )
    return with_lateness(sales_df).selectExpr(
        "rental_id",
        *DATE_KEYS,
        *SURROGATE_KEYS,
        *NATURAL_IDS,
        *MEASURES,
        *metadata_exprs,
    )


def _build_matched_fact_rows(
    landing: Landing, warehouse: Warehouse, staged: StagedRentals, run_time: datetime
) -> DataFrame:
    return fact_rows(
        Members.of_warehouse(warehouse).match(staged.rows, landing.copies()), run_time
    )


def stage_rentals(rentals_df: DataFrame) -> StagedRentals:
    """Materialize rentals with their payments and date keys. This can run concurrently with the dimension loads."""
    metrics = WriteMetrics(count("*").alias("taken"), total("amount").alias("amount"))
    return StagedRentals(
        materialize(metrics.on(with_date_keys(rentals_df).drop("payment_date"))),
        **metrics.figures,
    )


def write_stocked_films(warehouse: Warehouse, inventory_df: DataFrame) -> None:
    """Sync the table of (film, store) pairs that have inventory."""
    film_stores_df = Members.of_warehouse(warehouse).stocked(
        inventory_df.select("film_id", "store_id").distinct()
    )
    sync_table(
        warehouse.table(STOCK_TABLE, cluster_by="film_id"),
        film_stores_df.select("film_id", "store_id"),
    )


def replace_fact(
    landing: Landing, warehouse: Warehouse, staged: StagedRentals, run_time: datetime
) -> int:
    """Overwrite the fact table from staged rentals, sync the stocked films and return the number of matched rentals.

    Summary metrics and the unmatched count and amount are derived from the write metrics and saved to the load log.
    """
    numbered_sales, _ = run_concurrently(
        warehouse.spark,
        lambda: number_rows(
            _build_matched_fact_rows(landing, warehouse, staged, run_time), *KEY_ORDER
        ),
        lambda: write_stocked_films(warehouse, landing.copies()),
    )
    fact_df = numbered_sales.rows.selectExpr(
        "position + 1 AS sale_key", "* EXCEPT (position)"
    )
    metrics = WriteMetrics(*fact_metrics())
    metadata = {"top_key": numbered_sales.count, SOURCE_NOTE: str(landing.folder)}
    _fact_table(warehouse).overwrite(
        fact_df, run_time, is_sorted=True, tally=metrics, **metadata
    )
    unmatched_metrics = {
        "unmatched": staged.taken - numbered_sales.count,
        "unmatched_amount": staged.amount - metrics.figures["revenue"],
    }
    warehouse.record(
        "fact_sale",
        run_time,
        {"taken": staged.taken} | unmatched_metrics | metrics.figures,
    )
    return numbered_sales.count


def upsert_fact(
    landing: Landing, warehouse: Warehouse, staged: StagedRentals, run_time: datetime
) -> None:
    """Upsert staged rentals into the fact table. Existing rentals keep their key; unmatched ones are only counted.

    Only the ranges covering the staged IDs are scanned, and only monthly partitions with replaced rows are rewritten.
    """
    fact = _fact_table(warehouse)
    if fact.has_load(run_time):
        return
    if fact.is_blank():
        replace_fact(landing, warehouse, staged, run_time)
        return
    rental_ids_df = staged.rows.select("rental_id")
    existing_df, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            fact.matching(rental_ids_df).select("rental_id", "rental_month", "sale_key")
        ),
        lambda: write_stocked_films(warehouse, landing.copies()),
    )
    matched_df = _build_matched_fact_rows(landing, warehouse, staged, run_time).join(
        existing_df.drop("rental_month"), "rental_id", "left"
    )
    # Sort new rentals first so their surrogate keys continue the existing sequence without gaps.
    numbered_sales = number_rows(matched_df, isnotnull("sale_key"), *KEY_ORDER)
    warehouse.record(
        "fact_sale",
        run_time,
        {"taken": staged.taken, "unmatched": staged.taken - numbered_sales.count},
    )
    sale_key_expr = (
        f"coalesce(sale_key, position + {fact.note('top_key') + 1}) AS sale_key"
    )
    upserts_df = numbered_sales.rows.selectExpr(
        sale_key_expr, "* EXCEPT (sale_key, position)"
    )
    replaced_keys_df = existing_df.drop("sale_key").join(
        numbered_sales.rows, "rental_id", "left_semi"
    )
    fact.replace_keys(
        replaced_keys_df,
        upserts_df,
        run_time,
        **max_key_write_options(fact, "sale_key"),
    )


def load_dimensions_and_fact(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    keep_unpaid: bool = True,
    rule: ClassRule = by_percentile,
) -> int:
    """Update the four dimensions, rebuild the fact table with their current keys and return its row count."""
    with working_files(warehouse.spark):
        staged, _ = run_concurrently(
            warehouse.spark,
            lambda: stage_rentals(
                get_rentals_with_payments(landing, keep_unpaid=keep_unpaid)
            ),
            lambda: merge_all_dimensions(landing, warehouse, run_time, rule),
        )
        return replace_fact(landing, warehouse, staged, run_time)


def load_fact_sale(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    keep_unpaid: bool = True,
) -> DataFrame:
    """Load the sales fact at rental grain and return it with dimension keys resolved to natural keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_dimensions_and_fact(
        Landing(spark, source_dir), warehouse, datetime.now(), keep_unpaid=keep_unpaid
    )
    fact_df = StoredStar(warehouse).with_natural_ids(warehouse.read("fact_sale"))
    return fact_df.select("sale_key", "rental_id", *NATURAL_IDS, *DATE_KEYS, *MEASURES)


def fact_load_figures(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales fact and return one row of write metrics covering staged, loaded and unmatched rentals."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_time = datetime.now()
    load_dimensions_and_fact(Landing(spark, source_dir), warehouse, run_time)
    return (
        warehouse.recorded("fact_sale", LOAD_METRICS)
        .filter(col("run_time") == timestamp_literal(run_time))
        .drop("run_time")
    )


def fact_sale_payment_grain(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Load the fact at payment grain, keeping sales whose rental, payment and any return date fall within ``calendar``."""
    landing = Landing(spark, source_dir)
    rentals_df = landing.latest("raw_rental", *RENTAL_COLUMNS).filter(
        calendar.holds("rental_date")
        & (isnull("return_date") | calendar.holds("return_date"))
    )
    payments_df = landing.latest("raw_payment", *PAYMENT_COLUMNS).filter(
        calendar.holds("payment_date")
    )
    sales_df = Members.of_source(landing).match(
        join_at_payment_grain(rentals_df, payments_df, keep_unpaid=False),
        landing.copies(),
    )
    date_keys = ("rental_date_key", "payment_date_key", "return_date_key")
    fact_df = with_date_keys(with_lateness(sales_df, unreturned_late_days=0)).select(
        "payment_id",
        "rental_id",
        *NATURAL_IDS,
        *date_keys,
        "amount",
        "late_days",
        "is_late",
    )
    return Warehouse(spark, warehouse_dir).replace("fact_sale_payment", fact_df)


def fact_sale_rejects(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write rentals excluded from the fact to the rejects table, with their failed lookups and payment amounts."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    foreign_keys = ("customer_id", "staff_id", "inventory_id")
    flagged_df = Members.of_source(landing).flag(
        landing.latest("raw_rental", *foreign_keys), landing.copies()
    )
    reasons = concat_ws(
        ",", *(when(~col(f"has_{name}"), name) for name in LOOKUPS)
    ).alias("reasons")
    rejected_df = flagged_df.select("rental_id", *foreign_keys, reasons).filter(
        "reasons != ''"
    )
    payments_df = landing.latest("raw_payment", "rental_id", "amount")
    rejects_table = warehouse.table("fact_sale_rejects")
    metrics = WriteMetrics(count("*").alias("unmatched"))
    rejects_table.overwrite(with_payments(rejected_df, payments_df), tally=metrics)
    warehouse.record("fact_sale_rejects", datetime.now(), metrics.figures)
    return rejects_table.read()


def load_fact_film_coverage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = COVERAGE_PERIOD,
) -> DataFrame:
    """Load the factless monthly snapshot of films stocked per store. Every inventory item counts in every month."""
    film_stores_df = SourceStar(Landing(spark, source_dir)).coverage(period)
    return Warehouse(spark, warehouse_dir).replace(
        "fact_film_coverage", build_monthly_coverage(film_stores_df, period)
    )
