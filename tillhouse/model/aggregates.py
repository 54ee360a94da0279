"""Daily sales aggregates.

The five basic tables have only additive measures, and the seven detailed tables also have distinct counts and
ratios. Each variant has its own table name, so no job changes the schema of another job's table:

- ``by_store`` and so on: basic, by surrogate keys, maintained by full and incremental loads;
- ``basic_by_store``: basic, by natural keys;
- ``detailed_by_store``: detailed, by natural keys.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillhouse.functions.dates import month_from_key, year_from_key
from tillhouse.functions.money import (
    to_money,
    zero_if_null,
    percent,
    ratio,
    rounded_mean,
    total,
)
from tillhouse.operators.joins import lookup

REGION_COLUMNS = ("city", "country")

# A sketch has at most 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


class DimensionKeys(NamedTuple):
    """Foreign key columns that link sales to their dimensions."""

    customer: str
    product: str
    store: str
    staff: str


NATURAL_KEYS = DimensionKeys("customer_id", "film_id", "store_id", "staff_id")
SURROGATE_KEYS = DimensionKeys("customer_key", "product_key", "store_key", "staff_key")

DETAILED_AGGREGATES = (
    "by_customer",
    "by_product",
    "by_store",
    "by_staff",
    "by_date",
    "by_category",
    "by_region",
)
# The basic aggregates that are rolled up from by_customer.
ROLLUP_AGGREGATES = ("by_store", "by_staff", "by_date")


def basic_table(name: str) -> str:
    return f"basic_{name}"


def detailed_table(name: str) -> str:
    return f"detailed_{name}"


def basic_grains(keys: DimensionKeys = NATURAL_KEYS) -> dict[str, tuple[str, ...]]:
    """Return the grouping columns of each basic aggregate, excluding the date key."""
    return {
        "by_customer": (keys.store, keys.customer, keys.staff),
        "by_product": (keys.store, keys.product),
        "by_store": (keys.store,),
        "by_staff": (keys.store, keys.staff),
        "by_date": (keys.store, keys.customer),
    }


def _late_count(name: str) -> Column:
    return F.sum("is_late").alias(name)


def _unreturned_count() -> Column:
    return expr("count_if(is_returned = 0) AS unreturned_count")


def _aggregate_daily(
    sales: DataFrame,
    grain: tuple[str, ...],
    *measures: Column,
    count: str = "total_rentals",
) -> DataFrame:
    grouped = sales.groupBy(col("rental_date_key").alias("date_key"), *grain)
    return grouped.agg(
        F.count("*").alias(count), total("amount").alias("total_amount"), *measures
    )


def build_basic_aggregate(
    name: str, source: DataFrame, keys: DimensionKeys
) -> DataFrame:
    """Build a basic aggregate from ``by_customer`` for ``ROLLUP_AGGREGATES``, and from sales otherwise.

    A rollup gives the same totals as aggregating the sales directly.
    """
    grain = basic_grains(keys)[name]
    if name in ROLLUP_AGGREGATES:
        sums = F.sum("rental_count").alias("rental_count"), total("total_amount").alias(
            "total_amount"
        )
        return source.groupBy("date_key", *grain).agg(*sums)
    return _aggregate_daily(
        source,
        grain,
        *([_late_count("late_count")] if name == "by_customer" else []),
        count="rental_count",
    )


def by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate by day, customer and store, with the ``customer_class`` from ``customers``."""
    late_days = zero_if_null(F.sum("late_days")).alias("total_late_days")
    daily = _aggregate_daily(
        sales,
        ("customer_id", "store_id"),
        _late_count("late_count"),
        _unreturned_count(),
        late_days,
    )
    grain = ["date_key", "customer_id", "store_id"]
    enriched = lookup(
        daily, customers.select("customer_id", "customer_class"), "customer_id"
    )
    return enriched.select(*grain, "customer_class", *daily.columns[len(grain) :])


def by_product(sales: DataFrame) -> DataFrame:
    """Aggregate by day, film and store, with the average duration in days of returned rentals."""
    avg_duration = rounded_mean("rental_duration_actual").alias("avg_duration_actual")
    return _aggregate_daily(
        sales, ("film_id", "store_id"), avg_duration, _late_count("late_count")
    )


def by_store(sales: DataFrame) -> DataFrame:
    """Aggregate by day and store, with the replacement cost of unreturned discs and revenue per customer (``arpu``)."""
    unreturned_cost = total(expr("if(is_returned = 0, replacement_cost, null)")).alias(
        "total_replacement_cost"
    )
    arpu = ratio(F.sum("amount"), count_distinct("customer_id")).alias("arpu")
    return _aggregate_daily(
        sales,
        ("store_id",),
        _late_count("total_late_count"),
        _unreturned_count(),
        unreturned_cost,
        arpu,
    )


def by_staff(sales: DataFrame) -> DataFrame:
    """Aggregate by day, staff member and store, with distinct customers and revenue per order (``arpo``)."""
    daily = _aggregate_daily(
        sales,
        ("staff_id", "store_id"),
        count_distinct("customer_id").alias("total_customers"),
    )
    return daily.withColumn("arpo", ratio("total_amount", "total_rentals"))


def by_date(sales: DataFrame) -> DataFrame:
    """Aggregate by day and store, with the late rate and the store's year-to-date revenue."""
    year = year_from_key("date_key")
    ytd_window = Window.partitionBy("store_id", year).orderBy("date_key")
    return _aggregate_daily(
        sales, ("store_id",), _late_count("total_late_count")
    ).select(
        "date_key",
        "store_id",
        year.alias("year"),
        month_from_key("date_key").alias("month_of_year"),
        "total_rentals",
        "total_amount",
        "total_late_count",
        percent("total_late_count", "total_rentals").alias("late_rate"),
        to_money(F.sum("total_amount").over(ytd_window)).alias("cumulative_amount"),
    )


def by_category(sales: DataFrame) -> DataFrame:
    """Aggregate by day, main category and store. ``sales`` must have a ``category_name`` column."""
    unique_customers = count_distinct("customer_id").alias("unique_customers")
    return _aggregate_daily(
        sales, ("category_name", "store_id"), unique_customers
    ).select(
        "date_key",
        "category_name",
        "store_id",
        "total_rentals",
        "unique_customers",
        "total_amount",
        ratio("total_amount", "total_rentals").alias("avg_amount_per_rental"),
        ratio("total_amount", "unique_customers").alias("arpu"),
    )


def by_region(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate by day and customer city, with the percentage of the city's ``customers`` who rented that day."""
    customer_regions = customers.select("customer_id", *REGION_COLUMNS)
    registered_counts = customer_regions.groupBy(*REGION_COLUMNS).agg(
        F.count("*").alias("registered")
    )
    active_count = count_distinct("customer_id").alias("total_customers")
    daily = _aggregate_daily(
        lookup(sales, customer_regions, "customer_id"), REGION_COLUMNS, active_count
    )
    return lookup(daily, registered_counts, REGION_COLUMNS, null_safe=True).select(
        "date_key",
        *REGION_COLUMNS,
        "total_customers",
        "total_rentals",
        "total_amount",
        ratio("total_amount", "total_customers").alias("arpu"),
        percent("total_customers", "registered").alias("active_rate"),
    )


def build_detailed_aggregates(
    sales: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Build the seven detailed aggregates, keyed by name. ``customers`` provides class, city and country."""
    return {
        "by_customer": by_customer(sales, customers),
        "by_product": by_product(sales),
        "by_store": by_store(sales),
        "by_staff": by_staff(sales),
        "by_date": by_date(sales),
        "by_category": by_category(sales),
        "by_region": by_region(sales, customers),
    }


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a customer HyperLogLog sketch per day, store and main category. Unlike distinct counts, these can be merged."""
    grouped = sales.groupBy(
        col("rental_date_key").alias("date_key"), "store_id", "category_name"
    )
    return grouped.agg(
        F.count("*").alias("rental_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per year and category, per year, per category and overall."""
    measures = F.sum("rental_count").alias("rental_count"), hll_union_agg(
        "customers"
    ).alias("customers")
    yearly = sketches.groupBy(
        year_from_key("date_key").alias("year"), "category_name"
    ).agg(*measures)
    cube = yearly.cube("year", "category_name").agg(
        *measures, grouping_id().cast("int").alias("level")
    )
    return cube.select(
        get(lit(["year_category", "year", "category", "all"]), "level").alias("level"),
        "year",
        "category_name",
        "rental_count",
        hll_sketch_estimate("customers").alias("customer_estimate"),
    )
