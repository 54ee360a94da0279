"""Revenue reports computed directly from payments, including refunds and zero-amount payments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, desc, explode, lit, month, year

from tillhouse.functions.dates import Period
from tillhouse.functions.money import ratio, total
from tillhouse.functions.text import all_categories, full_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n
from tillhouse.runtime import materialize
from tillhouse.sources.landing import Landing

BUSINESS_DAY = date(2005, 7, 31)


def _payments(landing: Landing, day: date | None, *columns: str) -> DataFrame:
    return landing.latest(
        "raw_payment",
        *columns,
        where=Period(day, day).holds("payment_date") if day else None
    )


def _aggregate_revenue_by_rental(
    landing: Landing, rental_column: str, day: date | None = None
) -> DataFrame:
    """Return the total ``amount`` and ``payment_count`` per paid rental, limited to payments on ``day`` if set."""
    totals_df = (
        _payments(landing, day, "rental_id", "amount")
        .groupBy("rental_id")
        .agg(F.sum("amount").alias("amount"), count("*").alias("payment_count"))
    )
    if day:
        totals_df = materialize(totals_df)
    return landing.latest(
        "raw_rental", rental_column, among=totals_df if day else None
    ).join(totals_df, "rental_id")


def _aggregate_revenue_by_film(
    landing: Landing, *film_columns: str, day: date | None = None
) -> DataFrame:
    rentals_df = lookup(
        _aggregate_revenue_by_rental(landing, "inventory_id", day),
        landing.copies(),
        "inventory_id",
    )
    totals_df = rentals_df.groupBy("film_id").agg(
        count("*").alias("rental_count"), total("amount").alias("revenue")
    )
    return landing.latest("raw_film", *film_columns).join(totals_df, "film_id")


def _aggregate_by_category(films_df: DataFrame, *measures: Column) -> DataFrame:
    return (
        films_df.withColumn("category", explode(all_categories()))
        .groupBy("category")
        .agg(*measures)
    )


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total revenue by the store that owns the rented item, for stores with a complete address and a manager."""
    landing = Landing(spark, source_dir)
    rentals_df = lookup(
        _aggregate_revenue_by_rental(landing, "inventory_id"),
        landing.copies(),
        "inventory_id",
    )
    totals_df = rentals_df.groupBy("store_id").agg(total("amount").alias("total_sales"))
    stores_df = landing.latest("raw_store", "address_id", "manager_staff_id")
    locations_df = landing.with_address(
        stores_df, "city", "country", complete_only=True
    )
    joined_df = lookup(
        locations_df,
        landing.names("raw_staff").toDF("manager_staff_id", "manager"),
        "manager_staff_id",
    )
    labels_df = joined_df.select(
        "store_id", concat_ws(",", "city", "country").alias("store"), "manager"
    )
    return labels_df.join(totals_df, "store_id")


def sales_by_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per category. A film counts in each of its categories, so the sum can exceed total revenue."""
    films_df = _aggregate_revenue_by_film(Landing(spark, source_dir), "categories")
    return _aggregate_by_category(films_df, total("revenue").alias("total_sales"))


def top_films_by_revenue(
    spark: SparkSession, source_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` films by revenue, with revenue per paid rental."""
    films_df = _aggregate_revenue_by_film(
        Landing(spark, source_dir), "title", "rental_rate"
    )
    revenue_per_rental = ratio("revenue", "rental_count").alias("revenue_per_rental")
    top_df = top_n(films_df, n, desc("revenue"), "film_id")
    return top_df.select(
        "film_id",
        "position",
        "title",
        "rental_rate",
        "rental_count",
        "revenue",
        revenue_per_rental,
    )


def day_revenue_by_category(
    spark: SparkSession, source_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return one day's revenue and paid rental count per category. A film counts in each of its categories."""
    df = _aggregate_revenue_by_film(Landing(spark, source_dir), "categories", day=day)
    return _aggregate_by_category(
        df,
        total("revenue").alias("revenue"),
        F.sum("rental_count").alias("rental_count"),
    )


def day_revenue_by_store(
    spark: SparkSession, source_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return one day's revenue by the store of the staff member who took the payment, with or without a rental."""
    landing = Landing(spark, source_dir)
    payments_df = lookup(
        _payments(landing, day, "staff_id", "amount"),
        landing.branch_staff(),
        "staff_id",
    )
    return payments_df.groupBy("store_id", lit(day).alias("day")).agg(
        total("amount").alias("revenue"), count("*").alias("payment_count")
    )


def day_revenue_by_staff(
    spark: SparkSession, source_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return one day's revenue by the staff member who processed the rental, regardless of who took the payment."""
    landing = Landing(spark, source_dir)
    totals_df = (
        _aggregate_revenue_by_rental(landing, "staff_id", day)
        .groupBy("staff_id")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            total("amount").alias("revenue"),
        )
    )
    return (
        landing.names("raw_staff", "store_id")
        .withColumn("day", lit(day))
        .join(totals_df, "staff_id")
    )


def staff_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by payment month and the rental's staff member. A rental paid in two months counts in both."""
    landing = Landing(spark, source_dir)
    payments_df = (
        landing.latest("raw_payment", "rental_id", "amount", "payment_date")
        .groupBy(
            "rental_id",
            year("payment_date").alias("year"),
            month("payment_date").alias("month"),
        )
        .agg(F.sum("amount").alias("amount"))
    )
    monthly_df = (
        payments_df.join(landing.latest("raw_rental", "staff_id"), "rental_id")
        .groupBy("staff_id", "year", "month")
        .agg(count("*").alias("rental_count"), total("amount").alias("revenue"))
    )
    enriched_df = lookup(
        monthly_df, landing.branch_staff("first_name", "last_name"), "staff_id"
    )
    return enriched_df.select(
        "staff_id", "year", "month", full_name(), "store_id", "rental_count", "revenue"
    )
