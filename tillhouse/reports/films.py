"""Sales by film and category. Films are grouped by main category; uncategorized films form their own group."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    isnull,
    lit,
    map_from_entries,
    pmod,
    rank,
    sequence,
    struct,
    try_element_at,
)

from tillhouse.functions.dates import Period
from tillhouse.functions.money import percent, ratio, total
from tillhouse.model import aggregates
from tillhouse.model.star import FILM_LABELS, open_star
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n, with_global_aggregate, with_rank
from tillhouse.reports import REPORT_PERIOD
from tillhouse.reports.measures import customer_count, rental_count, revenue
from tillhouse.runtime import repartition_for_fanout

STOCK_MONTH = Period.month_of(date(2005, 6, 1))
STORES_PER_BLOCK = 64


def film_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals per film and month, and rank those rows within each category and year."""
    star = open_star(spark, data_dir)
    monthly_counts = (
        star.sales().groupBy("year", "month", "film_id").agg(rental_count())
    )
    enriched = lookup(
        monthly_counts,
        star.films().select("film_id", "title", "category_name"),
        "film_id",
    )
    ranked = with_rank(
        enriched, "rental_count", "category_rank", within=("year", "category_name")
    )
    return ranked.select(
        "year",
        "month",
        "film_id",
        "title",
        "category_name",
        "rental_count",
        "category_rank",
    )


def top_films_by_rentals(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD, n: int = 10
) -> DataFrame:
    """Return the ``n`` most rented films in ``period``, using the daily film aggregate."""
    star = open_star(spark, data_dir)
    films = (
        star.daily("by_product", aggregates.by_product, period)
        .groupBy("film_id")
        .agg(
            F.sum("total_rentals").alias("rental_count"),
            total("total_amount").alias("revenue"),
        )
        .join(star.films(), "film_id")
    )
    top_films = top_n(films, n, desc("rental_count"), "film_id")
    return top_films.select(
        "film_id", "position", "title", "category_name", "rental_count", "revenue"
    )


def top_categories_by_revenue(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD, n: int = 5
) -> DataFrame:
    """Return the top ``n`` categories by revenue in ``period``, with their share of revenue across all categories."""
    categories = (
        open_star(spark, data_dir)
        .sales(period)
        .groupBy("category_name")
        .agg(revenue(), rental_count())
    )
    top_categories = top_n(
        with_global_aggregate(categories, "all_revenue", F.sum("revenue")),
        n,
        desc("revenue"),
        "category_name",
    )
    return top_categories.select(
        "category_name",
        "position",
        "revenue",
        "rental_count",
        ratio("revenue", "rental_count").alias("revenue_per_rental"),
        percent("revenue", "all_revenue").alias("share_pct"),
    )


def top_categories_from_aggregate(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD, n: int = 5
) -> DataFrame:
    """Return the top ``n`` categories by revenue in ``period``, using only the daily category aggregate."""
    daily_totals = open_star(spark, data_dir).daily(
        "by_category", aggregates.by_category, period
    )
    categories = daily_totals.groupBy("category_name").agg(
        total("total_amount").alias("revenue"),
        F.sum("total_rentals").alias("rental_count"),
    )
    return top_n(categories, n, desc("revenue"), "category_name")


def top_categories_by_customer_days(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories by summed distinct customers per day and store, with the overall distinct count."""
    sales = open_star(spark, data_dir).sales(period)
    daily_counts = sales.groupBy(
        "category_name", "customer_id", "rental_day", "store_id"
    ).agg(rental_count())
    categories = daily_counts.groupBy("category_name").agg(
        count("*").alias("customer_days"),
        customer_count(),
        F.sum("rental_count").alias("rental_count"),
    )
    top_categories = top_n(categories, n, desc("customer_days"), "category_name")
    return top_categories.select(
        "category_name", "position", "customer_days", "customer_count", "rental_count"
    )


def category_popularity(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return each year's top categories by distinct customers. Ties share a rank, so a year can exceed ``n`` rows."""
    sales = open_star(spark, data_dir).sales()
    categories = sales.groupBy("year", "category_name").agg(
        customer_count(), rental_count(), revenue()
    )
    year_rank = rank().over(Window.partitionBy("year").orderBy(desc("customer_count")))
    return categories.withColumn("year_rank", year_rank).filter(col("year_rank") <= n)


def category_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and rentals by year and category."""
    return (
        open_star(spark, data_dir)
        .sales()
        .groupBy("year", "category_name")
        .agg(revenue(), rental_count())
    )


def stocked_but_not_rented(
    spark: SparkSession, data_dir: str, *, period: Period = STOCK_MONTH
) -> DataFrame:
    """List the films each store stocked but did not rent out in ``period``, by anti-joining stock coverage to sales.

    Raises if a loaded warehouse's calendar doesn't cover the period, since those sales may be missing.
    """
    star = open_star(spark, data_dir)
    rented = star.sales(period).select("film_id", "store_id").distinct()
    unrented = star.coverage(period).join(rented, ["film_id", "store_id"], "left_anti")
    return lookup(unrented, star.films(), "film_id").select(
        "store_id", "film_id", "title", "category_name"
    )


def idle_films_by_store(
    spark: SparkSession, data_dir: str, *, idle_days: int = 30
) -> DataFrame:
    """List the films each store never rented out, or last rented more than ``idle_days`` before the latest sale overall.

    Most films are idle in most stores, so the result is far larger than its inputs. Stores are therefore hashed into
    blocks of bounded size that are exploded only at the end, so the result itself is never shuffled.
    """
    star = open_star(spark, data_dir)
    stores = star.stores()
    block_count = stores.count() // STORES_PER_BLOCK + 1
    block = pmod(F.hash("store_id"), lit(block_count)).alias("block")
    last_sales = (
        star.sales()
        .groupBy("film_id", "store_id")
        .agg(F.max("rental_day").alias("last_rented"))
    )
    last_sale = struct(
        "last_rented", datediff("as_of", "last_rented").alias("idle_days")
    )
    last_sales_by_block = (
        with_global_aggregate(last_sales, "as_of", F.max("last_rented"))
        .groupBy("film_id", block)
        .agg(
            map_from_entries(collect_list(struct("store_id", last_sale))).alias(
                "last_sales"
            )
        )
    )
    films = star.films().withColumn(
        "block", explode(sequence(lit(0), lit(block_count - 1)))
    )
    store_blocks = stores.groupBy(block).agg(
        collect_list("store_id").alias("store_ids")
    )
    return (
        repartition_for_fanout(
            lookup(
                films.join(last_sales_by_block, ["film_id", "block"], "left"),
                store_blocks,
                "block",
            )
        )
        .withColumn("store_id", explode("store_ids"))
        .withColumn("last_sale", try_element_at("last_sales", "store_id"))
        .filter(isnull("last_sale") | (col("last_sale.idle_days") > idle_days))
        .select("store_id", "film_id", *FILM_LABELS, "last_sale.*")
    )
