"""Inventory availability reports. A copy is on loan while any of its rentals has no return date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, struct

from tillhouse.sources.landing import Landing


def inventory_holders(
    spark: SparkSession,
    source_dir: str,
    *,
    film_id: int | None = None,
    store_id: int | None = None
) -> DataFrame:
    """List each copy's stock status and current holder, optionally filtered by film or store.

    If a copy has multiple open rentals, the latest one determines the holder.
    """
    landing = Landing(spark, source_dir)
    loans = (
        landing.latest(
            "raw_rental", "inventory_id", "customer_id", "rental_date", "return_date"
        )
        .filter("return_date IS NULL")
        .groupBy("inventory_id")
        .agg(
            count("*").alias("open_rentals"),
            max_by("customer_id", struct("rental_date", "rental_id")).alias("held_by"),
        )
    )
    copies = landing.copies()
    for col_name, filter_value in (("film_id", film_id), ("store_id", store_id)):
        if filter_value is not None:
            copies = copies.filter(col(col_name) == filter_value)
    return copies.join(loans, "inventory_id", "left").selectExpr(
        *copies.columns,
        "coalesce(open_rentals, 0) AS open_rentals",
        "open_rentals IS NULL AS in_stock",
        "held_by"
    )


def _build_inventory_status(landing: Landing) -> DataFrame:
    rentals = landing.latest("raw_rental", "inventory_id", "return_date")
    on_loan = (
        rentals.filter("return_date IS NULL")
        .select("inventory_id")
        .distinct()
        .withColumn("in_stock", lit(False))
    )
    return (
        landing.copies()
        .join(on_loan, "inventory_id", "left")
        .fillna({"in_stock": True})
    )


def film_stock_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count copies in stock and on loan for each film at each store that owns a copy."""
    return (
        _build_inventory_status(Landing(spark, source_dir))
        .groupBy("film_id", "store_id")
        .agg(count("*").alias("copies"), count_if("in_stock").alias("in_stock"))
        .withColumn("not_in_stock", expr("copies - in_stock"))
    )


def low_stock_films(
    spark: SparkSession, source_dir: str, *, at_most: int = 2
) -> DataFrame:
    """List films in the inventory with no more than ``at_most`` copies in stock across all stores."""
    landing = Landing(spark, source_dir)
    low_stock = (
        _build_inventory_status(landing)
        .groupBy("film_id")
        .agg(
            count("*").alias("copies"),
            expr("count_if(NOT in_stock) AS rented_out"),
            count_if("in_stock").alias("remaining"),
        )
        .filter(col("remaining") <= at_most)
    )
    return landing.latest("raw_film", "title", "rating").join(low_stock, "film_id")
