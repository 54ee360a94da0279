"""Rental operations reports: store traffic, unreturned rentals and late returns."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    datediff,
    dayofweek,
    desc,
    lit,
    month,
    to_date,
    year,
)

from tillhouse.functions.dates import Period, timestamp_literal
from tillhouse.functions.money import ratio
from tillhouse.model.facts import with_lateness
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n
from tillhouse.reports.measures import customer_count, rental_count
from tillhouse.sources.landing import Landing

REPORT_WEEK = Period(date(2005, 7, 11), date(2005, 7, 17))


def store_weekday_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals by the serving staff member's store, month and day of week (1 is Sunday)."""
    landing = Landing(spark, source_dir)
    rentals = landing.latest("raw_rental", "staff_id", "rental_date")
    daily_counts = rentals.groupBy(
        "staff_id", to_date("rental_date").alias("day")
    ).count()
    return (
        lookup(daily_counts, landing.branch_staff(), "staff_id")
        .groupBy(
            "store_id",
            year("day").alias("year"),
            month("day").alias("month"),
            dayofweek("day").alias("day_of_week"),
            date_format("day", "EEEE").alias("day_name"),
        )
        .agg(F.sum("count").alias("rental_count"))
    )


def unreturned_rentals(
    spark: SparkSession, source_dir: str, *, as_of: date = date(2006, 9, 1)
) -> DataFrame:
    """List unreturned rentals with the customer, the days held up to ``as_of`` and the lending store."""
    landing = Landing(spark, source_dir)
    rentals = landing.latest(
        "raw_rental",
        "customer_id",
        "staff_id",
        "inventory_id",
        "rental_date",
        "return_date",
    )
    unreturned = lookup(
        rentals.filter("return_date IS NULL"),
        landing.film_copies("title"),
        "inventory_id",
    )
    unreturned = lookup(unreturned, landing.latest("raw_staff", "store_id"), "staff_id")
    unreturned = lookup(
        unreturned, landing.names("raw_customer", "email"), "customer_id"
    )
    days_held = datediff(lit(as_of), "rental_date").alias("days_held")
    return unreturned.select(
        "rental_id",
        "customer_id",
        "full_name",
        "email",
        "title",
        "rental_date",
        days_held,
        "store_id",
    )


def late_returns_in_week(
    spark: SparkSession, source_dir: str, *, period: Period = REPORT_WEEK
) -> DataFrame:
    """List rentals made in ``period`` that were returned late, with the customer and the days late."""
    landing = Landing(spark, source_dir)
    date_cols = ("rental_date", "return_date")
    rentals = landing.latest(
        "raw_rental",
        "customer_id",
        "inventory_id",
        *date_cols,
        where=period.holds("rental_date"),
    )
    enriched = with_lateness(
        lookup(rentals, landing.film_copies("title", "rental_duration"), "inventory_id")
    )
    late_returns = lookup(
        enriched.filter("is_late = 1"), landing.names("raw_customer"), "customer_id"
    )
    duration_cols = (
        "rental_duration",
        col("rental_duration_actual").alias("days_held"),
        "late_days",
    )
    return late_returns.select(
        "rental_id", "customer_id", "full_name", "title", *date_cols, *duration_cols
    )


def hot_films(
    spark: SparkSession, source_dir: str, *, days: int = 30, n: int = 10
) -> DataFrame:
    """Return the ``n`` most rented films in a lookback window of ``days`` * 24 hours ending at the latest rental."""
    landing = Landing(spark, source_dir)
    lookback = timedelta(days=days)
    rental_date = col("rental_date")

    def get_max_rental_date(rentals: DataFrame) -> datetime | None:
        return rentals.agg(F.max(rental_date)).first()[0]

    def read_recent_rentals(max_date: datetime | None) -> DataFrame:
        is_recent = (
            rental_date >= timestamp_literal(max_date - lookback)
            if max_date
            else lit(False)
        )
        return landing.latest(
            "raw_rental", "inventory_id", "rental_date", where=is_recent
        )

    # The raw and deduplicated rows have the same max date, unless a correction has superseded it.
    rentals = read_recent_rentals(
        raw_max_date := get_max_rental_date(landing.rows("raw_rental"))
    )
    if (max_date := get_max_rental_date(rentals)) != raw_max_date:
        rentals = read_recent_rentals(
            max_date or get_max_rental_date(landing.latest("raw_rental", "rental_date"))
        )
    recent_rentals = lookup(rentals, landing.copies(), "inventory_id")
    films = (
        recent_rentals.groupBy("film_id")
        .agg(rental_count())
        .join(landing.latest("raw_film", "title", "rating"), "film_id")
    )
    top_films = top_n(films, n, desc("rental_count"), "film_id")
    return top_films.select("film_id", "position", "title", "rating", "rental_count")


def staff_customers_served(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each staff member's distinct customer count and average rentals per customer."""
    landing = Landing(spark, source_dir)
    staff_metrics = (
        landing.latest("raw_rental", "staff_id", "customer_id")
        .groupBy("staff_id")
        .agg(customer_count(), rental_count())
        .withColumn(
            "rentals_per_customer", ratio("rental_count", "customer_count", places=1)
        )
    )
    return landing.names("raw_staff", "store_id").join(staff_metrics, "staff_id")
