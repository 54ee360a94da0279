"""Single-row summary metrics that loads record for their output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tillhouse.functions.dates import date_key
from tillhouse.functions.money import mean, total
from tillhouse.model.calendar import build_calendar
from tillhouse.model.star import open_star
from tillhouse.sources.landing import Landing


def fact_metrics() -> list[Column]:
    """Return aggregate expressions for sales: row count, revenue, mean days held, and late and unreturned counts."""
    return [
        count("*").alias("row_count"),
        total("amount").alias("revenue"),
        mean("rental_duration_actual").alias("avg_days_held"),
        expr("count_if(is_late = 1) AS late_count"),
        expr("count_if(is_returned = 0) AS unreturned_count"),
    ]


def summarise_calendar(calendar: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return the calendar's date range and its counts of total, weekend, special and missing rental days."""
    rental_days = rentals.select(date_key("rental_date").alias("date_key")).distinct()
    days = calendar.filter("date_key > 0").join(rental_days, "date_key", "full")
    return days.selectExpr(
        "count(date) AS days",
        "min(date) AS first_day",
        "max(date) AS last_day",
        "count_if(is_weekend = 1) AS weekend_days",
        "count_if(is_special_day = 1) AS special_days",
        "count_if(date IS NULL) AS missing_rental_days",
    )


def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics recorded by every sales fact load, from either a warehouse or the source tables."""
    return open_star(spark, data_dir).sales().agg(*fact_metrics())


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the standard calendar's date range and its coverage of rental dates, as a pre-load check."""
    return summarise_calendar(
        build_calendar(spark),
        Landing(spark, source_dir).latest("raw_rental", "rental_date"),
    )
