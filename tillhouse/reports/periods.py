"""Sales over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    date_format,
    explode,
    expr,
    lit,
    when,
)

from tillhouse.functions.dates import Period
from tillhouse.functions.money import zero_if_null, total
from tillhouse.model.calendar import DATE_ROLES, register_date_views
from tillhouse.model.star import open_star
from tillhouse.reports import REPORT_PERIOD
from tillhouse.reports.measures import rental_count, revenue


def monthly_overview(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Summarize rentals, revenue, days held, and late and unreturned counts per month of ``period`` and for 'all' time."""
    sales = open_star(spark, data_dir).sales()
    daily_totals = sales.groupBy("rental_day").agg(
        rental_count(),
        revenue(),
        F.sum("is_returned").alias("returned"),
        F.sum("is_late").alias("late"),
        F.sum("rental_duration_actual").alias("days_held"),
    )
    month = when(
        col("rental_day").between(*period), date_format("rental_day", "yyyy-MM")
    )
    return (
        daily_totals.withColumn(
            "period", explode(array_compact(array(month, lit("all"))))
        )
        .groupBy("period")
        .agg(
            F.sum("rental_count").alias("rental_count"),
            total("revenue").alias("revenue"),
            expr("sum(rental_count - returned) AS unreturned_count"),
            F.sum("late").alias("late_count"),
            expr("try_divide(sum(days_held), sum(returned)) AS avg_days_held"),
        )
    )


def role_playing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by rental, return and payment month (yyyymm), using a role-playing date dimension.

    Missing dates and dates outside the calendar map to the unknown member, whose values are 0. The three roles
    are also registered as views.
    """
    star = open_star(spark, data_dir)
    sales = star.sales(payment_dates=True).select(
        "amount", *(f"{role}_date_key" for role in DATE_ROLES)
    )
    for role, date_dim in register_date_views(star.calendar()).items():
        # Safe to broadcast: the date dimension has one row per day regardless of sales volume.
        sales = sales.join(broadcast(date_dim), f"{role}_date_key", "left")
    month_cols = (
        zero_if_null(expr(f"{role}_year * 100 + {role}_month")).alias(f"{role}_month")
        for role in DATE_ROLES
    )
    is_weekend = zero_if_null("rental_is_weekend").alias("rental_is_weekend")
    return sales.groupBy(*month_cols, is_weekend).agg(
        rental_count(), total("amount").alias("total_amount")
    )
