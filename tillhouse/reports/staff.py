"""Sales by the staff member who handled the rental. Grouping by ID keeps staff with the same name separate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.functions.dates import month_from_key, year_from_key
from tillhouse.functions.money import percent, ratio, rounded_mean, total
from tillhouse.functions.text import store_name
from tillhouse.model import aggregates
from tillhouse.model.star import open_star
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n, with_global_aggregate
from tillhouse.reports.measures import customer_count, rental_count, revenue


def top_staff_by_revenue(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` staff members by all-time revenue, with their assigned store."""
    star = open_star(spark, data_dir)
    staff_totals = (
        star.sales()
        .groupBy("staff_id")
        .agg(rental_count(), revenue())
        .join(star.staff(), "staff_id")
    )
    top_staff = top_n(staff_totals, n, desc("revenue"), "staff_id")
    return top_staff.select(
        "staff_id", "position", "full_name", store_name(), "rental_count", "revenue"
    )


def staff_share_of_branch(
    spark: SparkSession, data_dir: str, *, years: int = 3
) -> DataFrame:
    """Compute each staff member's yearly revenue and share of their store's total for the last ``years`` years of sales."""
    star = open_star(spark, data_dir)
    yearly_totals = (
        star.sales()
        .groupBy("staff_id", "year")
        .agg(rental_count(), customer_count(), revenue())
    )
    recent_totals = with_global_aggregate(
        yearly_totals, "last_year", F.max("year")
    ).filter(col("year") > col("last_year") - years)
    share_pct = percent(
        "revenue", F.sum("revenue").over(Window.partitionBy("store_id", "year"))
    ).alias("share_pct")
    return lookup(recent_totals, star.staff(), "staff_id").select(
        "staff_id",
        "year",
        "full_name",
        "store_id",
        "rental_count",
        "customer_count",
        "revenue",
        share_pct,
    )


def staff_monthly_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily staff aggregate by month, with average daily and overall revenue per order (``arpo``)."""
    star = open_star(spark, data_dir)
    year_month_cols = year_from_key("date_key").alias("year"), month_from_key(
        "date_key"
    ).alias("month")
    monthly_totals = (
        star.daily("by_staff", aggregates.by_staff)
        .groupBy("staff_id", "store_id", *year_month_cols)
        .agg(
            F.sum("total_rentals").alias("rental_count"),
            total("total_amount").alias("revenue"),
            rounded_mean("arpo").alias("avg_daily_arpo"),
        )
        .withColumn("arpo", ratio("revenue", "rental_count"))
    )
    return lookup(monthly_totals, star.staff().drop("store_id"), "staff_id").select(
        "staff_id",
        "store_id",
        "year",
        "month",
        "full_name",
        "rental_count",
        "revenue",
        "avg_daily_arpo",
        "arpo",
    )
