"""Reports on late returns and unreturned rentals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, when

from tillhouse.functions.money import (
    mean,
    to_money,
    percent,
    ratio,
    rounded_mean,
    total,
)
from tillhouse.functions.text import store_name
from tillhouse.model import aggregates
from tillhouse.model.star import open_star
from tillhouse.operators.ranking import with_global_aggregate
from tillhouse.reports.measures import rental_count

SHORT_TERM_DAYS = 3
MEDIUM_TERM_DAYS = 5


def _aggregate_late_return_rates(
    sales: DataFrame, group_col: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Compute late return rates per group over returned rentals; on-time returns count as 0 days late."""
    late_count = F.sum("is_late")
    base_aggs = (
        rental_count(),
        late_count.alias("late_count"),
        percent(late_count, count("*")).alias("late_pct"),
    )
    return (
        sales.filter("is_returned = 1").groupBy(group_col).agg(*base_aggs, *extra_aggs)
    )


def late_rate_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late return rates for short (up to 3 days), medium (up to 5) and long rental terms."""
    duration = col("rental_duration_expected")
    duration_group = (
        when(duration <= SHORT_TERM_DAYS, "short")
        .when(duration <= MEDIUM_TERM_DAYS, "medium")
        .otherwise("long")
    )
    return _aggregate_late_return_rates(
        open_star(spark, data_dir).sales(),
        duration_group.alias("duration_group"),
        rounded_mean("late_days", places=1).alias("avg_late_days"),
        F.max("late_days").alias("max_late_days"),
    )


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late return rates per main category."""
    rates = _aggregate_late_return_rates(
        open_star(spark, data_dir).sales(),
        "category_name",
        mean("late_days").alias("avg_late_days"),
    )
    return rates.withColumn("late_pct", col("late_pct").cast("decimal(5,2)"))


def unreturned_cost_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the replacement cost of unreturned rentals per store and category, aged as of the latest sale overall."""
    sales = open_star(spark, data_dir).sales()
    totals = sales.groupBy("store_id", "category_name").agg(
        expr("count_if(is_returned = 0) AS unreturned_count"),
        total(expr("if(is_returned = 0, replacement_cost, null)")).alias(
            "cost_at_risk"
        ),
        expr("min(if(is_returned = 0, rental_day, null)) AS first_rented"),
        F.max("rental_day").alias("last_sale"),
    )
    at_risk = with_global_aggregate(totals, "as_of", F.max("last_sale")).filter(
        "unreturned_count > 0"
    )
    return at_risk.select(
        "store_id",
        "category_name",
        "unreturned_count",
        "cost_at_risk",
        ratio("cost_at_risk", "unreturned_count").alias("avg_cost"),
        "first_rented",
        datediff("as_of", "first_rented").alias("longest_days"),
        to_money(F.sum("cost_at_risk").over(Window.partitionBy("store_id"))).alias(
            "store_cost_at_risk"
        ),
    )


def store_unreturned_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's unreturned rental count and replacement cost from the daily store aggregate."""
    daily_totals = open_star(spark, data_dir).daily("by_store", aggregates.by_store)
    return daily_totals.groupBy("store_id", store_name()).agg(
        F.sum("unreturned_count").alias("unreturned_count"),
        total("total_replacement_cost").alias("cost_at_risk"),
    )
