"""Sales reports by the store that owns the inventory item. The previous month or year is the last one with sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, when

from tillhouse.functions.dates import year_from_key
from tillhouse.functions.money import to_money, zero_if_null, percent, total
from tillhouse.functions.text import store_name
from tillhouse.model import aggregates
from tillhouse.model.star import open_star
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_global_aggregate
from tillhouse.reports.measures import rental_count, revenue, revenue_per_customer

STORE_MONTH = ("store_id", "year", "month")


def _lag_by_store(column: Column | str, *period_columns: str) -> Column:
    return lag(column).over(Window.partitionBy("store_id").orderBy(*period_columns))


def _with_revenue_change(totals_df: DataFrame, *period_columns: str) -> DataFrame:
    """Add ``previous_revenue`` and ``change``. The change in a store's first period is measured from zero."""
    lagged_df = totals_df.withColumn(
        "previous_revenue", _lag_by_store("revenue", *period_columns)
    )
    return lagged_df.withColumn(
        "change", to_money(col("revenue") - zero_if_null("previous_revenue"))
    )


def store_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's yearly revenue and year-over-year change."""
    star = open_star(spark, data_dir)
    yearly_df = _with_revenue_change(
        star.sales().groupBy("store_id", "year").agg(revenue(), rental_count()), "year"
    )
    change_pct = percent("change", "previous_revenue").alias("change_pct")
    enriched_df = lookup(yearly_df, star.stores("city", "country"), "store_id")
    return enriched_df.select(
        "store_id",
        "year",
        "city",
        "country",
        "revenue",
        "rental_count",
        "change",
        change_pct,
    )


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's month-over-month revenue growth and trend (up, down or flat)."""
    monthly_df = (
        open_star(spark, data_dir)
        .sales()
        .groupBy(*STORE_MONTH)
        .agg(rental_count(), revenue())
    )
    return _with_revenue_change(monthly_df, "year", "month").withColumns(
        {
            "growth_pct": percent("change", "previous_revenue"),
            "trend": expr(
                "CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END"
            ),
        }
    )


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly revenue and rental count, with its city and the month name."""
    star = open_star(spark, data_dir)
    df = lookup(
        star.sales().groupBy(*STORE_MONTH).agg(revenue(), rental_count()),
        star.stores("city"),
        "store_id",
    )
    month_name = expr("date_format(make_date(year, month, 1), 'MMMM') AS month_name")
    return df.select(*STORE_MONTH, month_name, "city", "revenue", "rental_count")


def store_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's yearly revenue and rental count, rolled up from the daily store aggregate."""
    daily_df = open_star(spark, data_dir).daily("by_store", aggregates.by_store)
    yearly_df = daily_df.groupBy(
        "store_id", year_from_key("date_key").alias("year")
    ).agg(
        total("total_amount").alias("revenue"),
        F.sum("total_rentals").alias("rental_count"),
    )
    return yearly_df.select("store_id", "year", store_name(), "revenue", "rental_count")


def store_monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly revenue per customer (``arpu``), its change, and the average daily ARPU."""
    monthly_df = revenue_per_customer(open_star(spark, data_dir).sales(), STORE_MONTH)
    unrounded_arpu = expr("revenue / customer_count")
    arpu_change = to_money(
        unrounded_arpu - _lag_by_store(unrounded_arpu, "year", "month")
    ).alias("arpu_change")
    return monthly_df.select(
        *STORE_MONTH, "customer_count", "revenue", "arpu", arpu_change, "avg_daily_arpu"
    )


def store_churn_rate(
    spark: SparkSession, data_dir: str, *, idle_days: int = 30
) -> DataFrame:
    """Return the share of each store's customers inactive for over ``idle_days`` as of the chain's latest sale."""
    sales_df = open_star(spark, data_dir).sales()
    last_visits_df = sales_df.groupBy("store_id", "customer_id").agg(
        F.max("rental_day").alias("last_day")
    )
    daily_df = with_global_aggregate(
        last_visits_df.groupBy("store_id", "last_day").count(),
        "as_of",
        F.max("last_day"),
    )
    churned = when(datediff("as_of", "last_day") > idle_days, col("count")).otherwise(0)
    df = daily_df.groupBy("store_id").agg(
        F.sum("count").alias("customer_count"), F.sum(churned).alias("churned_count")
    )
    return df.withColumn("churn_pct", percent("churned_count", "customer_count"))
