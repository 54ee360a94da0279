"""Sales by customer class and by the customer's city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tillhouse.functions.dates import month_from_key, quarter_from_month, year_from_key
from tillhouse.functions.money import to_money, zero_if_null, percent, ratio, total
from tillhouse.model import aggregates
from tillhouse.model.classes import by_decile
from tillhouse.model.star import open_star
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n, with_global_aggregate, with_rank
from tillhouse.reports.measures import rental_count, revenue, revenue_per_customer


def _roll_up_customers(customer_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up customer totals. Expects one row per customer per group, so the row count is a distinct count."""
    totals = customer_totals.groupBy(*group_cols).agg(
        count("*").alias("customer_count"),
        F.sum("rental_count").alias("rental_count"),
        total("revenue").alias("revenue"),
    )
    return totals.withColumn("avg_amount", ratio("revenue", "rental_count"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's customer count and share of all customers."""
    classes = open_star(spark, data_dir).customer_classes().groupBy("customer_class")
    class_counts = with_global_aggregate(
        classes.agg(count("*").alias("member_count")),
        "customers",
        F.sum("member_count"),
    )
    return class_counts.select(
        "customer_class",
        "member_count",
        percent("member_count", "customers").alias("share_pct"),
    )


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize member count, renter count, rentals and revenue per customer class."""
    sales, classes = open_star(spark, data_dir).sales_and_classes()
    customer_totals = sales.groupBy("customer_id").agg(rental_count(), revenue())
    return (
        classes.join(customer_totals, "customer_id", "left")
        .groupBy("customer_class")
        .agg(
            count("*").alias("member_count"),
            count("rental_count").alias("renter_count"),
            zero_if_null(F.sum("rental_count")).alias("rental_count"),
            total("revenue").alias("revenue"),
        )
        .withColumn("avg_amount", expr("try_divide(double(revenue), rental_count)"))
    )


def class_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per customer class and month, with its share of the month and the class's quarterly total."""
    sales, classes = open_star(spark, data_dir).sales_and_classes()
    monthly_totals = sales.groupBy("customer_id", "year", "month").agg(
        rental_count(), revenue()
    )
    classified = lookup(monthly_totals, classes, "customer_id").withColumn(
        "quarter", quarter_from_month("month")
    )
    month_window = Window.partitionBy("year", "month")
    quarter_window = Window.partitionBy("customer_class", "year", "quarter")
    return _roll_up_customers(
        classified, "customer_class", "year", "month", "quarter"
    ).withColumns(
        {
            "share_pct": percent("revenue", F.sum("revenue").over(month_window)),
            "quarter_revenue": to_money(F.sum("revenue").over(quarter_window)),
        }
    )


def class_quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and rentals per decile class and quarter from the daily customer aggregate."""
    star = open_star(spark, data_dir)
    daily_totals = star.daily(
        "by_customer",
        lambda sales: aggregates.by_customer(sales, star.customer_classes(by_decile)),
    )
    return (
        daily_totals.withColumn("month", month_from_key("date_key"))
        .groupBy(
            year_from_key("date_key").alias("year"),
            quarter_from_month("month").alias("quarter"),
            "customer_class",
        )
        .agg(
            total("total_amount").alias("revenue"),
            F.sum("total_rentals").alias("rental_count"),
        )
    )


def region_customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by their number of distinct customers with at least one rental."""
    star = open_star(spark, data_dir)
    customer_totals = (
        star.sales()
        .groupBy("customer_id")
        .agg(rental_count(), revenue())
        .join(star.customers(), "customer_id")
    )
    return with_rank(
        _roll_up_customers(customer_totals, "country", "city"),
        "customer_count",
        "region_rank",
    )


def top_regions_by_customer_days(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """Return the top ``n`` cities by summed daily distinct customers, with average daily and overall ARPU."""
    star = open_star(spark, data_dir)
    regions = revenue_per_customer(
        lookup(star.sales(), star.customers(), "customer_id"), ("country", "city")
    )
    top_regions = top_n(regions, n, desc("customer_days"), "country", "city")
    return top_regions.select(
        "country",
        "city",
        "position",
        "customer_days",
        "revenue",
        "avg_daily_arpu",
        "arpu",
    )
