"""Aggregate measures shared by the sales reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from tillhouse.functions.money import ratio, rounded_mean, total


def rental_count() -> Column:
    return count("*").alias("rental_count")


def revenue() -> Column:
    return total("amount").alias("revenue")


def customer_count() -> Column:
    return count_distinct("customer_id").alias("customer_count")


def revenue_per_customer(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute overall ``customer_count``, ``revenue`` and ``arpu`` per group, plus rollups from the daily grain.

    Distinct counts and ratios are non-additive, so ``customer_days`` (summed daily distinct customers) and
    ``avg_daily_arpu`` (mean of rounded daily ARPU) differ from the overall values. One pass computes both grains.
    """
    grouped = sales.groupingSets(
        [[*group_cols], [*group_cols, "rental_day"]], *group_cols, "rental_day"
    )
    metrics = grouped.agg(customer_count(), revenue()).withColumn(
        "arpu", ratio("revenue", "customer_count")
    )
    is_daily = isnotnull("rental_day")
    return metrics.groupBy(*group_cols).agg(
        *(
            F.max(when(~is_daily, col(name))).alias(name)
            for name in ("customer_count", "revenue", "arpu")
        ),
        F.sum(when(is_daily, col("customer_count"))).alias("customer_days"),
        rounded_mean(when(is_daily, col("arpu"))).alias("avg_daily_arpu"),
    )
