"""Reconcile a warehouse with its sources. Failed checks are reported in the result rather than raised."""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from tillhouse.functions.dates import Period
from tillhouse.functions.money import to_money, total
from tillhouse.model.calendar import CALENDAR_PERIOD, DATE_ROLES
from tillhouse.model.dimensions import CUSTOMER, PRODUCT
from tillhouse.model.facts import Members, get_rentals_with_payments
from tillhouse.operators.joins import with_match_flag
from tillhouse.plans.full_load import ensure_loaded
from tillhouse.quality.counts import count_conditions
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

TOLERANCE = Decimal("0.01")

# Check name -> (expected metric, actual warehouse metric), in scorecard order.
SCORECARD = {
    "rentals": ("source_rentals", "sales"),
    "customers": ("source_customers", "customers"),
    "films": ("source_films", "films"),
    "revenue": ("source_revenue", "revenue"),
    "customer_keys": ("sales", "sales_with_customer"),
    "calendar": ("sales", "sales_with_day"),
}


def _source_metrics(landing: Landing) -> Iterator[DataFrame]:
    for entity in ("rental", "customer", "film"):
        yield landing.ids(f"raw_{entity}").selectExpr(f"count(*) AS source_{entity}s")
    yield landing.latest("raw_payment", "amount").agg(
        total("amount").alias("source_revenue")
    )


def _warehouse_metrics(warehouse: Warehouse) -> Iterator[DataFrame]:
    customers = warehouse.read(CUSTOMER.name)
    yield customers.selectExpr("count_if(is_current = 1) AS customers")
    yield warehouse.read(PRODUCT.name).selectExpr("count_if(is_current = 1) AS films")
    date_keys = warehouse.read("dim_date").selectExpr("date_key AS rental_date_key")
    sales = with_match_flag(
        warehouse.read("fact_sale"), customers, CUSTOMER.surrogate_key, "has_customer"
    )
    yield with_match_flag(sales, date_keys, "rental_date_key", "has_day").agg(
        count("*").alias("sales"),
        total("amount").alias("revenue"),
        count_if("has_customer").alias("sales_with_customer"),
        count_if("has_day").alias("sales_with_day"),
    )


def build_scorecard(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Return one row per reconciliation check. A check passes if expected and actual differ by less than a cent."""
    metric_dfs = chain(_source_metrics(landing), _warehouse_metrics(warehouse))
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    check_structs = (
        struct(
            lit(name), lit(position), to_money(F.max(expected)), to_money(F.max(actual))
        )
        for position, (name, (expected, actual)) in enumerate(
            SCORECARD.items(), start=1
        )
    )
    return (
        metrics.agg(array(*check_structs).alias("lines"))
        .select(inline("lines").alias("check_name", "position", "expected", "actual"))
        .withColumn("difference", to_money(expr("expected - actual")))
        .withColumn("passed", F.abs("difference") < TOLERANCE)
    )


def warehouse_scorecard(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the six pass/fail reconciliation checks, loading the warehouse first if it has no fact table."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_loaded(landing, warehouse)
    return build_scorecard(landing, warehouse)


def fact_integrity_checks(
    spark: SparkSession, source_dir: str, *, calendar: Period = CALENDAR_PERIOD
) -> DataFrame:
    """Count source rentals that would violate fact integrity: orphan keys, out-of-range dates and negative amounts.

    Unreturned rentals are also counted, for information only.
    """
    landing = Landing(spark, source_dir)
    fact = Members.of_source(landing).flag(
        get_rentals_with_payments(landing), landing.copies()
    )
    conditions = {
        **{
            f"orphan_{name}": expr(f"has_{name} IS NOT TRUE")
            for name in ("customer", "staff", "film", "store")
        },
        **{
            f"{role}_date_outside": ~calendar.holds(f"{role}_date")
            for role in DATE_ROLES
        },
        "negative_amount": col("amount") < 0,
        "unreturned": isnull("return_date"),
    }
    status_expr = "CASE WHEN name = 'unreturned' THEN 'info' WHEN hits = 0 THEN 'pass' ELSE 'fail' END AS status"
    return count_conditions(fact, conditions).selectExpr(
        "name AS check_name", "hits AS row_count", status_expr
    )
