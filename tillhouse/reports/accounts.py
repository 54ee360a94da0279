"""Customer account reports: payments, balances and charges."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.dates import Period, timestamp_literal
from tillhouse.functions.money import to_money, zero_if_null, total
from tillhouse.model.dimensions import FILM_TERMS
from tillhouse.model.facts import with_lateness
from tillhouse.operators.history import Dimension, build_versions_from_log
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ranking import with_global_aggregate
from tillhouse.operators.timelines import lookup_as_of
from tillhouse.runtime import materialize
from tillhouse.sources.landing import Landing

LATE_FEE_PER_DAY = Decimal("1.00")


def rewards_report(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = date(2005, 8, 15),
    min_purchases: int = 7,
    min_amount: Decimal = Decimal("20.00"),
) -> DataFrame:
    """Return customers with over ``min_purchases`` payments totalling over ``min_amount`` in the previous month."""
    if min_purchases <= 0 or min_amount <= 0:
        raise ValueError(
            "the minimum number of purchases and the minimum amount must be above zero"
        )
    landing = Landing(spark, source_dir)
    last_month = Period.month_of(as_of.replace(day=1) - timedelta(days=1))
    qualifying_totals = (
        landing.latest(
            "raw_payment",
            "customer_id",
            "amount",
            where=last_month.holds("payment_date"),
        )
        .groupBy("customer_id")
        .agg(count("*").alias("payment_count"), total("amount").alias("total_amount"))
        .filter(
            (col("payment_count") > min_purchases) & (col("total_amount") > min_amount)
        )
    )
    rewardees = landing.latest("raw_customer", "first_name", "last_name", "email").join(
        qualifying_totals, "customer_id"
    )
    return with_global_aggregate(rewardees, "rewardee_count", count("*"))


def customer_balance(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = datetime(2006, 6, 30, 23, 59, 59),
    charge_replacement: bool = False,
) -> DataFrame:
    """Return each customer's balance at ``as_of``: rental fees plus late fees minus payments.

    Late fees apply only to returned rentals, including those returned after ``as_of``. With ``charge_replacement``,
    a rental that was late by more than twice its rental duration also incurs the replacement cost.
    """
    landing = Landing(spark, source_dir)
    rentals = landing.latest(
        "raw_rental", "customer_id", "inventory_id", "rental_date", "return_date"
    )
    rentals = rentals.filter(col("rental_date") <= timestamp_literal(as_of))
    late_fee = col("late_days") * LATE_FEE_PER_DAY
    if charge_replacement:
        late_fee += expr("if(late_days > 2 * rental_duration, replacement_cost, 0)")
    fees = (
        with_lateness(lookup(rentals, landing.film_copies(*FILM_TERMS), "inventory_id"))
        .groupBy("customer_id")
        .agg(
            F.sum("rental_rate").alias("rental_fees"),
            F.sum(late_fee).alias("late_fees"),
        )
    )
    payments = (
        landing.latest("raw_payment", "customer_id", "amount", "payment_date")
        .filter(col("payment_date") <= timestamp_literal(as_of))
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("payments"))
    )
    return (
        landing.ids("raw_customer")
        .join(fees, "customer_id", "left")
        .join(payments, "customer_id", "left")
        .withColumns(
            {
                name: to_money(zero_if_null(name))
                for name in ("rental_fees", "late_fees", "payments")
            }
        )
        .withColumn("balance", to_money(expr("rental_fees + late_fees - payments")))
    )


def rental_price_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each rental with its film's terms as of the rental date, alongside the film's current rate.

    Terms are versioned by the source's ``last_update``. Rentals that predate the first version have null terms.
    """
    landing = Landing(spark, source_dir)
    raw_films = landing.rows("raw_film").withColumnRenamed("last_update", "valid_from")
    changes = latest_per_key(raw_films, ("film_id", "valid_from"), FILM_TERMS)
    history = materialize(
        build_versions_from_log(
            changes, Dimension("film_terms", "film_id", FILM_TERMS), "valid_from"
        )
    )
    current_rates = history.filter("is_current = 1").selectExpr(
        "film_id", "rental_rate AS current_rate"
    )
    inventory = lookup(landing.copies(), current_rates, "film_id", "left")
    rentals = lookup(
        landing.latest("raw_rental", "inventory_id", "rental_date"),
        inventory,
        "inventory_id",
        "left",
    )
    priced_rentals = lookup_as_of(
        rentals,
        history.select(*changes.columns),
        "film_id",
        "rental_date",
        "valid_from",
    )
    return priced_rentals.select(
        "rental_id", "film_id", "valid_from", *FILM_TERMS, "current_rate"
    )
