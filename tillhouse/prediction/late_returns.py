"""Predict the probability of a late return using features available at checkout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, to_date, when

from tillhouse.model.facts import with_lateness
from tillhouse.operators.joins import lookup
from tillhouse.prediction.logistic import fit_probability
from tillhouse.runtime import materialize
from tillhouse.sources.landing import Landing

# Smoothing pseudo-count: at this many returns, a customer's history has the same weight as the prior.
PRIOR_RETURNS = 4

# Outcomes of a returned rental, aggregated into customer history features.
OUTCOMES = {
    "past_returns": "1",
    "past_late": "is_late",
    "past_days_held": "log1p(greatest(rental_duration_actual, 0))",
    "past_term": "log1p(greatest(rental_duration, 0))",
}
CHECKOUT_FEATURES = {
    "term": "log1p(greatest(rental_duration, 0))",
    "hour": "hour(rental_date)",
}


def with_customer_history(rentals: DataFrame, as_of_col: str) -> DataFrame:
    """Add each customer's mean outcomes, smoothed towards 0, over rentals that ended before the ``as_of_col`` date.

    Outcomes are pre-aggregated by customer and day to limit skew: even the walk-in account has one row per day to sort.
    """
    end_date = to_date(greatest("rental_date", "return_date")).alias(as_of_col)
    outcomes = rentals.select(
        "customer_id",
        end_date,
        *(F.expr(expr).alias(name) for name, expr in OUTCOMES.items())
    )
    daily_totals = (
        outcomes.unionByName(
            rentals.select("customer_id", as_of_col), allowMissingColumns=True
        )
        .groupBy("customer_id", as_of_col)
        .agg(*(F.sum(name).alias(name) for name in OUTCOMES))
    )
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy(as_of_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_count = F.sum("past_returns").over(history_window) + PRIOR_RETURNS
    means = (
        coalesce(F.sum(name).over(history_window) / smoothed_count, lit(0.0)).alias(
            name
        )
        for name in OUTCOMES
    )
    return lookup(
        rentals,
        daily_totals.select("customer_id", as_of_col, *means),
        ("customer_id", as_of_col),
    )


def late_return_model(
    spark: SparkSession, source_dir: str, *, cutoff: date = date(2006, 1, 1)
) -> DataFrame:
    """Train on rentals returned before ``cutoff`` and score those rented and returned on or after it.

    Features are the rental term, the checkout hour and the customer's history up to the previous day. The output
    includes the actual ``is_late`` label for model evaluation.
    """
    landing = Landing(spark, source_dir)
    cutoff_date = lit(cutoff)
    rentals = landing.latest(
        "raw_rental", "customer_id", "inventory_id", "rental_date", "return_date"
    )
    returned = lookup(
        rentals.filter("return_date IS NOT NULL"),
        landing.film_copies("rental_duration"),
        "inventory_id",
    )
    is_training = to_date("return_date") < cutoff_date
    rental_day = to_date("rental_date")
    # A return can be dated before its rental, so cap the as-of date of training rows at the cutoff to prevent leakage.
    as_of_date = when(is_training, least(rental_day, cutoff_date)).otherwise(rental_day)
    enriched = with_customer_history(
        with_lateness(materialize(returned)).withColumn("known_on", as_of_date),
        "known_on",
    )
    examples = materialize(
        enriched.filter(is_training | (rental_day >= cutoff_date))
        .withColumns(
            {"is_past": is_training}
            | {name: F.expr(expr) for name, expr in CHECKOUT_FEATURES.items()}
        )
        .select("rental_id", "is_past", "is_late", *CHECKOUT_FEATURES, *OUTCOMES)
    )
    probability = fit_probability(
        examples.filter("is_past"), "is_late", [*CHECKOUT_FEATURES, *OUTCOMES]
    )
    return examples.filter("NOT is_past").select(
        "rental_id", "is_late", probability.alias("late_probability")
    )
