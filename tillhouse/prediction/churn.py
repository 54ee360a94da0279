"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lit, to_date, when

from tillhouse.prediction.logistic import fit_probability
from tillhouse.runtime import materialize
from tillhouse.sources.landing import Landing

# Aggregates over a customer's prior rental days. ``ago`` is the number of days from the rental to the snapshot.
FEATURES = {
    "recency": "ln(min(ago))",
    "recency_squared": "pow(ln(min(ago)), 2)",
    "tenure": "ln(max(ago))",
    "visits": "ln(count(ago))",
    "visits_lately": "log1p(sum(exp(-ago / 30)))",
    "visits_this_season": "log1p(sum(exp(-ago / 120)))",
    "missed_visits": "log1p(min(ago) * count(ago) / (max(ago) - min(ago) + 30))",
}


def build_feature_snapshots(
    visits: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Compute features per customer and snapshot date from prior ``visits`` (``customer_id``, ``day``).

    The ``churned`` label is 1 if the customer has no visit on the snapshot date or in the next ``horizon_days`` days.
    """
    days_ago = datediff("snapshot", "day")
    features = (expr(agg_expr).alias(name) for name, agg_expr in FEATURES.items())
    return (
        visits.withColumn("snapshot", explode(lit(snapshot_dates)))
        .filter(days_ago >= -horizon_days)
        .withColumn("ago", when(days_ago > 0, days_ago))
        .groupBy("customer_id", "snapshot")
        .agg(expr("int(every(ago IS NOT NULL)) AS churned"), *features)
        .filter("recency IS NOT NULL")
    )


def customer_churn_model(
    spark: SparkSession,
    source_dir: str,
    *,
    idle_days: int = 30,
    training_periods: int = 4
) -> DataFrame:
    """Predict churn as of a cutoff ``idle_days`` before the latest rental, alongside the actual ``churned`` label.

    The model trains on snapshots at the start of each preceding period, whose labels are all known by the cutoff.
    """
    rentals = Landing(spark, source_dir).latest(
        "raw_rental", "customer_id", "rental_date"
    )
    visits = materialize(
        rentals.select("customer_id", to_date("rental_date").alias("day")).distinct()
    )
    cutoff = (visits.agg(F.max("day")).first()[0] or date.today()) - timedelta(
        days=idle_days
    )
    snapshot_dates = [
        cutoff - offset * timedelta(days=idle_days + 1)
        for offset in range(training_periods + 1)
    ]
    examples = materialize(build_feature_snapshots(visits, snapshot_dates, idle_days))
    is_training = col("snapshot") < cutoff
    probability = fit_probability(
        examples.filter(is_training), "churned", list(FEATURES)
    )
    return examples.filter(~is_training).select(
        "customer_id", "churned", probability.alias("churn_probability")
    )
