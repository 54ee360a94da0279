"""Detect duplicate customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillhouse.functions.text import normalize_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.landing import Landing


def _build_match_edges(customers: DataFrame, *match_keys: str) -> DataFrame:
    """Link each customer to the lowest id with the same match keys, so edges grow linearly with group size."""
    match_groups = customers.groupBy(*match_keys).agg(
        F.min("customer_id").alias("first_id"), count("*").alias("size")
    )
    return lookup(customers, match_groups.filter("size > 1"), match_keys).select(
        "customer_id", "first_id"
    )


def assign_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return the ``group_id`` (lowest customer id) and ``group_size`` of each customer's duplicate group.

    Accounts match on email, or on name and address, ignoring case and surrounding spaces. Matches are
    transitive.
    """
    normalized = customers.withColumns(
        {name: normalize_text(name) for name in ("first_name", "last_name", "email")}
    )
    edges = _build_match_edges(normalized.filter("email != ''"), "email").union(
        _build_match_edges(normalized, "address_id", "first_name", "last_name")
    )
    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    all_customers = customers.select("customer_id").join(
        components, "customer_id", "left"
    )
    grouped = all_customers.withColumn("group_id", coalesce("group_id", "customer_id"))
    return lookup(grouped, group_sizes, "group_id", "left").fillna({"group_size": 1})


def customer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group duplicate source accounts, which would otherwise inflate customer counts."""
    customers = Landing(spark, source_dir).latest(
        "raw_customer", "first_name", "last_name", "email", "address_id"
    )
    return assign_duplicate_groups(customers)
