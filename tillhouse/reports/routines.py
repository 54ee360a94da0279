"""Stock and balance routines implemented as Spark SQL functions that any query can call with column arguments.

Spark inlines each call into the query plan as a join, so nothing runs per row or leaves the JVM.

    SELECT * FROM film_in_stock(1, 2)
    SELECT f.title, s.* FROM film f, LATERAL film_not_in_stock(f.film_id, 1) s
    SELECT rental_id, customer_balance(customer_id, rental_date) FROM rental WHERE NOT inventory_in_stock(inventory_id)
"""

import re
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull

from tillhouse.functions.money import MONEY_TYPE, to_money
from tillhouse.model.facts import with_lateness
from tillhouse.operators.joins import lookup, with_match_flag
from tillhouse.reports.accounts import LATE_FEE_PER_DAY
from tillhouse.runtime import materialize, repartition_for_fanout
from tillhouse.sources.landing import Landing
from tillhouse.sources.schemas import RENTAL_TABLES

# A customer's transactions are pre-aggregated at each of these granularities, and by exact timestamp.
_TIME_UNITS = ("YEAR", "DAY", "HOUR", "MINUTE", "SECOND")
# Customers with at most this many raw rental and payment rows are aggregated by exact timestamp only.
_HIGH_VOLUME_ROW_THRESHOLD = 512


def _build_time_index_sql(unit: str, timestamp_expr: str) -> str:
    return f"timestampdiff({unit}, TIMESTAMP_NTZ '0001-01-01', {timestamp_expr})"


def _build_time_buckets_sql(timestamp_expr: str) -> str:
    """Build SQL for a timestamp's bucket index (``step``) and parent bucket index (``within``) at each granularity."""
    bucket_indexes = (
        _build_time_index_sql(unit, timestamp_expr)
        for unit in (*_TIME_UNITS, "MICROSECOND")
    )
    bucket_structs = (
        f"struct({level} AS level, {parent_index} AS within, {bucket_index} AS step)"
        for level, (parent_index, bucket_index) in enumerate(
            pairwise(["0L", *bucket_indexes])
        )
    )
    return ", ".join(bucket_structs)


def _build_exact_time_bucket_sql(timestamp_expr: str) -> str:
    """Build SQL for the exact-timestamp bucket, which has its own level and no parent bucket."""
    return f"struct({len(_TIME_UNITS) + 1} AS level, 0L AS within, {_build_time_index_sql('MICROSECOND', timestamp_expr)} AS step)"


def _build_film_stock_routine(in_stock: bool) -> str:
    return f"""(film BIGINT, store BIGINT) RETURNS TABLE (inventory_id BIGINT, listed_count BIGINT)
        RETURN SELECT inventory_id, listed_count FROM routine_shelf
               WHERE film_id = film AND store_id = store AND in_stock = {in_stock}"""


# A balance sums the full years before the timestamp, then the full days of its year, and so on. Each call thus joins
# at most a few hundred buckets; joining all of a high-volume customer's transactions to each row would be quadratic.
ROUTINES = {
    "film_in_stock": _build_film_stock_routine(True),
    "film_not_in_stock": _build_film_stock_routine(False),
    "inventory_in_stock": """(copy BIGINT) RETURNS BOOLEAN
        RETURN (SELECT max(held_by) FROM open_loan WHERE inventory_id = copy) IS NULL""",
    "inventory_held_by_customer": """(copy BIGINT) RETURNS BIGINT
        RETURN (SELECT max(held_by) FROM open_loan WHERE inventory_id = copy)""",
    "customer_balance": f"""(customer BIGINT, moment TIMESTAMP_NTZ) RETURNS {MONEY_TYPE}
        RETURN coalesce((
            SELECT sum(sums.amount)
            FROM (SELECT who, inline(array({_build_time_buckets_sql("until")}, {_build_exact_time_bucket_sql("until")}))
                  FROM (SELECT customer AS who, moment AS until)) asked
                 JOIN routine_sums sums
                 ON sums.customer_id = asked.who AND sums.level = asked.level AND sums.within = asked.within
                    AND sums.step < asked.step + int(asked.level >= {len(_TIME_UNITS)})), 0)""",
}


def get_open_loans(landing: Landing) -> DataFrame:
    """Return the customer and rental date of the latest unreturned rental for each copy on loan."""
    rentals = landing.latest(
        "raw_rental", "inventory_id", "customer_id", "rental_date", "return_date"
    )
    latest_loan = expr("max(struct(rental_date, rental_id, customer_id)) AS loan")
    loans = (
        rentals.filter("return_date IS NULL").groupBy("inventory_id").agg(latest_loan)
    )
    return loans.selectExpr(
        "inventory_id", "loan.customer_id AS held_by", "loan.rental_date AS held_since"
    )


def _build_inventory_status(landing: Landing, loans: DataFrame) -> DataFrame:
    copies = (
        landing.copies()
        .join(loans, "inventory_id", "left")
        .withColumn("in_stock", isnull("held_since"))
    )
    group_cols = ["film_id", "store_id", "in_stock"]
    return lookup(
        copies,
        copies.groupBy(*group_cols).agg(count("*").alias("listed_count")),
        group_cols,
    )


def _find_high_volume_customers(landing: Landing) -> DataFrame:
    customer_ids = (
        landing.rows("raw_rental")
        .select("customer_id")
        .union(landing.rows("raw_payment").select("customer_id"))
    )
    return (
        customer_ids.groupBy("customer_id")
        .count()
        .filter(col("count") > _HIGH_VOLUME_ROW_THRESHOLD)
    )


def _aggregate_balance_changes(landing: Landing) -> DataFrame:
    """Sum charges minus payments per customer and timestamp, and at every granularity for high-volume customers."""
    rentals = landing.latest(
        "raw_rental", "customer_id", "inventory_id", "rental_date", "return_date"
    )
    priced_rentals = lookup(
        rentals, landing.film_copies("rental_rate", "rental_duration"), "inventory_id"
    )
    fee = to_money(col("rental_rate") + col("late_days") * LATE_FEE_PER_DAY)
    fees = with_lateness(priced_rentals, unreturned_late_days=0).select(
        "customer_id", "rental_date", fee
    )
    payments = landing.latest("raw_payment", "customer_id", "payment_date", "amount")
    transactions = fees.union(
        payments.select("customer_id", "payment_date", to_money(-col("amount")))
    )
    transactions = transactions.toDF("customer_id", "moment", "amount")
    flagged = with_match_flag(
        transactions, _find_high_volume_customers(landing), "customer_id", "is_busy"
    )
    buckets_expr = f"inline(if(is_busy, array({_build_time_buckets_sql('moment')}), array({_build_exact_time_bucket_sql('moment')})))"
    bucketed = repartition_for_fanout(flagged).selectExpr(
        "customer_id", buckets_expr, "amount"
    )
    return bucketed.groupBy("customer_id", "level", "within", "step").agg(
        F.sum("amount").alias("amount")
    )


def register_routines(
    landing: Landing,
    names: Iterable[str] = tuple(ROUTINES),
    loans: DataFrame | None = None,
) -> None:
    """Register routines and the ``open_loan`` view over the latest source rows for use in ``spark.sql``.

    ``film_in_stock(film, store)`` and ``film_not_in_stock(film, store)`` are table functions listing a film's copies
    at a store, with the copy count on each row. ``inventory_in_stock(copy)``, ``inventory_held_by_customer(copy)`` and
    ``customer_balance(customer, moment)`` are scalar. A null or unknown ID has no copies, is in stock, has no holder
    and has a balance of 0. Pass a materialized :func:`get_open_loans` result as ``loans`` to avoid recomputing it.
    """
    loans = loans or get_open_loans(landing)
    loans.createOrReplaceTempView("open_loan")
    _build_inventory_status(landing, loans).createOrReplaceTempView("routine_shelf")
    _aggregate_balance_changes(landing).createOrReplaceTempView("routine_sums")
    for name in names:
        landing.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{ROUTINES[name]}"
        )


def find_referenced_routines(statement: str) -> list[str]:
    return [
        name for name in ROUTINES if re.search(rf"\b{name}\b", statement, re.IGNORECASE)
    ]


def query_sources(spark: SparkSession, source_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the latest source rows, with the stock and balance routines registered.

    The tables are rental, payment, customer, staff, store, film, inventory and address. The routines are
    film_in_stock(film, store), film_not_in_stock(film, store), inventory_in_stock(copy),
    inventory_held_by_customer(copy) and customer_balance(customer, moment).
    """
    landing = Landing(spark, source_dir)
    for table in RENTAL_TABLES:
        df = (
            landing.latest(table.name) if table.is_landing else landing.rows(table.name)
        )
        df.createOrReplaceTempView(table.entity)
    register_routines(landing)
    return spark.sql(statement)


def sql_routine_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every copy using the SQL routines, with its holder and their balance immediately after renting it."""
    landing = Landing(spark, source_dir)
    loans = materialize(get_open_loans(landing))
    register_routines(landing, loans=loans)
    inventory_query = """
        SELECT inventory_id, film_id, store_id, inventory_in_stock(inventory_id) AS in_stock, listed_count,
               inventory_held_by_customer(inventory_id) AS held_by, held_since
        FROM (SELECT * FROM {pairs} p, LATERAL film_in_stock(p.film_id, p.store_id)
              UNION ALL
              SELECT * FROM {pairs} p, LATERAL film_not_in_stock(p.film_id, p.store_id))
             LEFT JOIN {loans} USING (inventory_id)"""
    film_store_pairs = landing.copies().select("film_id", "store_id").distinct()
    copies = materialize(
        spark.sql(inventory_query, pairs=film_store_pairs, loans=loans.drop("held_by"))
    )
    return copies.selectExpr(
        "*",
        "if(in_stock, null, customer_balance(held_by, held_since)) AS holder_balance",
    )
