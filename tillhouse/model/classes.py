"""Classify customers as Gold, Silver or Bronze under each of the three rules that the warehouses use.

A rule takes customers and the spend of all payers, and returns the customers with ``spend`` (0 if they have no
payments) and ``customer_class``. Payers with no matching customer still count towards the class thresholds.
"""

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillhouse.functions.money import to_money, zero_if_null, total
from tillhouse.operators.ranking import NumberedRows, number_rows
from tillhouse.sources.landing import Landing

ClassRule = Callable[[DataFrame, DataFrame], DataFrame]

# A warehouse stores each payer's spend in this table, so that any rule can be applied to it.
SPEND_TABLE = "payer_spend"
SPEND_COLUMNS = ("customer_id", "amount")

GOLD_QUANTILE = Decimal("0.9")
SILVER_QUANTILE = Decimal("0.7")
DECILES = 10
CENT = Decimal("0.01")


def aggregate_customer_spend(payments: DataFrame) -> DataFrame:
    """Sum spend per customer id, net of refunds. Expects one row per payment."""
    return payments.groupBy("customer_id").agg(total("amount").alias("spend"))


def payer_spend(landing: Landing) -> DataFrame:
    return aggregate_customer_spend(landing.latest("raw_payment", *SPEND_COLUMNS))


def _rank_by_spend(spend: DataFrame) -> NumberedRows:
    return number_rows(spend, desc("spend"), "customer_id")


def _with_spend(customers: DataFrame, payers: DataFrame) -> DataFrame:
    return customers.join(payers.drop("position"), "customer_id", "left").withColumn(
        "spend", to_money(zero_if_null("spend"))
    )


def _classify_by_thresholds(
    customers: DataFrame,
    payers: NumberedRows,
    gold: Decimal | None,
    silver: Decimal | None,
) -> DataFrame:
    class_expr = "CASE WHEN spend >= gold_from THEN 'Gold' WHEN spend >= silver_from THEN 'Silver' ELSE 'Bronze' END"
    return (
        _with_spend(customers, payers.rows)
        .withColumns(
            {"gold_from": to_money(lit(gold)), "silver_from": to_money(lit(silver))}
        )
        .withColumn("customer_class", expr(class_expr))
    )


def by_percentile(
    customers: DataFrame,
    spend: DataFrame,
    gold: Decimal = GOLD_QUANTILE,
    silver: Decimal = SILVER_QUANTILE,
) -> DataFrame:
    """Classify by exact, interpolated percentiles of spend, rounded to cents."""
    payers = number_rows(spend, "spend", "customer_id")
    thresholds = payers.percentiles("spend", (gold, silver))
    return _classify_by_thresholds(
        customers,
        payers,
        *(value and value.quantize(CENT, ROUND_HALF_UP) for value in thresholds),
    )


def by_threshold(
    customers: DataFrame, spend: DataFrame, gold: int = 1, silver: int = 3
) -> DataFrame:
    """Classify by the minimum spend in the top ``gold`` and ``silver`` deciles, so ties get the same class."""
    payers = _rank_by_spend(spend)
    positions = [payers.tile_end(decile, DECILES) - 1 for decile in (gold, silver)]
    thresholds = payers.values_at("spend", positions)
    return _classify_by_thresholds(
        customers, payers, *(thresholds.get(position) for position in positions)
    )


def by_decile(
    customers: DataFrame, spend: DataFrame, gold: int = 1, silver: int = 4
) -> DataFrame:
    """Classify by ``decile``, where 1 is the highest spend. Ties are broken by customer id."""
    payers = _rank_by_spend(spend)
    decile = col("decile")
    class_expr = (
        when(decile <= gold, "Gold")
        .when(decile <= silver, "Silver")
        .otherwise("Bronze")
    )
    ranked = payers.rows.withColumn("decile", payers.tile(DECILES))
    return _with_spend(customers, ranked).withColumn("customer_class", class_expr)


CLASS_RULES = {
    "decile": by_decile,
    "threshold": by_threshold,
    "percentile": by_percentile,
}


def classify(landing: Landing, rule: ClassRule) -> DataFrame:
    """Apply a classification rule to all source customers."""
    return rule(landing.ids("raw_customer"), payer_spend(landing))


def classify_customers_by_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign Gold at or above the 90th percentile of spend and Silver at or above the 70th."""
    return classify(Landing(spark, source_dir), by_percentile)


def classify_customers_by_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign Gold at or above the minimum spend of the top 10% of payers and Silver at or above that of the top 30%."""
    return classify(Landing(spark, source_dir), by_threshold)


def classify_customers_by_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign Gold to the top spend decile and Silver to the next three."""
    return classify(Landing(spark, source_dir), by_decile)


def approx_class_thresholds(
    spark: SparkSession, source_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate both thresholds with a mergeable sketch, avoiding a sort. Relative rank error is at most 1/``accuracy``."""
    quantiles = {"Gold": float(GOLD_QUANTILE), "Silver": float(SILVER_QUANTILE)}
    spend_stats = payer_spend(Landing(spark, source_dir)).agg(
        count("*").alias("payer_count"),
        percentile_approx("spend", list(quantiles.values()), accuracy).alias(
            "thresholds"
        ),
    )
    class_structs = (
        struct(
            lit(name).alias("customer_class"),
            lit(quantile).alias("quantile"),
            "payer_count",
            get("thresholds", index).alias("threshold"),
        )
        for index, (name, quantile) in enumerate(quantiles.items())
    )
    return spend_stats.select(inline(array(*class_structs)))
