"""Validate source data against the column constraints declared in the source databases."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.dining import (
    INVOICE_STATUSES,
    LINE_STATUSES,
    ORDER_STATUSES,
    PAY_METHODS,
)
from tillhouse.functions.money import zero_if_null
from tillhouse.quality.counts import count_conditions
from tillhouse.sources.landing import Landing

# SQL LIKE pattern: a non-empty local part, '@', a non-empty domain, a dot and at least two more characters.
EMAIL_PATTERN = "%_@_%.__%"

RESULT_COLUMNS = ("rule_name", "checked_rows", "bad_rows")


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that violate each rule in one pass. As with a SQL CHECK constraint, a null result passes."""
    return count_conditions(
        df, {name: ~predicate for name, predicate in rules.items()}
    ).toDF(*RESULT_COLUMNS)


def check_unique(df: DataFrame, rule_name: str, value: Column) -> DataFrame:
    """Count the rows that share a non-null ``value`` with another row."""
    value_counts = df.groupBy(value.alias("value")).count()
    duplicate_count = expr("if(value IS NOT NULL AND count > 1, count, 0)")
    return value_counts.agg(
        lit(rule_name),
        zero_if_null(F.sum("count")),
        zero_if_null(F.sum(duplicate_count)),
    ).toDF(*RESULT_COLUMNS)


def _one_of(column: str, allowed_values: Sequence[str]) -> Column:
    return col(column).isin(*allowed_values)


def column_rule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of each declared rule: allowed values, ranges, non-blank text, email format and uniqueness."""
    landing = Landing(spark, source_dir)
    menu_rules = {
        "item_name": expr("trim(name) != ''"),
        "item_price": expr("price >= 0"),
    }
    line_rules = {
        "line_quantity": expr("quantity >= 1"),
        "line_price": expr("unit_price >= 0"),
        "line_status": _one_of("status", LINE_STATUSES),
    }
    order_rules = {
        "order_status": _one_of("status", ORDER_STATUSES),
        "invoice_status": _one_of("invoice_status", INVOICE_STATUSES),
        "pay_method": _one_of("pay_method", PAY_METHODS),
        "discount": expr("discount_pct BETWEEN 0 AND 100"),
    }
    stock_rules = {
        "stock_quantity": expr("if(doc_type = 'receipt', quantity > 0, quantity >= 0)")
    }
    orders = landing.latest(
        "raw_dining_order", "status", "invoice_status", "pay_method", "discount_pct"
    )
    checks = (
        check_rules(
            landing.latest("raw_customer", "email"),
            {"email": col("email").like(EMAIL_PATTERN)},
        ),
        check_unique(
            landing.rows("address"), "phone_unique", expr("if(phone = '', null, phone)")
        ),
        check_rules(landing.rows("menu_item"), menu_rules),
        check_rules(landing.rows("dining_line"), line_rules),
        check_rules(orders, order_rules),
        check_rules(landing.rows("stock_line"), stock_rules),
    )
    return reduce(DataFrame.union, checks).withColumn("passed", col("bad_rows") == 0)
