"""Ingredient inventory: approved receipts add stock, and paid orders consume it according to recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, to_date

from tillhouse.dining.billing import billed_lines, paid_orders
from tillhouse.functions.money import zero_if_null, total
from tillhouse.operators.joins import lookup
from tillhouse.operators.timelines import with_running_total
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

QUANTITY_TYPE = "decimal(18,3)"
IS_APPROVED_RECEIPT = "doc_type = 'receipt' AND doc_status = 'approved'"
MOVEMENT_KEYS = ("ingredient_code", "doc_date")


def _recipes(landing: Landing) -> DataFrame:
    ingredients = landing.rows("menu_item").select("item_id", inline("recipe"))
    return ingredients.filter("ingredient_code IS NOT NULL").withColumnRenamed(
        "quantity", "per_portion"
    )


def _sold_lines(landing: Landing) -> DataFrame:
    return lookup(billed_lines(landing), paid_orders(landing), "order_id")


def _stock_movements(landing: Landing) -> DataFrame:
    """Return each ingredient's stock movements as a signed ``change``, timestamped by ``doc_date``."""
    received = (
        landing.rows("stock_line")
        .filter(IS_APPROVED_RECEIPT)
        .selectExpr(*MOVEMENT_KEYS, "quantity AS change")
    )
    consumed = lookup(
        _sold_lines(landing).filter("invoiced_at IS NOT NULL"),
        _recipes(landing),
        "item_id",
    )
    return received.union(
        consumed.selectExpr("ingredient_code", "invoiced_at", "-quantity * per_portion")
    )


def _bucket_movements_by_day(movements: DataFrame, stocktakes: DataFrame) -> DataFrame:
    """Round movement times to the previous or next midnight for pre-aggregation, unless that crosses a stocktake."""
    day = to_date("doc_date").alias("day")
    stocktake_bounds = stocktakes.groupBy("ingredient_code", day).agg(
        F.min("doc_date").alias("first_count"), F.max("doc_date").alias("last_count")
    )
    bucket_expr = """CASE WHEN first_count IS NULL OR doc_date <= first_count THEN to_timestamp_ntz(day)
                    WHEN doc_date > last_count THEN to_timestamp_ntz(day + 1) ELSE doc_date END AS doc_date"""
    with_bounds = lookup(
        movements.select("*", day), stocktake_bounds, ("ingredient_code", "day"), "left"
    )
    return with_bounds.selectExpr("ingredient_code", bucket_expr, "change")


def stock_receipt_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every goods receipt with its total recomputed from its lines. Lines with a null price contribute 0."""
    lines = Landing(spark, source_dir).rows("stock_line").filter("doc_type = 'receipt'")
    receipts = lines.groupBy("doc_id").agg(
        *(
            F.min(name).alias(name)
            for name in ("doc_date", "doc_status", "supplier_id")
        ),
        count("*").alias("line_count"),
        total(expr("quantity * unit_price")).alias("total_amount"),
    )
    return Warehouse(spark, warehouse_dir).replace("stock_receipt", receipts)


def stock_expected(
    spark: SparkSession, source_dir: str, *, branch_id: int | None = None
) -> DataFrame:
    """Compute the expected stock of every ingredient that is stocked or in a recipe, optionally filtered by branch."""
    landing = Landing(spark, source_dir)
    portions = (
        _sold_lines(landing).groupBy("item_id").agg(F.sum("quantity").alias("portions"))
    )
    consumed = lookup(_recipes(landing), portions, "item_id", "left")
    consumed = consumed.selectExpr(
        "ingredient_code", "portions * per_portion AS consumed"
    )
    stocked = landing.rows("stock_line")
    stocked = stocked.selectExpr(
        "ingredient_code",
        "branch_id",
        f"if({IS_APPROVED_RECEIPT}, quantity, null) AS received",
    )
    totals = (
        zero_if_null(F.sum(name)).cast(QUANTITY_TYPE).alias(name)
        for name in ("received", "consumed")
    )
    stock = (
        stocked.unionByName(consumed, allowMissingColumns=True)
        .groupBy("ingredient_code")
        .agg(F.min("branch_id").alias("branch_id"), *totals)
        .withColumn("expected_stock", expr("received - consumed").cast(QUANTITY_TYPE))
    )
    return stock if branch_id is None else stock.filter(col("branch_id") == branch_id)


def stocktake_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each counted quantity with the expected stock at that time. Stocktakes do not reset the stock level.

    Receipts, consumption and stocktakes form one timeline per ingredient, whose running total is read at each count.
    """
    landing = Landing(spark, source_dir)
    stocktakes = landing.rows("stock_line").filter("doc_type = 'stocktake'")
    timeline = (
        _bucket_movements_by_day(_stock_movements(landing), stocktakes)
        .unionByName(stocktakes.select(*MOVEMENT_KEYS), allowMissingColumns=True)
        .groupBy(*MOVEMENT_KEYS)
        .agg(F.sum("change").cast(QUANTITY_TYPE).alias("change"))
    )
    return lookup(
        stocktakes,
        with_running_total(timeline, *MOVEMENT_KEYS, "change", "level"),
        MOVEMENT_KEYS,
    ).select(
        "line_id",
        "doc_id",
        "doc_date",
        "ingredient_code",
        col("quantity").cast(QUANTITY_TYPE).alias("counted"),
        col("level").cast(QUANTITY_TYPE).alias("expected_stock"),
        expr("quantity - level").cast(QUANTITY_TYPE).alias("variance"),
    )
