"""Row-level reconciliation of the sales fact table with its sources, to find mismatches even when totals agree."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tillhouse.functions.money import to_money, zero_if_null, total
from tillhouse.model.facts import DATE_KEYS, NATURAL_IDS
from tillhouse.model.star import SourceStar, StoredStar
from tillhouse.operators.checksums import find_checksum_mismatches
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.runtime import run_concurrently, materialize, working_files
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

FINDINGS_TABLE = "fact_sale_findings"
COMPARED_COLUMNS = (*NATURAL_IDS, *DATE_KEYS, "amount")


def _materialize_with_metrics(prefix: str, sales: DataFrame) -> tuple[DataFrame, dict]:
    write_metrics = WriteMetrics(
        count("*").alias(f"{prefix}_rows"), total("amount").alias(f"{prefix}_revenue")
    )
    return (
        materialize(write_metrics.on(sales.select("rental_id", *COMPARED_COLUMNS))),
        write_metrics.figures,
    )


def compare_sales(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per rental that is ``missing``, ``extra``, ``changed`` or ``repeated`` in the stored sales.

    ``difference`` is the source amount minus the total stored amount, so it sums to the overall revenue difference.
    """
    values = struct(*COMPARED_COLUMNS)
    agg_exprs = (
        F.max(values).alias("stored"),
        count("*").alias("copies"),
        to_money(F.sum("amount")).alias("stored_amount"),
    )
    joined = source.select("rental_id", values.alias("source")).join(
        stored.groupBy("rental_id").agg(*agg_exprs), "rental_id", "full"
    )
    finding = """CASE WHEN stored IS NULL THEN 'missing' WHEN source IS NULL THEN 'extra'
                      WHEN copies > 1 THEN 'repeated' WHEN source != stored THEN 'changed' END"""
    diff_exprs = (
        f"if(source.{name} <=> stored.{name}, null, '{name}')"
        for name in COMPARED_COLUMNS
    )
    mismatches = joined.withColumn("finding", expr(finding)).filter(
        "finding IS NOT NULL"
    )
    return mismatches.select(
        "rental_id",
        "finding",
        expr(
            f"if(finding = 'changed', concat_ws(',', {', '.join(diff_exprs)}), '') AS changed_columns"
        ),
        col("source.amount").alias("source_amount"),
        "stored_amount",
        to_money(zero_if_null("source.amount") - zero_if_null("stored_amount")).alias(
            "difference"
        ),
    )


def reconcile_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Compare the fact table with the source sales row by row, then write and return the mismatches.

    The fact's surrogate keys are resolved to natural keys. Checksums are compared first, so only rental id ranges
    that differ are joined. Row counts and revenue for both sides are recorded in the load log. Neither side is
    modified, and mismatches are reported rather than raised.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    findings_table = warehouse.table(FINDINGS_TABLE)
    write_metrics = WriteMetrics(
        count("*").alias("findings"), total("difference").alias("gap")
    )
    with working_files(spark):
        (source, source_metrics), (stored, stored_metrics) = run_concurrently(
            spark,
            lambda: _materialize_with_metrics(
                "source",
                SourceStar(Landing(spark, source_dir)).sales(payment_dates=True),
            ),
            lambda: _materialize_with_metrics(
                "stored",
                StoredStar(warehouse).with_natural_ids(warehouse.read("fact_sale")),
            ),
        )
        mismatches = find_checksum_mismatches(source, stored, "rental_id")
        findings_table.overwrite(
            compare_sales(mismatches.left, mismatches.right), tally=write_metrics
        )
        metrics = (
            source_metrics
            | stored_metrics
            | write_metrics.figures
            | {"differing_ranges": ",".join(map(str, mismatches.differing))}
        )
    warehouse.record("reconcile_rows", datetime.now(), metrics)
    return findings_table.read()
