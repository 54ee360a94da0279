"""Bucket the sources once so that later joins between rentals and payments need no shuffle.

The output is a regular source folder, so every report and full load can run on it. It contains only the latest row per
id, so it can't be used by jobs that replay history.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.facts import (
    PAYMENT_COLUMNS,
    get_rentals_with_payments,
    payment_totals,
)
from tillhouse.runtime import map_concurrently, new_scratch_path
from tillhouse.sources.buckets import write_bucketed
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import PAYMENT_TOTALS, Landing
from tillhouse.sources.schemas import RENTAL_TABLES, SourceTable

BUCKETED_TABLES = ("raw_rental", "raw_payment")


def bucket_sources(
    spark: SparkSession, source_dir: str, target_dir: str, *, buckets: int | None = None
) -> None:
    """Copy the latest source rows to a new folder, bucketing rentals and their payment totals identically.

    ``buckets`` defaults to the number of shuffle partitions. Payments are pre-aggregated per rental to avoid bucket
    skew. Each table is written atomically, and rerunning after an interruption writes only the missing tables.
    """
    landing = Landing(spark, source_dir)
    target = Folder(spark, target_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def copy_table(table: SourceTable) -> None:
        file_name = f"{table.name}.parquet"
        if not target.has(file_name):
            df = (
                landing.latest(table.name)
                if table.is_landing
                else landing.rows(table.name)
            )
            if table.name in BUCKETED_TABLES:
                write_bucketed(target, file_name, df, table.key, buckets)
            else:
                target.create_parquet(file_name, df)
        if table.name == "raw_payment" and not target.has(PAYMENT_TOTALS):
            payments = (
                Landing(spark, target_dir)
                .rows(table.name)
                .select(*PAYMENT_COLUMNS)
                .dropna(subset="rental_id")
            )
            write_bucketed(
                target, PAYMENT_TOTALS, payment_totals(payments), "rental_id", buckets
            )

    map_concurrently(spark, copy_table, RENTAL_TABLES)


def bucketed_paid_rentals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Bucket the sources, then join each rental to its amount and earliest payment date without a shuffle."""
    target_dir = target_dir or new_scratch_path(spark, "bucketed")
    bucket_sources(spark, source_dir, target_dir)
    return get_rentals_with_payments(Landing(spark, target_dir))
