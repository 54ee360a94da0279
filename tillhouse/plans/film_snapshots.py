"""Sync film text from a source that provides only full snapshots and no delete events."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from tillhouse.operators.history import any_column_differs
from tillhouse.sources.folders import literal_glob
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

EXPORT_SCHEMA = "film_id bigint, title string, description string"
TEXTS = "exported_film_text"
CHANGE_LOG = "exported_film_changes"
TEXT_COLUMNS = ("title", "description")


def diff_snapshot(snapshot_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return film inserts and updates with their snapshot values, and deletes with their last stored values."""
    joined_df = snapshot_df.withColumn("is_exported", lit(True)).join(
        existing_df.select("film_id", struct(*TEXT_COLUMNS).alias("stored")),
        "film_id",
        "full",
    )
    change_type = (
        when(isnull("stored"), "insert")
        .when(isnull("is_exported"), "delete")
        .when(any_column_differs("stored", TEXT_COLUMNS), "update")
    )
    text_exprs = (
        expr(f"if(is_exported, {name}, stored.{name}) AS {name}")
        for name in TEXT_COLUMNS
    )
    return joined_df.select(
        "film_id", change_type.alias("change_type"), *text_exprs
    ).filter("change_type IS NOT NULL")


def _apply_last_sync(change_log: Table, text_table: Table) -> None:
    if (last_sync := change_log.last_load()) and not text_table.has_load(last_sync):
        changes_df = change_log.read().filter(col("sync_date") == last_sync.date())
        upserts_df = changes_df.filter("change_type != 'delete'").select(
            "film_id", *TEXT_COLUMNS
        )
        text_table.replace_keys(changes_df.select("film_id"), upserts_df, last_sync)


def run_film_sync(
    spark: SparkSession, export_dir: str, warehouse_dir: str, sync_date: date
) -> None:
    """Diff a full Parquet export against the film text table, then log and apply the changes.

    The change log acts as a write-ahead log, so reruns and failures never duplicate or lose a change.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_time = datetime.combine(sync_date, time())
    change_log = warehouse.table(CHANGE_LOG)
    text_table = warehouse.table(TEXTS, cluster_by="film_id")
    _apply_last_sync(change_log, text_table)
    if not change_log.has_load(run_time):
        snapshot_df = spark.read.schema(EXPORT_SCHEMA).parquet(
            literal_glob(str(export_dir))
        )
        changes_df = diff_snapshot(
            snapshot_df,
            text_table.read() if text_table.exists() else snapshot_df.limit(0),
        )
        change_log.append(
            changes_df.select(lit(sync_date).alias("sync_date"), "*"), run_time
        )
        _apply_last_sync(change_log, text_table)
