"""Reclaim storage left behind by repeated loads.

The library only deletes files that it wrote in the same run. Maintenance that runs after the loads in the same
application therefore frees everything they superseded. Files left by other runs are only reported, for the storage
administrator to delete.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, input_file_name, lit

from tillhouse.operators.latest import LANDING_ORDER
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.plans import YEARLY_RUNS
from tillhouse.runtime import map_concurrently, working_files
from tillhouse.sources.landing import Landing
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.tables import Load
from tillhouse.sources.warehouse import Warehouse, create_literal_df
from tillhouse.streaming.batches import LatestRows

LATEST_RENTALS = "latest_rentals"
STORAGE_SCHEMA = "table_name string, data_files bigint, unused_files bigint, unused_folders array<string>"


def merge_latest_rows(
    warehouse: Warehouse, name: str, landed: DataFrame, batch: Load, **options
) -> None:
    """Upsert a batch of landed rows into a table holding the latest row per key. The first column is the key."""
    latest_rows = LatestRows(warehouse, name, landed.columns[0], landed.columns)
    if not latest_rows.table.has_load(batch):
        with working_files(warehouse.spark):
            latest_rows.remember(latest_rows.news(landed), batch, **options)


def rentals_merged_by_range(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Upsert each rental's latest row, with its load date, into a table that is range-partitioned by id.

    Partitions split as they grow. Each load logs the number of rows rewritten and the resulting partition count.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(LATEST_RENTALS)

    def merge_batch(run_time: datetime) -> None:
        ledger = Ledger.updated(
            landing.extracted_before(run_time), warehouse, "raw_rental"
        )
        batch_df = ledger.changed_since(table.note("mark")).withColumn(
            "merged_on", lit(run_time.date())
        )
        metrics = WriteMetrics(count("*").alias("rows_written"))
        metadata = {"mark": ledger.mark, "figures": lambda: metrics.figures}
        merge_latest_rows(
            warehouse, LATEST_RENTALS, batch_df, run_time, tally=metrics, **metadata
        )
        warehouse.record(
            LATEST_RENTALS,
            run_time,
            table.note("figures") | {"ranges": len(table.part_stamps())},
        )

    for run_time in filterfalse(table.has_load, run_times):
        merge_batch(run_time)
    return table.read().drop("last_update", *LANDING_ORDER)


def describe_partitions(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> DataFrame:
    """Return row and file counts per month or range partition. Range partitions are named by their lower bound."""
    table = Warehouse(spark, warehouse_dir).table(table_name)
    df = table.read_parts(table.part_stamps(), "part").select(
        "part", input_file_name().alias("file")
    )
    return df.groupBy("part").agg(
        count("*").alias("row_count"), count_distinct("file").alias("data_files")
    )


def describe_storage(
    spark: SparkSession, warehouse_dir: str, keep_versions: int
) -> DataFrame:
    """Return each table's total and unused data file counts, and its unused directories.

    A file is unused if neither the current version nor the previous ``keep_versions`` versions reference it.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def describe_table(name: str) -> dict:
        table = warehouse.table(name)
        unused = table.unused_folders(keep_versions)
        counts = {
            "data_files": table.file_count(),
            "unused_files": sum(unused.values()),
        }
        return {"table_name": name, **counts, "unused_folders": list(unused)}

    return create_literal_df(
        spark,
        [describe_table(name) for name in warehouse.table_names()],
        STORAGE_SCHEMA,
    )


def maintain_warehouse(
    spark: SparkSession, warehouse_dir: str, keep_versions: int
) -> DataFrame:
    """Compact small files, expire old versions written by this run, and report the remaining unused files.

    The previous ``keep_versions`` versions are retained. No rows change and every table stays readable throughout, so
    it is safe to interrupt and rerun. Must not run concurrently with a load.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def maintain_table(name: str) -> None:
        table = warehouse.table(name)
        table.compact()
        table.expire(keep_versions)

    map_concurrently(spark, maintain_table, warehouse.table_names())
    return describe_storage(spark, warehouse_dir, keep_versions)
