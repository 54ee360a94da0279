"""Incrementally update the marts' six staging models from the files that have landed since their last build.

Transactions are staged as is, including duplicates, and master data is deduplicated to one row per key. Every row is
tagged with the run time that staged it, so the marts can read incrementally however many runs they are behind.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from tillhouse.model import staging
from tillhouse.model.staging import ADDRESS_COLUMNS
from tillhouse.operators.history import with_stored_row, any_column_differs
from tillhouse.operators.latest import LANDING_ORDER
from tillhouse.plans.upkeep import append_counted
from tillhouse.runtime import map_concurrently, materialize, working_files
from tillhouse.sources.landing import Landing
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

TRANSACTION_MODELS = {"stg_rental": "raw_rental", "stg_payment": "raw_payment"}
# Customers and films grow with the business. Staff and stores don't, so they are fully refreshed.
INCREMENTAL_MODELS = {
    "stg_customer": ("raw_customer", staging.stg_customer),
    "stg_film": ("raw_film", staging.stg_film),
}
FULL_REFRESH_MODELS = {"stg_staff": staging.stg_staff, "stg_store": staging.stg_store}
STAGING_MODELS = (*TRANSACTION_MODELS, *INCREMENTAL_MODELS, *FULL_REFRESH_MODELS)

# The run time in epoch microseconds. Spark can skip Parquet row groups on numeric columns, but not on TIMESTAMP_NTZ.
STAGED_AT_COLUMN = "staged_micros"


def _to_epoch_micros(run_time: datetime) -> Column:
    return lit((run_time - datetime(1970, 1, 1)) // timedelta(microseconds=1)).cast(
        "bigint"
    )


def _with_staged_at(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumn(STAGED_AT_COLUMN, _to_epoch_micros(run_time))


def filter_staged_after(df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Return the rows staged after ``run_time``, or all rows if it is None. Only footers are read from older files."""
    return (
        df
        if run_time is None
        else df.filter(col(STAGED_AT_COLUMN) > _to_epoch_micros(run_time))
    ).drop(STAGED_AT_COLUMN)


def _stage_transactions(table: Table, ledger: Ledger, run_time: datetime) -> None:
    """Append the landed rows that are missing from the table, preserving duplicates.

    Only new files are read, unless files were replaced (e.g. by compaction), which requires a full diff.
    """
    checkpoint = table.note("landed")
    if checkpoint and not ledger.still_has(checkpoint):
        new_rows = ledger.read().exceptAll(table.read().drop(STAGED_AT_COLUMN))
    else:
        new_rows = ledger.changed_since(checkpoint)
    append_counted(
        table, _with_staged_at(new_rows, run_time), run_time, landed=ledger.mark
    )


def _filter_new_or_updated(table: Table, incoming: DataFrame, key: str) -> DataFrame:
    """Return incoming rows that are new or were extracted after the staged row. Late files may hold older versions."""
    joined = with_stored_row(
        incoming, table.matching(incoming.select(key)).select(key, *LANDING_ORDER), key
    )
    is_newer = struct(*LANDING_ORDER) > col("stored").dropFields(key)
    return joined.filter(isnull("stored") | is_newer).drop("stored")


def _with_corrected_addresses(landing: Landing, members: DataFrame) -> DataFrame:
    """Return the staged members whose address was changed or deleted, with their address columns refreshed."""
    joined = landing.with_address(
        members.withColumn("stored", struct(*ADDRESS_COLUMNS)).drop(*ADDRESS_COLUMNS),
        *ADDRESS_COLUMNS
    )
    return joined.filter(any_column_differs("stored", ADDRESS_COLUMNS)).drop(
        "stored", STAGED_AT_COLUMN
    )


def _stage_members(
    landing: Landing, warehouse: Warehouse, name: str, run_time: datetime
) -> None:
    """Upsert members that have a newer row or a corrected address, rewriting only the affected range partitions.

    Falls back to a full refresh only if every landed file must be read anyway, or a previously staged file is missing.
    """
    source, model = INCREMENTAL_MODELS[name]
    key = SOURCE_TABLES[source].key
    ledger = Ledger.updated(landing, warehouse, source)
    table = warehouse.table(name, cluster_by=key)
    is_incremental = ledger.spares_files(table.note("landed"))
    incoming = model(
        landing.with_tables(
            **{
                source: ledger.changed_since(
                    table.note("landed") if is_incremental else None
                )
            }
        )
    )
    metadata = {
        "landed": ledger.mark,
        "addresses": (
            landing.edition("address") if "address_id" in incoming.columns else None
        ),
    }
    if not is_incremental:
        table.overwrite(_with_staged_at(incoming, run_time), run_time, **metadata)
        return
    upserts = _filter_new_or_updated(table, materialize(incoming), key)
    if metadata["addresses"] != table.note("addresses"):
        upserts = upserts.unionByName(
            _with_corrected_addresses(
                landing, table.read().join(upserts, key, "left_anti")
            )
        )
    table.merge(_with_staged_at(upserts, run_time), key, run_time, **metadata)


def build_staging(landing: Landing, warehouse: Warehouse, run_time: datetime) -> None:
    """Stage the rows extracted before ``run_time``. Late-arriving rows are staged by the next run."""
    visible_landing = landing.extracted_before(run_time).with_tables(
        address=landing.rows("address")
    )

    def build_model(name: str) -> None:
        table = warehouse.table(name)
        if table.has_load(run_time):
            return
        if name in FULL_REFRESH_MODELS:
            table.overwrite(
                _with_staged_at(FULL_REFRESH_MODELS[name](visible_landing), run_time),
                run_time,
            )
        elif name in INCREMENTAL_MODELS:
            _stage_members(visible_landing, warehouse, name, run_time)
        else:
            _stage_transactions(
                table,
                Ledger.updated(visible_landing, warehouse, TRANSACTION_MODELS[name]),
                run_time,
            )

    with working_files(warehouse.spark):
        map_concurrently(warehouse.spark, build_model, STAGING_MODELS)
