"""Manage the control table of incremental load watermarks, which record the start time of the last successful run."""

from datetime import datetime

from tillhouse.model.dimensions import FULL_HISTORY
from tillhouse.sources.warehouse import Warehouse, create_literal_df

CONTROL_TABLE = "etl_control"
NEVER_LOADED = datetime(2000, 1, 1)
WATERMARKED_TABLES = (
    "dim_date",
    *(dimension.name for dimension in FULL_HISTORY),
    "fact_sale",
)


def _read_stored_watermarks(warehouse: Warehouse) -> dict[str, datetime]:
    table = warehouse.table(CONTROL_TABLE)
    return {} if table.is_blank() else dict(table.read().collect())


def _store(warehouse: Warehouse, watermarks: dict[str, datetime]) -> None:
    rows = [
        {"table_name": name, "last_run": watermark.isoformat()}
        for name, watermark in watermarks.items()
    ]
    schema = "table_name string, last_run timestamp_ntz"
    warehouse.table(CONTROL_TABLE).overwrite(
        create_literal_df(warehouse.spark, rows, schema)
    )


def read_watermarks(warehouse: Warehouse) -> dict[str, datetime]:
    """Return each warehouse table's watermark, first initializing any that are missing from the control table."""
    stored = _read_stored_watermarks(warehouse)
    watermarks = dict.fromkeys(WATERMARKED_TABLES, NEVER_LOADED) | stored
    if watermarks != stored:
        _store(warehouse, watermarks)
    return watermarks


def advance_watermarks(warehouse: Warehouse, run_start: datetime) -> None:
    """Mark a run as successful. Stores its start time, not its end time, so changes during the run are not missed."""
    _store(
        warehouse,
        _read_stored_watermarks(warehouse)
        | dict.fromkeys(WATERMARKED_TABLES, run_start),
    )
