"""Write source tables from small lists of Python rows. All names and addresses are synthetic."""

import os
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.session import small_session
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.warehouse import create_literal_df

DEFAULT_TIMESTAMP = datetime(2004, 1, 1)

# Default column values, which tests can override. Ids default to 1 (raw_id to the row number), other columns to null.
DEFAULTS = {
    "first_name": "Ada",
    "last_name": "Example",
    "username": "ada",
    "active": True,
    "address": "1 Test Lane",
    "district": "Centre",
    "phone": "000-1",
    "city": "Alpha",
    "country": "Northland",
    "title": "A Film",
    "language": "Plain",
    "categories": ["Caper"],
    "rental_duration": 3,
    "rental_rate": Decimal("2.00"),
    "replacement_cost": Decimal("20.00"),
    "amount": Decimal("1.00"),
    "rental_date": datetime(2005, 6, 1, 12),
    "payment_date": datetime(2005, 6, 1, 12),
    "ordered_at": datetime(2005, 6, 1, 12),
    "create_date": DEFAULT_TIMESTAMP,
    "last_update": DEFAULT_TIMESTAMP,
    "extracted_at": DEFAULT_TIMESTAMP,
}
MASTER_DATA_TABLES = (
    "raw_customer",
    "raw_staff",
    "raw_store",
    "raw_film",
    "inventory",
    "address",
)


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame like ``createDataFrame`` does, but without starting Python workers."""
    columns = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    small_session()
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_TABLES[name].schema))
    default_ids = {column: 1 for column in schema.names if column.endswith("_id")}
    return pa.Table.from_pylist(
        [default_ids | DEFAULTS | {"raw_id": n} | row for n, row in enumerate(rows, 1)],
        schema,
    )


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted master data tables get one default row; other omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        rows = tables.get(name, [{}] if name in MASTER_DATA_TABLES else [])
        pq.write_table(arrow_table(name, rows), source_dir / f"{name}.parquet")
    return str(source_dir)


def write_landing_batch(source_dir: Path, **tables: list[dict]) -> str:
    """Append a file to each given landing table and overwrite each given snapshot table.

    The first batch also writes one default row to each omitted master data table.
    """
    for name, rows in (
        tables
        if source_dir.exists()
        else dict.fromkeys(MASTER_DATA_TABLES, [{}]) | tables
    ).items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = (
            len(list(table_dir.iterdir())) if SOURCE_TABLES[name].is_landing else 0
        )
        pq.write_table(
            arrow_table(name, rows), table_dir / f"part-{part_number}.parquet"
        )
    return str(source_dir)


def corrupt_files(directory: Path, pattern: str) -> None:
    """Zero out matching files, preserving their sizes and timestamps, so that any job that rereads them fails."""
    for path in directory.glob(pattern):
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
