"""Source system exports: JSON Lines files ingested into landing tables, and delimited film exports."""

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, from_json, lit, trunc

from tillhouse.runtime import map_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import FILE_STREAM_OPTIONS, Landing
from tillhouse.sources.schemas import RENTAL_TABLES, SourceTable
from tillhouse.sources.types import to_spark_schema

LANDING_TABLES = tuple(table for table in RENTAL_TABLES if table.is_landing)

# Spark's default format would truncate timestamps to milliseconds.
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Compress because JSON Lines repeats field names in every row. Compressed files aren't splittable, so cap their rows.
JSON_WRITE_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": 1 << 19}

# RFC 4180: quotes are doubled and backslashes are literal. An empty string is "" and null is an unquoted empty field.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Film export columns and their types in the inventory database.
FILM_EXPORT_COLUMNS = {
    "film_id": "BIGINT",
    "title": "VARCHAR(255)",
    "description": "TEXT",
    "release_year": "YEAR",
    "language": "CHAR(20)",
    "rental_duration": "TINYINT UNSIGNED",
    "rental_rate": "DECIMAL(4,2)",
    "length": "SMALLINT UNSIGNED",
    "replacement_cost": "DECIMAL(5,2)",
    "rating": "ENUM",
    "special_features": "SET",
    "categories": "JSON",
    "last_update": "TIMESTAMP",
    "deleted_at": "DATETIME",
    "extracted_at": "DATETIME",
    "raw_id": "BIGINT",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write CSV files that round-trip losslessly through :func:`read_delimited`."""
    df.write.options(**CSV_DIALECT, **TIMESTAMP_FORMAT_OPTIONS).csv(path)


def read_delimited(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read CSV files using the source database types in ``column_types``. Fail on an invalid header or value."""
    # By default Spark also reads "" as null. A random null marker keeps empty strings distinct from nulls.
    options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(to_spark_schema(column_types))
        .options(**CSV_DIALECT, **options)
        .csv(path)
    )


def read_film_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw film records from delimited exports, parsing ``categories`` back into an array."""
    return read_delimited(spark, path, FILM_EXPORT_COLUMNS).withColumn(
        "categories", from_json("categories", "array<string>")
    )


def append_json_export(df: DataFrame, path: str) -> None:
    """Append compressed JSON Lines, partitioned by extraction month, that :func:`land_exports` ingests losslessly."""
    out_df = df.withColumn("month", trunc("extracted_at", "month")).hint(
        "rebalance", "month"
    )
    out_df.write.mode("append").partitionBy("month").options(
        **JSON_WRITE_OPTIONS, **TIMESTAMP_FORMAT_OPTIONS
    ).json(path)


def land_exports(
    spark: SparkSession,
    export_dir: str,
    landing_dir: str,
    tables: Iterable[SourceTable] = LANDING_TABLES,
) -> None:
    """Append the new JSON Lines files under ``<export_dir>/<table>`` to ``<landing_dir>/<subsystem>/<table>``.

    The streaming checkpoint tracks processed files and the sink exposes only committed batches, so each file is
    ingested exactly once even if a sync is interrupted. A malformed record fails the sync instead of loading as nulls.
    """

    def ingest_table(table: SourceTable) -> None:
        reader = spark.readStream.schema(table.schema).options(
            **FILE_STREAM_OPTIONS, mode="FAILFAST"
        )
        writer = (
            reader.json(f"{export_dir}/{table.name}")
            .writeStream.format("parquet")
            .trigger(availableNow=True)
        )
        writer = writer.option(
            "checkpointLocation", f"{landing_dir}/syncs/{table.name}"
        )
        writer.start(f"{landing_dir}/{table.subsystem}/{table.name}").awaitTermination()

    export_folder = Folder(spark, export_dir)
    map_concurrently(
        spark,
        ingest_table,
        [table for table in tables if export_folder.has(table.name)],
    )


def summarize_landing_by_month(
    landing: Landing, tables: Iterable[SourceTable] = LANDING_TABLES
) -> DataFrame:
    """Return the row count, distinct ID count and latest source update per landing table and extraction month."""
    audit_dfs = (
        landing.rows(table.name)
        .select(
            lit(table.name), trunc("extracted_at", "month"), table.key, "last_update"
        )
        .toDF("table_name", "extract_month", "id", "last_update")
        for table in tables
    )
    return (
        reduce(DataFrame.union, audit_dfs)
        .groupBy("table_name", "extract_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("id_count"),
            F.max("last_update").alias("max_last_update"),
        )
    )
