"""Parquet datasets hash-bucketed by a key, so Spark can group and join on that key without a shuffle.

Spark only gets bucketing information from a catalog. Each dataset includes a small metadata file that any
session can use to register it as an external table in its own catalog, so no metastore is needed.
"""

import json
import uuid
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

_BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(
    folder: Folder, name: str, df: DataFrame, key: str, buckets: int
) -> None:
    """Atomically write a bucketed dataset with one sorted file per bucket."""
    spark = df.sparkSession
    table = f"tillhouse_{uuid.uuid4().hex}"

    def write_dataset(path: str) -> None:
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(
            key
        ).saveAsTable(table, "parquet", path=path)
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {table}")
        metadata = {
            "table": table,
            "columns": df.schema.toNullable().toDDL(),
            "key": key,
            "buckets": buckets,
        }
        Folder(spark, path).create_text(_BUCKET_METADATA_FILE, json.dumps(metadata))

    folder.create_folder(name, write_dataset)


def read_bucketed(spark: SparkSession, folder: Folder, name: str) -> DataFrame | None:
    """Read the output of :func:`write_bucketed` as a bucketed table. Return None if there is no bucket metadata."""
    if not folder.has(f"{name}/{_BUCKET_METADATA_FILE}"):
        return None
    metadata = json.loads(folder.read_text(f"{name}/{_BUCKET_METADATA_FILE}"))
    path = folder.qualified(name)
    table = f"{metadata['table']}_{crc32(path.encode())}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({metadata["columns"]}) USING parquet
            CLUSTERED BY ({metadata["key"]}) SORTED BY ({metadata["key"]}) INTO {metadata["buckets"]} BUCKETS
            LOCATION '{location}'"""
    )
    return spark.table(table)
