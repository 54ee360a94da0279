"""Split the single source into the four subsystems that the business operates separately."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit

from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import LANDING_ORDER, latest_per_key
from tillhouse.quality.counts import CheckFailed
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.landing import Landing
from tillhouse.sources.schemas import RENTAL_SUBSYSTEMS, RENTAL_TABLES, SourceTable
from tillhouse.sources.warehouse import Warehouse, create_literal_df

# Tables normalized out of the address table, mapped to their non-key columns.
LOCATION_TABLES = {"city": ("city", "country_id"), "country": ("country",)}


def _copy_source_table(
    landing: Landing, source: SourceTable, subsystem: Warehouse
) -> None:
    df = (
        landing.latest(source.name).drop(*LANDING_ORDER)
        if source.is_landing
        else landing.rows(source.name)
    )
    subsystem.table(source.entity).overwrite(df)


def _write_location_tables(subsystem: Warehouse, addresses: DataFrame) -> None:
    """Write deduplicated city and country tables. Name conflicts are resolved by the most recently updated address."""

    def write_table(name: str) -> None:
        addresses_with_key = addresses.filter(isnotnull(f"{name}_id"))
        locations = latest_per_key(
            addresses_with_key,
            f"{name}_id",
            LOCATION_TABLES[name],
            order=("last_update", "address_id"),
        )
        subsystem.table(name).overwrite(locations)

    run_concurrently(
        subsystem.spark, *(partial(write_table, name) for name in LOCATION_TABLES)
    )


def _write_hrm_addresses(landing: Landing, hrm: Warehouse) -> None:
    """Write only staff and store addresses, with their cities and countries, to the HRM subsystem."""

    def get_referenced_addresses(name: str) -> DataFrame:
        address_ids = landing.latest(name, "address_id").select("address_id").distinct()
        return lookup(landing.rows("address"), address_ids, "address_id", "left_semi")

    addresses = hrm.table("address")
    addresses.overwrite(get_referenced_addresses("raw_staff"))
    addresses.insert_missing(get_referenced_addresses("raw_store"), "address_id")
    _write_location_tables(hrm, addresses.read())


def _compute_table_stats(
    spark: SparkSession, subsystems: dict[str, Warehouse]
) -> DataFrame:
    """Return the row count, distinct id count and min/max id of each written table."""
    tables = [
        (name, table)
        for name, warehouse in subsystems.items()
        for table in warehouse.table_names()
    ]
    id_dfs = (
        subsystems[name].read(table).select(lit(name), lit(table), f"{table}_id")
        for name, table in tables
    )
    # Seed the union with one null-id row per table so that empty tables appear in the result.
    seed_rows = [{"subsystem": name, "table_name": table} for name, table in tables]
    return (
        reduce(
            DataFrame.union,
            id_dfs,
            create_literal_df(
                spark, seed_rows, "subsystem string, table_name string, id bigint"
            ),
        )
        .groupBy("subsystem", "table_name")
        .agg(
            count("id").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            count_distinct("id").alias("id_count"),
        )
    )


def subsystem_split(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Copy the current source rows into sales, crm, inventory and hrm directories, and return per-table statistics.

    Raises ``CheckFailed`` if a table contains duplicate ids. Rerunning overwrites the previous output.
    """
    landing = Landing(spark, source_dir)
    target_root = Warehouse(spark, target_dir).folder
    subsystems = {
        name: Warehouse(spark, f"{target_root}/{name}") for name in RENTAL_SUBSYSTEMS
    }
    run_concurrently(
        spark,
        partial(_write_hrm_addresses, landing, subsystems["hrm"]),
        partial(_write_location_tables, subsystems["crm"], landing.rows("address")),
        *(
            partial(_copy_source_table, landing, source, subsystems[source.subsystem])
            for source in RENTAL_TABLES
        ),
    )
    stats = materialize(_compute_table_stats(spark, subsystems))
    if (
        tables_with_duplicates := stats.filter("id_count != row_count")
        .select("subsystem", "table_name")
        .collect()
    ):
        raise CheckFailed(
            f"ids are not unique in {', '.join('/'.join(table) for table in tables_with_duplicates)}"
        )
    return stats.drop("id_count")
