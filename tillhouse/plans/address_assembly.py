"""Denormalise addresses from a source with separate address, city and country tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import literal_glob
from tillhouse.sources.landing import Landing
from tillhouse.sources.normalised import addresses_with_places
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import Table, conform_to_schema

ADDRESS_TABLE_SCHEMAS = {
    "address": """address_id bigint, address string, address2 string, district string, postal_code string,
        phone string, city_id bigint, last_update timestamp_ntz""",
    "city": "city_id bigint, city string, country_id bigint",
    "country": "country_id bigint, country string",
}
ADDRESS_ENTITIES = ("customer", "staff", "store")


def resolve_member_addresses(landing: Landing, addresses: DataFrame) -> DataFrame:
    """Join every customer, staff member and store to its address. ``broken_at`` names the table whose lookup failed."""
    member_dfs = (
        landing.latest(f"raw_{entity}", "address_id").select(
            lit(entity).alias("kind"), f"{entity}_id", "address_id"
        )
        for entity in ADDRESS_ENTITIES
    )
    members = reduce(DataFrame.union, member_dfs).toDF(
        "kind", "member_id", "address_id"
    )
    joined = lookup(
        members, addresses.withColumn("has_address", lit(True)), "address_id", "left"
    )
    address_cols = (
        "address",
        "district",
        "postal_code",
        "phone",
        "city_id",
        "city",
        "country_id",
        "country",
    )
    return joined.selectExpr(
        *members.columns,
        *address_cols,
        "if(has_address, broken_at, 'address') AS broken_at",
    )


def run_address_assembly(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    *,
    members_dir: str | None = None,
) -> DataFrame:
    """Join the address, city and country tables into one address table, and return every member's address.

    ``source_dir`` holds each table in ``ADDRESS_TABLE_SCHEMAS`` as ``<name>.parquet``, plus the member tables unless
    ``members_dir`` is set. The addresses are written to their standard path in the source folder ``target_dir``, which
    can also be passed to ``run_dimension_load`` as ``address_dir``. Addresses and members with unmatched foreign keys
    are retained.
    """

    def read_table(name: str, _: str) -> DataFrame:
        return spark.read.schema(ADDRESS_TABLE_SCHEMAS[name]).parquet(
            literal_glob(f"{source_dir}/{name}.parquet")
        )

    spec = SOURCE_TABLES["address"]
    table = Table(spark, f"{target_dir}/{spec.subsystem}/{spec.name}")
    table.overwrite(
        conform_to_schema(
            addresses_with_places(read_table),
            StructType.fromDDL(f"{spec.schema}, broken_at string"),
        )
    )
    return resolve_member_addresses(
        Landing(spark, members_dir or source_dir), table.read()
    )
