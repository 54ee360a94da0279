"""Load products from a normalized source with separate film, language, category and film-category tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not

from tillhouse.model.dimensions import FILM_ATTRIBUTES, PRODUCT, with_inventory_count
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.dimension_loads import merge_dimension
from tillhouse.sources.folders import literal_glob
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

FILM_TABLE_SCHEMAS = {
    "film": """film_id bigint, title string, description string, release_year int, language_id bigint,
        rental_duration int, rental_rate decimal(4,2), length int, replacement_cost decimal(5,2), rating string,
        special_features string""",
    "language": "language_id bigint, name string",
    "category": "category_id bigint, name string",
    "film_category": "film_id bigint, category_id bigint",
}


def assemble_products(tables: dict[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """Return one row per film and category, with language and inventory count. Uncategorized films get one row."""
    languages = tables["language"].withColumnRenamed("name", "language_name")
    categories = tables["category"].withColumnRenamed("name", "category_name")
    film_categories = lookup(
        tables["film_category"].distinct(), categories, "category_id", "left"
    )
    films = lookup(tables["film"], languages, "language_id", "left").fillna(
        {"language_name": "Unknown"}
    )
    return with_inventory_count(films, inventory).join(
        film_categories, "film_id", "left"
    )


def run_product_assembly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    inventory_dir: str | None = None,
) -> DataFrame:
    """Stage products from separate film tables as ``stg_product``, merge them into the dimension, and return them.

    ``source_dir`` contains each table in ``FILM_TABLE_SCHEMAS`` as ``<name>.parquet``, plus the inventory unless
    ``inventory_dir`` is given. In the dimension, each film is assigned its category with the lowest id.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {
        name: spark.read.schema(schema).parquet(
            literal_glob(f"{source_dir}/{name}.parquet")
        )
        for name, schema in FILM_TABLE_SCHEMAS.items()
    }
    inventory = Landing(spark, inventory_dir or source_dir).copies()
    staged = warehouse.replace("stg_product", assemble_products(tables, inventory))
    columns = (
        *FILM_ATTRIBUTES,
        "language_name",
        "category_name",
        "language_id",
        "category_id",
        "inventory_count",
    )
    ranked = staged.withColumn("precedence", bitwise_not("category_id"))
    dimension = replace(
        PRODUCT, overwritten=(*PRODUCT.overwritten, "language_id", "category_id")
    )
    merge_dimension(
        warehouse,
        dimension,
        latest_per_key(ranked, "film_id", columns, order=["precedence"]),
        run_time,
    )
    return staged
