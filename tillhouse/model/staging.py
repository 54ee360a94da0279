"""Staging models for the marts: cast landing tables to warehouse types and deduplicate master data by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from tillhouse.functions.text import all_categories, truncate_text, main_category
from tillhouse.operators.latest import LANDING_ORDER, latest_per_key
from tillhouse.sources.landing import Landing

ADDRESS_COLUMNS = ("address", "district", "city", "country")

# Maximum lengths for the two extracts whose consumers have fixed-width text columns. The marts don't truncate text.
CUSTOMER_WIDTHS = {"first_name": 50, "last_name": 50, "email": 100}
FILM_WIDTHS = {"title": 255, "description": 1000, "rating": 10}


def _truncate_columns(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    return df.withColumns(
        {name: truncate_text(name, width) for name, width in widths.items()}
    )


def _stage_people(landing: Landing, table: str, *extra_columns: str) -> DataFrame:
    columns = (
        "first_name",
        "last_name",
        "email",
        *extra_columns,
        "active",
        "store_id",
        "address_id",
    )
    people = landing.latest(table, *columns, *LANDING_ORDER).withColumn(
        "active", col("active").cast("int")
    )
    return landing.with_address(people, *ADDRESS_COLUMNS).select(
        people.columns[0], *columns, *ADDRESS_COLUMNS, *LANDING_ORDER
    )


def stg_customer(landing: Landing) -> DataFrame:
    return _stage_people(landing, "raw_customer")


def stg_staff(landing: Landing) -> DataFrame:
    return _stage_people(landing, "raw_staff", "username")


def stg_store(landing: Landing) -> DataFrame:
    stores = landing.with_address(
        landing.latest("raw_store", "manager_staff_id", "address_id", "extracted_at"),
        *ADDRESS_COLUMNS
    )
    return stores.select(
        "store_id", "manager_staff_id", "address_id", *ADDRESS_COLUMNS, "extracted_at"
    )


def _get_latest_films(raw_films: DataFrame, *extra_columns: str) -> DataFrame:
    attributes = (
        "release_year",
        "rental_duration",
        "rental_rate",
        "replacement_cost",
        "rating",
    )
    return latest_per_key(
        raw_films,
        "film_id",
        (
            "categories",
            "title",
            "description",
            *attributes,
            *extra_columns,
            "extracted_at",
        ),
    )


def stg_film(landing: Landing) -> DataFrame:
    films = _get_latest_films(landing.rows("raw_film"), "language", "raw_id")
    return films.withColumn("categories", main_category()).withColumnRenamed(
        "categories", "category_name"
    )


def explode_film_categories(raw_films: DataFrame) -> DataFrame:
    """Explode each film's latest row by ``category_name`` (null if it has none), truncating text to ``FILM_WIDTHS``."""
    films = _get_latest_films(_truncate_columns(raw_films, FILM_WIDTHS))
    exploded = films.withColumn("categories", explode_outer(all_categories()))
    return exploded.withColumnRenamed("categories", "category_name")


def stage_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest typed row per customer, with its address and with text truncated to ``CUSTOMER_WIDTHS``."""
    return _truncate_columns(
        stg_customer(Landing(spark, source_dir)), CUSTOMER_WIDTHS
    ).drop("raw_id")


def stage_latest_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest typed row per staff member, with the address flattened."""
    return stg_staff(Landing(spark, source_dir)).drop("raw_id")


def stage_latest_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest row per store, with the address flattened."""
    return stg_store(Landing(spark, source_dir))


def stage_latest_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest typed row per film, with its main category."""
    return stg_film(Landing(spark, source_dir)).drop("raw_id")
