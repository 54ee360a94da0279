"""The four slowly changing dimensions (SCDs): their attributes and change-tracking rules."""

from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import zero_if_null
from tillhouse.functions.text import full_name, main_category, store_name
from tillhouse.model.staging import ADDRESS_COLUMNS
from tillhouse.operators.history import Dimension
from tillhouse.sources.landing import Landing

FILM_TERMS = ("rental_rate", "rental_duration", "replacement_cost")
FILM_ATTRIBUTES = (
    "title",
    "description",
    "release_year",
    "length",
    *FILM_TERMS,
    "rating",
    "special_features",
)


class DimensionSet(NamedTuple):
    """The SCD configuration of one warehouse."""

    store: Dimension
    staff: Dimension
    customer: Dimension
    product: Dimension


STORE = Dimension(
    "dim_store",
    "store_id",
    tracked=("address", "city"),
    overwritten=("phone",),
    surrogate_key="store_key",
    source_system="hrm",
    present=("city", "country"),
)
STAFF = Dimension(
    "dim_staff",
    "staff_id",
    tracked=("store_id", "active"),
    overwritten=("email",),
    surrogate_key="staff_key",
    source_system="hrm",
    present=("full_name",),
)
CUSTOMER = Dimension(
    "dim_customer",
    "customer_id",
    tracked=("city", "country"),
    overwritten=("email", "customer_class"),
    surrogate_key="customer_key",
    source_system="crm",
    present=("address_id", "city", "country"),
)
PRODUCT = Dimension(
    "dim_product",
    "film_id",
    tracked=(*FILM_TERMS, "rating", "category_name", "inventory_count"),
    overwritten=("title", "description", "language_name", "length"),
    surrogate_key="product_key",
    source_system="inventory",
    present=("category_name",),
)

FULL_HISTORY = DimensionSet(STORE, STAFF, CUSTOMER, PRODUCT)
DIMENSION_SOURCES = {
    STORE.name: "raw_store",
    STAFF.name: "raw_staff",
    CUSTOMER.name: "raw_customer",
    PRODUCT.name: "raw_film",
}

# The same tables with fewer versions: inventory count and staff active status are overwritten (SCD Type 1).
LEAN_HISTORY = FULL_HISTORY._replace(
    staff=replace(
        STAFF, tracked=("store_id",), overwritten=("active", "email", "username")
    ),
    product=replace(
        PRODUCT,
        tracked=(*FILM_TERMS, "rating", "category_name"),
        overwritten=(*PRODUCT.overwritten, "inventory_count"),
    ),
)

# The marts use natural keys and have no overwritten (SCD Type 1) columns.
MART_HISTORY = DimensionSet(
    store=Dimension("dim_store", "store_id", ADDRESS_COLUMNS, source_system="hrm"),
    staff=Dimension(
        "dim_staff", "staff_id", ("store_id", *ADDRESS_COLUMNS), source_system="hrm"
    ),
    customer=Dimension(
        "dim_customer",
        "customer_id",
        ("address_id", "active", "store_id", "city", "country"),
        source_system="crm",
    ),
    product=Dimension(
        "dim_product",
        "film_id",
        (*FILM_TERMS, "rating", "category_name"),
        source_system="inventory",
    ),
)


def store_rows(
    landing: Landing, *, where: Column | None = None, complete_only: bool = False
) -> DataFrame:
    """Build the store dimension attributes, one row per store."""
    address_columns = (
        "address",
        "district",
        "postal_code",
        "phone",
        "city_id",
        "city",
        "country_id",
        "country",
    )
    stores = landing.latest("raw_store", "manager_staff_id", "address_id", where=where)
    enriched = landing.with_address(
        stores, *address_columns, complete_only=complete_only
    )
    return enriched.select(
        "store_id", store_name(), "manager_staff_id", *address_columns
    )


def staff_rows(
    landing: Landing, *, where: Column | None = None, complete_only: bool = False
) -> DataFrame:
    """Build the staff dimension attributes, one row per staff member."""
    staff_columns = (
        "first_name",
        "last_name",
        "email",
        "username",
        "active",
        "store_id",
    )
    staff = landing.latest("raw_staff", *staff_columns, "address_id", where=where)
    enriched = landing.with_address(
        staff, *ADDRESS_COLUMNS, complete_only=complete_only
    )
    return enriched.select(
        "staff_id", full_name(), *staff_columns, store_name(), *ADDRESS_COLUMNS
    )


def customer_rows(
    landing: Landing, *, where: Column | None = None, complete_only: bool = False
) -> DataFrame:
    """Build the customer dimension attributes except ``customer_class``, one row per customer."""
    customer_columns = ("first_name", "last_name", "email")
    customers = landing.latest(
        "raw_customer", *customer_columns, "address_id", where=where
    )
    enriched = landing.with_address(
        customers, *ADDRESS_COLUMNS, complete_only=complete_only
    )
    return enriched.select(
        "customer_id", full_name(), *customer_columns, "address_id", *ADDRESS_COLUMNS
    )


def with_inventory_count(
    films: DataFrame, inventory: DataFrame, counted_in: str | None = None
) -> DataFrame:
    """Add each film's number of copies, 0 if it has none. Sums the ``counted_in`` column if given, else counts rows."""
    count_expr = F.sum(counted_in) if counted_in else count("*")
    counts = inventory.groupBy("film_id").agg(count_expr.alias("inventory_count"))
    return films.join(counts, "film_id", "left").withColumn(
        "inventory_count", zero_if_null("inventory_count")
    )


def build_film_attributes(
    landing: Landing, *, complete_only: bool = False
) -> DataFrame:
    """Build the same rows as :func:`product_rows`, without ``inventory_count``."""
    films = landing.latest("raw_film", *FILM_ATTRIBUTES, "language", "categories")
    if complete_only:
        films = films.filter("language IS NOT NULL")
    language_name = coalesce("language", lit("Unknown")).alias("language_name")
    null_ids = (
        lit(None).cast("bigint").alias(name) for name in ("language_id", "category_id")
    )
    return films.select(
        "film_id", *FILM_ATTRIBUTES, language_name, main_category(), *null_ids
    )


def product_rows(
    landing: Landing,
    *,
    shelved_before: datetime | None = None,
    complete_only: bool = False
) -> DataFrame:
    """Build the product dimension attributes, one row per film, including films deleted at the source.

    ``shelved_before`` counts only inventory last updated before that time, and ``complete_only`` drops films without
    a language. Landed films have language and category names but no ids, so ``language_id`` and ``category_id``
    are null.
    """
    inventory = landing.rows("inventory")
    if shelved_before:
        inventory = inventory.filter(
            col("last_update") < timestamp_literal(shelved_before)
        )
    return with_inventory_count(
        build_film_attributes(landing, complete_only=complete_only), inventory
    )


ROW_BUILDERS = {
    STORE.name: store_rows,
    STAFF.name: staff_rows,
    CUSTOMER.name: customer_rows,
    PRODUCT.name: product_rows,
}


def get_current_keys(
    dimension_rows: DataFrame, dimension: Dimension, *columns: str
) -> DataFrame:
    """Select only the natural key, surrogate key and ``columns`` of the current versions, for fact lookups."""
    return dimension_rows.filter("is_current = 1").select(
        dimension.natural_key, dimension.surrogate_key, *columns
    )
