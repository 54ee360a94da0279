"""Reporting interface to the star schema, backed by either the warehouse or the source tables.

:func:`open_star` takes the directory of a loaded warehouse or of the source tables, so the same report can run on
the stored fact table at scale or directly on the sources before any load.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, to_date, year

from tillhouse.functions.dates import (
    Period,
    date_from_key,
    month_from_key,
    year_from_key,
)
from tillhouse.functions.text import main_category
from tillhouse.model.aggregates import REGION_COLUMNS, detailed_table
from tillhouse.model.calendar import build_calendar, with_unknown_member
from tillhouse.model.classes import (
    SPEND_COLUMNS,
    SPEND_TABLE,
    ClassRule,
    by_percentile,
    aggregate_customer_spend,
)
from tillhouse.model.dimensions import (
    CUSTOMER,
    FULL_HISTORY,
    PRODUCT,
    STAFF,
    STORE,
    with_inventory_count,
)
from tillhouse.model.facts import (
    PAYMENT_COLUMNS,
    RENTAL_COLUMNS,
    STOCK_TABLE,
    Members,
    with_date_keys,
    with_lateness,
    with_payments,
)
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

FILM_LABELS = ("title", "category_name", "rental_rate", "inventory_count")


class Star(ABC):
    """Read access to sales by natural key and to the current attributes of their dimensions."""

    # Run time of the load that wrote the fact table, or None if it isn't stored.
    loaded_at: datetime | None = None

    @abstractmethod
    def sales(
        self, period: Period | None = None, *, payment_dates: bool = False
    ) -> DataFrame:
        """Return the sales whose rental date falls in ``period``.

        Includes the four natural keys, ``category_name``, the fact's measures and date keys, and ``rental_day``,
        ``year`` and ``month``. The payment date key is only guaranteed when ``payment_dates`` is set.
        """

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension, including its unknown member."""

    @abstractmethod
    def films(self) -> DataFrame:
        """Return ``film_id``, ``title``, ``category_name``, ``rental_rate`` and ``inventory_count``."""

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return ``customer_id``, ``city`` and ``country``."""

    @abstractmethod
    def customer_classes(self, rule: ClassRule = by_percentile) -> DataFrame:
        """Return ``customer_id`` and ``customer_class`` using ``rule``, regardless of the rule used at load time."""

    @abstractmethod
    def staff(self) -> DataFrame:
        """Return ``staff_id``, ``full_name`` and the ``store_id`` of each staff member's home store."""

    @abstractmethod
    def stores(self, *address_columns: str) -> DataFrame:
        """Return ``store_id`` and the given address columns."""

    @abstractmethod
    def coverage(self, period: Period) -> DataFrame:
        """Return the distinct (``film_id``, ``store_id``) pairs stocked during the period."""

    def sales_and_classes(
        self, rule: ClassRule = by_percentile
    ) -> tuple[DataFrame, DataFrame]:
        """Return all sales and the customer classes from a single pass over the payments."""
        return self.sales(), self.customer_classes(rule)

    def daily(
        self,
        name: str,
        build_aggregate: Callable[[DataFrame], DataFrame],
        period: Period | None = None,
    ) -> DataFrame:
        """Read the detailed daily aggregate ``name`` if it is as fresh as the fact table, or else build it from sales."""
        return build_aggregate(self.sales(period))


class SourceStar(Star):
    """Star schema derived from the latest source rows."""

    def __init__(self, landing: Landing):
        self.landing = landing

    def sales(
        self, period: Period | None = None, *, payment_dates: bool = False
    ) -> DataFrame:
        columns = PAYMENT_COLUMNS if payment_dates else ("rental_id", "amount")
        return self._sales(self.landing.rental_payments(*columns), period)

    def sales_and_classes(
        self, rule: ClassRule = by_percentile
    ) -> tuple[DataFrame, DataFrame]:
        payments = materialize(
            self.landing.latest("raw_payment", "rental_id", *SPEND_COLUMNS).drop(
                "payment_id"
            )
        )
        return self._sales(payments), self._classes(payments, rule)

    def _classes(self, payments: DataFrame, rule: ClassRule) -> DataFrame:
        return rule(
            self.landing.ids("raw_customer"), aggregate_customer_spend(payments)
        ).select("customer_id", "customer_class")

    def _sales(self, payments: DataFrame, period: Period | None = None) -> DataFrame:
        landing = self.landing
        rentals = landing.latest(
            "raw_rental",
            *RENTAL_COLUMNS,
            where=period.holds("rental_date") if period else None,
        )
        sales = Members.of_source(landing).match(
            with_payments(rentals, payments), landing.copies()
        )
        return with_date_keys(with_lateness(sales)).withColumns(
            {
                "rental_day": to_date("rental_date"),
                "year": year("rental_date"),
                "month": month("rental_date"),
            }
        )

    def calendar(self) -> DataFrame:
        return with_unknown_member(build_calendar(self.landing.spark))

    def films(self) -> DataFrame:
        films = self.landing.latest("raw_film", "title", "categories", "rental_rate")
        film_attributes = films.select(
            "film_id", "title", main_category(), "rental_rate"
        )
        return with_inventory_count(film_attributes, self.landing.copies())

    def customers(self) -> DataFrame:
        return self.landing.with_address(
            self.landing.latest("raw_customer", "address_id"), *REGION_COLUMNS
        ).drop("address_id")

    def customer_classes(self, rule: ClassRule = by_percentile) -> DataFrame:
        return self._classes(self.landing.latest("raw_payment", *SPEND_COLUMNS), rule)

    def staff(self) -> DataFrame:
        return self.landing.names("raw_staff", "store_id")

    def stores(self, *address_columns: str) -> DataFrame:
        if not address_columns:
            return self.landing.ids("raw_store")
        return self.landing.with_address(
            self.landing.latest("raw_store", "address_id"), *address_columns
        ).drop("address_id")

    def coverage(self, period: Period) -> DataFrame:
        pairs = self.landing.copies().select("film_id", "store_id").distinct()
        return lookup(
            lookup(pairs, self.stores(), "store_id"),
            self.landing.ids("raw_film"),
            "film_id",
        )


class StoredStar(Star):
    """Star schema persisted by a full, incremental, arrival or one-shot load."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.loaded_at = warehouse.table("fact_sale").last_load()

    def sales(
        self, period: Period | None = None, *, payment_dates: bool = False
    ) -> DataFrame:
        fact = self.warehouse.read("fact_sale")
        key = "rental_date_key"
        if period:
            start_key, end_key = period.date_keys
            fact = fact.filter(
                col("rental_month").between(start_key // 100, end_key // 100)
            )
            fact = fact.filter(col(key).between(start_key, end_key))
        # Grouping tells the optimizer that film_id is unique, so it eliminates the join from reports that don't use
        # the category. In the others, the rebalance hint lets it split partitions skewed by a popular film.
        categories = (
            self.films()
            .groupBy("film_id")
            .agg(F.max("category_name").alias("category_name"))
        )
        fact = fact.join(categories.hint("rebalance"), "film_id", "left")
        return fact.withColumns(
            {
                "rental_day": date_from_key(key),
                "year": year_from_key(key),
                "month": month_from_key(key),
            }
        )

    def calendar(self) -> DataFrame:
        return self.warehouse.read("dim_date")

    def films(self) -> DataFrame:
        return self._current(PRODUCT, *FILM_LABELS)

    def customers(self) -> DataFrame:
        return self._current(CUSTOMER, *REGION_COLUMNS)

    def customer_classes(self, rule: ClassRule = by_percentile) -> DataFrame:
        return rule(self._current(CUSTOMER), self.warehouse.read(SPEND_TABLE)).select(
            "customer_id", "customer_class"
        )

    def staff(self) -> DataFrame:
        return self._current(STAFF, "full_name", "store_id")

    def stores(self, *address_columns: str) -> DataFrame:
        return self._current(STORE, *address_columns)

    def coverage(self, period: Period) -> DataFrame:
        covered_days = (
            self.calendar().filter(col("date_key").between(*period.date_keys)).count()
        )
        if covered_days < period.days:
            raise ValueError(
                f"the warehouse's calendar doesn't cover {period.first} to {period.last}"
            )
        return self.warehouse.read(STOCK_TABLE)

    def daily(
        self,
        name: str,
        build_aggregate: Callable[[DataFrame], DataFrame],
        period: Period | None = None,
    ) -> DataFrame:
        table = self.warehouse.table(detailed_table(name))
        if not table.has_load(self.loaded_at):
            return super().daily(name, build_aggregate, period)
        return (
            table.read().filter(col("date_key").between(*period.date_keys))
            if period
            else table.read()
        )

    def with_natural_ids(self, df: DataFrame) -> DataFrame:
        """Look up the natural key for each surrogate key in ``df``. Unmatched keys yield null."""
        for dimension in FULL_HISTORY:
            if dimension.surrogate_key in df.columns:
                key_mapping = self.warehouse.read(dimension.name).select(
                    dimension.surrogate_key, dimension.natural_key
                )
                df = lookup(
                    df.drop(dimension.natural_key),
                    key_mapping,
                    dimension.surrogate_key,
                    "left",
                )
        return df

    def _current(self, dimension: Dimension, *columns: str) -> DataFrame:
        current_columns = (
            col(dimension.present_name(name)).alias(name) for name in columns
        )
        return (
            self.warehouse.read(dimension.name)
            .filter("is_current = 1")
            .select(dimension.natural_key, *current_columns)
        )


def open_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the star schema stored in ``data_dir``, or derive it from the source tables if there is no sales fact table."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.table("fact_sale").exists():
        return SourceStar(Landing(spark, data_dir))
    if "sale_key" not in warehouse.read("fact_sale").columns:
        raise ValueError(
            f"{data_dir} holds marts, which have a row per payment; reports need the star or the sources"
        )
    return StoredStar(warehouse)
