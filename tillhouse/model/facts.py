"""Build sales facts from rentals and payments.

A sale is a rental with a matching customer, staff member and inventory item, whose film and store must also exist.
It is attributed to its rental date and to the store that owns the item, and its amount is the sum of its payments.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnotnull, lit, sequence

from tillhouse.functions.dates import UNKNOWN_DATE_KEY, Period, date_key
from tillhouse.functions.money import to_money, zero_if_null
from tillhouse.functions.text import main_category
from tillhouse.model.calendar import DATE_ROLES
from tillhouse.model.dimensions import CUSTOMER, PRODUCT, STAFF, STORE, get_current_keys
from tillhouse.operators.joins import lookup, with_match_flag
from tillhouse.runtime import repartition_for_fanout
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

RENTAL_COLUMNS = (
    "rental_date",
    "return_date",
    "inventory_id",
    "customer_id",
    "staff_id",
)
PAYMENT_COLUMNS = ("rental_id", "amount", "payment_date")
NATURAL_IDS = ("customer_id", "staff_id", "film_id", "store_id")
DATE_KEYS = tuple(f"{role}_date_key" for role in DATE_ROLES)
MEASURES = (
    "amount",
    "rental_duration_expected",
    "rental_duration_actual",
    "late_days",
    "is_late",
    "is_returned",
    "replacement_cost",
)
LOOKUPS = ("customer", "staff", "copy", "film", "store")
COVERAGE_PERIOD = Period(date(2005, 5, 1), date(2006, 8, 31))
# Every fact load writes the (film, store) pairs that have inventory to this table.
STOCK_TABLE = "stocked_films"

FILM_MEASURES = ("rental_duration", "replacement_cost")


class Members(NamedTuple):
    """Dimension lookups that a rental must match: one row per natural key, plus any columns to add to the sale."""

    customers: DataFrame
    staff: DataFrame
    stores: DataFrame
    films: DataFrame

    @classmethod
    def of_source(cls, landing: Landing) -> "Members":
        films = landing.latest("raw_film", *FILM_MEASURES, "categories")
        return cls(
            landing.ids("raw_customer"),
            landing.ids("raw_staff"),
            landing.ids("raw_store"),
            films.select("film_id", *FILM_MEASURES, main_category()),
        )

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> "Members":
        """Load the current dimension versions with their surrogate keys."""
        return cls(
            get_current_keys(warehouse.read(CUSTOMER.name), CUSTOMER),
            get_current_keys(warehouse.read(STAFF.name), STAFF),
            get_current_keys(warehouse.read(STORE.name), STORE),
            get_current_keys(warehouse.read(PRODUCT.name), PRODUCT, *FILM_MEASURES),
        )

    def stocked(self, inventory: DataFrame) -> DataFrame:
        """Return the inventory items with a matching film and store."""
        return lookup(lookup(inventory, self.stores, "store_id"), self.films, "film_id")

    def match(self, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
        """Return rentals that match every lookup. Films and stores join to inventory to avoid shuffling rentals."""
        rentals = lookup(rentals, self.stocked(inventory), "inventory_id")
        return lookup(
            lookup(rentals, self.staff, "staff_id"), self.customers, "customer_id"
        )

    def flag(self, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
        """Add a boolean ``has_<lookup>`` per lookup. The film and store flags are null if no inventory item matches."""
        inventory = with_match_flag(inventory, self.stores, "store_id", "has_store")
        inventory = with_match_flag(inventory, self.films, "film_id", "has_film")
        rentals = lookup(rentals, inventory, "inventory_id", "left").withColumn(
            "has_copy", isnotnull("has_film")
        )
        rentals = with_match_flag(rentals, self.staff, "staff_id", "has_staff")
        return with_match_flag(rentals, self.customers, "customer_id", "has_customer")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return the total ``amount`` per rental and, if the column exists, the earliest ``payment_date``."""
    date_aggs = (
        [F.min("payment_date").alias("payment_date")]
        if "payment_date" in payments.columns
        else []
    )
    return payments.groupBy("rental_id").agg(
        F.sum("amount").alias("amount"), *date_aggs
    )


def with_payments(
    rentals: DataFrame, payments: DataFrame, *, keep_unpaid: bool = True
) -> DataFrame:
    """Add each rental's :func:`payment_totals`, with an amount of 0 for unpaid rentals.

    Payments are aggregated before the join to keep one row per rental. Both sides are then already partitioned by
    ``rental_id``, so a sort-merge join is cheaper than a broadcast join.
    """
    joined = rentals.join(
        payment_totals(payments).hint("merge"),
        "rental_id",
        "left" if keep_unpaid else "inner",
    )
    return joined.withColumn("amount", to_money(zero_if_null("amount")))


def get_rentals_with_payments(
    landing: Landing, *, keep_unpaid: bool = True
) -> DataFrame:
    """Return the latest record for each rental, with its total amount and earliest payment date."""
    rentals = landing.latest("raw_rental", *RENTAL_COLUMNS)
    payments = landing.rental_payments(*PAYMENT_COLUMNS)
    return with_payments(rentals, payments, keep_unpaid=keep_unpaid)


def join_at_payment_grain(
    rentals: DataFrame, payments: DataFrame, *, keep_unpaid: bool = True
) -> DataFrame:
    """Return one row per payment with its rental's columns, plus one row with amount 0 per unpaid rental.

    The two branches are unioned because an outer join from rentals could not split skewed keys on the payments side.
    """
    paid = lookup(payments, rentals, "rental_id")
    if not keep_unpaid:
        return paid
    unpaid = rentals.join(
        payments.select("rental_id").distinct(), "rental_id", "left_anti"
    )
    zero_amount = lit(0).cast(payments.schema["amount"].dataType)
    return paid.unionByName(
        unpaid.withColumn("amount", zero_amount), allowMissingColumns=True
    )


def with_lateness(
    rentals: DataFrame, *, unreturned_late_days: int | None = None
) -> DataFrame:
    """Add actual duration and lateness, both in calendar days. Rentals must have their film's ``rental_duration``.

    For unreturned rentals, ``late_days`` is ``unreturned_late_days``: null excludes them from averages, and 0
    counts them as on time. It is also null for a returned rental whose duration is unknown.
    """
    actual_days = "datediff(return_date, rental_date)"
    overdue_days = f"{actual_days} - rental_duration"
    unreturned_value = "null" if unreturned_late_days is None else unreturned_late_days
    return rentals.selectExpr(
        "*",
        "rental_duration AS rental_duration_expected",
        f"{actual_days} AS rental_duration_actual",
        f"CASE WHEN return_date IS NULL THEN {unreturned_value} WHEN {overdue_days} < 0 THEN 0 ELSE {overdue_days} END AS late_days",
        f"if({overdue_days} > 0, 1, 0) AS is_late",
        "int(return_date IS NOT NULL) AS is_returned",
    )


def with_date_keys(
    rentals: DataFrame, *, absent: int | None = UNKNOWN_DATE_KEY
) -> DataFrame:
    """Add a date key for each rental, return or payment date column in the input."""
    date_columns = [
        f"{role}_date" for role in DATE_ROLES if f"{role}_date" in rentals.columns
    ]
    return rentals.withColumns(
        {f"{name}_key": date_key(name, absent) for name in date_columns}
    )


def build_monthly_coverage(
    pairs: DataFrame, period: Period = COVERAGE_PERIOD
) -> DataFrame:
    """Expand distinct (film, store) pairs to one row per month start. A daily grain would have 30 times the rows."""
    months = sequence(
        lit(period.first.replace(day=1)), lit(period.last), expr("INTERVAL 1 MONTH")
    )
    monthly = repartition_for_fanout(pairs.distinct()).withColumn(
        "month_start", explode(months)
    )
    return monthly.select(date_key("month_start").alias("date_key"), *pairs.columns)
