"""Jobs that write and extend the date dimension."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, to_date

from tillhouse.functions.dates import Period
from tillhouse.model.calendar import (
    CALENDAR_PERIOD,
    build_calendar,
    build_date_spine,
    with_unknown_member,
    with_week_numbers,
)
from tillhouse.quality.summaries import summarise_calendar
from tillhouse.sources.landing import Landing
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def write_calendar(warehouse: Warehouse, period: Period = CALENDAR_PERIOD) -> None:
    """Insert the period's dates and the unknown member into ``dim_date``, skipping rows that already exist."""
    warehouse.table("dim_date").insert_missing(
        with_unknown_member(build_calendar(warehouse.spark, period)), "date_key"
    )


def write_calendar_if_empty(warehouse: Warehouse) -> None:
    table = warehouse.table("dim_date")
    if table.is_blank() or table.read().filter("date_key > 0").isEmpty():
        write_calendar(warehouse)


def get_activity_period(rentals: DataFrame) -> Period | None:
    """Return the period spanning all rental and return dates, or None if there are no rentals."""
    start_date, end_date = rentals.agg(
        to_date(F.min(least("rental_date", "return_date"))),
        to_date(F.max(greatest("rental_date", "return_date"))),
    ).first()
    return Period(start_date, end_date) if start_date else None


def extend_calendar(
    calendar: Table,
    rentals: DataFrame,
    add_attributes: Callable[[DataFrame], DataFrame] = with_week_numbers,
) -> DataFrame:
    """Append missing dates in the rental activity period, using ``add_attributes`` to derive their calendar columns.

    Returns the full calendar with ``added`` set to 1 on the new dates.
    """
    existing_keys = calendar.read().select("date_key", lit(0).alias("added"))
    if period := get_activity_period(rentals):
        calendar.insert_missing(
            add_attributes(build_date_spine(calendar.spark, period)), "date_key"
        )
    return calendar.read().join(existing_keys, "date_key", "left").fillna({"added": 1})


def load_dim_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Write the date dimension with holidays and an unknown member, and record its coverage of the rental dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    write_calendar(warehouse, period)
    calendar = warehouse.read("dim_date")
    rentals = Landing(spark, source_dir).latest("raw_rental", "rental_date")
    warehouse.record(
        "dim_date",
        datetime.now(),
        summarise_calendar(calendar, rentals).first().asDict(),
    )
    return calendar
