"""The calendar dimension and its role-playing views."""

import json
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_format, from_json, lit, try_element_at

from tillhouse.functions.dates import (
    UNKNOWN_DATE_KEY,
    Period,
    date_key,
    iso_week,
    monday_week,
    sunday_week,
)

CALENDAR_PERIOD = Period.years(2000, 2030)
DATE_ROLES = ("rental", "return", "payment")

# Fixed-date Vietnamese holidays, keyed by MM-dd.
HOLIDAYS = {
    "01-01": "Tet Duong Lich",
    "04-30": "Ngay Giai Phong Mien Nam",
    "05-01": "Quoc Te Lao Dong",
    "09-02": "Quoc Khanh",
    "11-24": "Ngay Van Hoa Viet Nam",
    "12-25": "Giang Sinh",
}

# The row referenced by missing dates; its label means "disc not returned". All other numeric columns are 0.
UNKNOWN_MEMBER = {
    "date_key": UNKNOWN_DATE_KEY,
    "date": date(1900, 1, 1),
    "day_name": "Unknown",
    "month_name": "Unknown",
    "special_day": "Chua tra dia",
}

_ROLE_SUFFIXES = {"month_of_year": "month", "quarter_of_year": "quarter"}


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one row per day with its ``date_key`` and ``date``."""
    days = spark.range(period.days, numPartitions=1).selectExpr(
        f"DATE '{period.first}' + int(id) AS date"
    )
    return days.select(date_key("date").alias("date_key"), "date")


def build_calendar(
    spark: SparkSession,
    period: Period = CALENDAR_PERIOD,
    *,
    week: Callable[[str], Column] = iso_week,
    holidays: Mapping[str, str] = HOLIDAYS,
) -> DataFrame:
    """Build the calendar dimension for a period. ``day_of_week`` runs from 1 (Sunday) to 7."""
    holiday_map = from_json(lit(json.dumps(dict(holidays))), "map<string, string>")
    special_day = try_element_at(holiday_map, date_format("date", "MM-dd"))
    days = build_date_spine(spark, period).withColumns(
        {"week_of_year": week("date"), "special_day": special_day}
    )
    return days.selectExpr(
        "date_key",
        "date",
        "dayofweek(date) AS day_of_week",
        "date_format(date, 'EEEE') AS day_name",
        "day(date) AS day_of_month",
        "dayofyear(date) AS day_of_year",
        "week_of_year",
        "month(date) AS month_of_year",
        "date_format(date, 'MMMM') AS month_name",
        "quarter(date) AS quarter_of_year",
        "year(date) AS year",
        "int(weekday(date) >= 5) AS is_weekend",
        "int(special_day IS NOT NULL) AS is_special_day",
        "special_day",
    )


def with_unknown_member(days: DataFrame) -> DataFrame:
    values = (lit(UNKNOWN_MEMBER.get(name, 0)) for name in days.columns)
    return days.union(days.sparkSession.range(1, numPartitions=1).select(*values))


def with_week_numbers(days: DataFrame) -> DataFrame:
    """Add the ISO, Monday-start and Sunday-start week numbers that different warehouses use."""
    return days.withColumns(
        {
            "iso_week": iso_week("date"),
            "monday_week": monday_week("date"),
            "sunday_week": sunday_week("date"),
        }
    )


def alias_for_role(calendar: DataFrame, role: str) -> DataFrame:
    """Rename the calendar columns for a role, such as ``return_date_key`` and ``return_month``."""
    return calendar.toDF(
        *(f"{role}_{_ROLE_SUFFIXES.get(name, name)}" for name in calendar.columns)
    )


def register_date_views(calendar: DataFrame) -> dict[str, DataFrame]:
    """Register ``dim_rental_date``, ``dim_return_date`` and ``dim_payment_date``, and return them by role."""
    views = {role: alias_for_role(calendar, role) for role in DATE_ROLES}
    for role, view in views.items():
        view.createOrReplaceTempView(f"dim_{role}_date")
    return views
