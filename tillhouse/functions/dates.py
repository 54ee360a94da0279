"""Date keys, periods and week numbers.

Source timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

import calendar
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofweek,
    dayofyear,
    expr,
    floor,
    trunc,
    weekday,
    weekofyear,
)

UNKNOWN_DATE_KEY = -1


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def years(cls, first_year: int, last_year: int) -> "Period":
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @classmethod
    def month_of(cls, day: date) -> "Period":
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def date_keys(self) -> tuple[int, int]:
        return int(f"{self.first:%Y%m%d}"), int(f"{self.last:%Y%m%d}")

    def holds(self, timestamp_col: str) -> Column:
        """Check whether a timestamp is in the period. Parquet scans do not prune row groups on ``TIMESTAMP_NTZ``."""
        column = col(timestamp_col)
        return (column >= timestamp_literal(self.first)) & (
            column < timestamp_literal(self.last + timedelta(days=1))
        )


def date_key(date_col: str, default: int | None = None) -> Column:
    """Convert a date to an integer yyyymmdd key, or return ``default`` if it is null."""
    key_expr = f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    return expr(key_expr if default is None else f"coalesce({key_expr}, {default})")


def year_from_key(key: str) -> Column:
    return expr(f"int({key} div 10000)")


def month_from_key(key: str) -> Column:
    return expr(f"int({key} div 100 % 100)")


def date_from_key(key: str) -> Column:
    """Convert a date key to a date, or to null for the unknown member."""
    return expr(
        f"if({key} > 0, make_date({key} div 10000, {key} div 100 % 100, {key} % 100), null)"
    )


def quarter_from_month(month: str) -> Column:
    return expr(f"int(({month} + 2) div 3)")


def iso_week(day: Column | str) -> Column:
    """Return the ISO 8601 week number. Days around New Year may belong to a week of the adjacent year."""
    return weekofyear(day)


def monday_week(day: Column | str) -> Column:
    """Return the Monday-based week number. Week 1 is the first with 4+ days in the year; earlier days are week 0."""
    offset = weekday(trunc(day, "year"))
    return (floor((dayofyear(day) - 1 + offset) / 7) + (offset <= 3).cast("int")).cast(
        "int"
    )


def sunday_week(day: Column | str) -> Column:
    """Return the Sunday-based week number. Week 1 contains January 1."""
    offset = dayofweek(trunc(day, "year")) - 1
    return (floor((dayofyear(day) - 1 + offset) / 7) + 1).cast("int")
