"""Sums and ratios in exact decimal arithmetic, rounding half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

MONEY_TYPE = "decimal(18,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    return _to_column(value).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    """Aggregate to a sum of type ``MONEY_TYPE``, or 0 if there are no non-null values."""
    return to_money(zero_if_null(F.sum(value)))


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide amounts or counts and round to ``places`` decimals. Return null if the denominator is 0."""
    return try_divide(to_money(numerator), denominator).cast(f"decimal(18,{places})")


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimal places, or null if ``whole`` is 0."""
    return to_money(try_divide(to_money(part) * 100, to_money(whole)))


def rounded_mean(value: Column | str, places: int = 2) -> Column:
    """Aggregate to the mean of the non-null values, computed from the exact sum and rounded once."""
    return ratio(F.sum(value), count(value), places)


def mean(value: Column | str) -> Column:
    """Aggregate to the unrounded mean as a double. Spark's ``avg`` would round a decimal to a few places."""
    return try_divide(F.sum(value).cast("double"), count(value))
