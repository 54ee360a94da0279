from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from tests.support.sources import create_dataframe
from tillhouse.functions.dates import Period
from tillhouse.functions.money import percent, ratio
from tillhouse.functions.text import full_name, capitalize_first
from tillhouse.model.calendar import (
    CALENDAR_PERIOD,
    build_date_spine,
    with_week_numbers,
)


def test_week_numbers_match_python_reference(spark):
    rows = with_week_numbers(build_date_spine(spark, CALENDAR_PERIOD)).collect()
    assert len(rows) == 11_323
    for row in rows:
        year_start = row.date.replace(month=1, day=1)
        elapsed_weekdays = [
            (year_start + timedelta(n)).weekday()
            for n in range(1, (row.date - year_start).days + 1)
        ]
        assert row.iso_week == row.date.isocalendar().week
        assert row.sunday_week == 1 + elapsed_weekdays.count(6)
        assert row.monday_week == (
            7 - year_start.weekday() >= 4
        ) + elapsed_weekdays.count(0)


def test_month_period_includes_leap_day():
    assert Period.month_of(date(2004, 2, 10)) == (date(2004, 2, 1), date(2004, 2, 29))


def test_ratios_round_half_away_from_zero_and_return_null_on_division_by_zero(spark):
    pairs = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("0.01"), 200),
        (1, 0),
    ]
    df = create_dataframe(spark, pairs, "a decimal(9,2), n int")
    assert df.select(ratio("a", "n"), percent("a", "n")).collect() == [
        (Decimal("1.01"), Decimal("100.50")),
        (Decimal("-1.01"), Decimal("-100.50")),
        (Decimal("0.00"), Decimal("0.01")),
        (None, None),
    ]


def test_name_formatting_handles_nulls_and_accents(spark):
    df = create_dataframe(
        spark, [("éVA MARIE", None)], "first_name string, last_name string"
    )
    names = df.select(
        full_name(), full_name(absent=""), capitalize_first(col("first_name"))
    ).first()
    assert names == (None, "éVA MARIE ", "Éva marie")
