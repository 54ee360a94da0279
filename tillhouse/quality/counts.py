"""Compute row counts and totals for multiple tables in a single job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from tillhouse.functions.money import MONEY_TYPE, to_money
from tillhouse.sources.warehouse import create_literal_df

AMOUNT_COLUMNS = ("amount", "total_amount")
TOTALS_SCHEMA = f"table_name string, row_count bigint, total_amount {MONEY_TYPE}"


class CheckFailed(RuntimeError):
    """Raised when the output of a load fails validation."""


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return row counts keyed by table name."""
    table_names = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("name")) for name, df in tables.items()),
    )
    return dict.fromkeys(tables, 0) | dict(
        table_names.groupBy("name").count().collect()
    )


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``total_amount`` per ``table_name``. The total is null if there is no amount column."""
    amount_cols = {
        name: next((c for c in AMOUNT_COLUMNS if c in df.columns), None)
        for name, df in tables.items()
    }
    # Add a zero row per table so that empty tables still appear in the result.
    zero_rows = create_literal_df(
        next(iter(tables.values())).sparkSession,
        [
            {"table_name": name, "rows": 0, "amount": amount_col and 0}
            for name, amount_col in amount_cols.items()
        ],
        f"table_name string, rows bigint, amount {MONEY_TYPE}",
    )
    projections = (
        df.select(lit(name), lit(1), to_money(amount_cols[name] or lit(None)))
        for name, df in tables.items()
    )
    grouped = reduce(DataFrame.union, projections, zero_rows).groupBy("table_name")
    return grouped.agg(
        F.sum("rows").alias("row_count"),
        to_money(F.sum("amount")).alias("total_amount"),
    )


def count_conditions(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count total ``rows`` and matches (``hits``) per condition ``name`` in one pass. A null result is not a match."""
    count_structs = (
        struct(
            lit(name).alias("name"),
            count("*").alias("rows"),
            count_if(condition).alias("hits"),
        )
        for name, condition in conditions.items()
    )
    return df.agg(array(*count_structs).alias("lines")).select(inline("lines"))


def require_counts(actual: Mapping[str, int], expected: Mapping[str, int]) -> None:
    """Raise :class:`CheckFailed` unless every table in ``expected`` has exactly its expected row count."""
    mismatches = [
        f"{name} has {actual.get(name)} rows, not {n}"
        for name, n in expected.items()
        if actual.get(name) != n
    ]
    if mismatches:
        raise CheckFailed("; ".join(mismatches))
