"""Compare a query's result with that of its plain SQL statement."""

from collections import Counter
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plain_sql import get_statement
from tillhouse.sources.schemas import SOURCE_TABLES


def column_types(rows: list) -> list[set[type]]:
    """Return the Python types in each column, to distinguish decimals, floats and integers that compare equal."""
    return [{type(value) for value in column} for column in zip(*rows)]


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison. Floats are rounded; decimals must match exactly."""
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return to_multiset((df.select(*columns) if columns else df).collect())


def run_sql(source_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, query: Callable, source_dir: str) -> None:
    columns, expected_rows = run_sql(source_dir, get_statement(query))
    assert (
        result_df.columns == columns
    ), f"columns {result_df.columns} should be {columns}"
    actual_rows = result_df.collect()
    actual = to_multiset(actual_rows)
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
    assert dict(zip(columns, column_types(actual_rows))) == dict(
        zip(columns, column_types(expected_rows))
    )
