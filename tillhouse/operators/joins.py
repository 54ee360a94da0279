"""Skew-tolerant lookup joins."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit
from pyspark.sql.types import IntegralType

from tillhouse.operators.ranges import covering_intervals, overlaps

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _opaque_key_expr(key: str, seed: int) -> str:
    """Build an expression that always equals ``key`` but that the optimizer treats as distinct for each ``seed``."""
    return f"greatest({key}, if(hash({key}) = {seed}, {key}, null))"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to a ``lookup_df`` with one row per join key.

    Spark broadcasts the lookup table if it is under the session's broadcast threshold. Otherwise both sides are
    shuffled and adaptive query execution (AQE) splits skewed partitions across tasks. AQE only does this when each
    side comes directly from a shuffle and nothing downstream relies on the join's partitioning, which rules out a
    plain join to a table just grouped by the key. Each lookup therefore joins on its own opaque key expression, so it
    shares no partitioning with upstream or downstream operators. The key column passes through unchanged, so filters
    on it are still pushed down to the scan.
    """
    keys = {name: (f"`{name}`", f"`_table_{name}`") for name in key_columns(on)}
    equality_op = "<=>" if null_safe else "="
    seed = crc32(repr((df.columns, lookup_df.columns, how)).encode()) >> 1
    condition = " AND ".join(
        f"{_opaque_key_expr(key, seed)} {equality_op} {_opaque_key_expr(alias, 0)}"
        for key, alias in keys.values()
    )
    value_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [f"`{name}`" for name in lookup_df.columns if name not in keys]
    )
    lookup_df = lookup_df.selectExpr(
        *(f"{key} AS {alias}" for key, alias in keys.values()), *value_columns
    )
    return df.join(lookup_df, expr(condition), how).drop(
        *(f"_table_{name}" for name in keys)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the distinct ``keys``. An integer first key column also enables file skipping."""
    key_field = keys.schema[0]
    if isinstance(key_field.dataType, IntegralType):
        df = df.filter(
            overlaps(
                covering_intervals(keys, key_field.name), key_field.name, key_field.name
            )
        )
    return lookup(df, keys, keys.columns, "left_semi")


def with_match_flag(
    df: DataFrame, ids: DataFrame, on: Key, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key is in the distinct ``ids``."""
    flagged_ids = ids.select(*key_columns(on), lit(True).alias(flag_column))
    return lookup(df, flagged_ids, on, "left").withColumn(
        flag_column, isnotnull(flag_column)
    )
