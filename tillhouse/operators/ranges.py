"""Key ranges based on the data distribution: quantile buckets and intervals that cover a set of keys."""

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    percentile_approx,
    try_subtract,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

# Maximum number of buckets per pass, with each boundary accurate to 1/20 of a bucket's size.
MOST_PIECES, QUANTILE_PRECISION = 4096, 20
# Number of equal-width bins used to find gaps between keys, and maximum number of covering intervals.
CELLS, MOST_INTERVALS = 4096, 16


def key_as_number(df: DataFrame, key: str) -> Column:
    """Cast the key to bigint, converting dates to days since the Unix epoch."""
    return (
        unix_date(key) if isinstance(df.schema[key].dataType, DateType) else col(key)
    ).cast("bigint")


def constant_array(values: Sequence, element_type: str = "bigint") -> Column:
    """Build an array as a single constant in the query plan. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quantile_boundaries(
    df: DataFrame, value: Column, num_buckets: int, center: int
) -> list[int]:
    """Return split points that divide the rows into roughly equal buckets. A value that fills a bucket gets its own.

    Spark computes quantiles as doubles, so values are offset from a nearby ``center`` to preserve precision.
    """
    num_buckets = min(num_buckets, MOST_PIECES)
    if num_buckets < 2:
        return []
    probabilities = expr(
        f"array({', '.join(f'{bucket / num_buckets}D' for bucket in range(1, num_buckets))})"
    )
    centered = coalesce(
        try_subtract(value, lit(center)).cast("double"), value.cast("double") - center
    )
    offsets = (
        df.agg(
            percentile_approx(centered, probabilities, QUANTILE_PRECISION * num_buckets)
        ).first()[0]
        or []
    )
    splits = [center + int(offset) for offset in offsets]
    hot_key_ends = (
        split + 1 for split, next_split in pairwise(splits) if split == next_split
    )
    return sorted(
        {min(max(split, LOWEST_ID), HIGHEST_ID) for split in (*splits, *hot_key_ends)}
    )


def count_and_center(value: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the row count and the approximate median, which is robust to outliers."""
    return count("*"), coalesce(
        percentile_approx(value, 0.5, QUANTILE_PRECISION), lit(0)
    )


def _bisection_steps(starts: Sequence[int]) -> list[int]:
    return [1 << bit for bit in reversed(range((len(starts) - 1).bit_length()))]


def range_index(starts: Sequence[int], value: Column) -> Column:
    """Binary search the ascending ``starts`` for the index of the last entry <= ``value``, or 0 if there is none."""
    if len(starts) < 2:
        return lit(0)
    starts_array = constant_array(starts)
    steps = _bisection_steps(starts)

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(starts_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(constant_array(steps, "int"), lit(0), advance_index)


def range_start(starts: Sequence[int], value: Column) -> Column:
    return get(constant_array(starts), range_index(starts, value))


def with_range_start(
    df: DataFrame, name: str, starts: Sequence[int], value: Column
) -> DataFrame:
    """Add :func:`range_start` using one projection per search step, which supports codegen, unlike ``F.aggregate``.

    Don't filter or join on the new column: predicate pushdown would inline the steps into one another.
    """
    starts_array = constant_array(starts)
    index = lit(0)
    for step in _bisection_steps(starts):
        df = df.withColumn(
            name,
            when(get(starts_array, index + step) <= value, index + step).otherwise(
                index
            ),
        )
        index = col(name)
    return df.withColumn(name, get(starts_array, index))


def covering_intervals(keys: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a few closed intervals that cover all ids and exclude the widest gaps, such as after an isolated old id."""
    min_key, max_key, key_count = keys.agg(F.min(key), F.max(key), count(key)).first()
    if not key_count or max_key - min_key < 4 * key_count:
        return [(min_key, max_key)] if key_count else []
    bins = keys.filter(isnotnull(key)).groupBy(
        expr(f"`{key}` div {(max_key - min_key) // CELLS + 1}")
    )
    bin_bounds = sorted(row[1:] for row in bins.agg(F.min(key), F.max(key)).collect())
    gaps = [
        (prev_max, next_min) for (_, prev_max), (next_min, _) in pairwise(bin_bounds)
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MOST_INTERVALS - 1]
    )
    return [
        (start, end)
        for (_, start), (end, _) in pairwise(
            [(None, min_key), *widest_gaps, (max_key, None)]
        )
    ]


def overlaps(
    intervals: Sequence[tuple[int, int]], min_column: str, max_column: str
) -> Column:
    """Test whether the range between two columns overlaps any interval. Scans use this to skip files and row groups."""
    conditions = (
        f"(`{max_column}` >= {start} AND `{min_column}` <= {end})"
        for start, end in intervals
    )
    return expr(" OR ".join(conditions) or "false")
