"""Diff two large tables without joining them, using a tree of order-independent checksums over key ranges.

A range's checksum is the sum of its left row hashes minus the sum of its right row hashes, so it is 0 when the sides
match, regardless of row order or partitioning. Each task shuffles one partial sum per range. Only ranges with a nonzero
checksum are subdivided, and only mismatched leaves need a row-level comparison. This also catches offsetting errors
that would cancel out in a column total.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    try_divide,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ranges import (
    constant_array,
    count_and_center,
    quantile_boundaries,
    range_index,
)
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.runtime import materialize

FAN_OUT, LEAF_ROWS = 256, 16


@dataclass(frozen=True)
class ChecksumMismatches:
    """Each side's rows in mismatched leaf ranges, and the number of mismatched ranges at each tree level."""

    left: DataFrame
    right: DataFrame
    differing: list[int]


def _approx_percent_rank(boundaries: list[int], key: str) -> Column:
    """Estimate the fraction of rows with a lower key by interpolating linearly between the quantile ``boundaries``."""
    index = range_index(boundaries[:-1], col(key))
    bounds = constant_array(boundaries).cast("array<double>")
    fraction = try_divide(
        col(key).cast("double") - get(bounds, index),
        get(bounds, index + 1) - get(bounds, index),
    )
    return (index + coalesce(fraction, lit(0))) / (len(boundaries) - 1)


def find_checksum_mismatches(
    left: DataFrame,
    right: DataFrame,
    key: str,
    fan_out: int = FAN_OUT,
    rows_per_leaf: int = LEAF_ROWS,
) -> ChecksumMismatches:
    """Filter two tables with the same schema down to the small ranges of ``key`` in which they differ.

    Ranges have roughly equal row counts regardless of key distribution. Keys must be non-null. Duplicate rows are
    allowed and comparison is null-safe. A difference is missed only if 64-bit hashes cancel out. Both sides are
    scanned several times.
    """
    ids = left.select(key).union(right.select(key))
    min_key, max_key, row_count, median = ids.agg(
        F.min(key), F.max(key), *count_and_center(col(key))
    ).first()
    if not row_count:
        return ChecksumMismatches(left, right, [])
    num_leaves = math.ceil(row_count / 2 / rows_per_leaf)
    splits = [
        split
        for split in quantile_boundaries(ids, col(key), math.isqrt(num_leaves), median)
        if min_key < split < max_key
    ]
    leaf = least(
        floor(_approx_percent_rank([min_key, *splits, max_key], key) * num_leaves),
        lit(num_leaves - 1),
    )
    row_hash = xxhash64(
        *(part for name in left.columns for part in (isnull(name), col(name)))
    )

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            leaf.alias("leaf"), (row_hash.cast("decimal(20,0)") * sign).alias("digest")
        )

    hashes = compute_signed_hashes(left, 1).union(compute_signed_hashes(right, -1))
    mismatch_counts = []
    for level in reversed(range(max(1, math.ceil(math.log(num_leaves, fan_out))))):
        bucketed = hashes.withColumn("range", expr(f"leaf div {fan_out**level}"))
        metrics = WriteMetrics(count("*").alias("n"))
        checksums = bucketed.groupBy("range").agg(F.sum("digest").alias("checksum"))
        mismatched_ranges = materialize(
            metrics.on(checksums.filter("checksum != 0").select("range"))
        )
        mismatch_counts.append(metrics.figures["n"])
        if not mismatch_counts[-1]:
            return ChecksumMismatches(left.limit(0), right.limit(0), mismatch_counts)
        if level:
            hashes = materialize(
                lookup(bucketed, mismatched_ranges, "range", "left_semi").drop("range")
            )
    sides = (df.withColumn("_leaf", leaf) for df in (left, right))
    filtered_sides = (
        lookup(df, mismatched_ranges.toDF("_leaf"), "_leaf", "left_semi").drop("_leaf")
        for df in sides
    )
    return ChecksumMismatches(*filtered_sides, mismatch_counts)
