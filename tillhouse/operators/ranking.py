"""Global row numbers, tiles, percentiles and ranks without a single-partition sort."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ranges import constant_array
from tillhouse.runtime import checkpoint, materialize

# Number of low bits in which monotonically_increasing_id() stores a row's index within its partition.
_INDEX_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame of ``count`` rows with a contiguous, zero-based ``position`` column."""

    rows: DataFrame
    count: int

    def values_at(self, column: str, positions: Iterable[int]) -> dict[int, Any]:
        """Collect the column's values at a small number of positions, keyed by position."""
        return dict(
            self.rows.filter(col("position").isin(*positions))
            .select("position", column)
            .collect()
        )

    def percentiles(
        self, column: str, fractions: Sequence[Decimal]
    ) -> list[Decimal | None]:
        """Return exact, linearly interpolated percentiles of a decimal column, which must ascend with ``position``."""
        if not self.count:
            return [None] * len(fractions)
        weighted_indices = [
            divmod(fraction * (self.count - 1), 1) for fraction in fractions
        ]
        values = self.values_at(
            column,
            {int(index) + offset for index, _ in weighted_indices for offset in (0, 1)},
        )
        return [
            (
                values[index] + weight * (values[index + 1] - values[index])
                if weight
                else values[index]
            )
            for index, weight in weighted_indices
        ]

    def tile_end(self, tile: int, num_tiles: int) -> int:
        """Return the row count of tiles 1 through ``tile``. Tile sizes differ by at most one, with larger tiles first."""
        size, remainder = divmod(self.count, num_tiles)
        return tile * size + min(tile, remainder)

    def tile(self, num_tiles: int) -> Column:
        """Return each row's one-based tile number, equivalent to SQL's NTILE."""
        position = col("position")
        return sum(
            (
                (position >= self.tile_end(tile, num_tiles)).cast("int")
                for tile in range(1, num_tiles)
            ),
            lit(1),
        )


def number_rows(rows: DataFrame, *order: Column | str) -> NumberedRows:
    """Number rows in the given order, or in arbitrary order without a shuffle if none is given.

    Each task numbers its own partition, and cumulative partition sizes turn these indices into global positions. The
    indexed rows are materialized to shared storage first, so positions stay stable if an executor is lost.
    """
    ordered = rows.orderBy(*order) if order else rows
    indexed = materialize(ordered.withColumn("position", monotonically_increasing_id()))
    partition_id = expr(f"int(position >> {_INDEX_BITS})")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = get(constant_array(list(offsets)), partition_id)
    local_index = expr(f"position % {1 << _INDEX_BITS}")
    return NumberedRows(
        indexed.withColumn("position", offset + local_index),
        sum(partition_sizes.values()),
    )


def next_key(stored: DataFrame, name: str, first: int = 1) -> Column:
    """Return a scalar subquery for the maximum stored key plus one, or ``first`` if there is none."""
    return stored.selectExpr(f"coalesce(max(`{name}`) + 1, {first})").scalar()


def with_surrogate_key(
    rows: DataFrame, name: str, first: Column | int, *order: Column | str
) -> DataFrame:
    """Prepend a contiguous surrogate key ``name`` starting at ``first``. Pass ``order`` to make it deterministic."""
    return (
        number_rows(rows, *order)
        .rows.select((col("position") + first).alias(name), "*")
        .drop("position")
    )


def top_n(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows with a one-based ``position``. Each task emits only its local top ``n``."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def with_rank(
    rows: DataFrame, count: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by a count column, descending. Ties share a rank and leave gaps, as in SQL's RANK.

    Only the distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct values, so window
    partitions stay small even for a heavily skewed group.
    """
    rows = materialize(rows)
    window = Window.partitionBy(*within).orderBy(desc(count))
    tie_counts = rows.groupBy(*within, count).agg(F.count("*").alias("_ties"))
    ranks = tie_counts.select(
        *within,
        count,
        (F.sum("_ties").over(window) - col("_ties") + 1).cast("int").alias(name),
    )
    return lookup(rows, ranks, [*within, count], null_safe=True)


def with_global_aggregate(rows: DataFrame, name: str, aggregate: Column) -> DataFrame:
    """Add a global aggregate to every row, computing the input once and never moving it to a single partition."""
    rows = checkpoint(rows)
    return rows.withColumn(name, rows.agg(aggregate).scalar())
