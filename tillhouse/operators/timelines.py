"""Time-series operators per key: lag/lead, running totals and as-of joins.

A window partitioned by key alone would send a hot key to a single task. To handle skew, these operators
range-partition the rows into segments of roughly equal size, compute within each segment, and then combine the results
using at most two rows per segment. The as-of join only splits the versions into pages, and never sorts the left side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import materialize

# Maximum number of versions that a row is compared with at once.
PAGE_SIZE = 64


def _with_segment(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``_segment`` id that increases with ``order_by`` within each key. Tied rows share a segment."""
    return df.repartitionByRange(key, *order_by).withColumn(
        "_segment", spark_partition_id()
    )


def with_adjacent_rows(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` per key, null at either end.

    ``order_by`` must be unique within a key.
    """
    row_struct = struct(*columns)
    segment_window = Window.partitionBy(key, "_segment").orderBy(*order_by)
    df = _with_segment(df, key, order_by).withColumns(
        {
            "previous": lag(row_struct).over(segment_window),
            "next": lead(row_struct).over(segment_window),
        }
    )
    # Interior rows stay partitioned by segment; the boundary rows of all a key's segments share one window partition.
    interior_segment = expr(
        "if(previous IS NOT NULL AND next IS NOT NULL, _segment, null)"
    )
    boundary_window = Window.partitionBy(key, interior_segment).orderBy(*order_by)
    return df.withColumns(
        {
            "previous": coalesce("previous", lag(row_struct).over(boundary_window)),
            "next": coalesce("next", lead(row_struct).over(boundary_window)),
        }
    ).drop("_segment")


def with_running_total(
    df: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, up to and including the row's ``time_col``, defaulting to 0."""
    segmented = materialize(_with_segment(df, key, [time_col]))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        segmented.groupBy(key, "_segment")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            key, "_segment", F.sum(value_col).over(preceding_window).alias("_before")
        )
    )
    segment_running_sum = F.sum(value_col).over(
        Window.partitionBy(key, "_segment").orderBy(time_col)
    )
    joined = segmented.join(offsets, [key, "_segment"], "left").withColumn(
        "_within", segment_running_sum
    )
    return joined.select(
        *df.columns,
        (zero_if_null("_before") + zero_if_null("_within")).alias(output_col),
    )


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Left-join each row to the latest version of its key whose ``valid_from_col`` is at or before ``time_col``.

    Ties on ``valid_from_col`` resolve to the greatest version, and a null key or time never matches. A key's versions
    are collected into one page and joined with a plain :func:`lookup`, so ``df`` may be arbitrarily skewed on key and
    time. If any history exceeds ``page_size``, all are split into pages, and a recursive call finds each row's page.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two versions")
    version = struct(
        valid_from_col,
        *(name for name in versions.columns if name not in (key, valid_from_col)),
    )
    entries = versions.dropna(subset=[key, valid_from_col]).select(
        key, version.alias("_version")
    )
    left_df = df
    join_keys = [key]
    if (
        not entries.groupBy(key)
        .agg(count("*").alias("_length"))
        .filter(col("_length") > page_size)
        .isEmpty()
    ):
        numbered = number_rows(
            entries.toDF("_key", "_version"), "_key", "_version"
        ).rows
        entries = numbered.selectExpr(
            f"_key AS `{key}`", "_version", f"position div {page_size} AS _page"
        )
        page_index = entries.groupBy(key, "_page").agg(
            F.min(col("_version")[valid_from_col]).alias("_opens")
        )
        left_df = lookup_as_of(df, page_index, key, time_col, "_opens", page_size)
        join_keys = [key, "_page"]
    pages = entries.groupBy(*join_keys).agg(collect_list("_version").alias("_versions"))
    effective_version = array_max(
        F.filter("_versions", lambda v: v[valid_from_col] <= col(time_col))
    )
    return (
        lookup(left_df, pages, join_keys, "left")
        .withColumn("_held", effective_version)
        .select(*df.columns, "_held.*")
    )
