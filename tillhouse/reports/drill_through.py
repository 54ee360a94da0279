"""Drill-through from report aggregates to the underlying sales rows."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, min_by, struct, try_divide

from tillhouse.operators.joins import lookup
from tillhouse.plans.fact_index import (
    COVERED_COLUMNS,
    INDEXED_COLUMNS,
    Lookup,
    find_index_ranges,
    refresh_fact_index,
)
from tillhouse.plans.full_load import ensure_loaded
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse, create_literal_df

# Metrics logged for each lookup, with their data types.
LOOKUP_METRICS = {
    "lookup_column": "string",
    "lookup_value": "bigint",
    "ranges_read": "int",
    "bytes_read": "bigint",
    "fact_bytes": "bigint",
}


def look_up_sales(warehouse: Warehouse, lookups: Iterable[Lookup]) -> DataFrame:
    """Return the sales for each distinct (column, value) pair, tagged with ``lookup_column`` and ``lookup_value``.

    The size of the files each lookup reads is recorded in the load log, along with the size of the fact table.
    """
    lookups = sorted(set(lookups))
    if unindexed_cols := {column for column, _ in lookups} - set(INDEXED_COLUMNS):
        raise ValueError(
            f"sales can be looked up by {', '.join(INDEXED_COLUMNS)}, not by {', '.join(sorted(unindexed_cols))}"
        )
    index = refresh_fact_index(warehouse)
    fact_bytes = warehouse.table("fact_sale").stored_bytes()
    ranges = find_index_ranges(index, lookups)
    for lookup_key, partitions in ranges.items():
        metrics = (
            *lookup_key,
            len(partitions),
            index.stored_bytes(partitions),
            fact_bytes,
        )
        warehouse.record("lookup", datetime.now(), dict(zip(LOOKUP_METRICS, metrics)))
    lookup_key = [
        {"lookup_column": column, "lookup_value": value} for column, value in lookups
    ]
    keys_df = create_literal_df(
        warehouse.spark, lookup_key, "lookup_column string, lookup_value bigint"
    )
    candidates = index.read_parts(set().union(*ranges.values())).filter(
        col("lookup_value").isin([v for _, v in lookups])
    )
    return lookup(candidates, keys_df, keys_df.columns, "left_semi").select(
        *keys_df.columns, *COVERED_COLUMNS
    )


def lookup_costs(warehouse: Warehouse) -> DataFrame:
    """Return the metrics of every logged lookup, including bytes read as a fraction of the fact table size."""
    return warehouse.recorded("lookup", LOOKUP_METRICS).withColumn(
        "share", try_divide("bytes_read", "fact_bytes")
    )


def drill_through(
    spark: SparkSession, warehouse_dir: str, column: str, value: int
) -> DataFrame:
    """Return all sales for one customer_id, staff_id, film_id, store_id, rental_date_key or return_date_key.

    An ID matches sales across all its dimension versions; an unknown value returns no rows. The first lookup builds
    the fact table's index, and subsequent loads keep it up to date.
    """
    return look_up_sales(Warehouse(spark, warehouse_dir), [(column, value)]).select(
        *COVERED_COLUMNS
    )


def _representative_lookups(landing: Landing, fact: DataFrame) -> set[Lookup]:
    """Return each indexed column's most frequent value (smallest on ties) and its values in the first and last sale."""
    stack_args = ", ".join(f"'{name}', bigint({name})" for name in INDEXED_COLUMNS)
    counts = (
        fact.selectExpr(f"stack({len(INDEXED_COLUMNS)}, {stack_args}) AS (name, value)")
        .groupBy("name", "value")
        .count()
    )
    most_frequent = (
        counts.dropna()
        .groupBy("name")
        .agg(expr("min_by(value, struct(-count, value))"))
    )
    dated_sales = fact.join(landing.latest("raw_rental", "rental_date"), "rental_id")
    boundary_sales = dated_sales.agg(
        *(
            agg_fn(struct(*INDEXED_COLUMNS), struct("rental_date", "rental_id"))
            for agg_fn in (min_by, max_by)
        )
    )
    boundary_lookups = {
        pair
        for sale in boundary_sales.first()
        if sale
        for pair in sale.asDict().items()
        if pair[1] is not None
    }
    return boundary_lookups | set(map(tuple, most_frequent.collect()))


def fact_sale_drill_through(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Look up the most frequent, first and last value of each indexed column, loading the fact table if missing."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_loaded(landing, warehouse)
    refresh_fact_index(warehouse)
    return look_up_sales(
        warehouse, _representative_lookups(landing, warehouse.read("fact_sale"))
    )
