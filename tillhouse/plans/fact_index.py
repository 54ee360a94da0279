"""Covering index on the sales fact, for lookups by dimension member or date without scanning the fact table.

The fact table can have only one sort order. The index stores a narrow copy of each sale for each of six lookup columns,
in one table that is range-partitioned by ``slot``: a hash of the column and value in the high bits, and the rental date
in the low bits. Sales with the same value are therefore co-located, a skewed value spans several ranges, and new dates
affect only the last of those ranges.

A seventh copy is keyed by the fact partition that contains the sale. It records what was indexed for a partition that
a load has since rewritten, so that only the delta has to be applied.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.model.facts import NATURAL_IDS
from tillhouse.runtime import materialize, working_files
from tillhouse.sources.tables import Table, find_changed_parts, is_in_parts
from tillhouse.sources.warehouse import Warehouse, create_literal_df

FACT_INDEX = "fact_sale_index"
INDEXED_COLUMNS = (*NATURAL_IDS, "rental_date_key", "return_date_key")
COVERED_COLUMNS = ("rental_id", *INDEXED_COLUMNS, "amount")

# A slot holds the low bits of a date key, which wrap around once a century. Slots fit in a double, as quantiles require.
_DAY_BITS, _HASH_BITS = 20, 32
_FIRST_SLOT = f"shiftleft(pmod(xxhash64(lookup_column, lookup_value), {1 << _HASH_BITS}), {_DAY_BITS})"
_PARTITION_COLUMN = "fact_part"

Lookup = tuple[str, int]


def _build_index_entries(sales_df: DataFrame) -> DataFrame:
    """Build index entries for ``sales_df``, which must include the fact partition column."""
    stack_args = ", ".join(
        f"'{name}', bigint({name})" for name in (*INDEXED_COLUMNS, _PARTITION_COLUMN)
    )
    entries_df = sales_df.selectExpr(
        f"stack({len(INDEXED_COLUMNS) + 1}, {stack_args}) AS (lookup_column, lookup_value)",
        *COVERED_COLUMNS,
    )
    slot = expr(f"{_FIRST_SLOT} + pmod(rental_date_key, {1 << _DAY_BITS})")
    return entries_df.filter("lookup_value IS NOT NULL").withColumn("slot", slot)


def find_index_ranges(
    index: Table, lookups: Iterable[Lookup]
) -> dict[Lookup, set[str]]:
    """Map each (column, value) lookup to the index ranges that may contain its sales."""
    rows = [
        {"lookup_column": column, "lookup_value": value} for column, value in lookups
    ]
    first_slots_df = create_literal_df(
        index.spark, rows, "lookup_column string, lookup_value bigint"
    ).selectExpr("*", _FIRST_SLOT)
    return {
        row[:2]: index.ranges_between(row[2], row[2] + (1 << _DAY_BITS) - 1)
        for row in first_slots_df.collect()
    }


def refresh_fact_index(warehouse: Warehouse) -> Table:
    """Build the index, or update it incrementally for rewritten fact partitions, and return it."""
    fact = warehouse.table("fact_sale")
    index = warehouse.table(FACT_INDEX, cluster_by="slot")
    partition_versions = fact.part_stamps()
    if partition_versions == index.note("fact"):
        return index
    stale_partitions = find_changed_parts(partition_versions, index.note("fact"))
    if stale_partitions >= partition_versions.keys():
        index.overwrite(
            _build_index_entries(
                fact.read_parts(partition_versions, _PARTITION_COLUMN)
            ),
            is_stored=True,
            fact=partition_versions,
        )
        return index
    ranges = set().union(
        *find_index_ranges(
            index,
            [(_PARTITION_COLUMN, int(partition)) for partition in stale_partitions],
        ).values()
    )
    indexed_df = index.read_parts(ranges).filter(
        (col("lookup_column") == _PARTITION_COLUMN)
        & is_in_parts("lookup_value", stale_partitions)
    )
    with working_files(warehouse.spark):
        previous_df = indexed_df.selectExpr(
            *COVERED_COLUMNS, f"lookup_value AS {_PARTITION_COLUMN}", "-1 AS sign"
        )
        combined_df = previous_df.union(
            fact.read_parts(stale_partitions, _PARTITION_COLUMN).selectExpr(
                *COVERED_COLUMNS, _PARTITION_COLUMN, "1"
            )
        )
        delta_df = materialize(
            combined_df.groupBy(*COVERED_COLUMNS, _PARTITION_COLUMN)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        deleted_keys_df = _build_index_entries(delta_df.filter("sign < 0")).select(
            "slot", "lookup_column", "rental_id"
        )
        index.replace_keys(
            deleted_keys_df,
            _build_index_entries(delta_df.filter("sign > 0")),
            fact=partition_versions,
        )
    return index


def refresh_fact_index_if_exists(warehouse: Warehouse) -> None:
    """Refresh the index after a load, if the warehouse has one."""
    if warehouse.table(FACT_INDEX).exists():
        refresh_fact_index(warehouse)
