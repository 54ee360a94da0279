"""Helpers for updating a table incrementally, without reading or rewriting unchanged partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.tallies import WriteMetrics
from tillhouse.runtime import materialize
from tillhouse.sources.tables import Load, Table


def append_counted(table: Table, rows: DataFrame, load: Load, **notes) -> None:
    """Append rows to an append-only table and update its ``row_count`` metadata from the write metrics."""
    metrics = WriteMetrics(F.count("*").alias("rows"))
    previous_count = table.note("row_count") or 0
    table.append(
        rows,
        load,
        tally=metrics,
        row_count=lambda: previous_count + metrics.figures["rows"],
        **notes
    )


def apply_deltas(
    table: Table,
    deltas: DataFrame,
    grain: Sequence[str],
    count: str,
    load: Load,
    **notes
) -> None:
    """Apply signed deltas to an aggregate table that is clustered by the first column of its ``grain``.

    All non-grain columns are summed, and a row is deleted when its ``count`` column drops to 0. A load that was
    already applied is skipped.
    """

    def sum_by_grain(rows: DataFrame) -> DataFrame:
        measures = (field for field in deltas.schema if field.name not in grain)
        return rows.groupBy(*grain).agg(
            *(F.sum(c.name).cast(c.dataType).alias(c.name) for c in measures)
        )

    if table.has_load(load):
        return
    if table.is_blank():
        table.overwrite(sum_by_grain(deltas).filter(col(count) > 0), load, **notes)
    else:
        keys = deltas.select(grain[0]).distinct()
        updated_totals = sum_by_grain(deltas.unionByName(table.matching(keys)))
        table.replace_keys(keys, updated_totals.filter(col(count) > 0), load, **notes)


def sync_table(table: Table, rows: DataFrame) -> None:
    """Sync a table to match ``rows``, which must be distinct and null-free. Skips the write if nothing has changed."""
    if table.is_blank():
        table.overwrite(rows)
        return
    signed_rows = rows.withColumn("_sign", lit(1)).unionByName(
        table.read().withColumn("_sign", lit(-1))
    )
    diff = materialize(
        signed_rows.groupBy(*rows.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    if not diff.isEmpty():
        table.replace_keys(diff.drop("_sign"), diff.filter("_sign > 0").drop("_sign"))
