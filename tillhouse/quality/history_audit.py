"""Audit an SCD Type 2 dimension for internal consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.history import Dimension
from tillhouse.sources.warehouse import Warehouse


def audit_history(
    versions: DataFrame,
    key: str,
    start_col: str = "effective_date",
    end_col: str = "expiry_date",
) -> DataFrame:
    """Count total, current and closed rows per key, and the pairs of rows with overlapping validity intervals.

    ``passed`` means exactly one current row and no overlaps. Validity intervals are half-open: ``[start_col, end_col)``.
    Overlaps are counted with a sweep line over interval start and end events, which avoids a self-join and leaves
    at most one row per key and load to sort.
    """
    count_cols = ("rows", "current", "opened", "closed")
    has_duration = expr(f"int({end_col} IS NULL OR {start_col} < {end_col})")
    events = versions.withColumn("lasts", has_duration).selectExpr(
        key,
        f"""stack(2, {start_col}, 1, is_current, lasts, 0, coalesce({end_col}, {start_col}), 0, 0, 0, if({end_col} IS NULL, 0, lasts))
            AS (moment, rows, current, opened, closed)""",
    )
    event_counts = events.groupBy(key, "moment").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    active_count = F.sum(expr("opened - closed")).over(
        Window.partitionBy(key).orderBy("moment")
    )
    # Versions that start at the same time overlap each other and every earlier version that is still active.
    overlap_count = expr("opened * (opened - 1) div 2 + opened * (valid - opened)")
    return (
        event_counts.withColumn("valid", active_count)
        .groupBy(key)
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum("current").alias("current_rows"),
            expr("sum(rows - current) AS closed_rows"),
            F.sum(overlap_count).alias("overlapping_pairs"),
        )
        .withColumn("passed", expr("current_rows = 1 AND overlapping_pairs = 0"))
    )


def audit_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Audit a stored dimension, using its load timestamps as the validity intervals."""
    return audit_history(
        warehouse.read(dimension.name),
        dimension.natural_key,
        "effective_from",
        "expires_at",
    )
