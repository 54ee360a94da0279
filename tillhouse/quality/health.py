"""Warehouse health checks: row counts, referential integrity and dimension history."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.model.calendar import CALENDAR_PERIOD
from tillhouse.model.dimensions import FULL_HISTORY
from tillhouse.model.facts import DATE_KEYS
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import with_match_flag
from tillhouse.plans import YEARLY_RUNS
from tillhouse.plans.dimension_loads import merge_all_dimensions
from tillhouse.plans.full_load import DIMENSION_SOURCES, ensure_loaded
from tillhouse.quality.counts import row_counts, table_totals
from tillhouse.quality.history_audit import audit_dimension
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse, create_literal_df


def warehouse_row_count_checks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check row count bounds: a complete calendar, one current dimension row per source id, and at least one sale.

    Loads the warehouse first if it has no fact table.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_loaded(landing, warehouse)
    source_counts = row_counts(
        {name: landing.ids(source) for name, source in DIMENSION_SOURCES.items()}
    )
    bounds = [
        {"table_name": "dim_date", "at_least": CALENDAR_PERIOD.days},
        *(
            {"table_name": name, "at_least": count, "at_most": count}
            for name, count in source_counts.items()
        ),
        {"table_name": "fact_sale", "at_least": 1},
    ]
    current_dims = {
        name: warehouse.read(name).filter("is_current = 1") for name in source_counts
    }
    counts = table_totals(
        {name: warehouse.read(name) for name in ("dim_date", "fact_sale")}
        | current_dims
    )
    return (
        counts.drop("total_amount")
        .join(
            create_literal_df(
                spark, bounds, "table_name string, at_least bigint, at_most bigint"
            ),
            "table_name",
        )
        .withColumn(
            "passed",
            expr("row_count BETWEEN at_least AND coalesce(at_most, row_count)"),
        )
    )


def count_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Count orphan rows for each dimension key and date key in the fact table.

    Fact rows are pre-aggregated by key and value in one pass, so only distinct values are looked up.
    """
    foreign_keys = {
        dimension.surrogate_key: (dimension.name, dimension.surrogate_key)
        for dimension in FULL_HISTORY
    }
    foreign_keys |= dict.fromkeys(DATE_KEYS, ("dim_date", "date_key"))
    stack_args = ", ".join(f"'{key}', bigint({key})" for key in foreign_keys)
    fact_keys = warehouse.read("fact_sale").selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS (key_name, value)"
    )
    dim_key_dfs = (
        warehouse.read(name).selectExpr(f"'{key}'", f"bigint({dim_key})")
        for key, (name, dim_key) in foreign_keys.items()
    )
    dim_keys = reduce(DataFrame.union, dim_key_dfs).toDF(*fact_keys.columns)
    value_counts = with_match_flag(
        fact_keys.groupBy(*fact_keys.columns).count(),
        dim_keys,
        fact_keys.columns,
        "is_known",
    )
    # Add a zero row per key so that every key appears in the result even if the fact table is empty.
    zero_records = [{"key_name": key, "count": 0} for key in foreign_keys]
    zero_rows = create_literal_df(
        warehouse.spark, zero_records, "key_name string, count bigint"
    )
    agg_exprs = F.sum("count").alias("fact_rows"), expr(
        "sum(if(is_known, 0, count)) AS orphan_rows"
    )
    counts = (
        value_counts.unionByName(zero_rows, allowMissingColumns=True)
        .groupBy("key_name")
        .agg(*agg_exprs)
    )
    return counts.withColumn("passed", col("orphan_rows") == 0)


def warehouse_orphan_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the fact table's seven foreign keys for orphans, loading the warehouse first if it has no fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_loaded(Landing(spark, source_dir), warehouse)
    return count_orphan_keys(warehouse)


def summarise_versions(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return one row of counts for a dimension: members, total/current/closed rows and members with invalid history."""
    audited = audit_dimension(warehouse, dimension)
    return audited.selectExpr(
        f"'{dimension.name}' AS table_name",
        "count(*) AS members",
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("total_rows", "current_rows", "closed_rows")
        ),
        "count_if(NOT passed) AS broken_members",
    )


def dimension_version_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Summarise and audit the four dimensions' history. If any is missing, first run a load at each of ``run_times``."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not all(warehouse.table(dimension.name).exists() for dimension in FULL_HISTORY):
        for run_time in run_times:
            merge_all_dimensions(
                landing.extracted_before(run_time), warehouse, run_time
            )
    return reduce(
        DataFrame.union,
        (summarise_versions(warehouse, dimension) for dimension in FULL_HISTORY),
    )
