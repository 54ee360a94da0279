"""Jobs that write the aggregate tables. ``data_dir`` holds either the source tables or a loaded warehouse."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.model import aggregates
from tillhouse.model.aggregates import (
    NATURAL_KEYS,
    SURROGATE_KEYS,
    DimensionKeys,
    basic_table,
    detailed_table,
)
from tillhouse.model.classes import by_decile
from tillhouse.model.facts import MEASURES
from tillhouse.model.star import Star, open_star
from tillhouse.quality.counts import row_counts, table_totals
from tillhouse.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    working_files,
)
from tillhouse.sources.tables import find_changed_parts, is_in_parts
from tillhouse.sources.warehouse import Warehouse


def _write_basic_aggregates(
    sales: DataFrame, keys: DimensionKeys, store: Callable[[str, DataFrame], DataFrame]
) -> None:
    """Write the five basic aggregates via ``store``, which returns the written data. Only two of them scan sales."""

    def write_aggregate(source_df: DataFrame, name: str) -> DataFrame:
        return store(name, aggregates.build_basic_aggregate(name, source_df, keys))

    run_concurrently(
        sales.sparkSession,
        lambda: map_concurrently(
            sales.sparkSession,
            partial(write_aggregate, write_aggregate(sales, "by_customer")),
            aggregates.ROLLUP_AGGREGATES,
        ),
        lambda: write_aggregate(sales, "by_product"),
    )


def rebuild_basic_aggregates(warehouse: Warehouse) -> None:
    """Refresh the five basic aggregates by surrogate key, rebuilding only the months that changed in the fact table.

    Each aggregate records the state of the fact partitions it was built from, so the next run recovers from an
    interrupted one.
    """
    tables = {
        name: warehouse.table(name, partition_by="rental_month")
        for name in aggregates.basic_grains()
    }
    partition_versions = warehouse.table("fact_sale").part_stamps()
    stale_months = {
        month
        for table in tables.values()
        for month in find_changed_parts(partition_versions, table.note("fact"))
    }
    is_stale = is_in_parts("rental_month", stale_months)

    def overwrite_stale_partitions(name: str, rows: DataFrame) -> DataFrame:
        tables[name].replace_parts(
            stale_months,
            rows.selectExpr("*", "int(date_key div 100) AS rental_month"),
            fact=partition_versions,
        )
        return warehouse.read(name).filter(is_stale)

    _write_basic_aggregates(
        warehouse.read("fact_sale").filter(is_stale),
        SURROGATE_KEYS,
        overwrite_stale_partitions,
    )


def _materialize_sales(star: Star, *columns: str) -> DataFrame:
    """Return sales for reuse across aggregates, materializing them first if they are derived from the sources."""
    sales = star.sales().select("rental_date_key", *NATURAL_KEYS, *columns)
    return sales if star.loaded_at else materialize(sales)


def refresh_aggregates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the five ``basic_*`` aggregates by natural key, and return their union.

    Row counts are recorded for each aggregate and for the fact table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with working_files(spark):
        fact = _materialize_sales(open_star(spark, data_dir), "amount", "is_late")
        _write_basic_aggregates(
            fact,
            NATURAL_KEYS,
            lambda name, rows: warehouse.replace(basic_table(name), rows),
        )
        written = {
            name: warehouse.read(basic_table(name))
            for name in aggregates.basic_grains()
        }
        warehouse.record(
            "refresh_aggregates",
            datetime.now(),
            row_counts({"fact_sale": fact, **written}),
        )
    labelled_dfs = (
        df.withColumn("agg_name", lit(name)) for name, df in written.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    grain = ("date_key", "store_id", "customer_id", "staff_id", "film_id")
    return combined.select(
        "agg_name", *grain, "rental_count", "total_amount", "late_count"
    )


def _write(
    star: Star, name: str, rows: DataFrame, warehouse_dir: str | None
) -> DataFrame:
    """Overwrite a detailed aggregate, recording the fact table's load time so that reports can detect staleness."""
    table = Warehouse(rows.sparkSession, warehouse_dir).table(detailed_table(name))
    table.overwrite(rows, star.loaded_at)
    return table.read()


def write_detailed_aggregates(star: Star, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the seven ``detailed_*`` aggregates concurrently, using decile classes, and return the written data."""
    with working_files(warehouse.spark):
        sales, customers = run_concurrently(
            warehouse.spark,
            lambda: _materialize_sales(star, "category_name", *MEASURES),
            lambda: materialize(
                star.customers().join(star.customer_classes(by_decile), "customer_id")
            ),
        )
        tables = aggregates.build_detailed_aggregates(sales, customers)
        written = map_concurrently(
            warehouse.spark,
            lambda name: _write(star, name, tables[name], warehouse.folder),
            tables,
        )
    return dict(zip(tables, written))


def refresh_detailed_aggregates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the seven detailed aggregates in one pass over the sales, and return each one's row count and amount."""
    return table_totals(
        write_detailed_aggregates(
            open_star(spark, data_dir), Warehouse(spark, warehouse_dir)
        )
    )


def agg_by_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sales per day, customer and store, with the decile class, late returns and unreturned rentals."""
    star = open_star(spark, data_dir)
    agg_df = aggregates.by_customer(*star.sales_and_classes(by_decile))
    return _write(star, "by_customer", agg_df, warehouse_dir)


def agg_by_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sales per day, film and store, with average rental duration in days and late returns."""
    star = open_star(spark, data_dir)
    return _write(
        star, "by_product", aggregates.by_product(star.sales()), warehouse_dir
    )


def agg_by_store(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sales per day and store, with cost at risk and revenue per customer."""
    star = open_star(spark, data_dir)
    return _write(star, "by_store", aggregates.by_store(star.sales()), warehouse_dir)


def agg_by_staff(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sales per day, staff member and store, with customers served and revenue per order."""
    star = open_star(spark, data_dir)
    return _write(star, "by_staff", aggregates.by_staff(star.sales()), warehouse_dir)


def agg_by_date_cumulative(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sales per day and store, with the late rate and year-to-date revenue."""
    star = open_star(spark, data_dir)
    return _write(star, "by_date", aggregates.by_date(star.sales()), warehouse_dir)


def agg_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sales per day, main category and store, with distinct customers and averages."""
    star = open_star(spark, data_dir)
    return _write(
        star, "by_category", aggregates.by_category(star.sales()), warehouse_dir
    )


def agg_by_region(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sales per day and customer city, with revenue per customer and the share of active customers."""
    star = open_star(spark, data_dir)
    return _write(
        star,
        "by_region",
        aggregates.by_region(star.sales(), star.customers()),
        warehouse_dir,
    )


def approx_distinct_customers_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per day, store and category, and roll the sketches up to estimate distinct customers."""
    sketches = aggregates.customer_sketches(open_star(spark, data_dir).sales())
    return aggregates.roll_up_sketches(
        Warehouse(spark, warehouse_dir).replace("customer_sketches", sketches)
    )
