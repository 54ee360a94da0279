"""Referential integrity checks for the source files, which cannot enforce foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tillhouse.operators.joins import with_match_flag
from tillhouse.sources.landing import Landing
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.warehouse import create_literal_df

FOREIGN_KEYS = {
    "raw_rental": ("inventory_id", "customer_id", "staff_id"),
    "raw_payment": ("rental_id", "customer_id", "staff_id"),
    "raw_customer": ("address_id", "store_id"),
    "raw_staff": ("address_id", "store_id"),
    "raw_store": ("address_id", "manager_staff_id"),
    "inventory": ("film_id", "store_id"),
    "raw_dining_order": ("customer_id", "staff_id", "cashier_id"),
    "dining_line": ("order_id", "item_id"),
    "stock_line": ("staff_id",),
}
# A foreign key has the same name as its parent table's primary key, except for the two staff role columns.
PARENT_TABLES = {table.key: name for name, table in SOURCE_TABLES.items()} | {
    "manager_staff_id": "raw_staff",
    "cashier_id": "raw_staff",
}
REFERENCE_COLUMNS = ("table_name", "column_name", "parent_table")


def _check_table_references(landing: Landing, table_name: str) -> DataFrame:
    """Return one row per non-null foreign key reference with an ``is_broken`` flag, reading the table once."""
    source = SOURCE_TABLES[table_name]
    fk_cols = FOREIGN_KEYS[table_name]
    df = (
        landing.latest(table_name, *fk_cols)
        if source.is_landing
        else landing.rows(table_name)
    )
    for column in fk_cols:
        df = with_match_flag(
            df, landing.ids(PARENT_TABLES[column]).toDF(column), column, f"has_{column}"
        )
    stack_args = ", ".join(
        f"'{column}', '{PARENT_TABLES[column]}', {column}, NOT has_{column}"
        for column in fk_cols
    )
    stack_expr = f"stack({len(fk_cols)}, {stack_args}) AS (column_name, parent_table, named_id, is_broken)"
    return df.selectExpr(
        f"'{table_name}' AS table_name", f"{source.key} AS row_id", stack_expr
    ).filter("named_id IS NOT NULL")


def check_references(landing: Landing) -> DataFrame:
    """Check all foreign keys of the latest rows. Deleted, inactive and orphaned parent rows still count as matches."""
    return reduce(
        DataFrame.union,
        (_check_table_references(landing, name) for name in FOREIGN_KEYS),
    )


def source_foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every source foreign key reference whose id is missing from the parent table."""
    violations = check_references(Landing(spark, source_dir)).filter("is_broken")
    return violations.drop("is_broken").withColumnRenamed("named_id", "missing_id")


def source_reference_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count checked rows and violations for each foreign key, including keys with zero counts."""
    fk_records = [
        dict(zip(REFERENCE_COLUMNS, (name, column, PARENT_TABLES[column])))
        for name in FOREIGN_KEYS
        for column in FOREIGN_KEYS[name]
    ]
    declared_keys = create_literal_df(
        spark, fk_records, "table_name string, column_name string, parent_table string"
    )
    references = check_references(Landing(spark, source_dir)).unionByName(
        declared_keys, allowMissingColumns=True
    )
    agg_exprs = count("is_broken").alias("checked_rows"), count_if("is_broken").alias(
        "broken_rows"
    )
    return references.groupBy(*REFERENCE_COLUMNS).agg(*agg_exprs)
