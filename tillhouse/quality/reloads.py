"""Report the records added by a reload and check that none were lost."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from tillhouse.model.facts import with_lateness
from tillhouse.operators.joins import lookup
from tillhouse.runtime import map_concurrently
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

# Per-entity SQL expression that classifies a stored row. Null means there is nothing to report.
FINDING_EXPRESSIONS = {
    "customer": "CASE WHEN is_new THEN 'new' END",
    "film": "CASE WHEN deleted_at IS NOT NULL THEN 'retained' WHEN is_new THEN 'new' END",
    "rental": """CASE WHEN NOT is_new THEN null WHEN is_returned = 0 THEN 'unreturned'
                      WHEN is_late = 1 THEN 'late' ELSE 'on_time' END""",
}


def merge_landed_tables(landing: Landing, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Upsert customers, films and rentals from ``landing`` into the warehouse and return the updated tables."""
    rentals = landing.latest("raw_rental", "inventory_id", "rental_date", "return_date")
    rentals = with_lateness(
        lookup(rentals, landing.film_copies("rental_duration"), "inventory_id", "left")
    )
    staged = {
        "customer": landing.ids("raw_customer"),
        "film": landing.latest("raw_film", "deleted_at"),
        "rental": rentals.select("rental_id", "is_returned", "is_late"),
    }
    map_concurrently(
        landing.spark,
        lambda entity: warehouse.table(entity).merge(staged[entity], f"{entity}_id"),
        staged,
    )
    return {entity: warehouse.read(entity) for entity in staged}


def compare_loads(
    before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    """Compare two loads and return findings by ``entity`` and ``entity_id``. Ids missing from ``after`` are 'lost'."""

    def compare_entity(entity: str) -> DataFrame:
        key = f"{entity}_id"
        previous_ids = before[entity].selectExpr(key, "false AS is_new")
        joined = (
            after[entity]
            .selectExpr("*", "true AS kept")
            .join(previous_ids, key, "full")
            .fillna({"is_new": True})
        )
        finding = when(isnull("kept"), "lost").otherwise(
            expr(FINDING_EXPRESSIONS[entity])
        )
        return joined.select(lit(entity), key, finding).toDF(
            "entity", "entity_id", "finding"
        )

    return reduce(DataFrame.union, map(compare_entity, FINDING_EXPRESSIONS)).filter(
        "finding IS NOT NULL"
    )


def reload_new_data_check(
    spark: SparkSession, source_dir: str, *, first_load: datetime = datetime(2006, 1, 1)
) -> DataFrame:
    """Load the data extracted before ``first_load``, reload with all data, and report the changes.

    Findings cover new customers and films, new rentals by return status, and soft-deleted films, which must be retained.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark)
    before = merge_landed_tables(landing.extracted_before(first_load), warehouse)
    return compare_loads(before, merge_landed_tables(landing, warehouse))
