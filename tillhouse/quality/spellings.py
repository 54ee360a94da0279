"""Find place name variants that are equal under the source collation but distinct in warehouse reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, count, lit, struct

from tillhouse.model.aggregates import REGION_COLUMNS
from tillhouse.operators.history import SOURCE_COLLATION
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.sources.landing import Landing


def with_canonical_spelling(
    df: DataFrame, columns: tuple[str, ...], collation: str = SOURCE_COLLATION
) -> DataFrame:
    """Return each distinct combination of ``columns`` with its ``row_count`` and canonical ``usual_<column>`` values.

    The canonical spelling is the most frequent of the variants that are equal under the collation, with ties broken
    by code point order. ``spellings`` is the number of variants. Nulls are treated as empty strings.
    """
    collated_keys = {
        f"_{name}": collate(coalesce(name, lit("")), collation) for name in columns
    }
    variants = materialize(
        df.groupBy(*columns).agg(count("*").alias("row_count"))
    ).withColumns(collated_keys)
    sort_key = struct(
        -col("row_count"),
        *(coalesce(name, lit("")).alias(f"usual_{name}") for name in columns),
    )
    canonical = variants.groupBy(*collated_keys).agg(
        F.min(sort_key).alias("usual"), count("*").alias("spellings")
    )
    joined = lookup(variants, canonical, list(collated_keys))
    return joined.select(
        *columns, "row_count", *(f"usual.usual_{name}" for name in columns), "spellings"
    )


def address_spellings(
    spark: SparkSession, source_dir: str, *, collation: str = SOURCE_COLLATION
) -> DataFrame:
    """Map each city and country variant to its canonical spelling under ``collation``."""
    return with_canonical_spelling(
        Landing(spark, source_dir).rows("address"), REGION_COLUMNS, collation
    )
