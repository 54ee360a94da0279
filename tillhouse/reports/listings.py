"""Contact, film and actor listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    transform,
)

from tillhouse.functions.text import all_categories, full_name, capitalize_first
from tillhouse.sources.landing import Landing


def _read_active_films(landing: Landing, *columns: str) -> DataFrame:
    """Read the latest film records, excluding those soft-deleted in the source."""
    return (
        landing.latest("raw_film", *columns, "deleted_at")
        .filter("deleted_at IS NULL")
        .drop("deleted_at")
    )


def contact_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List customers and staff who have a complete address, with their phone number and store."""
    landing = Landing(spark, source_dir)

    def read_contacts(kind: str, notes: Column) -> DataFrame:
        latest = landing.latest(
            f"raw_{kind}", "first_name", "last_name", "address_id", "active", "store_id"
        )
        person_cols = (
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("person_id"),
            full_name(),
        )
        return latest.select(
            *person_cols, "address_id", notes.alias("notes"), "store_id"
        )

    contacts = read_contacts("customer", expr("if(active, 'active', '')")).union(
        read_contacts("staff", lit(None))
    )
    address_cols = ("address", "postal_code", "phone", "city", "country")
    contacts_with_address = landing.with_address(
        contacts, *address_cols, complete_only=True
    )
    return contacts_with_address.select(
        "kind", "person_id", "full_name", *address_cols, "notes", "store_id"
    )


def film_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per film and category, with comma-separated actor names in original and proper case.

    Films are excluded if they have no category, or no actor with both a first and a last name.
    """
    columns = (
        "title",
        "description",
        "rental_rate",
        "length",
        "rating",
        "categories",
        "actors",
    )
    films = _read_active_films(Landing(spark, source_dir), *columns)
    named_actors = expr(
        "filter(actors, a -> a.first_name IS NOT NULL AND a.last_name IS NOT NULL)"
    )
    original_names = transform("actors", lambda a: full_name(a.first_name, a.last_name))
    proper_case_names = transform(
        "actors",
        lambda a: full_name(
            capitalize_first(a.first_name), capitalize_first(a.last_name)
        ),
    )
    return (
        films.withColumn("actors", named_actors)
        .filter("size(actors) > 0")
        .withColumns(
            {
                "actors": array_join(original_names, ", "),
                "actors_proper": array_join(proper_case_names, ", "),
            }
        )
        .select(
            "film_id",
            explode(all_categories()).alias("category"),
            "title",
            "description",
            col("rental_rate").alias("price"),
            "length",
            "rating",
            "actors",
            "actors_proper",
        )
    )


def actor_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concatenate each actor's films into a string such as ``Caper: A, B; Noir: C``; null if none has a category.

    The output requires each actor's full string in a single row. Titles are sorted and concatenated per actor and
    category first, so only an actor's pre-aggregated sections are combined in one task.
    """
    films = _read_active_films(
        Landing(spark, source_dir), "title", "categories", "actors"
    )
    film_actors = films.select(
        "film_id", "title", all_categories().alias("categories"), inline("actors")
    )
    name_aggs = F.min("first_name").alias("first_name"), F.min("last_name").alias(
        "last_name"
    )
    deduplicated = (
        film_actors.filter("actor_id IS NOT NULL")
        .groupBy("film_id", "title", "categories", "actor_id")
        .agg(*name_aggs)
    )
    sections = (
        deduplicated.withColumn("category", explode_outer("categories"))
        .groupBy("actor_id", "category")
        .agg(
            *name_aggs,
            expr(
                "category || ': ' || listagg(title, ', ') WITHIN GROUP (ORDER BY title) AS section"
            ),
        )
    )
    film_info = expr(
        "listagg(section, '; ') WITHIN GROUP (ORDER BY category) AS film_info"
    )
    return sections.groupBy("actor_id").agg(*name_aggs, film_info)
