"""Column expressions for names, labels and film categories."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    concat,
    get,
    lit,
    lower,
    substr,
    substring,
    trim,
    upper,
)


def full_name(
    first: Column | str = "first_name",
    last: Column | str = "last_name",
    absent: str | None = None,
) -> Column:
    """Join first and last name with a space, untrimmed. A null name yields null unless ``absent`` replaces it."""
    if absent is not None:
        first = coalesce(first, lit(absent))
        last = coalesce(last, lit(absent))
    return concat(first, lit(" "), last).alias("full_name")


def store_name(store_id: str = "store_id") -> Column:
    return concat(lit("Store #"), store_id).alias("store_name")


def capitalize_first(name: Column) -> Column:
    """Uppercase the first character and lowercase the rest. Unlike ``initcap``, later words are not capitalized."""
    return concat(upper(substring(name, 1, 1)), lower(substr(name, lit(2))))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for matching user input."""
    return lower(trim(text))


def truncate_text(col_name: str, max_length: int) -> Column:
    """Truncate a column to ``max_length`` code points so that it fits its warehouse type."""
    return substring(col_name, 1, max_length).alias(col_name)


def main_category() -> Column:
    """Return a film's first category, or null if it has none."""
    return get("categories", 0).alias("category_name")


def all_categories() -> Column:
    """Return a film's distinct non-null categories."""
    return array_distinct(array_compact("categories"))
