"""Deduplicate rows, keeping the latest version per key."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.joins import Key, key_columns
from tillhouse.runtime import materialize

LANDING_ORDER = ("extracted_at", "raw_id")


def latest_per_key(
    df: DataFrame,
    key: Key,
    columns: Sequence[str] = (),
    order: Sequence[str] = LANDING_ORDER,
) -> DataFrame:
    """Return ``columns`` (default: all) of the row that sorts last by ``order`` for each key.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of how many versions or
    duplicates the key has.
    """
    keys = key_columns(key)
    value_columns = [name for name in columns or df.columns if name not in keys]
    fields = ", ".join(f"`{name}`" for name in dict.fromkeys([*order, *value_columns]))
    latest = df.groupBy(*keys).agg(expr(f"max(struct({fields})) AS _latest"))
    return latest.selectExpr(
        *(f"`{name}`" for name in keys),
        *(f"_latest.`{name}`" for name in value_columns),
    )


def get_latest_matching(
    df: DataFrame,
    key: str,
    condition: Column,
    columns: Sequence[str] = (),
    rivals: Callable[[datetime], DataFrame] | None = None,
) -> DataFrame:
    """Return ``columns`` (default: all) of each key's latest landing row, if that row satisfies ``condition``.

    Filtering before deduplicating would return versions that a correction has superseded. However, a version can only
    be superseded by a row with the same id and an equal or later extraction time, so the matching rows bound the ids
    and times to scan. For a day or a week of transactions, this skips most files and shuffles little data.

    If ``df`` is only a subset of the table, ``rivals`` must return at least all rows extracted since a given timestamp.
    """
    min_key, max_key, min_extracted_at = (
        df.filter(condition).agg(F.min(key), F.max(key), F.min("extracted_at")).first()
    )
    if min_extracted_at is None:
        candidates = df.limit(0)
    else:
        candidates = rivals(min_extracted_at) if rivals else df
        candidates = candidates.filter(
            col(key).between(min_key, max_key)
            & (col("extracted_at") >= timestamp_literal(min_extracted_at))
        )
    latest = latest_per_key(
        candidates.withColumn("_wanted", condition),
        key,
        [*(columns or df.columns), "_wanted"],
    )
    return latest.filter("_wanted").drop("_wanted")


def get_latest_referencing(
    read_matching: Callable[[DataFrame], DataFrame],
    key: str,
    foreign_keys: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` of the latest row for each id that ever referenced one of the distinct ``foreign_keys``.

    ``read_matching`` returns the landing rows for a set of keys, from a table or a ledger. A correction can change a
    row's foreign key, such as its rental id, so the latest version may now reference a different one. Join the result
    to ``foreign_keys`` to exclude those rows.
    """
    ids = materialize(read_matching(foreign_keys).select(key).distinct())
    return latest_per_key(read_matching(ids), key, columns)
