"""Slowly changing dimensions (SCD): tracked columns are versioned (Type 2), overwritten ones are updated in place (Type 1)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when
from pyspark.sql.types import StringType

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.ranking import with_surrogate_key
from tillhouse.operators.timelines import with_adjacent_rows
from tillhouse.runtime import materialize

FIRST_DIMENSION_KEY = 1001

# Matches the source databases: Unicode root collation, case- and accent-insensitive, ignoring trailing spaces.
SOURCE_COLLATION = "UNICODE_CI_AI_RTRIM"


@dataclass(frozen=True)
class Dimension:
    """SCD configuration for a dimension table.

    A change in a ``tracked`` column expires the current version and inserts a new one. Otherwise ``overwritten``
    columns are updated in place on the current version, and all others keep their initial values. Each ``present``
    column has a ``present_<name>`` copy that is also overwritten, giving reports the exact source value alongside
    the history.

    By default, tracked strings are compared exactly, except that null equals the empty string. Override this with
    ``null_is_empty``, ``ignore_case`` or a Spark ``collation`` such as ``SOURCE_COLLATION``.

    With ``placeholders``, a late-arriving member can be stored with only its id and flagged ``is_placeholder``. The
    first load that stages it backfills its attributes under the same key and sets ``completed_at``.

    A version is valid from ``effective_from`` until ``expires_at``. Both are load run times, so multiple loads on the
    same day remain distinct. ``effective_date`` and ``expiry_date`` are the corresponding dates.
    """

    name: str
    natural_key: str
    tracked: tuple[str, ...]
    overwritten: tuple[str, ...] = ()
    surrogate_key: str | None = None
    source_system: str | None = None
    null_is_empty: bool = True
    ignore_case: bool = False
    collation: str | None = None
    present: tuple[str, ...] = ()
    placeholders: bool = False

    def present_name(self, name: str) -> str:
        """Return the name of the column that holds an attribute's last loaded value on the current version."""
        return f"present_{name}" if name in self.present else name


def _any_of(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")


def _differences(
    df: DataFrame, struct_name: str, columns: Sequence[str], dimension: Dimension
) -> dict[str, str]:
    """Map each column to a SQL predicate testing whether it differs from the same field in ``struct_name``."""

    def normalize(expr: str, name: str) -> str:
        if isinstance(df.schema[name].dataType, StringType):
            expr = f"lower({expr})" if dimension.ignore_case else expr
            expr = f"coalesce({expr}, '')" if dimension.null_is_empty else expr
            expr = (
                f"collate({expr}, '{dimension.collation}')"
                if dimension.collation
                else expr
            )
        return expr

    return {
        name: f"{normalize(f'`{name}`', name)} IS DISTINCT FROM {normalize(f'{struct_name}.`{name}`', name)}"
        for name in columns
    }


def any_column_differs(struct_name: str, columns: Sequence[str]) -> Column:
    """Build a null-safe predicate testing whether any column differs from the same field in ``struct_name``."""
    return _any_of(
        f"`{name}` IS DISTINCT FROM `{struct_name}`.`{name}`" for name in columns
    )


def with_stored_row(staged: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Left join the matching stored row as the struct ``stored``, null for a new key. Keys must be unique."""
    return staged.join(
        stored.select(key, struct(*stored.columns).alias("stored")), key, "left"
    )


def _change_type(tracked_changed: Column, overwritten_changed: Column) -> Column:
    return (
        when(isnull("stored"), "new")
        .when(tracked_changed, "version")
        .when(overwritten_changed, "overwrite")
        .otherwise("unchanged")
    )


def detect_changes(
    staged: DataFrame, current: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each staged key's ``change_type`` (new, version, overwrite or unchanged) and ``changed_columns``."""
    joined = with_stored_row(staged, current, dimension.natural_key)
    tracked_diffs = _differences(joined, "stored", dimension.tracked, dimension)
    overwritten_diffs = _differences(joined, "stored", dimension.overwritten, dimension)
    changed_columns = concat_ws(
        ",",
        *(
            when(F.expr(differs), name)
            for name, differs in (tracked_diffs | overwritten_diffs).items()
        ),
    )
    return joined.select(
        dimension.natural_key,
        _change_type(
            _any_of(tracked_diffs.values()), _any_of(overwritten_diffs.values())
        ).alias("change_type"),
        when(isnull("stored"), "").otherwise(changed_columns).alias("changed_columns"),
    )


def _with_current_values(staged: DataFrame, dimension: Dimension) -> DataFrame:
    return staged.selectExpr(
        "*",
        *(
            f"`{name}` AS `{dimension.present_name(name)}`"
            for name in dimension.present
        ),
    )


def opened(
    df: DataFrame,
    dimension: Dimension,
    run_time: datetime,
    *,
    is_placeholder: bool = False,
) -> DataFrame:
    """Add the validity and audit columns for new versions effective from ``run_time``."""
    run_ts = timestamp_literal(run_time)
    null_ts = lit(None).cast("timestamp_ntz")
    columns = {
        "effective_date": lit(run_time.date()),
        "expiry_date": lit(None).cast("date"),
        "effective_from": run_ts,
        "expires_at": null_ts,
        "is_current": lit(1),
        "created_at": run_ts,
        "updated_at": run_ts,
        "source_system": lit(dimension.source_system).cast("string"),
    }
    if dimension.placeholders:
        columns |= {"is_placeholder": lit(int(is_placeholder)), "completed_at": null_ts}
    return df.withColumns(columns)


def build_initial_versions(
    staged: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Build the initial load: staged rows as current versions with keys, validity and audit columns."""
    if dimension.surrogate_key:
        staged = with_surrogate_key(
            staged, dimension.surrogate_key, FIRST_DIMENSION_KEY, dimension.natural_key
        )
    return opened(_with_current_values(staged, dimension), dimension, run_time)


def build_changed_versions(
    stored: DataFrame,
    staged: DataFrame,
    dimension: Dimension,
    run_time: datetime,
    first_key: int,
) -> tuple[DataFrame, DataFrame]:
    """Return an incremental load's rows to upsert, and the (natural key, is_current) of the stored rows they replace.

    New surrogate keys start at ``first_key``. Members missing from ``staged`` are left unchanged, so a source delete
    never removes history, and ``stored`` only needs to contain the staged members.
    """
    staged = _with_current_values(staged, dimension)
    overwritten = (
        *dimension.overwritten,
        *map(dimension.present_name, dimension.present),
    )
    joined = with_stored_row(
        staged, stored.filter("is_current = 1"), dimension.natural_key
    )
    change_type = _change_type(
        _any_of(_differences(joined, "stored", dimension.tracked, dimension).values()),
        any_column_differs("stored", overwritten),
    )
    if dimension.placeholders:
        change_type = when(col("stored.is_placeholder") == 1, "completion").otherwise(
            change_type
        )
    changes = joined.withColumn("change_type", change_type).filter(
        "change_type != 'unchanged'"
    )
    is_in_place = "change_type IN ('overwrite', 'completion')"
    if key := dimension.surrogate_key:
        # Sort new versions first so their keys are contiguous. In-place updates discard their generated keys.
        changes = with_surrogate_key(
            changes, key, first_key, F.expr(is_in_place), dimension.natural_key
        )
    else:
        changes = materialize(changes)
    inserts = opened(
        changes.filter(f"NOT {is_in_place}").drop("stored", "change_type"),
        dimension,
        run_time,
    )
    run_ts = f"TIMESTAMP_NTZ '{run_time.isoformat()}'"
    update_exprs = {name: f"stored.`{name}`" for name in stored.columns}
    if dimension.placeholders:
        backfill_exprs = {
            **{name: f"`{name}`" for name in staged.columns},
            "is_placeholder": 0,
            "completed_at": run_ts,
        }
        update_exprs |= {
            name: f"if(change_type = 'completion', {expr}, {update_exprs[name]})"
            for name, expr in backfill_exprs.items()
        }
    update_exprs |= {
        name: f"if({is_in_place}, `{name}`, stored.`{name}`)" for name in overwritten
    }
    update_exprs |= {
        "expiry_date": f"if({is_in_place}, null, date({run_ts}))",
        "expires_at": f"if({is_in_place}, null, {run_ts})",
        "is_current": f"int({is_in_place})",
        "updated_at": run_ts,
    }
    matched = changes.filter("stored IS NOT NULL")
    updates = matched.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in update_exprs.items())
    )
    return updates.unionByName(inserts), matched.select(
        dimension.natural_key, "stored.is_current"
    )


def build_versions_from_log(
    change_log: DataFrame, dimension: Dimension, time_column: str
) -> DataFrame:
    """Collapse a change log with one row per key and ``time_column`` into SCD versions in a single pass.

    Each version is its first row plus ``valid_to`` and ``is_current``, with the overwritten columns taken from its
    last row.
    """
    key = dimension.natural_key
    tracked = dimension.tracked
    overwritten = dimension.overwritten
    entries = with_adjacent_rows(
        change_log, key, [time_column], [*tracked, *overwritten]
    )
    starts_version = isnull("previous") | _any_of(
        _differences(entries, "previous", tracked, dimension).values()
    )
    # A version ends either just before the next one starts or at the key's last row.
    boundaries = entries.withColumn("_opens", starts_version).filter(
        "_opens OR next IS NULL"
    )
    boundaries = boundaries.select(
        *change_log.columns, "_opens", col("previous").alias("_before")
    )
    versions = with_adjacent_rows(
        boundaries, key, [time_column], [time_column, "_opens", "_before", *overwritten]
    ).filter("_opens")
    last_value_template = "CASE WHEN next IS NULL THEN `{0}` WHEN next._opens THEN next._before.`{0}` ELSE next.`{0}` END"
    return versions.withColumns(
        {name: F.expr(last_value_template.format(name)) for name in overwritten}
    ).selectExpr(
        *change_log.columns,
        f"if(next._opens, next.{time_column}, null) AS valid_to",
        "if(next._opens, 0, 1) AS is_current",
    )
