"""A persistent file manifest for each landing table, so that incremental loads can skip irrelevant files.

Rows are timestamped when extraction starts and may arrive after a later load has run, so progress is tracked by file
rather than by timestamp. Each file is registered once, with its ID range and latest timestamp. A job saves the ledger's
:attr:`~Ledger.mark` with its output as a bookmark, and reads the changes since that bookmark on its next run.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranges import covering_intervals, overlaps
from tillhouse.sources.landing import FILE_IDENTITY_COLUMNS, Cutoff, Landing, changed_at
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# A job's bookmark: the last ledger ``entry`` number it read and its row ``cutoff``, as serializable values.
Mark = dict[str, Any]


def get_ledger_table_name(name: str) -> str:
    return f"ledger_{name}"


def _collect_paths(files_df: DataFrame) -> list[str]:
    return sorted(unquote(path) for (path,) in files_df.select("path").collect())


def _build_file_entries(
    landing: Landing, name: str, paths: list[str], entry: int
) -> DataFrame:
    """Build one ledger row with statistics for each file, including empty files."""
    df = landing.rows_in(name, paths)
    key_columns = [
        column
        for column in df.columns
        if column in (SOURCE_TABLES[name].key, "rental_id")
    ]
    stats_df = df.groupBy("_path").agg(
        count("*").alias("row_count"),
        F.max(greatest("extracted_at", changed_at())).alias("newest"),
        *(
            agg(key).alias(f"{stat}_{key}")
            for key in key_columns
            for stat, agg in (("min", F.min), ("max", F.max))
        ),
    )
    entries_df = landing.files(name, paths).join(
        stats_df.withColumnRenamed("_path", "path"), "path", "left"
    )
    return entries_df.withColumn("entry", lit(entry)).fillna({"row_count": 0})


@dataclass(frozen=True)
class Ledger:
    """The file manifest of landing table ``name`` up to ``entry``. Reads are filtered by the landing cutoff."""

    landing: Landing
    name: str
    table: Table
    entry: int

    @classmethod
    def updated(cls, landing: Landing, warehouse: Warehouse, name: str) -> "Ledger":
        """Register the files that have arrived since the last update, reading only those files.

        Files are identified by path, size and modification time, so a rewritten file is registered again and a
        deleted file is removed from the ledger.
        """
        table = warehouse.table(get_ledger_table_name(name))
        current_df = landing.files(name)
        diff_df = current_df.withColumn("is_present", lit(True))
        entry = table.last_load() or 0
        if entry:
            known_df = table.read().select(*FILE_IDENTITY_COLUMNS, "entry")
            diff_df = diff_df.join(
                known_df, list(FILE_IDENTITY_COLUMNS), "full"
            ).filter("entry IS NULL OR is_present IS NULL")
        changes = diff_df.select("path", "is_present").collect()
        if entry and not changes:
            return cls(landing, name, table, entry)
        new_df = _build_file_entries(
            landing,
            name,
            [unquote(path) for path, is_present in changes if is_present],
            entry + 1,
        )
        if all(is_present for _, is_present in changes):
            table.append(new_df, entry + 1)
        else:
            unchanged_df = table.read().join(
                current_df, list(FILE_IDENTITY_COLUMNS), "left_semi"
            )
            table.overwrite(
                unchanged_df.unionByName(new_df), entry + 1, struck_off_at=entry + 1
            )
        return cls(landing, name, table, entry + 1)

    @classmethod
    def reopened(
        cls, landing: Landing, warehouse: Warehouse, name: str, bookmark: Mark
    ) -> "Ledger":
        return cls(
            landing, name, warehouse.table(get_ledger_table_name(name)), 0
        ).as_of(bookmark)

    @property
    def mark(self) -> Mark:
        cutoff = self.landing.cutoff
        return {
            "entry": self.entry,
            "cutoff": cutoff and [cutoff.moment.isoformat(), cutoff.by_change],
        }

    def as_of(self, bookmark: Mark) -> "Ledger":
        """Return a view of the files and rows that were visible at an earlier bookmark."""
        cutoff = bookmark["cutoff"] and Cutoff(
            datetime.fromisoformat(bookmark["cutoff"][0]), bookmark["cutoff"][1]
        )
        return replace(
            self, landing=replace(self.landing, cutoff=cutoff), entry=bookmark["entry"]
        )

    def read(self) -> DataFrame:
        return self._visible(lit(True))

    def since(self, timestamp: datetime) -> DataFrame:
        """Read the files that contain any row changed or extracted at or after ``timestamp``."""
        return self._visible(col("newest") >= timestamp_literal(timestamp))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the distinct IDs or rental IDs in ``keys_df``, pruning files by min/max statistics."""
        (key,) = keys_df.columns
        intervals = covering_intervals(keys_df, key)
        df = self._visible(overlaps(intervals, f"min_{key}", f"max_{key}")).filter(
            overlaps(intervals, key, key)
        )
        return lookup(df, keys_df, key, "left_semi")

    def changed_since(self, bookmark: Mark | None) -> DataFrame:
        """Return rows newly visible since ``bookmark`` or now excluded by an earlier cutoff. None returns all rows."""
        if bookmark is None:
            return self.read()
        new_df = self._visible(col("entry") > bookmark["entry"])
        previous_landing = self.as_of(bookmark).landing
        if previous_landing.cutoff == self.landing.cutoff:
            return new_df
        rescanned_df = self._rows(
            (col("entry") <= bookmark["entry"]) & self._concerns(bookmark)
        )
        return new_df.union(
            rescanned_df.filter(previous_landing.is_visible != self.landing.is_visible)
        )

    def still_has(self, bookmark: Mark) -> bool:
        """Return True if no file has been replaced or deleted since ``bookmark``."""
        return bookmark["entry"] >= (self.table.note("struck_off_at") or 0)

    def spares_files(self, bookmark: Mark | None) -> bool:
        """Return True if all files seen at ``bookmark`` are unchanged and at least one of them can be skipped."""
        return (
            bool(bookmark)
            and self.still_has(bookmark)
            and not self._files().filter(~self._concerns(bookmark)).isEmpty()
        )

    def _concerns(self, bookmark: Mark) -> Column:
        """Return a predicate for files whose visible rows may have changed since ``bookmark``."""
        cutoffs = {self.as_of(bookmark).landing.cutoff, self.landing.cutoff}
        is_new = col("entry") > bookmark["entry"]
        if len(cutoffs) == 1:
            return is_new
        return is_new | (
            col("newest")
            >= timestamp_literal(min(cutoff.moment for cutoff in cutoffs if cutoff))
        )

    def _files(self) -> DataFrame:
        return self.table.read().filter(col("entry") <= self.entry)

    def _rows(self, file_filter: Column) -> DataFrame:
        return self.landing.rows_in(
            self.name, _collect_paths(self._files().filter(file_filter))
        ).drop("_path")

    def _visible(self, file_filter: Column) -> DataFrame:
        return self._rows(file_filter).filter(self.landing.is_visible)
