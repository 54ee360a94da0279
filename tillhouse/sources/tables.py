"""Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a directory deletes the old rows before the new ones are durable. Here
every change writes a new directory and then commits a small manifest listing the table's directories. A job that fails
before the commit leaves the table unchanged. Each table supports only one writer at a time.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import Key, key_columns, lookup, filter_by_keys
from tillhouse.operators.ranges import (
    LOWEST_ID,
    key_as_number,
    count_and_center,
    quantile_boundaries,
    range_start,
    with_range_start,
)
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.runtime import NO_SUCCESS_MARKER, materialize
from tillhouse.sources.folders import Folder, literal_glob

# A load is identified by its run time or its streaming batch ID.
Load = datetime | int

# The cost of a large change scales with the number of range files, and that of a small one with the rows per range.
# To balance the two, a range is split once it exceeds RANGE_ROOTS * sqrt(table rows) rows, clamped to the (min, max)
# bounds in RANGE_ROWS. The session setting overrides this with a fixed row limit.
RANGE_ROOTS = 100
RANGE_ROWS = (1 << 15, 1 << 22)
RANGE_ROWS_SETTING = "spark.tillhouse.rangeRows"
# Compaction rewrites a part whose files average less than SMALL_FILE_BYTES into files of about FILE_BYTES.
SMALL_FILE_BYTES, FILE_BYTES = 8 << 20, 128 << 20

_MANIFEST_NAME = "{:010d}.json"
_RANGE = "_range"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version.

    ``parts`` maps each partition value or range start to the write directories that hold its rows. An unpartitioned
    table has a single part. ``sizes`` holds the row count of each range that was either counted on write or large
    enough to justify a separate count.
    """

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    cluster_by: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    load: str | int | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def part_column(self) -> str | None:
        return _RANGE if self.cluster_by else self.partition_by

    def starts(self, extra_starts: Iterable[int] = ()) -> list[int]:
        """Return the sorted range starts. Each range ends at the next, so an empty one merges into its predecessor."""
        return sorted({LOWEST_ID, *map(int, self.parts), *extra_starts})

    def part_of(self, rows: DataFrame) -> Column:
        if not self.cluster_by:
            return col(self.partition_by)
        return range_start(self.starts(), key_as_number(rows, self.cluster_by))

    def with_part_column(self, rows: DataFrame, cuts: Iterable[int] = ()) -> DataFrame:
        if not self.cluster_by:
            return rows
        return with_range_start(
            rows, _RANGE, self.starts(cuts), key_as_number(rows, self.cluster_by)
        )

    def folders(self, parts: Iterable[str]) -> list[str]:
        pattern = f"{{}}/{self.part_column}={{}}" if self.part_column else "{}"
        return [
            pattern.format(write_dir, part)
            for part in parts
            for write_dir in self.parts[part]
        ]

    def without(self, parts: Iterable[str]) -> dict[str, list[str]]:
        return {part: self.parts[part] for part in self.parts.keys() - set(parts)}


def find_changed_parts(
    current: dict[str, Any], previous: dict[str, Any] | None
) -> set[str]:
    """Return the parts whose version stamps differ, including parts that were added or removed."""
    return {part for part, _ in current.items() ^ (previous or {}).items()}


def is_in_parts(column: str, parts: Iterable[str]) -> Column:
    return expr(f"`{column}` IN ({', '.join(sorted(parts)) or 'null'})")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema``, filling missing columns with null and dropping extra ones."""
    present = set(rows.columns)
    return rows.select(
        *(
            (col(c.name) if c.name in present else lit(None))
            .cast(c.dataType)
            .alias(c.name)
            for c in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).drop("id"), schema)


class Table:
    """A versioned Parquet table, split into partitions ("parts") that are read and replaced independently.

    Parts are either values of the integer column ``partition_by``, which supports partition pruning, or ranges of the
    ID or date column ``cluster_by``. An oversized range is split at its key quantiles, so a merge rewrites a bounded
    number of rows per key regardless of key magnitude. A skewed key that exceeds the limit gets its own range.

    A write can commit a ``load`` identifier and custom metadata (``notes``) with its data, so that later jobs can check
    for completed work with :meth:`has_load` and :meth:`note`. An optional ``tally`` collects metrics over all written
    rows, and callable notes are evaluated after the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._manifests = Folder(spark, f"{path}/manifests")
        self._layout = {"partition_by": partition_by, "cluster_by": cluster_by}
        self._known = _Manifest()
        self._last_read: tuple[int, DataFrame | None] = 0, None

    def exists(self) -> bool:
        return self._current().version > 0

    def is_blank(self) -> bool:
        """Return whether the table has no parts, as before the first write or after :meth:`truncate`."""
        return not self._current().parts

    def schema(self) -> StructType:
        return StructType.fromJson(self._written().schema)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is isolated from later writes until :meth:`expire` removes its files."""
        manifest = self._written()
        cached_version, df = self._last_read
        if cached_version != manifest.version:
            df = self._read(manifest, manifest.parts)
            self._last_read = manifest.version, df
        return df

    def matching(self, keys: DataFrame, *, has_repeats: bool = False) -> DataFrame:
        """Return the rows that match ``keys``, pruning parts that cannot contain a match."""
        manifest = self._current()
        distinct_keys = keys.distinct() if has_repeats else keys
        if (manifest.cluster_by or manifest.partition_by) not in keys.columns:
            return filter_by_keys(self.read(), distinct_keys)
        df = (
            self.read()
            if len(manifest.parts) < 2
            else self._read(manifest, self._parts_with(manifest, keys))
        )
        return lookup(df, distinct_keys, keys.columns, "left_semi")

    def ranges_between(self, min_key: int, max_key: int) -> set[str]:
        """Return the parts that can contain ``cluster_by`` values from ``min_key`` to ``max_key``, inclusive."""
        manifest = self._current()
        starts = manifest.starts()
        overlapping = starts[
            bisect_right(starts, min_key) - 1 : bisect_right(starts, max_key)
        ]
        return set(map(str, overlapping)) & manifest.parts.keys()

    def read_parts(
        self, parts: Iterable[str], part_id_column: str | None = None
    ) -> DataFrame:
        """Read the given parts, skipping missing ones. Optionally add each row's part ID as ``part_id_column``."""
        manifest = self._written()
        df = self._read(manifest, manifest.parts.keys() & parts)
        return (
            df.withColumn(part_id_column, manifest.part_of(df).cast("bigint"))
            if part_id_column
            else df
        )

    def stored_bytes(self, parts: Iterable[str] | None = None) -> int:
        """Return the total file size of the given parts (default: all)."""
        manifest = self._current()
        return self._bytes(manifest, manifest.parts if parts is None else parts)

    def last_load(self) -> Load | None:
        load = self._current().load
        return datetime.fromisoformat(load) if isinstance(load, str) else load

    def has_load(self, load: Load) -> bool:
        """Return whether this load or a later one has been applied."""
        last = self.last_load()
        return last is not None and load <= last

    def note(self, name: str) -> Any:
        return self._current().notes.get(name)

    def part_stamps(self) -> dict[str, str]:
        """Return a version stamp for each part, which changes whenever the part's rows do."""
        return {
            part: write_dirs[-1] for part, write_dirs in self._current().parts.items()
        }

    def overwrite(self, rows: DataFrame, load: Load | None = None, **options) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Set ``is_stored`` if the input is cheap to scan twice, so ranges can be split before the write rather than
        after it. Set ``is_sorted`` if the input is already ordered by part, which avoids a shuffle.
        """
        self._write(self._current(), rows, {}, load, **options)

    def append(self, rows: DataFrame, load: Load | None = None, **notes) -> None:
        self.replace_parts([], rows, load, **notes)

    def replace_parts(
        self, parts: Iterable[str], rows: DataFrame, load: Load | None = None, **notes
    ) -> None:
        """Drop the given parts without reading them, and append ``rows``."""
        manifest = self._current()
        if (retained_parts := manifest.without(parts)) and not self._fits(
            manifest, rows
        ):
            table_schema = StructType.fromJson(manifest.schema).simpleString()
            raise ValueError(
                f"cannot append {rows.schema.simpleString()} to a table of {table_schema}"
            )
        self._write(manifest, rows, retained_parts, load, **notes)

    def unseen(self, rows: DataFrame, key: Key) -> DataFrame:
        """Return the input rows whose key is not yet in the table."""
        if self.is_blank():
            return rows
        existing = self.matching(rows.select(*key_columns(key)).distinct())
        return lookup(
            rows, existing.select(*key_columns(key)).distinct(), key, "left_anti"
        )

    def insert_missing(
        self, rows: DataFrame, key: Key, load: Load | None = None
    ) -> None:
        self.append(self.unseen(rows, key), load)

    def merge(
        self, rows: DataFrame, key: Key, load: Load | None = None, **notes
    ) -> None:
        """Upsert ``rows`` by ``key``, replacing matching rows and inserting the rest."""
        if self.is_blank():
            self.overwrite(rows, load, **notes)
        else:
            rows = materialize(rows)
            self.replace_keys(
                rows.select(*key_columns(key)).distinct(), rows, load, **notes
            )

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        load: Load | None = None,
        *,
        is_stored: bool = False,
        **notes,
    ) -> None:
        """Delete the rows that match ``keys``, which must be distinct and non-null, and insert ``rows``.

        Only the affected parts are rewritten. If ``rows`` has a different schema, all existing rows are converted to
        it. With ``is_stored``, any range that the new rows would overflow is split before the write.
        """
        manifest = self._current()
        same_schema = bool(manifest.parts) and self._fits(manifest, rows)
        range_splits = (
            self._overfilled(manifest, rows)
            if same_schema and is_stored and manifest.cluster_by
            else {}
        )
        affected_parts = set(manifest.parts)
        if same_schema:
            affected_parts &= self._parts_with(manifest, keys) | set(range_splits)
        if affected_parts:
            retained = lookup(
                self._read(manifest, affected_parts), keys, keys.columns, "left_anti"
            )
            rows = (
                retained
                if same_schema
                else conform_to_schema(retained, rows.schema.toNullable())
            ).unionByName(rows)
        cuts = set().union(*range_splits.values())
        is_stored = is_stored and not manifest.parts
        self._write(
            manifest,
            rows,
            manifest.without(affected_parts),
            load,
            cuts=cuts,
            is_stored=is_stored,
            **notes,
        )

    def truncate(self) -> None:
        """Remove all rows and reset the load metadata, preserving the schema."""
        manifest = self._current()
        if manifest.version:
            self._commit(
                replace(
                    manifest,
                    version=manifest.version + 1,
                    parts={},
                    sizes={},
                    load=None,
                    notes={},
                )
            )

    def compact(self) -> None:
        """Rewrite the parts in which frequent loads have left many small files."""
        manifest, part_bytes = self._current(), {}
        for part in manifest.parts:
            num_files, num_bytes = map(
                sum, zip(*map(self._data.content, manifest.folders([part])))
            )
            if num_files > 1 + num_bytes // SMALL_FILE_BYTES:
                part_bytes[part] = num_bytes
        if part_bytes:
            df = self._read(manifest, part_bytes)
            df = (
                df
                if manifest.part_column
                else df.coalesce(1 + sum(part_bytes.values()) // FILE_BYTES)
            )
            self.replace_parts(part_bytes, df)

    def unused_folders(self, keep_versions: int = 0) -> dict[str, int]:
        """Return file counts for directories not referenced by the current or ``keep_versions`` previous versions."""
        return {
            f"{self._data.path}/{name}": self._data.content(name)[0]
            for name in self._unused(keep_versions)
        }

    def file_count(self) -> int:
        """Return the number of data files, including unreferenced ones."""
        return self._data.content("")[0]

    def expire(self, keep_versions: int = 0) -> None:
        """Expire old versions, deleting only files written by the current run.

        There must be no concurrent writers and no readers of the expired versions.
        """
        for name in self._unused(keep_versions):
            self._data.discard(name)
        for name in self._manifests.glob("*.json")[: -1 - keep_versions]:
            self._manifests.discard(name)

    def _unused(self, keep_versions: int) -> list[str]:
        if keep_versions < 0:
            raise ValueError("the number of versions to keep can't be negative")
        retained_manifests = map(
            self._manifest, self._manifests.glob("*.json")[-1 - keep_versions :]
        )
        in_use = {
            folder
            for manifest in retained_manifests
            for folder in manifest.folders(manifest.parts)
        }
        writes = {folder.partition("/")[0] for folder in in_use}
        parts = [
            name
            for name in self._data.glob("_write=*/*=*")
            if name.partition("/")[0] in writes
        ]
        return [
            name
            for name in (*self._data.glob("_write=*"), *parts)
            if name not in writes and name not in in_use
        ]

    def _manifest(self, name: str) -> _Manifest:
        return _Manifest(**json.loads(self._manifests.read_text(name)))

    def _current(self) -> _Manifest:
        names = self._manifests.glob("*.json")
        if names and names[-1] != _MANIFEST_NAME.format(self._known.version):
            self._known = self._manifest(names[-1])
        return self._known

    def _written(self) -> _Manifest:
        if not (manifest := self._current()).version:
            raise FileNotFoundError(
                f"no table has been written to {self._data.path.removesuffix('/data')}"
            )
        return manifest

    def _commit(self, manifest: _Manifest) -> None:
        self._manifests.create_text(
            _MANIFEST_NAME.format(manifest.version), json.dumps(asdict(manifest))
        )
        self._known = manifest

    @staticmethod
    def _fits(manifest: _Manifest, rows: DataFrame) -> bool:
        return dict(rows.dtypes) == {
            c.name: c.dataType.simpleString()
            for c in StructType.fromJson(manifest.schema)
        }

    def _read(self, manifest: _Manifest, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        folders = manifest.folders(sorted(parts))
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(
            *(literal_glob(f"{self._data.path}/{name}") for name in folders)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _parts_with(self, manifest: _Manifest, keys: DataFrame) -> set[str]:
        if not manifest.part_column:
            return set(manifest.parts)
        if (manifest.cluster_by or manifest.partition_by) not in keys.columns:
            keys = filter_by_keys(self.read(), keys)
        elif manifest.cluster_by and len(manifest.starts()) == 1:
            return set() if keys.isEmpty() else set(manifest.parts)
        values = (
            manifest.with_part_column(keys)
            .select(manifest.part_column)
            .distinct()
            .collect()
        )
        return {
            _NULL_PART if value is None else str(value) for (value,) in values
        } & manifest.parts.keys()

    def _bytes(self, manifest: _Manifest, parts: Iterable[str]) -> int:
        return sum(self._data.content(name)[1] for name in manifest.folders(parts))

    def _range_rows(self, table_rows: int) -> int:
        override = self.spark.conf.get(RANGE_ROWS_SETTING, None)
        return int(
            override
            or min(
                max(RANGE_ROOTS * math.isqrt(table_rows), RANGE_ROWS[0]), RANGE_ROWS[1]
            )
        )

    def _cuts(self, manifest: _Manifest, rows: DataFrame) -> set[int]:
        """If ``rows`` exceeds the range size limit, return split points that leave each range at most half full."""
        numeric_key = key_as_number(rows, manifest.cluster_by)
        count, center = rows.agg(*count_and_center(numeric_key)).first()
        limit = self._range_rows(max(count, sum(manifest.sizes.values())))
        return set(
            quantile_boundaries(
                rows,
                numeric_key,
                2 * count // limit + 1 if count > limit else 1,
                center,
            )
        )

    def _overfilled(self, manifest: _Manifest, rows: DataFrame) -> dict[str, list[int]]:
        """Return split points for each range that the new rows alone would fill (two or more half-full subranges)."""
        starts, cuts_by_range = manifest.starts(), {}
        for cut in self._cuts(manifest, rows):
            cuts_by_range.setdefault(
                str(starts[bisect_right(starts, cut) - 1]), []
            ).append(cut)
        return {part: cuts for part, cuts in cuts_by_range.items() if len(cuts) > 2}

    def _store(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        retained_parts: dict,
        cuts: Iterable[int] = (),
        is_sorted: bool = False,
        tally: WriteMetrics | None = None,
    ) -> tuple[_Manifest, list[str]]:
        """Write ``rows`` to a new directory without committing.

        Return a manifest covering the new data and ``retained_parts``, and the list of parts written.
        """
        column = manifest.part_column
        rows = manifest.with_part_column(rows, cuts)
        if column and not is_sorted:
            rows = rows.hint("rebalance", column)
        write_dir = self._data.new_name(f"_write=v{manifest.version + 1}")
        metrics = WriteMetrics(F.count("*").alias("rows"))
        rows = tally.on(rows) if tally else rows
        writer = (metrics.on(rows) if manifest.cluster_by else rows).write.options(
            **NO_SUCCESS_MARKER
        )
        writer.parquet(f"{self._data.path}/{write_dir}", partitionBy=column)
        written = (
            [
                name.rpartition("=")[2]
                for name in self._data.glob(f"{write_dir}/{column}=*")
            ]
            if column
            else [""]
        )
        parts = retained_parts | {
            part: [*retained_parts.get(part, []), write_dir] for part in written
        }
        unchanged_parts = retained_parts.keys() - written
        sizes = {
            part: size
            for part, size in manifest.sizes.items()
            if part in unchanged_parts
        }
        if manifest.cluster_by and len(written) == 1:
            previous_count = (
                manifest.sizes.get(written[0]) if written[0] in retained_parts else 0
            )
            sizes |= (
                {}
                if previous_count is None
                else {written[0]: previous_count + metrics.figures["rows"]}
            )
        return replace(manifest, parts=parts, sizes=sizes), written

    def _may_be_too_large(self, manifest: _Manifest, part: str) -> bool:
        if part in manifest.sizes:
            return manifest.sizes[part] > self._range_rows(sum(manifest.sizes.values()))
        # Rows rarely take less than a byte, so file size can rule out small ranges without counting them.
        return self._bytes(manifest, [part]) > self._range_rows(0)

    def _split(self, manifest: _Manifest, written_parts: list[str]) -> _Manifest:
        """Recursively split the ranges in ``written_parts`` that exceed the row limit."""
        candidates = [
            part for part in written_parts if self._may_be_too_large(manifest, part)
        ]
        if not candidates:
            return manifest
        df = self._read(manifest, candidates)
        numeric_key = key_as_number(df, manifest.cluster_by)
        ranges = manifest.with_part_column(df).groupBy(_RANGE)
        range_stats = ranges.agg(
            F.count("*"), F.min(numeric_key) < F.max(numeric_key)
        ).collect()
        manifest = replace(
            manifest,
            sizes=manifest.sizes
            | {str(start): count for start, count, _ in range_stats},
        )
        limit = self._range_rows(sum(manifest.sizes.values()))
        oversized = [
            str(start)
            for start, count, is_splittable in range_stats
            if count > limit and is_splittable
        ]
        if not oversized:
            return manifest
        df = self._read(manifest, oversized)
        manifest, subranges = self._store(
            manifest, df, manifest.without(oversized), self._cuts(manifest, df)
        )
        return (
            self._split(manifest, subranges)
            if len(subranges) > len(oversized)
            else manifest
        )

    def _write(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        retained_parts: dict,
        load: Load | None,
        *,
        cuts: Collection[int] = (),
        is_stored: bool = False,
        is_sorted: bool = False,
        tally: WriteMetrics | None = None,
        **notes,
    ) -> None:
        if not retained_parts:
            current_layout = {
                option: getattr(manifest, option) for option in self._layout
            }
            requested_layout = (
                self._layout if any(self._layout.values()) else current_layout
            )
            layout = {
                option: column if column in rows.columns else None
                for option, column in requested_layout.items()
            }
            if layout != current_layout or is_stored:
                manifest, cuts = replace(manifest, parts={}, sizes={}, **layout), ()
            if is_stored and manifest.cluster_by:
                cuts = self._cuts(manifest, rows)
        manifest = replace(manifest, schema=rows.schema.toNullable().jsonValue())
        manifest, written = self._store(
            manifest, rows, retained_parts, cuts, is_sorted, tally
        )
        if manifest.cluster_by and (retained_parts or cuts or not is_stored):
            manifest = self._split(manifest, written)
        load = (
            manifest.load
            if load is None
            else load.isoformat() if isinstance(load, datetime) else load
        )
        notes = manifest.notes | {
            name: note() if callable(note) else note for name, note in notes.items()
        }
        self._commit(
            replace(manifest, version=manifest.version + 1, load=load, notes=notes)
        )
