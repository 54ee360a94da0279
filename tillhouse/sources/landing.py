"""Current and point-in-time reads of the tables in the source directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.text import full_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import (
    LANDING_ORDER,
    latest_per_key,
    get_latest_matching,
)
from tillhouse.sources.buckets import read_bucketed
from tillhouse.sources.folders import Folder, literal_glob
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import Table, create_empty_df

# By default a file stream skips files a week older than the newest one. Raise the limit to include late arrivals.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

# Columns that uniquely identify a file and distinguish it from an earlier version at the same path.
FILE_IDENTITY_COLUMNS = ("path", "bytes", "modified_at")

# Optional dataset in the source directory with payment totals per rental, bucketed the same way as the rentals.
PAYMENT_TOTALS = "payment_totals.parquet"


def changed_at() -> Column:
    """Return a row's source update time, falling back to the extraction time when it is null."""
    return coalesce("last_update", "extracted_at")


class Cutoff(NamedTuple):
    """A point-in-time filter: rows extracted before ``moment`` or, with ``by_change``, changed at or before it."""

    moment: datetime
    by_change: bool = False


@dataclass(frozen=True, eq=False)
class Landing:
    """Reader for the source tables in ``folder``.

    Each table is read from the Parquet file or directory ``<name>.parquet``, falling back to ``<subsystem>/<name>``
    as written by the ingest and extract jobs. ``cutoff`` filters landing tables; snapshots are always read in full.
    """

    spark: SparkSession
    folder: str
    cutoff: Cutoff | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def extracted_before(self, timestamp: datetime) -> "Landing":
        """Return a view of the tables as a load running at ``timestamp`` would read them."""
        return replace(self, cutoff=Cutoff(timestamp))

    def changed_by(self, timestamp: datetime) -> "Landing":
        """Return a view of the tables as they were in the source systems at ``timestamp``."""
        return replace(self, cutoff=Cutoff(timestamp, by_change=True))

    def with_tables(self, **overrides: DataFrame) -> "Landing":
        """Return a copy of this reader with the named tables overridden by the given DataFrames."""
        return replace(self, given={**self.given, **overrides})

    @property
    def is_visible(self) -> Column:
        if self.cutoff is None:
            return lit(True)
        cutoff_time = timestamp_literal(self.cutoff.moment)
        return (
            changed_at() <= cutoff_time
            if self.cutoff.by_change
            else col("extracted_at") < cutoff_time
        )

    def rows(self, name: str) -> DataFrame:
        """Return all rows of a table within the cutoff, including older versions and duplicates."""
        if name in self.given:
            return self.given[name]
        table = SOURCE_TABLES[name]
        relative_path = self._place(name)
        path = f"{self.folder}/{relative_path}"
        reader = self.spark.read.schema(table.schema)
        if relative_path.endswith(".parquet"):
            df = read_bucketed(
                self.spark, self._files, relative_path
            ) or reader.parquet(literal_glob(path))
        elif table.is_landing:
            df = reader.parquet(literal_glob(path), recursiveFileLookup=True)
        else:
            df = Table(self.spark, path).read()
        return df.filter(self.is_visible) if table.is_landing and self.cutoff else df

    def files(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Return ``FILE_IDENTITY_COLUMNS`` for ``paths`` (default: all of the table's files) without opening them."""
        if paths is None:
            relative_path = self._place(name)
            paths = (
                [f"{self.folder}/{relative_path}"]
                if self._files.has(relative_path)
                else []
            )
        if not paths:
            return create_empty_df(
                self.spark,
                StructType.fromDDL("path string, bytes bigint, modified_at timestamp"),
            )
        files_df = self.spark.read.load(
            list(map(literal_glob, paths)), "binaryFile", recursiveFileLookup=True
        )
        metadata_columns = (
            f"_metadata.file_{suffix}"
            for suffix in ("path", "size", "modification_time")
        )
        return files_df.select(*metadata_columns).toDF(*FILE_IDENTITY_COLUMNS)

    def rows_in(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read all rows from ``paths``, ignoring the cutoff, and add each row's source file as ``_path``."""
        schema = SOURCE_TABLES[name].schema
        if not paths:
            return create_empty_df(
                self.spark, StructType.fromDDL(f"{schema}, _path string")
            )
        df = self.spark.read.schema(schema).parquet(*map(literal_glob, paths))
        return df.selectExpr("*", "_metadata.file_path AS _path")

    def edition(self, name: str) -> int | None:
        """Return a fingerprint that changes whenever a snapshot is rewritten, computed from file metadata only."""
        files_df = self.files(name, list(map(unquote, self.rows(name).inputFiles())))
        return files_df.agg(bit_xor(xxhash64(*FILE_IDENTITY_COLUMNS))).first()[0]

    def ids(self, name: str) -> DataFrame:
        """Return the distinct IDs of a table."""
        return self.rows(name).select(SOURCE_TABLES[name].key).distinct()

    def latest(
        self,
        name: str,
        *columns: str,
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ID and ``columns`` (default: all) of the latest row for each ID.

        ``where`` filters the latest rows by a condition, and ``among`` keeps only IDs present in another DataFrame.
        Both prune non-matching IDs before the shuffle.
        """
        key, df = SOURCE_TABLES[name].key, self.rows(name)
        if among is not None:
            df = lookup(df, among.select(key).distinct(), key, "left_semi")
        return (
            latest_per_key(df, key, columns)
            if where is None
            else get_latest_matching(df, key, where, columns)
        )

    def rental_payments(self, *columns: str) -> DataFrame:
        """Return precomputed totals or individual payments; ``amount`` sums to the total paid per ``rental_id``."""
        totals_df = (
            None
            if self.cutoff or self.given
            else read_bucketed(self.spark, self._files, PAYMENT_TOTALS)
        )
        return (
            totals_df.select(*columns)
            if totals_df
            else self.latest("raw_payment", *columns)
        )

    def copies(self) -> DataFrame:
        """Return each inventory item with its film and the store that owns it."""
        return self.rows("inventory").select("inventory_id", "film_id", "store_id")

    def film_copies(self, *columns: str) -> DataFrame:
        """Return ``inventory_id``, ``film_id`` and the film's ``columns`` for inventory items with a matching film."""
        return lookup(
            self.copies().drop("store_id"), self.latest("raw_film", *columns), "film_id"
        )

    def names(self, name: str, *columns: str) -> DataFrame:
        """Return the ID, ``full_name`` and ``columns`` of each customer or staff member."""
        people_df = self.latest(name, "first_name", "last_name", *columns)
        return people_df.select(SOURCE_TABLES[name].key, full_name(), *columns)

    def branch_staff(self, *columns: str) -> DataFrame:
        """Return staff members that have a matching store, with ``store_id`` and the given staff ``columns``."""
        return lookup(
            self.latest("raw_staff", "store_id", *columns),
            self.ids("raw_store"),
            "store_id",
        )

    def with_address(
        self, df: DataFrame, *columns: str, complete_only: bool = False
    ) -> DataFrame:
        """Join the given address ``columns`` onto ``df``, leaving them null where no address matches.

        With ``complete_only``, rows are dropped unless their address exists and has a city and a country.
        """
        addresses_df = self.rows("address")
        if complete_only:
            addresses_df = addresses_df.filter(
                "city IS NOT NULL AND country IS NOT NULL"
            )
        join_type = "inner" if complete_only else "left"
        return lookup(
            df, addresses_df.select("address_id", *columns), "address_id", join_type
        )

    def stream(self, name: str, files_per_batch: int, *columns: str) -> DataFrame:
        """Read a landing table as a file stream, selecting its ID, the ``LANDING_ORDER`` columns and ``columns``."""
        table = SOURCE_TABLES[name]
        relative_path = self._place(name)
        reader = self.spark.readStream.options(
            **FILE_STREAM_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        if self._files.has_file(relative_path):
            # A file stream accepts a directory or a glob pattern, but not a single file path.
            relative_path = f"{{{relative_path}}}"
        df = reader.schema(table.schema).parquet(
            f"{literal_glob(str(self.folder))}/{relative_path}"
        )
        return df.select(table.key, *LANDING_ORDER, *columns)

    @cached_property
    def _files(self) -> Folder:
        return Folder(self.spark, self.folder)

    def _place(self, name: str) -> str:
        flat_path = f"{name}.parquet"
        nested_path = f"{SOURCE_TABLES[name].subsystem}/{name}"
        return (
            nested_path
            if not self._files.has(flat_path) and self._files.has(nested_path)
            else flat_path
        )
