"""Run streams in micro-batches and track the latest row per key across batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from tillhouse.operators.history import with_stored_row
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import LANDING_ORDER, latest_per_key
from tillhouse.runtime import materialize, working_files
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import Load
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger settings: process available files and stop, or keep running at the interval ``every`` ('5 minutes')."""

    files_per_batch: int = 1000
    every: str | None = None


CATCH_UP_TRIGGER = StreamTrigger()

# Every TIDY_EVERY batches, a stream compacts its tables and expires its own writes, keeping KEPT_VERSIONS old versions.
TIDY_EVERY, KEPT_VERSIONS = 8, 8


def run_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger: StreamTrigger,
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID, resuming from the checkpoint for the table ``name``.

    The last batch may be replayed after a restart, so ``batch_fn`` must commit the batch ID with every write. Tables
    prefixed with ``name`` are periodically compacted and their old versions expired, so files don't accumulate.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.folder}/streams/{name}")
    if warehouse.table(name).last_load() is not None and not checkpoint.has("offsets"):
        # Batch IDs would restart at 0, so new batches would be skipped as already applied.
        raise RuntimeError(
            f"{name} has lost its checkpoint {checkpoint.path}; rebuild it in a new folder"
        )

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with working_files(warehouse.spark):
            batch_fn(batch, batch_id)
        if (batch_id + 1) % TIDY_EVERY == 0:
            for table in (
                warehouse.table(t)
                for t in warehouse.table_names()
                if t.startswith(name)
            ):
                table.compact()
                table.expire(KEPT_VERSIONS)

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint.path
    )
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class LatestRows:
    """A state table holding the latest landed row per key.

    A job first updates its output with the changes from :meth:`news`, and commits the state with :meth:`remember`
    last. If it fails in between, the replayed batch yields the same changes.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, key: str, columns: Sequence[str] = ()
    ):
        self.table = warehouse.table(name, cluster_by=key)
        self.key = key
        self.columns = list(dict.fromkeys([key, *columns, *LANDING_ORDER]))

    def news(self, batch: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the latest row for each new or updated key, with the previous row in the ``stored`` struct."""
        latest = latest_per_key(batch, self.key, [*self.columns, *extra_columns])
        if self.table.is_blank():
            existing = latest.select(*self.columns).limit(0)
        else:
            existing = self.table.matching(batch.select(self.key), has_repeats=True)
        is_newer = struct(*LANDING_ORDER) > struct(
            *(f"stored.{name}" for name in LANDING_ORDER)
        )
        return materialize(
            with_stored_row(latest, existing, self.key).filter(
                isnull("stored") | is_newer
            )
        )

    def with_news(self, changes: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Return the union of ``changes`` and the unchanged stored rows for ``keys`` (default: all)."""
        changed_rows = changes.select(*self.columns)
        if self.table.is_blank():
            return changed_rows
        existing = self.table.read() if keys is None else self.table.matching(keys)
        return lookup(
            existing, self._replaced(changes), self.key, "left_anti"
        ).unionByName(changed_rows)

    def remember(self, changes: DataFrame, load: Load, **options) -> None:
        if not self.table.has_load(load):
            changed_rows = changes.select(*self.columns)
            self.table.replace_keys(
                self._replaced(changes), changed_rows, load, is_stored=True, **options
            )

    def _replaced(self, changes: DataFrame) -> DataFrame:
        return changes.filter("stored IS NOT NULL").select(self.key)
