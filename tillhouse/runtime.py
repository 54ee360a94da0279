"""Spark runtime helpers for all jobs: session setup, shared scratch storage and concurrent execution."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load runs hundreds of distinct stages; the default cache size of 100 would recompile them on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing month or range partitions on the driver is faster than the job Spark launches above 32 paths by default.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Keep the timer state for pending rentals off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression costs more than planning a report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Names of the working files materialized in the innermost working_files() block.
_WORKING_FILES: ContextVar[list[str]] = ContextVar("working_files")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the jobs. Any other session with adaptive query execution also works."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in one local process may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> Folder:
    return Folder(
        spark,
        f"{get_shared_folder(spark)}/tillhouse-{spark.sparkContext.applicationId}",
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    scratch_root = _get_scratch_root(spark)
    return f"{scratch_root.path}/{scratch_root.new_name(prefix)}"


def materialize(
    rows: DataFrame, path: str | None = None, *, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet at ``path`` (default: a new working file in shared storage) and read them back.

    The result survives executor loss and gives Spark an accurate size for broadcast join decisions. It is read
    with the ``reader`` session, which defaults to the session of ``rows``.
    """
    spark = rows.sparkSession
    path = path or new_working_file_path(spark)
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return (reader or spark).read.schema(rows.schema).parquet(path)


def new_working_file_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing :func:`working_files` block exits, if there is one."""
    path = new_scratch_path(spark, "step")
    _WORKING_FILES.get([]).append(path.rpartition("/")[2])
    return path


@contextmanager
def working_files(spark: SparkSession) -> Iterator[None]:
    """Delete the block's working files on exit. DataFrames that read them must not be used after the block."""
    token = _WORKING_FILES.set(names := [])
    try:
        yield
    finally:
        _WORKING_FILES.reset(token)
        scratch_root = _get_scratch_root(spark)
        for name in names:
            scratch_root.discard(name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Cheaper than :func:`materialize` when they are read in full and no join needs their size."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def repartition_for_fanout(rows: DataFrame) -> DataFrame:
    """Repartition before a fan-out, where adaptive execution would assign too few tasks based on the input size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that small tables don't leave the cluster idle.

    Results are returned in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply ``func`` to all items concurrently."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
