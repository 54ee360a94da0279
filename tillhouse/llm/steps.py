"""Helpers shared by several operators: Arrow batch processing, materialization, skew joins and prefix sums."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import chain, islice
from threading import Lock

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize, new_working_file_path, working_files

# Number of rows a task holds as Python objects at a time.
ARROW_BATCH_ROWS = 256

TILE_ROWS = 256

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: a reference count of the active writes that need shuffle cleanup, and the original config value.
_SHUFFLE_CLEANUP_STATE: dict[SparkSession, tuple[int, str]] = {}
_SHUFFLE_CLEANUP_LOCK = Lock()


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def tuples_of(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    for start in range(0, rows.num_rows, ARROW_BATCH_ROWS):
        yield from zip(*rows.slice(start, ARROW_BATCH_ROWS).to_pydict().values())


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, ARROW_BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(col, dtype) for col, dtype in zip(zip(*batch), schema.types)],
            schema=schema,
        )


def map_rows(
    rows: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``step`` as tuples, using Arrow batches for transfer to and from Python."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            step(chain.from_iterable(map(tuples_of, batches))), output_schema
        )

    return rows.mapInArrow(map_partition, schema)


class _PickleByValue:
    """Wrapper that serializes an object along with its class definitions and unpickles as the wrapped object."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package to executors that may not have the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The config is session-wide, so the first thread sets it and the last restores it."""
    with _SHUFFLE_CLEANUP_LOCK:
        ref_count, original_value = _SHUFFLE_CLEANUP_STATE.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_KEY),
        )
        _SHUFFLE_CLEANUP_STATE[spark] = ref_count + 1, original_value
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            ref_count, original_value = _SHUFFLE_CLEANUP_STATE.pop(spark)
            if ref_count > 1:
                _SHUFFLE_CLEANUP_STATE[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark delete the upstream shuffle files immediately.

    If left to garbage collection, each corpus-sized shuffle would stay on disk while later ones are written.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, path)


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate files."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_working_file_path(rows.sparkSession)
        with working_files(rows.sparkSession):
            return settle(step(rows, *args, **kwargs), path)

    return wrapper


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it on each use in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def tiled_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Run a salted many-to-many join, so each left row matches about ``TILE_ROWS`` right rows in any one task."""
    salt_counts = right.groupBy(*on).agg(ceil(count("*") / TILE_ROWS).alias("_tiles"))
    salted_right = lookup(right, salt_counts, on).withColumn(
        "_tile", pmod(xxhash64(*right.columns), "_tiles")
    )
    replicated_left = lookup(left, salt_counts, on).withColumn(
        "_tile", F.expr("explode(sequence(0, _tiles - 1))")
    )
    return replicated_left.join(salted_right, [*on, "_tile"]).drop("_tile", "_tiles")


def with_prefix_sums(
    rows: DataFrame,
    bucket_expr: Column,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    **exprs: Column,
) -> DataFrame:
    """Add an exclusive prefix sum of each of ``exprs`` per ``within`` group, sorted by ``bucket_expr``, then ``order``.

    One window runs within each bucket and another over the bucket totals, so no window partition holds a whole group.
    """
    rows = rows.withColumn("_band", bucket_expr)
    keys = [*within, "_band"]

    def prefix_sum(expr: Column | str, window: Window) -> Column:
        return coalesce(
            F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    bucket_sums = rows.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    bucket_window = Window.partitionBy(*within).orderBy("_band")
    row_window = Window.partitionBy(*keys).orderBy(*order)
    offsets = bucket_sums.select(
        *keys,
        struct(*(prefix_sum(name, bucket_window).alias(name) for name in exprs)).alias(
            "_start"
        ),
    )
    local_sums = rows.withColumns(
        {name: prefix_sum(expr, row_window) for name, expr in exprs.items()}
    )
    totals = {name: F.col(name) + F.col("_start")[name] for name in exprs}
    return (
        lookup(local_sums, offsets, keys, null_safe=True)
        .withColumns(totals)
        .drop("_band", "_start")
    )
