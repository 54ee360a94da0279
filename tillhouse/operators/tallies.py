"""Metrics collected during a write with Spark's Observation API, avoiding extra scans."""

from contextlib import suppress
from functools import cached_property
from threading import Thread
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation

# Observed metrics arrive via Spark's listener bus, which drops events when its queue is full, so the wait needs a timeout.
METRICS_TIMEOUT_SECONDS = 60


class WriteMetrics:
    """Named aggregates over the rows of a single write. Distinct counts are not supported.

    Attach with :meth:`on` after the last shuffle. The metrics are then accumulated by the write tasks, each of which
    counts once regardless of retries, whereas an earlier stage is recomputed when an executor is lost.
    """

    def __init__(self, *aggregates: Column):
        self._aggregates = aggregates
        self._observation = Observation()

    def on(self, df: DataFrame) -> DataFrame:
        self._rows = df
        return df.observe(self._observation, *self._aggregates)

    @cached_property
    def figures(self) -> dict[str, Any]:
        """Metric values by name, available once the write completes.

        Falls back to a separate aggregation only if Spark reports no metrics, as when it can tell the input is empty.
        """
        observed = {}

        def fetch_metrics() -> None:
            with suppress(Py4JError):
                observed.update(self._observation.get)

        fetch_thread = Thread(target=fetch_metrics, daemon=True)
        fetch_thread.start()
        fetch_thread.join(METRICS_TIMEOUT_SECONDS)
        return observed or self._rows.agg(*self._aggregates).first().asDict()
