"""A warehouse directory of named tables, with a log of per-load metrics."""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, inline, lit

from tillhouse.runtime import new_scratch_path
from tillhouse.sources.folders import Folder, literal_glob
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = "run_time timestamp_ntz, step string, figure string, value string"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as seed data, as a query plan literal so that reading it needs no Python worker."""
    as_json = lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(as_json, f"array<struct<{schema}>>"))
    )


class Warehouse:
    """A catalog of the tables under ``folder``, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._readers: dict[str, Table] = {}

    def table(
        self,
        name: str,
        *,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            partition_by=partition_by,
            cluster_by=cluster_by,
        )

    def table_names(self) -> list[str]:
        return sorted(
            name.split("/")[0]
            for name in Folder(self.spark, self.folder).glob("*/manifests")
        )

    def read(self, name: str) -> DataFrame:
        """Return a table's current snapshot. The file listing is cached per table version."""
        if name not in self._readers:
            self._readers[name] = self.table(name)
        return self._readers[name].read()

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its new snapshot."""
        self.table(name).overwrite(rows)
        return self.read(name)

    def record(
        self,
        step: str,
        run_time: datetime,
        metrics: Mapping[str, int | float | Decimal | str | None],
    ) -> None:
        """Log a step's metrics and persist them to the load log. A rerun does not overwrite the original entry."""
        log.info(
            "%s at %s: %s",
            step,
            run_time,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        log_dir = Folder(self.spark, f"{self.folder}/load_log")
        name = f"{run_time:%Y%m%dT%H%M%S%f}-{step}.json"
        if not log_dir.has(name):
            entry = {"run_time": run_time.isoformat(), "step": step}
            lines = (
                json.dumps(entry | {"figure": m, "value": value}, default=str)
                for m, value in metrics.items()
            )
            log_dir.create_text(name, "\n".join(lines))

    def load_log(self) -> DataFrame:
        """Return the full load log, with one row per run, step and metric."""
        return self.spark.read.schema(LOAD_LOG_SCHEMA).json(
            literal_glob(f"{self.folder}/load_log")
        )

    def recorded(self, step: str, dtypes: Mapping[str, str]) -> DataFrame:
        """Pivot a step's metrics to one row per ``run_time``. ``dtypes`` maps each metric to its column type."""
        values = (
            expr(f"cast(max(if(figure = '{m}', value, null)) AS {dtype}) AS {m}")
            for m, dtype in dtypes.items()
        )
        return (
            self.load_log().filter(col("step") == step).groupBy("run_time").agg(*values)
        )
