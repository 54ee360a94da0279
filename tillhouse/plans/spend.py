"""Incrementally maintain each payer's total spend without rescanning all payments.

The ledger identifies payments that have a new version. Their previous versions are subtracted and the new ones added,
and only the range partitions of the affected payers are rewritten.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.money import to_money, total
from tillhouse.model.classes import SPEND_COLUMNS, SPEND_TABLE
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.upkeep import apply_deltas
from tillhouse.runtime import materialize
from tillhouse.sources.ledger import Ledger, Mark
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def _spend_table(warehouse: Warehouse) -> Table:
    return warehouse.table(SPEND_TABLE, cluster_by="customer_id")


def build_spend_deltas(added: DataFrame, retracted: DataFrame) -> DataFrame:
    """Return ``spend`` and ``payments`` count deltas: positive for added payments and negative for retracted ones."""

    def to_deltas(payments: DataFrame, sign: int) -> DataFrame:
        spend = to_money(col("amount") * sign).alias("spend")
        return payments.select("customer_id", spend, expr(f"{sign}L AS payments"))

    return to_deltas(added, 1).union(to_deltas(retracted, -1))


def add_to_spend(
    warehouse: Warehouse, entries: DataFrame, run_time: datetime, **notes
) -> None:
    apply_deltas(
        _spend_table(warehouse), entries, ["customer_id"], "payments", run_time, **notes
    )


def _spend_deltas_since(payments: Ledger, mark: Mark) -> DataFrame:
    """Return one delta per payer whose payments have changed since the ``mark`` checkpoint.

    Only the data visible at that checkpoint has to be searched for previous versions.
    """
    changes = payments.changed_since(mark)
    previous = materialize(
        payments.as_of(mark).matching(
            materialize(changes.select("payment_id").distinct())
        )
    )
    versions = changes.union(previous).filter(payments.landing.is_visible), previous
    deltas = build_spend_deltas(
        *(latest_per_key(df, "payment_id", SPEND_COLUMNS) for df in versions)
    )
    return deltas.groupBy("customer_id").agg(
        total("spend").alias("spend"), F.sum("payments").alias("payments")
    )


def update_payer_spend(
    payments: Ledger, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Update each payer's stored ``spend`` and ``payments`` count from the visible payments, and return the totals.

    Falls back to a full recompute only if every file must be read anyway, or a previously aggregated file is missing.
    """
    table = _spend_table(warehouse)
    if table.has_load(run_time):
        return table.read()
    checkpoint = table.note("payments")
    if payments.spares_files(checkpoint):
        add_to_spend(
            warehouse,
            materialize(_spend_deltas_since(payments, checkpoint)),
            run_time,
            payments=payments.mark,
        )
    else:
        by_payer = latest_per_key(payments.read(), "payment_id", SPEND_COLUMNS).groupBy(
            "customer_id"
        )
        totals = by_payer.agg(
            total("amount").alias("spend"), count("*").alias("payments")
        )
        table.overwrite(totals, run_time, payments=payments.mark)
    return table.read()
