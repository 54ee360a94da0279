"""Two load strategies for a sales mart with natural keys: append new rentals only, or upsert new and changed ones.

Late-arriving rows are picked up by the next load, regardless of their extraction time. The landing table ledgers
identify the files that contain them, so no other files are scanned to find them.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tillhouse.model.facts import (
    DATE_KEYS,
    PAYMENT_COLUMNS,
    RENTAL_COLUMNS,
    join_at_payment_grain,
    with_date_keys,
    with_lateness,
    with_payments,
)
from tillhouse.operators.history import with_stored_row, any_column_differs
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import get_latest_referencing, latest_per_key
from tillhouse.plans import YEARLY_RUNS
from tillhouse.plans.upkeep import append_counted
from tillhouse.runtime import map_concurrently, materialize, working_files
from tillhouse.sources.landing import Landing
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

RESTATED_COLUMNS = (
    "customer_id",
    "staff_id",
    "return_date_key",
    "payment_date_key",
    "amount",
)


def append_unseen_sales(
    mart: Table,
    arrived: DataFrame,
    payments: Table | Ledger,
    copies: DataFrame,
    films: DataFrame,
    run_time: datetime,
    **notes,
) -> None:
    """Append rentals that are not yet in the mart, with one row per payment and at least one row per rental.

    ``arrived`` must include all landed rental rows that the last load did not process, and ``payments`` all landed
    payments. No rental is dropped: unmatched lookups produce nulls.
    """
    if mart.has_load(run_time):
        return
    # Materialize both join inputs, or the paid and unpaid branches would each recompute the deduplication.
    new_rentals = materialize(
        mart.unseen(latest_per_key(arrived, "rental_id", RENTAL_COLUMNS), "rental_id")
    )
    if mart.is_blank():
        latest_payments = latest_per_key(payments.read(), "payment_id", PAYMENT_COLUMNS)
    else:
        latest_payments = get_latest_referencing(
            payments.matching,
            "payment_id",
            new_rentals.select("rental_id"),
            PAYMENT_COLUMNS,
        )
    sales = join_at_payment_grain(new_rentals, materialize(latest_payments))
    rental_terms = lookup(
        copies,
        films.selectExpr("film_id", "film_id AS seen_film_id", "rental_duration"),
        "film_id",
        "left",
    )
    fact_df = with_date_keys(
        with_lateness(lookup(sales, rental_terms, "inventory_id", "left")), absent=None
    ).select(
        "rental_id",
        "payment_id",
        "customer_id",
        "staff_id",
        "store_id",
        col("seen_film_id").alias("film_id"),
        *DATE_KEYS,
        "amount",
        expr("if(is_returned = 1, coalesce(late_days, 0), null) AS late_days"),
        "is_returned",
        lit(run_time.date()).alias("loaded_on"),
    )
    append_counted(mart, fact_df, run_time, **notes)


def _build_initial_mart_rows(
    rentals: DataFrame, latest_payments: DataFrame, run_time: datetime
) -> DataFrame:
    """Build mart rows from landed rentals, treating every rental as a new insert."""
    latest_rentals = latest_per_key(
        rentals, "rental_id", ("customer_id", "staff_id", "return_date")
    )
    sales = with_date_keys(with_payments(latest_rentals, latest_payments), absent=None)
    run_date = lit(run_time.date())
    audit_columns = {
        "first_loaded_on": run_date,
        "last_changed_on": run_date,
        "revisions": lit(0),
    }
    return sales.select("rental_id", *RESTATED_COLUMNS).withColumns(audit_columns)


def restate_sales(
    mart: Table, rentals: Ledger, payments: Ledger, run_time: datetime
) -> None:
    """Upsert new and changed rentals, incrementing the revision count on each update.

    A rental is only compared if it has a newly landed row or is referenced by any version of a payment that has one.
    """
    if mart.has_load(run_time):
        return
    if mart.is_blank():
        latest_payments = latest_per_key(payments.read(), "payment_id", PAYMENT_COLUMNS)
        upserts = _build_initial_mart_rows(rentals.read(), latest_payments, run_time)
    else:
        rental_changes = rentals.changed_since(mart.note("rentals"))
        payment_changes = payments.changed_since(mart.note("payments"))
        referenced_ids = payments.matching(
            payment_changes.select("payment_id").distinct()
        ).select("rental_id")
        affected_ids = materialize(
            rental_changes.select("rental_id").union(referenced_ids).dropna().distinct()
        )
        latest_payments = get_latest_referencing(
            payments.matching, "payment_id", affected_ids, PAYMENT_COLUMNS
        )
        sales = _build_initial_mart_rows(
            rentals.matching(affected_ids), latest_payments, run_time
        )
        joined = with_stored_row(sales, mart.matching(affected_ids), "rental_id")
        audit_columns = {
            "first_loaded_on": coalesce("stored.first_loaded_on", "first_loaded_on"),
            "revisions": expr("coalesce(stored.revisions + 1, 0)"),
        }
        upserts = (
            joined.filter(any_column_differs("stored", RESTATED_COLUMNS))
            .withColumns(audit_columns)
            .drop("stored")
        )
    mart.merge(
        upserts, "rental_id", run_time, rentals=rentals.mark, payments=payments.mark
    )


def _iter_pending_loads(
    landing: Landing, warehouse: Warehouse, mart: Table, run_times: Sequence[datetime]
) -> Iterator[tuple[datetime, Ledger, Ledger]]:
    """Yield each run time not yet loaded into the mart, with ledgers of rentals and payments extracted before it."""
    for run_time in run_times:
        if not mart.has_load(run_time):
            update_ledger = partial(
                Ledger.updated, landing.extracted_before(run_time), warehouse
            )
            yield run_time, *map_concurrently(
                warehouse.spark, update_ledger, ("raw_rental", "raw_payment")
            )


def mart_fact_sale_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Load an append-only sales mart. Existing rentals are never updated, so later returns and payments are ignored."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    mart = warehouse.table("fact_sale", cluster_by="rental_id")
    for run_time, rentals, payments in _iter_pending_loads(
        landing, warehouse, mart, run_times
    ):
        films = landing.extracted_before(run_time).latest("raw_film", "rental_duration")
        rental_changes = rentals.changed_since(mart.note("rentals"))
        with working_files(spark):
            append_unseen_sales(
                mart,
                rental_changes,
                payments,
                landing.copies(),
                films,
                run_time,
                rentals=rentals.mark,
            )
    return mart.read()


def mart_fact_sale_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Load a sales mart by upsert, so late-arriving returns, payments and corrections update the existing rental."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    mart = warehouse.table("fact_sale_restated", cluster_by="rental_id")
    for run_time, rentals, payments in _iter_pending_loads(
        landing, warehouse, mart, run_times
    ):
        with working_files(spark):
            restate_sales(mart, rentals, payments, run_time)
    return mart.read()
