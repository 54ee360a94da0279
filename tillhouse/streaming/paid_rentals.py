"""Latest rental and payment state, clustered so any rental can be recomputed from a few key ranges of three tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tillhouse.model.facts import PAYMENT_COLUMNS, RENTAL_COLUMNS, with_payments
from tillhouse.runtime import run_concurrently
from tillhouse.sources.tables import Load
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import LatestRows


class PaidRentals:
    """Apply one load of landed ``rentals`` and ``payments`` to the state held in the ``<name>_*`` tables.

    A job calls :meth:`file_payments`, recomputes the rentals returned by :meth:`touched`, and finally commits the
    state with :meth:`remember`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        rentals: DataFrame,
        payments: DataFrame,
        load: Load,
        payment_columns: Sequence[str] = PAYMENT_COLUMNS,
    ):
        self._spark, self._load = warehouse.spark, load
        self._rentals = LatestRows(
            warehouse, f"{name}_rentals", "rental_id", RENTAL_COLUMNS
        )
        self._payments = LatestRows(
            warehouse, f"{name}_payments", "payment_id", payment_columns
        )
        self._by_rental = warehouse.table(f"{name}_paid", cluster_by="rental_id")
        self.new_rentals, self.new_payments = run_concurrently(
            self._spark,
            lambda: self._rentals.news(rentals),
            lambda: self._payments.news(payments),
        )

    def file_payments(self) -> None:
        """Upsert the latest payments into a copy clustered by rental, so lookups by rental avoid a full scan."""
        if not self._by_rental.has_load(self._load):
            upserts = self.new_payments.select("payment_id", *PAYMENT_COLUMNS).filter(
                "rental_id IS NOT NULL"
            )
            previous_keys = self.new_payments.select(
                "stored.rental_id", "payment_id"
            ).dropna()
            self._by_rental.replace_keys(
                previous_keys, upserts, self._load, is_stored=True
            )

    def touched(self) -> DataFrame:
        """Return the IDs of changed rentals and the old and new rental IDs of changed payments, with duplicates."""
        referenced_ids = self.new_payments.select(
            explode(array("rental_id", "stored.rental_id"))
        )
        return self.new_rentals.select("rental_id").union(referenced_ids).dropna()

    def restated(self, ids: DataFrame) -> DataFrame:
        """Return the latest rentals for the distinct ``ids``, with their amounts and earliest payment dates."""
        return with_payments(
            self._rentals.with_news(self.new_rentals, ids),
            self._by_rental.matching(ids),
        )

    def first_stated(self) -> DataFrame:
        """Return all rentals of the initial load as :meth:`restated` would. All are new, so no key lookup is needed."""
        return with_payments(
            self._rentals.with_news(self.new_rentals), self._by_rental.read()
        )

    def remember(self) -> None:
        run_concurrently(
            self._spark,
            lambda: self._rentals.remember(self.new_rentals, self._load),
            lambda: self._payments.remember(self.new_payments, self._load),
        )
