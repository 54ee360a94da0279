"""Incrementally load the whole star schema from newly landed files.

Loads do not select their input by timestamp, so late-arriving files, payments and dimension members are always
processed. Each step reads and rewrites only the id ranges affected by the new rows:

1. Get the new files from the ledgers and assign them to the load in the journal.
2. Compare their rows with the latest known row for each id, and merge newer rows into the dimensions.
3. Recompute rentals that are new, have payment changes, or were pending on a member that has now arrived.
4. Diff them against the fact table and write the before and after images to the change log.
5. Apply the change log to the fact table and the five aggregates, and persist the latest-row state last.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import MONEY_TYPE, to_money, total
from tillhouse.model.aggregates import SURROGATE_KEYS, basic_grains
from tillhouse.model.classes import ClassRule, by_percentile
from tillhouse.model.dimensions import DIMENSION_SOURCES, FULL_HISTORY, get_current_keys
from tillhouse.model.facts import (
    FILM_MEASURES,
    NATURAL_IDS,
    PAYMENT_COLUMNS,
    with_date_keys,
)
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import LANDING_ORDER
from tillhouse.operators.ranking import number_rows
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.plans.arrival_journal import LoadClaim, LoadJournal
from tillhouse.plans.arrival_members import SNAPSHOT_TABLES, ArrivedMembers
from tillhouse.plans.calendar_loads import write_calendar
from tillhouse.plans.fact_index import refresh_fact_index_if_exists
from tillhouse.plans.fact_loads import KEY_ORDER, LOAD_NOTE, SOURCE_NOTE, fact_rows
from tillhouse.plans.spend import add_to_spend, build_spend_deltas
from tillhouse.plans.upkeep import apply_deltas
from tillhouse.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    working_files,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.paid_rentals import PaidRentals

LANDING_TABLES = ("raw_rental", "raw_payment", *DIMENSION_SOURCES.values())
CHANGE_LOG = "fact_sale_changes"
WAITING = "waiting_rentals"

# A change in these columns is logged as an update. If only the payment date changes, or a film's rental terms become
# available, it is logged as a refinement instead.
CHANGE_FEED_COLUMNS = (*NATURAL_IDS, "rental_date_key", "return_date_key", "amount")

# Metrics recorded for each load, with their data types.
ARRIVAL_METRICS = {
    "taken": "bigint",
    "taken_amount": MONEY_TYPE,
    "unmatched": "bigint",
    "unmatched_amount": MONEY_TYPE,
    "written": "bigint",
    "written_amount": MONEY_TYPE,
    "deleted": "bigint",
    "revenue_change": MONEY_TYPE,
}

_IS_SALE = " AND ".join(f"{key} IS NOT NULL" for key in SURROGATE_KEYS)
# Maps the column that a failed lookup leaves null to the natural key of the missing row. Only the first failure counts.
_LOOKUP_DEPENDENCIES = {
    "film_id": "inventory_id",
    "rental_duration": "film_id",
    "store_key": "store_id",
    "staff_key": "staff_id",
    "customer_key": "customer_id",
}


class ArrivalLoad:
    """Runs the load for one claim. Each step is idempotent and skips tables that the load has already updated."""

    kind, history = "arrival", FULL_HISTORY

    def __init__(
        self, landing: Landing, warehouse: Warehouse, claim: LoadClaim, rule: ClassRule
    ):
        self.landing = landing
        self.warehouse = warehouse
        self.claim = claim
        self.rule = rule
        self.spark = warehouse.spark
        self.run_time = claim.run_time
        self.fact = warehouse.table("fact_sale", cluster_by="rental_id")
        self.log = warehouse.table(CHANGE_LOG, partition_by="load_no")
        self.waiting = warehouse.table(WAITING, cluster_by="awaited_id")

    @classmethod
    def run(
        cls,
        landing: Landing,
        warehouse: Warehouse,
        run_time: datetime,
        reclass: bool,
        rule: ClassRule,
    ) -> None:
        """Resume any interrupted load, then load newly landed files if ``run_time`` is later than the last load's."""
        journal = LoadJournal(warehouse)
        fact = warehouse.table("fact_sale")
        last_claim = journal.last()
        if (last_claim and last_claim.kind != cls.kind) or (
            fact.exists() and not fact.note(LOAD_NOTE)
        ):
            raise ValueError(
                f"{warehouse.folder} is kept by another kind of load; give this one a folder of its own"
            )
        if last_claim and not journal.has_ended(last_claim):
            cls(landing, warehouse, last_claim, rule).apply(journal)
        if last_claim and run_time <= last_claim.run_time:
            return
        offsets, snapshot_versions = run_concurrently(
            warehouse.spark,
            lambda: map_concurrently(
                warehouse.spark,
                lambda name: Ledger.updated(landing, warehouse, name).mark,
                LANDING_TABLES,
            ),
            lambda: map_concurrently(warehouse.spark, landing.edition, SNAPSHOT_TABLES),
        )
        source_state = dict(zip(LANDING_TABLES, offsets)), dict(
            zip(SNAPSHOT_TABLES, snapshot_versions)
        )
        claim = LoadClaim(
            last_claim.number + 1 if last_claim else 1,
            run_time,
            cls.kind,
            *source_state,
            reclass or not last_claim,
        )
        journal.begin(claim)
        cls(landing, warehouse, claim, rule).apply(journal)

    def apply(self, journal: LoadJournal) -> None:
        with working_files(self.spark):
            sales, members = self._news(journal.claim(self.claim.number - 1))
            self._merge_members(sales, members)
            if not self.waiting.has_load(self.run_time):
                self._log_changes(sales, members)
            changes = self.log.read_parts([str(self.claim.number)])
            run_concurrently(
                self.spark,
                partial(self._change_fact, changes),
                *(
                    partial(self._change_aggregate, changes, *spec)
                    for spec in basic_grains(SURROGATE_KEYS).items()
                ),
                members.conclude,
                sales.remember,
            )
        refresh_fact_index_if_exists(self.warehouse)
        self.record()
        journal.end(self.claim)

    def record(self) -> None:
        self.warehouse.record(
            "arrival",
            self.run_time,
            {"load_no": self.claim.number} | self.log.note("figures"),
        )

    def current_members(self, dimension: Dimension, ids: DataFrame) -> DataFrame:
        """Return the current surrogate keys of the matching members, plus any film attributes used in sale measures."""
        extra_cols = FILM_MEASURES if dimension == self.history.product else ()
        return get_current_keys(
            self.warehouse.table(dimension.name).matching(ids), dimension, *extra_cols
        )

    def with_members(self, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
        """Enrich rentals with the film and store from inventory and all four surrogate keys, null where unmatched."""

        def get_members(dimension: Dimension) -> DataFrame:
            key_source = (
                rentals if dimension.natural_key in rentals.columns else inventory
            )
            return self.current_members(
                dimension, key_source.select(dimension.natural_key).distinct()
            )

        stores, staff, customers, films = map_concurrently(
            self.spark, get_members, self.history
        )
        enriched_inventory = lookup(
            lookup(inventory, stores, "store_id", "left"), films, "film_id", "left"
        )
        enriched_rentals = lookup(
            lookup(rentals, enriched_inventory, "inventory_id", "left"),
            staff,
            "staff_id",
            "left",
        )
        return lookup(enriched_rentals, customers, "customer_id", "left")

    def _news(self, previous_claim: LoadClaim | None) -> list:
        """Return the sales and dimension members that changed since the previous claim."""

        def read_increment(name: str) -> DataFrame:
            ledger = Ledger.reopened(
                self.landing, self.warehouse, name, self.claim.marks[name]
            )
            return ledger.changed_since(previous_claim and previous_claim.marks[name])

        increments = dict(
            zip(
                LANDING_TABLES,
                map_concurrently(self.spark, read_increment, LANDING_TABLES),
            )
        )
        changed_snapshots = {
            name
            for name in SNAPSHOT_TABLES
            if not previous_claim
            or previous_claim.editions[name] != self.claim.editions[name]
        }
        transactions = increments["raw_rental"], increments["raw_payment"]
        return run_concurrently(
            self.spark,
            lambda: PaidRentals(
                self.warehouse,
                "arrived",
                *transactions,
                self.run_time,
                (*PAYMENT_COLUMNS, "customer_id"),
            ),
            lambda: ArrivedMembers(
                self.landing,
                self.warehouse,
                self.claim,
                self.history,
                increments,
                changed_snapshots,
            ),
        )

    def _merge_members(self, sales: PaidRentals, members: ArrivedMembers) -> None:
        def merge(dimension: Dimension) -> None:
            if dimension == self.history.customer:
                superseded = sales.new_payments.filter("stored IS NOT NULL").select(
                    "stored.*"
                )
                add_to_spend(
                    self.warehouse,
                    build_spend_deltas(sales.new_payments, superseded),
                    self.run_time,
                )
            members.merge(dimension, self.rule)

        run_concurrently(
            self.spark,
            *(partial(merge, dimension) for dimension in self.history),
            members.take_inventory,
            sales.file_payments,
            *(
                [partial(write_calendar, self.warehouse)]
                if self.claim.number == 1
                else []
            ),
        )

    def _log_changes(self, sales: PaidRentals, members: ArrivedMembers) -> None:
        """Recompute affected rentals, log their diff against the fact table, and queue unmatched ones for retry."""
        affected_ids = sales.touched()
        new_keys = self.spark.range(0).selectExpr("id AS awaited_id", "'' AS awaited")
        for new_ids in members.newcomers():
            new_keys = new_keys.union(
                new_ids.withColumn("awaited", lit(new_ids.columns[0]))
            )
        if not self.waiting.is_blank():
            affected_ids = affected_ids.union(
                self.waiting.matching(new_keys).select("rental_id")
            )
        if self.claim.number > 1 and (moved_ids := members.moved_copies()):
            affected_ids = affected_ids.union(
                self.warehouse.table("arrived_rentals")
                .matching(moved_ids)
                .select("rental_id")
            )
        rentals_with_payments = (
            sales.first_stated()
            if self.claim.number == 1
            else sales.restated(materialize(affected_ids.distinct()))
        )
        rentals = materialize(
            with_date_keys(rentals_with_payments).drop("payment_date", *LANDING_ORDER)
        )
        is_unmatched = expr(f"NOT ({_IS_SALE})")
        metrics = WriteMetrics(
            count("*").alias("taken"),
            total("amount").alias("taken_amount"),
            count_if(is_unmatched).alias("unmatched"),
            total(when(is_unmatched, col("amount"))).alias("unmatched_amount"),
        )
        inventory = members.copies(rentals.select("inventory_id").distinct())
        rentals = materialize(metrics.on(self.with_members(rentals, inventory)))
        if not self.log.has_load(self.run_time):
            self._append_to_log(self._differences(rentals), metrics.figures)
        when_clauses = " ".join(
            f"WHEN {lookup_col} IS NULL THEN struct({key} AS awaited_id, '{key}' AS awaited, rental_id)"
            for lookup_col, key in _LOOKUP_DEPENDENCIES.items()
        )
        pending = rentals.selectExpr(f"CASE {when_clauses} END AS entry").filter(
            "entry IS NOT NULL"
        )
        self.waiting.replace_keys(new_keys, pending.select("entry.*"), self.run_time)

    def _differences(self, rentals: DataFrame) -> DataFrame:
        """Return the ``change_type`` and the ``before`` and ``after`` images of each fact row that must change."""
        staged = fact_rows(rentals.filter(_IS_SALE), self.run_time).selectExpr(
            "bigint(null) AS sale_key", "*"
        )
        existing = (
            staged.limit(0)
            if self.fact.is_blank()
            else self.fact.matching(rentals.select("rental_id"))
        )
        before = existing.select("rental_id", struct("*").alias("before"))
        after = staged.select("rental_id", struct("*").alias("after"))
        change_type = f"""
            CASE WHEN before IS NULL THEN 'insert'
                 WHEN after IS NULL THEN 'delete'
                 WHEN {" OR ".join(f"before.{name} IS DISTINCT FROM after.{name}" for name in CHANGE_FEED_COLUMNS)} THEN 'update'
                 WHEN before.payment_date_key != after.payment_date_key
                      OR isnull(before.rental_duration_expected) != isnull(after.rental_duration_expected) THEN 'refine'
            END"""
        compared = before.join(after, "rental_id", "full").withColumn(
            "change_type", expr(change_type)
        )
        return compared.filter("change_type IS NOT NULL")

    def _append_to_log(self, changes: DataFrame, input_metrics: dict) -> None:
        # Sort inserts first so that their surrogate keys continue the existing sequence without gaps.
        numbered = number_rows(
            changes, isnotnull("before"), *(f"after.{name}" for name in KEY_ORDER)
        ).rows
        max_key = self.log.note("top_key") or 0
        after = col("after").withField(
            "sale_key", coalesce("before.sale_key", col("position") + max_key + 1)
        )
        metrics = WriteMetrics(
            count("after").alias("written"),
            total("after.amount").alias("written_amount"),
            count_if(isnull("before")).alias("inserted"),
            count_if(isnull("after")).alias("deleted"),
            (total("after.amount") - total("before.amount")).alias("revenue_change"),
        )
        self.log.append(
            numbered.withColumns(
                {"after": after, "load_no": lit(self.claim.number)}
            ).drop("position"),
            self.run_time,
            is_sorted=True,
            tally=metrics,
            top_key=lambda: max_key + metrics.figures["inserted"],
            figures=lambda: {
                name: str((input_metrics | metrics.figures)[name])
                for name in ARRIVAL_METRICS
            },
        )

    def _change_fact(self, changes: DataFrame) -> None:
        if not self.fact.has_load(self.run_time):
            replaced_ids = changes.filter("before IS NOT NULL").select("rental_id")
            metadata = {
                LOAD_NOTE: self.claim.number,
                SOURCE_NOTE: str(self.landing.folder),
            }
            upserts = changes.filter("after IS NOT NULL").select("after.*")
            self.fact.replace_keys(
                replaced_ids, upserts, self.run_time, is_stored=True, **metadata
            )

    def _change_aggregate(
        self, changes: DataFrame, name: str, keys: tuple[str, ...]
    ) -> None:
        """Update an aggregate incrementally. All measures are additive, so subtract old rows and add new ones."""

        def build_deltas(image_col: str, sign: int) -> DataFrame:
            return changes.filter(isnotnull(image_col)).select(
                col(f"{image_col}.rental_date_key").alias("date_key"),
                *(f"{image_col}.{key}" for key in keys),
                expr(f"{sign}L AS rental_count"),
                to_money(expr(f"{sign} * {image_col}.amount")).alias("total_amount"),
                *(
                    [expr(f"{sign}L * {image_col}.is_late AS late_count")]
                    if name == "by_customer"
                    else []
                ),
                f"{image_col}.rental_month",
            )

        deltas = build_deltas("after", 1).union(build_deltas("before", -1))
        table = self.warehouse.table(name, cluster_by="date_key")
        grain = ("date_key", *keys, "rental_month")
        apply_deltas(table, deltas, grain, "rental_count", self.run_time)


def run_arrival_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    reclass: bool = False,
    rule: ClassRule = by_percentile,
) -> DataFrame:
    """Update the calendar, dimensions, fact table and aggregates from the files that landed since the last load.

    Afterwards the fact table holds exactly the rentals whose customer, staff member, inventory item, film and store
    have all landed. The rest stay pending and are retried by the load that delivers the missing record. Out-of-order
    older versions are ignored, and rerunning a load is idempotent, even after an interruption.

    The first load classifies all customers by ``rule``. This requires reading all paying customers, so later loads only
    do so with ``reclass``, and otherwise assign new customers to the lowest class. Reports classify by the stored
    spend, which is always current.

    Returns one row per load so far, with the counts and amounts of processed, unmatched and written rentals.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ArrivalLoad.run(Landing(spark, landing_dir), warehouse, run_time, reclass, rule)
    return warehouse.recorded("arrival", ARRIVAL_METRICS)


def read_sale_changes(warehouse: Warehouse) -> DataFrame:
    """Read the fact table's change feed by load, with new values for inserts and updates and old values for deletes."""
    changes = warehouse.read(CHANGE_LOG).filter("change_type != 'refine'")
    value_exprs = (
        f"if(change_type = 'delete', before.{name}, after.{name}) AS {name}"
        for name in CHANGE_FEED_COLUMNS
    )
    return changes.selectExpr("load_no", "rental_id", "change_type", *value_exprs)
