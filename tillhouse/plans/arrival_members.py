"""Master data for arrival-based loads: the four dimensions, the inventory and the stock table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillhouse.model import dimensions
from tillhouse.model.classes import SPEND_TABLE, ClassRule
from tillhouse.model.dimensions import DIMENSION_SOURCES, DimensionSet
from tillhouse.model.facts import STOCK_TABLE
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import lookup, filter_by_keys
from tillhouse.plans.arrival_journal import LoadClaim
from tillhouse.plans.dimension_loads import merge_dimension, with_stored_classes
from tillhouse.plans.fact_loads import write_stocked_films
from tillhouse.plans.upkeep import sync_table
from tillhouse.runtime import run_concurrently, map_concurrently
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import LatestRows

SNAPSHOT_TABLES = ("inventory", "address")


class ArrivedMembers:
    """Detects changed members by comparing ``increments``, keyed by landing table, with the latest stored rows.

    Only changed members are staged, except when ``changed_snapshots`` requires a full refresh: an address snapshot can
    affect any customer, staff member or store, and an inventory snapshot can change the stock of any film. Inventory is
    stored twice, by item and as counts by film, so between snapshots rental and film lookups each read only the id
    ranges they need.
    """

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        claim: LoadClaim,
        history: DimensionSet,
        increments: dict[str, DataFrame],
        changed_snapshots: set[str],
    ):
        self._landing = landing
        self._warehouse = warehouse
        self._claim = claim
        self._history = history
        self._renewed = changed_snapshots
        self._copies = warehouse.table("arrived_inventory", cluster_by="inventory_id")
        self._holdings = warehouse.table("arrived_holdings", cluster_by="film_id")
        incoming = {
            dim: increments[DIMENSION_SOURCES[dim.name]].drop("actors")
            for dim in history
        }
        self._latest = {
            dim: LatestRows(
                warehouse,
                f"arrived_{DIMENSION_SOURCES[dim.name]}",
                dim.natural_key,
                df.columns,
            )
            for dim, df in incoming.items()
            if df.inputFiles() or self._stages_all(dim)
        }
        changes = map_concurrently(
            landing.spark,
            lambda dim: self._latest[dim].news(incoming[dim]),
            self._latest,
        )
        self._news = dict(zip(self._latest, changes))

    def _stages_all(self, dimension: Dimension) -> bool:
        if dimension == self._history.product:
            return "inventory" in self._renewed
        return "address" in self._renewed or (
            self._claim.reclass and dimension == self._history.customer
        )

    def merge(self, dimension: Dimension, rule: ClassRule) -> None:
        """Merge the members that may have changed. Customer spend must be updated before customers are merged."""
        if dimension not in self._news or self._warehouse.table(
            dimension.name
        ).has_load(self._claim.run_time):
            return
        latest = self._latest[dimension]
        changes = self._news[dimension]
        if self._stages_all(dimension):
            ids = None
            staged = dimensions.ROW_BUILDERS[dimension.name](
                self._seeing(dimension, latest.with_news(changes))
            )
        else:
            ids = changes.select(dimension.natural_key)
            staged = self._staged_alone(dimension, changes.drop("stored"))
        if dimension == self._history.customer and self._claim.reclass:
            staged = rule(staged, self._warehouse.read(SPEND_TABLE)).select(
                *staged.columns, "customer_class"
            )
        elif dimension == self._history.customer:
            staged = with_stored_classes(self._warehouse, staged, ids)
        merge_dimension(
            self._warehouse, dimension, staged, self._claim.run_time, ids=ids
        )

    def _seeing(self, dimension: Dimension, members: DataFrame) -> Landing:
        return self._landing.with_tables(**{DIMENSION_SOURCES[dimension.name]: members})

    def _staged_alone(self, dimension: Dimension, members: DataFrame) -> DataFrame:
        """Build dimension rows for a subset of members, looking up only their inventory counts or addresses."""
        scoped_landing = self._seeing(dimension, members)
        if dimension == self._history.product:
            inventory_counts = self._holdings.matching(members.select("film_id"))
            return dimensions.with_inventory_count(
                dimensions.build_film_attributes(scoped_landing),
                inventory_counts,
                counted_in="copies",
            )
        addresses = filter_by_keys(
            self._landing.rows("address"), members.select("address_id").distinct()
        )
        return dimensions.ROW_BUILDERS[dimension.name](
            scoped_landing.with_tables(address=addresses)
        )

    def take_inventory(self) -> None:
        """Sync the stored inventory items, and their counts per film and store, with a new inventory snapshot."""
        if "inventory" in self._renewed:
            inventory_counts = (
                self._landing.copies()
                .groupBy("film_id", "store_id")
                .agg(count("*").alias("copies"))
            )
            run_concurrently(
                self._landing.spark,
                self._store_copies,
                lambda: sync_table(self._holdings, inventory_counts),
            )

    def _store_copies(self) -> None:
        """Upsert changed inventory items, including removed ones, with the load number in ``changed_in``."""
        run_time = self._claim.run_time
        changed_in = lit(self._claim.number).alias("changed_in")
        if self._copies.has_load(run_time):
            return
        inventory = self._landing.copies()
        previous_film_id = lit(None).cast("bigint")
        if not self._copies.is_blank():
            existing = self._copies.read().selectExpr(
                "inventory_id", "film_id AS was_film", "store_id AS was_store"
            )
            has_changed = "NOT (film_id <=> was_film AND store_id <=> was_store)"
            inventory = inventory.join(existing, "inventory_id", "full").filter(
                has_changed
            )
            previous_film_id = col("was_film")
        upserts = inventory.select(
            "inventory_id",
            "film_id",
            "store_id",
            changed_in,
            previous_film_id.isNull().alias("was_absent"),
        )
        self._copies.merge(
            upserts, "inventory_id", run_time, is_stored=self._copies.is_blank()
        )

    def copies(self, ids: DataFrame) -> DataFrame:
        """Return the film and store for the given inventory ids, excluding unknown and removed items."""
        return (
            self._copies.matching(ids)
            .filter("film_id IS NOT NULL")
            .select("inventory_id", "film_id", "store_id")
        )

    def _changed_copies(self, predicate: str) -> DataFrame:
        return (
            self._copies.read()
            .filter(f"changed_in = {self._claim.number} AND {predicate}")
            .select("inventory_id")
        )

    def moved_copies(self) -> DataFrame | None:
        """Return the ids of inventory items that were removed or reassigned to another film or store, if any."""
        if "inventory" not in self._renewed:
            return None
        return (
            None
            if (moved_ids := self._changed_copies("NOT was_absent")).isEmpty()
            else moved_ids
        )

    def newcomers(self) -> list[DataFrame]:
        """Return the ids of members and inventory items that are new in this load, as one DataFrame per key column."""
        member_ids = [
            changes.filter("stored IS NULL").select(dim.natural_key)
            for dim, changes in self._news.items()
        ]
        return (
            [*member_ids, self._changed_copies("was_absent")]
            if "inventory" in self._renewed
            else member_ids
        )

    def _first_seen(self, dimension: Dimension) -> DataFrame | None:
        """Return the ids of the dimension's members that are new in this load, if any."""
        if dimension not in self._news:
            return None
        ids = (
            self._news[dimension].filter("stored IS NULL").select(dimension.natural_key)
        )
        return None if ids.isEmpty() else ids

    def _restock(self) -> None:
        """Refresh stock. A new inventory snapshot or store can affect any film, a new film only itself, edits none."""
        if "inventory" in self._renewed or self._first_seen(self._history.store):
            write_stocked_films(self._warehouse, self._holdings.read())
        elif new_film_ids := self._first_seen(self._history.product):
            stores = self._warehouse.read(self._history.store.name).filter(
                "is_current = 1"
            )
            stocked_films = lookup(
                self._holdings.matching(new_film_ids).drop("copies"),
                stores,
                "store_id",
                "left_semi",
            )
            self._warehouse.table(STOCK_TABLE).replace_keys(new_film_ids, stocked_films)

    def conclude(self) -> None:
        """Refresh the stock table, then persist the member state, after which a replayed load finds no new members."""

        def save_state(dimension: Dimension) -> None:
            self._latest[dimension].remember(
                self._news[dimension], self._claim.run_time
            )

        self._restock()
        map_concurrently(self._landing.spark, save_state, self._news)
