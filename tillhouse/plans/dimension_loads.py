"""Load the slowly changing dimensions (SCD)."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnull, lag, lead, lit, struct, to_date

from tillhouse.model import dimensions
from tillhouse.model.classes import ClassRule, by_percentile
from tillhouse.model.dimensions import (
    CUSTOMER,
    FILM_TERMS,
    FULL_HISTORY,
    MART_HISTORY,
    PRODUCT,
    STAFF,
    STORE,
)
from tillhouse.model.staging import ADDRESS_COLUMNS
from tillhouse.operators.history import (
    FIRST_DIMENSION_KEY,
    Dimension,
    build_changed_versions,
    detect_changes,
    any_column_differs,
    build_initial_versions,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.plans import YEARLY_RUNS
from tillhouse.plans.spend import update_payer_spend
from tillhouse.quality.counts import CheckFailed, row_counts
from tillhouse.quality.history_audit import audit_dimension
from tillhouse.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    working_files,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

CATCH_UP_RUNS = (
    datetime(2007, 1, 1, 2),
    datetime(2007, 1, 1, 14),
    datetime(2007, 1, 1, 14, 0, 30),
)
VALIDITY_COLUMNS = ("effective_date", "expiry_date", "is_current")


def dimension_table(warehouse: Warehouse, dimension: Dimension) -> Table:
    return warehouse.table(dimension.name, cluster_by=dimension.natural_key)


def next_surrogate_key(table: Table) -> int:
    return max(table.note("top_key") or 0, FIRST_DIMENSION_KEY - 1) + 1


def max_key_write_options(table: Table, key_column: str | None) -> dict:
    """Return write options that save the maximum surrogate key in table metadata, so later loads avoid a scan."""
    if key_column is None:
        return {}
    metrics = WriteMetrics(F.max(key_column).alias("top_key"))
    previous_max = table.note("top_key")
    return {
        "tally": metrics,
        "top_key": lambda: max(previous_max or 0, metrics.figures["top_key"] or 0),
    }


def merge_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    staged_df: DataFrame,
    run_time: datetime,
    *,
    ids: DataFrame | None = None,
) -> None:
    """Merge staged rows, one per natural key, into a dimension. Rerunning a committed load is a no-op.

    If the staged ``ids`` are given, only the matching key ranges of the dimension are read.
    """
    table = dimension_table(warehouse, dimension)
    if table.has_load(run_time):
        return
    with working_files(warehouse.spark):
        options = max_key_write_options(table, dimension.surrogate_key)
        has_surrogate_key = dimension.surrogate_key is not None
        if table.is_blank():
            versions_df = build_initial_versions(staged_df, dimension, run_time)
            table.overwrite(
                versions_df,
                run_time,
                is_stored=has_surrogate_key,
                is_sorted=has_surrogate_key,
                **options,
            )
        else:
            existing_df = table.read() if ids is None else table.matching(ids)
            upserts_df, replaced_keys_df = build_changed_versions(
                existing_df, staged_df, dimension, run_time, next_surrogate_key(table)
            )
            table.replace_keys(replaced_keys_df, upserts_df, run_time, **options)


def with_stored_classes(
    warehouse: Warehouse, customers_df: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Add each staged customer's current class from the dimension. New customers default to the lowest class."""
    table = warehouse.table(CUSTOMER.name)
    if table.is_blank():
        return customers_df.withColumn("customer_class", lit("Bronze"))
    current_df = (table.read() if ids is None else table.matching(ids)).filter(
        "is_current = 1"
    )
    classified_df = customers_df.join(
        current_df.select("customer_id", "customer_class"), "customer_id", "left"
    )
    return classified_df.fillna({"customer_class": "Bronze"})


def merge_customers(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    rule: ClassRule | None = by_percentile,
    *,
    dimension: Dimension = CUSTOMER,
    where: Column | None = None,
    complete_only: bool = False,
    payments: Ledger | None = None,
) -> None:
    """Merge customers matching ``where`` into the dimension and, if ``rule`` is set, reclassify all customers.

    The remaining customers are restaged from their current versions, because any payment can shift the class
    thresholds and an address can be corrected without changing the customer records that reference it.
    """
    table = warehouse.table(dimension.name)
    if table.has_load(run_time):
        return

    def refresh_spend() -> DataFrame:
        return update_payer_spend(
            payments or Ledger.updated(landing, warehouse, "raw_payment"),
            warehouse,
            run_time,
        )

    with working_files(warehouse.spark):
        staged_df = dimensions.customer_rows(
            landing, where=where, complete_only=complete_only
        )
        if where is not None and not table.is_blank():
            remaining_df = (
                table.read()
                .filter("is_current = 1")
                .join(staged_df, "customer_id", "left_anti")
            )
            customer_columns = (
                col(dimension.present_name(name)).alias(name)
                for name in staged_df.columns
                if name not in ADDRESS_COLUMNS
            )
            staged_df = staged_df.unionByName(
                landing.with_address(
                    remaining_df.select(*customer_columns), *ADDRESS_COLUMNS
                )
            )
        if rule is None:
            classified_df = with_stored_classes(warehouse, staged_df)
        else:
            classified_df = rule(
                *run_concurrently(
                    warehouse.spark, partial(materialize, staged_df), refresh_spend
                )
            )
        merge_dimension(
            warehouse,
            dimension,
            classified_df.select(*staged_df.columns, "customer_class"),
            run_time,
        )


def merge_all_dimensions(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    rule: ClassRule | None = by_percentile,
    shelved_before: datetime | None = None,
    history: Iterable[Dimension] = FULL_HISTORY,
) -> None:
    """Merge all stores, staff, customers and films into their dimensions, skipping dimensions not in ``history``."""
    row_builders = dimensions.ROW_BUILDERS | {
        PRODUCT.name: partial(dimensions.product_rows, shelved_before=shelved_before)
    }

    def merge(dimension: Dimension) -> None:
        if dimension.name == CUSTOMER.name:
            merge_customers(landing, warehouse, run_time, rule, dimension=dimension)
        else:
            merge_dimension(
                warehouse, dimension, row_builders[dimension.name](landing), run_time
            )

    map_concurrently(warehouse.spark, merge, history)


def run_dimension_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    cutoff: datetime,
    run_time: datetime,
    *,
    only: Collection[str] = tuple(dimension.name for dimension in FULL_HISTORY),
    collation: str | None = None,
    address_dir: str | None = None,
    reclass: bool = True,
    rule: ClassRule = by_percentile,
) -> None:
    """Merge rows extracted and inventory added before ``cutoff`` into the dimensions, effective from ``run_time``.

    With a ``collation``, strings that compare equal under it don't create a new version. The source databases use
    UNICODE_CI_AI_RTRIM, which ignores case, accents and trailing spaces. ``address_dir`` is an alternative source
    directory for addresses. If ``reclass`` is false, customers keep their class and payments are not read.

    Raises ``CheckFailed`` if any member ends up with overlapping versions or without exactly one current version.
    """
    selected_dimensions = [
        replace(dimension, collation=collation)
        for dimension in FULL_HISTORY
        if dimension.name in only
    ]
    if not selected_dimensions or len(selected_dimensions) < len(set(only)):
        raise ValueError(
            f"the dimensions must be some of {', '.join(dim.name for dim in FULL_HISTORY)}"
        )
    snapshot = Landing(spark, source_dir).extracted_before(cutoff)
    warehouse = Warehouse(spark, warehouse_dir)
    if address_dir:
        snapshot = snapshot.with_tables(
            address=Landing(spark, address_dir).rows("address")
        )
    merge_all_dimensions(
        snapshot,
        warehouse,
        run_time,
        rule if reclass else None,
        cutoff,
        selected_dimensions,
    )
    failure_counts = row_counts(
        {
            dim.name: audit_dimension(warehouse, dim).filter("NOT passed")
            for dim in selected_dimensions
        }
    )
    if any(failure_counts.values()):
        raise CheckFailed(f"members with a broken history: {failure_counts}")


def dimension_same_day_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = YEARLY_RUNS,
    run_times: Sequence[datetime] = CATCH_UP_RUNS,
) -> DataFrame:
    """Run several catch-up loads in one day and return all versions of the four dimensions with their validity periods."""
    warehouse = Warehouse(spark, warehouse_dir)
    for cutoff, run_time in zip(cutoffs, run_times, strict=True):
        run_dimension_load(spark, source_dir, warehouse.folder, cutoff, run_time)

    def read_versions(dimension: Dimension) -> DataFrame:
        key_exprs = (
            f"{dimension.surrogate_key} AS member_key",
            f"{dimension.natural_key} AS member_id",
        )
        validity_columns = "effective_from", "expires_at", "is_current"
        return warehouse.read(dimension.name).selectExpr(
            f"'{dimension.name}' AS dimension", *key_exprs, *validity_columns
        )

    return reduce(DataFrame.union, map(read_versions, FULL_HISTORY))


def replay_dimension(
    landing: Landing,
    warehouse: Warehouse,
    dimension: Dimension,
    stage_rows: Callable[[Landing, datetime], DataFrame],
    run_times: Sequence[datetime],
) -> DataFrame:
    """Run each pending load on the rows extracted before its run time and return all versions."""
    for run_time in run_times:
        if not warehouse.table(dimension.name).has_load(run_time):
            merge_dimension(
                warehouse,
                dimension,
                stage_rows(landing.extracted_before(run_time), run_time),
                run_time,
            )
    return warehouse.read(dimension.name)


def load_dim_store(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Load the store dimension. Location is SCD Type 2; phone is Type 1."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    versions_df = replay_dimension(
        landing,
        warehouse,
        STORE,
        lambda snapshot, _: dimensions.store_rows(snapshot),
        run_times,
    )
    address_columns = ("address", "district", "postal_code", "phone", "city", "country")
    return versions_df.select(
        "store_key", "store_id", "manager_staff_id", *address_columns, *VALIDITY_COLUMNS
    )


def load_dim_staff(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Load the staff dimension. Store and active status are SCD Type 2; email is Type 1."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    versions_df = replay_dimension(
        landing,
        warehouse,
        STAFF,
        lambda snapshot, _: dimensions.staff_rows(snapshot),
        run_times,
    )
    attributes = (
        "full_name",
        "email",
        "username",
        "active",
        "store_id",
        "store_name",
        "city",
        "country",
    )
    return versions_df.select("staff_key", "staff_id", *attributes, *VALIDITY_COLUMNS)


def load_dim_customer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
    *,
    rule: ClassRule = by_percentile,
) -> DataFrame:
    """Load the customer dimension. City and country are SCD Type 2; email and class are Type 1.

    Each load reclassifies customers with ``rule``, using the payments extracted before its run time.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_time in run_times:
        merge_customers(landing.extracted_before(run_time), warehouse, run_time, rule)
    versions_df = warehouse.read(CUSTOMER.name)
    attributes = ("full_name", "email", "address", "city", "country", "customer_class")
    return versions_df.select(
        "customer_key", "customer_id", *attributes, *VALIDITY_COLUMNS
    )


def load_dim_product(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Load the film dimension. Rental terms, rating, category and inventory are SCD Type 2; descriptions are Type 1."""

    def stage_products(snapshot: Landing, run_time: datetime) -> DataFrame:
        return dimensions.product_rows(snapshot, shelved_before=run_time)

    versions_df = replay_dimension(
        Landing(spark, source_dir),
        Warehouse(spark, warehouse_dir),
        PRODUCT,
        stage_products,
        run_times,
    )
    descriptive_columns = ("title", "description", "language_name", "length")
    return versions_df.select(
        "product_key",
        "film_id",
        *descriptive_columns,
        *FILM_TERMS,
        "rating",
        "category_name",
        "inventory_count",
        *VALIDITY_COLUMNS,
    )


def mart_dim_customer_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill customer history in a single pass, as if the mart had been loaded every midnight.

    A row becomes effective at the midnight after its extraction. Deduplicating to the latest row per customer and day
    first limits each window partition to one row per day.
    """
    landing = Landing(spark, source_dir)
    contact_columns = ("first_name", "last_name", "email")
    tracked_columns = ("address_id", "active", "store_id")
    address_columns = ("district", "city", "country")
    raw_df = landing.rows("raw_customer").withColumn(
        "effective_date", date_add(to_date("extracted_at"), 1)
    )
    daily_df = latest_per_key(
        raw_df, ("customer_id", "effective_date"), (*contact_columns, *tracked_columns)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("effective_date")
    versions_df = (
        daily_df.withColumn(
            "before", lag(struct(*tracked_columns)).over(customer_window)
        )
        .filter(isnull("before") | any_column_differs("before", tracked_columns))
        .withColumn("expiry_date", lead("effective_date").over(customer_window))
        .withColumn("is_current", isnull("expiry_date").cast("int"))
    )
    history_df = landing.with_address(versions_df, *address_columns).select(
        "customer_id",
        *contact_columns,
        *tracked_columns,
        *address_columns,
        *VALIDITY_COLUMNS,
    )
    return Warehouse(spark, warehouse_dir).replace("dim_customer_nightly", history_df)


def detect_customer_changes(
    spark: SparkSession, source_dir: str, *, last_load: datetime = datetime(2006, 1, 1)
) -> DataFrame:
    """Preview a load by labeling each customer as new, version, overwrite or unchanged since ``last_load``.

    Comparison is case-insensitive, as in the source database, so recapitalizing a city doesn't create a new version.
    """
    landing = Landing(spark, source_dir)

    def read_customers(snapshot: Landing) -> DataFrame:
        latest_df = snapshot.latest(
            "raw_customer", "address_id", "active", "store_id", "email"
        )
        return snapshot.with_address(latest_df, "city", "country")

    dimension = replace(MART_HISTORY.customer, overwritten=("email",), ignore_case=True)
    return detect_changes(
        read_customers(landing),
        read_customers(landing.extracted_before(last_load)),
        dimension,
    )
