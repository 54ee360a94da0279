"""Test successive warehouse loads: late-arriving rows, customer class changes, interleaved jobs and intraday runs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import (
    create_dataframe,
    write_landing_batch,
    corrupt_files,
    write_sources,
)
from tillhouse.functions.dates import Period
from tillhouse.model import aggregates
from tillhouse.model.classes import by_decile, by_threshold
from tillhouse.model.staging import stage_latest_films
from tillhouse.model.star import StoredStar
from tillhouse.plans import aggregate_loads, film_snapshots
from tillhouse.plans.class_moves import MOVES, run_customer_load
from tillhouse.plans.dimension_loads import run_dimension_load
from tillhouse.plans.full_load import query_warehouse, run_full_load
from tillhouse.plans.incremental_load import run_incremental_load
from tillhouse.plans.maintenance import maintain_warehouse, merge_latest_rows
from tillhouse.plans.mart_build import run_mart_build
from tillhouse.plans.mart_facts import mart_fact_sale_append, mart_fact_sale_upsert
from tillhouse.plans.one_shot_build import run_one_shot_build
from tillhouse.plans.spend import update_payer_spend
from tillhouse.reports.customers import class_distribution
from tillhouse.reports.films import category_yearly_revenue, stocked_but_not_rented
from tillhouse.runtime import run_concurrently
from tillhouse.sources.landing import Landing
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.warehouse import Warehouse

JUNE_2 = datetime(2005, 6, 2)
JUNE_3 = datetime(2005, 6, 3)
BETWEEN_LOADS_TIMESTAMPS = {
    "last_update": datetime(2005, 6, 2, 12),
    "extracted_at": datetime(2005, 6, 2, 12),
}
CUSTOMERS = [{"customer_id": n} for n in (1, 2, 3)]
# The percentile rule classifies customer 3 as Gold and the others as Bronze; the decile rule makes the others Silver.
PAYMENTS = [
    {"payment_id": n, "customer_id": n, "amount": Decimal(n)} for n in (1, 2, 3)
]


def current_classes(warehouse: Warehouse) -> list[str]:
    current_df = (
        warehouse.read("dim_customer").filter("is_current = 1").orderBy("customer_id")
    )
    return [row.customer_class for row in current_df.collect()]


@pytest.mark.parametrize("history", [1, 300])
def test_late_arriving_rows_are_loaded_into_every_mart(spark, tmp_path, history):
    rentals = [{"rental_id": n} for n in range(1, history + 1)]
    late_arrival = {"extracted_at": datetime(2005, 6, 1, 23, 50)}
    late_rentals = [{"rental_id": 0, "raw_id": 0, **late_arrival}] * 2
    late_payments = [
        {"payment_id": 2, **late_arrival},
        {"payment_id": 3, "rental_id": 0},
    ]
    for run_time, new_rentals, new_payments in (
        (JUNE_2, [], []),
        (JUNE_3, late_rentals, late_payments),
    ):
        source_dir = write_sources(
            tmp_path / "in",
            raw_rental=rentals + new_rentals,
            raw_payment=[{}, *new_payments],
        )
        appended_df, upserted_df, _ = run_concurrently(
            spark,
            lambda: mart_fact_sale_append(
                spark, source_dir, tmp_path / "append", [run_time]
            ),
            lambda: mart_fact_sale_upsert(
                spark, source_dir, tmp_path / "upsert", [run_time]
            ),
            lambda: run_mart_build(spark, source_dir, tmp_path / "marts", run_time),
        )
    marts = Warehouse(spark, tmp_path / "marts")
    for fact_df in (appended_df, marts.read("fact_sale")):
        assert collect_multiset(
            fact_df.filter("rental_id < 2"), "rental_id", "payment_id"
        ) == to_multiset([(0, 3), (1, 1)])
    assert collect_multiset(
        upserted_df.filter("rental_id < 2"), "rental_id", "amount", "revisions"
    ) == to_multiset([(0, 1, 0), (1, 2, 1)])
    assert (marts.read("stg_rental").count(), marts.read("stg_payment").count()) == (
        history + 2,
        3,
    )


def test_staging_does_not_truncate_long_text(spark, tmp_path):
    source_dir = write_sources(tmp_path, raw_film=[{"description": "é" * 20_000}])
    assert len(stage_latest_films(spark, source_dir).first().description) == 20_000


def test_incremental_load_refreshes_classes_and_categories_and_skips_unaffected_partitions(
    spark, tmp_path
):
    initial_rentals = [
        {"rental_id": month, "rental_date": datetime(2005, month, 1)}
        for month in (1, 2, 3)
    ]
    source_dir = write_sources(
        tmp_path / "in",
        raw_customer=CUSTOMERS,
        raw_rental=initial_rentals,
        raw_payment=PAYMENTS,
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    tables = ("fact_sale", *aggregates.basic_grains())

    def list_january_files() -> list:
        return [
            path
            for table in tables
            for path in warehouse.read(table).inputFiles()
            if "=200501/" in path
        ]

    run_incremental_load(spark, source_dir, warehouse.folder, JUNE_2)
    files_before = list_january_files()
    assert len(files_before) == 6 and current_classes(warehouse) == [
        "Bronze",
        "Bronze",
        "Gold",
    ]
    # Move the only March rental to February, reassign a payment to customer 1, and change the film's category.
    write_sources(
        tmp_path / "in",
        raw_customer=CUSTOMERS,
        raw_rental=[
            *initial_rentals,
            {
                "rental_id": 3,
                "rental_date": datetime(2005, 2, 1),
                **BETWEEN_LOADS_TIMESTAMPS,
            },
        ],
        raw_payment=[
            *PAYMENTS,
            PAYMENTS[2] | {"customer_id": 1, **BETWEEN_LOADS_TIMESTAMPS},
        ],
        raw_film=[{}, {"categories": ["Saga"], **BETWEEN_LOADS_TIMESTAMPS}],
    )
    run_incremental_load(spark, source_dir, warehouse.folder, JUNE_3)
    assert list_january_files() == files_before and current_classes(warehouse) == [
        "Gold",
        "Bronze",
        "Bronze",
    ]
    for name in tables[1:]:
        daily_counts_df = warehouse.read(name).groupBy("date_key").sum("rental_count")
        assert collect_multiset(daily_counts_df) == to_multiset(
            [(20050101, 1), (20050201, 2)]
        )
    classes_df = query_warehouse(
        spark.newSession(),
        warehouse.folder,
        "SELECT DISTINCT customer_class FROM by_customer",
    )
    assert classes_df.collect() == [("Gold",)]
    assert category_yearly_revenue(spark, warehouse.folder).collect() == [
        (2005, "Saga", 6, 3)
    ]
    assert not [
        path
        for path in StoredStar(warehouse).sales().select("amount").inputFiles()
        if "dim_product" in path
    ]


def test_payer_spend_handles_corrections_late_rows_and_failures(
    spark, tmp_path, stop_before
):
    warehouse = Warehouse(spark, tmp_path / "out")

    def load_payments(day: int, *payments: dict):
        landing = Landing(
            spark, write_landing_batch(tmp_path / "in", raw_payment=list(payments))
        )
        ledger = Ledger.updated(landing, warehouse, "raw_payment")
        return collect_multiset(
            update_payer_spend(ledger, warehouse, datetime(2005, 6, day))
        )

    write_landing_batch(tmp_path / "in", raw_payment=[{}])
    assert load_payments(1, {"payment_id": 10**6, "customer_id": 2}) == to_multiset(
        [(1, 1, 1), (2, 1, 1)]
    )
    corrupt_files(tmp_path, "in/raw_payment.parquet/part-0.*")
    assert (
        load_payments(2, {"payment_id": 10**6, "amount": Decimal(-1), "raw_id": 2})
        == load_payments(3)
        == to_multiset([(1, 0, 2)])
    )
    with stop_before("payer_spend"):
        load_payments(4, {"payment_id": -5, "customer_id": 3})
    assert load_payments(5, {"payment_id": 2**62, "customer_id": 3}) == to_multiset(
        [(1, 0, 2), (3, 2, 2)]
    )


def test_reports_reflect_attribute_changes_that_create_no_scd2_version(spark, tmp_path):
    addresses = [
        {"city": None},
        {"address_id": 2, "city": ""},
        {"address_id": 3, "country": None},
    ]
    customers = [{}, {"customer_id": 2, "address_id": 3}]
    source_dir = write_landing_batch(
        tmp_path / "in",
        address=addresses,
        raw_customer=customers,
        raw_film=[{"categories": None}],
    )
    write_landing_batch(tmp_path / "in", raw_rental=[{}], raw_payment=[{}])
    run_incremental_load(spark, source_dir, tmp_path / "out", JUNE_2)
    # The rentals and payments already loaded are not needed again, so their files must not be reread.
    for name in ("raw_rental", "raw_payment"):
        corrupt_files(tmp_path, f"in/{name}.parquet/*")
    write_landing_batch(
        tmp_path / "in",
        address=[
            addresses[0] | {"country": "Southland"},
            addresses[1],
            addresses[2] | {"country": ""},
        ],
        raw_customer=[{"address_id": 2, **BETWEEN_LOADS_TIMESTAMPS}],
        raw_staff=[{"last_name": "Renamed", **BETWEEN_LOADS_TIMESTAMPS}],
        raw_film=[{"categories": [""], **BETWEEN_LOADS_TIMESTAMPS}],
        raw_rental=[{"rental_id": 2, **BETWEEN_LOADS_TIMESTAMPS}],
        raw_payment=[{"payment_id": 2, "rental_id": 2, **BETWEEN_LOADS_TIMESTAMPS}],
    )
    run_incremental_load(spark, source_dir, tmp_path / "out", JUNE_3)
    star = StoredStar(Warehouse(spark, tmp_path / "out"))
    assert collect_multiset(star.customers()) == to_multiset(
        [(1, "", "Northland"), (2, "Alpha", "")]
    )
    assert star.staff().collect() == [(1, "Ada Renamed", 1)] and star.stores(
        "country"
    ).collect() == [(1, "Southland")]
    assert collect_multiset(
        star.sales(), "rental_id", "category_name", "amount"
    ) == to_multiset([(1, "", 1), (2, "", 1)])
    versions_df = star.warehouse.read("dim_customer")
    assert collect_multiset(versions_df, "city", "country") == to_multiset(
        [(None, "Northland"), ("Alpha", None)]
    )


def test_reports_apply_own_classification_rule_regardless_of_stored_classes(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path / "in", raw_customer=CUSTOMERS, raw_rental=[{}], raw_payment=PAYMENTS
    )
    one_shot_warehouse = Warehouse(spark, tmp_path / "strict")
    full_warehouse = Warehouse(spark, tmp_path / "full")
    run_concurrently(
        spark,
        lambda: run_one_shot_build(
            spark.newSession(), source_dir, one_shot_warehouse.folder, JUNE_2
        ),
        lambda: run_full_load(
            spark.newSession(),
            source_dir,
            full_warehouse.folder,
            JUNE_2,
            rule=by_threshold,
        ),
    )
    for warehouse in (one_shot_warehouse, full_warehouse):
        assert current_classes(warehouse) == ["Silver", "Silver", "Gold"]
        class_counts = collect_multiset(
            class_distribution(spark, warehouse.folder),
            "customer_class",
            "member_count",
        )
        assert class_counts == to_multiset([("Gold", 1), ("Bronze", 2)])
    with pytest.raises(ValueError, match="doesn't cover"):
        stocked_but_not_rented(
            spark, one_shot_warehouse.folder, period=Period.month_of(date(2004, 6, 1))
        )


def test_aggregate_jobs_preserve_table_schemas(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "out")
    schemas = {}
    run_full_load(
        spark.newSession(),
        write_sources(tmp_path / "in", raw_rental=[{}]),
        warehouse.folder,
        JUNE_2,
    )
    for job in (
        None,
        "agg_by_date_cumulative",
        "refresh_aggregates",
        "refresh_detailed_aggregates",
        "agg_by_customer",
    ):
        if job:
            getattr(aggregate_loads, job)(spark, warehouse.folder, warehouse.folder)
        for name in warehouse.table_names():
            assert (
                schemas.setdefault(name, warehouse.read(name).dtypes)
                == warehouse.read(name).dtypes
            )


def test_same_day_changes_create_ordered_scd2_versions(spark, tmp_path):
    run_times = [datetime(2005, 6, 2, hour) for hour in (2, 14, 15)]
    store_changes = [
        {"store_id": 2, **BETWEEN_LOADS_TIMESTAMPS},
        {"store_id": 3, "extracted_at": run_times[1]},
    ]
    source_dir = write_sources(tmp_path / "in", raw_staff=[{}, *store_changes])
    for run_time in (*run_times, run_times[1]):
        run_dimension_load(
            spark, source_dir, tmp_path / "out", cutoff=run_time, run_time=run_time
        )
    staff_df = Warehouse(spark, tmp_path / "out").read("dim_staff")
    versions = collect_multiset(staff_df, "staff_key", "effective_from", "expires_at")
    assert versions == to_multiset(
        [(1001, *run_times[:2]), (1002, *run_times[1:]), (1003, run_times[2], None)]
    )


def test_class_transitions_survive_failure_after_classes_are_overwritten(
    spark, tmp_path, stop_before
):
    payments = [
        *PAYMENTS,
        {"payment_id": 4, "amount": Decimal(9), **BETWEEN_LOADS_TIMESTAMPS},
    ]
    source_dir = write_sources(
        tmp_path / "in", raw_customer=CUSTOMERS, raw_payment=payments
    )
    run_customer_load(spark, source_dir, tmp_path / "out", JUNE_2, rule=by_decile)
    with stop_before(MOVES):
        run_customer_load(spark, source_dir, tmp_path / "out", JUNE_3, rule=by_decile)
    for _ in range(2):
        run_customer_load(spark, source_dir, tmp_path / "out", JUNE_3, rule=by_decile)
    first_run = [(JUNE_2, "none", "Gold", 1, 3), (JUNE_2, "none", "Silver", 2, 3)]
    second_run = [
        (JUNE_3, "Silver", "Gold", 1, 10),
        (JUNE_3, "Gold", "Silver", 1, 3),
        (JUNE_3, "Silver", "Silver", 1, 2),
    ]
    assert collect_multiset(
        Warehouse(spark, tmp_path / "out").read(MOVES)
    ) == to_multiset(first_run + second_run)


def test_interrupted_film_sync_is_completed_by_next_run(spark, tmp_path, stop_before):
    exports = {
        1: [(1, "A", None), (2, "B", "b")],
        2: [(1, "A", "")],
        3: [(1, "A", ""), (2, "B", "b")],
    }
    for day, films in exports.items():
        create_dataframe(spark, films, film_snapshots.EXPORT_SCHEMA).write.parquet(
            f"{tmp_path}/{day}"
        )
    warehouse = Warehouse(spark, tmp_path / "out")

    def sync(day: int) -> None:
        film_snapshots.run_film_sync(
            spark, f"{tmp_path}/{day}", warehouse.folder, date(2005, 6, day)
        )

    sync(1)
    with stop_before(film_snapshots.TEXTS):
        sync(2)
    for day in (3, 3, 2):
        sync(day)
    log_df = warehouse.read(film_snapshots.CHANGE_LOG).selectExpr(
        "day(sync_date)", "* EXCEPT (sync_date, title)"
    )
    later_changes = [(2, 1, "update", ""), (2, 2, "delete", "b"), (3, 2, "insert", "b")]
    assert collect_multiset(log_df) == to_multiset(
        [(1, 1, "insert", None), (1, 2, "insert", "b"), *later_changes]
    )
    assert collect_multiset(warehouse.read(film_snapshots.TEXTS)) == to_multiset(
        exports[3]
    )


def test_loads_continue_after_interrupted_and_retried_maintenance(
    spark, tmp_path, stop_before
):
    warehouse = Warehouse(spark, tmp_path)

    def merge_batch(batch_id: int, *ids: int) -> None:
        df = create_dataframe(
            spark,
            [(n, JUNE_2, batch_id) for n in ids],
            "id bigint, extracted_at timestamp_ntz, raw_id bigint",
        )
        merge_latest_rows(warehouse, "things", df, batch_id)

    for batch_id, ids in enumerate([(1, 2), (2,), (3,), (4,)]):
        merge_batch(batch_id, *ids)
    with stop_before("things"):
        maintain_warehouse(spark, tmp_path, keep_versions=0)
    assert warehouse.read("things").count() == 4
    assert maintain_warehouse(spark, tmp_path, keep_versions=0).collect() == [
        ("things", 1, 0, [])
    ]
    merge_batch(3, 1, 9)
    merge_batch(4, 1)
    assert collect_multiset(warehouse.read("things"), "id", "raw_id") == to_multiset(
        [(1, 4), (2, 1), (3, 2), (4, 3)]
    )
