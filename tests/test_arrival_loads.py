"""Test arrival-based loads, with and without placeholders, against hand-computed rows. All names are fictional."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import write_landing_batch, corrupt_files
from tillhouse.model.aggregates import SURROGATE_KEYS, basic_grains
from tillhouse.plans.arrival_load import run_arrival_load, read_sale_changes
from tillhouse.plans.incremental_load import run_incremental_load
from tillhouse.plans.placeholder_load import (
    run_placeholder_load,
    sales_with_placeholders,
)
from tillhouse.quality.health import count_orphan_keys
from tillhouse.runtime import map_concurrently
from tillhouse.sources.warehouse import Warehouse

FIRST, SECOND, THIRD = (datetime(2005, 7, day) for day in (1, 2, 3))
LATER_EXTRACT = {"extracted_at": datetime(2005, 6, 30)}


def assert_aggregates_match_fact(warehouse: Warehouse) -> None:
    fact_df = warehouse.read("fact_sale").selectExpr("*", "1 AS one")
    for name, keys in basic_grains(SURROGATE_KEYS).items():
        actual = collect_multiset(
            warehouse.read(name), "date_key", *keys, "rental_count", "total_amount"
        )
        assert actual == collect_multiset(
            fact_df.groupBy("rental_date_key", *keys).sum("one", "amount")
        )


def test_late_arriving_data_is_loaded_exactly_once_despite_failures(
    spark, tmp_path, stop_before
):
    source_dir = tmp_path / "in"
    warehouse = Warehouse(spark, tmp_path / "out")
    # Rental 3 has no matching customer, rental 4 has no matching inventory item, and payment 2 precedes its rental.
    rentals = [
        LATER_EXTRACT,
        {"rental_id": 2},
        {"rental_id": 3, "customer_id": 2},
        {"rental_id": 4, "inventory_id": 2},
    ]
    write_landing_batch(
        source_dir,
        raw_rental=rentals,
        raw_payment=[{}, {"payment_id": 2, "rental_id": 5, "amount": Decimal(5)}],
    )
    run_arrival_load(spark, source_dir, warehouse.folder, FIRST)
    corrupt_files(source_dir, "raw_*/*")

    # A stale version of rental 1 arrives, rental 2 gets an unknown staff ID, and payment 1 is reassigned to rental 3.
    stale = {"return_date": datetime(2005, 6, 9)}
    corrected = {"rental_id": 2, "staff_id": 9, **LATER_EXTRACT}
    reassigned = [{"rental_id": 3, "customer_id": 2, **LATER_EXTRACT}]
    write_landing_batch(
        source_dir,
        raw_rental=[stale, corrected, {"rental_id": 5}],
        raw_payment=reassigned,
        raw_customer=[{"customer_id": 2}],
    )
    for table in ("waiting_rentals", "by_store"):
        with stop_before(table):
            run_arrival_load(spark, source_dir, warehouse.folder, SECOND)
    # Before the retry, inventory item 2 replaces item 1, and the only address is corrected.
    write_landing_batch(
        source_dir, inventory=[{"inventory_id": 2}], address=[{"city": "Beta"}]
    )
    for run_time in (THIRD, THIRD, FIRST):
        metrics_df = run_arrival_load(spark, source_dir, warehouse.folder, run_time)

    expected = [(1, 1, "insert", 1), (1, 2, "insert", 0)]
    expected += [
        (2, 1, "update", 0),
        (2, 2, "delete", 0),
        (2, 3, "insert", 1),
        (2, 5, "insert", 5),
    ]
    expected += [
        (3, 1, "delete", 0),
        (3, 3, "delete", 1),
        (3, 5, "delete", 5),
        (3, 4, "insert", 0),
    ]
    assert collect_multiset(
        read_sale_changes(warehouse), "load_no", "rental_id", "change_type", "amount"
    ) == to_multiset(expected)
    metrics = collect_multiset(
        metrics_df,
        "run_time",
        "taken",
        "unmatched",
        "written",
        "written_amount",
        "revenue_change",
    )
    assert metrics == to_multiset(
        [(FIRST, 4, 2, 2, 1, 1), (SECOND, 4, 1, 3, 6, 5), (THIRD, 5, 4, 1, 0, -6)]
    )
    assert warehouse.read("fact_sale").select(
        "rental_id", "sale_key", "customer_key"
    ).collect() == [(4, 5, 1003)]
    versions = [
        (1001, 1, "Alpha", 0),
        (1002, 2, "Alpha", 0),
        (1003, 1, "Beta", 1),
        (1004, 2, "Beta", 1),
    ]
    assert collect_multiset(
        warehouse.read("dim_customer"),
        "customer_key",
        "customer_id",
        "city",
        "is_current",
    ) == to_multiset(versions)
    assert collect_multiset(warehouse.read("payer_spend")) == to_multiset(
        [(1, 5, 1), (2, 1, 1)]
    )
    assert_aggregates_match_fact(warehouse)
    for other_load in (run_incremental_load, run_placeholder_load):
        with pytest.raises(ValueError, match="is kept by"):
            other_load(spark, source_dir, warehouse.folder, datetime(2006, 1, 1))


def test_late_arriving_films_and_stores_get_stock_without_rereading_inventory(
    spark, tmp_path, stop_before
):
    source_dir = tmp_path / "in"
    warehouse = Warehouse(spark, tmp_path / "out")
    inventory_rows = [
        {"inventory_id": n, "film_id": 2, "store_id": store_id}
        for n, store_id in ((2, 1), (3, 1), (4, 2))
    ]
    run_arrival_load(
        spark,
        write_landing_batch(
            source_dir, inventory=[{}, *inventory_rows], raw_rental=[{}]
        ),
        warehouse.folder,
        FIRST,
    )
    corrupt_files(source_dir, "inventory*/*")

    write_landing_batch(
        source_dir,
        raw_film=[
            {"rental_rate": Decimal(3), **LATER_EXTRACT},
            {"film_id": 2},
            {"film_id": 3},
        ],
    )
    with stop_before("stocked_films"):
        run_arrival_load(spark, source_dir, warehouse.folder, SECOND)
    run_arrival_load(spark, source_dir, warehouse.folder, SECOND)
    versions = collect_multiset(
        warehouse.read("dim_product"), "film_id", "inventory_count", "is_current"
    )
    assert versions == to_multiset([(1, 1, 0), (1, 1, 1), (2, 3, 1), (3, 0, 1)])
    assert collect_multiset(warehouse.read("stocked_films")) == to_multiset(
        [(1, 1), (2, 1)]
    )

    run_arrival_load(
        spark,
        write_landing_batch(source_dir, raw_store=[{"store_id": 2}]),
        warehouse.folder,
        THIRD,
    )
    assert collect_multiset(warehouse.read("stocked_films")) == to_multiset(
        [(1, 1), (2, 1), (2, 2)]
    )


def test_load_io_stays_bounded_with_10x_history_and_large_ids(
    finely_cut, tmp_path, monkeypatch
):
    original_read = DataFrameReader.parquet
    read_paths = []

    def spy_read(reader: DataFrameReader, *paths: str, **options):
        read_paths.extend(Path(urlparse(path).path) for path in paths)
        return original_read(reader, *paths, **options)

    def load_batch(history_size: int, indices: range, run_time: datetime) -> None:
        dates = {
            n: {"rental_date": FIRST + timedelta(days=(n - history_size) // 50)}
            for n in indices
        }
        ids = {
            n: dict.fromkeys(("rental_id", "payment_id"), history_size**3 + n)
            for n in indices
        }
        rows = [{"customer_id": n % 50, **dates[n], **ids[n]} for n in indices]
        customers = (
            {}
            if indices.start
            else {"raw_customer": [{"customer_id": n} for n in range(50)]}
        )
        source_dir = write_landing_batch(
            tmp_path / f"{history_size}/in",
            raw_rental=rows,
            raw_payment=rows,
            **customers,
        )
        run_arrival_load(
            finely_cut, source_dir, tmp_path / f"{history_size}/out", run_time
        )

    def count_rows(files, history_size: int) -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in files
            if file.is_relative_to(tmp_path / str(history_size))
        )

    history_sizes = (1500, 15_000)
    map_concurrently(
        finely_cut, lambda size: load_batch(size, range(size), FIRST), history_sizes
    )
    existing_files = set(tmp_path.rglob("part-*.parquet"))
    monkeypatch.setattr(DataFrameReader, "parquet", spy_read)
    map_concurrently(
        finely_cut,
        lambda size: load_batch(size, range(size, size + 20), SECOND),
        history_sizes,
    )
    written_files = set(tmp_path.rglob("part-*.parquet")) - existing_files
    for files in (
        written_files,
        {
            file
            for path in read_paths
            for file in (path, *path.rglob("*.parquet"))
            if file.is_file()
        },
    ):
        small_count, large_count = (count_rows(files, size) for size in history_sizes)
        assert large_count < small_count + 2500 and large_count < 15_000 / 3


def test_early_arriving_fact_is_stored_once_with_stable_surrogate_keys(
    spark, tmp_path, stop_before
):
    source_dir = tmp_path / "in"
    warehouse = Warehouse(spark, tmp_path / "out")
    early_rental = {
        "rental_id": 2,
        "customer_id": 2,
        "inventory_id": 2,
        "return_date": datetime(2005, 6, 6),
    }
    orphan_rental = {"rental_id": 3, "inventory_id": 9}
    write_landing_batch(
        source_dir,
        inventory=[{}, {"inventory_id": 2, "film_id": 2, "store_id": 2}],
        raw_rental=[
            {},
            early_rental,
            orphan_rental | {"customer_id": 2},
            orphan_rental | {"extracted_at": FIRST},
        ],
        raw_customer=[
            {},
            {"customer_id": 2, "first_name": "Bo", "extracted_at": FIRST},
        ],
        raw_film=[{}, {"film_id": 2, "extracted_at": FIRST}],
    )
    with stop_before("fact_sale_changes"):
        run_placeholder_load(spark, source_dir, warehouse.folder, FIRST)
    for run_time in (SECOND, SECOND):
        counts_df = run_placeholder_load(spark, source_dir, warehouse.folder, run_time)

    keys = collect_multiset(
        warehouse.read("fact_sale"),
        "sale_key",
        "customer_key",
        "product_key",
        "store_key",
        "late_days",
    )
    assert keys == to_multiset(
        [(1, 1001, 1001, 1001, None), (2, 1002, 1002, 1002, 2), (3, 1001, -1, -1, None)]
    )
    placeholders = collect_multiset(
        sales_with_placeholders(warehouse),
        "film_id",
        "placeholders_at_first",
        "placeholders_now",
    )
    assert placeholders == to_multiset(
        [(1, "", ""), (2, "customer,film,store", "store"), (None, "customer", "")]
    )
    customers = collect_multiset(
        warehouse.read("dim_customer"),
        "customer_key",
        "first_name",
        "effective_from",
        "completed_at",
    )
    assert customers == to_multiset(
        [(1001, "Ada", FIRST, None), (1002, "Bo", FIRST, SECOND)]
    )
    expected = [
        (FIRST, f"dim_{name}", 1, 0, 1) for name in ("customer", "product", "store")
    ]
    expected += [
        (SECOND, "dim_customer", 0, 1, 0),
        (SECOND, "dim_product", 0, 1, 0),
        (SECOND, "dim_store", 0, 0, 1),
    ]
    assert collect_multiset(counts_df) == to_multiset(
        [*expected, (FIRST, "dim_staff", 0, 0, 0), (SECOND, "dim_staff", 0, 0, 0)]
    )
    assert count_orphan_keys(warehouse).filter("NOT passed").isEmpty()
    assert_aggregates_match_fact(warehouse)
