"""Test that mart staging ingests newly landed data without touching other files or range partitions."""

from datetime import datetime

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import write_landing_batch, corrupt_files
from tillhouse.plans.mart_build import run_mart_build
from tillhouse.plans.mart_staging import build_staging, filter_staged_after
from tillhouse.sources.landing import Landing
from tillhouse.sources.tables import find_changed_parts
from tillhouse.sources.warehouse import Warehouse

APRIL, MAY, JUNE, JULY, AUGUST = (datetime(2005, month, 1) for month in range(4, 9))


def customer(
    customer_id: int, store_id: int, extracted_at: datetime = MAY, **overrides
) -> dict:
    return {
        "customer_id": customer_id,
        "store_id": store_id,
        "extracted_at": extracted_at,
        **overrides,
    }


def count_scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_dimensions_reflect_new_files_and_address_corrections_without_reading_old_files(
    spark, tmp_path
):
    source_dir = tmp_path / "in"
    marts = Warehouse(spark, tmp_path / "out")
    initial_rows = [customer(n, 1, raw_id=10 * n, address_id=n) for n in range(1, 7)]
    write_landing_batch(
        source_dir,
        raw_customer=initial_rows,
        raw_film=[{}, {"film_id": 2}],
        address=[{"address_id": n} for n in range(1, 7)],
    )
    run_mart_build(spark, source_dir, marts.folder, JUNE)

    corrupt_files(source_dir, "raw_[cf]*/*")
    # Customer 1 has a newer extract, 2 arrives late, 3 and 4 tie with their staged rows on extracted_at, and 7 is new.
    updates = [
        customer(1, 2, JUNE),
        customer(2, 2, APRIL, raw_id=99),
        customer(3, 2, raw_id=31),
        customer(4, 2),
    ]
    write_landing_batch(
        source_dir,
        raw_customer=[*updates, customer(7, 2)],
        raw_film=[{"rental_duration": 5, "extracted_at": JUNE}],
    )
    run_mart_build(spark, source_dir, marts.folder, JULY, layers=["staging"])
    assert collect_multiset(
        filter_staged_after(marts.read("stg_customer"), JUNE), "customer_id"
    ) == to_multiset([(1,), (3,), (7,)])

    corrupt_files(source_dir, "raw_[cf]*/*")
    write_landing_batch(
        source_dir,
        address=[
            *({"address_id": n} for n in range(1, 5)),
            {"address_id": 5, "city": "Beta"},
        ],
    )
    run_mart_build(spark, source_dir, marts.folder, AUGUST)
    assert collect_multiset(
        filter_staged_after(marts.read("stg_customer"), JULY), "customer_id"
    ) == to_multiset([(5,), (6,)])
    initial_versions = [(n, 1, "Alpha", int(n in (2, 4))) for n in range(1, 7)]
    new_versions = [
        (1, 2, "Alpha", 1),
        (3, 2, "Alpha", 1),
        (7, 2, "Alpha", 1),
        (5, 1, "Beta", 1),
        (6, 1, None, 1),
    ]
    assert collect_multiset(
        marts.read("dim_customer"), "customer_id", "store_id", "city", "is_current"
    ) == to_multiset(initial_versions + new_versions)
    films = collect_multiset(
        marts.read("dim_product"),
        "film_id",
        "rental_duration",
        "inventory_count",
        "is_current",
    )
    assert films == to_multiset([(1, 3, 1, 0), (1, 5, 1, 1), (2, 3, 0, 1)])


def test_single_row_upsert_rewrites_one_partition_and_is_read_without_full_scan(
    finely_cut, tmp_path, stop_before
):
    source_dir = tmp_path / "in"
    marts = Warehouse(finely_cut, tmp_path / "out")
    ids = range(10**12, 10**12 + 3000)
    write_landing_batch(
        source_dir,
        raw_customer=[customer(n, 1) for n in ids],
        raw_rental=[{"rental_id": n} for n in ids],
    )
    build_staging(Landing(finely_cut, source_dir), marts, JUNE)
    initial_stamps = marts.table("stg_customer").part_stamps()

    write_landing_batch(
        source_dir,
        raw_customer=[customer(ids[7], 2, JUNE)],
        raw_rental=[{"rental_id": 5}],
    )
    with stop_before("stg_customer"):
        build_staging(Landing(finely_cut, source_dir), marts, JULY)
    build_staging(Landing(finely_cut, source_dir), marts, JULY)
    assert (
        len(initial_stamps) > 5
        and len(
            find_changed_parts(
                marts.table("stg_customer").part_stamps(), initial_stamps
            )
        )
        == 1
    )
    assert collect_multiset(
        marts.read("stg_customer").groupBy("store_id").count()
    ) == to_multiset([(1, 2999), (2, 1)])
    assert count_scanned_rows(filter_staged_after(marts.read("stg_rental"), JUNE)) == 1
    assert (
        0
        < count_scanned_rows(filter_staged_after(marts.read("stg_customer"), JUNE))
        <= 500
    )


def test_deleting_source_file_removes_its_rows_from_staging(spark, tmp_path):
    source_dir = tmp_path / "in"
    marts = Warehouse(spark, tmp_path / "out")
    write_landing_batch(source_dir, raw_customer=[customer(1, 1, APRIL)])
    write_landing_batch(source_dir, raw_customer=[customer(1, 2), customer(2, 2)])
    build_staging(Landing(spark, source_dir), marts, JUNE)
    (source_dir / "raw_customer.parquet/part-1.parquet").unlink()
    build_staging(Landing(spark, source_dir), marts, JULY)
    assert collect_multiset(
        marts.read("stg_customer"), "customer_id", "store_id"
    ) == to_multiset([(1, 1)])
