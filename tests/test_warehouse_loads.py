"""End-to-end tests for warehouse loads: idempotency, recovery from interruption and reporting on loaded data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.compare import assert_matches_sql, to_multiset, collect_multiset
from tests.support.sources import create_dataframe, write_sources
from tillhouse.model.star import StoredStar
from tillhouse.plans import YEARLY_RUNS
from tillhouse.plans.full_load import check_totals, query_warehouse, run_full_load
from tillhouse.plans.incremental_load import run_incremental_load
from tillhouse.plans.mart_build import run_mart_build, warehouse_mart_build
from tillhouse.plans.mart_facts import mart_fact_sale_append, mart_fact_sale_upsert
from tillhouse.plans.one_shot_build import run_one_shot_build
from tillhouse.plans.watermarks import read_watermarks
from tillhouse.quality.counts import CheckFailed
from tillhouse.quality.health import count_orphan_keys
from tillhouse.quality.reconciliation import warehouse_scorecard
from tillhouse.reports.films import stocked_but_not_rented, top_films_by_rentals
from tillhouse.sources.warehouse import Warehouse

JUNE, JULY, AUGUST = (datetime(2005, month, 2) for month in (6, 7, 8))
MID_JUNE_TIMESTAMPS = {
    "last_update": datetime(2005, 6, 15),
    "extracted_at": datetime(2005, 6, 16),
}


@pytest.fixture
def sources(tmp_path):
    """Write source tables with changes in mid-June.

    Rental 1 is returned, its customer changes address, and rentals 3 and 4 are created.
    Rental 4 references an unknown customer.
    """
    return write_sources(
        tmp_path / "sources",
        address=[{}, {"address_id": 2, "city": "Beta"}],
        raw_customer=[{}, {"address_id": 2, **MID_JUNE_TIMESTAMPS}],
        raw_film=[{}, {"film_id": 2, "title": "Unwanted"}],
        inventory=[{}, {"inventory_id": 2, "film_id": 2}],
        raw_rental=[
            {},
            {"return_date": datetime(2005, 6, 15), **MID_JUNE_TIMESTAMPS},
            {"rental_id": 2, "rental_date": datetime(2005, 5, 1)},
            {"rental_id": 3, **MID_JUNE_TIMESTAMPS},
            {"rental_id": 4, "customer_id": 99, **MID_JUNE_TIMESTAMPS},
        ],
        raw_payment=[
            {},
            {"payment_id": 2, **MID_JUNE_TIMESTAMPS},
            {"payment_id": 3, "rental_id": 2, **MID_JUNE_TIMESTAMPS},
        ],
    )


def test_full_load_rebuilds_from_scratch_after_interruption(
    spark, sources, tmp_path, stop_before
):
    with stop_before("by_staff"):
        run_full_load(spark, sources, tmp_path / "out", JULY)
    totals = {
        row.table_name: row[1:]
        for row in run_full_load(spark, sources, tmp_path / "out", JULY).collect()
    }
    assert totals["dim_date"] == (11_324, None) and totals["dim_product"] == (2, None)
    assert totals["fact_sale"] == (3, Decimal(3)) and totals["by_staff"] == (
        2,
        Decimal(3),
    )
    query = """SELECT rental_id, customer_key, return_day_name
                   FROM fact_sale JOIN dim_return_date USING (return_date_key)"""
    return_days_df = query_warehouse(spark.newSession(), tmp_path / "out", query)
    assert collect_multiset(return_days_df) == to_multiset(
        [(1, 1001, "Wednesday"), (2, 1001, "Unknown"), (3, 1001, "Unknown")]
    )

    warehouse = Warehouse(spark, tmp_path / "out")
    warehouse.table("dim_customer").truncate()
    assert collect_multiset(
        count_orphan_keys(warehouse).filter("NOT passed"), "key_name", "orphan_rows"
    ) == to_multiset([("customer_key", 3)])
    failed_checks_df = warehouse_scorecard(spark, sources, warehouse.folder).filter(
        "NOT passed"
    )
    assert collect_multiset(
        failed_checks_df, "check_name", "difference"
    ) == to_multiset([("rentals", 1), ("customers", 1), ("customer_keys", 3)])


def test_check_totals_raises_on_mismatch(spark):
    schema = "table_name string, row_count int, total_amount int"
    totals = create_dataframe(
        spark, [("fact_sale", 2, 5), ("by_store", 1, 4)], schema
    ).collect()
    with pytest.raises(CheckFailed, match="fact_sale has 2 rows, not 3"):
        check_totals(totals, {"fact_sale": 3})
    with pytest.raises(CheckFailed, match="differ in their amounts"):
        check_totals(totals, {"fact_sale": 2})


def test_incremental_load_applies_changes_exactly_once_despite_interruptions(
    spark, sources, tmp_path, stop_before
):
    warehouse = Warehouse(spark, tmp_path / "out")
    run_incremental_load(spark, sources, warehouse.folder, JUNE)
    for table in ("fact_sale", "by_store"):
        with stop_before(table):
            run_incremental_load(spark, sources, warehouse.folder, JULY)
        assert set(read_watermarks(warehouse).values()) == {JUNE}
    for run_time in (AUGUST, AUGUST, JUNE):
        run_incremental_load(spark, sources, warehouse.folder, run_time)
    assert set(read_watermarks(warehouse).values()) == {AUGUST}
    columns = (
        "rental_id",
        "sale_key",
        "customer_key",
        "return_date_key",
        "amount",
        "loaded_on",
    )
    assert collect_multiset(warehouse.read("fact_sale"), *columns) == to_multiset(
        [
            (2, 1, 1001, -1, 0, JUNE.date()),
            (1, 2, 1002, 20050615, 2, JULY.date()),
            (3, 3, 1002, -1, 0, JULY.date()),
        ]
    )
    for name in ("by_store", "by_customer"):
        daily_totals = collect_multiset(
            warehouse.read(name), "date_key", "rental_count", "total_amount"
        )
        assert daily_totals == to_multiset([(20050501, 1, 0), (20050601, 2, 2)])
    assert collect_multiset(
        StoredStar(warehouse).sales(), "customer_id"
    ) == to_multiset([(1,)] * 3)
    unmatched_counts_df = warehouse.load_log().filter("figure = 'unmatched'")
    assert collect_multiset(unmatched_counts_df, "run_time", "value") == to_multiset(
        [(JUNE, "0"), (JULY, "1"), (AUGUST, "0")]
    )


def test_one_shot_build_replaces_warehouse_and_serves_reports_from_aggregates(
    spark, sources, tmp_path
):
    spark = spark.newSession()
    warehouse = Warehouse(spark, tmp_path / "out")
    warehouse.replace("dim_customer", spark.range(5))
    totals = {
        row.table_name: row[1:]
        for row in run_one_shot_build(spark, sources, warehouse.folder, JULY).collect()
    }
    assert (len(totals), totals["dim_customer"], totals["fact_sale"]) == (
        14,
        (1, None),
        (2, Decimal(3)),
    )
    assert spark.table("dim_payment_date").count() == 731
    top_films_df = top_films_by_rentals(spark, warehouse.folder)
    assert collect_multiset(top_films_df) == to_multiset(
        [(1, 1, "A Film", "Caper", 2, 3)]
    )
    assert not [path for path in top_films_df.inputFiles() if "/fact_sale/" in path]
    assert collect_multiset(
        stocked_but_not_rented(spark, warehouse.folder), "title"
    ) == to_multiset([("Unwanted",)])

    # Once the fact table changes, its aggregates are stale and reports must bypass them.
    fact_table = warehouse.table("fact_sale")
    fact_table.overwrite(fact_table.read().filter("rental_id = 2"), AUGUST)
    assert collect_multiset(
        top_films_by_rentals(spark, warehouse.folder)
    ) == to_multiset([(1, 1, "A Film", "Caper", 1, 1)])


def test_mart_layers_run_separately_and_resume_after_interruption(
    spark, awkward_dir, tmp_path, stop_before
):
    with pytest.raises(ValueError, match="not staged"):
        run_mart_build(spark, awkward_dir, tmp_path, YEARLY_RUNS[0], layers=["marts"])
    run_mart_build(spark, awkward_dir, tmp_path, YEARLY_RUNS[0], layers=["staging"])
    assert not Warehouse(spark, tmp_path).table("fact_sale").exists()
    run_mart_build(spark, awkward_dir, tmp_path, YEARLY_RUNS[0], layers=["marts"])
    with stop_before("dim_customer"):
        warehouse_mart_build(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        warehouse_mart_build(spark, awkward_dir, tmp_path),
        warehouse_mart_build,
        awkward_dir,
    )
    with pytest.raises(ValueError, match="holds marts"):
        top_films_by_rentals(spark, tmp_path)
    first_day = (
        Warehouse(spark, tmp_path)
        .read("dim_date")
        .filter("date_key = 20050101")
        .first()
    )
    assert (first_day.date, first_day.week_of_year, first_day.special_day) == (
        date(2005, 1, 1),
        1,
        None,
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (mart_fact_sale_append, "fact_sale"),
        (mart_fact_sale_upsert, "fact_sale_restated"),
    ],
)
def test_sales_marts_apply_each_load_exactly_once(
    spark, awkward_dir, tmp_path, stop_before, job, table
):
    with stop_before(table, after_commits=1):
        job(spark, awkward_dir, tmp_path)
    assert not Warehouse(spark, tmp_path).read(table).isEmpty()
    job(spark, awkward_dir, tmp_path)
    assert_matches_sql(job(spark, awkward_dir, tmp_path), job, awkward_dir)
