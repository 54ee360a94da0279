"""Tests for the stored fact table: drill-through, row-level reconciliation and loading from bucketed sources."""

import re
from decimal import Decimal

import pytest

from tests.support.compare import assert_matches_sql, to_multiset, collect_multiset
from tests.support.sources import create_dataframe, write_sources
from tillhouse.operators.checksums import find_checksum_mismatches
from tillhouse.plans.bucketed_sources import bucket_sources, bucketed_paid_rentals
from tillhouse.plans.fact_index import COVERED_COLUMNS, FACT_INDEX
from tillhouse.plans.fact_loads import fact_load_figures
from tillhouse.plans.full_load import query_warehouse
from tillhouse.quality.row_reconciliation import reconcile_rows
from tillhouse.reports.drill_through import drill_through, lookup_costs
from tillhouse.reports.periods import monthly_overview
from tillhouse.sources.warehouse import Warehouse


def test_reconcile_rows_reports_errors_that_cancel_out_in_totals(spark, tmp_path):
    rentals = [{"rental_id": n, "customer_id": 1 if n else 9} for n in range(101)]
    payments = [
        {"payment_id": n, "rental_id": n, "amount": Decimal(2)} for n in range(101)
    ]
    source_dir = write_sources(
        tmp_path / "in", raw_rental=rentals, raw_payment=payments
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    assert fact_load_figures(spark, source_dir, warehouse.folder).collect() == [
        (101, 1, 2, 100, 200, None, 0, 100)
    ]
    query = "SELECT title, listed_count FROM dim_product, LATERAL film_not_in_stock(film_id, 1)"
    assert query_warehouse(spark.newSession(), warehouse.folder, query).collect() == [
        ("A Film", 1)
    ]

    # Inject errors: move 1.00 from rental 3 to rental 90, store rental 50 as 51, and zero rental 7's customer key.
    fact_table = warehouse.table("fact_sale")
    error_exprs = {
        "amount": "cast(amount + int(rental_id = 90) - int(rental_id = 3) AS decimal(18,2))",
        "customer_key": "if(rental_id = 7, 0, customer_key)",
        "rental_id": "if(rental_id = 50, 51, rental_id)",
    }
    fact_table.overwrite(
        fact_table.read().selectExpr(
            *(
                f"{error_exprs.get(name, name)} AS {name}"
                for name in fact_table.read().columns
            )
        )
    )
    assert collect_multiset(
        reconcile_rows(spark, source_dir, warehouse.folder)
    ) == to_multiset(
        [
            (3, "changed", "amount", 2, 1, 1),
            (90, "changed", "amount", 2, 3, -1),
            (7, "changed", "customer_id", 2, 2, 0),
            (50, "missing", "", 2, None, 2),
            (51, "repeated", "", 2, 4, -2),
        ]
    )
    metric_types = {
        f"{side}_{metric}": "decimal"
        for side in ("source", "stored")
        for metric in ("rows", "revenue")
    }
    assert warehouse.recorded("reconcile_rows", metric_types).first()[1:] == (
        100,
        200,
        100,
        200,
    )


def test_checksums_isolate_mismatched_ranges_with_sparse_ids(spark):
    base_df = spark.range(20_000).selectExpr(
        "if(id = 0, 4611686018427387904, id * id) AS id", "id AS a", "id AS b"
    )
    left_df = base_df.union(
        create_dataframe(
            spark,
            [(2, None, 5), (1001, 1, 1), (1001, 1, 1)],
            "id bigint, a bigint, b bigint",
        )
    )
    right_df = base_df.repartition(3).union(
        create_dataframe(spark, [(2, 5, None)], "id bigint, a bigint, b bigint")
    )
    mismatches = find_checksum_mismatches(left_df, right_df, "id", fan_out=16)
    ids = [row.id for row in mismatches.left.collect()]
    assert (
        {2, 1001} <= set(ids)
        and len(ids) < 200
        and len(mismatches.differing) == 3
        and max(mismatches.differing) <= 2
    )
    no_mismatches = find_checksum_mismatches(base_df, base_df.repartition(3), "id")
    assert no_mismatches.differing == [0] and no_mismatches.left.isEmpty()


def test_drill_through_scans_small_fraction_of_fact_before_and_after_merge(
    spark, tmp_path
):
    spark = spark.newSession()
    spark.conf.set("spark.tillhouse.rangeRows", 4000)
    warehouse = Warehouse(spark, tmp_path)
    dimension_id_exprs = (
        f"pmod(xxhash64(id, {n}), {n}) AS {name}_id"
        for name, n in (("customer", 900), ("film", 300))
    )
    sales_df = spark.range(36_000).selectExpr(
        "id AS rental_id",
        *dimension_id_exprs,
        "id % 7 AS staff_id",
        "1L AS store_id",
        "int(200501 + id div 3000) AS rental_month",
        "int(rental_month * 100 + 1 + id % 28) AS rental_date_key",
        "if(id % 9 = 0, -1, rental_date_key) AS return_date_key",
        "cast(id % 5 AS decimal(18,2)) AS amount",
    )
    fact_table = warehouse.table("fact_sale", partition_by="rental_month")
    fact_table.overwrite(sales_df)

    def assert_matches_filter(column: str, value: int) -> None:
        expected = collect_multiset(
            fact_table.read().filter(f"{column} = {value}"), *COVERED_COLUMNS
        )
        assert (
            collect_multiset(drill_through(spark, tmp_path, column, value)) == expected
        )

    assert_matches_filter("customer_id", 5)
    index_files = set(warehouse.read(FACT_INDEX).inputFiles())
    fact_table.merge(
        sales_df.filter("rental_id = 35999").withColumn(
            "customer_id", sales_df.store_id * 5
        ),
        "rental_id",
    )
    for lookup_args in (
        ("customer_id", 5),
        ("film_id", 7),
        ("film_id", -3),
        ("store_id", 1),
        ("return_date_key", -1),
    ):
        assert_matches_filter(*lookup_args)
    assert (
        len(index_files - set(warehouse.read(FACT_INDEX).inputFiles())) <= 7
        and len(index_files) > 100
    )
    selective_lookups = (
        lookup_costs(warehouse)
        .filter("lookup_column IN ('customer_id', 'film_id')")
        .collect()
    )
    assert (
        len(selective_lookups) == 4
        and max(row.share for row in selective_lookups) < 0.15
    )
    with pytest.raises(ValueError, match="not by amount"):
        drill_through(spark, tmp_path, "amount", 1)


def test_bucketed_rental_payment_join_avoids_shuffle(
    spark, awkward_dir, tmp_path, stop_before
):
    bucketed_dir = f"{tmp_path}/it's 100% bucketed"
    with stop_before("it's 100% bucketed", after_commits=4):
        bucket_sources(spark, awkward_dir, bucketed_dir)
    paid_rentals_df = bucketed_paid_rentals(spark, awkward_dir, bucketed_dir)
    assert_matches_sql(paid_rentals_df, bucketed_paid_rentals, awkward_dir)
    plan = paid_rentals_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search("Exchange|Broadcast", plan)
    assert_matches_sql(
        monthly_overview(spark, bucketed_dir), monthly_overview, awkward_dir
    )
