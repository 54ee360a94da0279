"""Test that the ledger identifies new rows and skips files that cannot contain any."""

from datetime import datetime

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import (
    create_dataframe,
    write_landing_batch,
    corrupt_files,
    write_sources,
)
from tillhouse.plans.mart_build import run_mart_build
from tillhouse.plans.mart_facts import mart_fact_sale_append, mart_fact_sale_upsert
from tillhouse.runtime import run_concurrently
from tillhouse.sources.exports import land_exports
from tillhouse.sources.landing import Landing
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.warehouse import Warehouse

MAY, JUNE, JULY = (datetime(2005, month, 1) for month in (5, 6, 7))


def ids(rentals_df) -> list[int]:
    return sorted(row.rental_id for row in rentals_df.collect())


def test_detects_new_files_and_cutoff_changes_without_reading_old_files(
    spark, tmp_path
):
    source_dir = tmp_path / "odd [name] 100%"
    warehouse = Warehouse(spark, tmp_path / "out")

    def update_ledger(cutoff: datetime) -> Ledger:
        return Ledger.updated(
            Landing(spark, source_dir).extracted_before(cutoff), warehouse, "raw_rental"
        )

    write_landing_batch(source_dir)
    assert ids(update_ledger(MAY).read()) == []
    for rows in (
        [{}],
        [],
        [{"rental_id": 20}, {"rental_id": 30, "extracted_at": JUNE}],
    ):
        write_landing_batch(source_dir, raw_rental=rows)
    june_ledger = update_ledger(JUNE)
    assert (
        ids(june_ledger.changed_since(None)) == [1, 20]
        and update_ledger(JUNE).mark == june_ledger.mark
    )
    corrupt_files(source_dir, "raw_rental.parquet/part-[01].*")
    write_landing_batch(source_dir, raw_rental=[{"rental_id": 5}, {"rental_id": 5}])
    july_ledger = update_ledger(JULY)
    assert (
        ids(july_ledger.changed_since(june_ledger.mark)) == [5, 5, 30]
        and ids(july_ledger.changed_since(july_ledger.mark)) == []
    )
    keys_df = create_dataframe(spark, [(5,), (20,), (30,)], "rental_id bigint")
    assert ids(july_ledger.matching(keys_df)) == [5, 5, 20, 30] and ids(
        july_ledger.as_of(june_ledger.mark).matching(keys_df)
    ) == [20]
    assert ids(update_ledger(MAY).changed_since(july_ledger.mark)) == [
        30
    ] and july_ledger.spares_files(june_ledger.mark)


def test_reprocesses_overwritten_file(spark, tmp_path):
    def write_and_update_ledger(*rows: dict) -> Ledger:
        landing = Landing(spark, write_sources(tmp_path / "in", raw_rental=list(rows)))
        return Ledger.updated(landing, Warehouse(spark, tmp_path / "out"), "raw_rental")

    old_mark = write_and_update_ledger({}).mark
    ledger = write_and_update_ledger({}, {"rental_id": 2})
    assert ids(ledger.changed_since(old_mark)) == ids(ledger.read()) == [
        1,
        2,
    ] and not ledger.still_has(old_mark)


def test_ignores_files_not_committed_by_sync(spark, tmp_path):
    rentals_df = Landing(
        spark, write_sources(tmp_path / "given", raw_rental=[{}])
    ).rows("raw_rental")
    rentals_df.write.json(f"{tmp_path}/exports/raw_rental")
    land_exports(spark, f"{tmp_path}/exports", f"{tmp_path}/in")
    rentals_df.write.parquet(f"{tmp_path}/in/sales/raw_rental", mode="append")
    ledger = Ledger.updated(
        Landing(spark, f"{tmp_path}/in"),
        Warehouse(spark, tmp_path / "out"),
        "raw_rental",
    )
    assert ids(ledger.read()) == [1]


def test_marts_ingest_late_arriving_file_without_reading_old_files(spark, tmp_path):
    for run_number, run_time in enumerate((JUNE, JULY), 1):
        corrupt_files(tmp_path, "in/raw_[rp]*/*")
        rows = [{"rental_id": run_number, "payment_id": run_number}]
        source_dir = write_landing_batch(
            tmp_path / "in", raw_rental=rows, raw_payment=rows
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
    for fact_df in (
        appended_df,
        upserted_df,
        Warehouse(spark, tmp_path / "marts").read("fact_sale"),
    ):
        assert collect_multiset(fact_df, "rental_id", "amount") == to_multiset(
            [(1, 1), (2, 1)]
        )
