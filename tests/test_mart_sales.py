"""Test appending rentals to the sales mart."""

from datetime import datetime

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import write_landing_batch
from tillhouse.plans import mart_facts

JUNE = datetime(2005, 6, 1)
JULY = datetime(2005, 7, 1)


def test_appends_paid_and_unpaid_rentals_without_rescanning_sources(
    spark, tmp_path, monkeypatch
):
    original_append = mart_facts.append_counted
    rescanned_files = []

    def spy_append(mart, df, *args, **kwargs) -> None:
        rescanned_files.extend(
            path
            for path in df.inputFiles()
            if "raw_rental" in path or "raw_payment" in path
        )
        original_append(mart, df, *args, **kwargs)

    monkeypatch.setattr(mart_facts, "append_counted", spy_append)
    june_record = {"rental_id": 3, "payment_id": 2, "extracted_at": JUNE}
    source_dir = write_landing_batch(
        tmp_path / "in",
        raw_rental=[{}, {"rental_id": 2}, june_record],
        raw_payment=[{}, june_record],
    )
    sales_df = mart_facts.mart_fact_sale_append(
        spark, source_dir, tmp_path / "out", [JUNE, JULY]
    )
    assert (
        collect_multiset(sales_df, "rental_id", "payment_id")
        == to_multiset([(1, 1), (2, None), (3, 2)])
        and not rescanned_files
    )
