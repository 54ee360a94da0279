"""Tests for incrementally updating spend per payer when the cutoff changes."""

from datetime import datetime

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import write_landing_batch
from tillhouse.plans import spend
from tillhouse.sources.landing import Landing
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.warehouse import Warehouse

JUNE = datetime(2005, 6, 1)
JULY = datetime(2005, 7, 1)


def test_cutoff_change_produces_one_delta_per_payer(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path / "out")
    original_add = spend.add_to_spend
    captured_deltas = []

    def spy_add_to_spend(warehouse, deltas_df, *args, **kwargs) -> None:
        captured_deltas.append(collect_multiset(deltas_df))
        original_add(warehouse, deltas_df, *args, **kwargs)

    def run_load(day: int, cutoff: datetime):
        payment_ledger = Ledger.updated(
            Landing(spark, source_dir).extracted_before(cutoff),
            warehouse,
            "raw_payment",
        )
        return collect_multiset(
            spend.update_payer_spend(payment_ledger, warehouse, datetime(2005, 8, day))
        )

    monkeypatch.setattr(spend, "add_to_spend", spy_add_to_spend)
    write_landing_batch(tmp_path / "in", raw_payment=[{}, {"payment_id": 2}])
    later_payments = [
        {"payment_id": n, "customer_id": 2, "extracted_at": JUNE} for n in (2, 3, 3, 4)
    ]
    source_dir = write_landing_batch(tmp_path / "in", raw_payment=later_payments)
    assert run_load(1, JUNE) == to_multiset([(1, 2, 2)])
    assert run_load(2, JULY) == to_multiset([(1, 1, 1), (2, 3, 3)])
    assert run_load(3, JUNE) == to_multiset([(1, 2, 2)])
    assert captured_deltas == [
        to_multiset([(1, -1, -1), (2, 3, 3)]),
        to_multiset([(1, 1, 1), (2, -3, -3)]),
    ]
