"""Tests that streaming output is unaffected by arrival order, batch size, duplicate rows and restarts."""

import os
import random
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import assert_matches_sql, to_multiset, collect_multiset
from tests.support.sources import arrow_table, write_landing_batch
from tillhouse.plans.maintenance import maintain_warehouse
from tillhouse.runtime import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import batches, overdue
from tillhouse.streaming.batches import StreamTrigger
from tillhouse.streaming.master_data import stream_dim_customer, stream_film_text_sync
from tillhouse.streaming.overdue import stream_overdue_rentals
from tillhouse.streaming.sales import stream_fact_sale, stream_store_daily_revenue

MONTH_IN_SECONDS = 30 * 24 * 3600


@pytest.mark.parametrize(
    ("job", "streamed", "written_last"),
    [
        (stream_dim_customer, ["raw_customer"], "live_dim_customer"),
        (stream_film_text_sync, ["raw_film"], "film_text_versions"),
        (stream_fact_sale, ["raw_rental", "raw_payment"], "live_fact_sale_payments"),
        (stream_store_daily_revenue, ["raw_payment"], "store_daily_revenue_payments"),
        (stream_overdue_rentals, ["raw_rental"], "overdue_alerts_rentals"),
    ],
)
def test_stream_handles_out_of_order_data_and_interruption(
    spark, awkward_dir, tmp_path, stop_before, job, streamed, written_last
):
    source_dir = tmp_path / "in"
    warehouse_dir = tmp_path / "out"
    rows_by_table = generate_edge_case_rows()

    def write_part_file(
        name: str, part: int, rows: list[dict], age_seconds: int = 0
    ) -> None:
        path = source_dir / f"{name}.parquet" / f"part-{part}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(name, rows), path)
        os.utime(path, (time.time() - age_seconds,) * 2)

    for name in rows_by_table.keys() - set(streamed):
        write_part_file(name, 0, rows_by_table[name])
    for name in streamed:
        random.Random(1).shuffle(rows_by_table[name])
        write_part_file(name, 0, rows_by_table[name][0::3])
        write_part_file(name, 1, rows_by_table[name][1::3])
    with stop_before(written_last, after_commits=1):
        job(spark, source_dir, warehouse_dir, pace=StreamTrigger(files_per_batch=1))
    for name in streamed:
        write_part_file(
            name,
            2,
            rows_by_table[name][2::3] + rows_by_table[name][::5],
            age_seconds=MONTH_IN_SECONDS,
        )
    assert_matches_sql(job(spark, source_dir, warehouse_dir), job, awkward_dir)


def test_overdue_alerts_track_event_time_across_restarts_and_interruption(
    spark, tmp_path, stop_before, monkeypatch
):
    """Discs are rented on June 1 for three days, so they are overdue from June 5."""
    original_apply = overdue.apply_overdue_batch
    processed_ids = []

    def spy_apply_batch(warehouse, batch_df, batch_id) -> None:
        batch_df = materialize(batch_df)
        processed_ids.extend(row.rental_id for row in batch_df.collect())
        original_apply(warehouse, batch_df, batch_id)

    def run_alert_stream(day: int, *rentals: dict):
        processed_ids.clear()
        source_dir = write_landing_batch(
            tmp_path / "in",
            raw_rental=[
                {"last_update": datetime(2005, 6, day)} | row for row in rentals
            ],
        )
        return collect_multiset(
            stream_overdue_rentals(spark, source_dir, tmp_path / "out"),
            "rental_id",
            "status",
            "days_overdue",
        )

    def make_return(rental_id: int, day: int) -> dict:
        return {
            "rental_id": rental_id,
            "return_date": datetime(2005, 6, day, 23, 59),
            "raw_id": 9,
        }

    monkeypatch.setattr(overdue, "apply_overdue_batch", spy_apply_batch)
    later_rental = {"rental_date": datetime(2005, 6, 4)}
    assert not run_alert_stream(
        4, {}, {"rental_id": 2}, {"rental_id": 3}, {"rental_id": 4, **later_rental}
    )
    with stop_before("overdue_alerts", after_commits=1):
        run_alert_stream(5, {"rental_id": 5, "inventory_id": 99})
    assert run_alert_stream(5) == to_multiset(
        (n, "overdue", 1) for n in (1, 2, 3)
    ) and sorted(processed_ids) == [1, 2, 3]
    # These rows all predate the stream's event time: an on-time return, a late return, and a long-overdue rental.
    long_overdue_rental = {"rental_id": 6, "rental_date": datetime(2005, 5, 1)}
    expected = [(2, "returned_late", 3), (3, "overdue", 1), (6, "overdue", 32)]
    assert run_alert_stream(
        2, make_return(1, 4), make_return(2, 7), long_overdue_rental
    ) == to_multiset(expected) and sorted(processed_ids) == [1, 2, 6]


def test_backlog_keeps_only_pending_alerts_in_rocksdb_without_session_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    default_provider = session.conf.get(provider_key)
    original_news = batches.LatestRows.news
    aqe_settings = set()

    def spy_news(latest_rows, batch_df):
        aqe_settings.add(batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return original_news(latest_rows, batch_df)

    monkeypatch.setattr(batches.LatestRows, "news", spy_news)
    rental_dates = {n: datetime(2005, 6, day) for n, day in enumerate((1, 2, 9), 1)}
    rentals = [
        {"rental_id": n, "rental_date": day, "last_update": day}
        for n, day in rental_dates.items()
    ]
    alerts_df = stream_overdue_rentals(
        session,
        write_landing_batch(tmp_path / "in", raw_rental=rentals),
        tmp_path / "out",
    )
    assert collect_multiset(alerts_df, "rental_id", "days_overdue") == to_multiset(
        [(1, 5), (2, 4)]
    ) and aqe_settings == {"true"}
    checkpoint_dir = tmp_path / "out" / "streams" / overdue.ALERTS
    assert (
        "RocksDB" in (checkpoint_dir / "offsets" / "0").read_text()
        and session.conf.get(provider_key) == default_provider
    )
    assert collect_multiset(
        spark.read.load(str(checkpoint_dir), "statestore", batchId=0), "key.rental_id"
    ) == to_multiset([(3,)])


def test_stream_raises_when_existing_table_has_no_checkpoint(
    spark, awkward_dir, tmp_path
):
    Warehouse(spark, tmp_path).table("film_text").overwrite(spark.range(1), load=0)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        stream_film_text_sync(spark, awkward_dir, tmp_path)


def test_long_running_stream_keeps_file_count_bounded(spark, tmp_path):
    film_dir = tmp_path / "in" / "raw_film.parquet"
    film_dir.mkdir(parents=True)
    for batch_id in range(2 * batches.TIDY_EVERY):
        film = {
            "film_id": batch_id % 2,
            "raw_id": batch_id,
            "title": f"Take {batch_id}",
        }
        pq.write_table(
            arrow_table("raw_film", [film]), film_dir / f"part-{batch_id}.parquet"
        )
    film_text_df = stream_film_text_sync(
        spark, tmp_path / "in", tmp_path / "out", pace=StreamTrigger(files_per_batch=1)
    )
    expected = to_multiset([(0, "Take 14"), (1, "Take 15")])
    assert collect_multiset(film_text_df, "film_id", "title") == expected
    assert (
        len(list(tmp_path.glob("out/film_text/manifests/*.json")))
        == batches.KEPT_VERSIONS + 1
    )
    storage_df = maintain_warehouse(spark, tmp_path / "out", keep_versions=0)
    assert collect_multiset(storage_df, "data_files", "unused_files") == to_multiset(
        [(1, 0), (1, 0)]
    )
    assert (
        collect_multiset(
            stream_film_text_sync(spark, tmp_path / "in", tmp_path / "out"),
            "film_id",
            "title",
        )
        == expected
    )
