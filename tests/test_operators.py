"""Test the distributed operators against brute-force reference implementations."""

import random
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lag, lead, lit, ntile, rank

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import create_dataframe
from tillhouse.functions.dates import Period
from tillhouse.operators.components import connected_components
from tillhouse.operators.history import Dimension, build_versions_from_log
from tillhouse.operators.latest import latest_per_key, get_latest_matching
from tillhouse.operators.ranking import number_rows, with_rank, with_surrogate_key
from tillhouse.operators.timelines import (
    lookup_as_of,
    with_adjacent_rows,
    with_running_total,
)
from tillhouse.quality.history_audit import audit_history

START = datetime(2005, 1, 1)


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with AQE partition coalescing disabled, so even tiny shuffles use multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def generate_time_series(seed: int, size: int) -> list[tuple[int, datetime, int]]:
    """Generate sorted (key, time, value) rows, with zero, one or many rows per key per day."""
    rng = random.Random(seed)
    key_times = {
        (rng.choice([1, 1, 1, 2, 3]), START + timedelta(hours=rng.randrange(200)))
        for _ in range(size)
    }
    return [(key, time, rng.randrange(3)) for key, time in sorted(key_times)]


def test_latest_per_key_orders_by_extracted_at_then_raw_id(spark):
    later = START + timedelta(days=1)
    rows = [
        (1, "old", START, 9),
        (1, "tied", later, 2),
        (1, None, later, 3),
        (1, None, later, 3),
        (2, "", START, 1),
    ]
    df = create_dataframe(
        spark, rows, "id int, text string, extracted_at timestamp_ntz, raw_id int"
    )
    assert collect_multiset(latest_per_key(df, "id", ["text"])) == to_multiset(
        [(1, None), (2, "")]
    )


def test_get_latest_matching_excludes_superseded_rows(spark):
    other_day = START + timedelta(days=5)
    later = START + timedelta(days=9)
    rows = [
        (1, START, START, 1),
        (1, other_day, START, 2),
        (2, other_day, START, 3),
        (2, START, later, 4),
    ]
    df = create_dataframe(
        spark,
        rows,
        "id int, paid timestamp_ntz, extracted_at timestamp_ntz, raw_id int",
    )
    assert collect_multiset(
        get_latest_matching(df, "id", Period(START.date(), START.date()).holds("paid")),
        "id",
    ) == to_multiset([(2,)])
    assert get_latest_matching(df, "id", lit(False)).isEmpty()


@pytest.mark.parametrize("count", [1, 7, 103])
def test_ntiles_and_percentiles_match_global_sort(spark, count):
    values = [Decimal(5 if n % 3 == 0 else n * n % 41 - 9) / 100 for n in range(count)]
    df = create_dataframe(spark, list(enumerate(values)), "id int, value decimal(18,2)")
    numbered = number_rows(df, "value", "id")
    expected_df = df.select("id", ntile(10).over(Window.orderBy("value", "id")))
    assert collect_multiset(
        numbered.rows.select("id", numbered.tile(10))
    ) == collect_multiset(expected_df)
    deciles = (
        statistics.quantiles(values, n=10, method="inclusive")
        if count > 1
        else values * 9
    )
    assert (
        numbered.percentiles("value", [Decimal(n) / 10 for n in range(1, 10)])
        == deciles
    )


def test_unordered_surrogate_keys_are_contiguous_across_empty_partitions(spark):
    df = spark.range(60, numPartitions=6).filter(
        "id NOT BETWEEN 0 AND 9 AND id NOT BETWEEN 25 AND 44"
    )
    assert sorted(
        row.key for row in with_surrogate_key(df, "key", 1001).collect()
    ) == list(range(1001, 1031))


def test_rank_handles_ties_and_null_partition_keys(spark):
    df = spark.range(60).selectExpr(
        "id", "nullif(id % 3, 0) AS kind", "id * id % 7 AS count"
    )
    expected_df = df.withColumn(
        "rank", rank().over(Window.partitionBy("kind").orderBy(desc("count")))
    )
    assert collect_multiset(
        with_rank(df, "count", "rank", within=["kind"])
    ) == collect_multiset(expected_df)


def test_adjacent_rows_match_lag_and_lead_across_days(spark):
    df = create_dataframe(
        spark, generate_time_series(1, 80), "key int, time timestamp_ntz, value int"
    )
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "key", "time", lag("time").over(window), lead("time").over(window)
    )
    result_df = with_adjacent_rows(df, "key", ["time"], ["time"])
    assert collect_multiset(
        result_df, "key", "time", "previous.time", "next.time"
    ) == collect_multiset(expected_df)


def test_running_total_includes_rows_with_same_timestamp(spark):
    rows = (
        generate_time_series(2, 60) + generate_time_series(2, 20) + [(4, START, None)]
    )
    expected = [
        (k, t, sum(v or 0 for key, time, v in rows if key == k and time <= t))
        for k, t, _ in rows
    ]
    df = create_dataframe(spark, rows, "key int, time timestamp_ntz, value int")
    assert collect_multiset(
        with_running_total(df, "key", "time", "value", "total"), "key", "time", "total"
    ) == to_multiset(expected)


def test_as_of_lookup_returns_each_input_row_once(spark):
    versions = generate_time_series(3, 25)
    probes = [
        (key, time) for key, time, _ in generate_time_series(4, 60) + versions[::2]
    ] + [(None, START), (9, START)]
    expected = [
        (k, t, max((s for key, s, _ in versions if key == k and s <= t), default=None))
        for k, t in probes
    ]
    df = create_dataframe(spark, probes, "key int, time timestamp_ntz")
    history_df = create_dataframe(
        spark, versions, "key int, since timestamp_ntz, value int"
    )
    result_df = lookup_as_of(df, history_df, "key", "time", "since")
    assert collect_multiset(result_df, "key", "time", "since") == to_multiset(expected)


@pytest.mark.parametrize("page_size", [3, 9, 64])
def test_as_of_lookup_finds_version_at_any_page_depth(spark, page_size):
    tied_versions = [(2, START + timedelta(hours=50), value) for value in range(7)]
    versions = generate_time_series(3, 25) + tied_versions + tied_versions[:2]
    probes = [
        (key, time) for key, time, _ in generate_time_series(4, 60) + versions
    ] + [(1, START - timedelta(days=1))]
    expected = [
        (
            k,
            t,
            *max(
                ((s, v) for key, s, v in versions if key == k and s <= t),
                default=(None, None),
            ),
        )
        for k, t in probes
    ]
    null_probes = [(None, START), (1, None)]
    df = create_dataframe(spark, probes + null_probes, "key int, time timestamp_ntz")
    history_df = create_dataframe(
        spark,
        [*versions, (None, START, 5), (1, None, 5)],
        "key int, since timestamp_ntz, value int",
    )
    result_df = lookup_as_of(df, history_df, "key", "time", "since", page_size)
    assert collect_multiset(result_df) == to_multiset(
        expected + [(*row, None, None) for row in null_probes]
    )


def test_versions_from_log_take_type_1_values_from_their_last_row(spark):
    change_log = [
        (key, time, value // 2, n if n % 4 else None)
        for n, (key, time, value) in enumerate(generate_time_series(5, 90))
    ]
    runs = [
        list(run) for _, run in groupby(change_log, key=lambda row: (row[0], row[2]))
    ]
    expected = []
    for run, next_run in pairwise([*runs, [(None, None)]]):
        valid_to = next_run[0][1] if next_run[0][0] == run[0][0] else None
        expected.append((*run[0][:3], run[-1][3], valid_to, int(valid_to is None)))
    df = create_dataframe(
        spark, change_log, "key int, time timestamp_ntz, place int, note int"
    )
    assert collect_multiset(
        build_versions_from_log(
            df, Dimension("log", "key", ("place",), ("note",)), "time"
        )
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(6).sample(range(100, 200), 100)
    edges = [
        *pairwise(chain),
        *pairwise(range(40)),
        *((500, n) for n in range(300, 400)),
        (7, 7),
        (900, 900),
    ]
    expected = [*((n, 100) for n in range(101, 200)), *((n, 0) for n in range(1, 40))]
    expected += [(n, 300) for n in (*range(301, 400), 500)]
    assert collect_multiset(
        connected_components(create_dataframe(spark, edges, "a int, b int"))
    ) == to_multiset(expected)


def test_history_audit_overlap_counts_match_pairwise_comparison(spark):
    rng, versions = random.Random(7), []
    for _ in range(70):
        start, duration_days = date(2005, 1, rng.randint(2, 9)), rng.choice(
            [None, -1, 0, 1, 2, 5]
        )
        end = None if duration_days is None else start + timedelta(duration_days)
        versions.append((rng.randrange(12), start, end, rng.randrange(2)))
    expected = []
    for key in {version[0] for version in versions}:
        key_versions = [
            (start, end or date.max, is_current)
            for k, start, end, is_current in versions
            if k == key
        ]
        overlap_count = sum(
            max(a[0], b[0]) < min(a[1], b[1]) for a, b in combinations(key_versions, 2)
        )
        current_count = sum(version[2] for version in key_versions)
        expected.append(
            (
                key,
                len(key_versions),
                current_count,
                len(key_versions) - current_count,
                overlap_count,
                current_count == 1 and not overlap_count,
            )
        )
    df = create_dataframe(
        spark,
        versions,
        "key int, effective_date date, expiry_date date, is_current int",
    )
    assert collect_multiset(audit_history(df, "key")) == to_multiset(expected)
