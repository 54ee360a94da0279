"""Tests for query plan properties that affect scalability on a cluster."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from tests.support.compare import assert_matches_sql
from tillhouse.functions.dates import Period
from tillhouse.operators.joins import lookup
from tillhouse.operators.timelines import lookup_as_of, with_adjacent_rows
from tillhouse.reports import films
from tillhouse.reports.returns import late_rate_by_category
from tillhouse.runtime import (
    run_concurrently,
    materialize,
    get_shared_folder,
    working_files,
)
from tillhouse.sources.landing import Landing


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds low enough to split small partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_splits_skewed_partitions_when_join_key_is_reused(cluster_like, how):
    # Pick a skewed key that survives both lookups, regardless of join order.
    key_expr = f"if(id % 3 = 0, {450 if how == 'left_anti' else 1}, id % 500) AS key"
    skewed_df = cluster_like.range(60_000, numPartitions=6).selectExpr(
        key_expr, "hash(id) AS x"
    )
    lookup_df = (
        cluster_like.range(800)
        .groupBy(expr("id % 400 AS key"))
        .agg(F.max("id").alias("y"))
    )
    joined_df = lookup(
        lookup(skewed_df, lookup_df.toDF("key", "z"), "key", "left"),
        lookup_df,
        "key",
        how,
    )
    assert get_final_plan(joined_df.groupBy("key").max()).count("skew=true") == 2


def test_join_key_filter_is_pushed_down_through_lookup(cluster_like, awkward_dir):
    landing = Landing(cluster_like, awkward_dir)
    rentals_df = lookup(
        landing.rows("raw_rental"), landing.copies(), "inventory_id"
    ).filter("inventory_id = 7")
    assert re.search(
        r"raw_rental.*PushedFilters: .*EqualTo\(inventory_id,7\)",
        get_final_plan(rentals_df),
    )


def test_with_adjacent_rows_spreads_skewed_key_and_day_across_partitions(cluster_like):
    skewed_df = cluster_like.range(60_000).selectExpr(
        "1 AS key", "TIMESTAMP_NTZ '2005-07-01' AS time", "id"
    )
    counts_df = (
        with_adjacent_rows(skewed_df, "key", ["time", "id"], ["id"])
        .groupBy(spark_partition_id())
        .agg(F.count("next"))
    )
    counts = [count for _, count in counts_df.collect()]
    assert sum(counts) == 59_999 and max(counts) < 20_000


def test_lookup_as_of_uses_skew_join_for_skewed_key_and_timestamp(cluster_like):
    skewed_exprs = (
        "if(id % 3 = 0, 1, id % 500) AS key",
        "if(id % 3 = 0, 5, id % 8) AS time",
        "hash(id) AS x",
    )
    skewed_df = cluster_like.range(60_000, numPartitions=6).selectExpr(*skewed_exprs)
    versions_df = cluster_like.range(2000).selectExpr(
        "id % 500 AS key", "id div 500 * 2 AS since"
    )
    joined_df = lookup_as_of(skewed_df, versions_df, "key", "time", "since")
    summary_df = joined_df.agg(count_if(expr("since = time - time % 2")), F.max("x"))
    plan = get_final_plan(summary_df)
    assert (
        "skew=true" in plan and "Window" not in plan and summary_df.first()[0] == 60_000
    )


def test_latest_partially_aggregates_before_shuffle(cluster_like, awkward_dir):
    plan = get_final_plan(
        Landing(cluster_like, awkward_dir).latest("raw_film", "title")
    )
    assert plan.index("Exchange") < plan.index("partial_max")
    assert re.search(
        r"ReadSchema: struct<film_id:bigint,title:string,extracted_at:\w+,raw_id:bigint>",
        plan,
    )


def test_single_day_filter_pushes_bounds_down_to_scan(cluster_like, awkward_dir):
    day_filter = Period(date(2005, 7, 31), date(2005, 7, 31)).holds("payment_date")
    plan = get_final_plan(
        Landing(cluster_like, awkward_dir).latest(
            "raw_payment", "amount", where=day_filter
        )
    )
    assert (
        "LessThanOrEqual(payment_id" in plan
        and "GreaterThanOrEqual(extracted_at" in plan
    )


def test_sales_report_avoids_broadcast_and_unused_payment_scan(
    cluster_like, awkward_dir
):
    report_df = late_rate_by_category(cluster_like, awkward_dir)
    assert_matches_sql(report_df, late_rate_by_category, awkward_dir)
    assert not re.search("Broadcast|raw_payment", get_final_plan(report_df))


def test_idle_films_with_multiple_store_blocks(cluster_like, awkward_dir, monkeypatch):
    monkeypatch.setattr(films, "STORES_PER_BLOCK", 1)
    assert_matches_sql(
        films.idle_films_by_store(cluster_like, awkward_dir),
        films.idle_films_by_store,
        awkward_dir,
    )


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_working_files_cleans_up_only_files_created_in_context(spark):
    retained_df = materialize(spark.range(3))
    with working_files(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    assert (
        retained_df.count() == 3
        and not Path(urlparse(temp_df.inputFiles()[0]).path).parent.exists()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
