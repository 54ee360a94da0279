import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import create_dataframe
from tillhouse.operators.ranges import covering_intervals
from tillhouse.operators.tallies import WriteMetrics
from tillhouse.plans.maintenance import describe_partitions
from tillhouse.sources import folders
from tillhouse.sources.tables import RANGE_ROWS_SETTING, Table
from tillhouse.sources.warehouse import Warehouse


def numbers(spark, start: int, stop: int, text: str):
    return spark.range(start, stop, numPartitions=2).selectExpr(
        "id", f"'{text}' AS text", "int(id div 10) AS decade"
    )


def test_overwrite_append_and_insert_missing(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/odd [name] 100%")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(numbers(spark, 0, 9, "gone"))
    table.overwrite(table.read().filter("id < 1").replace("gone", "first"))
    table.append(numbers(spark, 1, 2, "appended"), load=3)
    table.insert_missing(numbers(spark, 0, 3, "missing"), "id")
    assert collect_multiset(table.read(), "id", "text") == to_multiset(
        [(0, "first"), (1, "appended"), (2, "missing")]
    )
    assert table.has_load(2) and table.has_load(3) and not table.has_load(4)
    with pytest.raises(ValueError, match="cannot append"):
        table.append(spark.range(1))
    table.truncate()
    assert (
        table.read().columns == ["id", "text", "decade"]
        and table.read().isEmpty()
        and not table.has_load(3)
    )


@pytest.mark.parametrize("layout", [{"partition_by": "decade"}, {"cluster_by": "id"}])
def test_merge_rewrites_only_affected_partitions(spark, tmp_path, layout):
    spark = spark.newSession()
    spark.conf.set(RANGE_ROWS_SETTING, 25)
    table = Table(spark, f"{tmp_path}/a table", **layout)
    for start in (0, 100_000, 200_000):
        table.append(numbers(spark, start, start + 10, "old"))
    table.expire()
    files_before = set(table.read().inputFiles())
    table.merge(numbers(spark, 200_008, 200_012, "new"), "id")
    expected_ids = [*range(10), *range(100_000, 100_010), *range(200_000, 200_012)]
    assert collect_multiset(table.read()) == to_multiset(
        (n, "old" if n < 200_008 else "new", n // 10) for n in expected_ids
    )
    assert (
        len(files_before) == 3
        and len(files_before & set(table.read().inputFiles())) == 2
    )
    assert list(table.unused_folders().values()) == [1] and not table.unused_folders(
        keep_versions=1
    )


@pytest.mark.parametrize("first", [0, 10**12, -(2**62)])
def test_single_key_lookup_and_merge_touch_one_range_for_any_id_offset(
    spark, tmp_path, first
):
    df = spark.range(first, first + 100_000).selectExpr("*", "'old' AS text")
    Table(spark, tmp_path, cluster_by="id").overwrite(df)
    table = Table(spark, tmp_path)
    metrics = WriteMetrics(count("*").alias("written"))
    matched_df = table.matching(
        create_dataframe(spark, [(first + 70_000,)], "id bigint")
    )
    assert matched_df.collect() == [(first + 70_000, "old")]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 7)
    assert "part-" not in next((tmp_path / "manifests").glob("*.json")).read_text()
    table.merge(matched_df.replace("old", "new"), "id", tally=metrics)
    assert metrics.figures["written"] == pytest.approx(100_000 / 7, rel=0.15)
    assert collect_multiset(table.read().groupBy("text").count()) == to_multiset(
        [("old", 99_999), ("new", 1)]
    )


def test_growing_ranges_split_and_isolate_skewed_key(finely_cut, tmp_path):
    table = Warehouse(finely_cut, tmp_path).table("grown", cluster_by="id")
    table.append(
        create_dataframe(
            finely_cut, [(-(2**63), 0), (2**63 - 1, 0), (None, 0)], "id bigint, x int"
        )
    )
    for start in (0, 1500):
        table.append(
            finely_cut.range(start, start + 1500).selectExpr(
                "if(id % 3 = 0, 900, id * id) id", "hash(id) x"
            )
        )
    sizes = dict(
        describe_partitions(finely_cut, tmp_path, "grown")
        .select("part", "row_count")
        .collect()
    )
    assert (
        sizes.pop(900) == 1000
        and sum(sizes.values()) == 2003
        and max(sizes.values()) <= 500
        and len(sizes) < 16
    )
    keys_df = create_dataframe(
        finely_cut, [(-(2**63),), (2**63 - 1,), (900,), (901,), (961,)], "id bigint"
    )
    assert collect_multiset(table.matching(keys_df), "id") == {
        (-(2**63),): 1,
        (2**63 - 1,): 1,
        (900,): 1000,
        (961,): 1,
    }


def test_single_range_append_skips_read_back_until_range_is_full(
    finely_cut, tmp_path, monkeypatch
):
    table = Table(finely_cut, tmp_path, cluster_by="id")
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_read", lambda *_: pytest.fail("the range was read back"))
        for start in (0, 250):
            table.append(numbers(finely_cut, start, start + 250, "any"))
    assert len(table.part_stamps()) == 1
    table.append(numbers(finely_cut, 500, 501, "any"))
    assert len(table.part_stamps()) == 3 and table.read().count() == 501


def test_range_count_triples_for_ten_times_the_rows(spark, tmp_path):
    table = Table(spark, tmp_path, cluster_by="id")
    table.overwrite(spark.range(1_000_000), is_stored=True)
    assert len(table.part_stamps()) == 21 and table.read().count() == 1_000_000


def test_materialized_rows_that_overflow_a_range_are_written_once(finely_cut, tmp_path):
    table = Table(finely_cut, tmp_path, cluster_by="id")
    table.overwrite(
        numbers(finely_cut, 0, 1000, "old").union(
            numbers(finely_cut, 5000, 5001, "old")
        ),
        is_stored=True,
    )
    table.replace_keys(
        finely_cut.range(1), numbers(finely_cut, 1000, 3000, "new"), is_stored=True
    )
    assert len(list(tmp_path.glob("data/_write=*"))) == 2
    assert collect_multiset(table.read(), "id") == to_multiset(
        (n,) for n in (*range(1, 3000), 5000)
    )
    for n in (999, 2000, 5000):
        assert collect_multiset(
            table.matching(finely_cut.range(n, n + 1)), "id"
        ) == to_multiset([(n,)])


def test_covering_intervals_isolates_outlier_key(spark):
    keys_df = spark.range(10**12, 10**12 + 100).union(
        create_dataframe(spark, [(7,), (None,)], "id bigint")
    )
    assert covering_intervals(keys_df, "id") == [(7, 7), (10**12, 10**12 + 99)]
    assert covering_intervals(keys_df.limit(0), "id") == []


@pytest.mark.parametrize(
    ("condition", "figures"),
    [("id < 4", (4, 6)), ("id < 0", (0, None)), ("false", (0, None))],
)
def test_write_collects_metrics_for_written_rows(spark, tmp_path, condition, figures):
    table = Table(spark, tmp_path, partition_by="decade")
    metrics = WriteMetrics(count("*").alias("n"), F.sum("id"))
    table.overwrite(
        numbers(spark, 0, 30, "any").filter(condition),
        tally=metrics,
        n=lambda: metrics.figures["n"],
    )
    assert (
        tuple(metrics.figures.values()) == figures
        and Table(spark, tmp_path).note("n") == figures[0]
    )


def test_merge_evolves_schema_of_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path)
    day = date(2006, 1, 1)
    table.merge(
        create_dataframe(
            spark, [(1, 7, day), (2, 8, day)], "id int, lost int, since date"
        ),
        "id",
    )
    table.merge(
        create_dataframe(
            spark,
            [(2, True, datetime(2007, 1, 1, 2))],
            "id int, gained boolean, since timestamp_ntz",
        ),
        "id",
    )
    assert table.read().dtypes == [
        ("id", "int"),
        ("gained", "boolean"),
        ("since", "timestamp_ntz"),
    ]
    assert collect_multiset(table.read()) == to_multiset(
        [(1, None, datetime(2006, 1, 1)), (2, True, datetime(2007, 1, 1, 2))]
    )


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, stop_before):
    warehouse = Warehouse(spark, tmp_path)
    rows_before = collect_multiset(
        warehouse.replace("numbers", numbers(spark, 0, 3, "old"))
    )
    with stop_before("numbers"):
        warehouse.table("numbers").merge(numbers(spark, 2, 5, "new"), "id", load=1)
    table = warehouse.table("numbers")
    table.expire()
    assert collect_multiset(table.read()) == rows_before and not table.has_load(1)


def test_compaction_preserves_rows_and_last_load(spark, tmp_path):
    for load_id in range(5):
        Table(spark, tmp_path).append(
            numbers(spark, load_id * 2, load_id * 2 + 2, "small"), load_id
        )
    table = Table(spark, tmp_path)
    table.compact()
    assert (
        table.read().count(),
        len(table.read().inputFiles()),
        table.last_load(),
    ) == (10, 1, 4)
    table.expire(keep_versions=1)
    assert (
        table.file_count() == 11
        and len(list((tmp_path / "manifests").glob("*.json"))) == 2
    )
    table.expire()
    assert (
        Table(spark, tmp_path).read().count(),
        table.file_count(),
        table.unused_folders(),
    ) == (10, 1, {})


def test_expire_deletes_only_files_written_by_current_run(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path)
    table.overwrite(numbers(spark, 0, 2, "of an earlier run"))
    monkeypatch.setattr(folders, "_MADE_IN_THIS_RUN", set())
    for text in ("superseded", "present"):
        table.overwrite(numbers(spark, 0, 2, text))
    table.expire()
    (unused_dir,) = table.unused_folders()
    assert spark.read.parquet(unused_dir).first().text == "of an earlier run"
    assert Table(spark, tmp_path).read().first().text == "present"


def test_maintenance_in_separate_process_compacts_and_reports_unused_files_without_deleting(
    spark, tmp_path
):
    table = Warehouse(spark, tmp_path / "star").table("numbers")
    report_dir = str(tmp_path / "report")
    for start in (0, 2):
        table.append(numbers(spark, start, start + 2, "small"))
    rows_before = collect_multiset(table.read())
    files_before = set(tmp_path.rglob("*.parquet"))
    command = [
        sys.executable,
        "-m",
        "tillhouse",
        "maintain_warehouse",
        tmp_path / "star",
        "0",
        "--output",
        report_dir,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    assert (
        collect_multiset(table.read()) == rows_before
        and len(table.read().inputFiles()) == 1
    )
    (report_row,) = spark.read.parquet(report_dir).collect()
    assert (report_row.data_files, report_row.unused_files) == (5, 4)
    assert {
        file
        for folder in report_row.unused_folders
        for file in Path(folder).glob("*.parquet")
    } == files_before
