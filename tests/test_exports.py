"""Test that export files are ingested without data loss. The text values and the malformed record are synthetic."""

import json
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import arrow_table, create_dataframe, write_sources
from tillhouse.sources.exports import (
    append_json_export,
    land_exports,
    read_delimited,
    write_delimited,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.types import to_spark_type
from tillhouse.streaming.master_data import stream_film_text_sync

TEXT_FRAGMENTS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "é🎞",
    " ",
    "﻿",
    "null",
]


def test_delimited_files_round_trip_losslessly(spark, tmp_path):
    texts = [
        None,
        "x" * 30_000,
        *("".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3)),
    ]
    rows = [
        (n, text, datetime(2005, 10, 16, 0, 30, 0, n), texts[-n])
        for n, text in enumerate(texts)
    ]
    write_delimited(
        create_dataframe(spark, rows, "id int, a string, time timestamp_ntz, b string"),
        f"{tmp_path}/csv",
    )
    column_types = {"id": "INT", "a": "TEXT", "time": "DATETIME(6)", "b": "VARCHAR(9)"}
    assert collect_multiset(
        read_delimited(spark, f"{tmp_path}/csv", column_types)
    ) == to_multiset(rows)


def test_json_exports_are_compressed_and_round_trip_losslessly(spark, tmp_path):
    films_df = Landing(
        spark,
        write_sources(
            tmp_path / "in", raw_film=generate_edge_case_rows()["raw_film"] * 20
        ),
    ).rows("raw_film")
    append_json_export(films_df, f"{tmp_path}/exports/raw_film")
    films_df.write.json(f"{tmp_path}/plain")
    compressed_size, uncompressed_size = (
        sum(f.stat().st_size for f in (tmp_path / name).rglob("part-*"))
        for name in ("exports", "plain")
    )
    assert compressed_size < uncompressed_size / 3
    land_exports(spark, tmp_path / "exports", tmp_path / "landing")
    ingested_df = Landing(spark, tmp_path / "landing").rows("raw_film")
    assert (
        ingested_df.orderBy("raw_id").collect() == films_df.orderBy("raw_id").collect()
    )


def test_each_json_file_is_ingested_exactly_once(spark, tmp_path):
    films = arrow_table("raw_film", generate_edge_case_rows()["raw_film"]).to_pylist()
    export_dir = tmp_path / "exports"
    landing_dir = tmp_path / "landing"
    (export_dir / "raw_film").mkdir(parents=True)

    def write_export(filename: str, rows: list[dict], trailing_text: str = "") -> None:
        lines = "".join(json.dumps(row, default=str) + "\n" for row in rows)
        (export_dir / "raw_film" / filename).write_text(lines + trailing_text)

    write_export("first.json", films[:40])
    land_exports(spark, export_dir, landing_dir)
    write_export("second.json", films[40:], trailing_text='{"film_id": ')
    with pytest.raises(StreamingQueryException):
        land_exports(spark, export_dir, landing_dir)
    assert Landing(spark, landing_dir).rows("raw_film").count() == 40
    write_export("second.json", films[40:])
    for _ in range(2):
        land_exports(spark, export_dir, landing_dir)
    ingested_rows = (
        Landing(spark, landing_dir).rows("raw_film").orderBy("raw_id").collect()
    )
    assert [row.asDict(recursive=True) for row in ingested_rows] == sorted(
        films, key=lambda film: film["raw_id"]
    )
    active_films_df = (
        Landing(spark, landing_dir).latest("raw_film").filter("deleted_at IS NULL")
    )
    synced_df = stream_film_text_sync(spark, landing_dir, tmp_path / "warehouse")
    assert collect_multiset(synced_df) == collect_multiset(
        active_films_df, *synced_df.columns
    )


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        ("TINYINT UNSIGNED", "int"),
        ("TINYINT(1)", "boolean"),
        ("int(11) unsigned", "bigint"),
        ("DECIMAL(4,2)", "decimal(4,2)"),
        ("ENUM('G','PG-13')", "string"),
        ("NVARCHAR(MAX)", "string"),
        ("YEAR", "int"),
        ("DATETIME2(0)", "timestamp_ntz"),
    ],
)
def test_maps_source_types_to_spark_types(declared, expected):
    assert to_spark_type(declared) == expected


def test_rejects_unknown_source_type():
    with pytest.raises(ValueError, match="GEOMETRY"):
        to_spark_type("GEOMETRY")
