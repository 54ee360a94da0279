"""Test change handling in dimension loads. Names and addresses are fictional."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest

from tests.support.compare import assert_matches_sql, to_multiset, collect_multiset
from tests.support.sources import create_dataframe, write_sources
from tillhouse.functions.dates import Period
from tillhouse.model.calendar import build_date_spine, with_week_numbers
from tillhouse.model.dimensions import FULL_HISTORY, LEAN_HISTORY, product_rows
from tillhouse.operators.history import SOURCE_COLLATION, Dimension
from tillhouse.plans.address_assembly import ADDRESS_TABLE_SCHEMAS, run_address_assembly
from tillhouse.plans.calendar_loads import extend_calendar, load_dim_date
from tillhouse.plans.dimension_loads import (
    load_dim_store,
    merge_dimension,
    run_dimension_load,
)
from tillhouse.plans.product_assembly import FILM_TABLE_SCHEMAS, run_product_assembly
from tillhouse.quality.spellings import with_canonical_spelling
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

PEOPLE_DIMENSION = Dimension(
    "people",
    "id",
    tracked=("city",),
    overwritten=("email",),
    surrogate_key="key",
    source_system="crm",
)
MONDAY, TUESDAY, WEDNESDAY = (datetime(2006, 1, day, 2) for day in (2, 3, 4))


def load(spark, folder, dimension: Dimension, run_time: datetime, *people):
    warehouse = Warehouse(spark, folder)
    staged_df = create_dataframe(
        spark, people, "id int, city string, email string, name string"
    )
    merge_dimension(warehouse, dimension, staged_df, run_time)
    return warehouse.read(dimension.name)


def test_merge_applies_scd1_and_scd2_changes_and_ignores_untracked_changes(
    spark, tmp_path
):
    run_load = partial(load, spark, tmp_path, PEOPLE_DIMENSION)
    run_load(
        MONDAY,
        (1, "A", "a", "x"),
        (2, None, "b", "x"),
        (3, "C", "c", "x"),
        (4, "D", "", "x"),
    )
    run_load(
        TUESDAY,
        (1, "B", "new", "y"),
        (2, "", "new", "y"),
        (4, "D", None, "x"),
        (0, "E", "", "x"),
    )
    dim_df = run_load(WEDNESDAY, (1, "A", "new", "z"), (2, "", "new", "z"))
    monday = MONDAY.date()
    tuesday = TUESDAY.date()
    wednesday = WEDNESDAY.date()
    assert collect_multiset(dim_df.drop("effective_from", "expires_at")) == to_multiset(
        [
            (1001, 1, "A", "a", "x", monday, tuesday, 0, MONDAY, TUESDAY, "crm"),
            (1002, 2, None, "new", "x", monday, None, 1, MONDAY, TUESDAY, "crm"),
            (1003, 3, "C", "c", "x", monday, None, 1, MONDAY, MONDAY, "crm"),
            (1004, 4, "D", None, "x", monday, None, 1, MONDAY, TUESDAY, "crm"),
            (1005, 0, "E", "", "x", tuesday, None, 1, TUESDAY, TUESDAY, "crm"),
            (
                1006,
                1,
                "B",
                "new",
                "y",
                tuesday,
                wednesday,
                0,
                TUESDAY,
                WEDNESDAY,
                "crm",
            ),
            (1007, 1, "A", "new", "z", wednesday, None, 1, WEDNESDAY, WEDNESDAY, "crm"),
        ]
    )


def test_scd2_change_detection_is_configurable(spark, tmp_path):
    dimension = Dimension(
        "people", "id", tracked=("city", "email"), null_is_empty=False, ignore_case=True
    )
    run_load = partial(load, spark, tmp_path, dimension)
    run_load(MONDAY, (1, "Béta", "a", "x"), (2, "C", "a", "x"), (3, "C", None, "x"))
    dim_df = run_load(
        TUESDAY, (1, "BÉTA", "a", "x"), (2, "C", "b", "x"), (3, "C", "", "x")
    )
    versions = [(1, "a", 1), (2, "a", 0), (2, "b", 1), (3, None, 0), (3, "", 1)]
    assert collect_multiset(dim_df, "id", "email", "is_current") == to_multiset(
        versions
    )


def test_source_collation_ignores_case_accents_and_trailing_spaces_when_versioning(
    spark, tmp_path
):
    equivalent = [
        ("Béta", "BETA  "),
        ("Tromsø", "TROMSO"),
        ("Hưng Yên", "hung yen"),
        (None, " "),
        ("e\u0301", "É"),
    ]
    different = [
        ("Beta", " Beta"),
        ("Beta", "Be-ta"),
        ("Beta", "Betas"),
        ("Beta", "Beta\t"),
        (None, "x"),
    ]
    run_load = partial(
        load, spark, tmp_path, replace(PEOPLE_DIMENSION, collation=SOURCE_COLLATION)
    )
    run_load(
        MONDAY,
        *(
            (n, before, "a", "x")
            for n, (before, _) in enumerate(equivalent + different)
        ),
    )
    dim_df = run_load(
        TUESDAY,
        *((n, after, "Á", "x") for n, (_, after) in enumerate(equivalent + different)),
    )
    expected = [(before, "Á", MONDAY) for before, _ in equivalent] + [
        (after, "Á", TUESDAY) for _, after in different
    ]
    assert collect_multiset(
        dim_df.filter("is_current = 1"), "city", "email", "effective_from"
    ) == to_multiset(expected)


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    cities_df = create_dataframe(
        spark,
        [("Łódź",), ("LODZ ",), ("Łódź",), ("Lody",), (None,), ("",)],
        "city string",
    )
    expected = [("Łódź", 2, "Łódź", 2), ("LODZ ", 1, "Łódź", 2), ("Lody", 1, "Lody", 1)]
    assert collect_multiset(
        with_canonical_spelling(cities_df, ("city",))
    ) == to_multiset([*expected, (None, 1, "", 2), ("", 1, "", 2)])


def test_address_assembly_keeps_unmatched_members_and_feeds_dimension_load(
    spark, tmp_path
):
    addresses = [
        (n, f"{n} Test Lane", None, "Centre", None, "000", n, None)
        for n in (1, 2, 3, 4)
    ]
    tables = {
        "address": addresses,
        "city": [(1, "Alpha", 1), (2, "", 9), (3, "Gamma", None)],
        "country": [(1, "North")],
    }
    source_dir = write_sources(
        tmp_path / "in",
        raw_customer=[{"customer_id": n, "address_id": n} for n in (2, 3, 4, 5)],
    )
    for name, rows in tables.items():
        create_dataframe(spark, rows, ADDRESS_TABLE_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/places/{name}.parquet"
        )
    addresses_df = run_address_assembly(
        spark, f"{tmp_path}/places", f"{tmp_path}/assembled", members_dir=source_dir
    )
    matched = [(kind, 1, 1, "Alpha", 1, "North", None) for kind in ("staff", "store")]
    unmatched = [(2, 2, "", 9, None, "country"), (3, 3, "Gamma", None, None, "country")]
    unmatched += [
        (4, 4, None, None, None, "city"),
        (5, None, None, None, None, "address"),
    ]
    columns = (
        "kind",
        "member_id",
        "city_id",
        "city",
        "country_id",
        "country",
        "broken_at",
    )
    assert collect_multiset(addresses_df, *columns) == to_multiset(
        matched + [("customer", *row) for row in unmatched]
    )
    options = {"only": ["dim_store"], "address_dir": f"{tmp_path}/assembled"}
    run_dimension_load(spark, source_dir, tmp_path / "out", MONDAY, MONDAY, **options)
    assert (
        Warehouse(spark, tmp_path / "out").read("dim_store").first().country == "North"
    )


def test_product_assembly_backfills_ids_on_existing_products(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in")
    warehouse = Warehouse(spark, tmp_path / "out")
    run_dimension_load(
        spark, source_dir, warehouse.folder, MONDAY, MONDAY, only=["dim_product"]
    )
    film = (1, "A Film", None, None, 7, 3, "2.00", None, "20.00", None, None)
    tables = {
        "film": [film],
        "language": [(7, "Plain")],
        "category": [(8, "Caper")],
        "film_category": [(1, 8)],
    }
    for name, rows in tables.items():
        create_dataframe(spark, rows, FILM_TABLE_SCHEMAS[name]).write.parquet(
            f"{source_dir}/{name}.parquet"
        )
    run_product_assembly(spark, source_dir, warehouse.folder, TUESDAY)
    assert warehouse.read("dim_product").select(
        "product_key", "language_id", "category_id"
    ).collect() == [(1001, 7, 8)]


@pytest.mark.parametrize(
    ("history", "counts"), [(FULL_HISTORY, [1, 2]), (LEAN_HISTORY, [2])]
)
def test_inventory_change_creates_product_version_only_with_full_history(
    spark, tmp_path, history, counts
):
    source_dir = write_sources(
        tmp_path / "in", inventory=[{}, {"inventory_id": 2, "last_update": MONDAY}]
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    for run_time in (MONDAY, TUESDAY):
        films_df = product_rows(Landing(spark, source_dir), shelved_before=run_time)
        merge_dimension(warehouse, history.product, films_df, run_time)
    assert (
        sorted(film.inventory_count for film in warehouse.read("dim_product").collect())
        == counts
    )


def test_replay_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_before
):
    with stop_before("dim_store", after_commits=1):
        load_dim_store(spark, awkward_dir, tmp_path)
    resumed_df = load_dim_store(spark, awkward_dir, tmp_path)
    assert_matches_sql(resumed_df, load_dim_store, awkward_dir)
    assert (
        load_dim_store(spark, awkward_dir, tmp_path).inputFiles()
        == resumed_df.inputFiles()
    )


def test_calendar_load_is_idempotent_and_reports_missing_dates(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "in",
        raw_rental=[{}, {"rental_id": 2, "rental_date": datetime(1999, 12, 31)}],
    )
    for _ in range(2):
        assert load_dim_date(spark, source_dir, tmp_path / "out").count() == 11_324
    metrics = dict(
        Warehouse(spark, tmp_path / "out")
        .load_log()
        .select("figure", "value")
        .collect()
    )
    assert metrics == {
        "days": "11323",
        "first_day": "2000-01-01",
        "last_day": "2030-12-31",
        "weekend_days": "3236",
        "special_days": "186",
        "missing_rental_days": "1",
    }


def test_extend_calendar_is_idempotent(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "in", raw_rental=[{"return_date": datetime(2005, 5, 30)}]
    )
    calendar = Warehouse(spark, tmp_path / "out").table("dim_date")
    calendar.overwrite(
        with_week_numbers(build_date_spine(spark, Period.month_of(date(2005, 6, 1))))
    )
    for expected_added in ([(20050530,), (20050531,)], []):
        extended_df = extend_calendar(
            calendar, Landing(spark, source_dir).rows("raw_rental")
        )
        assert (
            extended_df.count(),
            collect_multiset(extended_df.filter("added = 1"), "date_key"),
        ) == (32, to_multiset(expected_added))
