"""Test calling the stock and balance routines from SQL."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import write_sources
from tillhouse.reports.routines import query_sources

NOON = datetime(2005, 6, 1, 12)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a session with the SQL routines registered.

    Inventory item 1 was returned two days late, item 2 has two open rentals, and item 3 was never rented.
    """
    source_dir = write_sources(
        tmp_path_factory.mktemp("shop"),
        inventory=[
            {},
            {"inventory_id": 2},
            {"inventory_id": 3},
            {"inventory_id": 4, "store_id": 2},
        ],
        raw_rental=[
            {},
            {"return_date": datetime(2005, 6, 6)},
            {"rental_id": 2, "inventory_id": 2, "customer_id": 7},
            {"rental_id": 3, "inventory_id": 2, "customer_id": 5},
        ],
        raw_payment=[
            {"rental_id": None, "payment_date": NOON + timedelta(microseconds=1)}
        ],
    )
    session = spark.newSession()
    query_sources(session, source_dir, "SELECT 1")
    return session


def test_stock_table_functions_accept_literal_and_column_arguments(shop):
    assert collect_multiset(
        shop.sql("SELECT * FROM film_in_stock(1, 1)")
    ) == to_multiset([(1, 2), (3, 2)])
    not_in_stock_df = shop.sql(
        "SELECT id, o.* FROM range(1, 4) LEFT JOIN LATERAL film_not_in_stock(1, id) o"
    )
    assert collect_multiset(not_in_stock_df) == to_multiset(
        [(1, 2, 1), (2, None, None), (3, None, None)]
    )


def test_scalar_functions_handle_known_unknown_and_null_ids(shop):
    function_calls = f"inventory_in_stock(id), inventory_held_by_customer(id), customer_balance(id, '{NOON}')"
    result_df = shop.sql(
        f"SELECT id, {function_calls} FROM VALUES (1), (2), (7), (99), (null) AS t(id)"
    )
    expected = [
        (1, True, None, 4),
        (2, False, 5, 0),
        (7, True, None, 2),
        (99, True, None, 0),
        (None, True, None, 0),
    ]
    assert collect_multiset(result_df) == to_multiset(expected)
    assert shop.sql(
        "SELECT customer_balance(1, DATE '2005-06-01'), customer_balance(1, '2030')"
    ).first() == (0, 3)


def test_high_volume_customer_balance_uses_equi_joins_without_python_udfs(
    spark, tmp_path
):
    rng = random.Random(0)
    units_us = (
        1,
        10**6,
        60 * 10**6,
        3600 * 10**6,
        86_400 * 10**6,
        365 * 86_400 * 10**6,
    )
    offsets = (
        sum(rng.choice((-1, 0, 0, 1)) * unit for unit in units_us) for _ in range(300)
    )
    payment_values = [
        (
            datetime(2005, 1, 1) + timedelta(microseconds=offset),
            Decimal(rng.randrange(99)),
        )
        for offset in offsets
    ]
    payments = [
        {"payment_id": n, "payment_date": paid_at, "amount": amount}
        for n, (paid_at, amount) in enumerate(payment_values)
    ]
    statement = (
        "SELECT payment_date, customer_balance(customer_id, payment_date) FROM payment"
    )
    result_df = query_sources(
        spark.newSession(), write_sources(tmp_path, raw_payment=payments), statement
    )
    assert collect_multiset(result_df) == to_multiset(
        (as_of, -sum(amount for paid_at, amount in payment_values if paid_at <= as_of))
        for as_of, _ in payment_values
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("NestedLoop", "Cartesian", "Python")
        if operator in plan
    ]


def test_only_high_volume_customers_are_aggregated_at_every_time_grain(spark, tmp_path):
    rng = random.Random(1)
    units_us = (
        1,
        10**6,
        60 * 10**6,
        3600 * 10**6,
        86_400 * 10**6,
        365 * 86_400 * 10**6,
    )
    customer_ids = [1] * 600 + [2] * 40
    timestamps = [
        NOON
        + timedelta(
            microseconds=sum(rng.choice((-1, 0, 1)) * unit for unit in units_us)
        )
        for _ in customer_ids
    ]
    payment_values = list(zip(customer_ids, timestamps))
    payments = [
        {"payment_id": n, "customer_id": customer_id, "payment_date": paid_at}
        for n, (customer_id, paid_at) in enumerate(payment_values)
    ]
    statement = "SELECT customer_id, payment_date, customer_balance(customer_id, payment_date) FROM payment"
    result_df = query_sources(
        spark.newSession(), write_sources(tmp_path, raw_payment=payments), statement
    )
    assert collect_multiset(result_df) == to_multiset(
        (
            customer_id,
            as_of,
            -sum(
                payer_id == customer_id and paid_at <= as_of
                for payer_id, paid_at in payment_values
            ),
        )
        for customer_id, as_of in payment_values
    )
    sums_df = result_df.sparkSession.table("routine_sums")
    assert sums_df.filter("customer_id = 2").count() == len(set(payment_values[600:]))
    assert sums_df.filter("customer_id = 1").select("level").distinct().count() == 6
