"""Test hand-calculated cases and code paths that the default parameters don't cover."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.compare import to_multiset, collect_multiset
from tests.support.sources import create_dataframe, write_sources
from tillhouse.dining.billing import dining_revenue_by_day
from tillhouse.dining.service import add_dishes, soft_delete_categories
from tillhouse.dining.stock import stock_expected
from tillhouse.functions.dates import Period
from tillhouse.model.facts import (
    get_rentals_with_payments,
    with_date_keys,
    with_lateness,
)
from tillhouse.reports.accounts import customer_balance, rewards_report
from tillhouse.reports.counter import late_returns_in_week
from tillhouse.reports.shelves import inventory_holders
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    """Write three-day rentals: 1 is on time and paid twice, 2 is unreturned and unpaid, and 3 is seven days late."""
    paid_invoice = {
        "invoice_status": "paid",
        "invoiced_at": datetime(2005, 6, 1, 20),
        "pay_method": "qr_code",
    }
    stock_receipt = {
        "doc_type": "receipt",
        "doc_status": "approved",
        "quantity": Decimal(5),
    }
    return write_sources(
        tmp_path_factory.mktemp("sources"),
        raw_staff=[{}, {"staff_id": 2, "store_id": 2}],
        inventory=[
            {},
            {"inventory_id": 2},
            {"inventory_id": 3},
            {"inventory_id": 4, "store_id": 2},
        ],
        raw_rental=[
            {"return_date": datetime(2005, 6, 4, 23, 59)},
            {"rental_id": 2, "inventory_id": 2},
            {"rental_id": 3, "return_date": datetime(2005, 6, 11)},
        ],
        raw_payment=[
            {},
            {"payment_id": 2, "payment_date": datetime(2005, 5, 31)},
            {"payment_id": 3, "rental_id": 3},
        ],
        raw_dining_order=[
            {"status": "cooking", "discount_pct": Decimal(10), **paid_invoice},
            {"order_id": 2, "staff_id": 2, "status": "completed", **paid_invoice},
        ],
        dining_line=[
            {
                "quantity": 2,
                "unit_price": Decimal(100),
                "status": "waiting",
                "note": "no salt",
            },
            {
                "line_id": 2,
                "quantity": 1,
                "unit_price": Decimal(999),
                "status": "cancelled",
            },
            {
                "line_id": 3,
                "order_id": 2,
                "quantity": 1,
                "unit_price": Decimal(7),
                "status": "done",
            },
        ],
        menu_item=[
            {
                "price": Decimal(120),
                "category_active": True,
                "recipe": [{"ingredient_code": "A", "quantity": 1}],
            },
            {"item_id": 2, "price": Decimal(50), "category_active": True},
            {
                "item_id": 3,
                "price": Decimal(9),
                "active": False,
                "category_id": 2,
                "category_active": True,
            },
        ],
        stock_line=[
            {"ingredient_code": "A", **stock_receipt},
            {"line_id": 2, "ingredient_code": "B", "branch_id": 2, **stock_receipt},
        ],
    )


def test_unpaid_and_unreturned_rentals(spark, sources):
    landing = Landing(spark, sources)
    rentals_df = with_date_keys(get_rentals_with_payments(landing)).selectExpr(
        "*", "3 AS rental_duration"
    )
    assert collect_multiset(
        with_lateness(rentals_df),
        "rental_id",
        "amount",
        "payment_date_key",
        "late_days",
        "is_late",
    ) == to_multiset(
        [(1, 2, 20050531, 0, 0), (2, 0, -1, None, 0), (3, 1, 20050601, 7, 1)]
    )
    assert collect_multiset(
        with_lateness(rentals_df, unreturned_late_days=0), "late_days"
    ) == to_multiset([(0,), (0,), (7,)])
    assert collect_multiset(
        get_rentals_with_payments(landing, keep_unpaid=False), "rental_id"
    ) == to_multiset([(1,), (3,)])


def test_balance_charges_replacement_only_when_enabled(spark, sources):
    assert customer_balance(spark, sources).collect() == [(1, 6, 7, 3, 10)]
    assert customer_balance(spark, sources, charge_replacement=True).collect() == [
        (1, 6, 27, 3, 30)
    ]
    assert customer_balance(spark, sources, as_of=datetime(2005, 5, 31)).collect() == [
        (1, 0, 0, 1, -1)
    ]


def test_rewards_require_exceeding_both_minimums(spark, sources):
    july_end = date(2005, 7, 31)
    rewards_df = rewards_report(
        spark, sources, as_of=july_end, min_purchases=1, min_amount=Decimal("1.99")
    )
    assert collect_multiset(
        rewards_df, "customer_id", "payment_count", "rewardee_count"
    ) == to_multiset([(1, 2, 1)])
    assert rewards_report(
        spark, sources, as_of=july_end, min_purchases=1, min_amount=Decimal(2)
    ).isEmpty()


@pytest.mark.parametrize("minimum", [{"min_purchases": 0}, {"min_amount": Decimal(0)}])
def test_rewards_report_rejects_zero_minimum(spark, sources, minimum):
    with pytest.raises(ValueError, match="above zero"):
        rewards_report(spark, sources, **minimum)


def test_period_includes_entire_end_date(spark, sources):
    late_returns_df = late_returns_in_week(
        spark, sources, period=Period(date(2005, 5, 26), date(2005, 6, 1))
    )
    assert collect_multiset(
        late_returns_df, "rental_id", "days_held", "late_days"
    ) == to_multiset([(3, 10, 7)])


def test_inventory_holders_filters_by_film_and_store(spark, sources):
    inventory_df = inventory_holders(spark, sources, film_id=1, store_id=1).select(
        "inventory_id", "in_stock", "held_by"
    )
    assert collect_multiset(inventory_df) == to_multiset(
        [(1, True, None), (2, False, 1), (3, True, None)]
    )


def test_restaurant_reports_filter_by_branch(spark, sources):
    revenue_df = dining_revenue_by_day(spark, sources, branch_id=1)
    assert collect_multiset(revenue_df, "gross", "net", "online") == to_multiset(
        [(200, 180, 180)]
    )
    assert stock_expected(spark, sources, branch_id=1).collect() == [("A", 1, 5, 3, 2)]


def test_soft_delete_processes_only_requested_categories(spark, sources):
    outcomes_df = soft_delete_categories(
        Landing(spark, sources).rows("menu_item"),
        create_dataframe(spark, [(2,)], "category_id int"),
    )
    assert collect_multiset(
        outcomes_df, "category_id", "outcome", "active_after"
    ) == to_multiset([(2, "deactivated", False)])


@pytest.mark.parametrize("batch_size", [2, 5])
def test_add_dishes_result_is_independent_of_batch_size(
    spark, sources, tmp_path, batch_size
):
    landing = Landing(spark, sources)
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("dining_line", landing.rows("dining_line"))
    requests = [
        (10, 1, 2, 1),
        (11, 1, 1, 3),
        (12, 2, 1, 1),
        (13, 1, 3, 1),
        (14, 1, 2, 4),
    ]
    schema = "line_id int, order_id int, item_id int, quantity int"
    offsets = list(range(0, len(requests), batch_size))
    for offset in [*offsets, offsets[-1]]:
        add_dishes(
            warehouse,
            create_dataframe(spark, requests[offset : offset + batch_size], schema),
            landing,
            batch=offset,
        )
    assert collect_multiset(warehouse.read("dining_line")) == to_multiset(
        [
            (1, 1, 1, 5, 100, "waiting", "no salt"),
            (2, 1, 1, 1, 999, "cancelled", None),
            (3, 2, 1, 1, 7, "done", None),
            (10, 1, 2, 5, 50, "waiting", None),
        ]
    )


def test_add_dishes_returns_stored_outcomes_for_replayed_batch(
    spark, sources, tmp_path, stop_before
):
    landing = Landing(spark, sources)
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("dining_line", landing.rows("dining_line"))
    requests_df = create_dataframe(
        spark,
        [(11, 1, 1, 3), (12, 2, 1, 1)],
        "line_id int, order_id int, item_id int, quantity int",
    )
    with stop_before("dining_line"):
        add_dishes(warehouse, requests_df, landing, batch=1)
    for _ in range(2):
        outcomes_df = add_dishes(warehouse, requests_df, landing, batch=1)
        assert collect_multiset(
            outcomes_df, "order_id", "outcome", "quantity"
        ) == to_multiset([(1, "merged", 5), (2, "bad_order", None)])
    assert warehouse.read("dining_line").filter("line_id = 1").first().quantity == 5
