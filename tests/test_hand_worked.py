"""Test reports against rows and column types calculated by hand from seven sales. All names are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.compare import to_multiset
from tests.support.pool import run_cases
from tests.support.sources import write_sources
from tillhouse.catalogue import discover_jobs

# Single-character codes for common column types.
TYPE_CODES = {"i": "int", "l": "bigint", "s": "string", "d": "date"} | {
    str(n): f"decimal(18,{n})" for n in (1, 2, 3)
}

# (rental_id, rental_date, return_date, inventory_id, customer_id, staff_id, amount). Inventory item 1 is film 1
# (three-day rental) in store 1, item 2 is film 2 (five-day rental) in store 1, and item 3 is film 1 in store 2.
# Rentals 2 and 5 are therefore 2 and 1 days late, and the customers spend 12, 6 and 3.
RENTALS = [
    (1, datetime(2005, 6, 1), datetime(2005, 6, 3), 1, 1, 1, 2),
    (2, datetime(2005, 6, 1), datetime(2005, 6, 6), 1, 2, 1, 5),
    (3, datetime(2005, 6, 1), None, 2, 1, 2, 4),
    (4, datetime(2005, 7, 10), datetime(2005, 7, 15), 2, 3, 2, 3),
    (5, datetime(2005, 7, 10), datetime(2005, 7, 14), 3, 2, 1, 1),
    (6, datetime(2006, 2, 1), None, 1, 1, 1, 6),
    (7, datetime(2006, 2, 2), None, 1, 1, 1, None),
]
JUNE = 20050601
JULY = 20050710
FEB_1 = 20060201
FEB_2 = 20060202
LOAD_1 = date(2005, 1, 1)
LOAD_2 = date(2006, 1, 1)
DEFAULT_CUSTOMER_DETAILS = ("Ada Example", None, "1 Test Lane")

EXPECTED = {
    "film_rank_in_category": (
        "iilssli",
        (2005, 6, 1, "One", "Caper", 2, 1),
        (2005, 7, 1, "One", "Caper", 1, 2),
        (2005, 6, 2, "Two", None, 1, 1),
        (2005, 7, 2, "Two", None, 1, 1),
        (2006, 2, 1, "One", "Caper", 2, 1),
    ),
    "top_categories_by_revenue": (
        "si2l22",
        ("Caper", 1, 14, 5, 2.8, 66.67),
        (None, 2, 7, 2, 3.5, 33.33),
    ),
    "late_rate_by_duration": (
        "sll21i",
        ("short", 3, 2, 66.67, 1, 2),
        ("medium", 1, 0, 0, 0, 0),
    ),
    "store_yearly_growth": (
        "liss2l22",
        (1, 2005, "Alpha", "Northland", 14, 4, 14, None),
        (1, 2006, "Alpha", "Northland", 6, 2, -8, -57.14),
        (2, 2005, None, None, 1, 1, 1, None),
    ),
    "category_popularity": (
        "isll2i",
        (2005, "Caper", 2, 3, 8, 1),
        (2005, None, 2, 2, 7, 1),
        (2006, "Caper", 1, 2, 6, 1),
    ),
    "idle_films_by_store": (
        [
            "bigint",
            "bigint",
            "string",
            "string",
            "decimal(4,2)",
            "bigint",
            "date",
            "int",
        ],
        (1, 2, "Two", None, 2, 1, date(2005, 7, 10), 207),
        (2, 1, "One", "Caper", 2, 2, date(2005, 7, 10), 207),
        (2, 2, "Two", None, 2, 1, None, None),
    ),
    # The Gold threshold is 10.80 and the Silver threshold is 8.40.
    "class_monthly_revenue": (
        "siiill2222",
        ("Gold", 2005, 6, 2, 1, 2, 6, 3, 54.55, 6),
        ("Bronze", 2005, 6, 2, 1, 1, 5, 5, 45.45, 5),
        ("Bronze", 2005, 7, 3, 2, 2, 4, 2, 100, 4),
        ("Gold", 2006, 2, 1, 1, 2, 6, 3, 100, 6),
    ),
    "region_customer_rank": (
        "ssll22i",
        ("Northland", "Alpha", 2, 5, 15, 3, 1),
        ("Northland", "Beta", 1, 2, 6, 3, 2),
    ),
    "staff_share_of_branch": (
        "lislll22",
        (1, 2005, "Ada Example", 1, 3, 2, 8, 53.33),
        (2, 2005, "Ada Example", 1, 2, 2, 7, 46.67),
        (1, 2006, "Ada Example", 1, 2, 1, 6, 100),
    ),
    "unreturned_cost_at_risk": (
        "lsl22di2",
        (1, "Caper", 2, 40, 20, date(2006, 2, 1), 1, 50),
        (1, None, 1, 10, 10, date(2005, 6, 1), 246, 50),
    ),
    "store_monthly_arpu": (
        "liil2222",
        (1, 2005, 6, 2, 11, 5.5, None, 5.5),
        (1, 2005, 7, 1, 3, 3, -2.5, 3),
        (1, 2006, 2, 1, 6, 6, 3, 3),
        (2, 2005, 7, 1, 1, 1, None, 1),
    ),
    "store_churn_rate": ("lll2", (1, 3, 2, 66.67), (2, 1, 1, 100)),
    "store_monthly_growth": (
        "liil2222s",
        (1, 2005, 6, 3, 11, None, 11, None, "up"),
        (1, 2005, 7, 1, 3, 11, -8, -72.73, "down"),
        (1, 2006, 2, 2, 6, 3, 3, 100, "up"),
        (2, 2005, 7, 1, 1, None, 1, None, "up"),
    ),
    # The three paying customers fall into the first three deciles.
    "agg_by_customer": (
        "illsl2lll",
        (JUNE, 1, 1, "Gold", 2, 6, 0, 1, 0),
        (JUNE, 2, 1, "Silver", 1, 5, 1, 0, 2),
        (JULY, 3, 1, "Silver", 1, 3, 0, 0, 0),
        (JULY, 2, 2, "Silver", 1, 1, 1, 0, 1),
        (FEB_1, 1, 1, "Gold", 1, 6, 0, 1, 0),
        (FEB_2, 1, 1, "Gold", 1, 0, 0, 1, 0),
    ),
    "agg_by_product": (
        "illl22l",
        (JUNE, 1, 1, 2, 7, 3.5, 1),
        (JUNE, 2, 1, 1, 4, None, 0),
        (JULY, 2, 1, 1, 3, 5, 0),
        (JULY, 1, 2, 1, 1, 4, 1),
        (FEB_1, 1, 1, 1, 6, None, 0),
        (FEB_2, 1, 1, 1, 0, None, 0),
    ),
    "agg_by_store": (
        "ill2ll22",
        (JUNE, 1, 3, 11, 1, 1, 10, 5.5),
        (JULY, 1, 1, 3, 0, 0, 0, 3),
        (JULY, 2, 1, 1, 1, 0, 0, 1),
        (FEB_1, 1, 1, 6, 0, 1, 20, 6),
        (FEB_2, 1, 1, 0, 0, 1, 20, 0),
    ),
    "agg_by_staff": (
        "illl2l2",
        (JUNE, 1, 1, 2, 7, 2, 3.5),
        (JUNE, 2, 1, 1, 4, 1, 4),
        (JULY, 2, 1, 1, 3, 1, 3),
        (JULY, 1, 2, 1, 1, 1, 1),
        (FEB_1, 1, 1, 1, 6, 1, 6),
        (FEB_2, 1, 1, 1, 0, 1, 0),
    ),
    "agg_by_date_cumulative": (
        "iliil2l22",
        (JUNE, 1, 2005, 6, 3, 11, 1, 33.33, 11),
        (JULY, 1, 2005, 7, 1, 3, 0, 0, 14),
        (JULY, 2, 2005, 7, 1, 1, 1, 100, 1),
        (FEB_1, 1, 2006, 2, 1, 6, 0, 0, 6),
        (FEB_2, 1, 2006, 2, 1, 0, 0, 0, 6),
    ),
    "agg_by_category": (
        "islll222",
        (JUNE, "Caper", 1, 2, 2, 7, 3.5, 3.5),
        (JUNE, None, 1, 1, 1, 4, 4, 4),
        (JULY, None, 1, 1, 1, 3, 3, 3),
        (JULY, "Caper", 2, 1, 1, 1, 1, 1),
        (FEB_1, "Caper", 1, 1, 1, 6, 6, 6),
        (FEB_2, "Caper", 1, 1, 1, 0, 0, 0),
    ),
    "agg_by_region": (
        "issll222",
        (JUNE, "Alpha", "Northland", 1, 2, 6, 6, 50),
        (JUNE, "Beta", "Northland", 1, 1, 5, 5, 100),
        (JULY, "Alpha", "Northland", 1, 1, 3, 3, 50),
        (JULY, "Beta", "Northland", 1, 1, 1, 1, 100),
        (FEB_1, "Alpha", "Northland", 1, 1, 6, 6, 50),
        (FEB_2, "Alpha", "Northland", 1, 1, 0, 0, 50),
    ),
    # There are no payments as of the first load, and customer 2 changes address before the second.
    "load_dim_customer": (
        "llssssssddi",
        (
            1001,
            1,
            *DEFAULT_CUSTOMER_DETAILS,
            "Alpha",
            "Northland",
            "Gold",
            LOAD_1,
            None,
            1,
        ),
        (
            1002,
            2,
            *DEFAULT_CUSTOMER_DETAILS,
            "Alpha",
            "Northland",
            "Bronze",
            LOAD_1,
            LOAD_2,
            0,
        ),
        (
            1003,
            3,
            *DEFAULT_CUSTOMER_DETAILS,
            "Alpha",
            "Northland",
            "Bronze",
            LOAD_1,
            None,
            1,
        ),
        (
            1004,
            2,
            *DEFAULT_CUSTOMER_DETAILS,
            "Beta",
            "Northland",
            "Bronze",
            LOAD_2,
            None,
            1,
        ),
    ),
    # An order of 50,000 is paid, reopened, and paid again at half price.
    "dining_loyalty_points": ("lll", (1, 2, 7)),
    # Ten units are received. The order consumes 2 x 1.5 units at the same timestamp as the second stocktake.
    "stocktake_variance": (
        ["bigint", "bigint", "timestamp_ntz", "string", *["decimal(18,3)"] * 3],
        (2, 1, datetime(2005, 6, 1), "A", 9, 10, -1),
        (3, 1, datetime(2005, 6, 2), "A", 9, 7, 2),
    ),
}


def shop(source_dir) -> str:
    rental_columns = (
        "rental_id",
        "rental_date",
        "return_date",
        "inventory_id",
        "customer_id",
        "staff_id",
    )
    invoice = {"invoice_status": "paid", "invoiced_at": datetime(2005, 6, 2)}
    stocktake = {
        "doc_type": "stocktake",
        "doc_date": datetime(2005, 6, 1),
        "ingredient_code": "A",
        "quantity": Decimal(9),
    }
    return write_sources(
        source_dir,
        address=[{}, {"address_id": 2, "city": "Beta"}],
        raw_store=[{}, {"store_id": 2, "address_id": 9}],
        raw_staff=[{}, {"staff_id": 2}],
        raw_customer=[
            *({"customer_id": n} for n in (1, 2, 3)),
            {"customer_id": 2, "address_id": 2, "extracted_at": datetime(2005, 3, 1)},
        ],
        raw_film=[
            {"title": "One"},
            {
                "film_id": 2,
                "title": "Two",
                "categories": [],
                "rental_duration": 5,
                "replacement_cost": Decimal(10),
            },
        ],
        inventory=[
            {},
            {"inventory_id": 2, "film_id": 2},
            {"inventory_id": 3, "store_id": 2},
        ],
        raw_rental=[dict(zip(rental_columns, rental)) for rental in RENTALS],
        raw_payment=[
            {
                "payment_id": n,
                "rental_id": n,
                "customer_id": customer_id,
                "amount": Decimal(amount),
                "extracted_at": rental_date,
            }
            for n, rental_date, _, _, customer_id, _, amount in RENTALS
            if amount
        ],
        raw_dining_order=[
            invoice,
            {"invoice_status": "unpaid"},
            invoice | {"discount_pct": Decimal(50)},
        ],
        dining_line=[{"quantity": 2, "unit_price": Decimal(25_000), "status": "done"}],
        menu_item=[{"recipe": [{"ingredient_code": "A", "quantity": Decimal("1.5")}]}],
        stock_line=[
            stocktake
            | {
                "doc_type": "receipt",
                "doc_status": "approved",
                "quantity": Decimal(10),
            },
            stocktake | {"line_id": 2},
            stocktake | {"line_id": 3, "doc_date": datetime(2005, 6, 2)},
        ],
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    source_dir = shop(tmp_path_factory.mktemp("shop"))
    reports = discover_jobs()

    def check_report(name: str) -> None:
        result_df, (expected_types, *expected_rows) = (
            reports[name](spark, source_dir),
            EXPECTED[name],
        )
        assert [dtype for _, dtype in result_df.dtypes] == [
            TYPE_CODES.get(dtype, dtype) for dtype in expected_types
        ]
        actual_rows = (
            [float(value) if isinstance(value, Decimal) else value for value in row]
            for row in result_df.collect()
        )
        assert to_multiset(actual_rows) == to_multiset(expected_rows)

    yield from run_cases(request, check_report)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows_and_types(outcomes, name):
    outcomes[(name,)].result()


def test_source_reports_handle_orphaned_foreign_key(spark, tmp_path):
    """Rental 1 is just over thirty days older than the latest, and rental 4 references a missing inventory item."""
    actors = [
        {"actor_id": 1, "first_name": "émile", "last_name": "DE LA VELA"},
        {"actor_id": 2, "first_name": "Bo"},
    ]
    rental_values = [
        (1, 1, datetime(2005, 5, 2, 11)),
        (2, 1, datetime(2005, 5, 2, 12)),
        (3, 2, datetime(2005, 6, 1, 12)),
    ]
    rentals = [
        {"rental_id": n, "inventory_id": inventory_id, "rental_date": rental_date}
        for n, inventory_id, rental_date in rental_values
    ]
    source_dir = write_sources(
        tmp_path,
        raw_film=[
            {"actors": actors, "categories": ["Caper", "Noir"]},
            {"film_id": 2, "title": "Uncast"},
        ],
        inventory=[{}, {"inventory_id": 2, "film_id": 2}],
        raw_rental=[
            *rentals,
            {"rental_id": 4, "inventory_id": 9},
            {"rental_id": 5, "inventory_id": 2},
        ],
        raw_payment=[
            {"payment_id": n, "rental_id": n, "amount": Decimal(n)} for n in (1, 3, 4)
        ],
    )
    film_details = (
        "A Film",
        None,
        2,
        None,
        None,
        "émile DE LA VELA",
        "Émile De la vela",
    )
    expected = {
        "hot_films": [(2, 1, "Uncast", None, 2), (1, 2, "A Film", None, 1)],
        "sales_by_store": [(1, "Alpha,Northland", "Ada Example", 4)],
        "sales_by_film_category": [("Caper", 4), ("Noir", 1)],
        "film_list": [(1, "Caper", *film_details), (1, "Noir", *film_details)],
        "source_foreign_key_audit": [("raw_rental", 4, "inventory_id", "inventory", 9)],
    }
    assert {
        name: to_multiset(discover_jobs()[name](spark, source_dir).collect())
        for name in expected
    } == {name: to_multiset(rows) for name, rows in expected.items()}
