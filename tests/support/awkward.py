"""Generate small synthetic tables with frequent boundary values, ties, nulls and orphaned foreign keys."""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

BOUNDARY_DATES = [
    datetime.fromisoformat(day)
    for day in """2000-01-01 2004-10-17 2005-01-01 2005-06-01 2005-07-01 2005-07-11 2005-07-18 2005-07-31 2005-07-31
    2005-08-01 2005-10-16 2006-01-01 2006-07-01 2006-12-02 2007-01-01""".split()
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(seconds=-1),
    timedelta(hours=13),
]
NAMES = [
    "Ana",
    "ANA",
    " ana ",
    "Émile",
    "éMILE",
    "Marvel",
    "de la VELa",
    "",
    "x" * 60,
    "Zoë",
    "Bo",
    "Cy",
]
LONG_EMAIL = "é" * 120 + "@c.test"
EMAILS = [
    None,
    None,
    "",
    " ",
    "a@b.example",
    "A@B.example ",
    "@b.example",
    "a@b.c",
    "vel@c.test",
    LONG_EMAIL,
]
PLACES = [None, "", "Alpha", "Alpha", "alpha", "Béta", "Béta", "🎞", "ｚ"]
CATEGORIES = [None, "", "Caper", "caper", "Noir", "Opéra", "A, B", "🎞", "ｚ"]
TEXTS = [
    None,
    "",
    " ",
    '"',
    'say "hi", twice\\',
    "two\nlines\r\nthree\r",
    "null",
    "\\N",
    "🎞" * 1100,
]
AMOUNTS = [
    "0.00",
    "0.01",
    "0.05",
    "-0.05",
    "-2.99",
    "2.99",
    "2.99",
    "4.99",
    "9.99",
    "999.99",
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every source table, satisfying only its constraints on nulls, ids and duplicates."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def pick_timestamp() -> datetime:
        return pick(*BOUNDARY_DATES) + pick(*TIME_OFFSETS)

    def pick_decimal(*values: str | None) -> Decimal | None:
        return (value := pick(*values)) and Decimal(value)

    def pick_foreign_key(count: int) -> int:
        """Return a skewed foreign key: hot key 1 for about a third of the rows, and occasionally an orphaned id."""
        return 1 if rng.random() < 1 / 3 else rng.randint(0, count)

    def make_nullable_array(make_element: Callable) -> list | None:
        if rng.random() < 0.1:
            return None
        return [
            None if rng.random() < 0.1 else make_element()
            for _ in range(rng.randint(0, 4))
        ]

    def make_snapshot_rows(
        key: str, count: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        return [{key: id_} | make_row() for id_ in range(count)]

    def make_landing_rows(
        key: str, count: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        rows = []
        for row in make_snapshot_rows(key, count, make_row):
            for _ in range(25 if row[key] == 1 else rng.randint(1, 4)):
                rows.append(row | {"extracted_at": pick_timestamp()})
                row = row | {
                    name: value
                    for name, value in make_row().items()
                    if rng.random() < 0.3
                }
        rng.shuffle(rows)
        rows = [row | {"raw_id": raw_id} for raw_id, row in enumerate(rows)]
        return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 5)

    def make_person() -> dict:
        return {
            "first_name": pick(*NAMES),
            "last_name": pick(*NAMES[:5]),
            "email": pick(*EMAILS, *(f"{rng.randint(0, 40)}@d.test" for _ in EMAILS)),
            "address_id": pick_foreign_key(15),
            "store_id": pick_foreign_key(5),
            "active": pick(True, False),
            "last_update": pick_timestamp(),
        }

    def make_rental() -> dict:
        start = pick_timestamp()
        duration = timedelta(
            days=pick(-2, 0, 2, 3, 4, 5, 6, 9, 40, 9500), hours=pick(0, 12)
        )
        return {
            "rental_date": start,
            "return_date": pick(None, start + duration, start + duration),
            "inventory_id": pick_foreign_key(40),
            "customer_id": pick_foreign_key(43),
            "staff_id": pick_foreign_key(12),
            "last_update": pick_timestamp(),
        }

    def make_payment() -> dict:
        return {
            "customer_id": pick_foreign_key(43),
            "staff_id": pick_foreign_key(12),
            "rental_id": None if rng.random() < 0.1 else pick_foreign_key(300),
            "amount": pick_decimal(*AMOUNTS),
            "payment_date": pick_timestamp(),
            "last_update": pick(None, pick_timestamp()),
        }

    def make_actor() -> dict:
        return {
            "actor_id": pick(None, *range(6)),
            "first_name": pick(None, *NAMES),
            "last_name": pick(None, *NAMES),
        }

    def make_film() -> dict:
        return {
            "title": pick("Twin", "Twin", "twin", "", "🎞 reel", "ｚ", "T" * 300),
            "description": pick(*TEXTS),
            "release_year": pick(None, 1999),
            "language": pick(None, "", "Plain", "Plain", "Unknown"),
            "rental_duration": pick(0, 3, 4, 5, 6),
            "rental_rate": pick_decimal("0.99", "2.99"),
            "length": pick(None, 90, 91),
            "replacement_cost": pick_decimal("9.99", "10.00"),
            "rating": pick(None, "", "PG", "pg", "Not rated yet", "Not rated at all"),
            "categories": make_nullable_array(lambda: pick(*CATEGORIES)),
            "actors": make_nullable_array(make_actor),
            "last_update": pick_timestamp(),
            "deleted_at": pick(None, None, None, pick_timestamp()),
        }

    def make_address() -> dict:
        return {
            "address": pick("", "1 Test Lane", "2 Test Lane"),
            "district": pick("", "Centre"),
            "postal_code": pick(None, "", "007"),
            "phone": pick("", "", "000-VEL", *(f"000-{n}" for n in range(9))),
            "city_id": pick_foreign_key(6),
            "city": pick(*PLACES),
            "country_id": pick(None, 1, 2),
            "country": pick(*PLACES),
        }

    def make_order() -> dict:
        return {
            "table_id": pick_foreign_key(25),
            "customer_id": pick(None, pick_foreign_key(43), pick_foreign_key(43)),
            "staff_id": pick_foreign_key(8),
            "ordered_at": pick_timestamp(),
            "status": pick(
                "processing",
                "cooking",
                "served",
                "completed",
                "completed",
                "cancelled",
                "Cooking",
            ),
            "invoice_id": pick(None, *range(5)),
            "cashier_id": pick(None, pick_foreign_key(12), pick_foreign_key(12)),
            "invoiced_at": pick(
                None, pick_timestamp(), pick_timestamp(), pick_timestamp()
            ),
            "discount_pct": pick_decimal(
                None, "0.00", "33.33", "100.00", "110.00", "-5.00"
            ),
            "pay_method": pick(
                None, "cash", "Cash", "transfer", "card", "e_wallet", "qr_code"
            ),
            "invoice_status": pick(
                None,
                "paid",
                "paid",
                "paid",
                "paid",
                "paid ",
                "unpaid",
                "refunded",
                "cancelled",
            ),
        }

    def make_order_line() -> dict:
        return {
            "order_id": pick_foreign_key(70),
            "item_id": pick_foreign_key(14),
            "quantity": pick(-1, 0, 1, 1, 2, 3),
            "unit_price": pick_decimal(
                "10000.00", "9999.99", "-10000.00", "0.01", "35500.55"
            ),
            "status": pick(
                "waiting",
                "waiting",
                "preparing",
                "done",
                "cancelled",
                "Cancelled",
                " waiting",
            ),
            "note": pick(None, "", "no salt"),
        }

    def make_menu_item() -> dict:
        return {
            "name": pick("Soup", "Rice", "", "  ", "\t"),
            "price": pick_decimal("100.00", "0.00", "-1.00"),
            "active": pick(True, True, False),
            "category_id": pick_foreign_key(7),
            "category_name": pick(*CATEGORIES[1:]),
            "category_active": pick(True, False),
            "recipe": make_nullable_array(
                lambda: {
                    "ingredient_code": pick(None, *"ABCaX"),
                    "quantity": pick_decimal(None, "0.125", "2"),
                }
            ),
        }

    def make_stock_line() -> dict:
        return {
            "doc_id": pick_foreign_key(30),
            "doc_type": pick("receipt", "receipt", "stocktake", "stocktake", "Receipt"),
            "doc_date": pick_timestamp(),
            "doc_status": pick("approved", "approved", "pending", "Approved"),
            "supplier_id": pick(None, 1, 2),
            "branch_id": pick(1, 2, 3),
            "ingredient_code": pick(*"AAABCaY"),
            "quantity": pick_decimal("0", "0.005", "-0.005", "12.345"),
            "unit_price": pick_decimal(None, "1.00", "3.00", "9999.99"),
        }

    return {
        "raw_rental": make_landing_rows("rental_id", 300, make_rental),
        "raw_payment": make_landing_rows("payment_id", 400, make_payment),
        "raw_customer": make_landing_rows(
            "customer_id",
            43,
            lambda: make_person() | {"last_update": pick(None, pick_timestamp())},
        ),
        "raw_staff": make_landing_rows("staff_id", 12, make_person),
        "raw_store": make_landing_rows(
            "store_id",
            5,
            lambda: {
                "manager_staff_id": pick_foreign_key(12),
                "address_id": pick_foreign_key(15),
                "last_update": pick_timestamp(),
            },
        ),
        "raw_film": make_landing_rows("film_id", 24, make_film),
        "inventory": make_snapshot_rows(
            "inventory_id",
            40,
            lambda: {
                "film_id": pick_foreign_key(24),
                "store_id": pick_foreign_key(5),
                "last_update": pick_timestamp(),
            },
        ),
        "address": make_snapshot_rows("address_id", 15, make_address),
        "raw_dining_order": make_landing_rows("order_id", 70, make_order),
        "dining_line": make_snapshot_rows("line_id", 300, make_order_line),
        "menu_item": make_snapshot_rows("item_id", 14, make_menu_item),
        "stock_line": make_snapshot_rows("line_id", 120, make_stock_line),
    }
