"""Source table definitions. Schemas are declared explicitly and never inferred from files."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceTable:
    """A source table definition. The first column is the table's ID.

    Landing tables (``raw_*``) are append-only: each sync adds a row per new or changed ID, with an ``extracted_at``
    timestamp and a ``raw_id`` shared only by exact duplicates. All other tables are snapshots with one row per ID.
    """

    name: str
    subsystem: str
    columns: str

    @property
    def key(self) -> str:
        return self.columns.split()[0]

    @property
    def is_landing(self) -> bool:
        return self.name.startswith("raw_")

    @property
    def entity(self) -> str:
        """The table's name in its source database."""
        return self.name.removeprefix("raw_")

    @property
    def schema(self) -> str:
        return (
            f"{self.columns}, extracted_at timestamp_ntz, raw_id bigint"
            if self.is_landing
            else self.columns
        )


SOURCE_TABLES = {
    table.name: table
    for table in (
        SourceTable(
            "raw_rental",
            "sales",
            """rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint,
            return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz""",
        ),
        SourceTable(
            "raw_payment",
            "sales",
            """payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2),
            payment_date timestamp_ntz, last_update timestamp_ntz""",
        ),
        SourceTable(
            "raw_customer",
            "crm",
            """customer_id bigint, store_id bigint, first_name string, last_name string, email string,
            address_id bigint, active boolean, create_date timestamp_ntz, last_update timestamp_ntz""",
        ),
        SourceTable(
            "address",
            "crm",
            """address_id bigint, address string, address2 string, district string, postal_code string,
            phone string, city_id bigint, city string, country_id bigint, country string,
            last_update timestamp_ntz""",
        ),
        SourceTable(
            "raw_staff",
            "hrm",
            """staff_id bigint, first_name string, last_name string, address_id bigint, email string,
            store_id bigint, active boolean, username string, last_update timestamp_ntz""",
        ),
        SourceTable(
            "raw_store",
            "hrm",
            "store_id bigint, manager_staff_id bigint, address_id bigint, last_update timestamp_ntz",
        ),
        SourceTable(
            "raw_film",
            "inventory",
            """film_id bigint, title string, description string, release_year int, language string,
            rental_duration int, rental_rate decimal(4,2), length int, replacement_cost decimal(5,2),
            rating string, special_features string, categories array<string>,
            actors array<struct<actor_id: bigint, first_name: string, last_name: string>>,
            last_update timestamp_ntz, deleted_at timestamp_ntz""",
        ),
        SourceTable(
            "inventory",
            "inventory",
            "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
        ),
        SourceTable(
            "raw_dining_order",
            "dining",
            """order_id bigint, table_id bigint, customer_id bigint, staff_id bigint, ordered_at timestamp_ntz,
            status string, note string, invoice_id bigint, cashier_id bigint, invoiced_at timestamp_ntz,
            discount_pct decimal(5,2), pay_method string, invoice_status string""",
        ),
        SourceTable(
            "dining_line",
            "dining",
            """line_id bigint, order_id bigint, item_id bigint, quantity int, unit_price decimal(12,2),
            status string, note string""",
        ),
        SourceTable(
            "menu_item",
            "dining",
            """item_id bigint, name string, price decimal(12,2), active boolean, category_id bigint,
            category_name string, category_active boolean,
            recipe array<struct<ingredient_code: string, quantity: decimal(10,3)>>""",
        ),
        SourceTable(
            "stock_line",
            "dining",
            """line_id bigint, doc_id bigint, doc_type string, doc_date timestamp_ntz, doc_status string,
            staff_id bigint, supplier_id bigint, branch_id bigint, ingredient_code string, unit string,
            quantity decimal(10,3), unit_price decimal(12,2)""",
        ),
    )
}

RENTAL_SUBSYSTEMS = ("sales", "crm", "inventory", "hrm")
RENTAL_TABLES = tuple(
    table for table in SOURCE_TABLES.values() if table.subsystem in RENTAL_SUBSYSTEMS
)
