"""Invoices and billing reports. The source stores no totals, so they are recomputed from the order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    exists,
    expr,
    floor,
    isnull,
    lit,
    lower,
    to_date,
    when,
)

from tillhouse.functions.dates import Period
from tillhouse.functions.money import mean, to_money, zero_if_null, total
from tillhouse.operators.history import any_column_differs
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import LANDING_ORDER
from tillhouse.operators.ranking import top_n
from tillhouse.operators.timelines import with_adjacent_rows
from tillhouse.reports import REPORT_PERIOD
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse

# Enough scale to apply a two-decimal percentage discount to a two-decimal amount without rounding.
EXACT_DECIMAL_TYPE = "decimal(24,6)"
NET_PER_POINT = 10_000
INVOICE_COLUMNS = (
    "invoice_id",
    "cashier_id",
    "invoiced_at",
    "discount_pct",
    "pay_method",
    "invoice_status",
)

# Maps each revenue report column to the payment methods it sums.
PAYMENT_CHANNELS = {
    "cash": ["cash"],
    "transfer": ["transfer"],
    "card": ["card"],
    "online": ["e_wallet", "qr_code"],
}


def billed_lines(landing: Landing) -> DataFrame:
    return landing.rows("dining_line").filter("status != 'cancelled'")


def is_paid(period: Period | None = None) -> Column:
    """Check whether an order's invoice is paid and, if ``period`` is given, was issued within it."""
    paid = col("invoice_status") == "paid"
    return paid & period.holds("invoiced_at") if period else paid


def paid_orders(
    landing: Landing, *columns: str, period: Period | None = None
) -> DataFrame:
    return landing.latest(
        "raw_dining_order", "invoice_status", "invoiced_at", *columns
    ).filter(is_paid(period))


def with_guest_name(orders: DataFrame, landing: Landing) -> DataFrame:
    """Add ``customer_name``, which is null for unknown customers."""
    return lookup(
        orders,
        landing.names("raw_customer").toDF("customer_id", "customer_name"),
        "customer_id",
        "left",
    )


def with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``gross`` (0 for orders with no lines) and derive ``discount_amount`` and ``net`` from ``discount_pct``."""
    gross_by_order = lines.groupBy("order_id").agg(
        expr("sum(quantity * unit_price) AS gross")
    )
    return (
        lookup(orders, gross_by_order, "order_id", "left")
        .withColumn("gross", to_money(zero_if_null("gross")))
        .withColumn(
            "discount_amount",
            expr("gross * coalesce(discount_pct, 0.00) * 0.01").cast(
                EXACT_DECIMAL_TYPE
            ),
        )
        .withColumn("net", expr("gross - discount_amount").cast(EXACT_DECIMAL_TYPE))
    )


def _exact_sum(value: Column | str) -> Column:
    return F.sum(value).cast(EXACT_DECIMAL_TYPE)


def _order_history(
    landing: Landing, tracked_cols: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    """Return deduplicated order versions, with the prior version's ``tracked_cols`` in the ``previous`` struct."""
    versions = (
        landing.rows("raw_dining_order")
        .select("order_id", *LANDING_ORDER, *tracked_cols, *extra_cols)
        .distinct()
    )
    return with_adjacent_rows(versions, "order_id", LANDING_ORDER, tracked_cols)


def dining_invoice_register(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every invoice that has a known cashier, with its recomputed totals, table and customer."""
    landing = Landing(spark, source_dir)
    orders = landing.latest(
        "raw_dining_order", "table_id", "customer_id", *INVOICE_COLUMNS
    )
    invoices = with_totals(
        orders.filter("invoice_id IS NOT NULL"), billed_lines(landing)
    )
    invoices = lookup(
        invoices,
        landing.names("raw_staff").toDF("cashier_id", "cashier_name"),
        "cashier_id",
    )
    header_cols = (
        "order_id",
        "invoice_id",
        "invoiced_at",
        "table_id",
        "customer_name",
        "cashier_name",
    )
    register = with_guest_name(invoices, landing).select(
        *header_cols,
        "gross",
        "discount_pct",
        "discount_amount",
        "net",
        "pay_method",
        "invoice_status",
    )
    return Warehouse(spark, warehouse_dir).replace("dining_invoice", register)


def dining_revenue_by_day(
    spark: SparkSession,
    source_dir: str,
    *,
    period: Period = REPORT_PERIOD,
    branch_id: int | None = None,
) -> DataFrame:
    """Aggregate paid revenue by invoice date and payment channel, optionally filtered by the waiter's branch."""
    landing = Landing(spark, source_dir)
    orders = paid_orders(
        landing, "invoice_id", "discount_pct", "pay_method", "staff_id", period=period
    )
    if branch_id is not None:
        waiters = landing.latest("raw_staff", "store_id").filter(
            col("store_id") == branch_id
        )
        orders = lookup(orders, waiters, "staff_id")
    channel_totals = (
        _exact_sum(
            when(col("pay_method").isin(methods), col("net")).otherwise(0)
        ).alias(channel)
        for channel, methods in PAYMENT_CHANNELS.items()
    )
    return (
        with_totals(orders, billed_lines(landing))
        .groupBy(to_date("invoiced_at").alias("day"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("invoice_id").alias("invoice_count"),
            total("gross").alias("gross"),
            _exact_sum("discount_amount").alias("discount_amount"),
            _exact_sum("net").alias("net"),
            *channel_totals,
        )
    )


def dining_best_sellers(
    spark: SparkSession, source_dir: str, *, period: Period = REPORT_PERIOD, n: int = 10
) -> DataFrame:
    """Return the top ``n`` dishes by quantity sold on paid invoices, with their revenue before discounts."""
    landing = Landing(spark, source_dir)
    item_sales = (
        lookup(billed_lines(landing), paid_orders(landing, period=period), "order_id")
        .groupBy("item_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            total(expr("quantity * unit_price")).alias("revenue"),
            mean("unit_price").alias("avg_price"),
            count_distinct("order_id").alias("order_count"),
        )
        .join(landing.rows("menu_item"), "item_id")
    )
    return top_n(item_sales, n, desc("quantity"), "item_id").select(
        "item_id",
        "position",
        "name",
        "category_name",
        "quantity",
        "revenue",
        "avg_price",
        "order_count",
    )


def dining_customer_search(
    spark: SparkSession, source_dir: str, *, term: str = "vel"
) -> DataFrame:
    """Find customers whose name, phone or email contains ``term`` (ignoring case), with order count and paid spend."""
    landing = Landing(spark, source_dir)
    search_cols = ("full_name", "phone", "email")
    customers = landing.with_address(
        landing.names("raw_customer", "email", "address_id"), "phone"
    )
    matches = customers.filter(
        exists(array(*search_cols), lambda text: lower(text).contains(lower(lit(term))))
    )
    orders = landing.latest(
        "raw_dining_order", "customer_id", "discount_pct", "invoice_status"
    )
    spending = (
        with_totals(orders, billed_lines(landing))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            _exact_sum(when(is_paid(), col("net"))).alias("total_spent"),
        )
    )
    return (
        matches.select("customer_id", *search_cols)
        .join(spending, "customer_id", "left")
        .fillna({"order_count": 0})
    )


def dining_staff_performance(
    spark: SparkSession, source_dir: str, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return each staff member's all-time count of orders served and their paid revenue within ``period``."""
    landing = Landing(spark, source_dir)
    orders = landing.latest(
        "raw_dining_order", "staff_id", "discount_pct", "invoice_status", "invoiced_at"
    )
    paid_net = when(is_paid(period), col("net"))
    metrics = (
        with_totals(orders, billed_lines(landing))
        .groupBy("staff_id")
        .agg(
            count("*").alias("order_count"),
            count(paid_net).alias("invoice_count"),
            _exact_sum(paid_net).alias("revenue"),
            mean(paid_net).alias("avg_revenue"),
        )
    )
    return (
        landing.names("raw_staff")
        .join(metrics, "staff_id", "left")
        .fillna({"order_count": 0, "invoice_count": 0})
    )


def dining_loyalty_points(
    spark: SparkSession, source_dir: str, *, net_per_point: int = NET_PER_POINT
) -> DataFrame:
    """Sum loyalty points per customer, awarding ``floor(net / net_per_point)`` each time an invoice becomes paid.

    An invoice that is reopened and paid again earns points again. Refunds do not deduct points.
    """
    landing = Landing(spark, source_dir)
    versions = _order_history(
        landing, ("invoice_status",), "customer_id", "discount_pct"
    )
    paid_transitions = versions.filter(
        "invoice_status = 'paid' AND previous.invoice_status IS DISTINCT FROM 'paid'"
    )
    points = floor(col("net") / net_per_point).cast("bigint")
    return (
        with_totals(paid_transitions, billed_lines(landing))
        .groupBy("customer_id")
        .agg(count("*").alias("award_count"), F.sum(points).alias("points"))
        .join(landing.ids("raw_customer"), "customer_id")
    )


def dining_invoice_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every change to a paid invoice. Refunds are allowed; other edits and removals are not."""
    versions = _order_history(Landing(spark, source_dir), INVOICE_COLUMNS)
    changes = versions.filter("previous.invoice_status = 'paid'").filter(
        any_column_differs("previous", INVOICE_COLUMNS)
    )
    change_type = (
        when(isnull("invoice_id"), "removed")
        .when(col("invoice_status") == "refunded", "refund")
        .when(is_paid(), "edited")
        .otherwise("status_changed")
    )
    return changes.select(
        "order_id",
        "raw_id",
        "previous.invoice_id",
        "extracted_at",
        col("invoice_status").alias("new_status"),
        change_type.alias("verdict"),
        (change_type == "refund").alias("allowed"),
    )
