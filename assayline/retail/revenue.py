"""Order-level and line-level revenue facts, built from payments, the catalogue and order lines.

Lines and payments are each aggregated to one row per order before they are joined to orders. This
prevents join fan-out and keeps an order of any size to a single row in those joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayline.functions.columns import alias_columns, sql_in_list
from assayline.functions.dates import utc_date
from assayline.functions.money import money_difference, money_sum
from assayline.functions.parsing import lower_trimmed, whole_number
from assayline.functions.stats import first_by
from assayline.operators.joins import lookup_join

UNKNOWN = "unknown"

# Orders in these statuses are excluded from recognised revenue.
UNRECOGNISED_STATUSES = ("canceled", "unavailable")

_ORDER_COLUMNS = ("customer_id", "order_status", "order_purchase_ts")
_PAYMENT_COLUMNS = (
    "total_payment_value",
    "n_payments",
    "installments_max",
    "payment_type_mix",
    "primary_payment_type",
)
_CUSTOMER_COLUMNS = ("customer_unique_id", "customer_state", "customer_city_std")
_CALENDAR_COLUMNS = (
    "order_purchase_date",
    "order_purchase_month",
    "order_purchase_year",
)


def normalise_payments(payments: DataFrame) -> DataFrame:
    """Trim and lowercase the payment type. The table's quality rules drop refunds later."""
    return payments.select(
        "order_id",
        "payment_sequential",
        lower_trimmed("payment_type").alias("payment_type"),
        "payment_installments",
        "payment_value",
    )


def aggregate_payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate cleaned payments per order. The largest payment determines the primary type."""
    return payments.groupBy("order_id").agg(
        *alias_columns(
            total_payment_value=money_sum("payment_value"),
            n_payments="count(*)",
            installments_max="max(payment_installments)",
            payment_type_mix="array_join(sort_array(collect_set(payment_type)), ',')",
            primary_payment_type=first_by(
                "payment_type", "-payment_value", "payment_type IS NULL"
            ),
        )
    )


def build_product_catalog(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add each product's English category, falling back to the original name, then 'unknown'."""
    return lookup_join(products, translations, "product_category_name").selectExpr(
        "product_id",
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        f"coalesce(product_category_name_english, product_category_name, '{UNKNOWN}')"
        " AS product_category_en",
    )


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the product category, defaulting to 'unknown' for products not in the catalogue."""
    categories = catalog.select("product_id", "product_category_en")
    return lookup_join(df, categories, "product_id").fillna(
        UNKNOWN, "product_category_en"
    )


def compute_line_revenue(
    items: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Compute line revenue as price plus freight, adding the category if ``catalog`` is given.

    The table's quality rules later drop lines with a null or negative amount.
    """
    category_columns = []
    if catalog is not None:
        items = with_category(items, catalog)
        category_columns = ["product_category_en"]
    return items.select(
        "order_id",
        whole_number("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        *category_columns,
        *alias_columns(item_total_revenue="price + freight_value"),
    )


def items_per_order(lines: DataFrame) -> DataFrame:
    """Aggregate valid lines per order into item count, gross revenue, freight and total revenue."""
    return lines.groupBy("order_id").agg(
        *alias_columns(
            n_items="count(*)",
            gross_revenue=money_sum("price"),
            freight_total=money_sum("freight_value"),
            revenue_total=money_sum("item_total_revenue"),
        )
    )


def build_order_headers(orders: DataFrame) -> DataFrame:
    """Return orders with a normalised status, purchase date parts and revenue recognition flag."""
    headers = orders.select(
        "order_id",
        "customer_id",
        *alias_columns(
            order_status=lower_trimmed("order_status"),
            order_purchase_ts="order_purchase_timestamp",
            order_purchase_date=utc_date("order_purchase_timestamp"),
        ),
    )
    return headers.selectExpr(
        "*",
        "trunc(order_purchase_date, 'month') AS order_purchase_month",
        "year(order_purchase_date) AS order_purchase_year",
        f"IF({sql_in_list('order_status', UNRECOGNISED_STATUSES)}, 0, 1) AS is_revenue_recognised",
    )


def order_revenue_fact(
    orders: DataFrame,
    lines: DataFrame,
    order_payments: DataFrame,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Build the revenue fact with one row per order that has lines.

    Orphaned payments and lines are excluded. Without ``customers``, the customer columns are null.
    """
    totals = items_per_order(lines)
    orders_with_totals = build_order_headers(orders).join(totals, "order_id")
    leading_columns = ["order_id", *_ORDER_COLUMNS, *totals.columns[1:]]
    return _select_fact_columns(
        _join_payments_and_customers(orders_with_totals, order_payments, customers),
        leading_columns,
        "revenue_total",
    )


def build_line_revenue_fact(
    orders: DataFrame,
    lines: DataFrame,
    order_payments: DataFrame,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per line of a known order, repeating order-level values on each line."""
    enriched_orders = _join_payments_and_customers(
        build_order_headers(orders), order_payments, customers
    )
    enriched_lines = lookup_join(lines, enriched_orders, "order_id", how="inner")
    return _select_fact_columns(
        enriched_lines, [*lines.columns, *_ORDER_COLUMNS], "item_total_revenue"
    )


def _join_payments_and_customers(
    orders: DataFrame, order_payments: DataFrame, customers: DataFrame | None
) -> DataFrame:
    joined = orders.join(order_payments, "order_id", "left")
    if customers is None:
        return joined.selectExpr(
            "*", *(f"string(NULL) AS {name}" for name in _CUSTOMER_COLUMNS)
        )
    return lookup_join(joined, customers, "customer_id")


def _select_fact_columns(
    df: DataFrame, leading_columns: list[str], revenue_column: str
) -> DataFrame:
    payment_delta = money_difference(revenue_column, "coalesce(total_payment_value, 0)")
    return df.withColumn("payment_reconciliation_delta", payment_delta).selectExpr(
        *leading_columns,
        *_PAYMENT_COLUMNS,
        *_CUSTOMER_COLUMNS,
        *_CALENDAR_COLUMNS,
        "payment_reconciliation_delta",
        "is_revenue_recognised",
    )
