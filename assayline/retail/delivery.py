"""Delivery fact tables: actual vs. estimated delivery dates per order and per order and seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.dates import utc_date, utc_midnight, utc_month
from assayline.functions.money import money_sum
from assayline.functions.parsing import lower_trimmed
from assayline.operators.joins import lookup_join

SEVERE_DELAY_DAYS = 7

HAS_OUTCOME = "delivery_delta_days IS NOT NULL"
IS_LATE = "delivery_delta_days > 0"
IS_SEVERELY_LATE = f"delivery_delta_days > {SEVERE_DELAY_DAYS}"

# Conditions are evaluated in order; the first match determines the bucket.
STATUS_BUCKETS = {
    "not_delivered": "order_status <> 'delivered'",
    "delivery_timestamp_missing": "order_delivered_customer_ts IS NULL",
    "estimated_timestamp_missing": "order_estimated_delivery_ts IS NULL",
    "early": "delivery_delta_days < 0",
    "on_time": "delivery_delta_days = 0",
    "late_1_3_days": "delivery_delta_days <= 3",
    "late_4_7_days": f"delivery_delta_days <= {SEVERE_DELAY_DAYS}",
    "late_8_plus_days": IS_SEVERELY_LATE,
}

_LATER_MILESTONES = (
    "order_approved_ts",
    "order_delivered_carrier_ts",
    "order_delivered_customer_ts",
    "order_estimated_delivery_ts",
)
_OUTCOME_COLUMNS = (
    "is_delivered",
    "has_actual_delivery_ts",
    "has_estimated_delivery_ts",
    "delivery_delta_days",
    "purchase_to_delivery_days",
    "carrier_to_customer_days",
    "estimated_lead_time_days",
    "is_late",
    "delivery_status_bucket",
)


def _location_columns(prefix: str) -> list[str]:
    return [
        f"{prefix}_{field}"
        for field in ("zip_code_prefix", "city_std", "state", "lat", "lng")
    ]


def _days_between(start_col: str, end_col: str) -> Column:
    return F.datediff(utc_date(end_col), utc_date(start_col))


def delivery_outcomes(orders: DataFrame) -> DataFrame:
    """Compute each order's lead times and delay in UTC calendar days. Supports streaming input."""
    milestones = orders.select(
        "order_id",
        "customer_id",
        *alias_columns(
            order_status=lower_trimmed("order_status"),
            order_purchase_ts="order_purchase_timestamp",
            order_approved_ts="order_approved_at",
            order_delivered_carrier_ts="order_delivered_carrier_date",
            order_delivered_customer_ts="order_delivered_customer_date",
            order_estimated_delivery_ts="order_estimated_delivery_date",
        ),
    )
    purchase_col = "order_purchase_ts"
    carrier_col = "order_delivered_carrier_ts"
    delivered_col = "order_delivered_customer_ts"
    estimated_col = "order_estimated_delivery_ts"
    is_delivered = F.expr("order_status <=> 'delivered'")
    with_lead_times = milestones.select(
        "*",
        *alias_columns(
            is_delivered=is_delivered.cast("int"),
            has_actual_delivery_ts=f"int({delivered_col} IS NOT NULL)",
            has_estimated_delivery_ts=f"int({estimated_col} IS NOT NULL)",
            delivery_delta_days=F.when(
                is_delivered, _days_between(estimated_col, delivered_col)
            ),
            purchase_to_delivery_days=_days_between(purchase_col, delivered_col),
            carrier_to_customer_days=_days_between(carrier_col, delivered_col),
            estimated_lead_time_days=_days_between(purchase_col, estimated_col),
            order_purchase_date=utc_date(purchase_col),
            order_purchase_month=utc_midnight(utc_month(purchase_col)),
        ),
    )
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{name}'" for name, cond in STATUS_BUCKETS.items()
    )
    return with_lead_times.selectExpr(
        "*",
        f"int({IS_LATE}) AS is_late",
        f"CASE {when_clauses} END AS delivery_status_bucket",
    )


def build_deliveries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute delivery outcomes and enrich them with the columns of ``customers``."""
    return lookup_join(delivery_outcomes(orders), customers, "customer_id")


def delivery_order_fact(orders: DataFrame, customer_geo: DataFrame) -> DataFrame:
    """Return one row per order with its milestones, customer location and delivery outcome."""
    return build_deliveries(orders, customer_geo).selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_ts",
        *_LATER_MILESTONES,
        "customer_unique_id",
        *_location_columns("customer"),
        *_OUTCOME_COLUMNS,
        "order_purchase_date",
        "order_purchase_month",
    )


def build_order_seller_rollup(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate items by order and seller, and enrich them with the columns of ``sellers``.

    Groups with a null seller are dropped later by the table's rules.
    """
    item_totals = items.groupBy("order_id", "seller_id").agg(
        *alias_columns(
            item_count="count(*)",
            distinct_product_count="count(DISTINCT product_id)",
            order_seller_item_value=money_sum("price"),
            order_seller_freight_value=money_sum("freight_value"),
            max_shipping_limit_ts="max(shipping_limit_date)",
        )
    )
    return lookup_join(item_totals, sellers, "seller_id")


def build_shipments(rollup: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Inner join the seller rollup to deliveries, returning one row per order and seller."""
    return lookup_join(rollup, deliveries, "order_id", how="inner")


def build_shipment_fact(rollup: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Build the shipment fact table, including customer and seller locations."""
    return build_shipments(rollup, delivery_fact).selectExpr(
        "order_id",
        "customer_id",
        "seller_id",
        "order_status",
        "order_purchase_ts",
        "order_purchase_date",
        "order_purchase_month",
        *_LATER_MILESTONES,
        *_OUTCOME_COLUMNS,
        *_location_columns("customer"),
        *_location_columns("seller"),
        "item_count",
        "distinct_product_count",
        "order_seller_item_value",
        "order_seller_freight_value",
        "max_shipping_limit_ts",
    )
