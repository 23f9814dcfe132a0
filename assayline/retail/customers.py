"""Customer segmentation based on the last twelve months of delivered orders.

Customers are identified by ``customer_unique_id``, since every checkout creates a new
``customer_id``. Per-customer metrics use aggregates rather than windows, so map-side aggregation
limits skew from resellers with millions of orders. When ``snapshot_cols`` are given, each snapshot
is segmented independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.dates import utc_date, utc_midnight
from assayline.functions.money import money_sum
from assayline.operators.joins import lookup_join
from assayline.operators.lineage import materialize
from assayline.operators.ranking import with_percent_rank

CUSTOMER_KEY = "customer_unique_id"
RECENT_MONTHS = 12
IS_DELIVERED = "lower(order_status) = 'delivered'"

# Inclusive lower bounds: spend percentile for value tiers, order count for volume tiers.
VALUE_TIER_THRESHOLDS = {"Medium": 0.40, "High": 0.85}
VOLUME_TIER_THRESHOLDS = {"Medium": 2, "High": 7}


def order_totals(items: DataFrame) -> DataFrame:
    """Compute the total price of each order, including freight and credit lines."""
    return items.groupBy("order_id").agg(
        money_sum("price + freight_value").alias("total_price")
    )


def get_recent_delivered_orders(
    orders: DataFrame,
    order_totals: DataFrame,
    customers: DataFrame,
    months: int = RECENT_MONTHS,
) -> DataFrame:
    """Return delivered orders within ``months`` of the latest one, with total and customer key."""
    delivered_orders = orders.filter(IS_DELIVERED)
    latest_purchase_ts = delivered_orders.agg(
        F.max("order_purchase_timestamp")
    ).scalar()
    window_start = utc_midnight(F.add_months(utc_date("anchor_date"), -months))
    recent_orders = delivered_orders.withColumn(
        "anchor_date", latest_purchase_ts
    ).filter(F.col("order_purchase_timestamp") >= window_start)
    return lookup_join(
        recent_orders.join(order_totals, "order_id", "left"), customers, "customer_id"
    ).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "anchor_date",
        "total_price",
        CUSTOMER_KEY,
    )


def aggregate_customer_activity(
    recent_orders: DataFrame, *snapshot_cols: str
) -> DataFrame:
    """Aggregate total spend and order count per customer."""
    return recent_orders.groupBy(*snapshot_cols, CUSTOMER_KEY).agg(
        *alias_columns(
            total_price_unique_cust=money_sum("total_price"), order_volume="count(*)"
        )
    )


def with_value_tier(customer_activity: DataFrame, *snapshot_cols: str) -> DataFrame:
    """Add each customer's exact spend percentile and the corresponding value tier."""
    ranked = with_percent_rank(
        materialize(customer_activity),
        "total_price_unique_cust",
        "spend_percentile",
        *snapshot_cols,
    )
    return ranked.select(
        "*",
        *alias_columns(
            spend_percentile_100="spend_percentile * 100",
            value_segment=_assign_tier("spend_percentile", VALUE_TIER_THRESHOLDS),
        ),
    )


def with_volume_tier(customer_activity: DataFrame) -> DataFrame:
    """Add each customer's volume tier, based on order count."""
    return customer_activity.withColumn(
        "volume_segment", _assign_tier("order_volume", VOLUME_TIER_THRESHOLDS)
    )


def _assign_tier(measure_col: str, thresholds: dict[str, float]) -> Column:
    when_clauses = " ".join(
        f"WHEN {measure_col} >= {threshold} THEN '{tier}'"
        for tier, threshold in reversed(thresholds.items())
    )
    return F.expr(f"CASE {when_clauses} ELSE 'Low' END")


def build_spend_tiers(recent_orders: DataFrame) -> DataFrame:
    """Return one row per customer with spend, spend percentile and value tier."""
    return with_value_tier(
        aggregate_customer_activity(recent_orders).drop("order_volume")
    )


def build_volume_tiers(recent_orders: DataFrame) -> DataFrame:
    """Return one row per customer with order count and volume tier."""
    return with_volume_tier(
        aggregate_customer_activity(recent_orders).drop("total_price_unique_cust")
    )


def build_customer_tiers(recent_orders: DataFrame, *snapshot_cols: str) -> DataFrame:
    """Return the columns of both ``build_spend_tiers`` and ``build_volume_tiers`` without a join."""
    return with_volume_tier(
        with_value_tier(
            aggregate_customer_activity(recent_orders, *snapshot_cols), *snapshot_cols
        )
    )


def assign_personas(tiers: DataFrame, *snapshot_cols: str) -> DataFrame:
    """Assign each customer a persona based on their value and volume tiers."""
    persona_expr = """
        CASE WHEN value_segment = 'High' THEN 'VIP'
             WHEN volume_segment = 'High' THEN 'Core Customer'
             WHEN volume_segment = 'Medium' AND value_segment = 'Medium' THEN 'Core Customer'
             ELSE 'Casual Buyer'
        END"""
    return tiers.selectExpr(
        *snapshot_cols,
        CUSTOMER_KEY,
        "total_price_unique_cust",
        "spend_percentile",
        "spend_percentile_100",
        "value_segment",
        "order_volume",
        "volume_segment",
        f"{persona_expr} AS customer_persona",
    )
