"""Marketplace output tables and their quality rules. Bronze tables are defined in the manifest."""

from assayline.functions.columns import sql_in_list
from assayline.functions.money import is_within_tolerance
from assayline.quality.rules import drop, fail, warn
from assayline.sources.warehouse import (
    GOLD,
    MODELS,
    QUALITY,
    SILVER,
    SUMMARY_STAMP,
    Partitioning,
    Table,
)

# Known values used by the marketplace's systems.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "unavailable",
    "canceled",
)
PERSONAS = ("VIP", "Core Customer", "Casual Buyer")

_FAIL_NULL_ORDER_ID = fail("order_id_not_null", "order_id IS NOT NULL")
_DROP_NULL_ORDER_ID = drop("order_id_not_null", "order_id IS NOT NULL")
_WARN_INVALID_STATUS = warn(
    "valid_order_status", sql_in_list("order_status", ORDER_STATUSES)
)
_WARN_NULL_CATEGORY = warn("category_not_null", "product_category_en IS NOT NULL")

PAYMENTS = Table(
    SILVER,
    "payments_clean",
    rules=(
        _FAIL_NULL_ORDER_ID,
        drop("value_non_negative", "payment_value >= 0"),
        warn("valid_payment_type", sql_in_list("payment_type", PAYMENT_TYPES)),
        warn("installments_non_negative", "payment_installments >= 0"),
    ),
)
ORDER_PAYMENTS = Table(
    SILVER,
    "payments_per_order",
    rules=(_FAIL_NULL_ORDER_ID, fail("total_non_negative", "total_payment_value >= 0")),
)
CATALOG = Table(
    SILVER,
    "product_catalog",
    rules=(drop("product_id_not_null", "product_id IS NOT NULL"), _WARN_NULL_CATEGORY),
)
ORDER_LINES = Table(
    SILVER,
    "order_item_revenue",
    rules=(
        _FAIL_NULL_ORDER_ID,
        drop("price_non_negative", "price >= 0"),
        drop("freight_non_negative", "freight_value >= 0"),
        _WARN_NULL_CATEGORY,
    ),
)
REVENUE_FACT = Table(
    SILVER,
    "order_revenue_fact",
    rules=(
        _FAIL_NULL_ORDER_ID,
        drop("revenue_non_negative", "revenue_total >= 0"),
        warn(
            "payment_reconciles_within_5_pct",
            is_within_tolerance("payment_reconciliation_delta", "revenue_total"),
        ),
        _WARN_INVALID_STATUS,
    ),
)

ZIP_LOOKUP = Table(
    SILVER,
    "geo_zip_lookup",
    rules=(
        drop("readable_zip_code", "zip_code_prefix IS NOT NULL"),
        warn("valid_state", "length(geo_state) = 2"),
    ),
)
CUSTOMER_GEO = Table(
    SILVER,
    "customer_geo",
    rules=(drop("customer_id_not_null", "customer_id IS NOT NULL"),),
)
SELLER_GEO = Table(
    SILVER, "seller_geo", rules=(drop("seller_id_not_null", "seller_id IS NOT NULL"),)
)
DELIVERY_FACT = Table(
    SILVER,
    "delivery_order_fact",
    rules=(
        _DROP_NULL_ORDER_ID,
        warn("customer_id_not_null", "customer_id IS NOT NULL"),
        _WARN_INVALID_STATUS,
    ),
)
SELLER_ROLLUP = Table(
    SILVER,
    "order_seller_rollup",
    rules=(_DROP_NULL_ORDER_ID, drop("seller_id_not_null", "seller_id IS NOT NULL")),
)
SHIPMENT_FACT = Table(
    SILVER,
    "delivery_order_seller_fact",
    rules=(_DROP_NULL_ORDER_ID, warn("seller_id_not_null", "seller_id IS NOT NULL")),
)

ORDER_TOTALS = Table(SILVER, "order_totals", rules=(_FAIL_NULL_ORDER_ID,))
RECENT_ORDERS = Table(
    SILVER,
    "recent_delivered_orders",
    rules=(fail("purchase_time_not_null", "order_purchase_timestamp IS NOT NULL"),),
)

# Drop orders with a null customer_unique_id before customer segmentation.
BUYER_RULES = (drop("order_has_person", "customer_unique_id IS NOT NULL"),)

SPEND_TIERS = Table(SILVER, "customer_spend_percentile")
VOLUME_TIERS = Table(
    SILVER,
    "customer_order_volume",
    rules=(fail("person_not_null", "customer_unique_id IS NOT NULL"),),
)
UNFILTERED_VOLUME = Table(
    SILVER, "customer_volume_unfiltered", rules=VOLUME_TIERS.rules
)

REVENUE_MONTHLY = Table(
    GOLD, "revenue_monthly", rules=(warn("revenue_non_negative", "total_revenue >= 0"),)
)
REVENUE_BY_CATEGORY = Table(
    GOLD, "revenue_by_category_month", rules=(_WARN_NULL_CATEGORY,)
)
REVENUE_BY_STATE = Table(
    GOLD,
    "revenue_by_state_month",
    rules=(warn("state_not_null", "customer_state IS NOT NULL"),),
)
REVENUE_BY_PAYMENT = Table(
    GOLD,
    "revenue_by_payment_month",
    rules=(warn("payment_type_not_null", "primary_payment_type IS NOT NULL"),),
)
REVENUE_SUMMARY = Table(GOLD, "revenue_summary", stamp=SUMMARY_STAMP)

DELIVERY_BY_STATE = Table(GOLD, "delivery_by_state_month")
DELIVERY_BY_SELLER_STATE = Table(GOLD, "delivery_by_seller_state_month")
DELIVERY_BY_CORRIDOR = Table(GOLD, "delivery_by_corridor_month")
DELIVERY_HOTSPOTS = Table(GOLD, "delivery_hotspots")
DELIVERY_SUMMARY = Table(GOLD, "delivery_summary", stamp=SUMMARY_STAMP)

CUSTOMER_PERSONAS = Table(
    GOLD,
    "customer_personas",
    rules=(fail("known_persona", sql_in_list("customer_persona", PERSONAS)),),
)
PERSONA_HISTORY = Table(GOLD, "customer_persona_history")

LIVE_CATEGORY_REVENUE = Table(
    GOLD,
    "live_revenue_by_category",
    key=("order_purchase_month", "product_category_en"),
    partitioning=Partitioning("year", "year(order_purchase_month)"),
)
LIVE_RECONCILIATION = Table(
    GOLD,
    "live_payment_reconciliation",
    key=("order_id",),
    partitioning=Partitioning("day", "first_seen"),
)
LIVE_LATE_DELIVERIES = Table(
    GOLD,
    "live_late_delivery_windows",
    key=("window_start", "customer_state"),
    partitioning=Partitioning("year", "year(window_start)"),
)

EXPECTATION_REPORT = Table(QUALITY, "retail_expectation_report", stamp=SUMMARY_STAMP)

LATE_RISK_MODEL = Table(MODELS, "late_delivery_risk", stamp=SUMMARY_STAMP)
LATE_RISK_DEFAULTS = Table(MODELS, "late_delivery_risk_defaults")
LATE_RISK_SELLERS = Table(MODELS, "late_delivery_seller_records")
LATE_RISK_STATES = Table(MODELS, "late_delivery_state_records")
LATE_RISK_QUALITY = Table(MODELS, "late_delivery_risk_quality", stamp=SUMMARY_STAMP)
LATE_RISK_SCORES = Table(GOLD, "late_delivery_risk")
