"""Delivery performance by state, corridor, seller and distance, and review scores by delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import Expression, alias_columns
from assayline.functions.geo import great_circle_km
from assayline.functions.stats import lower_median, share_where
from assayline.operators.joins import null_safe_join
from assayline.operators.lineage import materialize
from assayline.operators.ranking import dense_rank_within, with_dense_rank
from assayline.retail.delivery import HAS_OUTCOME, IS_LATE, IS_SEVERELY_LATE
from assayline.retail.revenue import UNKNOWN
from assayline.retail.revenue_marts import MONTH

DISTANCE_BAND_KM = 250
LAST_BAND_START_KM = 2000
LOW_SCORE_THRESHOLD = 2

# Input columns shared by both monthly shipment marts; each also needs additional columns.
SHIPMENT_COLUMNS = (
    MONTH,
    "order_id",
    "seller_id",
    "seller_state",
    "delivery_delta_days",
    "order_seller_freight_value",
)

Measures = dict[str, Expression]


def _delay_measures() -> Measures:
    return {
        "avg_delivery_delta_days": "avg(delivery_delta_days)",
        "median_delivery_delta_days": lower_median("delivery_delta_days"),
    }


def _late_rate_measures() -> Measures:
    return {
        "late_delivery_rate": share_where(IS_LATE),
        "severe_delay_rate": share_where(IS_SEVERELY_LATE),
    }


def _order_performance_measures() -> Measures:
    return {
        "total_delivered_orders": "count(*)",
        **_delay_measures(),
        "avg_purchase_to_delivery_days": "avg(purchase_to_delivery_days)",
        "avg_carrier_to_customer_days": "avg(carrier_to_customer_days)",
        "avg_estimated_lead_time_days": "avg(estimated_lead_time_days)",
        "late_delivery_rate": share_where(IS_LATE),
        "on_time_or_early_rate": share_where(f"NOT {IS_LATE}"),
        "early_delivery_rate": share_where("delivery_delta_days < 0"),
        "severe_delay_rate": share_where(IS_SEVERELY_LATE),
    }


def _filter_known_outcome_and_location(df: DataFrame, *location_cols: str) -> DataFrame:
    return df.filter(
        " AND ".join([HAS_OUTCOME, *(f"{col} IS NOT NULL" for col in location_cols)])
    )


def _rank_by_delay(report: DataFrame, rank_col: str, *partition_by: str) -> DataFrame:
    return report.withColumn(
        rank_col, dense_rank_within("avg_delivery_delta_days", *partition_by)
    )


def _aggregate_monthly_shipments(
    shipments: DataFrame, *location_cols: str, **extra_measures: Expression
) -> DataFrame:
    """Aggregate distinct counts, delay, ``extra_measures`` and late rates by month and location.

    Distinct orders and sellers are counted in a separate aggregation. Combining them with the
    median would carry an empty histogram for every order and seller and take three times as long.
    """
    keys = [MONTH, *location_cols]
    grouped = _filter_known_outcome_and_location(shipments, *location_cols).groupBy(
        *keys
    )
    distinct_counts = alias_columns(
        total_orders="count(DISTINCT order_id)",
        active_sellers="count(DISTINCT seller_id)",
    )
    measures = alias_columns(
        **_delay_measures(), **extra_measures, **_late_rate_measures()
    )
    return null_safe_join(
        grouped.agg(*distinct_counts), grouped.agg(*measures), keys, "inner"
    )


def aggregate_by_customer_state(deliveries: DataFrame) -> DataFrame:
    """Aggregate lead times and delay by month and customer state, ranking highest delay first."""
    grouped = _filter_known_outcome_and_location(deliveries, "customer_state").groupBy(
        MONTH, "customer_state"
    )
    report = grouped.agg(*alias_columns(**_order_performance_measures()))
    return _rank_by_delay(report, "state_delay_rank_in_month", MONTH)


def aggregate_by_seller_state(shipments: DataFrame) -> DataFrame:
    """Aggregate delay and shipment values by month and seller state. Scans ``shipments`` twice."""
    report = _aggregate_monthly_shipments(
        shipments,
        "seller_state",
        avg_order_seller_item_value="avg(order_seller_item_value)",
        avg_order_seller_freight_value="avg(order_seller_freight_value)",
    )
    return _rank_by_delay(report, "seller_state_delay_rank_in_month", MONTH)


def aggregate_by_corridor(shipments: DataFrame) -> DataFrame:
    """Aggregate delay and freight by month and state-to-state route. Scans ``shipments`` twice."""
    report = _aggregate_monthly_shipments(
        shipments,
        "seller_state",
        "customer_state",
        avg_purchase_to_delivery_days="avg(purchase_to_delivery_days)",
        avg_freight_value="avg(order_seller_freight_value)",
    )
    return _rank_by_delay(report, "corridor_delay_rank_in_month", MONTH)


def rank_delay_hotspots(deliveries: DataFrame) -> DataFrame:
    """Rank customer states by all-time average delay."""
    grouped = _filter_known_outcome_and_location(deliveries, "customer_state").groupBy(
        "customer_state"
    )
    report = grouped.agg(
        *alias_columns(
            total_delivered_orders="count(*)",
            **_delay_measures(),
            **_late_rate_measures(),
        )
    )
    return _rank_by_delay(report, "hotspot_rank")


def build_delivery_summary(deliveries: DataFrame) -> DataFrame:
    """Return a single-row summary of lead times and delays across all delivered orders."""
    return deliveries.filter(HAS_OUTCOME).agg(
        *alias_columns(**_order_performance_measures())
    )


def build_seller_scorecard(shipments: DataFrame) -> DataFrame:
    """Compute delay and missed-handover metrics per seller, ranked by late rate within state."""
    seller_metrics = (
        shipments.filter(HAS_OUTCOME)
        .groupBy("seller_id", "seller_state")
        .agg(
            *alias_columns(
                delivered_orders="count(*)",
                avg_delivery_delta_days="avg(delivery_delta_days)",
                **_late_rate_measures(),
                missed_handover_rate=share_where(
                    "order_delivered_carrier_ts > max_shipping_limit_ts"
                ),
            )
        )
    )
    return with_dense_rank(
        materialize(seller_metrics),
        "late_delivery_rate",
        ["seller_state"],
        "late_rank_in_state",
    )


def aggregate_by_distance(shipments: DataFrame) -> DataFrame:
    """Aggregate delivery time, freight and late rate by seller-to-customer distance band."""
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    band = f"least(floor(km / {DISTANCE_BAND_KM}) * {DISTANCE_BAND_KM}, {LAST_BAND_START_KM})"
    return (
        shipments.withColumn("km", F.rint(distance * 1000) / 1000)
        .filter(f"{HAS_OUTCOME} AND km IS NOT NULL")
        .groupBy(*alias_columns(band_start_km=f"int({band})"))
        .agg(
            *alias_columns(
                shipments="count(*)",
                avg_distance_km="avg(km)",
                avg_purchase_to_delivery_days="avg(purchase_to_delivery_days)",
                avg_freight_value="avg(order_seller_freight_value)",
                late_delivery_rate=share_where(IS_LATE),
            )
        )
    )


def aggregate_review_scores(deliveries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by delivery status bucket, using each order's latest valid review.

    Ties on the answer timestamp are broken by taking the lowest score.
    """
    latest_score = (
        "-max(struct(review_answer_timestamp, -review_score AS harshness)).harshness"
    )
    scores = (
        reviews.filter("review_score BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(*alias_columns(score=latest_score))
    )
    return (
        deliveries.join(scores, "order_id", "left")
        .groupBy(
            *alias_columns(
                delivery_status_bucket=f"coalesce(delivery_status_bucket, '{UNKNOWN}')"
            )
        )
        .agg(
            *alias_columns(
                order_count="count(*)",
                reviewed_orders="count(score)",
                avg_review_score="avg(score)",
                low_score_rate=share_where(f"score <= {LOW_SCORE_THRESHOLD}"),
            )
        )
    )
