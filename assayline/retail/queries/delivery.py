"""Geography and delivery tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.operators.lineage import materialize
from assayline.retail import delivery, delivery_marts, geography, late_risk, tables
from assayline.retail.frames import RetailFrames
from assayline.sources.warehouse import Warehouse, publish_result


def geo_zip_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the average coordinates for each zip prefix and state."""
    df = geography.build_zip_lookup(
        RetailFrames(spark, data_dir).bronze("raw_geolocation")
    )
    return publish_result(tables.ZIP_LOOKUP, df, output_dir)


def customer_geo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish customers with normalised addresses and coordinates."""
    df = RetailFrames(spark, data_dir).customer_geo
    return publish_result(tables.CUSTOMER_GEO, df, output_dir)


def seller_geo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sellers with normalised addresses and coordinates."""
    return publish_result(
        tables.SELLER_GEO, RetailFrames(spark, data_dir).seller_geo, output_dir
    )


def delivery_order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per order with its destination, lead times and delivery outcome."""
    df = RetailFrames(spark, data_dir).delivery_fact
    return publish_result(tables.DELIVERY_FACT, df, output_dir)


def order_seller_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish item totals per order and seller, with the shipping deadline and seller location."""
    retail = RetailFrames(spark, data_dir)
    df = delivery.build_order_seller_rollup(retail.items, retail.seller_geo)
    return publish_result(tables.SELLER_ROLLUP, df, output_dir)


def delivery_order_seller_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per order and seller with the delivery outcome, origin and destination."""
    retail = RetailFrames(spark, data_dir)
    df = delivery.build_shipment_fact(retail.rollup, retail.delivery_fact)
    return publish_result(tables.SHIPMENT_FACT, df, output_dir)


def delivery_by_state_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly delivery performance by customer state."""
    df = delivery_marts.aggregate_by_customer_state(
        RetailFrames(spark, data_dir).addressed_deliveries
    )
    return publish_result(tables.DELIVERY_BY_STATE, df, output_dir)


def delivery_by_seller_state_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly delivery performance by seller state."""
    retail = RetailFrames(spark, data_dir)
    shipments = delivery.build_shipments(
        retail.addressed_rollup, retail.delivery_outcomes
    )
    projected = shipments.select(
        *delivery_marts.SHIPMENT_COLUMNS, "order_seller_item_value"
    )
    df = delivery_marts.aggregate_by_seller_state(materialize(projected))
    return publish_result(tables.DELIVERY_BY_SELLER_STATE, df, output_dir)


def delivery_by_corridor_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish state-to-state routes ranked by delay within each month, to identify bottlenecks."""
    retail = RetailFrames(spark, data_dir)
    shipments = delivery.build_shipments(
        retail.addressed_rollup, retail.addressed_deliveries
    )
    extra_cols = ("customer_state", "purchase_to_delivery_days")
    projected = shipments.select(*delivery_marts.SHIPMENT_COLUMNS, *extra_cols)
    df = delivery_marts.aggregate_by_corridor(materialize(projected))
    return publish_result(tables.DELIVERY_BY_CORRIDOR, df, output_dir)


def delivery_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish customer states ranked by all-time average delay."""
    df = delivery_marts.rank_delay_hotspots(
        RetailFrames(spark, data_dir).addressed_deliveries
    )
    return publish_result(tables.DELIVERY_HOTSPOTS, df, output_dir)


def delivery_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a single-row summary of lead times and delays across all delivered orders."""
    df = delivery_marts.build_delivery_summary(
        RetailFrames(spark, data_dir).delivery_outcomes
    )
    return publish_result(tables.DELIVERY_SUMMARY, df, output_dir)


def seller_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's late-delivery and missed-handover rates, ranked within its state."""
    retail = RetailFrames(spark, data_dir)
    shipments = delivery.build_shipments(
        retail.addressed_rollup, retail.delivery_outcomes
    )
    return delivery_marts.build_seller_scorecard(shipments)


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time, freight and late rate by shipping distance band."""
    retail = RetailFrames(spark, data_dir)
    return delivery_marts.aggregate_by_distance(
        delivery.build_shipments(retail.rollup, retail.delivery_fact)
    )


def review_scores_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review score metrics for early, on-time, late and undelivered orders."""
    retail = RetailFrames(spark, data_dir)
    reviews = retail.bronze("raw_order_reviews")
    return delivery_marts.aggregate_review_scores(retail.delivery_outcomes, reviews)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict late-delivery probability for the last 90 days of orders from checkout features."""
    retail = RetailFrames(spark, data_dir)
    # Materialize the zip lookup once so the customer and seller joins can both reuse it.
    retail.zips = materialize(retail.zips)
    return late_risk.train_and_score(
        retail.delivery_fact, retail.rollup, Warehouse(spark, output_dir)
    )
