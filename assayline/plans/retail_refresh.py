"""End-to-end retail job: build the revenue, delivery and customer tables from landed CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.retail_ingest import bronze_table, publish_bronze
from assayline.quality.rules import RuleValidator, filter_valid_rows
from assayline.retail import (
    customers,
    delivery,
    delivery_marts,
    geography,
    revenue,
    revenue_marts,
    tables,
)
from assayline.session import run_concurrently
from assayline.sources.manifest import load_manifest
from assayline.sources.warehouse import Warehouse

BronzeFrames = Mapping[str, DataFrame]

REVENUE_TABLES = (
    tables.PAYMENTS,
    tables.ORDER_PAYMENTS,
    tables.CATALOG,
    tables.ORDER_LINES,
    tables.REVENUE_FACT,
    tables.REVENUE_MONTHLY,
    tables.REVENUE_BY_CATEGORY,
    tables.REVENUE_BY_STATE,
    tables.REVENUE_BY_PAYMENT,
    tables.REVENUE_SUMMARY,
)
DELIVERY_TABLES = (
    tables.ZIP_LOOKUP,
    tables.CUSTOMER_GEO,
    tables.SELLER_GEO,
    tables.DELIVERY_FACT,
    tables.SELLER_ROLLUP,
    tables.SHIPMENT_FACT,
    tables.DELIVERY_BY_STATE,
    tables.DELIVERY_BY_SELLER_STATE,
    tables.DELIVERY_BY_CORRIDOR,
    tables.DELIVERY_HOTSPOTS,
    tables.DELIVERY_SUMMARY,
)
CUSTOMER_TABLES = (
    tables.ORDER_TOTALS,
    tables.RECENT_ORDERS,
    tables.SPEND_TIERS,
    tables.VOLUME_TIERS,
    tables.CUSTOMER_PERSONAS,
)


def refresh_retail(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Rebuild all marketplace tables from the landed files and return each table's row count.

    Nothing is written if the manifest is unreadable or a source has no data rows. A fail rule
    violation raises ``RuleViolation`` and leaves that table and its downstream tables
    unchanged. Each table is replaced atomically, so an interrupted job is safe to rerun.
    """
    manifest = load_manifest(spark, "retail", manifest_path)
    warehouse = Warehouse(spark, output_dir)
    ingest_results = publish_bronze(warehouse, manifest, landing_dir)
    bronze = {name: result.rows for name, result in ingest_results.items()}
    run_concurrently(
        spark,
        lambda: publish_revenue(warehouse, bronze),
        lambda: publish_delivery(warehouse, bronze),
        lambda: publish_customers(warehouse, bronze),
    )
    return warehouse.row_counts(
        [
            *map(bronze_table, manifest.values()),
            *REVENUE_TABLES,
            *DELIVERY_TABLES,
            *CUSTOMER_TABLES,
        ]
    )


def publish_revenue(warehouse: Warehouse, bronze: BronzeFrames) -> None:
    """Publish the revenue silver and gold tables."""
    publish = warehouse.publish

    def publish_order_payments() -> DataFrame:
        payments = publish(
            tables.PAYMENTS, revenue.normalise_payments(bronze["raw_order_payments"])
        )
        return publish(
            tables.ORDER_PAYMENTS, revenue.aggregate_payments_per_order(payments)
        )

    def publish_order_lines() -> DataFrame:
        products = bronze["raw_products"]
        translations = bronze["raw_category_translation"]
        catalog = publish(
            tables.CATALOG, revenue.build_product_catalog(products, translations)
        )
        return publish(
            tables.ORDER_LINES,
            revenue.compute_line_revenue(bronze["raw_order_items"], catalog),
        )

    order_payments, lines = run_concurrently(
        warehouse.spark, publish_order_payments, publish_order_lines
    )
    addresses = geography.normalise_customer_addresses(bronze["raw_customers"])
    fact = publish(
        tables.REVENUE_FACT,
        revenue.order_revenue_fact(
            bronze["raw_orders"], lines, order_payments, addresses
        ),
    )
    _, *breakdowns = warehouse.publish_together(
        {
            tables.REVENUE_MONTHLY: revenue_marts.revenue_monthly(fact),
            tables.REVENUE_BY_CATEGORY: revenue_marts.revenue_by_category(fact, lines),
            tables.REVENUE_BY_STATE: revenue_marts.build_revenue_by_state(fact),
            tables.REVENUE_BY_PAYMENT: revenue_marts.build_revenue_by_payment(fact),
        }
    )
    publish(
        tables.REVENUE_SUMMARY, revenue_marts.build_revenue_summary(fact, *breakdowns)
    )


def publish_delivery(warehouse: Warehouse, bronze: BronzeFrames) -> None:
    """Publish the geography and delivery silver tables, and the delivery gold tables."""
    zip_lookup = warehouse.publish(
        tables.ZIP_LOOKUP, geography.build_zip_lookup(bronze["raw_geolocation"])
    )
    customer_geo, seller_geo = warehouse.publish_together(
        {
            tables.CUSTOMER_GEO: geography.customer_geo(
                bronze["raw_customers"], zip_lookup
            ),
            tables.SELLER_GEO: geography.seller_geo(bronze["raw_sellers"], zip_lookup),
        }
    )
    deliveries, seller_rollup = warehouse.publish_together(
        {
            tables.DELIVERY_FACT: delivery.delivery_order_fact(
                bronze["raw_orders"], customer_geo
            ),
            tables.SELLER_ROLLUP: delivery.build_order_seller_rollup(
                bronze["raw_order_items"], seller_geo
            ),
        }
    )
    shipments = warehouse.publish(
        tables.SHIPMENT_FACT, delivery.build_shipment_fact(seller_rollup, deliveries)
    )
    warehouse.publish_together(
        {
            tables.DELIVERY_BY_STATE: delivery_marts.aggregate_by_customer_state(
                deliveries
            ),
            tables.DELIVERY_BY_SELLER_STATE: delivery_marts.aggregate_by_seller_state(
                shipments
            ),
            tables.DELIVERY_BY_CORRIDOR: delivery_marts.aggregate_by_corridor(
                shipments
            ),
            tables.DELIVERY_HOTSPOTS: delivery_marts.rank_delay_hotspots(deliveries),
            tables.DELIVERY_SUMMARY: delivery_marts.build_delivery_summary(deliveries),
        }
    )


def publish_customers(warehouse: Warehouse, bronze: BronzeFrames) -> None:
    """Publish the segmentation silver tables and the customer personas table."""
    publish = warehouse.publish
    order_totals = publish(
        tables.ORDER_TOTALS, customers.order_totals(bronze["raw_order_items"])
    )
    recent_orders = publish(
        tables.RECENT_ORDERS,
        customers.get_recent_delivered_orders(
            bronze["raw_orders"], order_totals, bronze["raw_customers"]
        ),
    )
    validator = RuleValidator(recent_orders, tables.BUYER_RULES)
    volume_tiers = publish(
        tables.VOLUME_TIERS, customers.build_volume_tiers(validator.rows), validator
    )
    spend_tiers = publish(
        tables.SPEND_TIERS,
        customers.build_spend_tiers(
            filter_valid_rows(recent_orders, tables.BUYER_RULES)
        ),
    )
    publish(
        tables.CUSTOMER_PERSONAS,
        customers.assign_personas(
            spend_tiers.join(volume_tiers, customers.CUSTOMER_KEY)
        ),
    )
