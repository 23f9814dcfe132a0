"""Customer segmentation tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.lineage import materialize
from assayline.quality.rules import RuleValidator
from assayline.retail import (
    customer_clusters,
    customer_history,
    customer_reports,
    customers,
    tables,
)
from assayline.retail.frames import RetailFrames
from assayline.sources.warehouse import publish_result


def order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the total value of each order, which is the basis of customer spend."""
    df = customers.order_totals(RetailFrames(spark, data_dir).items)
    return publish_result(tables.ORDER_TOTALS, df, output_dir)


def recent_delivered_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the last twelve months of delivered orders, with order value and customer."""
    df = RetailFrames(spark, data_dir).recent_orders
    return publish_result(tables.RECENT_ORDERS, df, output_dir)


def customer_spend_percentile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's twelve-month spend, exact percentile and value tier."""
    df = customers.build_spend_tiers(RetailFrames(spark, data_dir).buyers_orders)
    return publish_result(tables.SPEND_TIERS, df, output_dir)


def customer_order_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's twelve-month order count and volume tier.

    Orders without a customer are excluded and counted separately.
    """
    validator = RuleValidator(
        RetailFrames(spark, data_dir).recent_orders, tables.BUYER_RULES
    )
    df = customers.build_volume_tiers(validator.rows)
    return publish_result(tables.VOLUME_TIERS, df, output_dir, validator)


def customer_personas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's persona (VIP, core or casual), based on value and volume tiers."""
    tiers = customers.build_customer_tiers(RetailFrames(spark, data_dir).buyers_orders)
    return publish_result(
        tables.CUSTOMER_PERSONAS, customers.assign_personas(tiers), output_dir
    )


def customer_persona_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the yearly persona history and return year-over-year persona transitions."""
    retail = RetailFrames(spark, data_dir)
    totals = customers.order_totals(retail.items)
    df = customer_history.build_persona_history(retail.orders, totals, retail.customers)
    history = publish_result(tables.PERSONA_HISTORY, df, output_dir)
    return customer_history.compute_persona_migration(history)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative revenue for each monthly first-purchase cohort."""
    return customer_history.compute_cohort_value(RetailFrames(spark, data_dir).fact)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by k-means on spend and order volume instead of fixed thresholds."""
    tiers = customers.build_customer_tiers(RetailFrames(spark, data_dir).buyers_orders)
    return customer_clusters.cluster_customers_by_value(
        customers.assign_personas(tiers)
    )


def customer_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``customer_id`` values per unique customer to identify repeat buyers."""
    return customer_reports.count_customer_ids(RetailFrames(spark, data_dir).customers)


def customer_spend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two mailing lists: the top ten spenders and the 60th to 70th spend percentile."""
    spend_tiers = customers.build_spend_tiers(
        RetailFrames(spark, data_dir).buyers_orders
    )
    return customer_reports.build_spend_lists(spend_tiers)


def approx_spend_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate spend thresholds for the Medium and High value tiers."""
    activity = customers.aggregate_customer_activity(
        RetailFrames(spark, data_dir).buyers_orders
    )
    return customer_reports.estimate_spend_cutoffs(activity)


def volume_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, order count and spend for each volume tier."""
    return customer_reports.build_volume_tier_profile(
        RetailFrames(spark, data_dir).buyers_orders
    )


def customer_payment_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top payment type over the last twelve months."""
    retail = RetailFrames(spark, data_dir)
    return customer_reports.compute_payment_preference(
        retail.buyers_orders, retail.payments
    )


def persona_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persona distribution by state and preferred payment type."""
    retail = RetailFrames(spark, data_dir)
    recent_orders = materialize(retail.buyers_orders)
    personas = customers.assign_personas(customers.build_customer_tiers(recent_orders))
    return customer_reports.build_persona_dashboard(
        personas, recent_orders, retail.addresses, retail.payments
    )


def customer_order_history(
    spark: SparkSession, data_dir: str, person: str | None = None
) -> DataFrame:
    """Return all orders for ``person``, defaulting to the customer with the most customer IDs."""
    retail = RetailFrames(spark, data_dir)
    customer_unique_id = (
        customer_reports.most_frequent_buyer(retail.customers)
        if person is None
        else F.lit(person)
    )
    return customer_reports.get_order_history(
        customer_unique_id,
        retail.customers,
        retail.orders,
        retail.items,
        retail.bronze("raw_order_payments"),
    )
