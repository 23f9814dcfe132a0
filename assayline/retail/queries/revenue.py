"""Revenue tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.operators.lineage import materialize
from assayline.retail import dashboard, revenue, revenue_marts, revenue_reports, tables
from assayline.retail.frames import RetailFrames
from assayline.sources.warehouse import Warehouse, publish_result


def payments_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return payments with a normalised payment type, excluding refunds and corrections."""
    df = revenue.normalise_payments(
        RetailFrames(spark, data_dir).bronze("raw_order_payments")
    )
    return publish_result(tables.PAYMENTS, df, output_dir)


def payments_per_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the total paid, payment count and payment types for each order."""
    df = RetailFrames(spark, data_dir).order_payments
    return publish_result(tables.ORDER_PAYMENTS, df, output_dir)


def product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product with its category name, in English where available."""
    return publish_result(
        tables.CATALOG, RetailFrames(spark, data_dir).catalog, output_dir
    )


def order_item_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the revenue and category of each order line with valid amounts."""
    retail = RetailFrames(spark, data_dir)
    df = revenue.compute_line_revenue(retail.items, retail.catalog)
    return publish_result(tables.ORDER_LINES, df, output_dir)


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, price and freight totals of valid lines per order, including unknown orders."""
    return revenue.items_per_order(RetailFrames(spark, data_dir).uncategorised_lines)


def order_revenue_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return revenue, payment, customer and date columns for each order that has lines."""
    return publish_result(
        tables.REVENUE_FACT, RetailFrames(spark, data_dir).fact, output_dir
    )


def order_line_revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue fact at order-line grain, for drilling down to products and sellers."""
    retail = RetailFrames(spark, data_dir)
    return revenue.build_line_revenue_fact(
        retail.orders, retail.lines, retail.order_payments, retail.addresses
    )


def revenue_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly revenue and average order value, with growth and rolling totals."""
    df = revenue_marts.revenue_monthly(RetailFrames(spark, data_dir).anonymous_fact)
    return publish_result(tables.REVENUE_MONTHLY, df, output_dir)


def revenue_by_category_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly revenue, share and rank by category."""
    df = RetailFrames(spark, data_dir).revenue_by_category
    return publish_result(tables.REVENUE_BY_CATEGORY, df, output_dir)


def revenue_by_state_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly revenue, customer count, share and rank by customer state."""
    df = revenue_marts.build_revenue_by_state(RetailFrames(spark, data_dir).fact)
    return publish_result(tables.REVENUE_BY_STATE, df, output_dir)


def revenue_by_payment_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly revenue, average installments and share by primary payment type."""
    df = revenue_marts.build_revenue_by_payment(
        RetailFrames(spark, data_dir).anonymous_fact
    )
    return publish_result(tables.REVENUE_BY_PAYMENT, df, output_dir)


def revenue_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row: total revenue, YoY growth, and the top category, state and payment type."""
    retail = RetailFrames(spark, data_dir)
    fact = materialize(retail.fact.selectExpr(*revenue_marts.FACT_COLUMNS))
    summary = revenue_marts.build_revenue_summary(
        fact,
        retail.revenue_by_category,
        revenue_marts.build_revenue_by_state(fact),
        revenue_marts.build_revenue_by_payment(fact),
    )
    return publish_result(tables.REVENUE_SUMMARY, summary, output_dir)


def revenue_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five gold revenue tables and build the dashboard tiles from them."""
    retail = RetailFrames(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    fact = materialize(retail.fact.selectExpr(*revenue_marts.FACT_COLUMNS))
    _, *breakdowns = warehouse.publish_together(
        {
            tables.REVENUE_MONTHLY: revenue_marts.revenue_monthly(fact),
            tables.REVENUE_BY_CATEGORY: retail.revenue_by_category,
            tables.REVENUE_BY_STATE: revenue_marts.build_revenue_by_state(fact),
            tables.REVENUE_BY_PAYMENT: revenue_marts.build_revenue_by_payment(fact),
        }
    )
    warehouse.publish(
        tables.REVENUE_SUMMARY, revenue_marts.build_revenue_summary(fact, *breakdowns)
    )
    return dashboard.build_dashboard_tiles(warehouse)


def revenue_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and growth, rounded and sorted by month."""
    monthly = revenue_marts.revenue_monthly(
        RetailFrames(spark, data_dir).anonymous_fact
    )
    return revenue_reports.trend_report(monthly)


def revenue_top_growth_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten months with the highest month-over-month revenue growth."""
    monthly = revenue_marts.revenue_monthly(
        RetailFrames(spark, data_dir).anonymous_fact
    )
    return revenue_reports.top_growth_months(monthly)


def revenue_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by all-time revenue."""
    return revenue_reports.top_categories(
        RetailFrames(spark, data_dir).revenue_by_category
    )


def category_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five categories with their rank in the previous month."""
    return revenue_reports.rank_movement(
        RetailFrames(spark, data_dir).revenue_by_category
    )


def revenue_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue and order count by customer state."""
    by_state = revenue_marts.build_revenue_by_state(RetailFrames(spark, data_dir).fact)
    return revenue_reports.state_totals(by_state)


def revenue_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue and order count by primary payment type."""
    by_payment = revenue_marts.build_revenue_by_payment(
        RetailFrames(spark, data_dir).anonymous_fact
    )
    return revenue_reports.payment_totals(by_payment)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid order count and total payment value by primary payment type."""
    return revenue_reports.compute_payment_mix(
        RetailFrames(spark, data_dir).order_payments
    )


def revenue_sample_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly revenue from deterministic 50% and 10% samples of orders."""
    retail = RetailFrames(spark, data_dir)
    headers = revenue.build_order_headers(retail.orders)
    return revenue_reports.estimate_monthly_revenue(headers, retail.uncategorised_lines)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by month and state, with deduplicated subtotals and total."""
    return revenue_reports.estimate_active_customers(RetailFrames(spark, data_dir).fact)
