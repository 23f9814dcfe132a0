"""Streaming jobs for order lines, payments and orders.

Rows can arrive months late and must all be counted, so there is no watermark. Each stream applies
the same transformations and rules as the batch job and converges to the same results.

Spark does not split skewed join keys in a stateful query. Streams that join static tables therefore
aggregate each micro-batch as a batch job and add the result to their table; the stream without a
join uses Spark's state store. Static tables are filtered to the micro-batch's keys during the scan,
so a small batch never shuffles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.columns import alias_columns
from assayline.functions.dates import utc_date
from assayline.functions.money import money_sum, is_within_tolerance
from assayline.operators.frames import union_all
from assayline.operators.joins import lookup_join, filter_to_fact_keys
from assayline.quality.rules import filter_valid_rows
from assayline.retail import delivery, revenue, tables
from assayline.retail.frames import apply_source_rules
from assayline.retail.revenue_marts import MONTH, IS_RECOGNISED
from assayline.session import temporary_settings
from assayline.sources.warehouse import Transaction, Warehouse
from assayline.streaming.runner import (
    upsert_batch_totals,
    start_upsert_stream,
    start_stream,
)

MONITOR_WINDOW, MONITOR_SLIDE = "7 days", "1 day"

# For state larger than the heap: store it in RocksDB and checkpoint only each batch's changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _build_valid_lines(items: DataFrame) -> DataFrame:
    return filter_valid_rows(
        revenue.compute_line_revenue(apply_source_rules(items, "raw_order_items")),
        tables.ORDER_LINES.rules,
    )


def keep_category_revenue_current(
    items: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain recognised revenue per month and category from a stream of raw order lines."""
    table = tables.LIVE_CATEGORY_REVENUE
    recognised = revenue.build_order_headers(orders).filter(IS_RECOGNISED)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        lines = _build_valid_lines(batch_df)
        product_totals = (
            lookup_join(
                lines,
                filter_to_fact_keys(recognised, lines, "order_id"),
                "order_id",
                how="inner",
            )
            .groupBy(MONTH, "product_id")
            .agg(
                *alias_columns(
                    n_items="count(*)", total_revenue=money_sum("item_total_revenue")
                )
            )
        )
        aggs = {"n_items": "sum(n_items)", "total_revenue": money_sum("total_revenue")}
        categorised = revenue.with_category(
            product_totals, filter_to_fact_keys(catalog, lines, "product_id")
        )
        upsert_batch_totals(txn, table, categorised, **aggs)

    return start_stream(items, warehouse, [table], process_batch, interval)


def keep_reconciliation_current(
    items: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Reconcile each order's streamed payments against the order lines received so far.

    The two streams are unioned and aggregated instead of joined, so either side may arrive first,
    there is no join fan-out, and Spark's state store holds one row per order. The table is
    partitioned by each order's ``first_seen`` date, so unchanged days are not rewritten.
    """
    valid_payments = filter_valid_rows(
        apply_source_rules(payments, "raw_order_payments"), tables.PAYMENTS.rules
    )
    amounts = union_all(
        [
            _build_valid_lines(items).select("order_id", "item_total_revenue"),
            valid_payments.select("order_id", "payment_value"),
        ]
    )
    outcome_expr = f"""
        CASE WHEN n_items = 0 THEN 'no_items'
             WHEN n_payments = 0 THEN 'unpaid'
             WHEN {is_within_tolerance("revenue_total - total_payment_value", "revenue_total")}
                 THEN 'reconciled'
             ELSE 'mismatch'
        END"""
    order_totals = (
        amounts.withColumn("seen", F.current_timestamp())
        .groupBy("order_id")
        .agg(
            *alias_columns(
                n_items="count(item_total_revenue)",
                revenue_total=money_sum("item_total_revenue"),
                n_payments="count(payment_value)",
                total_payment_value=money_sum("payment_value"),
                first_seen=F.min(utc_date("seen")),
            )
        )
        .withColumn("outcome", F.expr(outcome_expr))
    )
    with temporary_settings(items.sparkSession, LARGE_STATE_SETTINGS):
        return start_upsert_stream(
            order_totals, warehouse, tables.LIVE_RECONCILIATION, interval
        )


def keep_late_deliveries_current(
    orders: DataFrame,
    addresses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain late delivery metrics per customer state and sliding week from raw orders."""
    table = tables.LIVE_LATE_DELIVERIES
    sliding_window = F.window(
        "order_delivered_customer_ts", MONITOR_WINDOW, MONITOR_SLIDE
    )
    counts = {
        "delivered_orders": "count(*)",
        "late_orders": f"count_if({delivery.IS_LATE})",
        "severe_orders": f"count_if({delivery.IS_SEVERELY_LATE})",
    }
    aggs = {name: f"sum({name})" for name in counts}
    aggs["late_delivery_rate"] = "sum(late_orders) / sum(delivered_orders)"

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_addresses = filter_to_fact_keys(addresses, batch_df, "customer_id")
        window_counts = (
            delivery.build_deliveries(
                apply_source_rules(batch_df, "raw_orders"), batch_addresses
            )
            .filter(f"{delivery.HAS_OUTCOME} AND customer_state IS NOT NULL")
            .groupBy(sliding_window, "customer_state")
            .agg(*alias_columns(**counts))
            .withColumn("window_start", utc_date("window.start"))
        )
        upsert_batch_totals(txn, table, window_counts, **aggs)

    return start_stream(orders, warehouse, [table], process_batch, interval)
