"""Marketplace data quality audits: orphan keys, payment anomalies, coverage and invariants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.money import money_sum, is_within_tolerance
from assayline.functions.stats import share_where
from assayline.operators.frames import append_scalar_columns, union_all
from assayline.operators.joins import find_orphan_keys
from assayline.quality.invariants import Invariant, check_invariants
from assayline.quality.rules import count_violations
from assayline.retail import tables
from assayline.retail.revenue import UNKNOWN
from assayline.retail.revenue_marts import MONTH, IS_RECOGNISED
from assayline.sources.warehouse import Table, Warehouse

# Relation name -> (child source, parent source, join key).
FOREIGN_KEYS = {
    "payment_order": ("raw_order_payments", "raw_orders", "order_id"),
    "item_order": ("raw_order_items", "raw_orders", "order_id"),
    "review_order": ("raw_order_reviews", "raw_orders", "order_id"),
    "order_items": ("raw_orders", "raw_order_items", "order_id"),
    "order_customer": ("raw_orders", "raw_customers", "customer_id"),
    "item_product": ("raw_order_items", "raw_products", "product_id"),
    "item_seller": ("raw_order_items", "raw_sellers", "seller_id"),
}

MAX_UNKNOWN_CATEGORY_PCT = 5

_IS_UNCATEGORISED = f"product_category_en = '{UNKNOWN}'"


def build_orphan_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphan foreign keys of each relation, with a row count per key."""
    return union_all(
        find_orphan_keys(sources[child], sources[parent], key).selectExpr(
            f"'{name}' AS relation", "*"
        )
        for name, (child, parent, key) in FOREIGN_KEYS.items()
    )


def audit_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarise raw payments in one row: negative, null and orphan counts, and the value range."""
    order_stats = payments.groupBy("order_id").agg(
        *alias_columns(
            payments="count(*)",
            negative="count_if(payment_value < 0)",
            missing="count_if(payment_value IS NULL)",
            lowest="min(payment_value)",
            highest="max(payment_value)",
        )
    )
    known_orders = orders.selectExpr("order_id", "true AS is_known")
    return order_stats.join(known_orders, "order_id", "left").agg(
        *alias_columns(
            payment_rows="coalesce(sum(payments), 0)",
            negative_payments="coalesce(sum(negative), 0)",
            null_payments="coalesce(sum(missing), 0)",
            ghost_payment_rows="coalesce(sum(payments) FILTER (WHERE is_known IS NULL), 0)",
            min_value="min(lowest)",
            max_value="max(highest)",
        )
    )


def compute_fact_coverage(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarise payment-to-revenue reconciliation and missing states and categories in one row."""
    is_reconciled = is_within_tolerance("payment_reconciliation_delta", "revenue_total")
    order_stats = fact.agg(
        *alias_columns(
            order_count="count(*)",
            recognised_orders=f"count_if({IS_RECOGNISED})",
            orders_without_state="count_if(customer_state IS NULL)",
            revenue_total=money_sum("revenue_total"),
            payments_total=money_sum("total_payment_value"),
            avg_abs_recon_delta="avg(abs(payment_reconciliation_delta))",
            pct_reconciled_within_5pct=share_where(is_reconciled) * 100,
        )
    )
    item_stats = lines.agg(
        *alias_columns(
            total_items="count(*)",
            unknown_items=f"count_if({_IS_UNCATEGORISED})",
            unknown_pct=share_where(_IS_UNCATEGORISED) * 100,
        )
    )
    return append_scalar_columns(order_stats, item_stats)


def build_expectation_report(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows that violate each warn rule of the given tables."""
    return union_all(
        count_violations(df, table.name, table.warnings)
        for table, df in dfs_by_table.items()
    ).drop("action")


def revenue_invariants(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Run checks on the published revenue tables that row-level rules cannot express."""
    read = warehouse.read
    negative_payments = read(tables.PAYMENTS).filter("payment_value < 0")
    orphan_orders = read(tables.REVENUE_FACT).join(orders, "order_id", "left_anti")
    # Unknown category rate in basis points, rounded half up using integer arithmetic.
    unknown_rate_bps = f"(count_if({_IS_UNCATEGORISED}) * 20000 + count(*)) DIV nullif(count(*) * 2, 0)"
    share_columns = {
        "category": (tables.REVENUE_BY_CATEGORY, "revenue_share_of_month"),
        "state": (tables.REVENUE_BY_STATE, "revenue_share_of_month"),
        "payment_type": (tables.REVENUE_BY_PAYMENT, "share_of_month_revenue"),
    }
    return check_invariants(
        [
            Invariant(
                "silver_no_negative_payments", negative_payments.selectExpr("count(*)")
            ),
            Invariant(
                "silver_payments_rollup_is_order_grain",
                read(tables.ORDER_PAYMENTS).selectExpr(
                    "count(*) - count(DISTINCT order_id)"
                ),
            ),
            Invariant(
                "silver_no_ghost_orders_in_fact", orphan_orders.selectExpr("count(*)")
            ),
            Invariant(
                f"silver_category_unknown_rate_under_{MAX_UNKNOWN_CATEGORY_PCT}pct",
                read(tables.ORDER_LINES).selectExpr(f"({unknown_rate_bps}) / 100"),
                expected=MAX_UNKNOWN_CATEGORY_PCT,
                comparison="<",
            ),
            *(
                Invariant(
                    f"gold_{mart}_share_sums_to_one_per_month",
                    _count_invalid_share_months(read(table), share_col),
                )
                for mart, (table, share_col) in share_columns.items()
            ),
            Invariant(
                "gold_exec_summary_is_single_row",
                read(tables.REVENUE_SUMMARY).selectExpr("count(*)"),
                expected=1,
            ),
        ]
    )


def _count_invalid_share_months(mart: DataFrame, share_col: str) -> DataFrame:
    monthly_totals = mart.groupBy(MONTH).agg(F.sum(share_col).alias("whole"))
    return monthly_totals.selectExpr("count_if(round(whole, 2) <> 1)")
