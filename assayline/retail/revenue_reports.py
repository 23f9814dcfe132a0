"""Summary reports over the revenue marts, and approximate aggregates over the revenue fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import Expression, alias_columns
from assayline.functions.money import money_sum
from assayline.operators.frames import union_all
from assayline.operators.joins import broadcast_if_small
from assayline.operators.lineage import materialize
from assayline.operators.ranking import top_n
from assayline.operators.sampling import DEFAULT_SEED, in_sample
from assayline.operators.series import TimeSeriesSpec
from assayline.retail.revenue import items_per_order
from assayline.retail.revenue_marts import MONTH, filter_dated_recognised_orders

TOP_N = 10
TOP_RANK_CUTOFF = 5
SAMPLE_PERCENTS = (50, 10)

# 2**15 registers per sketch give a standard error of about 0.6%.
SKETCH_PRECISION = 15

CATEGORY_MONTHLY_SERIES = TimeSeriesSpec(("product_category_en",), MONTH)


def trend_report(monthly: DataFrame) -> DataFrame:
    """Return the monthly mart sorted by month, with doubles rounded to two decimal places."""
    select_exprs = [
        f"round({name}, 2) AS {name}" if dtype == "double" else name
        for name, dtype in monthly.dtypes
    ]
    return monthly.selectExpr(*select_exprs).orderBy(MONTH)


def top_growth_months(monthly: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top months by month-over-month growth, breaking ties by earliest month."""
    growth = monthly.filter("revenue_mom_pct IS NOT NULL").select(
        MONTH, "total_revenue", "revenue_mom_pct"
    )
    return top_n(growth, [F.desc("revenue_mom_pct"), MONTH], count)


def top_categories(by_category: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top categories by all-time revenue, breaking ties alphabetically."""
    totals = _aggregate_all_time(by_category, "product_category_en")
    return top_n(totals, [F.desc("total_revenue"), "product_category_en"], count)


def state_totals(by_state: DataFrame) -> DataFrame:
    """Return all-time revenue by state, with the mean of its monthly average order values."""
    return _aggregate_all_time(by_state, "customer_state", avg_aov="avg(aov)")


def payment_totals(by_payment: DataFrame) -> DataFrame:
    """Return all-time revenue by payment type, with installments and share averaged over months."""
    return _aggregate_all_time(
        by_payment,
        "primary_payment_type",
        avg_installments="avg(avg_installments)",
        avg_share_of_month_pct="avg(share_of_month_revenue) * 100",
    )


def _aggregate_all_time(
    mart: DataFrame, dimension: str, **measures: Expression
) -> DataFrame:
    totals = alias_columns(
        total_revenue=money_sum("total_revenue"), total_orders="sum(total_orders)"
    )
    aggregated = mart.groupBy(dimension).agg(*totals, *alias_columns(**measures))
    return aggregated.orderBy(F.desc("total_revenue"), dimension)


def rank_movement(by_category: DataFrame, ranks: int = TOP_RANK_CUTOFF) -> DataFrame:
    """Return each month's top categories with their rank in the previous calendar month."""
    rankings = by_category.select(
        MONTH,
        "product_category_en",
        "category_rank_in_month",
        *alias_columns(
            share_pct="revenue_share_of_month * 100",
            previous_rank=CATEGORY_MONTHLY_SERIES.months_earlier(
                "category_rank_in_month", 1
            ),
        ),
    )
    top_ranked = rankings.filter(f"category_rank_in_month <= {ranks}")
    return top_ranked.orderBy(MONTH, "category_rank_in_month", "product_category_en")


def compute_payment_mix(order_payments: DataFrame) -> DataFrame:
    """Compute order count and payment value by primary payment type, regardless of order status."""
    return order_payments.groupBy("primary_payment_type").agg(
        *alias_columns(
            order_count="count(*)", total_value=money_sum("total_payment_value")
        )
    )


def estimate_monthly_revenue(
    orders: DataFrame,
    lines: DataFrame,
    percents: Sequence[int] = SAMPLE_PERCENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Extrapolate monthly revenue from random samples of order headers, one per percentage.

    The full set of lines is only read if a month has no sampled orders, to check it for sales.
    """
    estimates = materialize(
        estimate_revenue_for_sampled_months(orders, lines, percents, seed)
    )
    # Safe to broadcast: the estimates have one row per month and percentage.
    unsampled_month_orders = filter_dated_recognised_orders(orders).join(
        F.broadcast(estimates), MONTH, "left_anti"
    )
    if unsampled_month_orders.isEmpty():
        return estimates
    matched_lines = lines.join(
        broadcast_if_small(unsampled_month_orders.select("order_id", MONTH)), "order_id"
    )
    sample_pct = F.explode(F.lit(list(percents)))
    unsampled_months = (
        matched_lines.select(MONTH).distinct().withColumn("sample_pct", sample_pct)
    )
    return union_all([estimates, unsampled_months]).fillna(0)


def estimate_revenue_for_sampled_months(
    orders: DataFrame,
    lines: DataFrame,
    percents: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate revenue for sampled months, filtering both scans to the largest sample."""
    in_largest_sample = in_sample("order_id", max(percents) / 100, seed)
    sample_flags = [
        F.struct(
            *alias_columns(
                sample_pct=F.lit(pct), drawn=in_sample("order_id", pct / 100, seed)
            )
        )
        for pct in percents
    ]
    sampled_revenue = money_sum("IF(drawn, revenue_total, 0)")
    return (
        filter_dated_recognised_orders(orders.filter(in_largest_sample))
        .join(items_per_order(lines.filter(in_largest_sample)), "order_id")
        .select(MONTH, "revenue_total", F.inline(F.array(*sample_flags)))
        .groupBy("sample_pct", MONTH)
        .agg(
            *alias_columns(
                sampled_orders="count_if(drawn)",
                estimated_revenue=sampled_revenue * F.expr("100 / sample_pct"),
            )
        )
    )


def estimate_active_customers(fact: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and state, by month, by state and overall.

    Orders are scanned once to build a HyperLogLog sketch per month and state. Coarser grains
    merge those sketches, so a customer who appears in several groups is only counted once.
    """
    sketches = (
        filter_dated_recognised_orders(fact)
        .filter("customer_state IS NOT NULL AND customer_unique_id IS NOT NULL")
        .groupBy(MONTH, "customer_state")
        .agg(
            *alias_columns(
                orders="count(*)",
                buyers=F.hll_sketch_agg(
                    F.xxhash64("customer_unique_id"), SKETCH_PRECISION
                ),
            )
        )
    )
    estimates = sketches.cube(MONTH, "customer_state").agg(
        *alias_columns(
            grain="array('month_state', 'month', 'state', 'all')[int(grouping_id())]",
            total_orders="sum(orders)",
            approx_customers="hll_sketch_estimate(hll_union_agg(buyers))",
        )
    )
    return estimates.select(
        "grain", MONTH, "customer_state", "total_orders", "approx_customers"
    )
