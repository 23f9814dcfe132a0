"""Monthly revenue marts (overall and by category, state and payment type) and a one-row summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.money import to_cents, money_sum
from assayline.functions.stats import first_by, percent_change
from assayline.operators.joins import lookup_join
from assayline.operators.ranking import dense_rank_within, share_within
from assayline.operators.series import TimeSeriesSpec

MONTH = "order_purchase_month"
IS_RECOGNISED = "is_revenue_recognised = 1"
ROLLING_MONTHS = (3, 6)
DAYS_PER_YEAR = 365

# The revenue fact columns required by the order-level marts and the summary.
FACT_COLUMNS = (
    "order_purchase_date",
    MONTH,
    "is_revenue_recognised",
    "revenue_total",
    "customer_state",
    "customer_unique_id",
    "primary_payment_type",
    "installments_max",
)

# Unpartitioned series, which stay small because they have one row per month or day.
MONTHLY_SERIES = TimeSeriesSpec((), MONTH)
DAILY_SERIES = TimeSeriesSpec((), "order_purchase_date")


def filter_dated_recognised_orders(fact: DataFrame) -> DataFrame:
    """Keep orders with recognised revenue and a non-null purchase month."""
    return fact.filter(f"{IS_RECOGNISED} AND {MONTH} IS NOT NULL")


def revenue_monthly(fact: DataFrame) -> DataFrame:
    """Aggregate revenue by month. Growth uses calendar offsets; rolling totals use row windows."""
    monthly = (
        filter_dated_recognised_orders(fact)
        .groupBy(MONTH)
        .agg(
            *alias_columns(
                total_orders="count(*)", total_revenue=money_sum("revenue_total")
            )
        )
    )
    revenue = to_cents("total_revenue")
    rolling_totals = {
        f"revenue_rolling_{window_size}m": F.sum(revenue).over(
            MONTHLY_SERIES.trailing(window_size)
        )
        / 100
        for window_size in ROLLING_MONTHS
    }
    return monthly.select(
        "*",
        *alias_columns(
            aov="total_revenue / total_orders",
            revenue_mom_pct=percent_change(
                revenue, MONTHLY_SERIES.months_earlier(revenue, 1)
            ),
            revenue_yoy_pct=percent_change(
                revenue, MONTHLY_SERIES.months_earlier(revenue, 12)
            ),
            **rolling_totals,
        ),
    )


def revenue_by_category(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate revenue by month and category. An order counts once in each of its categories.

    ``orders`` can be the revenue fact or the order headers. Lines are pre-aggregated by order and
    category, which reduces the join input and avoids a distinct count.
    """
    order_category_totals = lines.groupBy("order_id", "product_category_en").agg(
        money_sum("item_total_revenue").alias("basket_revenue")
    )
    monthly = (
        lookup_join(
            order_category_totals, orders.filter(IS_RECOGNISED), "order_id", how="inner"
        )
        .groupBy(MONTH, "product_category_en")
        .agg(
            *alias_columns(
                total_orders="count(*)", total_revenue=money_sum("basket_revenue")
            )
        )
    )
    return _with_share_and_rank(monthly, "category_rank_in_month")


def build_revenue_by_state(fact: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and revenue by month and customer state."""
    monthly = (
        fact.filter(f"{IS_RECOGNISED} AND customer_state IS NOT NULL")
        .groupBy(MONTH, "customer_state")
        .agg(
            *alias_columns(
                total_orders="count(*)",
                total_customers="count(DISTINCT customer_unique_id)",
                total_revenue=money_sum("revenue_total"),
            )
        )
        .selectExpr("*", "total_revenue / total_orders AS aov")
    )
    return _with_share_and_rank(monthly, "state_rank_in_month")


def build_revenue_by_payment(fact: DataFrame) -> DataFrame:
    """Aggregate revenue by month and payment type, attributing each order to its primary type."""
    return (
        fact.filter(f"{IS_RECOGNISED} AND primary_payment_type IS NOT NULL")
        .groupBy(MONTH, "primary_payment_type")
        .agg(
            *alias_columns(
                total_orders="count(*)",
                total_revenue=money_sum("revenue_total"),
                avg_installments="avg(installments_max)",
            )
        )
        .withColumn(
            "share_of_month_revenue", share_within(to_cents("total_revenue"), MONTH)
        )
    )


def build_revenue_summary(
    fact: DataFrame, by_category: DataFrame, by_state: DataFrame, by_payment: DataFrame
) -> DataFrame:
    """Build a one-row summary of totals, YoY growth, and the top category, state and payment type.

    Growth compares the last 365 days with the previous 365. Both periods are anchored to the
    latest purchase date in the data, so the result does not depend on the current date.
    """
    latest_date = F.max("order_purchase_date").over(DAILY_SERIES.whole)
    daily = (
        fact.filter(IS_RECOGNISED)
        .groupBy("order_purchase_date")
        .agg(*alias_columns(orders="count(*)", revenue=money_sum("revenue_total")))
        .withColumn("age", F.datediff(latest_date, "order_purchase_date"))
    )

    def sum_annual_revenue(years_back: int) -> Column:
        revenue_in_year = f"IF(age DIV {DAYS_PER_YEAR} = {years_back}, revenue, NULL)"
        return F.coalesce(money_sum(revenue_in_year), F.lit(0.0))

    totals = daily.agg(
        *alias_columns(
            total_orders="coalesce(sum(orders), 0)",
            total_revenue=money_sum("revenue"),
            last_12m_revenue=sum_annual_revenue(0),
            prior_12m_revenue=sum_annual_revenue(1),
        )
    )
    return totals.select(
        "*",
        *alias_columns(
            aov="try_divide(total_revenue, total_orders)",
            yoy_growth_pct=percent_change(
                to_cents("last_12m_revenue"), to_cents("prior_12m_revenue")
            ),
            top_category=_top_member_by_revenue(by_category, "product_category_en"),
            top_customer_state=_top_member_by_revenue(by_state, "customer_state"),
            top_payment_type=_top_member_by_revenue(by_payment, "primary_payment_type"),
        ),
    )


def _with_share_and_rank(monthly: DataFrame, rank_column: str) -> DataFrame:
    return monthly.withColumns(
        {
            "revenue_share_of_month": share_within(to_cents("total_revenue"), MONTH),
            rank_column: dense_rank_within("total_revenue", MONTH),
        }
    )


def _top_member_by_revenue(mart: DataFrame, dimension: str) -> Column:
    totals = mart.groupBy(dimension).agg(money_sum("total_revenue").alias("earned"))
    return totals.agg(first_by(dimension, "-earned")).scalar()
