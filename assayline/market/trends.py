"""Monthly and yearly returns and valuations of each index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import Expression, alias_columns
from assayline.functions.stats import first_by, percent_change
from assayline.market.daily import BENCHMARK, INDEX_MONTHS

ROLLING_MONTHS = (3, 6)


def aggregate_monthly_bars(daily: DataFrame, **aggregations: Expression) -> DataFrame:
    """Compute the given aggregations, first and last close, and return per index and month."""
    group_keys = alias_columns(
        trade_month_date="trunc(trade_date, 'month')",
        index_name="index_name",
        index_category="index_category",
        trade_year="year(trade_date)",
        trade_month="month(trade_date)",
    )
    open_close = alias_columns(
        month_open="min_by(close, trade_date)", month_close="max_by(close, trade_date)"
    )
    return (
        daily.groupBy(*group_keys)
        .agg(*alias_columns(**aggregations), *open_close)
        .withColumn("monthly_return_pct", percent_change("month_close", "month_open"))
    )


def compute_monthly_metrics(returns: DataFrame) -> DataFrame:
    """Compute the monthly trend metrics that depend only on that month's daily rows."""
    return aggregate_monthly_bars(
        returns,
        total_trading_days="count(*)",
        avg_daily_return_pct="avg(daily_return_pct)",
        avg_pe="avg(pe)",
        avg_pb="avg(pb)",
        avg_div_yield="avg(div_yield)",
    )


def with_month_comparisons(monthly: DataFrame) -> DataFrame:
    """Add month-over-month and year-over-year return changes, and rolling sums of returns.

    Changes are in percentage points and use calendar offsets, so they are null if the comparison
    month is missing. Rolling sums use row-based windows.
    """
    monthly_return = F.col("monthly_return_pct")
    rolling_cols = {
        f"rolling_return_{size}m": F.sum(monthly_return).over(
            INDEX_MONTHS.trailing(size)
        )
        for size in ROLLING_MONTHS
    }
    return monthly.withColumns(
        {
            "return_mom_pct": monthly_return
            - INDEX_MONTHS.months_earlier(monthly_return, 1),
            "return_yoy_pct": monthly_return
            - INDEX_MONTHS.months_earlier(monthly_return, 12),
            **rolling_cols,
        }
    )


def build_monthly_trends(returns: DataFrame) -> DataFrame:
    """Build monthly returns and valuations per index, with comparisons to prior months."""
    return with_month_comparisons(compute_monthly_metrics(returns))


def build_yearly_trends(monthly: DataFrame) -> DataFrame:
    """Aggregate monthly trends by index and year. Monthly returns are summed, not compounded."""
    yearly = monthly.groupBy("trade_year", "index_name", "index_category").agg(
        *alias_columns(
            total_months="count(*)",
            total_trading_days="sum(total_trading_days)",
            annual_return_pct="sum(monthly_return_pct)",
            max_monthly_return="max(monthly_return_pct)",
            min_monthly_return="min(monthly_return_pct)",
            avg_monthly_return="avg(monthly_return_pct)",
            avg_pe="avg(avg_pe)",
            avg_pb="avg(avg_pb)",
            year_start_date="min(trade_month_date)",
        )
    )
    prev_year_return = INDEX_MONTHS.periods_earlier(
        "annual_return_pct", "trade_year", 1
    )
    return yearly.withColumn(
        "return_yoy_pct", F.col("annual_return_pct") - prev_year_return
    )


def build_trends_summary(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return one row with the best and worst index YTD and the latest benchmark valuation.

    Ordering by year first finds the latest year and its best and worst index in a single pass.
    """
    yearly = returns.groupBy("index_name", "trade_year").agg(
        *alias_columns(
            last_date="max(trade_date)",
            ytd=percent_change(
                "max_by(close, trade_date)", "min_by(close, trade_date)"
            ),
            pe="max_by(pe, trade_date)",
            pb="max_by(pb, trade_date)",
            is_benchmark=F.col("index_name") == benchmark,
        )
    )
    candidate = "struct(index_name, ytd)"
    summary = yearly.agg(
        *alias_columns(
            data_through_date="max(last_date)",
            total_indices="count(DISTINCT index_name)",
            best=first_by(candidate, "-trade_year", "-ytd"),
            worst=first_by(candidate, "-trade_year", "ytd"),
            valued=first_by(
                "struct(trade_year, pe, pb)", "-trade_year", where="is_benchmark"
            ),
        )
    )
    is_valuation_current = "valued.trade_year = year(data_through_date)"
    return summary.selectExpr(
        "data_through_date",
        "total_indices",
        "best.index_name AS best_ytd_index",
        "best.ytd AS best_ytd_return_pct",
        "worst.index_name AS worst_ytd_index",
        "worst.ytd AS worst_ytd_return_pct",
        f"IF({is_valuation_current}, valued.pe, NULL) AS benchmark_latest_pe",
        f"IF({is_valuation_current}, valued.pb, NULL) AS benchmark_latest_pb",
    )
