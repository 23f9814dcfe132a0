"""Daily feature matrix for forecasting. No feature uses future data (no look-ahead bias)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.dates import calendar_parts, cyclical_encoding
from assayline.market.daily import INDEX_DAYS, with_vix_close
from assayline.market.volatility import (
    VOLATILITY_DAYS,
    with_ranges,
    with_rolling_volatility,
)

LAG_DAYS = (1, 5, 21)
MEAN_DAYS = (5, 21)
MONTHS_PER_YEAR = 12
TRADING_DAYS_PER_WEEK = 5


def lagged_returns(lags: Sequence[int] = LAG_DAYS) -> dict[str, Column]:
    """Build ``lag_return_<n>d`` columns: the index's daily return n trading days earlier."""
    return {
        f"lag_return_{days}d": INDEX_DAYS.lag("daily_return_pct", days) for days in lags
    }


def rolling_means(windows: Sequence[int] = MEAN_DAYS) -> dict[str, Column]:
    """Build ``rolling_mean_<n>d`` columns: the mean of the index's last n closes."""
    mean_close = F.avg("close")
    return {
        f"rolling_mean_{days}d": mean_close.over(INDEX_DAYS.trailing(days))
        for days in windows
    }


def seasonality_features() -> list[Column]:
    """Return sine and cosine encodings of the month of the year and the day of the trading week."""
    return [
        *cyclical_encoding("trade_month", MONTHS_PER_YEAR, "month"),
        *cyclical_encoding("day_of_week", TRADING_DAYS_PER_WEEK, "dow"),
    ]


def as_returns(volatility: DataFrame) -> DataFrame:
    """Convert the daily volatility table to daily returns, keeping its rolling volatilities."""
    return volatility.drop("vix_close").select("*", *calendar_parts("trade_date"))


def forecast_features(
    returns: DataFrame,
    vix: DataFrame,
    lag_days: Sequence[int] = LAG_DAYS,
    mean_days: Sequence[int] = MEAN_DAYS,
    volatility_days: Sequence[int] = VOLATILITY_DAYS,
) -> DataFrame:
    """Build lagged return, rolling, calendar and valuation features for each trading day.

    Rolling volatility columns already present in ``returns`` are not recomputed.
    """
    lags = lagged_returns(lag_days)
    means = rolling_means(mean_days)
    missing_windows = [
        days
        for days in volatility_days
        if f"rolling_vol_{days}d" not in returns.columns
    ]
    features = with_rolling_volatility(
        with_ranges(returns).withColumns(lags | means), missing_windows
    )
    return with_vix_close(features, vix).select(
        "trade_date",
        "index_name",
        "index_category",
        "close",
        "daily_return_pct",
        *lags,
        *means,
        *(f"rolling_vol_{days}d" for days in volatility_days),
        "high_low_spread_pct",
        "trade_year",
        "trade_month",
        "trade_quarter",
        "day_of_week",
        "is_month_end",
        "is_quarter_end",
        *seasonality_features(),
        "vix_close",
        "pe",
        "pb",
        "div_yield",
    )
