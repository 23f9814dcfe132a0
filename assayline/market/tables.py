"""Market table definitions and their data quality rules. Bronze rules are in the manifest."""

from assayline.quality.rules import drop, warn
from assayline.sources.warehouse import (
    BRONZE,
    GOLD,
    INGESTION_STAMP,
    MODELS,
    QUALITY,
    SILVER,
    SUMMARY_STAMP,
    Partitioning,
    Table,
)

# Rules a quote must pass to count as a trading day.
QUOTE_RULES = (
    drop("real_trade_date", "trade_date IS NOT NULL"),
    drop("positive_close", "close > 0"),
)

_INDEX_NAME_RULE = drop("index_name_not_null", "index_name IS NOT NULL")
_MONTHLY_RETURN_IN_RANGE = (
    "monthly_return_pct IS NULL OR monthly_return_pct BETWEEN -60 AND 60"
)
_DRAWDOWN_SIGN_RULE = warn(
    "drawdown_non_positive", "drawdown_pct IS NULL OR drawdown_pct <= 0"
)

INDEX_BRONZE = Table(BRONZE, "market_bronze_ingest", stamp=INGESTION_STAMP)
VIX_BRONZE = Table(BRONZE, "vix_bronze", stamp=INGESTION_STAMP)

VIX_DAILY = Table(
    SILVER,
    "market_vix_daily",
    rules=(warn("vix_reasonable_range", "close BETWEEN 8 AND 100"),),
)
INDEX_DAILY = Table(
    SILVER,
    "market_index_daily",
    rules=(
        _INDEX_NAME_RULE,
        warn("ohlc_sanity", "is_zero_ohlc OR close BETWEEN low AND high"),
    ),
    key=("index_name", "trade_date"),
    partitioning=Partitioning("month", "date_format(trade_date, 'yyyy-MM')"),
)
DAILY_RETURNS = Table(
    SILVER,
    "market_daily_returns",
    rules=(
        *QUOTE_RULES,
        warn(
            "return_range_sanity",
            "daily_return_pct IS NULL OR daily_return_pct BETWEEN -30 AND 30",
        ),
    ),
)
DAILY_VOLATILITY = Table(
    SILVER,
    "market_daily_volatility",
    rules=(
        *QUOTE_RULES,
        warn("true_range_non_negative", "true_range IS NULL OR true_range >= 0"),
        _DRAWDOWN_SIGN_RULE,
    ),
)
SECTOR_MONTHS = Table(
    SILVER,
    "sector_monthly_returns",
    rules=(
        drop("month_not_null", "trade_month_date IS NOT NULL"),
        _INDEX_NAME_RULE,
        warn("return_range_sanity", _MONTHLY_RETURN_IN_RANGE),
    ),
)

MONTHLY_TRENDS = Table(
    GOLD,
    "market_monthly_trends",
    rules=(warn("monthly_return_range", _MONTHLY_RETURN_IN_RANGE),),
    key=("index_name", "trade_month_date"),
    partitioning=Partitioning("year", "year(trade_month_date)"),
)
YEARLY_TRENDS = Table(GOLD, "market_yearly_trends")
TRENDS_SUMMARY = Table(GOLD, "market_trends_summary", stamp=SUMMARY_STAMP)
GOLD_DAILY_VOLATILITY = Table(
    GOLD, "market_daily_volatility", rules=(_DRAWDOWN_SIGN_RULE,)
)
MONTHLY_VOLATILITY = Table(GOLD, "market_monthly_volatility")
VOLATILITY_SUMMARY = Table(GOLD, "market_volatility_summary", stamp=SUMMARY_STAMP)
SECTOR_MOMENTUM = Table(
    GOLD,
    "sector_momentum",
    rules=(warn("month_not_null", "trade_month_date IS NOT NULL"),),
)
LEADERS_LAGGARDS = Table(
    GOLD,
    "sector_leaders_laggards",
    rules=(warn("label_not_null", "position_label IS NOT NULL"),),
)
ROTATION_SUMMARY = Table(GOLD, "sector_rotation_summary", stamp=SUMMARY_STAMP)
FORECAST_FEATURES = Table(GOLD, "market_forecast_features")
RETURN_DISTRIBUTION = Table(GOLD, "market_return_distribution")
RISK_SNAPSHOT = Table(GOLD, "market_risk_snapshot")

QUARANTINE = Table(QUALITY, "market_quarantine", stamp=INGESTION_STAMP)
MONTH_CHANGES = Table(QUALITY, "market_month_changes")
SIGNAL_CHANGES = Table(QUALITY, "market_signal_changes")
CHOSEN_BENCHMARK = Table(QUALITY, "market_benchmark")
FILE_AUDIT = Table(QUALITY, "market_file_audit", stamp=SUMMARY_STAMP)
EXPECTATION_REPORT = Table(QUALITY, "market_expectation_report", stamp=SUMMARY_STAMP)

RETURN_MODEL = Table(MODELS, "next_day_return", stamp=SUMMARY_STAMP)
VOLATILITY_MODEL = Table(MODELS, "volatility", stamp=SUMMARY_STAMP)
VOLATILITY_ERRORS = Table(MODELS, "volatility_errors", stamp=SUMMARY_STAMP)
RETURN_FORECAST = Table(GOLD, "next_day_return_forecast")
VOLATILITY_FORECAST = Table(GOLD, "volatility_forecast")
