"""Market jobs that each build one result directly from the raw Parquet tables in ``data_dir``.

Jobs that accept ``output_dir`` apply the table's data quality rules, publish the table to that
directory and return the stored rows. If ``output_dir`` is omitted, they publish to a new
subdirectory of the shared directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from assayline.market import (
    audit,
    daily,
    distributions,
    feeds,
    forecasts,
    rotation,
    tables,
    trends,
    volatility,
)
from assayline.market.daily import BENCHMARK
from assayline.market.frames import MarketFrames, validate_quotes
from assayline.operators.joins import lookup_join
from assayline.operators.lineage import materialize
from assayline.operators.regression import model_to_dataframe
from assayline.quality.rules import RuleValidator
from assayline.sources.manifest import standard_manifest
from assayline.sources.raw import read_raw
from assayline.sources.warehouse import SUMMARY_STAMP, Warehouse, publish_result

LOG = logging.getLogger(__name__)


def market_index_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all index files and deduplicate by index and date, keeping the highest close."""
    market = MarketFrames(spark, data_dir)
    validator = validate_quotes(market.index_lines, market.registry)
    df = daily.index_daily(validator.rows, market.registry)
    return publish_result(tables.INDEX_DAILY, df, output_dir, validator)


def market_vix_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the VIX quotes that have a valid date and a positive close."""
    validator = RuleValidator(
        MarketFrames(spark, data_dir).vix_quotes, tables.QUOTE_RULES
    )
    return publish_result(
        tables.VIX_DAILY, daily.vix_daily(validator.rows), output_dir, validator
    )


def market_daily_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the return and calendar attributes for each index and trading day."""
    return publish_result(
        tables.DAILY_RETURNS, MarketFrames(spark, data_dir).returns, output_dir
    )


def market_monthly_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly returns and valuations per index, with comparisons to prior months."""
    df = trends.build_monthly_trends(MarketFrames(spark, data_dir).returns)
    return publish_result(tables.MONTHLY_TRENDS, df, output_dir)


def market_yearly_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each index's annual return, monthly extremes, valuation and year-over-year change."""
    monthly = trends.build_monthly_trends(MarketFrames(spark, data_dir).returns)
    return publish_result(
        tables.YEARLY_TRENDS, trends.build_yearly_trends(monthly), output_dir
    )


def market_trends_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Publish one row with the best and worst index YTD and the latest benchmark valuation."""
    summary = trends.build_trends_summary(
        MarketFrames(spark, data_dir).returns, benchmark
    )
    return publish_result(tables.TRENDS_SUMMARY, summary, output_dir)


def market_daily_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily ranges, rolling volatility, drawdown and VIX regime to silver and gold."""
    warehouse = Warehouse(spark, output_dir)
    silver = warehouse.publish(
        tables.DAILY_VOLATILITY, MarketFrames(spark, data_dir).volatility
    )
    return publish_result(tables.GOLD_DAILY_VOLATILITY, silver, warehouse.root)


def market_monthly_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each index's monthly risk metrics, dominant VIX regime and high-volatility flag."""
    df = volatility.build_monthly_volatility(MarketFrames(spark, data_dir).volatility)
    return publish_result(tables.MONTHLY_VOLATILITY, df, output_dir)


def market_volatility_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Publish one row with the current most/least volatile index, regime and all-time extremes."""
    summary = volatility.build_volatility_summary(
        MarketFrames(spark, data_dir).volatility, benchmark
    )
    return publish_result(tables.VOLATILITY_SUMMARY, summary, output_dir)


def market_average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's 14-day average true range (ATR) for each index."""
    return volatility.compute_average_true_range(MarketFrames(spark, data_dir).returns)


def market_drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth, duration and recovery date of each drawdown from a 52-week high."""
    return volatility.find_drawdown_episodes(
        daily.filter_traded_days(MarketFrames(spark, data_dir).daily)
    )


def sector_monthly_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Publish the monthly return, relative strength and rank of sector and broad indices."""
    df = rotation.sector_months(MarketFrames(spark, data_dir).daily, benchmark)
    return publish_result(tables.SECTOR_MONTHS, df, output_dir)


def sector_momentum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Publish monthly sector returns with rolling relative strength and a momentum signal."""
    monthly = rotation.sector_months(MarketFrames(spark, data_dir).daily, benchmark)
    return publish_result(
        tables.SECTOR_MOMENTUM, rotation.with_momentum(monthly), output_dir
    )


def sector_leaders_laggards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Publish the top and bottom three sectors of each month, one labelled row per position."""
    monthly = rotation.sector_months(MarketFrames(spark, data_dir).daily, benchmark)
    df = rotation.leaders_and_laggards(monthly)
    return publish_result(tables.LEADERS_LAGGARDS, df, output_dir)


def sector_rotation_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Publish one row with the strongest and weakest sector for the latest month and YTD."""
    monthly = rotation.relative_strengths(
        MarketFrames(spark, data_dir).daily, benchmark
    )
    return publish_result(
        tables.ROTATION_SUMMARY, rotation.rotation_summary(monthly), output_dir
    )


def sector_momentum_transitions(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Build the month-to-month transition table of sector momentum signals."""
    monthly = rotation.relative_strengths(
        MarketFrames(spark, data_dir).daily, benchmark
    )
    return rotation.momentum_transitions(rotation.with_momentum(monthly))


def market_forecast_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily feature matrix used to train the forecasting models."""
    features = MarketFrames(spark, data_dir).features
    return publish_result(tables.FORECAST_FEATURES, features, output_dir)


def market_return_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish distribution statistics of daily returns per index and year."""
    df = distributions.return_distribution(MarketFrames(spark, data_dir).returns)
    return publish_result(tables.RETURN_DISTRIBUTION, df, output_dir)


def market_return_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each index's daily returns by month of year, by quarter and by weekday."""
    return distributions.return_seasonality(MarketFrames(spark, data_dir).returns)


def returns_by_vix_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each index's returns by VIX regime."""
    return distributions.returns_by_regime(MarketFrames(spark, data_dir).volatility)


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail percentiles of returns per index category and year."""
    return distributions.return_tails(MarketFrames(spark, data_dir).returns)


def market_benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each index's yearly beta and how closely it tracked the benchmark."""
    return distributions.benchmark_beta(
        MarketFrames(spark, data_dir).returns, benchmark
    )


def next_day_return_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next-day returns with a linear baseline and publish the model and predictions."""
    warehouse = Warehouse(spark, output_dir)
    forecast = forecasts.forecast_next_day_returns(
        MarketFrames(spark, data_dir).features
    )
    warehouse.publish(tables.RETURN_MODEL, model_to_dataframe(spark, forecast.model))
    return warehouse.publish(tables.RETURN_FORECAST, forecast.rows)


def volatility_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next month's volatility and publish the model, error metrics and predictions."""
    warehouse = Warehouse(spark, output_dir)
    forecast = forecasts.forecast_next_month_volatility(
        MarketFrames(spark, data_dir).features
    )
    warehouse.publish(
        tables.VOLATILITY_MODEL, model_to_dataframe(spark, forecast.model)
    )
    metrics = warehouse.publish(
        tables.VOLATILITY_ERRORS, forecasts.evaluate_volatility_forecast(forecast.rows)
    )
    LOG.info("Volatility forecast: %s", metrics.drop(SUMMARY_STAMP).first().asDict())
    return warehouse.publish(tables.VOLATILITY_FORECAST, forecast.rows)


def market_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish line counts by outcome for each file, and quarantine the rejected lines."""
    market = MarketFrames(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    file_audit = warehouse.publish(
        tables.FILE_AUDIT, audit.build_file_audit(market.index_lines, market.registry)
    )
    warehouse.publish(
        tables.QUARANTINE, audit.get_rejected_lines(market.index_lines, market.registry)
    )
    return file_audit.drop(SUMMARY_STAMP)


def market_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each rejected raw quote line with its reason, for correction and resubmission."""
    market = MarketFrames(spark, data_dir)
    rejected = audit.get_rejected_lines(market.index_lines, market.registry)
    return publish_result(tables.QUARANTINE, rejected, output_dir)


def market_feed_gate(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Report missing, unusable or stale feeds, and whether a refresh can start."""
    market = MarketFrames(spark, data_dir)
    vix_lines = read_raw(spark, data_dir, "vix_quotes")
    return feeds.feed_status(market.index_lines, market.registry, vix_lines, benchmark)


def market_missing_days(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Find gaps in each index's history, measured in benchmark trading days."""
    return audit.find_missing_days(MarketFrames(spark, data_dir).daily, benchmark)


def market_expectation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report violation counts per market quality rule without publishing the checked tables."""
    market = MarketFrames(spark, data_dir)
    registered = lookup_join(
        market.index_quotes, market.registry, "source_file", how="left_semi"
    )
    bronze_rules = standard_manifest("market")["index_quotes"].rules
    prices = materialize(
        market.daily.drop(*daily.VOLUME_COLUMNS, *daily.VALUATION_COLUMNS)
    )
    report = audit.build_expectation_report(
        registered, bronze_rules, prices, market.vix
    )
    return publish_result(tables.EXPECTATION_REPORT, report, output_dir)
