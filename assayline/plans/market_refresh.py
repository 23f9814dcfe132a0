"""Full refresh of the market pipeline, from landed CSV files to bronze, silver and gold."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from assayline.market import (
    daily,
    distributions,
    features,
    rotation,
    tables,
    trends,
    volatility,
)
from assayline.market.feeds import feed_status, require_no_blocking_feeds
from assayline.plans.market_benchmark import benchmark_to_dataframe, load_benchmark
from assayline.quality.rules import RuleValidator
from assayline.session import run_concurrently, temporary_settings
from assayline.sources.landing import (
    NO_EXTRA_FIELDS_RULE,
    EXTRA_FIELDS_COLUMN,
    RegisteredFiles,
    get_small_file_settings,
    read_typed_or_empty,
    read_typed,
)
from assayline.sources.manifest import Source, load_manifest
from assayline.sources.warehouse import Table, Warehouse

LOG = logging.getLogger(__name__)

PUBLISHED_TABLES = (
    tables.INDEX_BRONZE,
    tables.VIX_BRONZE,
    tables.VIX_DAILY,
    tables.INDEX_DAILY,
    tables.DAILY_RETURNS,
    tables.DAILY_VOLATILITY,
    tables.SECTOR_MONTHS,
    tables.MONTHLY_TRENDS,
    tables.YEARLY_TRENDS,
    tables.TRENDS_SUMMARY,
    tables.GOLD_DAILY_VOLATILITY,
    tables.MONTHLY_VOLATILITY,
    tables.VOLATILITY_SUMMARY,
    tables.SECTOR_MOMENTUM,
    tables.LEADERS_LAGGARDS,
    tables.ROTATION_SUMMARY,
    tables.FORECAST_FEATURES,
    tables.RETURN_DISTRIBUTION,
)


def ingest_index_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Load only the registered index files into bronze, and return the stored rows."""
    manifest = load_manifest(spark, "market", manifest_path)
    registry = read_typed(spark, manifest["index_registry"], landing_dir)
    source = manifest["index_quotes"]
    with temporary_settings(spark, get_small_file_settings(spark)):
        files = RegisteredFiles(spark, source, landing_dir, registry)
        files.check()
        return Warehouse(spark, output_dir).publish(
            _with_source_rules(source, tables.INDEX_BRONZE),
            daily.parse_numeric_columns(files.lines()),
        )


def check_landed_feeds(
    spark: SparkSession,
    landing_dir: str,
    manifest_path: str | None = None,
    benchmark: str | None = None,
) -> DataFrame:
    """Return the status of each configured feed and whether a refresh can start."""
    manifest = load_manifest(spark, "market", manifest_path)
    benchmark = benchmark or manifest["index_registry"].benchmark or daily.BENCHMARK
    registry = read_typed(spark, manifest["index_registry"], landing_dir).drop(
        EXTRA_FIELDS_COLUMN
    )
    raw_vix = read_typed_or_empty(spark, manifest["vix_quotes"], landing_dir)
    with temporary_settings(spark, get_small_file_settings(spark)):
        files = RegisteredFiles(spark, manifest["index_quotes"], landing_dir, registry)
        return feed_status(files.lines(), registry, raw_vix, benchmark)


def refresh_market(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None,
    manifest_path: str | None = None,
    benchmark: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all market tables from the landed files, and return each table's row count.

    Nothing is written if the manifest is unreadable or a file has no data rows. A missing
    registered file or a benchmark without quotes is logged, or raises ``BlockedRefresh`` if
    ``strict`` is set. The benchmark defaults to the manifest's, then to the one stored in the
    warehouse. Each table is built from its stored upstream tables, so an interrupted job can
    safely be rerun.
    """
    manifest = load_manifest(spark, "market", manifest_path)
    warehouse = Warehouse(spark, output_dir)
    previous_benchmark = load_benchmark(warehouse)
    benchmark = benchmark or manifest["index_registry"].benchmark or previous_benchmark
    if strict:
        require_no_blocking_feeds(
            check_landed_feeds(spark, landing_dir, manifest_path, benchmark)
        )

    index_source = manifest["index_quotes"]
    vix_source = manifest["vix_quotes"]
    registry = read_typed(spark, manifest["index_registry"], landing_dir).drop(
        EXTRA_FIELDS_COLUMN
    )
    raw_vix = read_typed(spark, vix_source, landing_dir)
    with temporary_settings(spark, get_small_file_settings(spark)):
        files = RegisteredFiles(spark, index_source, landing_dir, registry)
        files.check()
        bronze = warehouse.publish_together(
            {
                _with_source_rules(
                    index_source, tables.INDEX_BRONZE
                ): daily.parse_numeric_columns(files.lines()),
                _with_source_rules(
                    vix_source, tables.VIX_BRONZE
                ): daily.parse_numeric_columns(raw_vix),
            }
        )
    if benchmark != previous_benchmark:
        warehouse.publish(
            tables.CHOSEN_BENCHMARK, benchmark_to_dataframe(spark, benchmark)
        )

    index_validator, vix_validator = (
        RuleValidator(daily.with_trade_date(df), tables.QUOTE_RULES) for df in bronze
    )
    publish = warehouse.publish
    run_concurrently(
        spark,
        lambda: publish(
            tables.INDEX_DAILY,
            daily.index_daily(index_validator.rows, registry),
            index_validator,
        ),
        lambda: publish(
            tables.VIX_DAILY, daily.vix_daily(vix_validator.rows), vix_validator
        ),
    )
    refresh_derived(warehouse)
    return warehouse.row_counts(PUBLISHED_TABLES)


def refresh_derived(warehouse: Warehouse) -> None:
    """Rebuild all tables downstream of the daily tables. Run this after merging uploads."""
    daily_quotes, vix = map(warehouse.read, (tables.INDEX_DAILY, tables.VIX_DAILY))
    benchmark = load_benchmark(warehouse)
    publish = warehouse.publish
    returns = publish(tables.DAILY_RETURNS, daily.daily_returns(daily_quotes))
    run_concurrently(
        warehouse.spark,
        lambda: _publish_volatility(warehouse, returns, vix, benchmark),
        lambda: _publish_rotation(warehouse, returns, benchmark),
        lambda: _publish_trends(warehouse, returns, benchmark),
        lambda: publish(
            tables.RETURN_DISTRIBUTION, distributions.return_distribution(returns)
        ),
    )


def _with_source_rules(source: Source, table: Table) -> Table:
    return replace(
        table,
        rules=(*source.rules, NO_EXTRA_FIELDS_RULE),
        unstored=(EXTRA_FIELDS_COLUMN,),
    )


def _publish_trends(warehouse: Warehouse, returns: DataFrame, benchmark: str) -> None:
    monthly = warehouse.publish(
        tables.MONTHLY_TRENDS, trends.build_monthly_trends(returns)
    )
    warehouse.publish(tables.YEARLY_TRENDS, trends.build_yearly_trends(monthly))
    warehouse.publish(
        tables.TRENDS_SUMMARY, trends.build_trends_summary(returns, benchmark)
    )


def _publish_volatility(
    warehouse: Warehouse, returns: DataFrame, vix: DataFrame, benchmark: str
) -> None:
    daily_volatility = warehouse.publish(
        tables.DAILY_VOLATILITY, volatility.build_daily_volatility(returns, vix)
    )
    warehouse.publish_together(
        {
            tables.FORECAST_FEATURES: features.forecast_features(
                features.as_returns(daily_volatility), vix
            ),
            tables.GOLD_DAILY_VOLATILITY: daily_volatility,
            tables.MONTHLY_VOLATILITY: volatility.build_monthly_volatility(
                daily_volatility
            ),
            tables.VOLATILITY_SUMMARY: volatility.build_volatility_summary(
                daily_volatility, benchmark
            ),
        }
    )


def _publish_rotation(warehouse: Warehouse, returns: DataFrame, benchmark: str) -> None:
    months = warehouse.publish(
        tables.SECTOR_MONTHS, rotation.sector_months(returns, benchmark)
    )
    if months.filter("relative_strength IS NOT NULL").isEmpty():
        LOG.warning(
            "The benchmark %s has no monthly returns: no relative strength", benchmark
        )
    warehouse.publish_together(
        {
            tables.SECTOR_MOMENTUM: rotation.with_momentum(months),
            tables.LEADERS_LAGGARDS: rotation.leaders_and_laggards(months),
            tables.ROTATION_SUMMARY: rotation.rotation_summary(months),
        }
    )
