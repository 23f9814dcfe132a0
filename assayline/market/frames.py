"""Shared intermediate market DataFrames, derived lazily from raw Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.market import daily, features, volatility
from assayline.market.tables import QUOTE_RULES
from assayline.operators.joins import lookup_join
from assayline.quality.rules import RuleValidator, filter_valid_rows
from assayline.sources.raw import read_raw
from assayline.sources.warehouse import INGESTION_STAMP


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Parse the numeric and date columns of raw quote lines without applying validation rules.

    The ingestion timestamp is ``landed_at`` if that column exists, otherwise the current time.
    """
    ingested_at = (
        F.col("landed_at") if "landed_at" in lines.columns else F.current_timestamp()
    )
    return daily.with_trade_date(daily.parse_numeric_columns(lines)).withColumn(
        INGESTION_STAMP, ingested_at
    )


def validate_quotes(lines: DataFrame, registry: DataFrame) -> RuleValidator:
    """Return a quote rule validator for lines from registered files; other lines are not counted."""
    registered_lines = lookup_join(lines, registry, "source_file", how="left_semi")
    return RuleValidator(parse_quotes(registered_lines), QUOTE_RULES)


class MarketFrames:
    """Lazy DataFrames over the tables in ``data_dir``; no data is read until an action runs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @cached_property
    def registry(self) -> DataFrame:
        return read_raw(self._spark, self._data_dir, "index_registry")

    @cached_property
    def index_lines(self) -> DataFrame:
        return read_raw(self._spark, self._data_dir, "index_quotes")

    @cached_property
    def index_quotes(self) -> DataFrame:
        return parse_quotes(self.index_lines)

    @cached_property
    def vix_quotes(self) -> DataFrame:
        return parse_quotes(read_raw(self._spark, self._data_dir, "vix_quotes"))

    @cached_property
    def vix(self) -> DataFrame:
        return daily.vix_daily(filter_valid_rows(self.vix_quotes, QUOTE_RULES))

    @cached_property
    def daily(self) -> DataFrame:
        # Validate after deduplication: a day's maximum close is positive if any close is, and
        # filtering first would parse the closes twice.
        return filter_valid_rows(
            daily.index_daily(self.index_quotes, self.registry), QUOTE_RULES
        )

    @cached_property
    def returns(self) -> DataFrame:
        return daily.daily_returns(self.daily)

    @cached_property
    def volatility(self) -> DataFrame:
        return volatility.build_daily_volatility(self.returns, self.vix)

    @cached_property
    def features(self) -> DataFrame:
        return features.forecast_features(self.returns, self.vix)
