"""Transform raw quote lines into one validated row per index and trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.dates import calendar_parts
from assayline.functions.parsing import decimal_number, iso_date
from assayline.functions.stats import percent_change
from assayline.operators.joins import lookup_join
from assayline.operators.series import TimeSeriesSpec

BENCHMARK = "CORE 50"

INDEX_DAYS = TimeSeriesSpec(("index_name",), "trade_date")
INDEX_MONTHS = TimeSeriesSpec(("index_name",), "trade_month_date")

# Deduplication keeps each day's greatest quote, comparing columns in this order; nulls sort lowest.
PRICE_COLUMNS = ("close", "open", "high", "low")
VOLUME_COLUMNS = ("volume", "turnover")
VALUATION_COLUMNS = ("pe", "pb", "div_yield")
QUOTE_PRECEDENCE = (*PRICE_COLUMNS, *VOLUME_COLUMNS, *VALUATION_COLUMNS)


def parse_numeric_columns(lines: DataFrame) -> DataFrame:
    """Replace each ``X_text`` column except the date with numeric ``X``, null if unparseable."""
    return lines.select(
        *(
            (
                decimal_number(name).alias(name.removesuffix("_text"))
                if name.endswith("_text") and name != "date_text"
                else name
            )
            for name in lines.columns
        )
    )


def with_trade_date(quotes: DataFrame) -> DataFrame:
    """Add ``trade_date``, which is null unless ``date_text`` is a valid date in strict ISO format."""
    return quotes.withColumn("trade_date", iso_date("date_text"))


def vix_daily(quotes: DataFrame) -> DataFrame:
    """Select the daily VIX columns from valid quotes, keeping the publisher's change figures."""
    return quotes.select(
        "trade_date",
        "open",
        "high",
        "low",
        "close",
        "previous_close",
        "change_abs",
        "change_pct",
        "ingestion_ts",
    )


def index_daily(
    quotes: DataFrame, registry: DataFrame, zero_is_stub: bool = False
) -> DataFrame:
    """Deduplicate valid, possibly conflicting quotes to one row per registered index and day.

    ``is_zero_ohlc`` flags a stub: a day whose open, high or low is null, or also zero when
    ``zero_is_stub`` is set.

    The registry is joined first, so a job limited to some categories prunes other lines at the scan.
    A repeatedly re-sent file can account for most lines; partial aggregation removes its duplicates
    before the shuffle. Prices are aggregated separately, so the other columns can be pruned when a
    job needs only prices.
    """
    registered_quotes = lookup_join(
        quotes, registry, "source_file", how="inner"
    ).withColumns(
        {
            column: F.when(F.col("has_volume"), F.col(column))
            for column in VOLUME_COLUMNS
        }
    )
    deduplicated = registered_quotes.groupBy(
        "index_name", "trade_date", "index_category"
    ).agg(
        *alias_columns(
            prices=F.max(F.struct(*PRICE_COLUMNS)),
            quote=F.max(F.struct(*QUOTE_PRECEDENCE)),
            ingestion_ts="max(ingestion_ts)",
        )
    )
    is_missing_template = (
        "coalesce(prices.{}, 0) = 0" if zero_is_stub else "prices.{} IS NULL"
    )
    is_stub = " OR ".join(
        is_missing_template.format(column) for column in ("open", "high", "low")
    )
    return deduplicated.selectExpr(
        "trade_date",
        "index_name",
        "index_category",
        "prices.open",
        "prices.high",
        "prices.low",
        "prices.close",
        *(f"quote.{column}" for column in (*VOLUME_COLUMNS, *VALUATION_COLUMNS)),
        f"{is_stub} AS is_zero_ohlc",
        "ingestion_ts",
    )


def filter_traded_days(daily: DataFrame) -> DataFrame:
    """Keep days with complete OHLC prices. Apply before any window, or stubs count as rows."""
    return daily.filter("NOT is_zero_ohlc")


def daily_returns(daily: DataFrame) -> DataFrame:
    """Compute each index's return since its previous trading day and add calendar columns."""
    return (
        filter_traded_days(daily)
        .withColumn("prev_close", INDEX_DAYS.lag("close"))
        .select(
            "*",
            percent_change("close", "prev_close").alias("daily_return_pct"),
            *calendar_parts("trade_date"),
        )
    )


def with_vix_close(df: DataFrame, vix: DataFrame) -> DataFrame:
    """Add ``vix_close``, the maximum VIX close for the same trade date."""
    vix_closes = vix.groupBy("trade_date").agg(*alias_columns(vix_close="max(close)"))
    # Safe to broadcast: there is only one row per day.
    joined = df.join(F.broadcast(vix_closes), "trade_date", "left")
    return joined.selectExpr(*df.columns, "vix_close")
