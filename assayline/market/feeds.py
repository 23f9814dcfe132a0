"""Availability, validity and freshness checks for each configured feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.market import daily
from assayline.market.audit import ALL_DAYS
from assayline.market.frames import parse_quotes
from assayline.market.tables import QUOTE_RULES
from assayline.operators.frames import small_frame, union_all
from assayline.operators.lineage import materialize
from assayline.quality.rules import filter_valid_rows

MAX_NAMES_PER_MESSAGE = 20


class BlockedRefresh(Exception):
    """Raised when a feed required by the market tables is missing or unusable."""


def feed_status(
    lines: DataFrame,
    registry: DataFrame,
    vix_lines: DataFrame,
    benchmark: str = daily.BENCHMARK,
) -> DataFrame:
    """Return a status row for each registered index, the benchmark (registered or not) and the VIX.

    A feed's lag is the number of days after its last date on which any index traded. A missing
    feed blocks the refresh, as does a benchmark with no trading days.
    """
    daily_quotes = daily.index_daily(
        filter_valid_rows(parse_quotes(lines), QUOTE_RULES), registry
    )
    traded_days = materialize(
        daily.filter_traded_days(daily_quotes).select("index_name", "trade_date")
    )
    last_dates = traded_days.groupBy("index_name").agg(
        F.max("trade_date").alias("last_date")
    )
    landed_files = (
        lines.select("source_file").distinct().withColumn("has_landed", F.lit(True))
    )
    benchmark_role = small_frame(
        lines.sparkSession,
        [(benchmark, "benchmark")],
        "index_name STRING, feed_role STRING",
    )
    indices = (
        registry.select("source_file", "index_name")
        .join(landed_files, "source_file", "left")
        .join(last_dates, "index_name", "left")
        .join(benchmark_role, "index_name", "full")
        .fillna({"feed_role": "index", "has_landed": False})
    )
    vix = parse_quotes(vix_lines).selectExpr(
        "'vix' AS feed_role",
        "count(*) > 0 AS has_landed",
        "max(trade_date) FILTER (WHERE close > 0) AS last_date",
    )
    feeds = union_all([indices, vix]).join(
        _count_days_behind(traded_days, vix), "last_date", "left"
    )
    status_expr = """
        CASE WHEN feed_role = 'benchmark' AND source_file IS NULL THEN 'unregistered'
             WHEN NOT has_landed THEN 'absent'
             WHEN last_date IS NULL THEN 'unusable'
             WHEN trading_days_behind > 0 THEN 'stale'
             ELSE 'current'
        END"""
    statuses = materialize(
        feeds.selectExpr(
            "feed_role",
            "source_file",
            "index_name",
            "last_date",
            "trading_days_behind",
            f"{status_expr} AS status",
            "NOT has_landed OR feed_role = 'benchmark' AND last_date IS NULL AS blocks_refresh",
        )
    )
    return statuses.withColumn(
        "refresh_allowed", statuses.agg(~F.some("blocks_refresh")).scalar()
    )


def require_no_blocking_feeds(feeds: DataFrame) -> None:
    """Raise ``BlockedRefresh`` listing the blocking feeds if ``feed_status`` found any."""
    reason_col = F.expr("concat(coalesce(index_name, feed_role), ' is ', status)")
    blocking = (
        feeds.filter("blocks_refresh")
        .orderBy("feed_role", "index_name")
        .select(reason_col)
    )
    if examples := blocking.take(MAX_NAMES_PER_MESSAGE):
        reasons = ", ".join(reason for (reason,) in examples)
        raise BlockedRefresh(f"{blocking.count()} feed(s) block the refresh: {reasons}")


def _count_days_behind(traded_days: DataFrame, vix: DataFrame) -> DataFrame:
    """Count the trading days after each date that could be a feed's last date."""
    dates = traded_days.selectExpr("trade_date", "1 AS counts").union(
        vix.selectExpr("last_date", "0")
    )
    calendar = dates.groupBy("trade_date").agg(F.max("counts").alias("counts"))
    lag_days = F.sum("counts").over(ALL_DAYS.whole) - F.sum("counts").over(
        ALL_DAYS.so_far
    )
    # Safe to broadcast: the calendar has only one row per day.
    return F.broadcast(
        calendar.select(
            *alias_columns(last_date="trade_date", trading_days_behind=lag_days)
        )
    )
