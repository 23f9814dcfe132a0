"""Streaming jobs for raw quotes. The daily table is their state, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.market import tables
from assayline.market.daily import daily_returns
from assayline.market.volatility import build_risk_snapshot
from assayline.plans.market_incremental import DailyMerge, merge_daily_quotes
from assayline.sources.warehouse import Transaction, Warehouse
from assayline.streaming.runner import start_stream


def keep_index_daily_current(
    lines: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the daily table; a quote only replaces a lower-ranked one."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        merge_daily_quotes(txn, batch_df, registry)

    return start_stream(lines, warehouse, [tables.INDEX_DAILY], process_batch, interval)


def keep_risk_snapshot_current(
    lines: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily table along with each index's latest return, risk and drawdown.

    Run this instead of ``keep_index_daily_current``, not alongside it.
    """
    table = tables.RISK_SNAPSHOT

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        merge = merge_daily_quotes(txn, batch_df, registry)
        if warehouse.exists(table):
            _update_snapshots(txn, merge)
        else:
            txn.replace(table, build_risk_snapshot(daily_returns(merge.days())))

    return start_stream(
        lines, warehouse, [table, tables.INDEX_DAILY], process_batch, interval
    )


def _update_snapshots(txn: Transaction, merge: DailyMerge) -> None:
    """Recompute snapshots for changed indices, dropping any left with only zero-OHLC stub rows.

    The table has one row per index and a day's quotes update them all, so it is fully overwritten.
    """
    existing = txn.warehouse.read(tables.RISK_SNAPSHOT)
    starts = txn.hold(_find_window_starts(merge.changed, existing))
    (min_month,) = starts.selectExpr(
        "min(coalesce(date_format(start, 'yyyy-MM'), ''))"
    ).first()
    if min_month is None:
        return
    months = [
        month for month in txn.partitions(tables.INDEX_DAILY) if month >= min_month
    ]
    with_start = merge.days(months).join(starts, "index_name")
    quotes = with_start.filter("start IS NULL OR trade_date >= start")
    unchanged = existing.join(starts, "index_name", "left_anti")
    txn.replace(
        tables.RISK_SNAPSHOT,
        build_risk_snapshot(daily_returns(quotes)).unionByName(unchanged),
    )


def _find_window_starts(changed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the date from which to recompute each changed index's snapshot.

    New and corrected days can only move the start of the longest window forward. A day that becomes
    a zero-OHLC stub pulls an older day into the window; only then is the full history read.
    """
    indices = changed.groupBy("index_name").agg(
        F.some("is_zero_ohlc").alias("got_stub")
    )
    return indices.join(snapshots, "index_name", "left").selectExpr(
        "index_name", "IF(got_stub, NULL, span_start) AS start"
    )
