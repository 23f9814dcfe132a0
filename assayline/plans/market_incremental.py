"""Incrementally merge uploaded quotes into the published daily and monthly tables.

Previously ingested raw records are never reread. Each day keeps the highest-precedence quote among
its existing and incoming rows, so merges are idempotent and order-independent: any split of the
records into uploads produces the same tables as a full rebuild. The daily table is partitioned by
month, and an upload rewrites only the partitions it changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.dates import utc_midnight, utc_month
from assayline.market import daily, tables, trends
from assayline.market.frames import MarketFrames, validate_quotes
from assayline.operators.frames import union_all
from assayline.operators.joins import build_shared_key_bitmap, split_by_key_bitmap
from assayline.sources.warehouse import Transaction, Warehouse

DAY_KEY = list(tables.INDEX_DAILY.key)
MONTH_KEY = list(tables.MONTHLY_TRENDS.key)
MONTH_PARTITIONING = tables.INDEX_DAILY.partitioning
TRADE_MONTH_EXPR = "trunc(trade_date, 'month') AS trade_month_date"


@dataclass(frozen=True)
class DailyMerge:
    """A staged merge into the daily table; ``changed`` holds the inserted and updated rows."""

    change: Transaction
    changed: DataFrame

    def days(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the merged daily table, optionally limited to the given month partitions."""
        return self.change.read(tables.INDEX_DAILY, partitions)


def merge_daily_quotes(
    txn: Transaction, raw_quotes: DataFrame, registry: DataFrame
) -> DailyMerge:
    """Validate raw quotes and stage an upsert into the daily table."""
    table = tables.INDEX_DAILY
    warehouse = txn.warehouse
    validator = validate_quotes(raw_quotes, registry)
    daily_quotes = daily.index_daily(validator.rows, registry)
    if warehouse.exists(table):
        incoming = txn.hold(daily_quotes)
        existing = warehouse.read(table, MONTH_PARTITIONING.values_in(incoming))
        daily_quotes = _select_rows_to_upsert(txn, incoming, existing)
    return DailyMerge(txn, txn.upsert(table, daily_quotes, validator))


def _select_rows_to_upsert(
    txn: Transaction, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    # Prefilter on the join key so that full rows are shuffled only for keys found on both sides.
    key_bitmap = txn.hold(build_shared_key_bitmap(existing, incoming, DAY_KEY))
    update_candidates, inserts = split_by_key_bitmap(incoming, key_bitmap, DAY_KEY)
    existing_matches, _ = split_by_key_bitmap(existing, key_bitmap, DAY_KEY)
    precedence = f"struct({', '.join(daily.QUOTE_PRECEDENCE)})"
    existing_precedence = existing_matches.selectExpr(
        *DAY_KEY, f"{precedence} AS rival"
    )
    return (
        update_candidates.join(existing_precedence, DAY_KEY, "left")
        .filter(f"rival IS NULL OR {precedence} > rival")
        .selectExpr(*incoming.columns)
        .unionByName(inserts)
    )


def merge_upload(
    warehouse: Warehouse, raw_quotes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Merge raw quotes into the daily and monthly tables, and return the months that changed.

    Both tables and the change report are published in one transaction. If a previous merge was
    interrupted while publishing, it is completed first and its months are included in the report.
    """
    table = tables.MONTHLY_TRENDS
    resumed = warehouse.resume(tables.MONTH_CHANGES)
    reports = [warehouse.read(tables.MONTH_CHANGES)] if resumed else []
    with warehouse.changing(tables.INDEX_DAILY, table, tables.MONTH_CHANGES) as txn:
        merge = merge_daily_quotes(txn, raw_quotes, registry)
        if warehouse.exists(table):
            before, after = _recompute_affected_months(txn, merge)
            txn.upsert(table, after, removed=before.join(after, MONTH_KEY, "left_anti"))
        else:
            after = txn.upsert(
                table, trends.build_monthly_trends(daily.daily_returns(merge.days()))
            )
            before = after.filter("false")
        txn.replace(
            tables.MONTH_CHANGES,
            union_all([*reports, find_changed_months(before, after)]),
        )
    return warehouse.read(tables.MONTH_CHANGES)


def _recompute_affected_months(
    txn: Transaction, merge: DailyMerge
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new monthly rows for each index, from its first changed month onward.

    Daily rows are read only for each changed month and the following month, whose first return
    depends on the previous close. All other months reuse their stored metrics for comparisons and
    rolling sums, and are represented in the daily series by one row holding the monthly close.
    """
    existing = txn.warehouse.read(tables.MONTHLY_TRENDS)
    changed = merge.changed.selectExpr(
        "index_name", TRADE_MONTH_EXPR, "true AS changed"
    ).distinct()
    months = txn.hold(
        existing.join(changed, "index_name", "left_semi")
        .join(changed, MONTH_KEY, "full")
        .withColumn(
            "redone", F.count("changed").over(daily.INDEX_MONTHS.trailing(2)) > 0
        )
        .withColumn("affected", F.count("changed").over(daily.INDEX_MONTHS.so_far) > 0)
    )
    stale_months = months.filter("redone").selectExpr(
        *MONTH_KEY, "trade_month_date AS trade_date"
    )
    reused_months = months.filter("NOT redone")

    daily_quotes = merge.days(MONTH_PARTITIONING.values_in(stale_months)).selectExpr(
        "*", TRADE_MONTH_EXPR
    )
    closes = reused_months.selectExpr(
        "index_name",
        "trade_month_date AS trade_date",
        "month_close AS close",
        "false is_zero_ohlc",
    )
    returns = daily.daily_returns(
        union_all([daily_quotes.join(stale_months, MONTH_KEY, "left_semi"), closes])
    )
    recomputed = trends.compute_monthly_metrics(
        returns.dropna(subset="trade_month_date").drop("trade_month_date")
    )
    metrics = trends.with_month_comparisons(
        recomputed.unionByName(reused_months.select(recomputed.columns))
    )

    affected = months.filter("affected")
    before = affected.filter("total_trading_days IS NOT NULL").select(existing.columns)
    return before, txn.hold(metrics.join(affected, MONTH_KEY, "left_semi"))


def find_changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return inserted, deleted and updated months, comparing day count, open, close and return."""
    metrics_struct = (
        "struct(total_trading_days, month_open, month_close, monthly_return_pct)"
    )
    old = before.selectExpr(*MONTH_KEY, f"{metrics_struct} AS old")
    new = after.selectExpr(*MONTH_KEY, f"{metrics_struct} AS new")
    return (
        old.join(new, MONTH_KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *MONTH_KEY,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
            " AS change_type",
            "old.total_trading_days AS old_trading_days",
            "new.total_trading_days AS new_trading_days",
            "old.monthly_return_pct AS old_return_pct",
            "new.monthly_return_pct AS new_return_pct",
        )
    )


def market_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build from earlier uploads, merge the latest month's uploads, and return the changes."""
    market = MarketFrames(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw_quotes = market.index_lines
    cutoff = raw_quotes.agg(F.max(utc_month("landed_at"))).first()[0]
    is_new = F.col("landed_at") >= utc_midnight(F.lit(cutoff))

    validator = validate_quotes(raw_quotes.filter(~is_new), market.registry)
    daily_quotes = warehouse.publish(
        tables.INDEX_DAILY,
        daily.index_daily(validator.rows, market.registry),
        validator,
    )
    warehouse.publish(
        tables.MONTHLY_TRENDS,
        trends.build_monthly_trends(daily.daily_returns(daily_quotes)),
    )
    return merge_upload(warehouse, raw_quotes.filter(is_new), market.registry)
