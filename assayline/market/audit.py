"""Quote ingestion audits: row reconciliation, missing trading days and rule violation counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.parsing import decimal_number
from assayline.market import tables
from assayline.market.daily import (
    BENCHMARK,
    INDEX_DAYS,
    daily_returns,
    filter_traded_days,
    with_trade_date,
)
from assayline.market.rotation import rotation_bars
from assayline.market.trends import aggregate_monthly_bars
from assayline.market.volatility import build_daily_volatility
from assayline.operators.frames import union_all
from assayline.operators.joins import broadcast_if_small, lookup_join
from assayline.operators.series import TimeSeriesSpec
from assayline.quality.rules import Rule, count_violations

ALL_DAYS = TimeSeriesSpec((), "trade_date")


def _with_defect(lines: DataFrame) -> DataFrame:
    """Add ``trade_date`` and ``defect``: ``bad_date``, ``bad_close``, or null for a valid line."""
    has_valid_close = F.coalesce(decimal_number("close_text") > 0, F.lit(False))
    defect = F.when(F.isnull("trade_date"), "bad_date").when(
        ~has_valid_close, "bad_close"
    )
    return with_trade_date(lines).withColumn("defect", defect)


def build_file_audit(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per landed or registered file, with line counts by outcome.

    Deduplication keeps one line per valid day, so the kept and superseded counts follow from the
    distinct day count without determining which line is kept.
    """
    file_stats = (
        _with_defect(lines)
        .selectExpr(
            "source_file", "defect", "IF(defect IS NULL, trade_date, NULL) AS valid_day"
        )
        .groupBy("source_file")
        .agg(
            *alias_columns(
                lines="count(*)",
                bad_dates="count_if(defect = 'bad_date')",
                bad_closes="count_if(defect = 'bad_close')",
                days="count(DISTINCT valid_day)",
                first_day="min(valid_day)",
                last_day="max(valid_day)",
            )
        )
    )
    registered_files = registry.selectExpr("source_file", "true AS is_registered")
    files = (
        file_stats.join(registered_files, "source_file", "full").fillna(0).fillna(False)
    )
    return files.selectExpr(
        "source_file",
        "is_registered",
        "lines AS rows_landed",
        "IF(is_registered, 0, lines) AS rows_unregistered",
        "IF(is_registered, bad_dates, 0) AS rows_bad_date",
        "IF(is_registered, bad_closes, 0) AS rows_bad_close",
        "IF(is_registered, lines - bad_dates - bad_closes - days, 0) AS rows_superseded",
        "IF(is_registered, days, 0) AS rows_kept",
        "IF(is_registered, first_day, NULL) AS first_date",
        "IF(is_registered, last_day, NULL) AS last_date",
    )


def get_rejected_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return unregistered or invalid lines with their raw values and ``outcome``."""
    registered_files = broadcast_if_small(
        registry.selectExpr("source_file", "true AS is_registered")
    )
    text_cols = [name for name in lines.columns if name.endswith("_text")]
    outcome = "IF(is_registered, defect, 'unregistered') AS outcome"
    flagged = lookup_join(_with_defect(lines), registered_files, "source_file")
    return flagged.selectExpr("source_file", *text_cols, "landed_at", outcome).dropna(
        subset="outcome"
    )


def find_missing_days(daily: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Find gaps in each index's history and count the benchmark trading days in each gap.

    Returns and rolling windows are row-based, so they silently span these gaps. Each date gets a
    running count of benchmark trading days, which reduces the gap length to a subtraction.
    """
    days = filter_traded_days(daily).select("index_name", "trade_date")
    is_session = F.max((F.col("index_name") == benchmark).cast("int")).alias(
        "is_session"
    )
    calendar = days.groupBy("trade_date").agg(is_session)
    calendar = calendar.withColumn(
        "sessions", F.sum("is_session").over(ALL_DAYS.so_far)
    )
    # Safe to broadcast: the calendar has only one row per day.
    days_with_sessions = days.join(F.broadcast(calendar), "trade_date")
    return days_with_sessions.select(
        "index_name",
        *alias_columns(
            last_date_before=INDEX_DAYS.lag("trade_date"),
            first_date_after="trade_date",
            missed_days=F.expr("sessions - is_session") - INDEX_DAYS.lag("sessions"),
        ),
    ).filter("missed_days > 0")


def build_expectation_report(
    registered_quotes: DataFrame,
    bronze_rules: Sequence[Rule],
    daily: DataFrame,
    vix: DataFrame,
) -> DataFrame:
    """Count violations of the bronze drop rules and the downstream tables' plausibility warnings.

    ``daily`` is read several times, so pass a stored table or a materialized DataFrame.
    """
    returns = daily_returns(daily)
    df_by_table = {
        tables.VIX_DAILY: vix,
        tables.INDEX_DAILY: daily,
        tables.DAILY_RETURNS: returns,
        tables.DAILY_VOLATILITY: build_daily_volatility(returns, vix),
        tables.SECTOR_MONTHS: rotation_bars(daily),
        tables.MONTHLY_TRENDS: aggregate_monthly_bars(returns),
    }
    return union_all(
        [
            count_violations(registered_quotes, tables.INDEX_BRONZE.name, bronze_rules),
            *(
                count_violations(df, table.name, table.warnings)
                for table, df in df_by_table.items()
            ),
        ]
    )
