"""Track the warehouse's benchmark index and restate dependent tables when it changes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.market import daily, rotation, tables, trends, volatility
from assayline.market.frames import MarketFrames
from assayline.operators.frames import small_frame
from assayline.sources.warehouse import Table, Warehouse

LOG = logging.getLogger(__name__)

MONTH_KEY = ["index_name", "trade_month_date"]
COMPARISON_COLUMNS = ("momentum_signal", "relative_strength", "rolling_rs_3m")
RESTATED_TABLES = (
    tables.SECTOR_MONTHS,
    tables.SECTOR_MOMENTUM,
    tables.LEADERS_LAGGARDS,
    tables.ROTATION_SUMMARY,
    tables.TRENDS_SUMMARY,
    tables.VOLATILITY_SUMMARY,
)


class UnknownBenchmark(Exception):
    """Raised when the requested benchmark index has no monthly returns."""


def load_benchmark(warehouse: Warehouse) -> str:
    """Return the benchmark stored in the warehouse, falling back to the default."""
    warehouse.resume(tables.CHOSEN_BENCHMARK)
    if warehouse.exists(tables.CHOSEN_BENCHMARK):
        return warehouse.read(tables.CHOSEN_BENCHMARK).first().benchmark_name
    return daily.BENCHMARK


def benchmark_to_dataframe(spark: SparkSession, benchmark: str) -> DataFrame:
    """Build the single-row DataFrame that ``load_benchmark`` reads back."""
    return small_frame(spark, [(benchmark,)], "benchmark_name STRING")


def restate_benchmark(warehouse: Warehouse, benchmark: str) -> DataFrame:
    """Recompute the benchmark-dependent tables against a new benchmark, using only silver data.

    Returns the months whose momentum signal changed. Later refreshes use the new benchmark unless
    overridden. Raises ``UnknownBenchmark`` and changes nothing if it has no monthly returns.
    """
    warehouse.resume(*RESTATED_TABLES)
    existing = warehouse.read(tables.SECTOR_MONTHS)
    benchmark_count = F.count_if(F.col("index_name") == benchmark)
    covered_months, total_months = existing.agg(
        benchmark_count, F.count_distinct("trade_month_date")
    ).first()
    if not covered_months:
        raise UnknownBenchmark(
            f"{benchmark!r} has no monthly returns to measure against."
        )
    if covered_months < total_months:
        LOG.warning(
            "%s lacks %d month(s): no relative strength",
            benchmark,
            total_months - covered_months,
        )

    bars = existing.drop("benchmark_monthly_return", "relative_strength")
    months = rotation.with_relative_strength(bars, benchmark).select(existing.columns)
    outputs = _build_benchmark_tables(warehouse, months, benchmark)
    before = warehouse.read(tables.SECTOR_MOMENTUM)
    after = outputs[tables.SECTOR_MOMENTUM]
    outputs[tables.SIGNAL_CHANGES] = find_signal_changes(before, after, benchmark)
    outputs[tables.CHOSEN_BENCHMARK] = benchmark_to_dataframe(
        warehouse.spark, benchmark
    )
    warehouse.publish_all_or_none(outputs)
    return warehouse.read(tables.SIGNAL_CHANGES)


def find_signal_changes(
    before: DataFrame, after: DataFrame, benchmark: str
) -> DataFrame:
    """Return the months whose momentum signal changed, with the old and new metrics."""
    old, new = (
        df.select(*MONTH_KEY, F.struct(*COMPARISON_COLUMNS).alias(side))
        for side, df in {"old": before, "new": after}.items()
    )
    changed = old.join(new, MONTH_KEY).filter(
        "NOT old.momentum_signal <=> new.momentum_signal"
    )
    return changed.select(
        *MONTH_KEY,
        F.lit(benchmark).alias("benchmark_name"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in COMPARISON_COLUMNS
            for side in ("old", "new")
        ),
    )


def market_benchmark_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str | None = None,
) -> DataFrame:
    """Report the momentum signals that change when the default benchmark is replaced.

    If ``benchmark`` is omitted, uses the other broad index with the most months of data. If there
    is no such index, the report is empty.
    """
    market = MarketFrames(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    returns = warehouse.publish(tables.DAILY_RETURNS, market.returns)
    warehouse.publish(
        tables.DAILY_VOLATILITY, volatility.build_daily_volatility(returns, market.vix)
    )
    months, momentum, *_ = warehouse.publish_together(
        _build_benchmark_tables(
            warehouse, rotation.sector_months(returns), daily.BENCHMARK
        )
    )
    if benchmark is None:
        month_counts = (
            months.filter("index_category = 'broad'").groupBy("index_name").count()
        )
        candidates = month_counts.filter(F.col("index_name") != daily.BENCHMARK)
        best_candidate = candidates.orderBy(F.desc("count"), "index_name").first()
        if best_candidate is None:
            return find_signal_changes(momentum, momentum, daily.BENCHMARK)
        benchmark = best_candidate.index_name
    return restate_benchmark(warehouse, benchmark)


def _build_benchmark_tables(
    warehouse: Warehouse, months: DataFrame, benchmark: str
) -> dict[Table, DataFrame]:
    returns, daily_volatility = map(
        warehouse.read, (tables.DAILY_RETURNS, tables.DAILY_VOLATILITY)
    )
    return {
        tables.SECTOR_MONTHS: months,
        tables.SECTOR_MOMENTUM: rotation.with_momentum(months),
        tables.LEADERS_LAGGARDS: rotation.leaders_and_laggards(months),
        tables.ROTATION_SUMMARY: rotation.rotation_summary(months),
        tables.TRENDS_SUMMARY: trends.build_trends_summary(returns, benchmark),
        tables.VOLATILITY_SUMMARY: volatility.build_volatility_summary(
            daily_volatility, benchmark
        ),
    }
