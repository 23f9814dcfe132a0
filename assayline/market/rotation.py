"""Sector rotation: monthly relative strength, momentum, leaders and laggards."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.stats import first_by, percent_of
from assayline.market.daily import BENCHMARK, INDEX_MONTHS, filter_traded_days
from assayline.market.trends import ROLLING_MONTHS, aggregate_monthly_bars
from assayline.market.volatility import COMPARISON_DECIMALS
from assayline.operators.lineage import materialize
from assayline.operators.ranking import share_within, top_n_per_group, with_dense_rank

IS_SECTOR = "index_category = 'sector'"
LISTED_SECTORS = 3


def rotation_bars(daily: DataFrame) -> DataFrame:
    """Aggregate sector and broad indices into monthly bars with closes, return and range."""
    trading_days = filter_traded_days(daily).filter(
        "index_category IN ('sector', 'broad')"
    )
    bars = aggregate_monthly_bars(
        trading_days, monthly_high="max(close)", monthly_low="min(close)"
    )
    return bars.withColumn(
        "monthly_range_pct", percent_of("monthly_high - monthly_low", "month_open")
    )


def with_relative_strength(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Add the benchmark's monthly return and the index's excess return in percentage points."""
    benchmark_returns = bars.filter(F.col("index_name") == benchmark).selectExpr(
        "trade_month_date", "monthly_return_pct AS benchmark_monthly_return"
    )
    # Safe to broadcast: the benchmark has only one row per month.
    return bars.join(
        F.broadcast(benchmark_returns), "trade_month_date", "left"
    ).selectExpr(
        "*", "monthly_return_pct - benchmark_monthly_return AS relative_strength"
    )


def relative_strengths(daily: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Build monthly bars with relative strength, scanning the daily data only once."""
    return with_relative_strength(materialize(rotation_bars(daily)), benchmark)


def with_rank_in_month(monthly: DataFrame) -> DataFrame:
    """Add a dense rank by return within each month. The ranking includes broad indices."""
    return with_dense_rank(
        monthly, "monthly_return_pct", ["trade_month_date"], "sector_rank_in_month"
    )


def sector_months(daily: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute the monthly return, relative strength and rank of each sector and broad index."""
    return with_rank_in_month(relative_strengths(daily, benchmark))


def with_momentum(
    monthly: DataFrame, window_sizes: Sequence[int] = ROLLING_MONTHS
) -> DataFrame:
    """Add rolling means of relative strength and a momentum signal based on the first window."""
    rolling_cols = {
        f"rolling_rs_{size}m": F.avg("relative_strength").over(
            INDEX_MONTHS.trailing(size)
        )
        for size in window_sizes
    }
    strength_col = next(iter(rolling_cols))
    signal = f"""
        CASE WHEN {strength_col} > 0 AND monthly_return_pct > 0 THEN 'leading'
             WHEN {strength_col} > 0 AND monthly_return_pct <= 0 THEN 'deteriorating'
             WHEN {strength_col} <= 0 AND monthly_return_pct > 0 THEN 'recovering'
             WHEN {strength_col} <= 0 AND monthly_return_pct <= 0 THEN 'lagging'
        END"""
    return monthly.withColumns(rolling_cols).withColumn(
        "momentum_signal", F.expr(signal)
    )


def leaders_and_laggards(monthly: DataFrame, count: int = LISTED_SECTORS) -> DataFrame:
    """Return the top and bottom ``count`` sectors per month. With few sectors, they can overlap."""
    sectors = monthly.filter(IS_SECTOR)

    def select_top_n(label: str, direction: Callable[[str], Column]) -> DataFrame:
        order_by = [direction("sector_rank_in_month"), "index_name"]
        return top_n_per_group(
            sectors, ["trade_month_date"], order_by, count
        ).selectExpr(
            "trade_month_date",
            f"concat('{label}_', place) AS position_label",
            "index_name",
            "monthly_return_pct",
            "relative_strength",
            "sector_rank_in_month",
        )

    return select_top_n("leader", F.asc).unionByName(select_top_n("laggard", F.desc))


def rotation_summary(monthly: DataFrame) -> DataFrame:
    """Return one row with the strongest and weakest sector for the latest month and YTD."""
    yearly = monthly.groupBy("index_name", "index_category", "trade_year").agg(
        *alias_columns(
            last_month="max(trade_month_date)",
            strength="max_by(relative_strength, trade_month_date)",
            ytd="sum(monthly_return_pct)",
        )
    )
    candidate = "struct(index_name, last_month, ytd)"
    month_desc = "-unix_date(last_month)"
    is_eligible = f"{IS_SECTOR} AND strength IS NOT NULL"
    strength, ytd = (
        f"round({column}, {COMPARISON_DECIMALS})" for column in ("strength", "ytd")
    )
    summary = yearly.agg(
        *alias_columns(
            data_through_date="max(last_month)",
            strongest=first_by(
                candidate, month_desc, f"-{strength}", where=is_eligible
            ),
            weakest=first_by(candidate, month_desc, strength, where=is_eligible),
            best=first_by(candidate, "-trade_year", f"-{ytd}", where=IS_SECTOR),
            worst=first_by(candidate, "-trade_year", ytd, where=IS_SECTOR),
        )
    )

    def name_if_latest_month(column: str) -> str:
        return f"IF({column}.last_month = data_through_date, {column}.index_name, NULL)"

    def field_if_latest_year(column: str, field: str) -> str:
        return f"IF(year({column}.last_month) = year(data_through_date), {column}.{field}, NULL)"

    return summary.select(
        "data_through_date",
        *alias_columns(
            current_leading_sector=name_if_latest_month("strongest"),
            current_lagging_sector=name_if_latest_month("weakest"),
            best_sector_ytd=field_if_latest_year("best", "index_name"),
            worst_sector_ytd=field_if_latest_year("worst", "index_name"),
            best_sector_ytd_return_pct=field_if_latest_year("best", "ytd"),
            worst_sector_ytd_return_pct=field_if_latest_year("worst", "ytd"),
        ),
    )


def momentum_transitions(momentum: DataFrame) -> DataFrame:
    """Compute transition frequencies of sector signals between consecutive calendar months."""
    transitions = (
        momentum.filter(IS_SECTOR)
        .withColumn("from_signal", INDEX_MONTHS.months_earlier("momentum_signal", 1))
        .withColumnRenamed("momentum_signal", "to_signal")
        .filter("from_signal IS NOT NULL AND to_signal IS NOT NULL")
    )
    counts = transitions.groupBy("from_signal", "to_signal").agg(
        *alias_columns(
            transitions="count(*)",
            sectors="count(DISTINCT index_name)",
            avg_next_relative_strength="avg(relative_strength)",
        )
    )
    return counts.select(
        "from_signal",
        "to_signal",
        "transitions",
        "sectors",
        share_within("transitions", "from_signal").alias("transition_share"),
        "avg_next_relative_strength",
    )
