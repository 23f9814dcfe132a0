"""Daily return distributions by year, season and volatility regime, plus tail percentiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import Expression, alias_columns
from assayline.functions.stats import (
    nearest_rank,
    share_where,
    approx_quantiles,
    zero_if_negligible,
)
from assayline.market.daily import BENCHMARK, INDEX_DAYS
from assayline.market.volatility import TRADING_DAYS_PER_YEAR
from assayline.operators.ranking import share_within

YEAR_PERCENTILES = {"5th": 5, "25th": 25, "75th": 75, "95th": 95}
TAIL_QUANTILES = {"1st": 0.01, "5th": 0.05, "50th": 0.5, "95th": 0.95, "99th": 0.99}

_HAS_RETURN = "daily_return_pct IS NOT NULL"


def _return_aggregates() -> dict[str, Expression]:
    return {
        "mean_daily_return": "avg(daily_return_pct)",
        "stddev_daily_return": "stddev_samp(daily_return_pct)",
        "pct_positive_days": share_where("daily_return_pct > 0"),
    }


def return_distribution(returns: DataFrame) -> DataFrame:
    """Compute moments, exact percentiles and an annualised Sharpe proxy per index and year."""
    yearly_stats = (
        returns.filter(_HAS_RETURN)
        .groupBy("index_name", "trade_year")
        .agg(
            *alias_columns(
                n_trading_days="count(*)",
                **_return_aggregates(),
                skewness="skewness(daily_return_pct)",
                kurtosis="kurtosis(daily_return_pct)",
                max_daily_return="max(daily_return_pct)",
                min_daily_return="min(daily_return_pct)",
                # collect_list is safe here: an index has at most 366 returns per year.
                ascending="sort_array(collect_list(daily_return_pct))",
            )
        )
    )
    higher_moments = {
        f"{moment}_daily_return": zero_if_negligible(
            f"IF(min_daily_return < max_daily_return, {moment}, NULL)"
        )
        for moment in ("skewness", "kurtosis")
    }
    percentiles = {
        f"percentile_{label}": F.element_at(
            "ascending", nearest_rank(percent, "n_trading_days")
        )
        for label, percent in YEAR_PERCENTILES.items()
    }
    daily_sharpe = F.try_divide("mean_daily_return", "stddev_daily_return")
    return yearly_stats.select(
        "index_name",
        "trade_year",
        "n_trading_days",
        "mean_daily_return",
        "stddev_daily_return",
        *alias_columns(**higher_moments),
        "pct_positive_days",
        "max_daily_return",
        "min_daily_return",
        *alias_columns(
            **percentiles, sharpe_proxy=daily_sharpe * math.sqrt(TRADING_DAYS_PER_YEAR)
        ),
    )


def return_seasonality(returns: DataFrame) -> DataFrame:
    """Aggregate each index's returns by month of the year, by quarter and by weekday."""
    unpivoted = returns.filter(_HAS_RETURN).selectExpr(
        "index_name",
        "daily_return_pct",
        "stack(3, 'month', trade_month, 'quarter', trade_quarter, 'weekday', day_of_week)"
        " AS (season_kind, season_value)",
    )
    return unpivoted.groupBy("index_name", "season_kind", "season_value").agg(
        *alias_columns(n_days="count(*)", **_return_aggregates())
    )


def returns_by_regime(volatility: DataFrame) -> DataFrame:
    """Compute return statistics and the worst drawdown per index and observed volatility regime."""
    aggregates = {**_return_aggregates(), "worst_drawdown_pct": "min(drawdown_pct)"}
    regime_stats = (
        volatility.filter(_HAS_RETURN)
        .groupBy(
            "index_name", *alias_columns(vix_regime="coalesce(vix_regime, 'unknown')")
        )
        .agg(*alias_columns(n_days="count(*)", **aggregates))
    )
    share = share_within("n_days", "index_name").alias("share_of_days")
    return regime_stats.select("index_name", "vix_regime", "n_days", share, *aggregates)


def return_tails(returns: DataFrame) -> DataFrame:
    """Compute approximate return percentiles per category and year using mergeable sketches.

    Each index is counted at its first return of the year. A distinct count would make Spark build
    one sketch per index and then merge them.
    """
    category_stats = (
        returns.filter(_HAS_RETURN)
        .withColumn("year_of_previous", INDEX_DAYS.lag("trade_year"))
        .groupBy("index_category", "trade_year")
        .agg(
            *alias_columns(
                n_returns="count(*)",
                n_indices="count_if(year_of_previous IS DISTINCT FROM trade_year)",
                quantiles=approx_quantiles(
                    "daily_return_pct", list(TAIL_QUANTILES.values())
                ),
            )
        )
    )
    percentiles = [
        f"quantiles[{index}] AS percentile_{label}"
        for index, label in enumerate(TAIL_QUANTILES)
    ]
    return category_stats.selectExpr("* EXCEPT (quantiles)", *percentiles)


def benchmark_beta(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute each index's yearly beta, correlation and tracking error against the benchmark."""
    index_returns = returns.filter(_HAS_RETURN).withColumnRenamed(
        "daily_return_pct", "own"
    )
    benchmark_returns = index_returns.filter(
        F.col("index_name") == benchmark
    ).selectExpr("trade_date", "own AS market")
    # Safe to broadcast: a single index has only one row per day.
    paired_returns = index_returns.join(F.broadcast(benchmark_returns), "trade_date")
    return paired_returns.groupBy("index_name", "trade_year").agg(
        *alias_columns(
            n_days="count(*)",
            beta="try_divide(covar_samp(own, market), var_samp(market))",
            correlation="try_divide(covar_samp(own, market), stddev(own) * stddev(market))",
            mean_excess_return="avg(own - market)",
            tracking_error="stddev_samp(own - market)",
        )
    )
