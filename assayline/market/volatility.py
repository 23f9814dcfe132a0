"""Daily and monthly index risk metrics: ranges, rolling volatility, drawdowns and VIX regimes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.stats import first_by, nearest_rank, percent_change, percent_of
from assayline.market.daily import BENCHMARK, INDEX_DAYS, INDEX_MONTHS, with_vix_close

VOLATILITY_DAYS = (21, 63)
TRADING_DAYS_PER_YEAR = 252
ATR_DAYS = 14
INSTABILITY_PERCENTILE = 90

# Compare values at this precision so that floating-point error does not break ties.
COMPARISON_DECIMALS = 9

# Inclusive lower bound of the VIX close for each regime.
REGIME_THRESHOLDS = {"low": 0, "moderate": 15, "elevated": 25, "extreme": 40}


def classify_vix_regime(vix_close_col: str) -> Column:
    """Map a VIX close to its regime, or to null if the close is null."""
    cases = " ".join(
        f"WHEN {vix_close_col} >= {threshold} THEN '{regime}'"
        for regime, threshold in reversed(REGIME_THRESHOLDS.items())
    )
    return F.expr(f"CASE {cases} END")


def with_ranges(returns: DataFrame) -> DataFrame:
    """Add the high-low spread in percent and the true range, which includes overnight gaps."""
    true_range = "greatest(high - low, abs(high - prev_close), abs(low - prev_close))"
    return returns.withColumns(
        {
            "high_low_spread_pct": percent_of("high - low", "prev_close"),
            "true_range": F.expr(f"IF(prev_close IS NULL, NULL, {true_range})"),
        }
    )


def with_rolling_volatility(
    returns: DataFrame, window_sizes: Sequence[int] = VOLATILITY_DAYS
) -> DataFrame:
    """Add ``rolling_vol_<n>d``, the sample standard deviation of the last n daily returns."""
    sizes_by_column = {f"rolling_vol_{size}d": size for size in window_sizes}
    return INDEX_DAYS.with_rolling_stddev(returns, "daily_return_pct", sizes_by_column)


def with_drawdown(daily: DataFrame) -> DataFrame:
    """Add the highest close of the last 52 trading weeks and the percentage drawdown from it."""
    peaks = INDEX_DAYS.with_rolling_max(
        daily, "close", TRADING_DAYS_PER_YEAR, "rolling_52wk_high"
    )
    return peaks.withColumn(
        "drawdown_pct", percent_change("close", "rolling_52wk_high")
    )


def build_daily_volatility(returns: DataFrame, vix: DataFrame) -> DataFrame:
    """Compute ranges, rolling volatility, drawdown and VIX regime per index and trading day."""
    daily = returns.drop(
        "trade_year",
        "trade_month",
        "trade_quarter",
        "trade_week",
        "day_of_week",
        "is_month_end",
        "is_quarter_end",
    )
    metrics = with_drawdown(with_rolling_volatility(with_ranges(daily)))
    return with_vix_close(metrics, vix).withColumn(
        "vix_regime", classify_vix_regime("vix_close")
    )


def build_monthly_volatility(volatility: DataFrame) -> DataFrame:
    """Compute monthly risk metrics, flagging volatility above each index's 90th percentile."""
    monthly = volatility.groupBy(
        "index_name",
        "index_category",
        *alias_columns(trade_month_date="trunc(trade_date, 'month')"),
    ).agg(
        *alias_columns(
            avg_high_low_spread_pct="avg(high_low_spread_pct)",
            avg_true_range="avg(true_range)",
            monthly_vol_stdev="stddev_samp(daily_return_pct)",
            monthly_return_pct="coalesce(sum(daily_return_pct), 0)",
            max_drawdown_in_month="min(drawdown_pct)",
            avg_vix_in_month="avg(vix_close)",
            dominant_vix_regime=_dominant_regime(),
        )
    )
    # A value exceeds the k-th smallest if and only if at least k values are smaller than it.
    stddev_window = INDEX_MONTHS.whole.orderBy(F.asc_nulls_last("monthly_vol_stdev"))
    ranked = monthly.withColumns(
        {
            "calmer_months": F.rank().over(stddev_window) - 1,
            "measured_months": F.count("monthly_vol_stdev").over(INDEX_MONTHS.whole),
        }
    )
    is_unstable = F.col("calmer_months") >= nearest_rank(
        INSTABILITY_PERCENTILE, "measured_months"
    )
    flag = F.when(F.isnotnull("monthly_vol_stdev"), is_unstable)
    return ranked.select(*monthly.columns, flag.alias("instability_flag"))


def _dominant_regime() -> str:
    """Return a SQL aggregate for the most frequent regime, breaking ties alphabetically."""
    regime_counts = ", ".join(
        f"struct(-count_if(vix_regime = '{regime}') AS days, '{regime}' AS regime)"
        for regime in REGIME_THRESHOLDS
    )
    return f"IF(count(vix_regime) > 0, least({regime_counts}).regime, NULL)"


def build_volatility_summary(
    volatility: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return one row with the latest day's most and least volatile index and historical extremes.

    Ordering by date first finds the latest day and both indices in a single pass.
    """
    daily = volatility.withColumn("is_benchmark", F.col("index_name") == benchmark)
    date_desc = "-unix_date(trade_date)"
    scaled_vol = f"rint(rolling_vol_21d * 1e{COMPARISON_DECIMALS})"
    candidate = "struct(trade_date, index_name)"
    has_volatility = "rolling_vol_21d IS NOT NULL"
    benchmark_metrics = "struct(trade_date, rolling_vol_21d, vix_close, vix_regime)"
    summary = daily.agg(
        *alias_columns(
            data_through_date="max(trade_date)",
            most=first_by(candidate, date_desc, f"-{scaled_vol}", where=has_volatility),
            least=first_by(candidate, date_desc, scaled_vol, where=has_volatility),
            benchmark=first_by(benchmark_metrics, date_desc, where="is_benchmark"),
            highest_ever_vix="max(vix_close)",
            highest_ever_vix_date=first_by(
                "trade_date", "-vix_close", where="vix_close IS NOT NULL"
            ),
            max_benchmark_drawdown_ever="min(drawdown_pct) FILTER (WHERE is_benchmark)",
        )
    )

    def field_if_latest_day(column: str, field: str) -> str:
        return f"IF({column}.trade_date = data_through_date, {column}.{field}, NULL)"

    return summary.select(
        "data_through_date",
        *alias_columns(
            most_volatile_index_21d=field_if_latest_day("most", "index_name"),
            least_volatile_index_21d=field_if_latest_day("least", "index_name"),
            benchmark_current_vol_21d=field_if_latest_day(
                "benchmark", "rolling_vol_21d"
            ),
            current_vix_close=field_if_latest_day("benchmark", "vix_close"),
            current_vix_regime=field_if_latest_day("benchmark", "vix_regime"),
        ),
        "highest_ever_vix",
        "highest_ever_vix_date",
        "max_benchmark_drawdown_ever",
    )


def compute_average_true_range(returns: DataFrame, period: int = ATR_DAYS) -> DataFrame:
    """Compute Wilder's average true range per index, in points and as a percentage of the close."""
    atr_col = f"atr_{period}"
    ranges = (
        with_ranges(returns)
        .filter("true_range IS NOT NULL")
        .select("index_name", "trade_date", "close", "true_range")
    )
    smoothed = INDEX_DAYS.with_wilder_average(ranges, "true_range", period, atr_col)
    return smoothed.withColumn("atr_pct", percent_of(atr_col, "close"))


def find_drawdown_episodes(daily: DataFrame) -> DataFrame:
    """Find each run of consecutive trading days on which an index closed below its 52-week high."""
    in_drawdown = "drawdown_pct < 0"
    # Each episode group includes the day the index recovers, which provides the recovery date.
    episodes = (
        with_drawdown(daily)
        .withColumn("episode", INDEX_DAYS.run_number(f"NOT {in_drawdown}"))
        .groupBy("index_name", "episode")
        .agg(
            *alias_columns(
                start_date="min(trade_date)",
                end_date=f"max(trade_date) FILTER (WHERE {in_drawdown})",
                n_days=f"count_if({in_drawdown})",
                max_drawdown_pct="min(drawdown_pct)",
                trough_date=first_by("trade_date", "drawdown_pct"),
                recovery_date=f"max(trade_date) FILTER (WHERE NOT {in_drawdown})",
            )
        )
    )
    return episodes.filter("n_days > 0").drop("episode")


def build_risk_snapshot(returns: DataFrame) -> DataFrame:
    """Compute each index's return, rolling volatility and drawdown on its latest trading day.

    Only that day's lookback periods are needed, so aggregates replace sliding windows.
    ``span_start`` is the first date of the longest lookback, or null if the history is shorter.
    """
    row_number = F.row_number().over(INDEX_DAYS.whole.orderBy(F.desc("trade_date")))
    volatility_aggs = {
        f"rolling_vol_{size}d": f"stddev_samp(daily_return_pct) FILTER (WHERE age <= {size})"
        for size in VOLATILITY_DAYS
    }
    return (
        returns.withColumn("age", row_number)
        .filter(f"age <= {TRADING_DAYS_PER_YEAR}")
        .groupBy("index_name")
        .agg(
            *alias_columns(
                trade_date="max(trade_date)",
                close="min_by(close, age)",
                daily_return_pct="min_by(daily_return_pct, age)",
                **volatility_aggs,
                rolling_52wk_high="max(close)",
                drawdown_pct=percent_change("min_by(close, age)", "max(close)"),
                span_start=f"max(trade_date) FILTER (WHERE age = {TRADING_DAYS_PER_YEAR})",
            )
        )
    )
