"""Test volatility, drawdowns, features and distributions against hand-computed values."""

import math
from datetime import timedelta

import pytest

from assayline.market import distributions, features, volatility
from tests.support import day, collect_single_row, make_quote, values


def make_daily_quotes(name, closes):
    return [
        make_quote(name, day("2024-01-01") + timedelta(n), close)
        for n, close in enumerate(closes)
    ]


def test_true_range_includes_overnight_gap(market):
    quotes = [
        make_quote("A", "2024-01-01", 100),
        make_quote("A", "2024-01-02", 110, high=112, low=108),
    ]
    volatility_df = market(quotes).volatility.orderBy("trade_date")
    assert volatility_df.select("true_range", "high_low_spread_pct").collect() == [
        (None, None),
        (12, 4),
    ]


def test_vix_regime_lower_bounds_are_inclusive(frame):
    vix_df = frame(zip([None, 14.99, 15.0, 24.99, 25.0, 40.0]), "vix DOUBLE")
    regimes = values(
        vix_df.withColumn("r", volatility.classify_vix_regime("vix")), "r", "vix"
    )
    assert regimes == [None, "low", "moderate", "moderate", "elevated", "extreme"]


def test_vix_join_does_not_duplicate_rows_or_forward_fill(market):
    frames = market(
        make_daily_quotes("A", [1, 2]), vix=[("2024-01-01", 12), ("2024-01-01", 30)]
    )
    assert values(frames.volatility, "vix_close", "trade_date") == [30, None]


def test_drawdown_uses_252_day_rolling_peak(market):
    volatility_df = market(make_daily_quotes("A", [200] + [100] * 252)).volatility
    assert values(volatility_df, "drawdown_pct", "trade_date") == [0] + [-50] * 251 + [
        0
    ]


def test_drawdown_episodes(market):
    daily_df = market(make_daily_quotes("A", [100, 80, 90, 80, 100, 120, 60])).daily
    assert volatility.find_drawdown_episodes(daily_df).orderBy(
        "start_date"
    ).collect() == [
        (
            "A",
            day("2024-01-02"),
            day("2024-01-04"),
            3,
            -20,
            day("2024-01-02"),
            day("2024-01-05"),
        ),
        ("A", day("2024-01-07"), day("2024-01-07"), 1, -50, day("2024-01-07"), None),
    ]


def test_only_months_strictly_above_90th_percentile_are_unstable(market):
    quotes = [
        make_quote("A", f"2023-{month:02}-0{day_num}", close)
        for month in range(1, 11)
        for day_num, close in [(1, 100), (2, 100 + month), (3, 100)]
    ]
    vix = [("2023-01-01", 20), ("2023-01-02", 30)]
    frames = market([*quotes, make_quote("A", "2023-11-01", 100)], vix=vix)
    monthly_df = volatility.build_monthly_volatility(frames.volatility)
    assert values(monthly_df, "instability_flag", "trade_month_date") == [False] * 9 + [
        True,
        None,
    ]
    assert (
        values(monthly_df, "dominant_vix_regime", "trade_month_date")
        == ["elevated"] + [None] * 10
    )


def test_volatility_summary_does_not_report_stale_values_as_current(market):
    quotes = (
        make_daily_quotes("CORE 50", [100, 50, 75])
        + make_daily_quotes("b", [1, 2, 1, 2])
        + make_daily_quotes("C", [3, 6, 3, 6])
    )
    vix = [("2023-06-01", 80), ("2024-01-02", 41), ("2024-01-03", 41)]
    summary = collect_single_row(
        volatility.build_volatility_summary(market(quotes, vix=vix).volatility)
    )
    expected = (
        day("2024-01-04"),
        "C",
        "C",
        None,
        None,
        None,
        41,
        day("2024-01-02"),
        -50,
    )
    assert tuple(summary.values()) == expected


def test_risk_snapshot_matches_latest_daily_row(market):
    frames = market(
        make_daily_quotes("A", [900] + [100 + n * 7 % 11 for n in range(252)])
    )
    snapshot = collect_single_row(volatility.build_risk_snapshot(frames.returns))
    latest_row = collect_single_row(
        frames.volatility.orderBy("trade_date", ascending=False).limit(1)
    )
    assert snapshot.pop("span_start") == day("2024-01-02")
    assert snapshot.pop("trade_date") == latest_row["trade_date"]
    assert snapshot == pytest.approx({name: latest_row[name] for name in snapshot})


def test_feature_lags_and_window_sizes_are_configurable(market):
    frames = market(make_daily_quotes("A", [100, 200, 100, 150]))
    features_df = features.forecast_features(frames.returns, frames.vix, [2], [2], [2])
    latest_row = collect_single_row(features_df.filter("trade_date = '2024-01-04'"))
    assert (latest_row["lag_return_2d"], latest_row["rolling_mean_2d"]) == (100, 125)
    assert latest_row["rolling_vol_2d"] == pytest.approx(50 * math.sqrt(2))


def test_constant_returns_have_null_skewness_kurtosis_and_sharpe_ratio(market):
    yearly_stats = collect_single_row(
        distributions.return_distribution(
            market(make_daily_quotes("A", [1, 2, 4, 8])).returns
        )
    )
    assert (yearly_stats["stddev_daily_return"], yearly_stats["percentile_5th"]) == (
        0,
        100,
    )
    assert yearly_stats["n_trading_days"] == 3
    for metric in ("skewness_daily_return", "kurtosis_daily_return", "sharpe_proxy"):
        assert yearly_stats[metric] is None


def test_beta_for_2x_leveraged_and_flat_indices(market):
    quotes = (
        make_daily_quotes("CORE 50", [100, 110, 99])
        + make_daily_quotes("A", [100, 120, 96])
        + make_daily_quotes("B", [5, 5, 5])
    )
    beta_df = distributions.benchmark_beta(market(quotes).returns)
    assert values(beta_df, "beta", "index_name") == pytest.approx([2, 0, 1])
    assert values(beta_df, "correlation", "index_name") == pytest.approx([1, None, 1])
