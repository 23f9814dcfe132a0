"""Test market reports against hand-computed values, covering ties, nulls and gaps."""

import pytest

from assayline.market import audit, distributions, feeds, rotation
from tests.support import collect_by_key, day, index, make_quote


def test_gaps_count_only_benchmark_trading_days(market):
    quotes = [
        make_quote("CORE 50", f"2024-01-0{day_num}", 100) for day_num in (1, 2, 3, 5, 8)
    ]
    quotes += [make_quote("A", f"2024-01-0{day_num}", 100) for day_num in (1, 5, 8)]
    quotes += [
        make_quote("A", "2024-01-02", 100, open="-"),
        make_quote("B", "2024-01-04", 100),
    ]
    gaps = audit.find_missing_days(market(quotes).daily).collect()
    assert gaps == [("A", day("2024-01-01"), day("2024-01-05"), 2)]


def test_seasonality_counts_each_return_once_per_period_type(market):
    closes = {"2024-01-05": 100, "2024-01-08": 150, "2024-01-15": 75, "2024-04-02": 75}
    returns_df = market(
        [make_quote("A", trade_date, close) for trade_date, close in closes.items()]
    ).returns
    seasonality_rows = distributions.return_seasonality(returns_df).collect()
    monday_stats = (2, 0, pytest.approx(5000**0.5), 0.5)
    tuesday_stats = (1, 0, None, 0)
    assert {row[1:3]: row[3:] for row in seasonality_rows} == {
        ("month", 1): monday_stats,
        ("quarter", 1): monday_stats,
        ("weekday", 2): monday_stats,
        ("month", 4): tuesday_stats,
        ("quarter", 2): tuesday_stats,
        ("weekday", 3): tuesday_stats,
    }


def test_regime_is_unknown_when_vix_quote_is_missing(market):
    closes = enumerate([100, 200, 100, 50, 75], start=1)
    vix = [("2024-01-02", 14.9), ("2024-01-03", 10), ("2024-01-04", 15)]
    frames = market(
        [make_quote("A", f"2024-01-0{day_num}", close) for day_num, close in closes],
        vix=vix,
    )
    regimes = distributions.returns_by_regime(frames.volatility).collect()
    assert {row[1]: row[2:] for row in regimes} == {
        "low": (2, 0.5, 25, pytest.approx(11250**0.5), 0.5, -50),
        "moderate": (1, 0.25, -50, None, 0, -75),
        "unknown": (1, 0.25, 50, None, 1, -62.5),
    }


def test_transitions_do_not_span_missing_months_or_null_signals(frame):
    histories = {
        "A": {1: ("leading", 1.0), 2: ("lagging", -2.0), 4: ("leading", 9.0)},
        "B": {
            1: ("leading", 1.0),
            2: ("leading", None),
            3: ("lagging", -4.0),
            4: (None, 0.0),
        },
    }
    momentum_df = frame(
        [
            (name, "sector", day(f"2024-0{month}-01"), *state)
            for name, months in histories.items()
            for month, state in months.items()
        ],
        "index_name STRING, index_category STRING, trade_month_date DATE, "
        "momentum_signal STRING, relative_strength DOUBLE",
    )
    assert sorted(rotation.momentum_transitions(momentum_df).collect()) == [
        ("leading", "lagging", 2, 2, 2 / 3, -3),
        ("leading", "leading", 1, 1, 1 / 3, None),
    ]


def test_each_feed_gets_first_matching_status(market, frame):
    quotes = [make_quote("NEW", f"2024-01-0{day_num}", 1) for day_num in (2, 4, 5)]
    quotes += [
        make_quote("OLD", "2024-01-02", 1),
        make_quote("STUB", "2024-01-09", 1, low="-"),
    ]
    frames = market(quotes, [index(name) for name in ("NEW", "OLD", "STUB", "GONE")])
    vix_df = frame(
        [("2024-01-03", "20"), ("2024-01-09", "0")],
        "date_text STRING, close_text STRING",
    )
    status_by_index = collect_by_key(
        feeds.feed_status(frames.index_lines, frames.registry, vix_df), "index_name"
    )
    assert {name: tuple(row.values())[4:] for name, row in status_by_index.items()} == {
        "NEW": (0, "current", False, False),
        "OLD": (2, "stale", False, False),
        "STUB": (None, "unusable", False, False),
        "GONE": (None, "absent", True, False),
        "CORE 50": (None, "unregistered", True, False),
        None: (2, "stale", False, False),
    }
