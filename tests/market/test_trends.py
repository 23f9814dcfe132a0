"""Test monthly and yearly trends, sector rotation and summaries against hand-computed values."""

from assayline.market import rotation, trends
from tests.support import collect_by_key, day, collect_single_row, make_quote, values

MONTH_KEY = ["index_name", "trade_month_date"]


def make_monthly_quotes(name, returns_by_month):
    """Build two quotes per month that produce the given percentage return."""
    return [
        make_quote(name, f"{month}-{day_num}", close)
        for month, return_pct in returns_by_month.items()
        for day_num, close in [("03", 100), ("20", 100 + return_pct)]
    ]


def test_mom_and_yoy_use_calendar_offsets_and_rolling_sums_use_row_windows(market):
    quotes = make_monthly_quotes(
        "A", {"2023-01": 1, "2023-02": 2, "2023-04": 4, "2024-01": 8}
    )
    monthly_df = trends.build_monthly_trends(
        market(quotes + make_monthly_quotes("B", {"2023-03": 50})).returns
    )
    assert values(monthly_df, "return_mom_pct", MONTH_KEY) == [
        None,
        1,
        None,
        None,
        None,
    ]
    assert values(monthly_df, "return_yoy_pct", MONTH_KEY) == [
        None,
        None,
        None,
        7,
        None,
    ]
    assert values(monthly_df, "rolling_return_3m", MONTH_KEY) == [1, 3, 7, 14, 50]

    yearly_rows = collect_by_key(
        trends.build_yearly_trends(monthly_df), "index_name", "trade_year"
    )
    assert (
        yearly_rows["A", 2023]["annual_return_pct"],
        yearly_rows["A", 2023]["total_trading_days"],
    ) == (7, 6)
    assert yearly_rows["A", 2024]["return_yoy_pct"] == 1


def test_trends_summary_uses_only_latest_year(market):
    quotes = [
        *make_monthly_quotes("OLD", {"2023-05": 90}),
        *make_monthly_quotes("b", {"2024-01": 5}),
        *make_monthly_quotes("C", {"2024-01": 5}),
        *make_monthly_quotes("D", {"2024-02": -2}),
        make_quote("CORE 50", "2023-12-29", 100, pe=20),
    ]
    summary = collect_single_row(trends.build_trends_summary(market(quotes).returns))
    assert tuple(summary.values()) == (
        day("2024-02-20"),
        5,
        "C",
        5,
        "D",
        -2,
        None,
        None,
    )


def test_broad_indices_are_ranked_but_excluded_from_leaders_and_laggards(market):
    returns = {"A": 8, "B": 8, "CORE 50": 3, "D": -1}
    quotes = [
        quote
        for name, pct in returns.items()
        for quote in make_monthly_quotes(name, {"2024-01": pct})
    ]
    ranked_df = rotation.sector_months(
        market(quotes + make_monthly_quotes("A", {"2024-02": 1})).daily
    )
    assert values(ranked_df, "relative_strength", MONTH_KEY) == [5, None, 5, 0, -4]
    assert values(ranked_df, "sector_rank_in_month", MONTH_KEY) == [1, 1, 1, 2, 3]

    leaders_laggards_df = rotation.leaders_and_laggards(
        ranked_df.filter("trade_month = 1"), count=2
    )
    assert dict(
        leaders_laggards_df.select("position_label", "index_name").collect()
    ) == {
        "leader_1": "A",
        "leader_2": "B",
        "laggard_1": "D",
        "laggard_2": "A",
    }
    summary = collect_single_row(rotation.rotation_summary(ranked_df))
    assert tuple(summary.values()) == (day("2024-02-01"), None, None, "A", "D", 9, -1)


def test_benchmark_index_is_configurable(market):
    daily_df = market(
        make_monthly_quotes("A", {"2024-01": 8})
        + make_monthly_quotes("B", {"2024-01": 2})
    ).daily
    assert values(
        rotation.relative_strengths(daily_df, "B"), "relative_strength", MONTH_KEY
    ) == [6, 0]


def test_momentum_signal_classification(frame):
    cases = [(1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (None, 1.0)]
    df = frame(
        [(str(i), day("2024-01-01"), *case) for i, case in enumerate(cases)],
        "index_name STRING, trade_month_date DATE, relative_strength DOUBLE,"
        " monthly_return_pct DOUBLE",
    )
    signals = values(rotation.with_momentum(df), "momentum_signal", MONTH_KEY)
    assert signals == ["leading", "deteriorating", "recovering", "lagging", None]
