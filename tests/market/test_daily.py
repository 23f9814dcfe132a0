"""Test the conversion of raw quotes to daily rows against hand-computed values."""

from assayline.market import audit
from assayline.market.daily import index_daily
from tests.support import (
    collect_by_key,
    day,
    index,
    collect_single_row,
    make_quote,
    values,
)

DAY_KEY = ["index_name", "trade_date"]


def test_deduplication_keeps_entire_row_with_highest_close(market):
    quotes = [
        make_quote("A", "2024-01-02", 100, "2024-01-02", open=99, pe=1),
        make_quote("A", "2024-01-02", 101, "2024-01-03", open=90, pe=None),
        make_quote("A", "2024-01-02", 95, "2024-01-04", open=98, pe=3),
    ]
    row = collect_single_row(market(quotes * 2).daily)
    assert (row["close"], row["open"], row["pe"]) == (101, 90, None)


def test_volume_breaks_ties_only_when_source_schema_has_volume(market):
    quotes = [
        make_quote(name, "2024-01-02", 100, volume=volume, pe=pe)
        for name in "AB"
        for volume, pe in [(9, 1), (1, 2)]
    ]
    daily_df = market(quotes, [index("A"), index("B", has_volume=False)]).daily
    assert daily_df.orderBy(DAY_KEY).select("volume", "pe").collect() == [
        (9, 1),
        (None, 2),
    ]


def test_flags_missing_price_as_stub_and_zero_price_only_when_enabled(market):
    quotes = [
        make_quote("A", "2024-01-01", 100, open="-"),
        make_quote("A", "2024-01-02", 100, open=0, low=0),
    ]
    frames = market(quotes)
    assert values(frames.daily, "is_zero_ohlc", DAY_KEY) == [True, False]
    strict_df = index_daily(frames.index_quotes, frames.registry, zero_is_stub=True)
    assert values(strict_df, "is_zero_ohlc", DAY_KEY) == [True, True]


def test_returns_skip_stubs_and_are_partitioned_by_index(market):
    quotes = [
        make_quote("A", "2024-01-01", 100),
        make_quote("A", "2024-01-02", 500, high=None),
        make_quote("A", "2024-03-01", 110),
        make_quote("B", "2024-03-02", 7),
    ]
    assert values(market(quotes).returns, "daily_return_pct", DAY_KEY) == [
        None,
        10,
        None,
    ]


def test_audit_counts_all_lines_and_preserves_rejected_text(market):
    # Synthetic invalid lines, one for each audit outcome.
    quotes = [
        make_quote("A", "2024-01-01", 100),
        make_quote("A", "2024-01-01", 100),
        make_quote("A", "Date", "Close"),
        make_quote("A", "2024-01-09", "1,204.55"),
        make_quote("STRAY", "2024-01-01", 100),
    ]
    frames = market(quotes, [index("A"), index("SILENT")])
    audit_df = audit.build_file_audit(frames.index_lines, frames.registry)
    assert {row.source_file: row[1:] for row in audit_df.collect()} == {
        "A.csv": (True, 4, 0, 1, 1, 1, 1, day("2024-01-01"), day("2024-01-01")),
        "STRAY.csv": (False, 1, 1, 0, 0, 0, 0, None, None),
        "SILENT.csv": (True, 0, 0, 0, 0, 0, 0, None, None),
    }
    rejected_by_outcome = collect_by_key(
        audit.get_rejected_lines(frames.index_lines, frames.registry), "outcome"
    )
    assert {
        outcome: row["close_text"] for outcome, row in rejected_by_outcome.items()
    } == {
        "bad_date": "Close",
        "bad_close": "1,204.55",
        "unregistered": "100",
    }
