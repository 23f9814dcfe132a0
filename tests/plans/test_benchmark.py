"""Tests for selecting a benchmark and restating a warehouse against a different one."""

import pytest

from assayline.market import tables
from assayline.plans.market_benchmark import (
    UnknownBenchmark,
    restate_benchmark,
    load_benchmark,
)
from assayline.plans.market_refresh import refresh_market
from tests.support import (
    list_data_files,
    index,
    write_landing_tables,
    collect_single_row,
    make_quote,
    values,
)

MONTH_KEY = ["index_name", "trade_month_date"]


def test_benchmark_is_applied_restated_and_persisted(
    spark, tmp_path, warehouse, caplog
):
    gains = {("A", 1): 10, ("A", 2): 10, ("B", 1): 30, ("S", 1): 20, ("S", 2): 20}
    quotes = [
        make_quote(name, f"2024-0{month}-0{day}", close, pe=ord(name))
        for (name, month), gain in gains.items()
        for day, close in [(1, 100), (2, 100 + gain)]
    ]
    sources = {
        "index_registry": [index("A", "broad"), index("B", "broad"), index("S")],
        "index_quotes": quotes,
        "vix_quotes": [{"date_text": "2024-01-01", "close_text": "20"}],
    }
    refresh_market(
        spark,
        write_landing_tables(tmp_path / "landing", sources),
        warehouse.root,
        benchmark="A",
    )

    def read_relative_strengths():
        return values(
            warehouse.read(tables.SECTOR_MONTHS), "relative_strength", MONTH_KEY
        )

    assert read_relative_strengths() == [0, 0, 20, 10, 10]

    files_before = list_data_files(warehouse, tables.SECTOR_MOMENTUM)
    with pytest.raises(UnknownBenchmark):
        restate_benchmark(warehouse, "b")
    assert list_data_files(warehouse, tables.SECTOR_MOMENTUM) == files_before

    changes_df = restate_benchmark(warehouse, "B").orderBy(MONTH_KEY)
    signals = changes_df.select(
        "index_name", "old_momentum_signal", "new_momentum_signal"
    ).collect()
    assert signals == [(name, "leading", "recovering") for name in "BSS"]
    assert read_relative_strengths() == [-20, None, 0, -10, None]
    assert "B lacks 1 month(s)" in caplog.text
    assert collect_single_row(warehouse.read(tables.TRENDS_SUMMARY))[
        "benchmark_latest_pe"
    ] == ord("B")
    assert load_benchmark(warehouse) == "B"
    assert restate_benchmark(warehouse, "B").isEmpty()
