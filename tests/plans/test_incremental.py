"""Tests that merging uploads incrementally produces the same tables as a full rebuild."""

import pytest

from assayline.market import tables
from assayline.plans.market_incremental import merge_daily_quotes, merge_upload
from assayline.quality.statements import statement
from assayline.sources.raw import read_raw
from assayline.sources.warehouse import INGESTION_STAMP
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    index,
    get_physical_plan,
    make_quote,
    make_raw_table,
    run_sql,
    stopping_after_moves,
    stopping_before,
    values,
)


@pytest.fixture
def merge(spark, warehouse):
    registry_df = spark.createDataFrame(make_raw_table("index_registry", [index("A")]))

    def merge_batch(*quotes):
        quotes_df = spark.createDataFrame(make_raw_table("index_quotes", quotes))
        changes_df = merge_upload(warehouse, quotes_df, registry_df)
        return changes_df.drop("index_name").orderBy("trade_month_date").collect()

    return merge_batch


def test_out_of_order_uploads_match_full_rebuild(spark, awkward_dir, warehouse):
    quotes_df = read_raw(spark, awkward_dir, "index_quotes")
    registry_df = read_raw(spark, awkward_dir, "index_registry")
    is_late = "date_text BETWEEN '2023-04' AND '2023-08' AND landed_at > '2024-03-01'"
    for predicate in (
        f"({is_late}) IS NOT TRUE AND date_text < '2024'",
        "date_text >= '2023-12'",
        is_late,
    ):
        merge_upload(warehouse, quotes_df.filter(predicate), registry_df)
    for table in (tables.INDEX_DAILY, tables.MONTHLY_TRENDS):
        stored_df = warehouse.read(table).drop(INGESTION_STAMP)
        assert_same_rows(stored_df, run_sql(statement(table.name), awkward_dir))


def test_inserts_updates_and_deletes_are_reported_once(merge, warehouse):
    closes = {"2024-01-02": 100, "2024-02-01": 100, "2024-03-01": 55}
    merge(*(make_quote("A", trade_date, close) for trade_date, close in closes.items()))
    upload = [
        make_quote("A", "2024-01-20", 110),
        make_quote("A", "2024-02-01", 101, open="-"),
        make_quote("A", "2024-03-01", 54),
        make_quote("A", "2024-04-01", 55),
    ]
    assert merge(*upload) == [
        (day("2024-01-01"), "update", 1, 2, 0, 10),
        (day("2024-02-01"), "delete", 1, None, 0, None),
        (day("2024-04-01"), "insert", None, 1, None, 0),
    ]
    assert merge(*upload) == []
    monthly_df = warehouse.read(tables.MONTHLY_TRENDS)
    assert values(monthly_df, "avg_daily_return_pct", "trade_month") == [10, -50, 0]
    assert values(monthly_df, "return_mom_pct", "trade_month") == [None, None, 0]
    assert values(monthly_df, "rolling_return_3m", "trade_month") == [10, 10, 10]


@pytest.mark.parametrize(
    "moves", [None, 3], ids=["before publishing", "while publishing"]
)
def test_retry_completes_interrupted_merge_and_reports_changes(merge, warehouse, moves):
    merge(make_quote("A", "2024-01-02", 100))
    with stopping_after_moves(moves) if moves else stopping_before(tables.INDEX_DAILY):
        merge(make_quote("A", "2024-01-03", 120))
    assert merge(make_quote("A", "2024-01-03", 120)) == [
        (day("2024-01-01"), "update", 1, 2, 0, 20)
    ]
    assert values(warehouse.read(tables.INDEX_DAILY), "close", "trade_date") == [
        100,
        120,
    ]
    monthly_df = warehouse.read(tables.MONTHLY_TRENDS)
    assert values(monthly_df, "monthly_return_pct", "trade_month") == [20]


def test_single_day_upload_reads_and_rewrites_one_month_partition(merge, warehouse):
    merge(*(make_quote("A", f"2024-0{month}-02", 100 * month) for month in (1, 2, 3)))
    files_before = list_data_files(warehouse, tables.INDEX_DAILY)
    for path in files_before:
        if path.parent.name != "month=2024-03":
            path.write_text("Spoilt on purpose: reading this month would fail.")
    assert merge(make_quote("A", "2024-03-03", 330)) == [
        (day("2024-03-01"), "update", 1, 2, 0, 10)
    ]
    files_after = list_data_files(warehouse, tables.INDEX_DAILY)
    assert {path.parent.name for path in files_before ^ files_after} == {
        "month=2024-03"
    }
    monthly_df = warehouse.read(tables.MONTHLY_TRENDS)
    assert values(monthly_df, "avg_daily_return_pct", "trade_month") == [None, 100, 30]


def test_rule_counts_exclude_rows_from_unregistered_files(merge, warehouse):
    merge(
        make_quote("A", "2024-01-02", 1),
        make_quote("A", "2024-01-03", 0),
        make_quote("STRAY", "2024-01-03", 0),
    )
    counts_df = warehouse.rule_log().filter("rule_name = 'positive_close'")
    assert counts_df.select("rows_checked", "rows_failed").collect() == [(2, 1)]


def test_merged_quotes_are_read_from_staging_without_recomputing_merge(
    spark, merge, warehouse
):
    merge(
        make_quote("A", "2024-01-02", 1),
        make_quote("A", "2024-02-01", 2),
        make_quote("A", "2024-02-02", 3),
    )
    new_quotes = [make_quote("A", "2024-02-02", 4), make_quote("A", "2024-03-01", 5)]
    quotes_df = spark.createDataFrame(make_raw_table("index_quotes", new_quotes))
    registry_df = spark.createDataFrame(make_raw_table("index_registry", [index("A")]))
    with warehouse.changing(tables.INDEX_DAILY) as transaction:
        merged = merge_daily_quotes(transaction, quotes_df, registry_df)
        assert values(merged.days(), "close", "trade_date") == [1, 2, 4, 5]
        assert "Join" not in get_physical_plan(merged.days())
        assert values(merged.days(["2024-02", "2024-04"]), "close", "trade_date") == [
            2,
            4,
        ]
        assert transaction.partitions(tables.INDEX_DAILY) == [
            "2024-01",
            "2024-02",
            "2024-03",
        ]
