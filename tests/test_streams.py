"""Verify that each stream matches the batch result after a crash and micro-batch replay."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from assayline.market import tables as market_tables
from assayline.quality.statements import statement
from assayline.retail import tables as retail_tables
from assayline.retail.frames import RetailFrames
from assayline.sources.raw import read_raw, stream_raw
from assayline.sources.warehouse import INGESTION_STAMP, Table, Warehouse
from assayline.streaming import market, retail
from assayline.streaming.runner import start_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.retail.rows import make_item, make_payment
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    index,
    collect_single_row,
    get_physical_plan,
    make_quote,
    make_raw_table,
    run_sql,
    values,
)

TABLES = generate_edge_case_tables(seed=7)


class CrashAfterWriteWarehouse(Warehouse):
    """Simulates a crash after the first write, before the stream commits the micro-batch."""

    def _move_into_place(self, *args):
        super()._move_into_place(*args)
        raise InterruptedError("stopped on purpose")


@pytest.fixture
def run_with_a_stop(spark, warehouse, tmp_path):
    """Return a runner that streams two batches per source, crashing on and replaying the second."""

    def run(start_query, batches, *static_dfs):
        def write_batch(batch_index):
            for name, source_batches in batches.items():
                Path(tmp_path, name).mkdir(exist_ok=True)
                raw_table = make_raw_table(name, source_batches[batch_index])
                pq.write_table(raw_table, tmp_path / name / f"{batch_index}.parquet")

        def run_to_completion(target_warehouse):
            streams = (
                stream_raw(spark, str(tmp_path / name), name, 1) for name in batches
            )
            start_query(*streams, *static_dfs, target_warehouse).awaitTermination()

        write_batch(0)
        run_to_completion(warehouse)
        write_batch(1)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_to_completion(CrashAfterWriteWarehouse(spark, warehouse.root))
        run_to_completion(warehouse)

    return run


def split_into_two_batches(table_name):
    return {table_name: [TABLES[table_name][::2], TABLES[table_name][1::2]]}


def make_quote_and_correction_batches():
    quotes = sorted(TABLES["index_quotes"], key=lambda quote: quote["landed_at"])
    return {"index_quotes": [quotes[: len(quotes) // 2], quotes[len(quotes) // 2 :]]}


def test_index_daily(spark, run_with_a_stop, warehouse, awkward_dir):
    registry_df = read_raw(spark, awkward_dir, "index_registry")
    run_with_a_stop(
        market.keep_index_daily_current,
        split_into_two_batches("index_quotes"),
        registry_df,
    )
    actual_df = warehouse.read(market_tables.INDEX_DAILY).drop(INGESTION_STAMP)
    assert_same_rows(actual_df, run_sql(statement("market_index_daily"), awkward_dir))
    rule_failures_df = warehouse.rule_log().filter(
        "rule_name = 'positive_close' AND rows_failed > 0"
    )
    assert (
        rule_failures_df.count()
        == rule_failures_df.select("batch").distinct().count()
        == 2
    )


def test_risk_snapshot(spark, run_with_a_stop, warehouse, awkward_dir):
    registry_df = read_raw(spark, awkward_dir, "index_registry")
    run_with_a_stop(
        market.keep_risk_snapshot_current,
        make_quote_and_correction_batches(),
        registry_df,
    )
    actual_df = warehouse.read(market_tables.RISK_SNAPSHOT).drop("span_start")
    latest_per_index_sql = f"""
        SELECT {", ".join(actual_df.columns)} FROM ({statement("market_daily_volatility")})
        QUALIFY trade_date = max(trade_date) OVER (PARTITION BY index_name)"""
    assert_same_rows(actual_df, run_sql(latest_per_index_sql, awkward_dir))


def test_risk_snapshot_extends_lookback_when_quote_becomes_stub(
    spark, run_with_a_stop, warehouse
):
    index_names = ["moved on", "stubbed", "untouched"]
    trade_dates = [day("2023-01-01") + timedelta(offset) for offset in range(254)]
    history = [
        make_quote(name, trade_date, close)
        for name in index_names
        for trade_date, close in zip(
            trade_dates, [400, 200] + [100] * 251, strict=False
        )
    ]
    updates = [
        make_quote("moved on", trade_dates[-1], 100),
        make_quote("stubbed", trade_dates[50], 101, open="-"),
    ]
    registry_df = spark.createDataFrame(
        make_raw_table("index_registry", map(index, index_names))
    )
    run_with_a_stop(
        market.keep_risk_snapshot_current,
        {"index_quotes": [history, updates]},
        registry_df,
    )
    snapshots_df = warehouse.read(market_tables.RISK_SNAPSHOT)
    assert values(snapshots_df, "rolling_52wk_high", "index_name") == [100, 400, 200]


def test_category_revenue(spark, run_with_a_stop, warehouse, awkward_dir):
    static_frames = RetailFrames(spark, awkward_dir)
    item_batches = split_into_two_batches("raw_order_items")
    run_with_a_stop(
        retail.keep_category_revenue_current,
        item_batches,
        static_frames.orders,
        static_frames.catalog,
    )
    actual_df = warehouse.read(retail_tables.LIVE_CATEGORY_REVENUE)
    totals_df = actual_df.drop("n_items")
    mart = run_sql(statement("revenue_by_category_month"), awkward_dir)
    assert_same_rows(totals_df, mart.select(totals_df.columns))
    key_columns = retail_tables.LIVE_CATEGORY_REVENUE.key
    order_lines = run_sql(statement("order_line_revenue_fact"), awkward_dir).to_pylist()
    expected_counts = Counter(
        tuple(map(line.get, key_columns))
        for line in order_lines
        if line["is_revenue_recognised"]
    )
    assert {
        key: row["n_items"]
        for key, row in collect_by_key(actual_df, *key_columns).items()
    } == expected_counts


def test_micro_batch_joins_use_adaptive_query_execution(spark, run_with_a_stop):
    plans, table = [], Table("gold", "last_batch")

    def start_query(items_stream, target_warehouse):
        def process_batch(batch_df, transaction):
            plans.append(
                get_physical_plan(
                    batch_df.join(batch_df.groupBy("order_id").count(), "order_id")
                )
            )
            transaction.replace(table, batch_df)

        return start_stream(
            items_stream, target_warehouse, [table], process_batch, None
        )

    run_with_a_stop(start_query, split_into_two_batches("raw_order_items"))
    assert plans and all("AdaptiveSparkPlan" in plan for plan in plans)


def test_reconciliation_is_independent_of_arrival_order(run_with_a_stop, warehouse):
    batches = {
        "raw_order_items": [
            [
                make_item("lines first", 10.0, 0.1),
                make_item("unpaid", 1.0),
                make_item("short", 20.2),
            ],
            [
                make_item("lines first", 10.0, 0.1),
                make_item("money first", 5.0),
                make_item("ghost", -1.0),
            ],
        ],
        "raw_order_payments": [
            [
                make_payment("money first", "", 5.0),
                make_payment("ghost", "", 3.0),
                make_payment(None, "", 1.0),
            ],
            [
                make_payment("lines first", None, 19.2),
                make_payment("short", None, 19.19),
            ],
        ],
    }
    run_with_a_stop(retail.keep_reconciliation_current, batches)
    orders_df = warehouse.read(retail_tables.LIVE_RECONCILIATION).drop("first_seen")
    assert sorted(orders_df.collect()) == [
        ("ghost", 0, None, 1, 3, "no_items"),
        ("lines first", 2, 20.2, 1, 19.2, "reconciled"),
        ("money first", 1, 5, 1, 5, "reconciled"),
        ("short", 1, 20.2, 1, 19.19, "mismatch"),
        ("unpaid", 1, 1, 0, None, "unpaid"),
    ]


def test_stream_with_trigger_interval_ingests_new_files_while_running(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    registry_df = spark.createDataFrame(make_raw_table("index_registry", [index("A")]))
    quotes_stream = stream_raw(spark, str(input_dir), "index_quotes", 1)
    query = market.keep_index_daily_current(
        quotes_stream, registry_df, warehouse, "100 milliseconds"
    )
    try:
        for close, expected_close in [(100, 100), (120, 120), (110, 120)]:
            staged_file = tmp_path / f"{close}.parquet"
            pq.write_table(
                make_raw_table("index_quotes", [make_quote("A", "2024-01-02", close)]),
                staged_file,
            )
            staged_file.rename(input_dir / staged_file.name)
            # Wait twice: a directory listing that began before the file arrived may end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                collect_single_row(warehouse.read(market_tables.INDEX_DAILY))["close"]
                == expected_close
            )
    finally:
        query.stop()


def test_late_delivery_windows(spark, run_with_a_stop, warehouse, awkward_dir):
    addresses_df = RetailFrames(spark, awkward_dir).addresses
    run_with_a_stop(
        retail.keep_late_deliveries_current,
        split_into_two_batches("raw_orders"),
        addresses_df,
    )

    delivered_counts = Counter()
    late_counts = Counter()
    severe_counts = Counter()
    for row in run_sql(statement("delivery_order_fact"), awkward_dir).to_pylist():
        if row["is_late"] is not None and row["customer_state"] is not None:
            for days_back in range(7):
                window_start = row["order_delivered_customer_ts"].date() - timedelta(
                    days_back
                )
                delivered_counts[window_start, row["customer_state"]] += 1
                late_counts[window_start, row["customer_state"]] += row["is_late"]
                severe_counts[window_start, row["customer_state"]] += (
                    row["delivery_delta_days"] > 7
                )
    table = retail_tables.LIVE_LATE_DELIVERIES
    windows = collect_by_key(warehouse.read(table), *table.key)
    assert {
        key: row["delivered_orders"] for key, row in windows.items()
    } == delivered_counts
    assert {key: row["late_orders"] for key, row in windows.items()} == late_counts
    assert {key: row["severe_orders"] for key, row in windows.items()} == severe_counts
    assert severe_counts.total() > 0
    for key, row in windows.items():
        assert row["late_delivery_rate"] == late_counts[key] / delivered_counts[key]
