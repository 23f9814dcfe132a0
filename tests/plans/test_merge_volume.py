"""Tests that a merge shuffles only the keys of existing daily rows. Quotes are synthetic."""

import pytest

from assayline.market import tables
from assayline.market.daily import QUOTE_PRECEDENCE, index_daily
from assayline.market.frames import parse_quotes
from assayline.operators import joins
from assayline.plans.market_incremental import merge_daily_quotes
from assayline.session import temporary_settings
from assayline.sources.warehouse import INGESTION_STAMP
from tests.support import assert_same_rows, list_data_files, index, make_raw_table

NUM_INDICES = 500


@pytest.fixture
def registry(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = (index(f"I{i}") for i in range(NUM_INDICES))
        yield spark.createDataFrame(make_raw_table("index_registry", rows))


def make_quote_batch(spark, start_day, end_day):
    """Generate batch-specific quotes for every index over a range of offsets from 2024-01-01."""
    return spark.range(start_day * NUM_INDICES, end_day * NUM_INDICES).selectExpr(
        f"concat('I', id % {NUM_INDICES}, '.csv') AS source_file",
        f"string(date_add(DATE'2024-01-01', int(id DIV {NUM_INDICES}))) AS date_text",
        *(
            f"string(abs(xxhash64(id, {start_day}, '{column}') / 1e16)) AS {column}_text"
            for column in QUOTE_PRECEDENCE
        ),
    )


def merge_quotes(warehouse, quotes_df, registry_df):
    with warehouse.changing(tables.INDEX_DAILY) as transaction:
        merge_daily_quotes(transaction, quotes_df, registry_df)


def get_shuffle_write_bytes(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_unchanged_rows_are_not_shuffled(spark, warehouse, registry):
    merge_quotes(warehouse, make_quote_batch(spark, 0, 60), registry)
    table_bytes = sum(
        path.stat().st_size for path in list_data_files(warehouse, tables.INDEX_DAILY)
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    merge_quotes(warehouse, make_quote_batch(spark, 30, 32), registry)
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < table_bytes


@pytest.mark.parametrize(
    "words", [joins.BROADCAST_ROW_LIMIT, 16], ids=["roomy", "crowded"]
)
def test_large_partition_merge_is_exact_and_idempotent(
    spark, warehouse, registry, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", words)
    first_df = make_quote_batch(spark, 0, 55)
    second_df = make_quote_batch(spark, 29, 62)
    merge_quotes(warehouse, first_df, registry)
    merge_quotes(warehouse, second_df, registry)
    files_before = list_data_files(warehouse, tables.INDEX_DAILY)
    merge_quotes(warehouse, second_df, registry)
    assert list_data_files(warehouse, tables.INDEX_DAILY) == files_before
    expected_df = index_daily(parse_quotes(first_df.union(second_df)), registry).drop(
        INGESTION_STAMP
    )
    assert_same_rows(
        warehouse.read(tables.INDEX_DAILY).drop(INGESTION_STAMP), expected_df
    )


def test_small_uploads_do_not_accumulate_small_files(spark, warehouse, registry):
    for day_range in ((0, 20), (20, 21), (21, 22), (22, 23)):
        merge_quotes(warehouse, make_quote_batch(spark, *day_range), registry)
    assert len(list_data_files(warehouse, tables.INDEX_DAILY)) <= 2
    assert warehouse.read(tables.INDEX_DAILY).count() == 23 * NUM_INDICES
