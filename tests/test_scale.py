"""Tests that physical plans scale to large, skewed datasets."""

import re

import pytest

from assayline.market import rotation, trends
from assayline.market.frames import MarketFrames
from assayline.operators.joins import lookup_join, filter_to_fact_keys
from assayline.operators.ranking import with_dense_rank, with_percent_rank
from assayline.retail import revenue, revenue_marts, revenue_reports
from assayline.retail.frames import RetailFrames
from assayline.session import temporary_settings
from tests.support import get_physical_plan

# Simulate terabyte scale on a few megabytes by disabling auto-broadcast and shrinking partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with temporary_settings(spark, LARGE_SCALE_CONF):
        df = spark.range(120_000, numPartitions=8)
        yield df.selectExpr(
            "md5(string(id)) AS payload", "IF(id % 3 = 0, 0, id) AS key"
        )


def get_executed_plan(df):
    assert df.toArrow().num_rows == 120_000
    return get_physical_plan(df)


def test_lookup_join_splits_skewed_key_with_aggregated_dimension(skewed):
    dimension_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        skewed.join(dimension_df, "key", "left")
    )
    assert "skew=true" in get_executed_plan(lookup_join(skewed, dimension_df, "key"))


def test_ranking_handles_skew_and_shuffles_only_range_totals_to_single_partition(
    skewed,
):
    for ranked_df in (
        with_percent_rank(skewed, "key", "r"),
        with_dense_rank(skewed, "key", [], "r"),
    ):
        plan = get_executed_plan(ranked_df)
        assert "skew=true" in plan
        (exchange_input,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
        assert "HashAggregate(keys=[_range" in exchange_input


def test_duplicate_quotes_are_partially_aggregated_before_first_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(MarketFrames(spark, awkward_dir).daily)
    assert re.search(
        r"hashpartitioning\(index_name#\d+, trade_date.*\n.*partial_max", plan
    )


def test_all_steps_after_deduplication_share_one_shuffle(spark, awkward_dir):
    market = MarketFrames(spark, awkward_dir)
    monthly_df = trends.build_monthly_trends(market.returns)
    for df in (monthly_df, market.volatility, market.features):
        assert (
            len(
                re.findall(
                    r"hashpartitioning\(index_name#\d+, \d+\)", get_physical_plan(df)
                )
            )
            == 1
        )
    assert get_physical_plan(monthly_df).count("Exchange hashpartitioning") == 2


def test_rotation_bars_prunes_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(
        rotation.rotation_bars(MarketFrames(spark, awkward_dir).daily)
    )
    assert set(re.findall(r"(\w+)_text:string", plan)) == {
        "date",
        "open",
        "high",
        "low",
        "close",
    }


def test_monthly_revenue_scans_two_tables_with_predicate_pushdown(spark, awkward_dir):
    plan = get_physical_plan(
        revenue_marts.revenue_monthly(RetailFrames(spark, awkward_dir).anonymous_fact)
    )
    assert sorted(re.findall(r"(raw_\w+)\.parquet", plan)) == [
        "raw_order_items",
        "raw_orders",
    ]
    assert "GreaterThanOrEqual(price,0.0)" in plan
    assert (
        "ReadSchema: struct<order_id:string,price:double,freight_value:double>" in plan
    )


def test_orders_items_and_payments_are_each_shuffled_once_by_order_id(
    spark, awkward_dir
):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(RetailFrames(spark, awkward_dir).anonymous_fact)
    assert (
        plan.count("Exchange") == plan.count("Exchange hashpartitioning(order_id") == 3
    )


def test_registry_join_filters_quotes_before_deduplication(spark, awkward_dir):
    plan = get_physical_plan(
        rotation.rotation_bars(MarketFrames(spark, awkward_dir).daily)
    )
    dedup_input_plan = plan.rpartition("partial_max(struct(")[2]
    assert "Join" in dedup_input_plan and plan.count("Join") == dedup_input_plan.count(
        "Join"
    )
    assert "In(index_category, [broad,sector])" in dedup_input_plan


def test_revenue_sampling_filter_is_applied_at_both_scans(spark, awkward_dir):
    retail = RetailFrames(spark, awkward_dir)
    orders_df = revenue.build_order_headers(retail.orders)
    items_df = retail.uncategorised_lines
    plan = get_physical_plan(
        revenue_reports.estimate_revenue_for_sampled_months(
            orders_df, items_df, [50, 10]
        )
    )
    assert len(re.findall(r"Filter .*xxhash64.*\n.*FileScan", plan)) == 2


def test_small_batch_does_not_shuffle_large_dimension(skewed, frame):
    plan = get_physical_plan(
        filter_to_fact_keys(skewed, frame([(1,), (2,)], "key LONG"), "key")
    )
    assert "Exchange" not in plan.partition("Range")[0]
