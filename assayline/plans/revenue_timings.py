"""Benchmarks of the revenue marts, for cluster sizing and caching decisions."""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from assayline.operators.frames import small_frame
from assayline.operators.joins import broadcast_if_small
from assayline.operators.lineage import materialize
from assayline.operators.sampling import in_sample
from assayline.retail import revenue, revenue_marts, tables
from assayline.retail.frames import RetailFrames
from assayline.retail.revenue_reports import SAMPLE_PERCENTS
from assayline.session import run_concurrently

TIMING_SCHEMA = "variant STRING, step STRING, rows_in BIGINT, seconds DOUBLE"

Timing = tuple[str, str, int, float]


def time_execution(df: DataFrame) -> float:
    """Return wall-clock seconds for a noop write. A count would let Spark prune most of the work."""
    start_time = time.perf_counter()
    df.write.format("noop").mode("append").save()
    return time.perf_counter() - start_time


def revenue_build_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each mart on full, sampled and cached facts, and each catalogue join strategy.

    The facts are materialised first, as in production, so only the marts are timed. Both are
    sampled by ``order_id``, which keeps an order's lines together. The first variant also includes
    plan compilation time.
    """
    retail = RetailFrames(spark, data_dir)
    fact, lines, catalog = run_concurrently(
        spark,
        lambda: materialize(retail.fact),
        lambda: materialize(retail.lines),
        lambda: materialize(retail.catalog.select("product_id", "product_category_en")),
    )
    timings = [*_time_marts("full", fact, lines)]
    for percent in SAMPLE_PERCENTS:
        is_sampled = in_sample("order_id", percent / 100)
        timings += _time_marts(
            f"sample_{percent}_pct", fact.filter(is_sampled), lines.filter(is_sampled)
        )
    timings += _time_cached_marts(fact, lines)
    timings += _time_catalog_joins(retail.items, catalog)
    return small_frame(spark, timings, TIMING_SCHEMA)


def _time_marts(variant: str, fact: DataFrame, lines: DataFrame) -> Iterator[Timing]:
    order_count = fact.count()
    marts = {
        tables.REVENUE_MONTHLY: revenue_marts.revenue_monthly(fact),
        tables.REVENUE_BY_CATEGORY: revenue_marts.revenue_by_category(fact, lines),
        tables.REVENUE_BY_STATE: revenue_marts.build_revenue_by_state(fact),
        tables.REVENUE_BY_PAYMENT: revenue_marts.build_revenue_by_payment(fact),
    }
    for table, mart in marts.items():
        yield variant, table.name, order_count, time_execution(mart)


def _time_cached_marts(fact: DataFrame, lines: DataFrame) -> Iterator[Timing]:
    try:
        for table_name, df in {
            tables.REVENUE_FACT.name: fact,
            tables.ORDER_LINES.name: lines,
        }.items():
            start_time = time.perf_counter()
            row_count = df.persist().count()
            yield "cache_fill", table_name, row_count, time.perf_counter() - start_time
        yield from _time_marts("cached", fact, lines)
    finally:
        fact.unpersist()
        lines.unpersist()


def _time_catalog_joins(items: DataFrame, catalog: DataFrame) -> Iterator[Timing]:
    row_count = items.count()
    catalog_by_strategy = {
        "shuffled": catalog.hint("merge"),
        "broadcast_if_small": broadcast_if_small(catalog),
    }
    for strategy, catalog_df in catalog_by_strategy.items():
        lines = revenue.compute_line_revenue(items, catalog_df)
        yield f"catalog_{strategy}", tables.ORDER_LINES.name, row_count, time_execution(
            lines
        )
