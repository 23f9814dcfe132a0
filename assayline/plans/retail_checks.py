"""Jobs that publish marketplace tables and run data quality checks on them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayline.operators.frames import small_frame
from assayline.plans.retail_ingest import bronze_table
from assayline.plans.retail_refresh import publish_revenue
from assayline.quality.rules import RuleViolation
from assayline.retail import audit, customers, tables
from assayline.retail.frames import RetailFrames
from assayline.session import run_concurrently
from assayline.sources.manifest import standard_manifest
from assayline.sources.warehouse import Table, Warehouse

LOG = logging.getLogger(__name__)

QUALITY_GATE_SCHEMA = (
    "table_name STRING, rows_checked BIGINT, rows_violating BIGINT, published BOOLEAN,"
    " rows_written BIGINT"
)


def publish_valid_tables(
    warehouse: Warehouse, outputs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Try to publish each table, and return one status row per table.

    A table that violates a fail rule keeps its existing data and does not block the others.
    """

    def try_publish(table: Table, df: DataFrame) -> tuple:
        try:
            counts = warehouse.replace(table, df).tally
        except RuleViolation as error:
            LOG.error("%s", error)
            return (
                table.name,
                error.tally.rows_kept,
                error.tally.rows_violating,
                False,
                0,
            )
        return table.name, counts.rows_kept, 0, True, counts.rows_kept

    tasks = (partial(try_publish, table, df) for table, df in outputs.items())
    return small_frame(
        warehouse.spark, run_concurrently(warehouse.spark, *tasks), QUALITY_GATE_SCHEMA
    )


def retail_publish_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate tables with key constraints against their fail rules, and publish those that pass.

    Per-customer order counts are left unfiltered here, so orders without a customer cause that
    table to be rejected.
    """
    retail = RetailFrames(spark, data_dir)
    recent_orders = retail.recent_orders
    return publish_valid_tables(
        Warehouse(spark, output_dir),
        {
            tables.PAYMENTS: retail.payments,
            tables.ORDER_PAYMENTS: retail.order_payments,
            tables.ORDER_LINES: retail.lines,
            tables.REVENUE_FACT: retail.fact,
            tables.RECENT_ORDERS: recent_orders,
            tables.UNFILTERED_VOLUME: customers.build_volume_tiers(recent_orders).drop(
                "volume_segment"
            ),
        },
    )


def check_published_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Check the revenue invariants against the tables published by a refresh."""
    warehouse = Warehouse(spark, output_dir)
    orders = warehouse.read(bronze_table(standard_manifest("retail")["raw_orders"]))
    return audit.revenue_invariants(warehouse, orders)


def revenue_invariants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the revenue tables from raw Parquet, and return the invariant check results."""
    retail = RetailFrames(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    publish_revenue(
        warehouse, {name: retail.bronze(name) for name in standard_manifest("retail")}
    )
    return audit.revenue_invariants(warehouse, retail.orders)
