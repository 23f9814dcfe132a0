"""Data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.retail import audit, tables
from assayline.retail.frames import RetailFrames
from assayline.sources.manifest import standard_manifest
from assayline.sources.warehouse import publish_result


def raw_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of data-quality issues in the payment feed before cleaning."""
    retail = RetailFrames(spark, data_dir)
    return audit.audit_payments(retail.bronze("raw_order_payments"), retail.orders)


def retail_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orphaned foreign keys in the raw sources."""
    retail = RetailFrames(spark, data_dir)
    return audit.build_orphan_report(
        {name: retail.raw(name) for name in standard_manifest("retail")}
    )


def revenue_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of payment, state and category coverage for revenue."""
    retail = RetailFrames(spark, data_dir)
    return audit.compute_fact_coverage(retail.fact, retail.lines)


def retail_expectation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each warn rule that source data can fail, without publishing silver."""
    retail = RetailFrames(spark, data_dir)
    report = audit.build_expectation_report(
        {
            tables.PAYMENTS: retail.payments,
            tables.REVENUE_FACT: retail.anonymous_fact,
            tables.DELIVERY_FACT: retail.delivery_outcomes,
            tables.ZIP_LOOKUP: retail.zips,
        }
    )
    return publish_result(tables.EXPECTATION_REPORT, report, output_dir)
