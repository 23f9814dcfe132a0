"""Command-line interface for running refreshes, merges, streams, checks and reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from assayline.market import queries as market_queries
from assayline.market.feeds import BlockedRefresh, require_no_blocking_feeds
from assayline.plans import (
    market_benchmark,
    market_incremental,
    market_refresh,
    retail_checks,
    revenue_timings,
)
from assayline.plans.retail_ingest import ingest_retail, land_retail_text
from assayline.plans.retail_refresh import refresh_retail
from assayline.quality.rules import RuleViolation
from assayline.retail import dashboard
from assayline.retail.frames import RetailFrames
from assayline.retail.queries import audit, customers, delivery, revenue
from assayline.session import build_session
from assayline.sources.landing import EmptySourceError
from assayline.sources.manifest import ManifestError
from assayline.sources.raw import read_raw, stream_raw
from assayline.sources.warehouse import UnfinishedChange, Warehouse
from assayline.streaming import market as market_streams
from assayline.streaming import retail as retail_streams

LOG = logging.getLogger(__name__)

LANDING_JOBS = {
    "refresh-retail": refresh_retail,
    "ingest-market": market_refresh.ingest_index_files,
    "ingest-retail": ingest_retail,
    "land-retail-text": land_retail_text,
}

HANDLED_ERRORS = (
    ManifestError,
    EmptySourceError,
    RuleViolation,
    FileNotFoundError,
    UnfinishedChange,
    BlockedRefresh,
    market_benchmark.UnknownBenchmark,
)

STREAMS = (
    "index-daily",
    "risk-snapshot",
    "category-revenue",
    "reconciliation",
    "late-deliveries",
)


def get_report_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that build a DataFrame from raw Parquet tables, keyed by name."""
    jobs = [
        job
        for module in (market_queries, revenue, delivery, customers, audit)
        for _, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
    ]
    jobs += [
        market_incremental.market_incremental_refresh,
        market_benchmark.market_benchmark_restatement,
        retail_checks.retail_publish_gate,
        revenue_timings.revenue_build_timings,
    ]
    return {job.__name__: job for job in jobs}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 on invalid input or a violated fail rule or invariant, else 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return arguments.run(build_session(arguments.master), arguments) or 0
    except HANDLED_ERRORS as error:
        LOG.error("%s", error)
        return 1


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    parser.add_argument("--show", type=int, default=60, help="result rows to print")
    parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the whole result"
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *required_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for flag in required_flags:
            subparser.add_argument(flag, required=True)
        return subparser

    for name, job in LANDING_JOBS.items():
        subparser = add_command(
            name, _load_landed, _get_job_summary(job), "--landing-dir", "--output-dir"
        )
        subparser.add_argument("--manifest", help="by default the standard manifest")
        subparser.set_defaults(job=job)

    summary = _get_job_summary(market_refresh.refresh_market)
    refresh_parser = add_command(
        "refresh-market", _refresh_market, summary, "--landing-dir", "--output-dir"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="stop if check-feeds would fail"
    )
    feeds_parser = add_command(
        "check-feeds", _check_feeds, _get_job_summary(_check_feeds), "--landing-dir"
    )
    for subparser in (refresh_parser, feeds_parser):
        subparser.add_argument("--manifest", help="by default the standard manifest")
        subparser.add_argument(
            "--benchmark", help="the index to measure the others against"
        )

    dir_flags = ("--data-dir", "--output-dir")
    merge_parser = add_command(
        "merge-upload", _merge_upload, _get_job_summary(_merge_upload), *dir_flags
    )
    merge_parser.add_argument(
        "--derive", action="store_true", help="rebuild the other tables too"
    )
    add_command(
        "restate-benchmark",
        _restate,
        _get_job_summary(_restate),
        "--output-dir",
        "--benchmark",
    )
    add_command("dashboard", _dashboard, _get_job_summary(_dashboard), "--output-dir")
    gold_parser = add_command(
        "gold-report", _gold_report, _get_job_summary(_gold_report), "--output-dir"
    )
    gold_parser.add_argument("name", choices=dashboard.GOLD_REPORTS)
    add_command(
        "check-revenue",
        _check_revenue,
        _get_job_summary(_check_revenue),
        "--output-dir",
    )
    add_command("rule-log", _rule_log, _get_job_summary(_rule_log), "--output-dir")
    add_command("sql", _sql, _get_job_summary(_sql), "--output-dir").add_argument(
        "statement"
    )

    stream_parser = add_command(
        "stream", _stream, _get_job_summary(_stream), *dir_flags
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)

    report_subparsers = add_command(
        "report", _report, _get_job_summary(_report)
    ).add_subparsers(required=True, metavar="name")
    for name, job in get_report_jobs().items():
        subparser = report_subparsers.add_parser(
            name, help=_get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            flag = f"--{parameter.replace('_', '-')}"
            subparser.add_argument(flag, required=parameter == "data_dir")
    return parser


def _get_job_parameters(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)[1:]


def _show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.save(arguments.save, arguments.format, header=True, escape='"')
    df.show(arguments.show, truncate=False)


def _load_landed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = arguments.job(
        spark, arguments.landing_dir, arguments.output_dir, arguments.manifest
    )
    _show(result_df, arguments)


def _refresh_market(spark: SparkSession, arguments: argparse.Namespace) -> None:
    paths = arguments.landing_dir, arguments.output_dir, arguments.manifest
    counts_df = market_refresh.refresh_market(
        spark, *paths, arguments.benchmark, arguments.strict
    )
    _show(counts_df, arguments)


def _check_feeds(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print landed market feed statuses, blocking feeds first, and fail if any blocks a refresh."""
    feeds_df = market_refresh.check_landed_feeds(
        spark, arguments.landing_dir, arguments.manifest, arguments.benchmark
    )
    for feed in feeds_df.orderBy(
        feeds_df.blocks_refresh.desc(), "index_name"
    ).toLocalIterator():
        print(
            f"{feed.status:13}{feed.index_name or feed.feed_role}: last day {feed.last_date}"
        )
    require_no_blocking_feeds(feeds_df)


def _restate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Restate the published market tables against a new benchmark and show changed signals."""
    warehouse = Warehouse(spark, arguments.output_dir)
    _show(market_benchmark.restate_benchmark(warehouse, arguments.benchmark), arguments)


def _dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the revenue dashboard tiles from the published gold tables and show all rows."""
    tiles_df = dashboard.build_dashboard_tiles(Warehouse(spark, arguments.output_dir))
    arguments.show = tiles_df.count()
    _show(tiles_df, arguments)


def _gold_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build a revenue report from the published gold tables without reading raw data."""
    _show(
        dashboard.build_gold_report(
            Warehouse(spark, arguments.output_dir), arguments.name
        ),
        arguments,
    )


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build one table or report from raw Parquet tables."""
    job_options = {
        name: getattr(arguments, name) for name in _get_job_parameters(arguments.job)
    }
    job_kwargs = {
        name: value for name, value in job_options.items() if value is not None
    }
    _show(arguments.job(spark, **job_kwargs), arguments)


def _merge_upload(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge index quotes from a directory into the published daily and monthly tables."""
    quotes_df = read_raw(spark, arguments.data_dir, "index_quotes")
    registry_df = read_raw(spark, arguments.data_dir, "index_registry")
    warehouse = Warehouse(spark, arguments.output_dir)
    _show(market_incremental.merge_upload(warehouse, quotes_df, registry_df), arguments)
    if arguments.derive:
        market_refresh.refresh_derived(warehouse)
    else:
        LOG.warning(
            "The other market tables lack this upload until --derive or a refresh runs."
        )


def _check_revenue(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Print all invariant checks on the published revenue tables and fail on any violation."""
    checks = retail_checks.check_published_revenue(
        spark, arguments.output_dir
    ).collect()
    for check in checks:
        status = "ok" if check.passed else "BROKEN"
        print(
            f"{status:7}{check.check_name}: {check.got} {check.comparison} {check.expected}"
        )
    return 0 if all(check.passed for check in checks) else 1


def _rule_log(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the logged data quality rule counts, newest first."""
    rule_log_df = Warehouse(spark, arguments.output_dir).rule_log()
    _show(rule_log_df.orderBy("published_at", ascending=False), arguments)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL over the published tables, exposed as views named <layer>_<table>."""
    Warehouse(spark, arguments.output_dir).create_views()
    _show(spark.sql(arguments.statement), arguments)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as raw Parquet files arrive."""

    def read_stream(table_name: str) -> DataFrame:
        source_path = f"{arguments.data_dir}/{table_name}.parquet"
        return stream_raw(spark, source_path, table_name, arguments.files_per_batch)

    static_frames = RetailFrames(spark, arguments.data_dir)
    match arguments.name:
        case "index-daily":
            start_query = market_streams.keep_index_daily_current
            inputs = read_stream("index_quotes"), read_raw(
                spark, arguments.data_dir, "index_registry"
            )
        case "risk-snapshot":
            start_query = market_streams.keep_risk_snapshot_current
            inputs = read_stream("index_quotes"), read_raw(
                spark, arguments.data_dir, "index_registry"
            )
        case "category-revenue":
            start_query = retail_streams.keep_category_revenue_current
            inputs = (
                read_stream("raw_order_items"),
                static_frames.orders,
                static_frames.catalog,
            )
        case "reconciliation":
            start_query = retail_streams.keep_reconciliation_current
            inputs = read_stream("raw_order_items"), read_stream("raw_order_payments")
        case "late-deliveries":
            start_query = retail_streams.keep_late_deliveries_current
            inputs = read_stream("raw_orders"), static_frames.addresses
    start_query(
        *inputs, Warehouse(spark, arguments.output_dir), arguments.interval
    ).awaitTermination()
