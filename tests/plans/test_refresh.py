"""End-to-end tests for the full refreshes, from edge-case CSV files to published tables."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from assayline import cli
from assayline.market import tables as market_tables
from assayline.plans import market_refresh, retail_refresh
from assayline.plans.retail_ingest import bronze_table, ingest_retail, land_retail_text
from assayline.quality.rules import RuleViolation, fail
from assayline.quality.statements import statement
from assayline.retail import dashboard
from assayline.retail import tables as retail_tables
from assayline.retail.frames import RetailFrames
from assayline.sources.landing import EmptySourceError
from assayline.sources.manifest import standard_manifest
from assayline.sources.warehouse import INGESTION_STAMP, Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    write_landing_tables,
    get_physical_plan,
    make_raw_table,
    run_sql,
    stopping_before,
)

TABLES = generate_edge_case_tables(seed=7)
SOURCES = standard_manifest("retail")
DERIVED_RETAIL_TABLES = (
    retail_refresh.REVENUE_TABLES
    + retail_refresh.DELIVERY_TABLES
    + retail_refresh.CUSTOMER_TABLES
)


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("landing"), TABLES)


@pytest.fixture(scope="module")
def refreshed(spark, landing_dir, tmp_path_factory):
    """Run both refreshes and return the warehouse and the row counts each job reported."""
    root = str(tmp_path_factory.mktemp("refreshed"))
    jobs = market_refresh.refresh_market, retail_refresh.refresh_retail
    row_counts = [
        collect_by_key(job(spark, landing_dir, root), "layer", "table_name")
        for job in jobs
    ]
    return Warehouse(spark, root), row_counts


@pytest.mark.parametrize("name", SOURCES)
def test_bronze_preserves_source_values(spark, refreshed, awkward_dir, name):
    stored_df = refreshed[0].read(bronze_table(SOURCES[name]))
    actual_df = stored_df.filter(f"{INGESTION_STAMP} IS NOT NULL").drop(INGESTION_STAMP)
    assert_same_rows(actual_df, RetailFrames(spark, awkward_dir).bronze(name))


def test_all_tables_are_reported(refreshed):
    warehouse, row_counts = refreshed
    assert [len(job_counts) for job_counts in row_counts] == [18, 35]
    assert len(warehouse.tables()) == 18 + 35


@pytest.mark.parametrize(
    "report", ["market_expectation_report", "retail_expectation_report"]
)
def test_logged_rule_counts_match_reference_sql(refreshed, awkward_dir, report):
    columns = ["table_name", "rule_name", "rows_checked", "rows_failed"]
    logged_counts = set(refreshed[0].rule_log().select(columns).collect())
    expected = run_sql(statement(report), awkward_dir).select(columns).to_pylist()
    assert {tuple(row.values()) for row in expected} <= logged_counts


def test_interrupted_refresh_can_be_rerun(spark, refreshed, landing_dir, warehouse):
    with stopping_before(market_tables.DAILY_VOLATILITY):
        market_refresh.refresh_market(spark, landing_dir, warehouse.root)
    assert warehouse.exists(market_tables.DAILY_RETURNS)
    assert not warehouse.exists(market_tables.DAILY_VOLATILITY)

    rerun_counts_df = market_refresh.refresh_market(spark, landing_dir, warehouse.root)
    assert collect_by_key(rerun_counts_df, "layer", "table_name") == refreshed[1][0]


def test_empty_source_fails_refresh_before_any_write(spark, tmp_path, warehouse):
    landing_dir = write_landing_tables(
        tmp_path / "landing", TABLES | {"raw_sellers": []}
    )
    with pytest.raises(EmptySourceError, match="sellers.csv"):
        retail_refresh.refresh_retail(spark, landing_dir, warehouse.root)
    assert warehouse.tables() == []


def test_fail_rule_violation_blocks_downstream_tables(
    spark, awkward_dir, warehouse, monkeypatch
):
    strict_table = replace(
        retail_tables.RECENT_ORDERS, rules=(fail("priced", "total_price > 0"),)
    )
    monkeypatch.setattr(retail_tables, "RECENT_ORDERS", strict_table)
    bronze_dfs = {
        name: RetailFrames(spark, awkward_dir).bronze(name) for name in SOURCES
    }
    with pytest.raises(RuleViolation, match="priced"):
        retail_refresh.publish_customers(warehouse, bronze_dfs)
    assert [table.name for table in warehouse.tables()] == ["order_totals"]


def test_ingest_summary_reconciles_row_counts(
    spark, landing_dir, awkward_dir, warehouse
):
    summary = collect_by_key(
        ingest_retail(spark, landing_dir, warehouse.root), "table_name"
    )
    assert summary.keys() == SOURCES.keys()
    for name, row in summary.items():
        bronze = RetailFrames(spark, awkward_dir).bronze(name).toArrow()
        null_count = sum(column.null_count for column in bronze.columns)
        rows_read = len(TABLES[name])
        assert tuple(row.values()) == (
            name,
            rows_read,
            rows_read - len(bronze),
            len(bronze),
            null_count,
        )


def test_text_landing_keeps_all_rows_and_profiles_every_column(
    spark, landing_dir, warehouse
):
    profile = land_retail_text(spark, landing_dir, warehouse.root).collect()
    columns_by_table = {
        name: make_raw_table(name, TABLES[name]).to_pydict() for name in SOURCES
    }
    expected = [
        (
            name,
            column,
            position,
            len(values),
            sum(value not in (None, "") for value in values),
            1,
        )
        for name in SOURCES
        for position, (column, values) in enumerate(columns_by_table[name].items(), 1)
    ]
    assert sorted(profile) == sorted(expected)


def test_revenue_check_reports_all_results_before_failing(
    spark, refreshed, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["check-revenue", "--output-dir", refreshed[0].root]) == 1
    lines = capsys.readouterr().out.splitlines()
    (failure_line,) = (line for line in lines if line.startswith("BROKEN"))
    assert len(lines) == 8
    assert "unknown_rate" in failure_line


def test_reports_are_served_from_refreshed_gold_tables(refreshed, awkward_dir):
    tiles_df = dashboard.build_dashboard_tiles(refreshed[0])
    assert_same_rows(tiles_df, run_sql(statement("revenue_dashboard"), awkward_dir))
    sort_keys = [
        (dashboard.TILES.index(row.tile), row.place) for row in tiles_df.collect()
    ]
    assert sort_keys == sorted(sort_keys)
    for name in dashboard.GOLD_REPORTS:
        report_df = dashboard.build_gold_report(refreshed[0], name)
        assert_same_rows(report_df, run_sql(statement(name), awkward_dir))


def test_refresh_computes_rolling_volatility_for_one_table_only(refreshed, warehouse):
    for table in (market_tables.INDEX_DAILY, market_tables.VIX_DAILY):
        warehouse.publish(table, refreshed[0].read(table))
    with patch.object(warehouse, "replace", wraps=warehouse.replace) as replace_spy:
        market_refresh.refresh_derived(warehouse)
    plans = {
        call.args[0]: get_physical_plan(call.args[1])
        for call in replace_spy.call_args_list
    }
    assert market_tables.FORECAST_FEATURES in plans
    tables_computing_variance = [
        table for table, plan in plans.items() if "var_pop(" in plan
    ]
    assert tables_computing_variance == [market_tables.DAILY_VOLATILITY]
