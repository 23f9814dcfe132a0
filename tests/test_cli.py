"""Tests for CLI command dispatch and exit codes."""

import pyarrow.parquet as pq
import pytest

from assayline import cli
from tests.retail.rows import make_item, make_payment
from tests.support import (
    index,
    write_landing_tables,
    make_quote,
    make_raw_table,
    write_raw_tables,
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        return cli.main([str(arg) for arg in args]), capsys.readouterr().out

    return run_cli


def test_published_report_and_rule_log_can_be_queried(run, tmp_path):
    payments = [make_payment("o", "Voucher", 12.5), make_payment("o", "voucher", -1.0)]
    data_dir = write_raw_tables(tmp_path / "raw", raw_order_payments=payments)
    output_args = ["--output-dir", tmp_path / "out"]
    assert run("report", "payments_clean", "--data-dir", data_dir, *output_args)[0] == 0
    assert (
        "12.5"
        in run(
            "sql", *output_args, "SELECT sum(payment_value) FROM silver_payments_clean"
        )[1]
    )
    assert "value_non_negative" in run("rule-log", *output_args)[1]


def test_save_writes_all_rows_regardless_of_show_limit(run, tmp_path):
    data_dir = write_raw_tables(
        tmp_path, raw_order_items=[make_item(str(n), 1.0) for n in range(100)]
    )
    report_args = ["report", "items_per_order", "--data-dir", data_dir]
    run("--show", 1, "--save", tmp_path / "all", *report_args)
    assert pq.read_table(tmp_path / "all").num_rows == 100


def test_check_feeds_reports_all_feeds_before_failing(run, tmp_path, caplog):
    feeds = {
        "index_registry": [index("A"), index("GONE")],
        "index_quotes": [make_quote("A", "2024-01-02", 1)],
    }
    landing_args = [
        "--landing-dir",
        write_landing_tables(tmp_path / "landing", feeds),
        "--benchmark",
        "A",
    ]
    exit_code, out = run("check-feeds", *landing_args)
    assert (exit_code, out.count("absent"), out.count("current")) == (1, 2, 1)
    assert "GONE is absent, vix is absent" in caplog.text
    assert run(
        "refresh-market", *landing_args, "--strict", "--output-dir", tmp_path / "out"
    ) == (1, "")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("person", ["nobody", ""])
def test_report_accepts_job_specific_options(run, awkward_dir, person):
    options = ["--data-dir", awkward_dir, "--person", person]
    _, out = run("report", "customer_order_history", *options)
    assert "net_paid" in out and "reseller" not in out


def test_merge_upload(run, tmp_path):
    data_dir = write_raw_tables(
        tmp_path / "raw",
        index_quotes=[make_quote("A", "2024-01-02", 1)],
        index_registry=[index("A")],
    )
    _, out = run(
        "merge-upload", "--data-dir", data_dir, "--output-dir", tmp_path / "out"
    )
    assert "insert" in out


def test_stream_processes_available_data_and_exits(run, tmp_path):
    input_rows = {
        "raw_order_items": make_item("o", 3.0),
        "raw_order_payments": make_payment("o", None, 3.0),
    }
    for name, row in input_rows.items():
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            make_raw_table(name, [row]), tmp_path / f"{name}.parquet" / "1.parquet"
        )
    output_args = ["--output-dir", tmp_path / "out"]
    assert run("stream", "reconciliation", "--data-dir", tmp_path, *output_args)[0] == 0
    assert (
        "reconciled"
        in run("sql", *output_args, "SELECT * FROM gold_live_payment_reconciliation")[1]
    )


def test_missing_manifest_returns_nonzero_exit_code(run, tmp_path):
    dir_args = ["--landing-dir", tmp_path, "--output-dir", tmp_path / "out"]
    assert run("refresh-market", *dir_args, "--manifest", tmp_path / "absent.json") == (
        1,
        "",
    )
