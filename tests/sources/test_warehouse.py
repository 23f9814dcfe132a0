"""Tests for atomic publishing and idempotent upserts."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from assayline.quality.rules import RuleViolation, drop, fail, warn
from assayline.sources.files import HadoopFileSystem
from assayline.sources.warehouse import Partitioning, Table, UnfinishedChange, Warehouse
from tests.support import collect_by_key, list_data_files, stopping_after_moves

SCHEMA = "name STRING, x INT"
THINGS_TABLE = Table(
    "silver",
    "things",
    rules=(
        drop("positive", "x > 0"),
        warn("small", "x < 10"),
        fail("not_thirteen", "x <> 13"),
    ),
    key=("name",),
    partitioning=Partitioning("initial", "left(name, 1)"),
)


def upsert(warehouse, df, removed=None):
    with warehouse.changing(THINGS_TABLE) as transaction:
        transaction.upsert(THINGS_TABLE, df, removed=removed)


def read_values_by_name(warehouse):
    return {
        name: row["x"]
        for name, row in collect_by_key(warehouse.read(THINGS_TABLE), "name").items()
    }


@pytest.mark.parametrize(
    "table", [THINGS_TABLE, replace(THINGS_TABLE, partitioning=None)]
)
def test_publish_overwrites_table_and_archives_previous_version(
    spark, warehouse, frame, table
):
    assert not warehouse.exists(table)
    warehouse.publish(table, frame([("a", 1), ("dropped", 0)], SCHEMA))
    Warehouse(spark, warehouse.root).publish(table, frame([("b", 20)], SCHEMA))
    path = f"{warehouse.root}/silver/things"
    assert spark.read.parquet(path).select("name", "x").collect() == [("b", 20)]
    assert pq.read_table(path)["x"].to_pylist() == [20]
    (archive_dir,) = Path(warehouse.root, "work/retired").iterdir()
    assert pq.read_table(archive_dir / "silver/things")["x"].to_pylist() == [1]


def test_empty_partitioned_table_preserves_columns(warehouse, frame):
    published_df = warehouse.publish(THINGS_TABLE, frame([], SCHEMA))
    assert (published_df.columns, published_df.count()) == (["name", "x"], 0)


def test_fail_rule_violation_reports_rule_name_and_rolls_back(warehouse, frame):
    warehouse.publish(THINGS_TABLE, frame([("a", 1)], SCHEMA))
    with pytest.raises(RuleViolation, match="things.*1 row.*not_thirteen"):
        warehouse.publish(THINGS_TABLE, frame([("b", 2), ("c", 13)], SCHEMA))
    assert read_values_by_name(warehouse) == {"a": 1}
    assert not list(Path(warehouse.root, "work").rglob("*.parquet"))


def test_failed_write_preserves_existing_data(spark, warehouse, frame):
    warehouse.publish(THINGS_TABLE, frame([("a", 1)], SCHEMA))
    failing_df = spark.range(1, 9, numPartitions=4).selectExpr(
        "string(id) AS name", "int(IF(id = 8, raise_error('lost'), id)) AS x"
    )
    with pytest.raises(PySparkException):
        warehouse.publish(THINGS_TABLE, failing_df)
    assert read_values_by_name(warehouse) == {"a": 1}


def test_task_retry_does_not_duplicate_rows_or_metrics(spark, warehouse):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    df = spark.range(60_000, numPartitions=2).selectExpr(
        "'a' AS name", "int(id % 2) AS x"
    )
    retried_df = df.mapInArrow(fail_at_end_of_first_attempt, SCHEMA)
    result = warehouse.replace(THINGS_TABLE, retried_df)
    assert (result.tally.rows_read, result.tally.rows_dropped) == (60_000, 30_000)
    assert result.rows.count() == 30_000


def test_reading_an_unpublished_table_fails(warehouse):
    with pytest.raises(FileNotFoundError, match="things"):
        warehouse.read(THINGS_TABLE)


def test_rule_log_records_counts_for_each_run(warehouse, frame):
    later_run = Warehouse(warehouse.spark, warehouse.root)
    warehouse.publish(THINGS_TABLE, frame([("a", 0), ("b", 11), ("c", 12)], SCHEMA))
    later_run.publish(THINGS_TABLE, frame([("a", 1)], SCHEMA))
    log = collect_by_key(warehouse.rule_log(), "run_id", "rule_name")
    counts = {
        key: (row["rows_checked"], row["rows_failed"]) for key, row in log.items()
    }
    assert counts[warehouse.run_id, "positive"] == (3, 1)
    assert counts[warehouse.run_id, "small"] == (2, 2)
    assert counts[later_run.run_id, "small"] == (1, 0)
    assert all(row["published_at"] for row in log.values())


def test_publish_adds_timestamp_column(warehouse, frame):
    published_df = warehouse.publish(
        Table("gold", "stamped", stamp="at"), frame([("a", 1)], SCHEMA)
    )
    assert published_df.filter("at IS NOT NULL").count() == 1


def test_upsert_inserts_updates_and_deletes_by_key_idempotently(warehouse, frame):
    upsert(warehouse, frame([("a", 1), ("b", 2), ("c", 3), (None, 4)], SCHEMA))
    for _ in range(2):
        updates_df = frame([("b", 5), ("d", 6), (None, 7)], SCHEMA)
        upsert(warehouse, updates_df, removed=frame([("c",)], "name STRING"))
        assert read_values_by_name(warehouse) == {"a": 1, "b": 5, "d": 6, None: 7}
    upsert(warehouse, frame([("c", 8)], SCHEMA))
    assert read_values_by_name(warehouse)["c"] == 8


def test_upsert_rewrites_only_affected_partitions(warehouse, frame):
    upsert(warehouse, frame([("a1", 1), ("b1", 2), ("b2", 3)], SCHEMA))
    files_before = list_data_files(warehouse, THINGS_TABLE)
    upsert(warehouse, frame([("b2", 4)], SCHEMA))
    upsert(warehouse, frame([], SCHEMA))
    assert {
        path.parent.name
        for path in files_before ^ list_data_files(warehouse, THINGS_TABLE)
    } == {"initial=b"}
    assert read_values_by_name(warehouse) == {"a1": 1, "b1": 2, "b2": 4}


@pytest.mark.parametrize("moves", range(5))
def test_resume_completes_transaction_interrupted_at_any_move(
    spark, warehouse, frame, moves
):
    warehouse.publish(THINGS_TABLE, frame([("a1", 1), ("a2", 2), ("b", 3)], SCHEMA))
    with stopping_after_moves(moves):
        upsert(
            warehouse,
            frame([("a2", 4), ("c", 5)], SCHEMA),
            frame([("b",)], "name STRING"),
        )
    with pytest.raises(UnfinishedChange):
        warehouse.read(THINGS_TABLE)
    assert Warehouse(spark, warehouse.root).resume(THINGS_TABLE)
    assert read_values_by_name(warehouse) == {"a1": 1, "a2": 4, "c": 5}
    assert not warehouse.resume(THINGS_TABLE)


def test_multi_table_publish_is_atomic(warehouse, frame):
    dfs_by_table = dict.fromkeys(
        [Table("gold", "without_rules"), THINGS_TABLE], frame([("a", 13)], SCHEMA)
    )
    with pytest.raises(RuleViolation):
        warehouse.publish_all_or_none(dfs_by_table)
    assert warehouse.tables() == []


def test_published_tables_can_be_queried_in_sql(spark, warehouse, frame):
    for x in (1, 2):
        upsert(warehouse, frame([("a", x)], SCHEMA))
    warehouse.create_views()
    assert spark.sql("SELECT x FROM silver_things").collect() == [(2,)]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "note.txt")
    fs.create_text(path, "première")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "première"
    assert fs.names_in(str(tmp_path)) == ["note.txt"]
