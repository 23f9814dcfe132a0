"""Write-audit-publish for plain Parquet tables.

A table is the directory ``<root>/<layer>/<table>``. It contains exactly the current rows, so any
tool can read it. New data is first staged while its rules are evaluated. Only if no fail rule is
violated is it moved into place, either as a whole table or as the changed partitions::

    <root>/work/staged/     data that is being written
    <root>/work/pending/    one record per in-progress commit, used to recover an interrupted job
    <root>/work/log/        records of completed commits, with their rule metrics
    <root>/work/retired/    previously published data, which this module never deletes

Each table expects one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.columns import alias_columns
from assayline.operators.frames import small_frame, union_all
from assayline.operators.joins import (
    null_safe_join,
    build_shared_key_bitmap,
    split_by_key_bitmap,
)
from assayline.quality.rules import (
    Action,
    RuleValidator,
    Rule,
    RuleViolation,
    ValidationResult,
)
from assayline.session import new_scratch_folder, run_concurrently
from assayline.sources.files import HadoopFileSystem, ScratchFolder

LOG = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUALITY = "quality"
MODELS = "models"
INGESTION_STAMP = "ingestion_ts"
SUMMARY_STAMP = "kpi_generated_ts"

# Keeps an empty partitioned table readable. Parquet readers skip underscore-prefixed files.
SCHEMA_FILE = "_schema.json"

# Upserts compact a partition's files below this size with its new rows to limit small files.
SMALL_FILE_BYTES = 256 * 1024

RULE_LOG_SCHEMA = (
    "run_id STRING, published_at TIMESTAMP, batch STRING, rules ARRAY<STRUCT<layer STRING, "
    "table_name STRING, rule_name STRING, action STRING, rows_checked BIGINT, rows_failed BIGINT>>"
)


class UnfinishedChange(Exception):
    """Raised when reading a table that has an unfinished commit."""


@dataclass(frozen=True)
class Partitioning:
    """Partitioning into ``<name>=<value>`` directories by a low-cardinality SQL expression.

    The partition value must never change for a given key.
    """

    name: str
    expression: str

    @property
    def column(self) -> Column:
        return F.expr(f"coalesce(string({self.expression}), 'none')").alias(self.name)

    def values_in(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(value for (value,) in df.select(self.column).distinct().collect())


@dataclass(frozen=True)
class Table:
    """A table's location and data quality rules.

    ``stamp`` names the write timestamp column. ``unstored`` lists columns that are only used for
    validation and are not written. Upserts require a ``key`` and a ``partitioning``.
    """

    layer: str
    name: str
    rules: tuple[Rule, ...] = ()
    stamp: str | None = None
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    unstored: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    @property
    def warnings(self) -> list[Rule]:
        return [rule for rule in self.rules if rule.action is Action.WARN]


@dataclass(frozen=True)
class PublishResult:
    """The published rows, read back from storage, and their validation result."""

    rows: DataFrame
    tally: ValidationResult


class Warehouse:
    """A collection of tables under one root directory.

    The root defaults to a new shared scratch directory that is removed when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        if not root:
            scratch = new_scratch_folder(spark, "warehouse")
            scratch.discard_on_exit()
            root = scratch.path
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex
        self.files = HadoopFileSystem(spark, self.root)
        self._work = f"{self.root}/work"

    @contextmanager
    def changing(
        self, *tables: Table, batch: str | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction whose staged writes are published together if the block succeeds.

        ``batch`` identifies the transaction for later ``has_batch`` checks.
        """
        self.resume(*tables)
        txn = Transaction(self, ScratchFolder(self.spark, f"{self._work}/staged"))
        try:
            yield txn
            commit_path = self._announce(tables, txn, batch)
        except Exception:
            txn.stage.discard()
            raise
        self._move_into_place(commit_path)
        txn.stage.discard()

    def replace(
        self, table: Table, df: DataFrame, *upstream: RuleValidator
    ) -> PublishResult:
        """Overwrite the table with ``df``, or raise ``RuleViolation`` and leave it unchanged.

        ``upstream`` holds the validators ``df`` was built from; their metrics are recorded too.
        """
        with self.changing(table) as txn:
            result = txn.replace(table, df, *upstream)
        return PublishResult(self.read(table), result)

    def publish(
        self, table: Table, df: DataFrame, *upstream: RuleValidator
    ) -> DataFrame:
        """Like ``replace``, but return only the published rows."""
        return self.replace(table, df, *upstream).rows

    def publish_together(self, table_dfs: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Publish independent tables concurrently."""
        writes = (partial(self.publish, table, df) for table, df in table_dfs.items())
        return run_concurrently(self.spark, *writes)

    def publish_all_or_none(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables in one transaction; the new data may be derived from the old."""
        with self.changing(*table_dfs) as txn:
            writes = (
                partial(txn.replace, table, df) for table, df in table_dfs.items()
            )
            run_concurrently(self.spark, *writes)

    def resume(self, *tables: Table) -> bool:
        """Complete interrupted commits on these tables and return whether there were any."""
        commit_paths = self._pending(tables)
        for commit_path in commit_paths:
            self._move_into_place(commit_path)
        return bool(commit_paths)

    def has_batch(self, batch: str) -> bool:
        """Return whether the given batch has been published."""
        return self.files.exists(f"{self._work}/log/{batch}.json")

    def location(self, table: Table) -> str:
        """Return the table's directory, which any Parquet reader can load."""
        return f"{self.root}/{table.path}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been published."""
        return self.files.exists(f"{self.location(table)}/{SCHEMA_FILE}")

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the table's non-empty partitions."""
        return [
            name.partition("=")[2] for name in self.files.names_in(self.location(table))
        ]

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, listing only the files in ``partitions`` if given.

        The result is only valid until the table's next commit.
        """
        location = self.location(table)
        if self._pending([table]):
            raise UnfinishedChange(
                f"{location} is changing; if its job stopped, run it again."
            )
        if not self.exists(table):
            raise FileNotFoundError(f"{location} has not been published.")
        schema = _read_schema(self.files, location)
        paths = [location]
        if partitions is not None:
            paths = [
                f"{location}/{table.partitioning.name}={value}" for value in partitions
            ]
        df = self.spark.read.schema(schema).parquet(*filter(self.files.exists, paths))
        return df.drop(table.partitioning.name) if table.partitioning else df

    def tables(self) -> list[Table]:
        """List all published tables, with only their layer and name set."""
        candidates = (
            Table(layer, name)
            for layer in self.files.names_in(self.root)
            for name in self.files.names_in(f"{self.root}/{layer}")
        )
        return [table for table in candidates if self.exists(table)]

    def create_views(self) -> None:
        """Register every published table as a temporary view named ``<layer>_<table>``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(f"{table.layer}_{table.name}")

    def row_counts(self, tables: Sequence[Table]) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` per table, counted from storage."""
        names = [(index, table.layer, table.name) for index, table in enumerate(tables)]
        all_rows = union_all(
            self.read(table).selectExpr(f"{index} AS number")
            for index, table in enumerate(tables)
        )
        return (
            small_frame(
                self.spark, names, "number INT, layer STRING, table_name STRING"
            )
            .join(all_rows.groupBy("number").count(), "number", "left")
            .select(
                "layer", "table_name", *alias_columns(row_count="coalesce(count, 0)")
            )
        )

    def rule_log(self) -> DataFrame:
        """Return per-rule metrics for every write published to this warehouse."""
        commits = self.spark.read.schema(RULE_LOG_SCHEMA).json(f"{self._work}/log")
        return commits.selectExpr("* EXCEPT (rules)", "inline(rules)")

    def _pending(self, tables: Sequence[Table]) -> list[str]:
        ids = set(map(_short_table_id, tables))
        pending_dir = f"{self._work}/pending"
        names = self.files.names_in(pending_dir)
        return [
            f"{pending_dir}/{name}"
            for name in names
            if ids.intersection(name.split("+"))
        ]

    def _announce(
        self, tables: Sequence[Table], txn: Transaction, batch: str | None
    ) -> str:
        """Write the commit record and return its path. This is the transaction's commit point."""
        commit = {
            "run_id": self.run_id,
            "published_at": datetime.now(UTC).isoformat(),
            "batch": batch,
            "stage": txn.stage.name,
            "filled": txn.filled,
            "emptied": txn.emptied,
            "rules": txn.counts,
        }
        path = f"{self._work}/pending/{'+'.join(map(_short_table_id, tables))}"
        self.files.create_text(path, json.dumps(commit))
        return path

    def _move_into_place(self, commit_path: str) -> None:
        """Apply a commit record. Completed steps are skipped, so it is safe to retry on failure."""
        fs = self.files
        commit = json.loads(fs.read_text(commit_path))
        stage, retired = (
            f"{self._work}/{kind}/{commit['stage']}" for kind in ("staged", "retired")
        )
        for path in [*commit["filled"], *commit["emptied"]]:
            target = f"{self.root}/{path}"
            is_staged = fs.exists(f"{stage}/{path}")
            if (is_staged or path in commit["emptied"]) and fs.exists(target):
                fs.move(target, f"{retired}/{path}")
            if is_staged:
                fs.move(f"{stage}/{path}", target)
        fs.move(
            commit_path, f"{self._work}/log/{commit['batch'] or commit['stage']}.json"
        )


class Transaction:
    """The writes staged in one ``Warehouse.changing`` block, at most one per table."""

    def __init__(self, warehouse: Warehouse, stage: ScratchFolder):
        self.warehouse = warehouse
        self.stage = stage
        self.filled: list[str] = []
        self.emptied: list[str] = []
        self.counts: list[dict] = []

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` for reuse within the transaction."""
        return ScratchFolder(df.sparkSession, self.stage.path).store(df)

    def replace(
        self, table: Table, df: DataFrame, *upstream: RuleValidator
    ) -> ValidationResult:
        """Stage a full overwrite of the table and return its validation result."""
        validator = RuleValidator(df, table.rules)
        self._write(table, _with_write_timestamp(table, validator.rows))
        self.filled.append(table.path)
        return self._record(table, validator, upstream)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        *upstream: RuleValidator,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by the table's key and delete the ``removed`` rows.

        Keys must be unique. Only the affected partitions are read and rewritten, and their
        existing rows are copied without a shuffle unless they are in small files.
        Returns the rows that passed the table's rules.
        """
        validator = RuleValidator(df, table.rules)
        partitioning = table.partitioning
        valid_df = self.hold(_with_write_timestamp(table, validator.rows))
        self._record(table, validator, upstream)
        if not self.warehouse.exists(table):
            self._write(table, valid_df)
            self.filled.append(table.path)
            return valid_df

        changes = (
            valid_df if removed is None else union_all([valid_df, self.hold(removed)])
        )
        if values := partitioning.values_in(changes):
            to_rebalance, to_copy = self._standing_rows(
                table, values, changes.select(*table.key)
            )
            self._write(table, to_rebalance.unionByName(valid_df), to_copy)
        written = self.warehouse.files.names_in(f"{self.stage.path}/{table.path}")
        for subdir in (f"{partitioning.name}={value}" for value in values):
            (self.filled if subdir in written else self.emptied).append(
                f"{table.path}/{subdir}"
            )
        return valid_df

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the partitions that will be non-empty after this transaction."""
        return sorted(self._partition_folders(table))

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a partitioned table with staged writes applied; only valid in the transaction."""
        warehouse = self.warehouse
        paths = self._partition_folders(table)
        selected = paths if partitions is None else partitions
        root = self.stage.path if table.path in self.filled else warehouse.root
        reader = warehouse.spark.read.schema(
            _read_schema(warehouse.files, f"{root}/{table.path}")
        )
        return reader.parquet(*(paths[value] for value in selected if value in paths))

    def _partition_folders(self, table: Table) -> dict[str, str]:
        """Map each partition value to its staged directory, or its published one if unchanged."""
        roots = [self.warehouse.root, self.stage.path]
        return {
            name.partition("=")[2]: f"{root}/{table.path}/{name}"
            for root in (roots[1:] if table.path in self.filled else roots)
            for name in self.warehouse.files.names_in(f"{root}/{table.path}")
            if f"{table.path}/{name}" not in self.emptied
        }

    def _standing_rows(
        self, table: Table, partitions: Sequence[str], keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return existing rows not matching ``keys``, as (rows to rebalance, rows to copy)."""
        existing = self.warehouse.read(table, partitions)
        is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        small = existing.filter(is_small_file)
        large = existing.filter(~is_small_file)
        bitmap = self.hold(build_shared_key_bitmap(large, keys, table.key))
        candidates, to_copy = split_by_key_bitmap(large, bitmap, table.key)
        return (
            null_safe_join(small.unionByName(candidates), keys, table.key, "left_anti"),
            to_copy,
        )

    def _write(
        self, table: Table, df: DataFrame, to_copy: DataFrame | None = None
    ) -> None:
        """Stage ``df`` and any ``to_copy`` rows, which are already partitioned and not shuffled."""
        path = f"{self.stage.path}/{table.path}"
        partitioning = table.partitioning
        if partitioning:
            output_df = df.select("*", partitioning.column).hint(
                "rebalance", partitioning.name
            )
            if to_copy is not None:
                output_df = output_df.unionByName(
                    to_copy.select("*", partitioning.column)
                )
            output_df.write.partitionBy(partitioning.name).parquet(path)
        else:
            df.write.parquet(path)
        self.warehouse.files.create_text(f"{path}/{SCHEMA_FILE}", df.schema.json())

    def _record(
        self, table: Table, validator: RuleValidator, upstream: Sequence[RuleValidator]
    ) -> ValidationResult:
        result = validator.tally()
        if result.rows_violating:
            raise RuleViolation(table.name, result)
        for validation in [
            *(upstream_validator.tally() for upstream_validator in upstream),
            result,
        ]:
            self.counts.extend(_report_rule_results(table, validation))
        LOG.info(
            "Wrote %d row(s) for %s", result.rows_kept, self.warehouse.location(table)
        )
        return result


def _short_table_id(table: Table) -> str:
    """Return a short hash of the table path, so a transaction's table IDs fit in one file name."""
    return hashlib.blake2s(table.path.encode(), digest_size=8).hexdigest()


def _read_schema(fs: HadoopFileSystem, table_dir: str) -> StructType:
    return StructType.fromJson(json.loads(fs.read_text(f"{table_dir}/{SCHEMA_FILE}")))


def _with_write_timestamp(table: Table, df: DataFrame) -> DataFrame:
    df = df.drop(*table.unstored) if table.unstored else df
    return df.withColumn(table.stamp, F.current_timestamp()) if table.stamp else df


def _report_rule_results(table: Table, result: ValidationResult) -> list[dict]:
    """Log a warning for each violated rule and return a metrics entry for every rule."""
    entries = []
    for rule, failed in result.rows_failed.items():
        checked = result.rows_checked(rule)
        if failed:
            message = "%s: %d of %d row(s) break the %s rule %s"
            LOG.warning(message, table.name, failed, checked, rule.action, rule.name)
        entries.append(
            {
                "layer": table.layer,
                "table_name": table.name,
                "rule_name": rule.name,
                "action": rule.action,
                "rows_checked": checked,
                "rows_failed": failed,
            }
        )
    return entries


def publish_result(
    table: Table, df: DataFrame, output_dir: str | None, *upstream: RuleValidator
) -> DataFrame:
    """Publish one table and return its rows without the write timestamp columns."""
    published = Warehouse(df.sparkSession, output_dir).publish(table, df, *upstream)
    return published.drop(INGESTION_STAMP, SUMMARY_STAMP)
