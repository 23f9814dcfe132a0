"""Helpers for starting streams that checkpoint their progress and state in the warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.columns import Expression, alias_columns
from assayline.operators.joins import null_safe_join
from assayline.sources.warehouse import Transaction, Table, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    process_batch: Callable[[DataFrame, Transaction], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and a transaction.

    With an ``interval`` such as ``"1 minute"`` the stream keeps running; without one it processes
    the available data and stops. Restarting on the same warehouse resumes from the checkpoint.
    Transactions are keyed by batch ID, so a replayed batch is applied and counted exactly once.
    """
    checkpoint = f"{warehouse.root}/streams/{tables[0].name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(warehouse.files.read_text(f"{checkpoint}/metadata"))[
            "id"
        ]
        batch_key = f"{stream_id}-{batch_id:010d}"
        warehouse.resume(*tables)
        if warehouse.has_batch(batch_key):
            # Spark only commits a batch's state once its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.changing(*tables, batch=batch_key) as txn:
            process_batch(batch_df, txn)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    totals: DataFrame, warehouse: Warehouse, table: Table, interval: str | None
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation in each micro-batch."""
    return start_stream(
        totals,
        warehouse,
        [table],
        lambda batch_df, txn: txn.upsert(table, batch_df),
        interval,
    )


def upsert_batch_totals(
    txn: Transaction, table: Table, df: DataFrame, **aggs: Expression
) -> None:
    """Merge a batch into the table's running totals, aggregating by key with ``aggs``."""

    def aggregate_by_key(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy(*table.key).agg(*alias_columns(**aggs))

    totals = aggregate_by_key(df)
    if txn.warehouse.exists(table):
        batch_totals = txn.hold(totals)
        existing = txn.warehouse.read(table, table.partitioning.values_in(batch_totals))
        matched = null_safe_join(
            existing, batch_totals.select(*table.key), table.key, "left_semi"
        )
        totals = aggregate_by_key(batch_totals.unionByName(matched))
    txn.upsert(table, totals)
