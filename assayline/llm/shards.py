"""Split a corpus into shards that fit in a Python worker's memory, regardless of file layout."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import select_text_columns

# A worker needs about 25 times a shard's text size in memory. Scale this with executor memory.
SHARD_BYTES = 6 * 2**20

# Per-row overhead added to the text size, so that large numbers of empty texts are also split.
ROW_BYTES = 64


def estimate_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for each to hold about ``shard_bytes``."""
    (total_bytes,) = (
        select_text_columns(docs)
        .agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES))
        .first()
    )
    return max(1, math.ceil((total_bytes or 0) / shard_bytes))


def partition_by_shard(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return ``shard``, ``doc_id``, ``row_key`` and binary ``text``, partitioned by shard.

    Shards are assigned by a hash of id and text. This avoids skew from large sources and duplicate
    groups, and keeps the assignment deterministic across task retries.
    """
    shard = F.pmod("row_key", F.lit(num_shards)).cast("int").alias("shard")
    sharded_df = select_text_columns(docs).select(
        shard, "doc_id", "row_key", F.col("text").cast("binary")
    )
    return sharded_df.repartition("shard")


def shard_distinct_rows(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return sharded, deduplicated rows with a ``repeats`` count, and the number of shards."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(estimate_shard_count(docs, shard_bytes), parallelism)
    sharded_df = partition_by_shard(docs, num_shards)
    return (
        sharded_df.groupBy(*sharded_df.columns).agg(F.count("*").alias("repeats")),
        num_shards,
    )


def explode_repeats(df: DataFrame) -> DataFrame:
    """Replicate each row ``repeats`` times and drop that column."""
    exploded = F.explode(F.array_repeat(F.lit(True), F.col("repeats").cast("int")))
    return df.withColumn("repeats", exploded).drop("repeats")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch by ``text`` size, ending each batch with the row that reaches ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, dtype=np.int64
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)
