"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. The
initial grouping uses only hashes, and a text is reread only if another row shares its hash. Partial
aggregation combines duplicates before the shuffle, so millions of copies do not cause task skew.

Null and empty texts are treated as equal. All input rows are counted, including duplicate rows. A
row with a null ID is kept only if no duplicate has an ID. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import (
    WHITESPACE_CHARS,
    deduplicate_by_group,
    checkpoint_to_table,
    select_text_columns,
)
from assayline.operators.joins import broadcast_if_small, lookup_join

HASH_BYTES = 16


def find_exact_duplicates(
    docs_df: DataFrame, hash_bytes: int = HASH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the smallest ID in the duplicate group, and ``kept`` flags rows with that ID.
    The content hash is the first ``hash_bytes`` bytes of the normalized text's SHA-256. A shorter
    hash requires more text comparisons but does not change the result.
    """
    return _group_duplicates(docs_df, hash_bytes).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row per distinct text, choosing the smallest ID and preserving all columns."""
    duplicates_df = _group_duplicates(docs_df, HASH_BYTES).filter("group_size > 1")
    group_key = F.concat_ws(":", "text_sha256", "keep_id")
    return deduplicate_by_group(docs_df, duplicates_df.withColumn("group", group_key))


def _group_duplicates(docs_df: DataFrame, hash_bytes: int) -> DataFrame:
    text_df = select_text_columns(docs_df)
    hashes_df = checkpoint_to_table(
        _with_content_hash(text_df, hash_bytes).drop("content")
    )
    duplicate_hashes_df = hashes_df.groupBy("content_hash").count().filter("count > 1")
    with_counts_df = checkpoint_to_table(
        lookup_join(hashes_df, duplicate_hashes_df, "content_hash")
    )

    candidate_keys_df = broadcast_if_small(
        with_counts_df.filter("count > 1").select("row_key")
    )
    candidates_df = checkpoint_to_table(
        _with_content_hash(
            text_df.join(candidate_keys_df, "row_key", "left_semi"), hash_bytes
        )
    )
    content_groups_df = candidates_df.groupBy("content_hash", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    verified_df = lookup_join(
        candidates_df, content_groups_df, "content_hash", "content", how="inner"
    )

    doc_cols = ("doc_id", "row_key", "text_sha256")
    unique_df = with_counts_df.filter("count IS NULL").selectExpr(
        *doc_cols, "doc_id AS keep_id", "1L AS group_size"
    )
    return unique_df.unionByName(
        checkpoint_to_table(verified_df.select(*doc_cols, "keep_id", "group_size"))
    )


def _with_content_hash(df: DataFrame, hash_bytes: int) -> DataFrame:
    # Single spaces are already normalized, and skipping them avoids nearly all replacements.
    normalized_text = F.regexp_replace(
        "text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )
    return (
        df.select("doc_id", "row_key", normalized_text.cast("binary").alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn(
            "content_hash", F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes))
        )
    )
