"""Shared text operator helpers: tokenization, row keys, checkpointing and deduplication."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.operators.joins import broadcast_if_small, lookup_join
from assayline.operators.lineage import materialize
from assayline.session import temporary_settings

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id_column(docs_df: DataFrame) -> Column:
    """Return the ``doc_id`` column cast to long."""
    return docs_df["doc_id"].cast("long")


def text_column(docs_df: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs_df["text"].cast("string"), F.lit(""))


def row_key_column(docs_df: DataFrame) -> Column:
    """Hash ``doc_id`` and ``text`` so rows with null or duplicate IDs are distinguished by text."""
    return F.xxhash64(doc_id_column(docs_df), text_column(docs_df))


def select_text_columns(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``row_key`` and ``text`` to avoid column name collisions."""
    return docs_df.select(
        doc_id_column(docs_df).alias("doc_id"),
        row_key_column(docs_df).alias("row_key"),
        text_column(docs_df).alias("text"),
    )


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def checkpoint_to_table(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a table to shared storage, and free upstream shuffle files."""
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def deduplicate_by_group(docs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Keep the row with the smallest ID in each group, preserving all columns of ``docs_df``.

    ``members_df`` holds ``doc_id``, ``row_key`` and ``group`` for each grouped row; ungrouped rows
    are kept. Null IDs sort last, and a row hash breaks ties between equal IDs.
    """
    sort_keys_df = members_df.selectExpr(
        "group", "struct(doc_id IS NULL AS last, doc_id, row_key) AS row"
    )
    canonical_df = sort_keys_df.groupBy("group").agg(F.min("row").alias("winner"))
    duplicate_keys_df = checkpoint_to_table(
        lookup_join(
            sort_keys_df.groupBy("group", "row").count(),
            canonical_df,
            "group",
            how="inner",
        )
        .filter("row != winner OR count > 1")
        .selectExpr("row.doc_id", "row.row_key", "row = winner AS wins")
    )

    def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
        condition = (row_key_column(docs_df) == keys_df["row_key"]) & doc_id_column(
            docs_df
        ).eqNullSafe(keys_df["doc_id"])
        return docs_df.join(broadcast_if_small(keys_df), condition, how)

    retained_df = join_docs(duplicate_keys_df, "left_anti")
    tied_keys_df = duplicate_keys_df.filter("wins")
    if tied_keys_df.isEmpty():
        return retained_df
    tied_rows_df = join_docs(tied_keys_df, "left_semi").select(
        F.struct(doc_id_column(docs_df), row_key_column(docs_df)).alias("key"),
        F.struct("*").alias("row"),
    )
    deduplicated_df = tied_rows_df.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return retained_df.union(deduplicated_df.select("row.*"))
