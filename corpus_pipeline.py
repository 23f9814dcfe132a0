"""Pipeline that turns raw documents into packed training sequences.

It removes toxic documents, then exact duplicates, then near-duplicates. The remaining documents
are mixed to the sources' target weights and packed. Every stage but the last preserves its input
columns, and each is checkpointed to the shared directory before the next one reads it.

See each stage's operator for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.llm import queries
from assayline.llm.corpus import checkpoint_to_table
from assayline.llm.exact_dedup import drop_exact_duplicates
from assayline.llm.jaccard import drop_near_duplicates
from assayline.llm.mixing import mix_sources
from assayline.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including identical rows and empty texts, keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster; texts without words are all kept."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero or more times to match the target mix; copies keep the same ID."""
    return mix_sources(docs, queries.default_mixture_config())


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the segments with their token IDs."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_table(stage(spark, docs, sf_dir))
    return docs
