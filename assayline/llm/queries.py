"""Queries that run the text operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.exact_dedup import find_exact_duplicates
from assayline.llm.jaccard import cluster_near_duplicates
from assayline.llm.mixing import MixtureConfig, round_robin_weights, build_mixture_plan
from assayline.llm.packing import pack_documents
from assayline.llm.quality import fit_ratio_model, evaluate_quality
from assayline.llm.substrings import remove_duplicate_substrings
from assayline.llm.token_counts import count_tokens
from assayline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from assayline.llm.url_filters import (
    ALLOW,
    BLOCK,
    evaluate_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from assayline.llm.vocabulary import resolve_tokenizer_path
from assayline.operators.joins import broadcast_if_small

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 2048

# Crawl policy per site and section, as (verdict, host, path prefix).
SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# Blocklist applied when no site rule matches: ads, account pages, shopping and tracking links.
BLOCKED_PATTERNS = (
    "||ads.",
    "||adserver.",
    "/banners/",
    "/wp-admin/",
    "/login^",
    "/signup^",
    "/cart^",
    "/checkout^",
    "/search?*q=",
    "^sessionid=",
    "^utm_source=",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate matching the 20% of ids held out for classifier evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def default_mixture_config() -> MixtureConfig:
    """Return the default mix: round-robin weights 1, 2, 3, a full-corpus budget, max 3 epochs."""
    return MixtureConfig(round_robin_weights(1, 2, 3))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences; return each piece's position, checksum and ids."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "instance",
        "cost",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2048-token context limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate components and links at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict with the matching site ``rule`` or else blocklist ``pattern``."""
    rules_df = build_site_rules(spark, SITE_RULES).union(
        build_pattern_rules(spark, BLOCKED_PATTERNS)
    )
    return evaluate_url_rules(
        read_table(spark, data_dir, "pages"), rules_df
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "if(priority > 0, rule, NULL) AS rule",
        "verdict",
        "if(priority = 0, rule, NULL) AS pattern",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    return build_mixture_plan(
        read_table(spark, data_dir, "documents"), default_mixture_config()
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality, using those labelled high quality as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    trusted_ids_df = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    trusted_df = docs.join(broadcast_if_small(trusted_ids_df), "doc_id", "left_semi")
    return evaluate_quality(docs, fit_ratio_model(trusted_df, docs))
