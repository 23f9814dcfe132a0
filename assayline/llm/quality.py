"""Quality filtering with length and repetition heuristics and a likelihood-ratio score.

Word unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the
buckets is fitted on trusted texts and one on the whole corpus. A document's score is its mean log
ratio of the two (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
Fitting shuffles one row per bucket and task; scoring is a projection and needs no shuffle.

Rows are evaluated independently, regardless of id. A null or empty text has no words, scores 0 and
fails the base rules. Without trusted texts every score is 0. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import WHITESPACE_CHARS, doc_id_column, text_column, words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
BUCKETS = 2**16

# Log ratios are stored as fixed-point integers at this scale, so their sums are exact.
UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log ratios of trusted to raw probability, scaled by ``UNITS_PER_NAT``."""

    log_ratios: tuple[int, ...]

    def score(self, ngrams: Column) -> Column:
        """Return the mean log ratio, in nats, of an array of n-gram hashes."""
        # A single string literal needs only one JVM call, and Spark constant-folds it to an array.
        lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<int>"
        )
        total = F.aggregate(
            ngrams,
            F.lit(0).cast("long"),
            lambda acc, ngram: acc + lookup[_bucket(ngram, len(self.log_ratios))],
        )
        return total / F.greatest(F.size(ngrams), F.lit(1)) / UNITS_PER_NAT


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    When most of a corpus is ordinary text, such text scores just above or below 0, so
    ``min_score`` is slightly negative.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.07


def fit_ratio_model(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = BUCKETS,
    prior: float = 20.0,
) -> RatioModel:
    """Fit the model on all n-grams of both inputs, collecting only per-bucket counts to the driver.

    ``prior`` is a smoothing pseudocount added to both a bucket's trusted count and its expected
    count under the raw multinomial, which shrinks the ratio of a sparse bucket towards 1.
    """
    trusted_counts = _count_ngram_buckets(trusted_df, num_buckets)
    raw_counts = _count_ngram_buckets(raw_df, num_buckets)
    scale = sum(trusted_counts) / max(sum(raw_counts), 1)
    ratios = (
        (n_trusted + prior) / (scale * n_raw + prior)
        for n_trusted, n_raw in zip(trusted_counts, raw_counts, strict=True)
    )
    return RatioModel(tuple(round(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios))


def evaluate_quality(
    docs: DataFrame,
    model: RatioModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, five count metrics, ``base_failed``, ``kept`` and ``score`` for each row.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words inside any trigram that occurs
    more than once, including its first occurrence.
    """
    return _compute_quality_metrics(
        docs, doc_id_column(docs), model, thresholds
    ).withColumnRenamed("carried", "doc_id")


def drop_low_quality(
    docs: DataFrame,
    model: RatioModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``evaluate_quality``, preserving all columns."""
    return (
        _compute_quality_metrics(docs, F.struct("*"), model, thresholds)
        .filter("kept")
        .select("carried.*")
    )


def _compute_quality_metrics(
    docs: DataFrame,
    passthrough: Column,
    model: RatioModel,
    thresholds: QualityThresholds,
) -> DataFrame:
    text, n_words = F.col("text"), F.col("n_words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
    }
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return (
        docs.select(passthrough.alias("carried"), text_column(docs).alias("text"))
        .withColumns({"words": words(text), "lines": lines})
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("pairs", _extend_window_hashes(F.col("hashes")))
        .withColumn("triples", _extend_window_hashes(F.col("pairs")))
        .withColumn("ngrams", F.concat("hashes", "pairs"))
        .withColumn("windows", _sorted_windows(F.col("triples")))
        .withColumn("repeat_starts", _repeat_starts(F.col("windows")))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .withColumn("score", model.score(F.col("ngrams")))
        .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("score") >= thresholds.min_score)
        )
        .select("carried", _pushdown_barrier(*metrics, "base_failed", "kept", "score"))
    )


def _pushdown_barrier(*columns: str) -> Column:
    """Wrap columns in a generator so that predicate pushdown cannot recompute them."""
    return F.inline(F.array(F.struct(*columns)))


def _count_ngram_buckets(docs: DataFrame, num_buckets: int) -> list[int]:
    """Count the ``evaluate_quality`` n-grams per bucket, hashing them as rows to enable codegen."""
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    unigram = F.xxhash64("word")
    bigram = F.xxhash64(F.xxhash64("word"), F.xxhash64("following"))
    hashes = F.when(F.isnull("following"), F.array(unigram)).otherwise(
        F.array(unigram, bigram)
    )
    ngrams_df = (
        docs.select(words(text_column(docs)).alias("word"))
        .select(F.inline(F.arrays_zip("word", next_words)))
        .select(F.explode(hashes).alias("ngram"))
    )
    counts = dict(
        ngrams_df.groupBy(_bucket(F.col("ngram"), num_buckets)).count().collect()
    )
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _bucket(ngram: Column, num_buckets: int) -> Column:
    return F.pmod(ngram, F.lit(num_buckets)).cast("int")


def _adjacent_slices(values: Column) -> list[Column]:
    """Return two slices of the array: without its last element, and without its first.

    Zipping slices keeps arrays out of lambda bodies, where Spark might rebuild them per element.
    """
    return [
        F.slice(values, start, F.greatest(F.size(values) - 1, F.lit(0)))
        for start in (1, 2)
    ]


def _extend_window_hashes(hashes: Column) -> Column:
    """Combine adjacent n-gram hashes into (n+1)-gram hashes."""
    return F.zip_with(
        *_adjacent_slices(hashes), lambda left, right: F.xxhash64(left, right)
    )


def _sorted_windows(hashes: Column) -> Column:
    """Return sorted (``hash``, ``start``) structs, or an empty array if all hashes are distinct."""
    windows = F.transform(
        hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(has_repeats, F.sort_array(windows)).otherwise(F.array())


def _repeat_starts(windows: Column) -> Column:
    """Return ascending start offsets of duplicates in sorted ``windows``; some may appear twice."""
    pairs = F.zip_with(
        *_adjacent_slices(windows),
        lambda left, right: F.when(
            left.hash == right.hash, F.array(left.start, right.start)
        ),
    )
    return F.sort_array(F.flatten(F.array_compact(pairs)))


def _count_covered_words(starts: Column) -> Column:
    increments = F.zip_with(
        *_adjacent_slices(starts),
        lambda left, right: F.least(right - left, F.lit(REPEAT_WINDOW)),
    )
    initial_count = F.least(F.size(starts), F.lit(1)) * REPEAT_WINDOW
    return F.aggregate(increments, initial_count, lambda acc, x: acc + x)
