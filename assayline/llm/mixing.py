"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source. Each source gets a target proportional to its weight and a
sampling rate of target / size. A document is emitted ``floor(rate)`` times, plus once more if a
hash of its id is below the fractional part of the rate, so results are deterministic across reruns
and task retries. No single task processes all sources, so ``source`` can have high cardinality,
such as the hosts of a web crawl.

A null text has zero words, and a null source is treated as a regular source. A source without words
or without a positive weight is not sampled. Duplicate rows are each counted, and rows with the same
id share a sampling key; rows with a null id are sampled by a hash of their text. Empty input
produces an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.corpus import doc_id_column, checkpoint_to_table, text_column, words
from assayline.operators.joins import broadcast_if_small
from assayline.operators.sampling import DEFAULT_SEED, MANTISSA_BITS


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build an expression mapping each source to its weight, or to ``default`` if unlisted."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    weight_idx = (F.col("place") % len(weights)).cast("int")
    return F.lit([float(weight) for weight in weights])[weight_idx]


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a mixture.

    ``weight`` is evaluated once per source and can reference ``source``, ``source_size`` and
    ``place``, the source's zero-based index in code point order. For example,
    ``F.pow("source_size", 0.3)`` gives temperature sampling. The total word budget is ``budget``
    times the corpus word count. Each target is capped at ``max_repeats`` times the source's size,
    and the excess is redistributed to the other sources by weight.

    A single sample can deviate widely from a small source's target. Each source therefore tries
    ``seeds`` consecutive seeds starting at ``seed`` and uses the one closest to its target. Set
    ``seeds`` to 1 to disable this search.
    """

    weight: Column
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = DEFAULT_SEED
    seeds: int = 16

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_repeats < 1 or self.seeds < 1:
            raise ValueError(
                "budget must be at least 0, and max_repeats and seeds at least 1"
            )


def build_mixture_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's ``size``, source stats, ``copies`` and sampled word count (``taken``)."""
    doc_sizes = _compute_doc_sizes(docs)
    rates = broadcast_if_small(_select_sampling_seeds(doc_sizes, config))
    copies = _sample_copy_count(rates["rate"], rates["seed"], doc_sizes["draw_key"])
    return _join_sources(doc_sizes, rates).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        doc_sizes["source"],
        "rate",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample ``docs`` to the copy counts in ``build_mixture_plan``, preserving all columns."""
    rates = broadcast_if_small(_select_sampling_seeds(_compute_doc_sizes(docs), config))
    copies = _sample_copy_count(rates["rate"], rates["seed"], _sampling_key(docs))
    exploded_copies = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    resampled = _join_sources(docs, rates).select(
        F.struct(docs["*"]).alias("row"), exploded_copies
    )
    return resampled.select("row.*")


def _sampling_key(docs: DataFrame) -> Column:
    return F.coalesce(doc_id_column(docs), F.xxhash64(text_column(docs)))


def _sample_copy_count(rate: Column, seed: Column, sampling_key: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(seed, sampling_key), 64 - MANTISSA_BITS)
        / 2**MANTISSA_BITS
    )
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(sources, df["source"].cast("string").eqNullSafe(sources["source"]))


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return checkpoint_to_table(
        docs.select(
            doc_id_column(docs).alias("doc_id"),
            docs["source"].cast("string").alias("source"),
            F.size(words(text_column(docs))).cast("long").alias("size"),
            _sampling_key(docs).alias("draw_key"),
        )
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a global source index (``place``), sending only per-partition counts to a single task.

    Spark samples the data to pick range boundaries, so the partitioned result is checkpointed
    before it is read twice.
    """
    order = F.asc_nulls_last("source")
    partitioned = checkpoint_to_table(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", partition_offset.alias("ahead"))
    )
    local_idx = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    with_offsets = partitioned.join(F.broadcast(offsets), "range")
    return with_offsets.select(
        *sources.columns, (F.col("ahead") + local_idx).alias("place")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words allocated per unit of weight by iterative water-filling.

    Each iteration runs one aggregation and divides the budget left by capped sources by the total
    weight of the uncapped ones. The higher allocation may cap more sources; the loop ends when no
    additional source reaches its cap.
    """
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("most") <= words_per_weight * F.col("weight")
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            float(budget) * F.sum("source_size")
            - F.sum(F.col("most") * is_capped.cast("long")),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight
        prev_num_capped = num_capped


def _compute_source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute ``source_size``, the ``target`` word count and the sampling ``rate`` per source."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.nanvl(config.weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    max_words = F.col("source_size") * config.max_repeats
    sources = checkpoint_to_table(
        _with_source_index(totals).withColumns({"weight": weight, "most": max_words})
    )
    target = F.least(
        "most", _solve_words_per_weight(sources, config.budget) * F.col("weight")
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _select_sampling_seeds(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``_compute_source_targets`` plus the ``seed`` that samples closest to each target."""
    targets = broadcast_if_small(_compute_source_targets(doc_sizes, config))

    def score_seed(seed: int) -> Column:
        sampled_words = F.sum(
            F.col("size")
            * _sample_copy_count(F.col("rate"), F.lit(seed), F.col("draw_key"))
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )

    seed_errors = F.array(
        *map(score_seed, range(config.seed, config.seed + config.seeds))
    )
    return checkpoint_to_table(
        _join_sources(doc_sizes, targets)
        .groupBy(doc_sizes["source"], "source_size", "target", "rate")
        .agg(F.array_min(seed_errors)["seed"].alias("seed"))
    )
