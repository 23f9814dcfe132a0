"""Test source mixing against a Python reference for capped, weighted budget allocation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayline.llm.mixing import (
    MixtureConfig,
    round_robin_weights,
    mix_sources,
    build_mixture_plan,
    weights_by_source,
)
from assayline.session import temporary_settings
from tests.llm.corpora import (
    count_row_occurrences,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

DOCS_WITH_SOURCE_SCHEMA = "doc_id LONG, text STRING, source STRING"


def compute_expected_targets(sizes, weights, max_rate=3):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_rate * sizes[s]
            for s, target in targets.items()
            if target > max_rate * sizes[s]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def make_skewed_rows():
    rng = random.Random(7)
    doc_counts = {
        "B": 1500,
        "Z": 20,
        "a": 250,
        "b": 200,
        "é": 3,
        "\uff5e": 400,
        "😀": 300,
        None: 90,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(rng, rng.randrange(1, 40)), source)
        for i, source in enumerate(sources)
    ]
    return [*rows, (-1, None, "c"), (-2, " ", "c")]


def test_sampled_word_counts_approximate_weighted_targets(frame):
    rows, sizes = make_skewed_rows(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = [*sorted(filter(None, sizes)), None]
    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )

    sampled_word_counts = Counter()
    for row in build_mixture_plan(
        frame(rows, DOCS_WITH_SOURCE_SCHEMA),
        MixtureConfig(round_robin_weights(1, 2, 3)),
    ).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        assert row.taken == row.copies * row["size"]
        sampled_word_counts[row.source] += row.taken
    assert dict(sampled_word_counts) == pytest.approx(targets, rel=0.02)


def test_round_robin_weights_are_consistent_across_range_partitions(spark, frame):
    rng = random.Random(8)
    hosts = [*sorted(f"host{i}" for i in range(2000)), None]
    sizes = {host: min(int(rng.paretovariate(0.8)), 500) for host in hosts}
    rows = [(i, "word " * sizes[host], host) for i, host in enumerate(hosts)]
    docs_df = frame(rng.sample(rows, len(rows)), DOCS_WITH_SOURCE_SCHEMA)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan_df = build_mixture_plan(
            docs_df, MixtureConfig(round_robin_weights(1, 2, 3))
        )
    expected = compute_expected_targets(
        sizes, {host: i % 3 + 1 for i, host in enumerate(hosts)}
    )
    assert dict(
        count_row_occurrences(plan_df, "source", "target").keys()
    ) == pytest.approx(expected, rel=1e-12)


def test_sources_with_invalid_or_non_positive_weights_are_not_sampled(frame):
    weights = ["0.5", "NaN", "-1", "0", None]
    docs_df = frame(
        [(i, "a b", weight) for i, weight in enumerate(weights)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    plan_df = build_mixture_plan(docs_df, MixtureConfig(F.col("source"), budget=0.4))
    assert dict(count_row_occurrences(plan_df, "doc_id", "taken").keys()) == {
        0: 4,
        1: 0,
        2: 0,
        3: 0,
        4: 0,
    }


def test_single_seed_uses_fractional_rate_as_extra_copy_probability(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id % 2) source"
    )
    plan_df = build_mixture_plan(
        docs_df, MixtureConfig(weights_by_source({"0": 0.3, "1": 1.7}), seeds=1)
    )
    expected = {("0", 0): 7000, ("0", 1): 3000, ("1", 1): 3000, ("1", 2): 7000}
    assert dict(count_row_occurrences(plan_df, "source", "copies")) == pytest.approx(
        expected, abs=200
    )


def test_infeasible_budget_samples_weighted_sources_at_max_rate(frame):
    docs_df = frame(
        [(1, "a b", "x"), (2, "a b c", None), (3, "a " * 50, "unwanted")],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    plan_df = build_mixture_plan(
        docs_df, MixtureConfig(weights_by_source({"x": 5, None: 1}), budget=2)
    )
    assert dict(count_row_occurrences(plan_df, "doc_id", "taken").keys()) == {
        1: 6,
        2: 9,
        3: 0,
    }


def test_mixing_repartitioned_edge_case_rows_preserves_schema_and_matches_plan(frame):
    rows = [
        (*row, ("x", None, "y")[i // 6]) for i, row in enumerate(make_edge_case_rows())
    ]
    docs_df = with_conflicting_columns(frame(rows, DOCS_WITH_SOURCE_SCHEMA))
    config = MixtureConfig(F.pow("source_size", 0.9))
    planned_copies = Counter()
    for row in build_mixture_plan(docs_df, config).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(docs_df.repartition(3), config)
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        count_row_occurrences(mixed_df, "doc_id", "source") == +planned_copies
        and planned_copies.total() > 0
    )


def test_handles_empty_input(frame):
    docs_df = frame([], DOCS_WITH_SOURCE_SCHEMA)
    config = MixtureConfig(round_robin_weights(1, 2))
    assert (
        build_mixture_plan(docs_df, config).count()
        == mix_sources(docs_df, config).count()
        == 0
    )
