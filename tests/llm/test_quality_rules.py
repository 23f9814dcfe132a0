"""Test quality metrics against a Python reference and likelihood-ratio scoring on unseen texts."""

import math
import random
from collections import Counter

import pytest

from assayline.llm.quality import (
    RatioModel,
    drop_low_quality,
    fit_ratio_model,
    evaluate_quality,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    count_row_occurrences,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_by_key, get_physical_plan, values

NEUTRAL_MODEL = RatioModel((0,))


def compute_expected_quality(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, base_failed, not base_failed, 0.0


def test_quality_metrics_match_python_reference(frame):
    rng = random.Random(8)
    fragments = ["a", "b", "c", "<é>", "🙂#", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    noisy_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)
    )
    repeated_passage = generate_text(rng, 25)
    boundary_texts = [
        generate_text(rng, 49),
        generate_text(rng, 50),
        f"{repeated_passage} {generate_text(rng, 50)} {repeated_passage}",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*noisy_texts, *boundary_texts], start=100),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA)), NEUTRAL_MODEL
    )
    assert count_row_occurrences(quality_df) == Counter(
        compute_expected_quality(*row) for row in rows
    )


def test_drop_low_quality_preserves_schema_and_passing_rows(odd_docs):
    filtered_df = drop_low_quality(odd_docs, NEUTRAL_MODEL)
    assert filtered_df.dtypes == odd_docs.dtypes
    expected = Counter(
        row for row in make_edge_case_rows() if compute_expected_quality(*row)[7]
    )
    assert count_row_occurrences(filtered_df, "doc_id", "text") == expected


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(frame):
    trusted_df = frame([(1, "a")] * 3, DOCS_SCHEMA)
    raw_df = frame([(1, "a")] * 3 + [(2, "b")] * 3, DOCS_SCHEMA)
    model = fit_ratio_model(trusted_df, raw_df, prior=1)
    scores = collect_by_key(
        evaluate_quality(frame([(1, "a"), (2, "b"), (3, "a b")], DOCS_SCHEMA), model),
        "doc_id",
    )
    log_ratio_a = math.log(4 / 2.5)
    log_ratio_b = math.log(1 / 2.5)
    assert [scores[doc_id]["score"] for doc_id in (1, 2, 3)] == pytest.approx(
        [log_ratio_a, log_ratio_b, (log_ratio_a + log_ratio_b) / 3], abs=1e-4
    )


def test_bigrams_make_score_sensitive_to_word_order(frame):
    docs_df = frame([(1, "a b"), (2, "b a")], DOCS_SCHEMA)
    quality_df = evaluate_quality(
        docs_df, fit_ratio_model(docs_df.filter("doc_id = 1"), docs_df, prior=1)
    )
    expected = [math.log(2 / 1.5) / 3, math.log(1 / 1.5) / 3]
    assert values(quality_df, "score", "doc_id") == pytest.approx(expected, abs=1e-4)


def test_keeps_unseen_prose_and_rejects_menus_regardless_of_length(
    spark, frame, tmp_path
):
    rng = random.Random(9)
    prose_texts = [generate_text(rng, rng.choice([60, 2000]), 300) for _ in range(80)]
    menu_texts = [
        generate_text(rng, rng.choice([30, 60]), 300).replace(" ", " | ")
        for _ in range(20)
    ]
    frame(enumerate(prose_texts + menu_texts), DOCS_SCHEMA).write.parquet(
        str(tmp_path / "docs")
    )
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    quality_df = evaluate_quality(
        docs_df, fit_ratio_model(docs_df.filter("doc_id < 40"), docs_df)
    )
    assert "Exchange" not in get_physical_plan(
        quality_df
    ) and "Python" not in get_physical_plan(quality_df)
    flags_df = quality_df.selectExpr("doc_id < 80", "base_failed", "kept")
    assert count_row_occurrences(flags_df) == {
        (True, False, True): 80,
        (False, False, False): 20,
    }


def test_empty_trusted_corpus_yields_zero_scores(no_docs, odd_docs):
    assert set(fit_ratio_model(no_docs, odd_docs).log_ratios) == {0}
    assert evaluate_quality(no_docs, fit_ratio_model(no_docs, no_docs)).count() == 0
