"""Test substring deduplication against a brute-force sliding-window reference."""

import math
import random
from collections import Counter

import pytest

from assayline.llm.substrings import remove_duplicate_substrings
from assayline.session import temporary_settings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    count_row_occurrences,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import get_physical_plan

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force_substring_dedup(rows, window=20):
    def iter_ngrams(doc_id, text):
        tokens = words(text)
        rank = math.inf if doc_id is None else doc_id
        return (
            (tuple(tokens[i : i + window]), (rank, i))
            for i in range(len(tokens) - window + 1)
        )

    first_occurrence = {}
    for row in rows:
        for ngram, location in iter_ngrams(*row):
            first_occurrence[ngram] = min(
                first_occurrence.get(ngram, location), location
            )
    expected = Counter()
    for doc_id, text in rows:
        duplicate_starts = [
            location[1]
            for ngram, location in iter_ngrams(doc_id, text)
            if first_occurrence[ngram] < location
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]
        expected[
            doc_id, len(words(text)), len(removed_positions), " ".join(remaining_words)
        ] += 1
    return expected


def generate_overlapping_corpus(seed, window):
    """Generate documents that share passages of roughly ``window`` words at random offsets."""
    rng = random.Random(seed)
    texts = [generate_text(rng, 90)]
    for _ in range(150):
        tokens = []
        for _ in range(rng.randrange(5)):
            source_tokens = rng.choice(texts).split()
            start = rng.randrange(len(source_tokens) + 1)
            tokens += [
                *source_tokens[start : start + window + rng.choice([-1, 0, 0, 1, 15])]
            ]
            tokens += generate_text(rng, rng.randrange(12), vocabulary=40).split()
        texts.append(" ".join(tokens))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("window", [20, 7, 2, 1])
def test_overlapping_corpus_matches_brute_force(frame, window):
    rows = generate_overlapping_corpus(window, window)
    deduped_df = remove_duplicate_substrings(
        frame(rows, DOCS_SCHEMA), window, shard_bytes=3000
    )
    assert count_row_occurrences(deduped_df, *COLUMNS) == brute_force_substring_dedup(
        rows, window
    )


def test_detects_duplicates_at_every_block_alignment(frame):
    rng, rows = random.Random(4), []
    for offset in range(21):
        passage = generate_text(rng, 20)
        rows += [
            (offset, f"{generate_text(rng, offset)} {passage}"),
            (100 + offset, f"new {passage} end"),
        ]
    spans_df = remove_duplicate_substrings(frame(rows, DOCS_SCHEMA)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert count_row_occurrences(spans_df) == {
        (100 + offset, 1, 20, offset): 1 for offset in range(21)
    }


def test_match_extension_is_not_limited_to_first_document_with_anchor(frame):
    rng = random.Random(5)
    shared_prefix = generate_text(rng, 12)
    context = generate_text(rng, 8)
    rows = [
        (1, f"{shared_prefix} {generate_text(rng, 30)}"),
        (2, f"{shared_prefix} {context}"),
        (3, f"{shared_prefix} {context} x"),
    ]
    removed_counts = count_row_occurrences(
        remove_duplicate_substrings(frame(rows, DOCS_SCHEMA)), "doc_id", "n_removed"
    )
    assert dict(removed_counts.keys()) == {1: 0, 2: 0, 3: 20}


def test_edge_case_rows_match_brute_force(odd_docs):
    assert count_row_occurrences(
        remove_duplicate_substrings(odd_docs), *COLUMNS
    ) == brute_force_substring_dedup(make_edge_case_rows())


def test_text_shuffle_is_reused_across_all_three_passes(spark, frame, tmp_path):
    frame(generate_overlapping_corpus(0, 20), DOCS_SCHEMA).write.parquet(
        str(tmp_path / "docs")
    )
    deduped_df = remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "docs")))
    deduped_df.collect()
    assert get_physical_plan(deduped_df).count("FileScan") == 1


def test_result_is_independent_of_row_order_across_passes(spark, frame):
    def randomize_row_order(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )

    rows = generate_overlapping_corpus(3, 20)
    with temporary_settings(spark, {"spark.sql.exchange.reuse": "false"}):
        deduped_df = remove_duplicate_substrings(
            frame(rows, DOCS_SCHEMA).mapInArrow(randomize_row_order, DOCS_SCHEMA)
        )
        assert count_row_occurrences(
            deduped_df, *COLUMNS
        ) == brute_force_substring_dedup(rows)


def test_handles_blank_texts_and_empty_input(frame, no_docs):
    rows = [(1, None), (2, " ")]
    assert count_row_occurrences(
        remove_duplicate_substrings(frame(rows, DOCS_SCHEMA)), *COLUMNS
    ) == brute_force_substring_dedup(rows)
    assert remove_duplicate_substrings(no_docs).count() == 0
