"""Test exact deduplication against a Python reference that groups by normalized text."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from assayline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import DOCS_SCHEMA, count_row_occurrences, make_edge_case_rows


def normalize_text(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize_text(text)].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in ids
        )
    return expected


def test_edge_case_rows_match_brute_force(odd_docs):
    assert count_row_occurrences(
        find_exact_duplicates(odd_docs)
    ) == brute_force_exact_dedup(make_edge_case_rows())


@pytest.mark.parametrize("hash_bytes", [0, 1])
def test_hash_collisions_do_not_merge_distinct_texts(frame, hash_bytes):
    rows = [(i, f"text {i % 400}") for i in range(600)]
    assert count_row_occurrences(
        find_exact_duplicates(frame(rows, DOCS_SCHEMA), hash_bytes)
    ) == brute_force_exact_dedup(rows)


def test_dedup_is_sensitive_to_leading_whitespace_and_case(frame):
    rows = [(1, "a b"), (2, " a b"), (3, "\n\na\tb"), (4, "A b"), (5, "a\u00a0b")]
    keep_id_by_doc = dict(
        count_row_occurrences(
            find_exact_duplicates(frame(rows, DOCS_SCHEMA)), "doc_id", "keep_id"
        ).keys()
    )
    assert keep_id_by_doc == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5}


def test_dedup_preserves_schema_and_keeps_one_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = {
        (keep_id, digest)
        for _, keep_id, _, _, digest in brute_force_exact_dedup(make_edge_case_rows())
    }
    actual = brute_force_exact_dedup(deduped_df.select("doc_id", "text").collect())
    assert actual == {
        (keep_id, keep_id, 1, True, digest): 1 for keep_id, digest in expected
    }


def test_dedup_keeps_one_row_when_duplicates_share_an_id(frame):
    rows = [(1, None), (1, ""), (2, "a b"), (2, "a  b"), (None, "c"), (None, "c")]
    assert count_row_occurrences(
        drop_exact_duplicates(frame(rows, DOCS_SCHEMA)), "doc_id"
    ) == {(1,): 1, (2,): 1, (None,): 1}


def test_handles_skewed_duplicate_group(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', hex(id)) AS text"
    )
    group_sizes = count_row_occurrences(
        find_exact_duplicates(docs_df).filter("kept"), "group_size"
    )
    assert group_sizes == {(10_000,): 1, (1,): 20_000}


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )
