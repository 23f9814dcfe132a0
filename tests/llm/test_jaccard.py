"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from assayline.llm import jaccard
from assayline.llm.components import connected_components
from assayline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from assayline.llm.overlaps import IncidenceMatrix, count_overlaps
from tests.llm.corpora import (
    DOCS_SCHEMA,
    count_row_occurrences,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width=5):
    tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def all_links(shingle_sets, threshold):
    return [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and len(shingle_sets[i] & shingle_sets[j])
        >= threshold * len(shingle_sets[i] | shingle_sets[j])
    ]


def brute_force_jaccard_dedup(rows, similarity=SimilarityConfig()):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    components, degree = list(range(len(rows))), Counter()
    for left, right in all_links(shingle_sets, Fraction(str(similarity.threshold))):
        degree.update((left, right))
        components = [
            components[left] if label == components[right] else label
            for label in components
        ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [
            row[0]
            for row, label in zip(rows, components)
            if label == components[i] and row[0] is not None
        ]
        expected[
            doc_id, len(shingle_sets[i]), min(member_ids, default=None), degree[i]
        ] += 1
    return expected


def generate_near_duplicate_corpus(seed):
    """Generate a large near-duplicate cluster, edit chains, shared boilerplate and near-threshold pairs."""
    rng = random.Random(seed)
    template, boilerplate, chain_text = (
        generate_text(rng, 120),
        generate_text(rng, 80),
        generate_text(rng, 100),
    )
    texts = [apply_random_edits(rng, template, rng.randrange(9)) for _ in range(110)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(25))}" for _ in range(50)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(40)]
    for _ in range(30):
        base_text = generate_text(rng, rng.randrange(3, 90))
        texts += [
            base_text,
            apply_random_edits(rng, base_text, 2),
            " ".join(base_text.split()[: -rng.randrange(1, 20)]),
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


SIMILARITY_CONFIGS = [
    SimilarityConfig(),
    SimilarityConfig(strip_rows=12, shard_bytes=9000),
    SimilarityConfig(threshold=0.5, shingle_words=2, strip_rows=25),
]


@pytest.mark.parametrize("seed, similarity", list(enumerate(SIMILARITY_CONFIGS)))
def test_components_and_link_counts_match_brute_force(frame, seed, similarity):
    rows = generate_near_duplicate_corpus(seed)
    assert count_row_occurrences(
        cluster_near_duplicates(frame(rows, DOCS_SCHEMA), similarity)
    ) == brute_force_jaccard_dedup(rows, similarity)


@pytest.mark.parametrize(
    "seed, similarity", list(enumerate(SIMILARITY_CONFIGS[1:], start=5))
)
def test_tile_pruning_preserves_connected_components(frame, seed, similarity):
    rows = generate_near_duplicate_corpus(seed)
    expected = {
        (component,): 1
        for _, _, component, _ in brute_force_jaccard_dedup(rows, similarity)
    }
    assert (
        count_row_occurrences(
            drop_near_duplicates(frame(rows, DOCS_SCHEMA), similarity), "doc_id"
        )
        == expected
    )


def test_skewed_cluster_avoids_all_pairs_comparison(frame, monkeypatch):
    rng = random.Random(12)
    tile_counts = []
    original_with_rows = jaccard._with_rows
    template = generate_text(rng, 150)
    rows = [
        (i, generate_text(rng, 20) if i % 3 else f"{template} page {i}")
        for i in range(6000)
    ]

    def record_tile_count(tiles, matrix):
        tile_counts.append(tiles.count())
        return original_with_rows(tiles, matrix)

    monkeypatch.setattr(jaccard, "_with_rows", record_tile_count)
    clusters_df = cluster_near_duplicates(
        frame(rows, DOCS_SCHEMA), SimilarityConfig(strip_rows=50)
    )
    assert count_row_occurrences(
        clusters_df.filter("n_links > 0"), "component_id", "n_links"
    ) == {(0, 1999): 2000}
    assert sum(tile_counts) < 2100


def test_pairs_and_membership_represent_each_link_once(frame):
    rows = generate_near_duplicate_corpus(9)
    shingle_sets = [get_shingles(text) for _, text in rows]
    representative_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    pairs_df, members_df = find_similar_pairs(
        frame(rows, DOCS_SCHEMA), SIMILARITY_CONFIGS[1]
    )
    assert count_row_occurrences(members_df) == {
        (i, representative_ids[i]): 1
        for i, shingles in enumerate(shingle_sets)
        if shingles
    }
    assert count_row_occurrences(pairs_df) == {
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        ): 1
        for a, b in all_links(shingle_sets, Fraction(4, 5))
        if (representative_ids[a], representative_ids[b]) == (a, b)
    }


def test_empty_strip_does_not_double_count_links(frame):
    rng = random.Random(13)
    similarity = SimilarityConfig(strip_rows=1)
    base_text = generate_text(rng, 200)
    rows = [(i, apply_random_edits(rng, base_text, 4)) for i in range(25)]
    assert count_row_occurrences(
        cluster_near_duplicates(frame(rows, DOCS_SCHEMA), similarity)
    ) == brute_force_jaccard_dedup(rows)


def test_similarity_threshold_is_inclusive(frame):
    def make_text(num_shingles, prefix):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (1, make_text(100, "a")),
        (2, make_text(80, "a")),
        (3, make_text(100, "b")),
        (4, make_text(79, "b")),
    ]
    actual = count_row_occurrences(
        cluster_near_duplicates(frame(rows, DOCS_SCHEMA)), "doc_id", "component_id"
    )
    assert dict(actual.keys()) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_edge_case_rows_match_brute_force(odd_docs):
    assert count_row_occurrences(
        cluster_near_duplicates(odd_docs)
    ) == brute_force_jaccard_dedup(make_edge_case_rows())


def test_dedup_preserves_schema_and_keeps_blank_texts(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected_ids = [1, 2, 3, 4, 7, 7, None, None, -(2**63), 8, 9, 10, 11]
    assert count_row_occurrences(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_handles_all_blank_texts(frame):
    rows = [(1, None), (2, " ")]
    assert count_row_occurrences(
        cluster_near_duplicates(frame(rows, DOCS_SCHEMA))
    ) == brute_force_jaccard_dedup(rows)


def test_handles_empty_input(no_docs):
    assert (
        cluster_near_duplicates(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )


def test_overlaps_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(3)
    matrix = rng.random((700, 4000)) < np.repeat([0.5, 0.01], [1500, 2500])

    def to_incidence_matrix(rows):
        return IncidenceMatrix.of(
            pa.array([np.flatnonzero(row).tobytes() for row in rows])
        )

    left, right = matrix[:400], matrix[400:]
    expected = left.astype(float) @ right.T.astype(float)
    assert np.array_equal(
        count_overlaps(to_incidence_matrix(left), to_incidence_matrix(right)), expected
    )


def test_connected_components_on_shuffled_path_and_star_graphs(frame):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots = dict(
        count_row_occurrences(
            connected_components(frame(edges, "a LONG, b LONG"))
        ).keys()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
