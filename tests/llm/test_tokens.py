"""Test token counts and sequence packing against the tokenizers library."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayline.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from assayline.llm.token_counts import count_tokens, count_bpe_tokens
from tests.llm.corpora import (
    DOCS_SCHEMA,
    count_row_occurrences,
    make_edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x85\u00a0\u2003\u2028\u3000\u200b\u0301\a'.,*1Σß你🙂",
    *("  ", " \a", "the", " The", "'ll", "aaaa"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def make_tokenizer_rows():
    rng = random.Random(6)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    )
    return [*make_edge_case_rows(), *enumerate(random_texts, start=100)]


def get_reference_token_ids(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


def test_token_counts_match_reference_tokenizer(frame, tokenizer_file):
    rows = make_tokenizer_rows()
    counts_df = count_tokens(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA)), tokenizer_file
    )
    assert count_row_occurrences(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(
            rows, get_reference_token_ids(tokenizer_file, rows)
        )
    )


def test_bpe_merges_lowest_rank_then_leftmost_pair():
    assert (
        count_bpe_tokens(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2})
        == 3
    )
    assert (
        count_bpe_tokens(list("abcd"), {("b", "c"): 2, ("a", "b"): 1, ("c", "d"): 0})
        == 2
    )
    assert count_bpe_tokens(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens([], {}) == 0


def test_rejects_tokenizer_incompatible_with_chunking(no_docs, tokenizer_dir, tmp_path):
    config = json.loads(Path(tokenizer_dir, "byte_bpe_50k.json").read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="end at white space"):
        count_tokens(no_docs, str(tmp_path / "prefixed.json"))


def test_packed_pieces_reconstruct_all_documents(frame, tokenizer_file):
    rows, capacity = make_tokenizer_rows(), 256
    docs_df = with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    pieces = pack_documents(
        docs_df, tokenizer_file, 2, capacity, shard_bytes=60_000
    ).collect()

    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.instance, piece.doc_id, piece.doc_tokens]
        assert (piece.start, piece.length) == (len(token_ids), len(piece.ids) // 4)
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length

    expected = zip(rows, get_reference_token_ids(tokenizer_file, rows))
    assert Counter(
        (key[1], key[2], *ids) for key, ids in ids_by_doc.items()
    ) == Counter((doc_id, len(ids) + 1, *ids, 2) for (doc_id, _), ids in expected)
    assert max(sequence_lengths.values()) == capacity
    assert sequence_lengths.total() > 0.98 * capacity * len(sequence_lengths)


def test_packing_is_independent_of_input_partitioning(frame, tokenizer_file):
    docs_df = frame(make_tokenizer_rows()[-300:], DOCS_SCHEMA)
    baseline_df, repartitioned_df = (
        pack_documents(df, tokenizer_file, 2, 64)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert count_row_occurrences(baseline_df) == count_row_occurrences(repartitioned_df)


def test_sequences_are_padded_unless_length_is_power_of_two(frame):
    def make_piece(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), 1.0, np.array(ids, "<u4").tobytes()

    pieces_df = frame(
        [make_piece(1, 2, 7), make_piece(1, 0, 5, 6), make_piece(2, 0, 1, 2, 3, 4)],
        "sequence_id LONG, offset LONG, length LONG, cost DOUBLE, ids BINARY",
    )
    rows = (
        assemble_sequences(pieces_df, capacity=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.lengths, np.frombuffer(row.ids, "<u4").tolist()) for row in rows] == [
        ([2, 1], [5, 6, 7, 9, 9, 9, 9, 9]),
        ([4], [1, 2, 3, 4]),
    ]


def test_placement_prefers_lowest_cost_over_most_free_capacity():
    # After placing [6] and [4, 3], the second sequence is longer (7 > 6) but costs less (25 < 36).
    placements = place_pieces([2, 6, 3, 4], 10, AttentionCost(linear=0, quadratic=1))
    assert placements == [
        (0, 0, 1, 0, 6),
        (1, 0, 3, 0, 4),
        (1, 4, 2, 0, 3),
        (1, 7, 0, 0, 2),
    ]


def test_placement_skips_lowest_cost_sequence_with_insufficient_capacity():
    placements = place_pieces([7, 4, 4, 3], 10, AttentionCost(linear=0, quadratic=1))
    assert placements == [
        (0, 0, 0, 0, 7),
        (0, 7, 3, 0, 3),
        (1, 0, 1, 0, 4),
        (1, 4, 2, 0, 4),
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 30))
def test_placement_minimizes_sequence_count(sizes, capacity):
    sequence_lengths = Counter()
    positions_by_doc = defaultdict(list)
    for sequence_id, _, doc_index, start, length in place_pieces(
        sizes, capacity, AttentionCost()
    ):
        assert length > 0
        sequence_lengths[sequence_id] += length
        positions_by_doc[doc_index] += range(start, start + length)
    assert [sorted(positions_by_doc[i]) for i in range(len(sizes))] == [
        list(range(n)) for n in sizes
    ]
    assert (
        len(sequence_lengths) == -(-sum(sizes) // capacity)
        and max(sequence_lengths.values(), default=0) <= capacity
    )


def test_handles_empty_input_and_null_text(frame, no_docs, tokenizer_file):
    null_text_df = frame([(1, None)], DOCS_SCHEMA)
    assert count_row_occurrences(count_tokens(null_text_df, tokenizer_file)) == {
        (1, 0, 0): 1
    }
    assert count_row_occurrences(
        pack_documents(null_text_df, tokenizer_file, 2), "ids"
    ) == {(b"\2\0\0\0",): 1}
    assert count_tokens(no_docs, tokenizer_file).count() == 0
    assert assemble_sequences(pack_documents(no_docs, tokenizer_file, 2)).count() == 0
