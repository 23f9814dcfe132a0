"""Substring deduplication with fixed-block anchors.

A word is removed if it lies in a window of consecutive words that also occurs earlier, in a
document with a smaller id or in the same document. All windows are compared on the original input.

1. **Index.** Split each document into anchors: non-overlapping blocks of half a window.
   Every window contains a complete anchor, so no duplicate is missed.
2. **Probe.** Look up every block-sized rolling window in the anchor index. A match marks both
   the probe and the anchor. Text without a match needs no further comparison.
3. **Extend.** Expand each match left and right into the full windows that contain it. Those equal
   to an earlier extension are duplicates. Extensions are grouped by content rather than compared
   pairwise, so a passage in n documents costs O(n), not O(n^2).
4. **Merge.** Merge overlapping or adjacent duplicate windows into maximal spans.

Extensions are compared by two independent 64-bit hashes: a grouping key and a verification hash.

Null and empty texts have no words, and a text shorter than a window loses none. Every row gets a
result. Rows with the same id are not deduplicated against each other, and null ids sort last.
An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import lengths_to_offsets, concat_ranges
from assayline.llm.fingerprints import (
    REQUEST_SCHEMA,
    HashAggregator,
    get_shard_metadata,
    hash_windows,
    window_weights,
    apply_with_responses,
    with_shard_metadata,
    hash_words,
)
from assayline.llm.shards import SHARD_BYTES, shard_distinct_rows, explode_repeats

WINDOW_WORDS = 20
IS_ANCHOR, RECURS = 1, 2
NULL_ID_SENTINEL = 2**63 - 1

RESULT_SCHEMA = (
    "doc_id LONG, repeats LONG, n_words LONG, n_removed LONG, "
    "spans ARRAY<STRUCT<start: LONG, length: LONG, source_id: LONG>>, text BINARY"
)
SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "length", "source_id"], pa.int64()))
)


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, removed ``spans`` and ``text`` for each row.

    Spans use 0-based word offsets, and ``source_id`` is the document where the span's first window
    first occurs. ``text`` holds the remaining words, joined by single spaces.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1")
    block_size = (window_size + 1) // 2
    sharded_df, num_shards = shard_distinct_rows(docs, shard_bytes)
    anchor_index = HashAggregator(num_shards, np.uint32, np.uint8, _combine_flags)
    min_id_index = HashAggregator(num_shards, np.uint64, np.int64, _combine_ids)

    def probe_anchors(rows: pa.Table) -> pa.Table:
        shard = _WordHashes.of(rows)
        starts = shard.starts(block_size)
        flags = (shard.place(starts) % block_size == 0).astype(np.uint8) * IS_ANCHOR
        return anchor_index.ask(shard.number, shard.hashes(starts, block_size), flags)

    def extend_matches(rows: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _WordHashes.of(rows)
        probes = shard.starts(block_size)
        matches = probes[
            anchor_index.read(shard.hashes(probes, block_size), responses)
            == IS_ANCHOR | RECURS
        ]
        candidate_mask = shard.covered(
            np.maximum(matches - (window_size - block_size), 0), matches + 1
        )
        starts = shard.starts(window_size, candidate_mask)
        hashes = shard.hashes(starts, window_size)
        check_hashes = shard.hashes(starts, window_size, "confirm")
        requests = min_id_index.ask(
            shard.number, hashes, shard.ids[shard.row(starts)], check_hashes
        )
        return with_shard_metadata(
            requests, shard.number, np.packbits(candidate_mask).tobytes()
        )

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _WordHashes.of(rows)
        candidate_mask = np.unpackbits(
            np.frombuffer(get_shard_metadata(responses), np.uint8)
        ).astype(bool)
        starts = shard.starts(window_size, candidate_mask)
        hashes = shard.hashes(starts, window_size)
        row_indices = shard.row(starts)
        min_ids = min_id_index.read(hashes, responses)
        duplicate_starts = starts[
            (min_ids < shard.ids[row_indices])
            | _is_repeat_within_row(hashes, row_indices)
        ]
        removal_mask = shard.covered(duplicate_starts, duplicate_starts + window_size)
        source_ids = np.zeros(len(removal_mask), np.int64)
        source_ids[starts] = min_ids
        return _remove_spans(
            rows,
            *(
                np.split(values, shard.cuts[1:-1])
                for values in (removal_mask, source_ids)
            ),
        )

    probes_df = sharded_df.groupBy("shard").applyInArrow(probe_anchors, REQUEST_SCHEMA)
    extensions_df = apply_with_responses(
        sharded_df, anchor_index.answer(probes_df), extend_matches, REQUEST_SCHEMA
    )
    deduplicated_df = apply_with_responses(
        sharded_df, min_id_index.answer(extensions_df), remove_duplicates, RESULT_SCHEMA
    )
    return explode_repeats(deduplicated_df).withColumn(
        "text", F.col("text").cast("string")
    )


@dataclass(frozen=True)
class _WordHashes:
    """Concatenated word hashes of a shard's rows; row i is ``words[cuts[i]:cuts[i+1]]``."""

    number: int
    ids: np.ndarray
    words: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _WordHashes:
        row_hashes = [hash_words(text) for text in rows["text"].to_pylist()]
        ids = rows["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()
        offsets = lengths_to_offsets([len(hashes) for hashes in row_hashes])
        return cls(rows["shard"][0].as_py(), ids, np.concatenate(row_hashes), offsets)

    def starts(self, width: int, mask: np.ndarray | None = None) -> np.ndarray:
        """Return start offsets of windows that fit in one row, optionally filtered by ``mask``."""
        starts = concat_ranges(
            self.cuts[:-1], np.maximum(np.diff(self.cuts) - (width - 1), 0)
        )
        return starts if mask is None else starts[mask[starts]]

    def row(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, starts, side="right") - 1

    def place(self, starts: np.ndarray) -> np.ndarray:
        return starts - self.cuts[self.row(starts)]

    def hashes(
        self, starts: np.ndarray, width: int, family: str = "meet"
    ) -> np.ndarray:
        return hash_windows(self.words, window_weights(width, family))[starts]

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the half-open ranges."""
        size = len(self.words) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0


def _combine_flags(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    has_duplicates = np.diff(starts, append=len(flags)) > 1
    return (
        np.bitwise_or.reduceat(flags, starts) | has_duplicates.astype(np.uint8) * RECURS
    )


def _combine_ids(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(ids, starts)


def _is_repeat_within_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Flag windows that duplicate an earlier one in the same row. Input must be in text order."""
    order = np.argsort(hashes, kind="stable")
    earlier, later = order[:-1], order[1:]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[later] = (hashes[earlier] == hashes[later]) & (
        row_indices[earlier] == row_indices[later]
    )
    return is_duplicate


def _id_or_none(doc_id: np.int64) -> int | None:
    return None if doc_id == NULL_ID_SENTINEL else int(doc_id)


def _remove_spans(
    rows: pa.Table, removal_masks: list[np.ndarray], source_ids: list[np.ndarray]
) -> pa.Table:
    spans, texts = [], []
    for text, mask, row_source_ids in zip(
        rows["text"].to_pylist(), removal_masks, source_ids, strict=True
    ):
        words = text.split()
        bounds = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        for start, end in reversed(bounds):
            del words[start:end]
        spans.append(
            [
                (start, end - start, _id_or_none(row_source_ids[start]))
                for start, end in bounds
            ]
        )
        texts.append(b" ".join(words))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "repeats": rows["repeats"],
            "n_words": [len(mask) for mask in removal_masks],
            "n_removed": [
                sum(length for _, length, _ in row_spans) for row_spans in spans
            ],
            "spans": pa.array(spans, SPANS_TYPE),
            "text": pa.array(texts, pa.binary()),
        }
    )
