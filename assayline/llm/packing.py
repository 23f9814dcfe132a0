"""Cost-balanced packing of tokenized documents into training sequences.

Attention cost is quadratic in a piece's length, so sequences with the same token count can have
very different compute times. Pieces are therefore placed longest first, each into the lowest-cost
sequence with enough remaining capacity.

A single shuffle distributes documents across random shards, which also mixes the sources. Each
shard is tokenized and packed independently into the minimum number of sequences, leaving less than
one sequence of padding (about 0.1% of its tokens).

A null or empty text produces only the end token. Every row is packed, including duplicates and rows
with a null id. A text longer than a sequence fills whole sequences first. Length ties are broken by
id and text, so results are deterministic. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assayline.llm.arrays import (
    lengths_to_offsets,
    concat_with_offsets,
    to_binary_array,
)
from assayline.llm.shards import (
    SHARD_BYTES,
    rebatch_by_bytes,
    estimate_shard_count,
    partition_by_shard,
)
from assayline.llm.vocabulary import (
    TEXT_BATCH_BYTES,
    ChunkCache,
    ChunkFunction,
    split_into_chunks,
)

WORDS_PER_CALL = 200
ID_BYTES = 4
PIECE_SCHEMA = (
    "doc_id LONG, instance LONG, start LONG, length LONG, doc_tokens LONG, "
    "sequence_id LONG, offset LONG, cost DOUBLE, ids BINARY"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens: ``linear * n + quadratic * n**2``.

    A transformer layer with hidden size h takes about ``24 * h**2 * n + 4 * h * n**2`` operations.
    The defaults assume h = 4096.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 4096)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length**2


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 4096,
    cost_model: AttentionCost = AttentionCost(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with schema ``PIECE_SCHEMA``.

    A piece is a slice of ``length`` tokens beginning at ``start`` in a document of ``doc_tokens``
    tokens, placed at ``offset`` in its sequence. ``ids`` are little-endian unsigned 32-bit integers.
    ``instance`` distinguishes input rows with the same ``doc_id``. Both ``instance`` and
    ``sequence_id`` are unique but not consecutive.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    chunk_cache = ChunkCache(docs.sparkSession, tokenizer_file, _make_chunk_encoder)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_instance_id = base_sequence_id = key[0].as_py() << 32
        # A shard fits in one batch unless skewed by a very large text or a heavily duplicated row.
        for batch in rebatch_by_bytes(batches, 2 * shard_bytes):
            encoded_docs = list(_encode_rows(batch, chunk_cache, eos_id))
            doc_lengths = np.array([len(ids) for ids in encoded_docs])
            placements = place_pieces(doc_lengths.tolist(), capacity, cost_model)
            sequence_idx, offset, row_idx, start, length = np.array(
                placements, np.int64
            ).T
            ids = np.concatenate(
                [
                    encoded_docs[doc_idx][pos : pos + n]
                    for *_, doc_idx, pos, n in placements
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "instance": base_instance_id + row_idx,
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_lengths[row_idx],
                    "sequence_id": base_sequence_id + sequence_idx,
                    "offset": offset,
                    "cost": cost_model(length.astype(float)),
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), lengths_to_offsets(length)
                    ),
                }
            )
            base_instance_id += batch.num_rows
            base_sequence_id += int(sequence_idx[-1]) + 1

    sharded_docs = partition_by_shard(docs, estimate_shard_count(docs, shard_bytes))
    sorted_docs = sharded_docs.sortWithinPartitions("shard", "doc_id", "row_key")
    return sorted_docs.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ordered piece ``lengths`` and total ``cost``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    num_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity).cast("int")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        "cost",
        F.col("pieces.length").alias("lengths"),
        F.rpad(
            ids, ID_BYTES * padded_length, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )


def place_pieces(
    doc_lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> list[tuple[int, int, int, int, int]]:
    """Return ``(sequence_idx, offset, doc_idx, start, length)`` for each piece, in sequence order.

    A document is split only if it does not fit in any sequence. It then fills the sequence with the
    most free space, and the remainder is requeued as a shorter document.
    """
    pending = [(-size, doc_idx, 0) for doc_idx, size in enumerate(doc_lengths) if size]
    heapify(pending)
    num_sequences = math.ceil(sum(doc_lengths) / capacity)
    used_tokens = [0] * num_sequences
    costs = [0.0] * num_sequences
    # Lengths never increase, so a sequence stays in ``usage_heap`` until the current piece fits.
    cost_heap = []
    usage_heap = [(0, sequence_idx) for sequence_idx in range(num_sequences)]
    placements = []
    while pending:
        neg_size, doc_idx, start = heappop(pending)
        size = -neg_size
        while usage_heap and usage_heap[0][0] + size <= capacity:
            sequence_idx = heappop(usage_heap)[1]
            heappush(cost_heap, (costs[sequence_idx], sequence_idx))
        sequence_idx = heappop(cost_heap or usage_heap)[1]
        length = min(size, capacity - used_tokens[sequence_idx])
        placements.append(
            (sequence_idx, used_tokens[sequence_idx], doc_idx, start, length)
        )
        used_tokens[sequence_idx] += length
        costs[sequence_idx] += cost_model(length)
        heappush(usage_heap, (used_tokens[sequence_idx], sequence_idx))
        if length < size:
            heappush(pending, (length - size, doc_idx, start + length))
    return sorted(placements)


def _make_chunk_encoder(tokenizer: Tokenizer) -> ChunkFunction:
    """Build a function that encodes text chunks as token ids.

    Tokenizer call overhead exceeds the cost of encoding a word, so alphabetic words are batched
    when an end-of-word suffix allows the output to be split back into words.
    """
    suffix = tokenizer.model.end_of_word_suffix
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True

    def encode_text(text: str) -> bytes:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        encoded = {}
        word_chunks = [
            chunk
            for chunk in chunks
            if suffix and chunk[0] in " \n" and chunk[1:].isalpha()
        ]
        for batch_start in range(0, len(word_chunks), WORDS_PER_CALL):
            batch = word_chunks[batch_start : batch_start + WORDS_PER_CALL]
            batch_ids = encode_text("".join(batch))
            end_offsets = ID_BYTES * (
                np.flatnonzero(is_word_end[np.frombuffer(batch_ids, np.uint32)]) + 1
            )
            if len(end_offsets) == len(batch):
                parts = (
                    batch_ids[start:end]
                    for start, end in pairwise([0, *end_offsets.tolist()])
                )
                encoded.update(zip(batch, parts, strict=True))
        return [encoded.get(chunk) or encode_text(chunk) for chunk in chunks]

    return encode_chunks


def _encode_rows(
    rows: pa.RecordBatch, chunk_cache: ChunkCache, eos_id: int
) -> Iterator[np.ndarray]:
    """Yield each row's token ids with the end token appended."""
    eos = np.array([eos_id], np.uint32)
    for batch in rebatch_by_bytes([rows], TEXT_BATCH_BYTES):
        chunks = split_into_chunks(batch["text"])
        values, offsets = concat_with_offsets(chunk_cache(chunks.distinct), np.uint32)
        encoded_chunks = pa.LargeListArray.from_arrays(offsets, values).take(
            chunks.order
        )
        doc_offsets = encoded_chunks.offsets.to_numpy()[chunks.cuts]
        for ids in np.split(encoded_chunks.values.to_numpy(), doc_offsets[1:-1]):
            yield np.concatenate([ids, eos])
