"""Count byte-pair encoding (BPE) tokens with a heap and a linked list, without building token ids.

The tokenizer file supplies the normaliser, the pre-tokenizer and the merge ranks. A word of n
symbols costs O(n log n), so even a text without spaces is counted in full. No shuffle is needed.

Rows are counted independently, regardless of id. A null or empty text has no bytes and no tokens.
A special token's string inside a text counts as one token. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assayline.llm.arrays import lengths_to_offsets
from assayline.llm.corpus import select_text_columns
from assayline.llm.shards import rebatch_by_bytes
from assayline.llm.vocabulary import (
    TEXT_BATCH_BYTES,
    ChunkCache,
    ChunkFunction,
    split_into_chunks,
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, without BOS or EOS tokens."""
    cache = ChunkCache(docs.sparkSession, tokenizer_file, _make_chunk_counter)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, TEXT_BATCH_BYTES):
            chunks = split_into_chunks(batch["text"])
            token_offsets = lengths_to_offsets(
                np.array(cache(chunks.distinct), np.int64)[chunks.order]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(token_offsets[chunks.cuts]),
                }
            )

    text_df = select_text_columns(docs).select("doc_id", F.col("text").cast("binary"))
    return text_df.mapInArrow(
        count_partition_tokens, "doc_id LONG, n_bytes LONG, n_tokens LONG"
    )


def count_bpe_tokens(
    initial_symbols: list[str], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count the tokens left after applying BPE merges, lowest rank first and leftmost on ties."""
    size, get_rank = len(initial_symbols), ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(initial_symbols)))
    heap = [(rank, index) for index, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The trailing None is a sentinel for both ends (indices ``size`` and -1) and never merges.
    symbols = [*initial_symbols, None]
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 2))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue  # Stale heap entry: an earlier merge consumed one of the symbols.
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        num_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return size - num_merges


def _make_chunk_counter(tokenizer: Tokenizer) -> ChunkFunction:
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["continuing_subword_prefix"] or model["ignore_merges"]:
        raise ValueError(
            "Subword prefixes and words that bypass the merges are not supported"
        )
    if any(
        token["normalized"] or token["single_word"] or token["lstrip"]
        for token in added_tokens
    ):
        raise ValueError("Added tokens must match literally")
    ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    word_suffix = model["end_of_word_suffix"] or ""
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        segments = special_pattern.split(chunk)
        num_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in pre_tokenize(normalize(segment)):
                num_tokens += count_bpe_tokens(
                    [*word[:-1], word[-1] + word_suffix], ranks
                )
        return num_tokens

    return lambda chunks: [count_chunk_tokens(chunk) for chunk in chunks]
