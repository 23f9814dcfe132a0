"""Apply a byte-level BPE tokenizer once per distinct word instead of once per occurrence.

These tokenizers never merge a word with the whitespace or punctuation that follows it. A text can
therefore be split into chunks at those boundaries and each chunk tokenized independently. Chunks
repeat heavily, so each worker caches its results.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from assayline.llm.arrays import to_bytes_list, from_binary_array, to_binary_array

# Per-worker cache limits on chunk count and length; uncached chunks are recomputed each time.
MAX_CACHED_CHUNKS = 320_000
MAX_CACHED_CHUNK_BYTES = 40

TEXT_BATCH_BYTES = 2 * 2**20

IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"#$%&*'))

# Non-ASCII Unicode whitespace code points.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
PROBE_CHUNKS = ("It's", " 2024.", "\n\nCafés", "  re-open", ":", "\t12,345!", " \n")

ChunkFunction = Callable[[list[str]], list]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class ChunkedTexts:
    """Dictionary-encoded chunks: text ``i`` is ``distinct[j] for j in order[cuts[i]:cuts[i+1]]``."""

    distinct: list[bytes]
    order: np.ndarray
    cuts: np.ndarray


def split_into_chunks(texts: pa.Array) -> ChunkedTexts:
    """Split UTF-8 texts wherever a whitespace run starts or punctuation follows a letter."""
    data, text_offsets = from_binary_array(texts, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    for code_point in UNICODE_SPACES:
        inside_run = after_multibyte
        for lookback, byte in enumerate(reversed(chr(code_point).encode()), start=1):
            inside_run = inside_run[
                data.take(inside_run - lookback, mode="clip") == byte
            ]
        is_boundary[inside_run] = False
    punctuation_offsets = np.flatnonzero(IS_PUNCTUATION[data[1:]]) + 1
    is_boundary[punctuation_offsets[IS_LETTER[data[punctuation_offsets - 1]]]] = True
    is_boundary[text_offsets] = True

    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
    text_bounds = np.searchsorted(chunk_offsets, text_offsets)
    return ChunkedTexts(
        to_bytes_list(encoded.dictionary), encoded.indices.to_numpy(), text_bounds
    )


class ChunkCache:
    """A memoized chunk function whose tokenizer and results are cached per worker across tasks.

    ``build_chunk_fn`` builds that function from the tokenizer. The tokenizer file is read on the
    driver and broadcast; the broadcast size depends on the vocabulary, not on the data volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        build_chunk_fn: Callable[[Tokenizer], ChunkFunction],
    ):
        self._prepare = build_chunk_fn
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": _load_tokenizer_json(path)}
        )

    def __call__(self, chunks: list[bytes]) -> list:
        state = self._per_worker.value
        if "work" not in state:
            state.update(
                work=self._prepare(Tokenizer.from_str(state["definition"])), known={}
            )
        cache = state["known"]
        results = list(map(cache.get, chunks))
        misses = [i for i, result in enumerate(results) if result is None]
        computed = state["work"]([chunks[i].decode(errors="replace") for i in misses])
        for i, result in zip(misses, computed, strict=True):
            results[i] = result
        # Frequent chunks appear early, so keep a full cache until a call's miss rate exceeds 50%.
        if len(cache) < MAX_CACHED_CHUNKS:
            cacheable = (i for i in misses if len(chunks[i]) <= MAX_CACHED_CHUNK_BYTES)
            cache.update((chunks[i], results[i]) for i in cacheable)
        elif 2 * len(misses) > len(chunks):
            cache.clear()
        return results


def _load_tokenizer_json(path: str) -> str:
    """Load the tokenizer as JSON with truncation and padding disabled.

    Raises ``ValueError`` if the tokenizer cannot be applied chunk by chunk.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    config = json.loads(tokenizer_json)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def spans_chunks(text: str) -> bool:
        return len(split_into_chunks(pa.array([text.encode()])).order) > 1

    if (
        config["model"]["type"] != "BPE"
        or config["model"]["dropout"]
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(
            token["rstrip"] or spans_chunks(token["content"])
            for token in config["added_tokens"]
        )
        or encode("".join(PROBE_CHUNKS))
        != [token_id for chunk in PROBE_CHUNKS for token_id in encode(chunk)]
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE whose tokens end at white space"
        )
    return tokenizer_json
