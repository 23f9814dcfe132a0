"""Word n-gram hashing and corpus-wide aggregation by hash across shards."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from assayline.llm.arrays import from_binary_array, find_run_starts, to_binary_array

REQUEST_SCHEMA = "bucket INT, shard INT, keys BINARY, values BINARY"
RESPONSE_SCHEMA = "bucket INT, shard INT, values BINARY"


def hash_words(text: bytes) -> np.ndarray:
    """Split text on ASCII whitespace and return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def window_weights(window_size: int, seed: str) -> np.ndarray:
    """Return an odd multiplier per window position. Each ``seed`` gives an independent hash."""
    return (
        hash_words(
            " ".join(f"{seed}:{position}" for position in range(window_size)).encode()
        )
        | 1
    )


def hash_windows(word_hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per sliding window, or an empty array if there are too few words."""
    return (
        np.correlate(word_hashes, weights)
        if len(word_hashes) >= len(weights) > 0
        else word_hashes[:0]
    )


@dataclass(frozen=True)
class HashAggregator:
    """Aggregate values by hash across all shards and return the results to each shard.

    Equivalent to a group-by and a join back, for when one row per hash would be too expensive.
    Each shard pre-aggregates locally, so a hot key costs one entry per shard. The shard then packs
    its sorted hashes into one binary value per bucket, and each bucket responds in request order.
    Documents and positions do not need to be shuffled.

    ``combine(values, starts)`` reduces each run of values beginning at an index in ``starts``, and
    must be associative and commutative. A hash's upper bits determine its bucket; within the
    bucket it is identified by a key of ``key_type``.
    """

    buckets: int
    key_type: type
    value_type: type
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def ask(
        self,
        shard: int,
        hashes: np.ndarray,
        values: np.ndarray,
        keys: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a shard's ``REQUEST_SCHEMA`` rows. Keys default to the hashes' lower bits."""
        sort_indices = np.argsort(hashes)
        run_starts = find_run_starts(hashes[sort_indices])
        unique_indices = sort_indices[run_starts]
        bucket_ids = ((hashes[unique_indices] >> 32) * self.buckets) >> 32
        offsets = np.append(find_run_starts(bucket_ids), len(bucket_ids))
        request_keys = (hashes if keys is None else keys)[unique_indices].astype(
            self.key_type
        )
        return pa.table(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                "shard": np.full(len(offsets) - 1, shard, np.int32),
                "keys": to_binary_array(request_keys, offsets),
                "values": to_binary_array(
                    self._combined(values[sort_indices], run_starts), offsets
                ),
            }
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Aggregate all requests into ``RESPONSE_SCHEMA`` rows, passing shard metadata through."""

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            responses = requests.drop_columns("keys")
            if requests["bucket"][0].as_py() < 0:
                return responses
            keys, offsets = from_binary_array(requests["keys"], self.key_type)
            values, _ = from_binary_array(requests["values"], self.value_type)
            sort_indices = np.argsort(keys)
            run_starts = find_run_starts(keys[sort_indices])
            aggregates = _expand_run_values(
                self._combined(values[sort_indices], run_starts),
                sort_indices,
                run_starts,
            )
            return responses.drop_columns("values").append_column(
                "values", to_binary_array(aggregates, offsets)
            )

        return requests_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, RESPONSE_SCHEMA
        )

    def read(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide aggregate for each hash that a shard requested."""
        sorted_responses = responses.filter(
            responses["bucket"].to_numpy() >= 0
        ).sort_by("bucket")
        values, _ = from_binary_array(sorted_responses["values"], self.value_type)
        sort_indices = np.argsort(hashes)
        return _expand_run_values(
            values, sort_indices, find_run_starts(hashes[sort_indices])
        )

    def _combined(self, values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
        return self.combine(values, run_starts).astype(self.value_type)


def with_shard_metadata(requests: pa.Table, shard: int, metadata: bytes) -> pa.Table:
    """Append metadata to be returned with the shard's responses via a dedicated negative bucket."""
    row = {"bucket": -1 - shard, "shard": shard, "keys": b"", "values": metadata}
    return pa.concat_tables([requests, pa.Table.from_pylist([row], requests.schema)])


def get_shard_metadata(responses: pa.Table) -> bytes:
    """Return the metadata attached by ``with_shard_metadata``."""
    return responses.filter(responses["bucket"].to_numpy() < 0)["values"][0].as_py()


def apply_with_responses(
    shards_df: DataFrame,
    responses_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's rows and responses without reshuffling the text.

    Rows are sorted first: shuffle order is nondeterministic, and metadata may refer to positions.
    """

    def apply_sorted(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return func(
            rows.sort_by([("row_key", "ascending"), ("doc_id", "ascending")]), responses
        )

    return (
        shards_df.groupBy("shard")
        .cogroup(responses_df.groupBy("shard"))
        .applyInArrow(apply_sorted, schema)
    )


def _expand_run_values(
    run_values: np.ndarray, sort_indices: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    expanded = np.empty(len(sort_indices), run_values.dtype)
    expanded[sort_indices] = np.repeat(
        run_values, np.diff(run_starts, append=len(sort_indices))
    )
    return expanded
