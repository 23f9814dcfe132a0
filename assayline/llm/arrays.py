"""Executor-side NumPy helpers for runs, ranges and Arrow binary arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at element ``offsets`` into an Arrow binary array without copying data."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_bytes_list(array: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an Arrow binary array to a list of bytes. Much faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def concat_with_offsets(
    buffers: list[bytes], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate byte buffers into a ``dtype`` array and return it with their element offsets."""
    values = np.frombuffer(b"".join(buffers), dtype)
    return (
        values,
        lengths_to_offsets(np.fromiter(map(len, buffers), np.int64)) // values.itemsize,
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into values and offsets. Inverse of ``to_binary_array``."""
    return concat_with_offsets(to_bytes_list(array), dtype)
