"""Compute one tile of a sparse incidence matrix times its transpose within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from assayline.llm.arrays import from_binary_array, concat_ranges, find_run_starts

# One scatter-add costs about as much as this many cells of a dense matrix product.
DENSE_SPEEDUP_FACTOR = 400
PANEL_COLUMNS = 1024
PRODUCTS_PER_BATCH = 2**20


@dataclass(frozen=True)
class IncidenceMatrix:
    """A column-major sparse 0/1 matrix. Column i is nonzero at ``rows[starts[i]:][:heights[i]]``."""

    size: int
    columns: np.ndarray
    starts: np.ndarray
    heights: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, packed_rows: pa.ChunkedArray) -> IncidenceMatrix:
        """Build a matrix from one binary value per row, each holding distinct 64-bit column ids."""
        column_ids, offsets = from_binary_array(packed_rows, np.uint64)
        order = np.argsort(column_ids)
        starts = find_run_starts(column_ids[order])
        rows = np.repeat(np.arange(len(packed_rows)), np.diff(offsets))[order]
        column_nnz = np.diff(starts, append=len(column_ids))
        return cls(
            len(packed_rows), column_ids[order[starts]], starts, column_nnz, rows
        )

    def panel(self, column_idx: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense matrix."""
        column_nnz = self.heights[column_idx]
        dense = np.zeros((self.size, len(column_idx)), np.float32)
        dense_columns = np.repeat(np.arange(len(column_idx)), column_nnz)
        dense[
            self.rows[concat_ranges(self.starts[column_idx], column_nnz)], dense_columns
        ] = 1
        return dense


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows.

    Sparse columns are accumulated with scatter-adds. Dense columns, typical of near-duplicate
    clusters, are multiplied as dense panels instead. Both paths run in batches of bounded size.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.columns, right.columns, True, return_indices=True
    )
    product_counts = left.heights[left_idx] * right.heights[right_idx]
    counts = np.zeros((left.size, right.size), np.int32)
    is_dense = product_counts * DENSE_SPEEDUP_FACTOR > counts.size

    dense_idx = np.flatnonzero(is_dense)
    for batch_start in range(0, len(dense_idx), PANEL_COLUMNS):
        batch = dense_idx[batch_start : batch_start + PANEL_COLUMNS]
        counts += (
            left.panel(left_idx[batch]) @ right.panel(right_idx[batch]).T
        ).astype(np.int32)

    sparse_idx = np.flatnonzero(~is_dense)
    for batch in np.split(
        sparse_idx,
        find_run_starts(np.cumsum(product_counts[sparse_idx]) // PRODUCTS_PER_BATCH),
    )[1:]:
        left_nnz = left.heights[left_idx[batch]]
        left_rows = left.rows[concat_ranges(left.starts[left_idx[batch]], left_nnz)]
        right_columns = np.repeat(right_idx[batch], left_nnz)
        right_rows = right.rows[
            concat_ranges(right.starts[right_columns], right.heights[right_columns])
        ]
        flat_idx = (
            np.repeat(left_rows, right.heights[right_columns]) * right.size + right_rows
        )
        np.add.at(counts.reshape(-1), flat_idx, np.int32(1))
    return counts


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric Boolean matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start_node in np.flatnonzero(unvisited):
        frontier = [start_node] if unvisited[start_node] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start_node, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
