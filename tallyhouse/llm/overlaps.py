"""Compute one tile of the product of the document-by-shingle incidence matrix and its transpose."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import iter_chunk_slices, concat_ranges, run_start_mask

_MAX_PRODUCTS_PER_CHUNK = 1 << 20
_PANEL_COLUMNS = 512
# Dense matrix multiplication updates about this many cells in the time a scatter-add updates one.
_DENSE_SPEEDUP = 256


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``.

    Only columns present on both sides are processed. Columns that contribute to few cells use a scatter-add;
    the rest, typical of near duplicates, are multiplied in dense panels.
    """
    left_csc = _CscMatrix(left)
    right_csc = left_csc if right is left else _CscMatrix(right)
    _, left_cols, right_cols = np.intersect1d(
        left_csc.values, right_csc.values, assume_unique=True, return_indices=True
    )
    cell_counts = left_csc.sizes[left_cols] * right_csc.sizes[right_cols]
    is_dense = cell_counts * _DENSE_SPEEDUP > len(left) * len(right)

    counts = np.zeros((len(left), len(right)), np.int64)
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense)
    for start in range(0, len(dense), _PANEL_COLUMNS):
        panel = dense[start : start + _PANEL_COLUMNS]
        counts += (
            left_csc.panel(left_cols[panel]) @ right_csc.panel(right_cols[panel]).T
        ).astype(np.int64)
    for chunk in iter_chunk_slices(cell_counts[sparse], _MAX_PRODUCTS_PER_CHUNK):
        chunk_left_cols = left_cols[sparse[chunk]]
        repeated_right_cols = np.repeat(
            right_cols[sparse[chunk]], left_csc.sizes[chunk_left_cols]
        )
        left_rows = np.repeat(
            left_csc.rows(chunk_left_cols), right_csc.sizes[repeated_right_cols]
        )
        np.add.at(
            counts.ravel(),
            left_rows * len(right) + right_csc.rows(repeated_right_cols),
            1,
        )
    return counts


def link_tile(members: pa.Table, percent: int) -> pa.Table:
    """Return doc_id, root and n_links for each document with at least one link in this tile.

    ``members`` has doc_id, copies, shingles and is_left. If the right side is empty, the left side is compared
    with itself. root is the smallest id in the document's connected component within the tile, so a component of
    any size produces one row per member. n_links weights each linked document by its number of copies.
    """
    is_left = members["is_left"].to_numpy()
    ids = members["doc_id"].to_numpy()
    copies = members["copies"].to_numpy()
    sets = members["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    if is_left.all():
        left = right = np.arange(len(ids))
        overlaps = np.triu(overlap_counts(sets, sets), 1)
    else:
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(~is_left)
        overlaps = overlap_counts(sets.take(left), sets.take(right))
    # Jaccard threshold: 100 * overlap >= percent * union, where union = left size + right size - overlap.
    rows, columns = np.nonzero(
        (100 + percent) * overlaps >= percent * np.add.outer(sizes[left], sizes[right])
    )
    src, dst = left[rows], right[columns]

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    is_linked = n_links > 0
    return pa.table(
        {
            "doc_id": ids[is_linked],
            "root": _find_roots(ids, src, dst)[is_linked],
            "n_links": n_links[is_linked],
        }
    )


def _find_roots(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's connected component. Edge endpoints ``src`` and ``dst`` index ``ids``."""
    sorted_ids = np.sort(ids)
    rank = np.searchsorted(sorted_ids, ids)
    parent = np.arange(len(ids))
    src = rank[src]
    dst = rank[dst]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return sorted_ids[parent[rank]]


class _CscMatrix:
    """A compressed sparse column (CSC) matrix with one row per set and one column per entry of the sorted ``values``."""

    def __init__(self, sets: pa.ListArray) -> None:
        entries = sets.flatten().to_numpy()
        order = np.argsort(entries)
        self._height = len(sets)
        self._rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[
            order
        ]
        self._starts = np.flatnonzero(run_start_mask(entries[order]))
        self.values = entries[order[self._starts]]
        self.sizes = np.diff(self._starts, append=len(entries))

    def rows(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in ``columns``, concatenated column by column."""
        return self._rows[concat_ranges(self._starts[columns], self.sizes[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense binary matrix."""
        panel = np.zeros((self._height, len(columns)), np.float32)
        panel[
            self.rows(columns), np.repeat(np.arange(len(columns)), self.sizes[columns])
        ] = 1
        return panel
