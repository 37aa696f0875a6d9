"""Voronoi partitioning by Jaccard distance, and the recursive join for regions that fit in one task.

Pivots are compared with every member of their region, which finds all their matches. Every other member
is assigned to the cell of its nearest pivot. By the triangle inequality, it can match a member of another
cell only if that cell's pivot is at most two radii further away; within that window it is replicated to the
other cell. Cells are then joined recursively (Jacox and Samet, "Metric space similarity joins", 2008).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tillstream.llm.batches import lengths_to_offsets, concat_ranges
from tillstream.llm.jaccard.shingles import SimilaritySettings

NUM_PIVOTS = 8
# Split a region only if its cells need at most this fraction of the original comparisons.
MAX_SPLIT_RATIO = 0.75
_MAX_MATRIX_ENTRIES = 1 << 22


class ShingleSpace:
    """The in-memory shingle sets of one task, indexed from 0."""

    def __init__(self, sets: pa.ListArray, similarity: SimilaritySettings):
        self.similarity = similarity
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self.sizes)
        distinct, self._shingles = np.unique(
            sets.flatten().to_numpy(), return_inverse=True
        )
        self._shingle_count = len(distinct)

    def measure(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the member-by-pivot Jaccard distance matrix and a boolean mask of matching pairs."""
        overlaps = self._overlaps(members, pivots)
        unions = self.sizes[members, None] + self.sizes[pivots] - overlaps
        return 1 - overlaps / unions, overlaps >= self.similarity.least_overlap(unions)

    def _overlaps(self, members: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Compute overlaps by multiplying incidence matrices over the pivots' shingles, in chunks to bound memory."""
        set_indices = np.concatenate([pivots, members])
        shingles = self._shingles[
            concat_ranges(self._offsets[set_indices], self.sizes[set_indices])
        ]
        in_pivot = np.zeros(self._shingle_count, bool)
        in_pivot[shingles[: self.sizes[pivots].sum()]] = True
        shingle_mask = in_pivot[shingles]
        rows = np.repeat(np.arange(len(set_indices)), self.sizes[set_indices])[
            shingle_mask
        ]
        width = max(1, min(in_pivot.sum(), _MAX_MATRIX_ENTRIES // len(set_indices)))
        chunks, columns = np.divmod(
            lengths_to_offsets(in_pivot)[shingles[shingle_mask]], width
        )
        overlaps = np.zeros((len(members), len(pivots)), np.int64)
        for chunk in range(chunks.max() + 1):
            incidence = np.zeros((len(set_indices), width), np.float32)
            incidence[rows[chunks == chunk], columns[chunks == chunk]] = 1
            overlaps += (incidence[len(pivots) :] @ incidence[: len(pivots)].T).astype(
                np.int64
            )
        return overlaps


def assign_cells(
    distances: np.ndarray, pivot_distances: np.ndarray, radius: float
) -> np.ndarray:
    """Return a boolean member-by-cell matrix in which any two members within ``radius`` share a cell.

    Only well-separated pivots get a cell, since the replication window between close pivots would contain
    every member. Members far from all pivots go to a final outlier cell. A member is replicated only to
    cells with a lower index than its own, since each pair only needs to be compared once.
    """
    centres = [0]
    for pivot in range(1, len(pivot_distances)):
        if pivot_distances[pivot, centres].min() > 3 * radius:
            centres.append(pivot)
    outlier_distance = (1 - radius) / 2
    distances = np.column_stack(
        [distances[:, centres], np.full(len(distances), outlier_distance)]
    )
    nearest_cell = distances.argmin(axis=1, keepdims=True)
    cell_indices = np.arange(distances.shape[1])
    max_distance = np.minimum(
        distances.min(axis=1, keepdims=True) + 2 * radius, outlier_distance + radius
    )
    return (cell_indices == nearest_cell) | (cell_indices < nearest_cell) & (
        distances <= max_distance
    )


def find_all_edges(space: ShingleSpace) -> tuple[np.ndarray, np.ndarray]:
    """Return all matching pairs of sets. The result may contain duplicates."""
    return tuple(
        map(np.concatenate, zip(*_join(space, lambda members: False), strict=True))
    )


def find_spanning_edges(space: ShingleSpace) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root set to its component's root, skipping cells that are already connected."""
    roots = np.arange(len(space.sizes))
    for sources, targets in _join(space, lambda members: not np.ptp(roots[members])):
        union_components(roots, sources, targets)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return non_roots, roots[non_roots]


def union_components(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> None:
    """Merge edges in place into ``roots``, a union-find array mapping each set to its component's smallest index."""
    while (is_unmerged := roots[sources] != roots[targets]).any():
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _join(
    space: ShingleSpace, should_skip: Callable[[np.ndarray], bool]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    regions = [(np.arange(len(space.sizes)), NUM_PIVOTS)]
    while regions:
        members, num_pivots = regions.pop()
        if should_skip(members):
            continue
        pivots, non_pivots = members[:num_pivots], members[num_pivots:]
        distances, is_match = space.measure(members, pivots)
        rows, columns = np.nonzero(np.tril(is_match, -1))
        yield members[rows], pivots[columns]

        cells = assign_cells(
            distances[num_pivots:], distances[:num_pivots], space.similarity.radius
        )
        if np.square(cells.sum(axis=0)).sum() <= MAX_SPLIT_RATIO * len(non_pivots) ** 2:
            regions += [
                (non_pivots[cell], NUM_PIVOTS) for cell in cells.T if cell.sum() > 1
            ]
        elif len(non_pivots) > 1:
            regions.append((non_pivots, 2 * num_pivots))
