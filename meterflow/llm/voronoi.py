"""Voronoi partitioning and the task-local join for a similarity join on Jaccard distance.

A region contains left and right rows, and each link connects a left row to a right row. Regions are
partitioned by pivot: a left row is assigned to the Voronoi cell of its nearest pivot, and a right
row is replicated to every cell whose window contains it. By the triangle inequality, a document
within distance e of a cell member is at most 2e further from that cell's pivot than from its own
nearest pivot, so each link is preserved in exactly one cell. See Jacox and Samet, "Metric Space
Similarity Joins" (2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meterflow.llm.batches import unpack

NUM_PIVOTS = 16
LINK_SCHEMA = "doc_id long, other_id long"

_MAX_LEAF_PAIRS = 256
_CELLS_AT_ONCE = 2**22
_EPSILON = 1e-9


@dataclass(frozen=True)
class LinkConfig:
    """Settings for linking sets whose Jaccard similarity is at least `percent` / 100.

    With `spanning`, only enough links to preserve the connected components are required. Two
    documents linked to the same pivot then need no comparison, which avoids all-pairs comparisons
    within large clusters of near-duplicates.
    """

    percent: int
    spanning: bool


class ShingleSets:
    """Shingle sets for a task's documents, indexed by row for exact Jaccard comparisons."""

    def __init__(self, packed: pa.ChunkedArray, percent: int) -> None:
        shingles, offsets = unpack(packed, "<u8")
        self._percent = percent
        self._sizes = np.diff(offsets)
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        self._shared = [
            doc_codes[is_shared[doc_codes]]
            for doc_codes in np.split(codes, offsets[1:-1])
        ]

    def compare(
        self, rows: np.ndarray, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise Jaccard distances and a mask of the pairs that meet the threshold."""
        sizes = self._sizes[rows, None]
        intersection = np.where(
            rows[:, None] == other_rows, sizes, self._intersections(rows, other_rows)
        )
        union = sizes + self._sizes[other_rows] - intersection
        return 1 - intersection / union, 100 * intersection >= self._percent * union

    def _intersections(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Compute intersection sizes by blockwise products of shared-shingle indicator matrices."""
        sides = [[self._shared[row] for row in side] for side in (rows, other_rows)]
        codes = [np.concatenate(side) for side in sides]
        row_indices = [
            np.repeat(np.arange(len(side)), list(map(len, side))) for side in sides
        ]
        common_codes = np.intersect1d(*codes)
        col_indices = [
            np.where(
                np.isin(side, common_codes), np.searchsorted(common_codes, side), -1
            )
            for side in codes
        ]
        counts = np.zeros((len(rows), len(other_rows)), np.int64)
        width = _CELLS_AT_ONCE // max(counts.shape) + 1
        for start in range(0, len(common_codes), width):
            blocks = [
                np.zeros((n, min(width, len(common_codes) - start)), np.float32)
                for n in counts.shape
            ]
            for block, row_idx, col_idx in zip(
                blocks, row_indices, col_indices, strict=True
            ):
                in_block = (start <= col_idx) & (col_idx < start + width)
                block[row_idx[in_block], col_idx[in_block] - start] = 1
            counts += (blocks[0] @ blocks[1].T).astype(np.int64)
        return counts


def partition_region(
    distances: np.ndarray,
    is_linked: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    config: LinkConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return left and right subregion membership masks from row-to-pivot distances and links.

    Each cell produces two subregions. In spanning mode, left rows already connected to the pivot go
    to the second, where they are compared only with right rows that are not connected to it. All
    other left rows go to the first.
    """
    is_nearest = distances.argmin(axis=1)[:, None] == np.arange(distances.shape[1])
    window_radius = distances.min(axis=1, keepdims=True) + 2 * _distance_threshold(
        config
    )
    left_masks = is_left[:, None] & is_nearest
    right_masks = is_right[:, None] & (distances <= window_radius)
    is_connected = is_linked & config.spanning
    return (
        np.hstack([left_masks & ~is_connected, left_masks & is_connected]),
        np.hstack([right_masks, right_masks & ~is_connected]),
    )


def join_region(region: pa.Table, config: LinkConfig) -> pa.Table:
    """Return the links in a region that fits in one task, with the smaller id first in each pair.

    The region is partitioned recursively while each split at least halves the candidate pairs.
    """
    region = region.sort_by("doc_id")
    shingle_sets = ShingleSets(region["shingles"], config.percent)
    side_masks = (region[side].to_numpy() for side in ("is_left", "is_right"))
    stack = [(np.arange(len(region)), *side_masks)]
    links = [np.empty((2, 0), np.int64)]

    def compare_and_link(
        rows: np.ndarray, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances, is_linked = shingle_sets.compare(rows, other_rows)
        row_indices, other_indices = np.nonzero(is_linked)
        links.append(np.sort([rows[row_indices], other_rows[other_indices]], axis=0))
        return distances, is_linked

    while stack:
        rows, is_left, is_right = stack.pop()
        n_pairs = is_left.sum() * is_right.sum()
        if n_pairs > _MAX_LEAF_PAIRS:
            candidates = rows[is_left]
            pivots = candidates[:: max(4, -(-len(candidates) // NUM_PIVOTS))]
            distances, is_linked = compare_and_link(rows, pivots)
            left_masks, right_masks = partition_region(
                distances, is_linked, is_left, is_right, config
            )
            # The whole cell is in memory, so cap its window at the cell radius plus the threshold.
            distances = np.tile(distances, 2)
            right_masks &= distances <= np.where(left_masks, distances, -1).max(
                axis=0
            ) + _distance_threshold(config)
            if 2 * (left_masks.sum(axis=0) @ right_masks.sum(axis=0)) <= n_pairs:
                for left, right in zip(left_masks.T, right_masks.T, strict=True):
                    stack.append(
                        (rows[left | right], left[left | right], right[left | right])
                    )
                continue
        if n_pairs:
            compare_and_link(rows[is_left], rows[is_right])

    edges = np.concatenate(links, axis=1)
    if config.spanning:
        edges = np.array(
            [_connected_components(edges, len(region)), np.arange(len(region))]
        )
    doc_ids = region["doc_id"].to_numpy()[edges]
    return pa.table(list(doc_ids[:, doc_ids[0] != doc_ids[1]]), ["doc_id", "other_id"])


def _distance_threshold(config: LinkConfig) -> float:
    return 1 - config.percent / 100 + _EPSILON


def _connected_components(edges: np.ndarray, n_rows: int) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    roots = np.arange(n_rows)
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
