"""Per-task kernel of the embedding join: compare two bounded blocks of vectors, tile by tile.

Rotating unit vectors onto their principal axes preserves cosine similarity but concentrates most of
each vector in its leading dimensions. After a partial dot product, the remaining dimensions add at
most the product of the two suffix norms (Cauchy-Schwarz). A vector is pruned once it cannot reach
the threshold with any vector of the other tile, and a tile with no vectors left is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

TILE_VECTORS = 512
# Dimensions in the first pruning step. Each later step doubles the number processed.
LEADING = 16
# Tolerance that keeps bounds conservative. Suffix norms are square roots, with half the precision.
SLACK = 1e-6
# Tolerance for the first bound, which is computed for all pairs in single precision.
SKETCH_SLACK = 1e-4


@dataclass(frozen=True)
class VectorTile:
    """A slice of a block: ``scaled`` vectors, ``norms`` and rotated unit vectors (``turned``)."""

    first: int
    scaled: np.ndarray
    norms: np.ndarray
    turned: np.ndarray

    @cached_property
    def sketch(self) -> np.ndarray:
        """The leading dimensions plus the suffix norm, so one dot product gives the first bound."""
        leading = self.turned[:, :LEADING]
        return np.column_stack([leading, _suffix_norms(leading)]).astype(np.float32)

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        """The bounding box: minimum and maximum of each leading dimension."""
        return self.turned[:, :LEADING].min(axis=0), self.turned[:, :LEADING].max(
            axis=0
        )


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, in float64, so its square cannot over- or underflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def turned(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize vectors and rotate them onto ``axes``; skip the rotation if dimensions differ."""
    unit_vectors = scaled(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return unit_vectors @ axes if len(axes) == unit_vectors.shape[1] else unit_vectors


def max_link_distance(threshold: float) -> float:
    """Return the maximum Euclidean distance between unit vectors that meet the cosine threshold."""
    return float(np.sqrt(2 * (1 - threshold + SLACK)))


def tiles(
    vectors: np.ndarray, axes: np.ndarray, start: int, end: int
) -> list[VectorTile]:
    """Split ``vectors[start:end]`` into tiles."""
    result = []
    for offset in range(start, end, TILE_VECTORS):
        chunk = scaled(vectors[offset : min(offset + TILE_VECTORS, end)])
        result.append(
            VectorTile(
                offset, chunk, np.linalg.norm(chunk, axis=1), turned(chunk, axes)
            )
        )
    return result


def find_tile_links(
    tile: VectorTile, other: VectorTile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return vector index pairs that meet the cosine threshold, across two tiles or within one."""
    rows, columns, is_candidate = _find_candidate_pairs(tile, other, threshold)
    dot_products = tile.scaled[rows] @ other.scaled[columns].T
    cosines = dot_products / np.outer(tile.norms[rows], other.norms[columns])
    row_idx, column_idx = np.nonzero(is_candidate & (cosines >= threshold))
    return tile.first + rows[row_idx], other.first + columns[column_idx]


def find_block_links(
    vectors: np.ndarray, split: int, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield links between vectors before ``split`` and the rest; self-join if the rest is empty."""
    left_tiles = tiles(vectors, axes, 0, split)
    right_tiles = tiles(vectors, axes, split, len(vectors))
    for i, tile in enumerate(left_tiles):
        for other in right_tiles or left_tiles[i:]:
            if _bounding_box_distance(tile, other) <= max_link_distance(threshold):
                yield find_tile_links(tile, other, threshold)


def summarize_links(
    links: Iterator[tuple[np.ndarray, np.ndarray]], copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's neighbour count, weighted by ``copies``, and connected component root.

    The root is the component's smallest index. A task emits only this summary, so a large cluster
    of near-duplicates never expands into one row per pair.
    """
    counts = np.zeros(len(copies), np.int64)
    roots = np.arange(len(copies))
    for left, right in links:
        np.add.at(counts, left, copies[right])
        np.add.at(counts, right, copies[left])
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((next_roots := roots[roots]) != roots).any():
                roots = next_roots
    return counts, roots


def _bounding_box_distance(tile: VectorTile, other: VectorTile) -> float:
    """Return the distance between two tiles' bounding boxes in the leading dimensions."""
    (tile_min, tile_max), (other_min, other_max) = tile.box, other.box
    return np.linalg.norm(
        np.maximum(tile_min - other_max, other_min - tile_max).clip(min=0)
    )


def _find_candidate_pairs(
    tile: VectorTile, other: VectorTile, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the indices in each tile that survive pruning, and a mask of their candidate pairs."""
    upper_bounds = tile.sketch @ other.sketch.T
    if tile is other:
        np.fill_diagonal(upper_bounds, -np.inf)
    columns = np.flatnonzero(upper_bounds.max(axis=0) >= threshold - SKETCH_SLACK)
    rows = np.flatnonzero(
        (upper_bounds[:, columns] >= threshold - SKETCH_SLACK).any(axis=1)
    )
    is_candidate = rows[:, None] + tile.first < columns + other.first
    sums, start_dim = np.zeros(is_candidate.shape), 0
    while start_dim < tile.turned.shape[1] and len(rows):
        end_dim = max(2 * start_dim, LEADING)
        left = tile.turned[rows, :end_dim]
        right = other.turned[columns, :end_dim]
        sums += left[:, start_dim:] @ right[:, start_dim:].T
        is_candidate &= (
            sums + np.outer(_suffix_norms(left), _suffix_norms(right))
            >= threshold - SLACK
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        start_dim = end_dim
        sums = sums[row_mask][:, column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]
    return rows, columns, is_candidate


def _suffix_norms(leading: np.ndarray) -> np.ndarray:
    return np.sqrt((1 - np.einsum("ij,ij->i", leading, leading)).clip(min=0))
