"""Partition a table of vectors into a bounded number of Voronoi cells, which form the top level of a cover tree."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailsieve.llm.cover_tree import ball_upper_bounds, to_pruning_thresholds

MAX_CELLS = 1024


class VoronoiCells(NamedTuple):
    """Cell i contains ``sizes[i]`` vectors, all within ``radii[i]`` of ``centres[i]``."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def most_promising(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return, for each query, the cell whose centroid has the highest inner product.

        Only cells with more than ``k`` vectors are considered, or the largest cells if there are none.
        """
        queries, centroids = _pad_to_same_width(queries, self.centres)
        return np.where(
            self.sizes >= min(k + 1, self.sizes.max()), queries @ centroids.T, -np.inf
        ).argmax(axis=1)

    def within_reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return a query-by-cell mask of the cells that may contain a vector scoring at least the query's minimum."""
        upper_bounds = ball_upper_bounds(
            *_pad_to_same_width(queries, self.centres), self.radii
        )
        return (upper_bounds >= to_pruning_thresholds(min_scores)[:, None]) & (
            self.sizes > 0
        )


def choose_centroids(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Cluster a sample by farthest-first traversal and return the mean of each cluster."""
    points = sample.astype(float)
    cell_ids = np.zeros(len(sample), int)
    distances = np.full(len(sample), np.inf)
    for cell_id in range(n_cells):
        new_distances = np.linalg.norm(points - points[distances.argmax()], axis=1)
        cell_ids[new_distances < distances], distances = cell_id, np.minimum(
            distances, new_distances
        )
    return np.stack(
        [points[cell_ids == cell_id].mean(axis=0) for cell_id in np.unique(cell_ids)]
    )


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the distance to it."""
    vectors, centroids = _pad_to_same_width(vectors, centroids)
    cell_ids = (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
    return cell_ids, np.linalg.norm(vectors - centroids[cell_ids], axis=1)


def to_padded_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of integer lists to a matrix, padding shorter rows with zeros."""
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix.astype(float), ((0, 0), (0, width - matrix.shape[1])))
        for matrix in matrices
    ]
