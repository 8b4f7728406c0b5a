"""Vectorized operations on a block of points within a Spark task."""

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a column-major matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asfortranarray(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_features_by_key(
    batch: pa.RecordBatch, key_col: str
) -> Iterator[tuple[Any, np.ndarray]]:
    """Group a batch by `key_col` and yield each key with its `features` matrix."""
    if not batch.num_rows:
        return
    points = to_matrix(batch["features"])
    encoded = batch[key_col].dictionary_encode(null_encoding="encode")
    keys = encoded.dictionary.to_pylist()
    if len(keys) == 1:
        yield keys[0], points
        return
    codes = encoded.indices.to_numpy()
    indices_by_key = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    for key, row_indices in zip(keys, indices_by_key):
        yield key, np.asfortranarray(points[row_indices])


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances, with one row per centre and one column per point.

    Squared differences are summed directly, in the same order as in the SQL expression, so that
    both implementations agree on ties between centres.
    """
    distances = np.zeros((len(centers), len(points)))
    diffs = np.empty_like(distances)
    for coordinates, center_coordinates in zip(points.T, centers.T):
        np.subtract(coordinates, center_coordinates[:, None], out=diffs)
        diffs *= diffs
        distances += diffs
    return distances


def argmin_and_min(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each column's minimum. Ties go to the first row."""
    minima = distances.min(axis=0)
    # This is five times faster than `argmin`, which is not vectorized across columns.
    reversed_indices = np.arange(
        len(distances), dtype=np.min_scalar_type(len(distances))
    )[::-1, None]
    return (
        len(distances)
        - 1
        - ((distances == minima) * reversed_indices).max(axis=0).astype(int),
        minima,
    )


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Ties go to the first centre."""
    return argmin_and_min(squared_distances(points, centers))


def project(points: np.ndarray, origin: ArrayLike, axes: ArrayLike) -> np.ndarray:
    """Project points onto `axes`. Unlike a BLAS product, this gives equal points equal results."""
    return np.einsum("ij,kj->ik", np.ascontiguousarray(points - origin), axes)


def silhouettes(
    intra_dist: np.ndarray, inter_dist: np.ndarray, is_singleton: np.ndarray
) -> np.ndarray:
    """Compute silhouette coefficients from mean intra-cluster and nearest-cluster distances."""
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros_like(intra_dist),
        where=~is_singleton & (max_dist > 0),
    )
