"""An inverted index with product-quantised residuals (Jegou, Douze and Schmid, 2011).

The coarse quantiser is itself a product quantiser over two subspaces, so k centroids per subspace
give k^2 inverted lists. The number of lists can thus scale with the data while the index stays
small enough to send to every task.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from habitmap.llm.arrays import concat_ranges

SUBSPACE_WIDTH = 4
MAX_SUBSPACES = 64
CODEBOOK_SIZE = 256

_ROWS_PER_CENTROID = 16
_KMEANS_PASSES = 8
_BLOCK_ROWS = 1024
_BLOCK_PAIRS = 2**22
# Number of sample rows that are rotated towards their neighbours to calibrate probing.
_CALIBRATION_ROWS = 8192


@dataclass(frozen=True)
class ProductQuantizer:
    """A quantiser with one codebook of centroids per subspace (contiguous range of dimensions)."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, n_subspaces: int, n_centroids: int) -> Self:
        """Fit k-means per subspace. `sample` must be shuffled: its first rows seed the centroids."""
        training_rows = sample[
            : 2 * _ROWS_PER_CENTROID * max(n_centroids, CODEBOOK_SIZE)
        ]
        return cls(
            tuple(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in np.array_split(training_rows, n_subspaces, axis=1)
            )
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack(
            [_find_nearest_centroids(*pair) for pair in self._with_codebooks(vectors)],
            axis=1,
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [codebook[subcodes] for codebook, subcodes in zip(self.codebooks, codes.T)]
        )

    def tables(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return per-subspace squared distances from centroids (rows) to vectors (columns)."""
        return [
            _squared_distances(codebook, subvectors)
            for subvectors, codebook in self._with_codebooks(vectors)
        ]

    def asymmetric_distances(
        self, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Look up squared distances from encoded vectors (rows) to exact queries (columns)."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for table, subcodes in zip(self.tables(queries), codes.T):
            distances += table[subcodes]
        return distances

    def _with_codebooks(self, vectors: np.ndarray):
        return zip(np.array_split(vectors, len(self.codebooks), axis=1), self.codebooks)


@dataclass(frozen=True)
class InvertedIndex:
    """An IVF-PQ index of unit vectors.

    A query probes every list whose centroid is at most `slack` farther, in squared distance, than
    the nearest centroid. Queries near a cell boundary therefore probe more lists than interior ones.
    """

    coarse: ProductQuantizer
    fine: ProductQuantizer
    slack: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, cosine: float, recall: float) -> Self:
        """Fit about `lists` inverted lists, calibrated to reach `recall` for pairs at `cosine`.

        When components are correlated, neighbours differ along the same axes that separate the
        lists. The recall target must therefore hold both in the direction of the sample's own
        neighbours and in random directions.
        """
        sample = sample.astype(np.float32)
        n_centroids = max(
            min(math.ceil(math.sqrt(lists)), len(sample) // _ROWS_PER_CENTROID), 1
        )
        coarse = ProductQuantizer.fit(sample, 2, n_centroids)
        residuals = sample - coarse.decode(coarse.encode(sample))
        n_subspaces = min(math.ceil(sample.shape[1] / SUBSPACE_WIDTH), MAX_SUBSPACES)
        fine = ProductQuantizer.fit(residuals, n_subspaces, CODEBOOK_SIZE)

        slack = 0
        noise = np.random.default_rng(0).standard_normal(sample.shape, np.float32)
        for targets in (
            noise,
            _find_neighbours_at_cosine(sample[:_CALIBRATION_ROWS], sample, cosine),
        ):
            queries = sample[: len(targets)]
            query_residuals = residuals[: len(targets)]
            probe_residuals = queries - coarse.decode(
                coarse.encode(_rotate_towards(queries, targets, cosine))
            )
            required_slack = (probe_residuals**2).sum(axis=1) - (
                query_residuals**2
            ).sum(axis=1)
            slack = max(
                slack, float(np.quantile(required_slack, recall, method="higher"))
            )
        return cls(coarse, fine, slack + 1e-5)

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = self.coarse.encode(vectors).T
        return first_codes * self._side + second_codes

    def residuals(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        centroids = self.coarse.decode(np.stack(np.divmod(lists, self._side), axis=1))
        return (vectors - centroids).astype(np.float32)

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vector indices and the ids of the lists they must probe."""
        first_excess, second_excess = (
            (table - table.min(axis=0)).T for table in self.coarse.tables(vectors)
        )
        rows, first_codes = np.nonzero(first_excess <= self.slack)
        second_rows, second_codes = np.nonzero(second_excess <= self.slack)
        counts = np.bincount(second_rows)
        second_codes = second_codes[
            concat_ranges((np.cumsum(counts) - counts)[rows], counts[rows])
        ]
        rows, first_codes = np.repeat(rows, counts[rows]), np.repeat(
            first_codes, counts[rows]
        )
        within_slack = (
            first_excess[rows, first_codes] + second_excess[rows, second_codes]
            <= self.slack
        )
        return (
            rows[within_slack],
            (first_codes * self._side + second_codes)[within_slack],
        )

    @property
    def _side(self) -> int:
        return len(self.coarse.codebooks[1])


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        (rows**2).sum(axis=1)[:, None] - 2 * rows @ columns.T + (columns**2).sum(axis=1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [(block @ centroids.T - half_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_PASSES):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _find_neighbours_at_cosine(
    vectors: np.ndarray, sample: np.ndarray, cosine: float
) -> np.ndarray:
    """For each vector, return the sample row whose similarity to it is closest to `cosine`.

    `vectors` must be the first rows of `sample`, so that self-matches can be excluded.
    """
    indices = []
    block_size = max(_BLOCK_PAIRS // len(sample), 1)
    for start in range(0, len(vectors), block_size):
        deviations = abs(vectors[start : start + block_size] @ sample.T - cosine)
        np.fill_diagonal(deviations[:, start:], np.inf)
        indices.append(deviations.argmin(axis=1))
    return sample[np.concatenate(indices)]


def _rotate_towards(
    vectors: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards its target until its similarity to the original is `cosine`."""
    orthogonal = targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
