"""Leading principal components of a wide, sparse matrix in coordinate (COO) format.

Neither the dense matrix nor its covariance is ever materialized. Each pass over the sparse rows
multiplies the covariance by a small block of vectors, centring on the fly, and a block Krylov
iteration picks the next block until the leading eigenvectors converge.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap import limits
from habitmap.errors import ConvergenceError
from habitmap.frames import cached, create_local_dataframe
from habitmap.functions.blocks import to_list_array
from habitmap.functions.vectors import constant_array
from habitmap.operators.aggregate import aggregate_partitions
from habitmap.operators.pca import normalize_signs
from habitmap.operators.skew import limit_partitions

# Extra search directions, which speed up convergence of the last requested components.
OVERSAMPLING_DIRECTIONS = 14
# An eigenpair has converged once its eigenvalue's relative error bound is within this tolerance.
TOLERANCE = 0.005
MAX_PASSES = 200
# One search resolves eigenvalues down to this fraction of its largest; smaller ones need another.
RESOLVED_RANGE = 1e-6
# Eigenvalues below this fraction of the total variance are treated as rounding noise.
NOISE_SHARE = 1e-22

LOADING_SCHEMA = (
    "component int, feature string, loading double, variance double, ratio double"
)


def sparse_components(
    entries: DataFrame, n_components: int, seed: int = 1
) -> DataFrame:
    """Return up to `n_components` leading components with nonzero variance, in `LOADING_SCHEMA`.

    `entries` has one row per stored entry: `point`, `feature` and `value`. Missing entries are 0.
    """
    spark = entries.sparkSession
    with cached(
        entries.select("point", "feature", F.col("value").cast("double"))
    ) as cells:
        features = _feature_statistics(cells)
        names = features.select(["feature"])
        indexed_names = names.append_column(
            "index", pa.array(range(len(names)), pa.int32())
        )
        feature_indexes = F.broadcast(spark.createDataFrame(indexed_names))
        # A point has at most one cell per feature, so the feature limit also bounds these lists.
        sparse_vector = F.collect_list(F.struct("index", "value")).alias("cells")
        by_point = (
            cells.join(feature_indexes, "feature").groupBy("point").agg(sparse_vector)
        )
        with cached(by_point.drop("point")) as rows:
            n = rows.count()
            if n < 2:
                return create_local_dataframe(spark, [], LOADING_SCHEMA)
            mean, variance = _moments_with_zeros(features, n)
            eigenvalues, eigenvectors = _leading_eigenpairs(
                lambda block: _scatter_product(rows, mean, block) / (n - 1),
                variance,
                n_components,
                seed,
            )

    if not eigenvalues:
        return create_local_dataframe(spark, [], LOADING_SCHEMA)
    loadings = names.append_column(
        "loadings", to_list_array(normalize_signs(eigenvectors).T)
    )
    eigenvalue = constant_array(eigenvalues)[F.col("index")]
    return (
        spark.createDataFrame(loadings)
        .select("feature", F.posexplode("loadings").alias("index", "loading"))
        .select(
            F.col("index") + 1,
            "feature",
            "loading",
            eigenvalue,
            eigenvalue / float(variance.sum()),
        )
        .toDF("component", "feature", "loading", "variance", "ratio")
    )


def _feature_statistics(cells: DataFrame) -> pa.Table:
    statistics = cells.groupBy("feature").agg(
        F.count("*").alias("filled"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("var"),
    )
    spark = cells.sparkSession
    features = (
        statistics.orderBy("feature")
        .limit(limits.SPARSE_FEATURES.of(spark) + 1)
        .toArrow()
    )
    limits.SPARSE_FEATURES.require(spark, len(features))
    return features


def _moments_with_zeros(features: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's mean and variance over all `n` points, including implicit zeros."""
    counts, mean, variance = (
        features[name].to_numpy() for name in ("filled", "mean", "var")
    )
    return mean * (counts / n), counts * (variance + mean**2 * (1 - counts / n)) / (
        n - 1
    )


def _scatter_product(
    rows: DataFrame, mean: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply each row of `block` by the scatter matrix of the centred data, in one pass."""
    projected_means = block @ mean

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros_like(block)
        score_sums = np.zeros(len(block))
        for batch in batches:
            row_indexes = batch["cells"].value_parent_indices().to_numpy()
            col_indexes, values = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            for i, direction in enumerate(block):
                scores = (
                    np.bincount(row_indexes, values * direction[col_indexes])
                    - projected_means[i]
                )
                np.add.at(product[i], col_indexes, values * scores[row_indexes])
                score_sums[i] += scores.sum()
        return product - np.outer(score_sums, mean)

    return aggregate_partitions(
        limit_partitions(rows), multiply_partition, np.add, fan_in=8
    )


def _leading_eigenpairs(
    apply_covariance: Callable[[np.ndarray], np.ndarray],
    variance: np.ndarray,
    n_components: int,
    seed: int,
) -> tuple[list[float], np.ndarray]:
    """Return the leading eigenvalues of the covariance and their eigenvectors, one per row.

    A single overflowed counter can dominate all other columns by many orders of magnitude.
    Eigenvalues too small to resolve next to the largest one are therefore found by deflation:
    the search is repeated orthogonally to all converged eigenvectors.
    """
    rng = np.random.default_rng(seed)
    noise_floor = variance.sum() * NOISE_SHARE
    n_components = min(n_components, np.count_nonzero(variance))
    eigenvalues = []
    eigenvectors = np.empty((0, len(variance)))
    while len(eigenvectors) < n_components:
        n_remaining = n_components - len(eigenvectors)
        initial_block = rng.standard_normal(
            (n_remaining + OVERSAMPLING_DIRECTIONS, len(variance))
        )
        values, vectors = _search_subspace(
            apply_covariance, initial_block, eigenvectors, n_remaining, noise_floor
        )
        if not len(values):
            break
        eigenvalues = [*eigenvalues, *values]
        eigenvectors = np.vstack([eigenvectors, vectors])
    return eigenvalues, eigenvectors


def _search_subspace(
    apply_covariance: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    converged_vectors: np.ndarray,
    n_components: int,
    noise_floor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a basis with its Ritz vectors' residuals until the leading eigenpairs converge."""
    block_size = len(block)
    basis = images = converged_vectors[:0]
    for _ in range(MAX_PASSES):
        block = _orthonormalize_against(block, np.vstack([converged_vectors, basis]))
        if len(block):
            product = apply_covariance(block)
            basis = np.vstack([basis, block])
            images = np.vstack(
                [images, product - product @ converged_vectors.T @ converged_vectors]
            )
        values, rotation = np.linalg.eigh(basis @ images.T)
        values = values[::-1][: 3 * block_size]
        rotation = rotation.T[::-1][: 3 * block_size]
        basis = rotation @ basis
        images = rotation @ images
        residuals = (images - values[:, None] * basis)[:block_size]
        n_resolved = np.count_nonzero(
            values[:n_components] > max(values[0] * RESOLVED_RANGE, noise_floor)
        )
        residual_norms = np.linalg.norm(residuals[:n_resolved], axis=1)
        if not len(block) or np.all(
            residual_norms <= TOLERANCE * values[n_resolved - 1]
        ):
            return values[:n_resolved], basis[:n_resolved]
        block = residuals
    raise ConvergenceError(f"the components did not settle within {MAX_PASSES} passes")


def _orthonormalize_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize `block` against the orthonormal rows of `basis`, dropping dependent vectors."""
    norms = np.linalg.norm(block, axis=1)
    block = block[norms > 0] / norms[norms > 0, None]
    for _ in range(2):  # Reorthogonalize once to remove rounding error along `basis`.
        _, singular_values, directions = np.linalg.svd(
            block - block @ basis.T @ basis, False
        )
        block = directions[singular_values > 1e-8]
    return block
