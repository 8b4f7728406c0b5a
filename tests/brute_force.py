"""Brute-force NumPy reference implementations that share no code with the library."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from numpy.testing import assert_allclose

from habitmap.schemas import MEASURES


def table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def filter_complete_rows(df: pd.DataFrame) -> pd.DataFrame:
    return df[np.isfinite(measures(df)).all(axis=1)]


def measures(df: pd.DataFrame) -> np.ndarray:
    return df[list(MEASURES)].to_numpy(float)


def filter_valid_vectors(
    df: pd.DataFrame, column: str = "features", dim: int = 12
) -> pd.DataFrame:
    return df[
        [v is not None and len(v) == dim and np.isfinite(v).all() for v in df[column]]
    ]


def to_matrix(df: pd.DataFrame, column: str = "features") -> np.ndarray:
    return np.stack(df[column]).astype(float)


def history(data_dir: str) -> np.ndarray:
    return to_matrix(filter_valid_vectors(table(data_dir, "day_vectors")))


def feed(data_dir: str) -> np.ndarray:
    return to_matrix(
        filter_valid_vectors(table(data_dir, "vector_feed")).drop_duplicates(
            "vector_id"
        )
    )


def read_given_centers(data_dir: str, center_set: str) -> tuple[list[int], np.ndarray]:
    df = filter_valid_vectors(table(data_dir, "given_centers"), "center").sort_values(
        "center_id"
    )
    df = df[df.center_set == center_set]
    return df.center_id.tolist(), to_matrix(df, "center")


def vectors_by_department(data_dir: str) -> dict[str, np.ndarray]:
    df = filter_valid_vectors(table(data_dir, "day_vectors"))
    department_by_account = (
        table(data_dir, "accounts").set_index("account_id").department
    )
    departments = df.account_id.map(department_by_account).fillna("unknown")
    return {name: to_matrix(group) for name, group in df.groupby(departments)}


def midpoint_quantile(values, q: float) -> float:
    sorted_values = sorted(values)
    rank = q * (len(sorted_values) - 1)
    return sorted_values[math.floor(rank)] / 2 + sorted_values[math.ceil(rank)] / 2


def impute_with_medians(
    values: np.ndarray, train_values: np.ndarray | None = None
) -> np.ndarray:
    """Replace outliers and NaNs with the column medians of `train_values` (default: `values`)."""
    columns = []
    for column, train_column in zip(
        values.T, (values if train_values is None else train_values).T
    ):
        q1, med, q3 = (
            midpoint_quantile(train_column[~np.isnan(train_column)], q)
            for q in (0.25, 0.5, 0.75)
        )
        is_inlier = (column >= q1 - 1.5 * (q3 - q1)) & (column <= q3 + 1.5 * (q3 - q1))
        columns.append(np.where(is_inlier, column, med))
    return np.column_stack(columns)


def components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run PCA via SVD and return all variances and the loadings that explain 65% of the total."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(points) - 1)
    num_components = np.searchsorted(np.cumsum(variances) / variances.sum(), 0.65) + 1
    return variances, np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes[:num_components]]
    )


def pca_scores(
    values: np.ndarray, train_values: np.ndarray | None = None
) -> np.ndarray:
    imputed_train = impute_with_medians(
        values if train_values is None else train_values
    )
    return (
        impute_with_medians(values, train_values) - imputed_train.mean(axis=0)
    ) @ components(imputed_train)[1].T


def find_nearest_centers(points: np.ndarray, centers) -> tuple[np.ndarray, np.ndarray]:
    distances = np.square(points[:, None] - np.array(centers)[None]).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def update_centers(points: np.ndarray, centers) -> np.ndarray:
    labels, _ = find_nearest_centers(points, centers)
    return np.array(
        [
            points[labels == j].mean(axis=0) if j in labels else center
            for j, center in enumerate(centers)
        ]
    )


def lloyd(
    points: np.ndarray, centers: np.ndarray, min_shift: float = -1
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 21):
        previous_centers = centers
        centers = update_centers(points, centers)
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= min_shift:
            break
    return centers, iteration


def cost(points: np.ndarray, centers) -> float:
    return find_nearest_centers(points, centers)[1].sum()


def silhouettes(
    points: np.ndarray, labels: np.ndarray, squared: bool = True
) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    labels = np.unique(labels, return_inverse=True)[1]
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    columns = np.ascontiguousarray(points.T)
    for index, (point, label) in enumerate(zip(points, labels)):
        distances = np.square(columns - point[:, None]).sum(axis=0)
        sums = np.bincount(labels, distances if squared else np.sqrt(distances))
        if sizes[label] > 1:
            a = sums[label] / (sizes[label] - 1)
            b = np.delete(sums / sizes, label).min()
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def assert_converged(points: np.ndarray, centers) -> None:
    """Assert that no cluster is empty and another centre update lowers the cost by at most 1%."""
    labels, distances = find_nearest_centers(points, centers)
    assert set(labels) == set(range(len(centers)))
    updated_cost = np.square(points - update_centers(points, centers)[labels]).sum()
    assert updated_cost >= 0.99 * distances.sum() - 1e-12


def assert_profile(
    rows: list[dict], points: np.ndarray, centers, squared: bool = True
) -> None:
    """Assert that `rows` match the cluster profile computed from `points` and `centers`."""
    labels, distances = find_nearest_centers(points, centers)
    distances = distances if squared else np.sqrt(distances)
    dense_clusters = np.flatnonzero(np.bincount(labels) >= 10)
    assert sorted(row["prediction"] for row in rows) == list(dense_clusters)
    for row in rows:
        cluster_dists = distances[labels == row["prediction"]]
        expected = [
            cluster_dists.min(),
            cluster_dists.max(),
            cluster_dists.mean(),
            len(cluster_dists),
            1.5 * cluster_dists.mean() + cluster_dists.max(),
        ]
        actual = [row[name] for name in ("min", "max", "mean", "density", "threshold")]
        assert_allclose(actual, expected, atol=1e-6)
        assert_allclose(row["center"], centers[row["prediction"]], atol=1e-6)


def assert_within_rank_error(estimate: float, values, q: float, error: float) -> None:
    sorted_values = np.sort(values)
    max_rank = len(values) - 1
    low = sorted_values[math.floor((q - error) * max_rank)]
    high = sorted_values[math.ceil((q + error) * max_rank)]
    assert low - 1e-9 * abs(low) <= estimate <= high + 1e-9 * abs(high)


def assert_approximate_fence(row: dict, values: pd.Series, error: float) -> None:
    finite_values = values[np.isfinite(values)]
    assert row["n"] == len(finite_values)
    for name, q in ("q1", 0.25), ("med", 0.5), ("q3", 0.75):
        assert_within_rank_error(row[name], finite_values, q, error)
    margin = 1.5 * (row["q3"] - row["q1"])
    assert row["q1"] <= row["med"] <= row["q3"]
    assert (row["lo"], row["hi"]) == (row["q1"] - margin, row["q3"] + margin)
