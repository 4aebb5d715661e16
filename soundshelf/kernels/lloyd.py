"""NumPy kernels for k-means iterations (Lloyd's algorithm) on one block of points."""

import numpy as np

from soundshelf.kernels.arrays import squared_norms


def relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, with one row per centroid."""
    distances = (-2 * centroids) @ points.T
    distances += squared_norms(centroids)[:, None]
    return distances


def argmin_and_min(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of the first minimum in each column.

    The indices match ``argmin``, which is several times slower along a short leading axis.
    """
    k, minima = len(distances), distances.min(axis=0)
    reverse_ranks = np.arange(k, 0, -1, dtype=np.min_scalar_type(k))[:, None]
    return (
        k - ((distances == minima) * reverse_ranks).max(axis=0).astype(np.intp),
        minima,
    )


def cluster_totals(
    points: np.ndarray, labels: np.ndarray, k: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return, per label below ``k``, its points' weighted sum followed by their total weight."""
    columns = points.T if weights is None else points.T * weights
    return np.array(
        [np.bincount(labels, column, k)[:k] for column in (*columns, weights)], float
    ).T


def cluster_means(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute cluster means from ``totals``. Empty clusters keep their current centroid."""
    sizes = totals[:, -1:]
    return np.divide(totals[:, :-1], sizes, out=centroids.copy(), where=sizes > 0)


def cost(sum_squares: float, sizes: np.ndarray, means: np.ndarray) -> float:
    """Return the within-cluster sum of squares, given the sum of the points' squared norms."""
    return max(0.0, float(sum_squares - sizes @ squared_norms(means)))


def has_converged(
    sum_squares: float, sizes: np.ndarray, centroids: np.ndarray, means: np.ndarray
) -> bool:
    """Return whether the centroids already equal the cluster means, so no label can change.

    Shifts small enough to come from floating-point summation order are ignored.
    """
    return bool(sizes @ squared_norms(means - centroids) <= 1e-28 * sum_squares)


def run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means locally, stopping at convergence; return the centroids and cluster weights."""
    points, sum_squares = np.asfortranarray(points), weights @ squared_norms(points)
    for _ in range(max_iterations):
        labels, _ = argmin_and_min(relative_distances(points, centroids))
        totals = cluster_totals(points, labels, len(centroids), weights)
        old_centroids = centroids
        centroids = cluster_means(totals, centroids)
        if has_converged(sum_squares, totals[:, -1], old_centroids, centroids):
            break
    return centroids, totals[:, -1]
