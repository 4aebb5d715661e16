"""Brute-force reference implementations used to verify job results."""

import csv
import io
import math
import re
from dataclasses import dataclass

import numpy as np

from soundshelf.schema import MODEL_FEATURES, SONG_TYPES
from tests.tables import read_rows

INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN")


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def finite_values(rows: list[dict], feature: str) -> np.ndarray:
    return np.array([row[feature] for row in rows if is_finite(row[feature])], float)


@dataclass
class Catalog:
    """Rows whose model features are all finite, sorted by key, with their feature matrix."""

    rows: list[dict]
    raw: np.ndarray

    @classmethod
    def of(cls, rows: list[dict], key: str = "id") -> "Catalog":
        complete_rows = {
            row[key]: row
            for row in rows
            if all(is_finite(row[f]) for f in MODEL_FEATURES)
        }
        rows = [complete_rows[value] for value in sorted(complete_rows)]
        return cls(
            rows, np.array([[row[f] for f in MODEL_FEATURES] for row in rows], float)
        )

    @classmethod
    def read(cls, input_dir: str) -> "Catalog":
        return cls.of(read_rows(input_dir, "songs"))

    @property
    def ids(self) -> list[str]:
        return [row["id"] for row in self.rows]

    @property
    def shelves(self) -> np.ndarray:
        """The ``cluster_shelf`` of each row, with nulls mapped to 0."""
        return np.array([row["cluster_shelf"] or 0 for row in self.rows])

    def zscores(self, raw: np.ndarray | None = None) -> np.ndarray:
        return ((self.raw if raw is None else raw) - self.raw.mean(0)) / self.raw.std(
            0, ddof=1
        )

    def components(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute PCA variances and loadings using singular value decomposition."""
        _, singular_values, loadings = np.linalg.svd(
            self.zscores(), full_matrices=False
        )
        signs = [np.sign(row[np.abs(row).argmax()]) for row in loadings]
        return (
            singular_values**2 / (len(self.rows) - 1),
            loadings * np.array(signs)[:, None],
        )

    def scores(self, raw: np.ndarray | None = None) -> np.ndarray:
        variances, loadings = self.components()
        n_components = np.argmax(variances.cumsum() / variances.sum() >= 0.95) + 1
        return self.zscores(raw) @ loadings[:n_components].T


def apply_updates(songs: list[dict], updates: list[dict]) -> list[dict]:
    songs_by_id = {row["id"]: row for row in songs}
    songs_by_id |= {
        u["id"]: u
        for u in sorted(updates, key=lambda u: (u["changed_at"], u["update_id"]))
    }
    return [row for row in songs_by_id.values() if not row.get("withdrawn")]


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array(
        [np.sqrt(np.square(points - other).sum(axis=1)) for other in others]
    ).T


def neighbours(seeds: list[tuple], candidates: list[tuple], top_n: int) -> list[tuple]:
    """Find each seed's ``top_n`` nearest neighbours within its group.

    Takes ``(id, group, vector)`` rows and returns ``(seed_id, rank, id, distance)`` rows.
    """
    results = []
    for seed_id, group, vector in seeds:
        group_candidates = [
            row for row in candidates if row[1] == group and row[0] != seed_id
        ]
        if group_candidates and group is not None:
            distances = pairwise_distances(
                np.array([row[2] for row in group_candidates]), np.array([vector])
            )[:, 0]
            nearest = sorted(
                zip(distances.tolist(), (row[0] for row in group_candidates))
            )[:top_n]
            results += [
                (seed_id, rank, id_, distance)
                for rank, (distance, id_) in enumerate(nearest, start=1)
            ]
    return results


def lloyd_kmeans(points: np.ndarray, centroids: np.ndarray, max_iter: int = 300):
    """Run Lloyd's k-means algorithm and return the labels and centroids."""
    labels, centroids = None, centroids.copy()
    for _ in range(max_iter):
        previous_labels = labels
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
        if np.array_equal(labels, previous_labels):
            break
    return labels, centroids


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    fits = (
        lloyd_kmeans(points, rng.choice(unique_points, k, replace=False))
        for _ in range(10)
    )
    return min(
        np.square(points - centroids[labels]).sum() for labels, centroids in fits
    )


def silhouette(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = []
    for point, cluster in zip(points, cluster_indices):
        distance_sums = np.bincount(
            cluster_indices, pairwise_distances(points, point[None])[:, 0]
        )
        a = distance_sums[cluster] / max(sizes[cluster] - 1, 1)
        b = np.delete(distance_sums / sizes, cluster).min()
        scores.append(
            (b - a) / max(a, b) if sizes[cluster] > 1 and max(a, b) > 0 else 0.0
        )
    return np.array(scores)


def density(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    q1, q3 = np.quantile(values, [0.25, 0.75])
    sd = values.std(ddof=1)
    bandwidth = 0.9 * (min(sd, (q3 - q1) / 1.34) or sd) * len(values) ** -0.2
    kernel_means = [np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean() for x in grid]
    return np.array(kernel_means) / bandwidth / math.sqrt(2 * math.pi)


def parse_csv(body: str | None) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and records. Assumes there are no unterminated quotes."""
    lines = [line for line in csv.reader(io.StringIO(body or "", newline="")) if line]
    return (lines[0], lines[1:]) if lines else ([], [])


def parse_song(header: list[str], record: list[str]) -> tuple | None:
    """Convert a record to the song schema's order and types, or return ``None`` if invalid."""
    if len(record) != len(header) or record[header.index("id")] in ("", "NA"):
        return None
    values = []
    for name, dtype in SONG_TYPES.items():
        text = record[header.index(name)]
        if text == "NA" or (text == "" and dtype != "string"):
            values.append(None)
        elif dtype == "string":
            values.append(text)
        elif (DECIMAL_PATTERN if dtype == "double" else INTEGER_PATTERN).fullmatch(
            text
        ):
            values.append(float(text) if dtype == "double" else int(text))
        else:
            return None
    return tuple(values)


def ledger(files: list[dict]) -> list[tuple]:
    """Return ``(file_id, accepted, n_loaded, n_rejected)`` for each file."""
    entries = []
    for file in files:
        header, records = parse_csv(file["body"])
        accepted = set(SONG_TYPES) <= set(header)
        songs = [parse_song(header, record) for record in records if accepted]
        n_rejected = songs.count(None)
        entries.append((file["file_id"], accepted, len(songs) - n_rejected, n_rejected))
    return entries
