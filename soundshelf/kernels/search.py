"""Nearest-neighbour search over the seeds and candidates of a single task."""

from typing import NamedTuple

import numpy as np

from soundshelf.kernels.arrays import (
    group_indices_by_value,
    make_squared_distance_fn,
    squared_norms,
)
from soundshelf.kernels.cells import Cells

_TILE_CANDIDATES = 256
_TILE_SEEDS = 1024
_PRODUCT_ERROR = 1e-12


class NeighbourConfig(NamedTuple):
    """Settings for nearest-neighbour search.

    Attributes:
        top_n: Number of neighbours per seed.
        tie_decimals: Distances that agree to this many decimals count as tied.
        cosine: Use cosine distance instead of Euclidean distance. Requires unit vectors.
        reach: 1 gives an exact search. Below 1, a region is searched only if it lies within that
            fraction of the current search radius (Arya and Mount, 1993), which may miss neighbours.
        exclude_self: Exclude candidates with the same id as the seed. Disable this when seed and
            candidate ids are unrelated.
    """

    top_n: int = 5
    tie_decimals: int | None = None
    cosine: bool = False
    reach: float = 1.0
    exclude_self: bool = True

    def distance(self, sq_distances: np.ndarray) -> np.ndarray:
        """Convert squared Euclidean distances to the configured metric."""
        return sq_distances / 2 if self.cosine else np.sqrt(sq_distances)

    def sort_key(self, distance: np.ndarray) -> np.ndarray:
        """Return the primary sort key for neighbours; ties are broken by id."""
        return (
            distance
            if self.tie_decimals is None
            else np.round(distance, self.tie_decimals)
        )

    def radius(self, distance: np.ndarray) -> np.ndarray:
        """Return a Euclidean radius covering all points within ``distance``, including ties."""
        if self.tie_decimals is not None:
            distance = distance + 10.0**-self.tie_decimals
        return (np.sqrt(2 * distance) if self.cosine else distance) * (
            1 + _PRODUCT_ERROR
        )


class Tiling(NamedTuple):
    """Candidates partitioned into small ``cells``, with the eligible ``rows`` of each cell."""

    cells: Cells
    rows: dict[int, np.ndarray]

    @classmethod
    def of(cls, candidates: np.ndarray, top_n: int) -> "Tiling":
        k = top_n + 1
        tile_size = max(_TILE_CANDIDATES, 4 * k)
        cells = Cells.fit(candidates, tile_size)
        # An oversized cell holds duplicates of one vector, so only the first k can be neighbours.
        tiles = {
            cell: rows if len(rows) <= tile_size else rows[:k]
            for cell, rows in group_indices_by_value(cells.locate(candidates)).items()
        }
        return cls(cells, tiles)


def find_candidate_pairs(
    seeds: np.ndarray,
    candidates: np.ndarray,
    radius: np.ndarray,
    config: NeighbourConfig,
    tiling: Tiling | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return seed rows, candidate rows and distances for a superset of the nearest pairs.

    The result includes each seed's ``top_n + 1`` nearest candidates within its ``radius``; the
    extra one allows for a self-match. Among duplicate candidates, earlier rows are preferred.
    Matrix products only shortlist pairs; final distances are computed from coordinate differences.
    Pass a precomputed ``tiling`` when searching the same candidates more than once.
    """
    k = config.top_n + 1
    cells, tiles = tiling or Tiling.of(candidates, config.top_n)
    radius = radius.copy()
    pairs = []

    def search_tile(cell: int, seed_indices: np.ndarray) -> None:
        """Shortlist a tile's candidates and shrink the radius of seeds with at least k matches."""
        rows = tiles[cell]
        origin = candidates[rows[0]]
        tile = candidates[rows] - origin
        max_sq_norm = squared_norms(tile).max()
        sq_distance_fn = make_squared_distance_fn(tile)
        for start in range(0, len(seed_indices), _TILE_SEEDS):
            batch = seed_indices[start : start + _TILE_SEEDS]
            offsets = seeds[batch] - origin
            error = _PRODUCT_ERROR * (squared_norms(offsets) + max_sq_norm)
            sq_distances = sq_distance_fn(offsets)
            in_radius = sq_distances <= (radius[batch] ** 2 + error)[:, None]
            saturated = np.flatnonzero(np.count_nonzero(in_radius, axis=1) >= k)
            if len(saturated):
                kth_sq_distance = np.partition(sq_distances[saturated], k - 1, axis=1)[
                    :, k - 1
                ]
                new_radius = config.radius(
                    config.distance(kth_sq_distance + error[saturated])
                )
                radius[batch[saturated]] = np.minimum(
                    radius[batch[saturated]], new_radius
                )
                in_radius[saturated] &= (
                    sq_distances[saturated]
                    <= (new_radius**2 + error[saturated])[:, None]
                )
            seed_pos, candidate_pos = np.divmod(np.flatnonzero(in_radius), len(rows))
            pairs.append((batch[seed_pos], rows[candidate_pos]))

    for cell, seeds_in_cell in group_indices_by_value(cells.locate(seeds)).items():
        search_tile(cell, seeds_in_cell)
    for cell, seed_indices in cells.around(seeds, radius, config.reach):
        search_tile(cell, seed_indices)

    seed_rows, candidate_rows = map(np.concatenate, zip(*pairs))
    sq_distances = np.zeros(len(seed_rows))
    for seed_values, candidate_values in zip(seeds.T.copy(), candidates.T.copy()):
        sq_distances += (seed_values[seed_rows] - candidate_values[candidate_rows]) ** 2
    is_match = sq_distances <= radius[seed_rows] ** 2
    return (
        seed_rows[is_match],
        candidate_rows[is_match],
        config.distance(sq_distances[is_match]),
    )


def row_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return Euclidean distances along the last axis, summed in a fixed order for exact ties."""
    return np.sqrt(
        sum((left[..., i] - right[..., i]) ** 2 for i in range(left.shape[-1]))
    )


def count_nearer(
    seeds: np.ndarray,
    candidates: np.ndarray,
    limits: np.ndarray,
    limit_ranks: np.ndarray,
    candidate_ranks: np.ndarray,
) -> np.ndarray:
    """Count the candidates below each seed's distance limit, or at the limit with a lower rank.

    Pairwise distances are computed only for tiles whose bounding box straddles the limit.
    """
    counts = np.zeros(len(seeds), np.int64)
    cell_ids = Cells.fit(candidates, _TILE_CANDIDATES).locate(candidates)
    for rows in group_indices_by_value(cell_ids).values():
        low = candidates[rows].min(axis=0)
        high = candidates[rows].max(axis=0)
        far_corners = np.where(seeds - low > high - seeds, low, high)
        covers_tile = row_distances(seeds, far_corners) < limits
        counts += covers_tile * len(rows)
        overlapping = np.flatnonzero(
            ~covers_tile & (row_distances(seeds, seeds.clip(low, high)) <= limits)
        )
        batch_size = max(1, _TILE_SEEDS * _TILE_CANDIDATES // len(rows))
        for batch in np.split(
            overlapping, range(batch_size, len(overlapping), batch_size)
        ):
            deltas = (
                row_distances(seeds[batch, None], candidates[rows])
                - limits[batch, None]
            )
            wins_tie = candidate_ranks[rows] < limit_ranks[batch, None]
            counts[batch] += np.count_nonzero(
                (deltas < 0) | (deltas == 0) & wins_tie, axis=1
            )
    return counts
