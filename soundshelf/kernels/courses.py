"""Multiple exact k-means iterations per data pass, using a forecast of the centroid trajectory.

On large datasets centroids move smoothly, so their next positions can be predicted within small
error margins. For each iteration, a pass aggregates the points that change cluster wherever the
centroids fall within those margins, and defers the few points whose assignment is ambiguous. The
exact iterations then need only those aggregates and the deferred points. An inaccurate forecast
costs an extra pass but never produces a wrong label.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from soundshelf.kernels import lloyd
from soundshelf.kernels.labels import (
    assign_exact_labels,
    flows,
    nearest,
    assign_approximate_labels,
    cluster_totals_by_set,
)
from soundshelf.kernels.leads import Screen

# Order of the autoregressive forecast, and the number of past positions used to fit its weights.
_ORDER, _MEMORY = 3, 7
_MAX_HORIZON = 48
# Forecast error grows roughly as the horizon raised to this power.
_ERROR_GROWTH = 1.25
# Centroid shifts above this fraction of the radius make so many labels ambiguous that a full
# recompute is cheaper.
_FAST_THRESHOLD = 0.025
# Approximate fraction of ambiguous points per unit of margin / radius.
_DENSITY = 4


class Course(NamedTuple):
    """A centroid trajectory: the positions (``places``) in a run's last and upcoming iterations.

    The first two positions are exact. Later ones are forecasts, with each centroid expected within
    its entry in ``margins``. A single position refers to the next iteration and triggers a full
    recompute of the totals. ``radius`` is a typical distance from a point to its centroid.
    """

    places: np.ndarray
    margins: np.ndarray
    radius: float

    @classmethod
    def known(cls, positions: np.ndarray, radius: float = 0.0) -> "Course":
        return cls(positions, np.zeros(positions.shape[:2]), radius)

    def envelope(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Return each centroid's trajectory midpoint, its maximum deviation, and the radius."""
        midpoints = (self.places[0] + self.places[-1]) / 2
        deviations = np.linalg.norm(self.places - midpoints, axis=2) + self.margins
        return midpoints, deviations.max(axis=0), self.radius


class TrajectorySummary(NamedTuple):
    """Per-iteration deltas to cluster totals (``flows``), excluding deferred points (``held``)."""

    flows: np.ndarray
    held: np.ndarray
    measured: int


class Descent(NamedTuple):
    """State of a k-means run between data passes.

    Attributes:
        trail: Recent centroid history, oldest first. The next iteration uses the last entry.
        totals: Cluster totals from the last iteration.
        squares: Sum of the points' squared norms.
        horizon: Number of iterations to forecast beyond the next one.
        caution: Safety factor applied to the estimated forecast error to get the margins.
    """

    trail: np.ndarray
    totals: np.ndarray
    squares: float
    max_rounds: int
    rounds: int = 0
    measured: int = 0
    horizon: int = 1
    caution: float = 1.5
    finished: bool = False

    @classmethod
    def starting_at(
        cls, centroids: np.ndarray, sum_squares: float, max_rounds: int
    ) -> "Descent":
        k, dim = centroids.shape
        return cls(
            centroids[None].astype(float),
            np.zeros((k, dim + 1)),
            sum_squares,
            max_rounds,
        )

    def course(self, max_deferred: int) -> Course:
        """Forecast the trajectory as far as a budget of about ``max_deferred`` points allows."""
        if not self.rounds:
            return Course.known(self.trail)
        sizes = self.totals[:, -1]
        n_points = self.totals[:, -1].sum()
        radius = math.sqrt(lloyd.cost(self.squares, sizes, self.trail[-1]) / n_points)
        shifts = np.linalg.norm(self.trail[-1] - self.trail[-2], axis=1)
        if sizes @ shifts >= _FAST_THRESHOLD * radius * n_points:
            return Course.known(self.trail[-1:])
        known = Course.known(self.trail[-2:], radius)
        horizon = min(self.horizon, self.max_rounds - self.rounds - 1)
        if len(self.trail) < _ORDER + 2 or horizon < 1:
            return known
        positions, errors = _forecast_centroids(self.trail, horizon)
        # Errors propagate between centroids and are at least the shift caused by a single point.
        errors = (errors + sizes @ errors / n_points) / 2 + radius / np.where(
            sizes, sizes, n_points
        )
        margins = np.outer(
            self.caution * np.arange(1, horizon + 1) ** _ERROR_GROWTH, errors
        )
        within_budget = _DENSITY * (margins @ sizes) <= max_deferred * radius
        positions = np.vstack([known.places, positions[within_budget]])
        return Course(
            positions, np.vstack([known.margins, margins[within_budget]]), radius
        )

    def advanced(
        self, trajectory: Course, summary: TrajectorySummary, max_deferred: int
    ) -> "Descent":
        """Run the iterations covered by a full-pass summary while centroids stay within margins."""
        deferred = Screen.of(summary.held)
        history = list(self.trail)
        n_covered = len(summary.flows)
        totals = self.totals if len(trajectory.places) > 1 else 0
        (labels,) = assign_exact_labels(deferred, trajectory.places[:1])
        n_iter, error_ratio, finished = 0, 0.0, False
        while n_iter < n_covered and error_ratio <= 1 and not finished:
            centroids, old_labels = history[-1], labels
            (labels,) = assign_exact_labels(deferred, centroids[None])
            changed = np.flatnonzero(labels != old_labels)
            delta = flows(
                deferred.points[changed],
                old_labels[changed],
                labels[changed],
                len(centroids),
            )
            totals = totals + (summary.flows[n_iter] + delta)
            n_iter = n_iter + 1
            history.append(lloyd.cluster_means(totals, centroids))
            converged = lloyd.has_converged(
                self.squares, totals[:, -1], centroids, history[-1]
            )
            finished = converged or self.rounds + n_iter >= self.max_rounds
            if n_iter < n_covered:
                errors = np.linalg.norm(
                    history[-1] - trajectory.places[n_iter + 1], axis=1
                )
                error_ratio = np.max(
                    errors / trajectory.margins[n_iter + 1], initial=error_ratio
                )
        # The number of deferred points grows slightly faster than the number of iterations covered.
        lookahead = n_covered * np.clip(
            (0.8 * max_deferred / max(1, len(labels))) ** 0.6, 1, 2
        )
        if error_ratio > 1:
            lookahead = min(lookahead, max(2 * n_iter, 2 * n_covered / 3))
        return self._replace(
            trail=np.array(history[-_MEMORY:]),
            totals=totals,
            rounds=self.rounds + n_iter,
            measured=self.measured + summary.measured + (n_iter + 1) * len(labels),
            horizon=min(_MAX_HORIZON, max(1, math.ceil(lookahead) - 1)),
            caution=self.caution
            * float(np.clip(1.5 * error_ratio, 0.8, 1.5) if error_ratio else 1),
            finished=finished,
        )


def summarize_trajectories(
    points: np.ndarray, trajectories: Mapping[int, Course], max_deferred: int
) -> Iterator[tuple[int, TrajectorySummary]]:
    """Summarize each run's trajectory as far as a budget of ``max_deferred`` points allows."""
    screen = Screen.of(points)
    run_groups = {}
    column_major = points
    for run_id, trajectory in trajectories.items():
        run_groups.setdefault(
            (trajectory.places.shape[1], len(trajectory.places) == 1), []
        ).append(run_id)
    for (k, full_recompute), run_ids in run_groups.items():
        if full_recompute:
            labels = assign_exact_labels(
                screen, np.vstack([trajectories[run_id].places for run_id in run_ids])
            )
            column_major = np.asfortranarray(column_major)
            for run_id, totals in zip(
                run_ids, cluster_totals_by_set(column_major, labels, k)
            ):
                yield run_id, TrajectorySummary(totals[None], points[:0], len(points))
        else:
            envelopes = zip(*(trajectories[run_id].envelope() for run_id in run_ids))
            _, is_ambiguous = assign_approximate_labels(
                screen.coarse, *map(np.array, envelopes)
            )
            for run_id, mask in zip(run_ids, is_ambiguous):
                yield run_id, _summarize_trajectory(
                    screen, np.flatnonzero(mask), trajectories[run_id], max_deferred
                )


def joint_flows(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Sum the cluster deltas of two point sets over the iterations that both cover."""
    return first[: len(second)] + second[: len(first)]


def _summarize_trajectory(
    screen: Screen, rows: np.ndarray, trajectory: Course, max_deferred: int
) -> TrajectorySummary:
    """Summarize one trajectory, given that only the points in ``rows`` can change label."""
    (n_steps, k, dim), coarse_points = trajectory.places.shape, screen.coarse.take(
        rows, axis=0
    )
    radii = np.full(n_steps, trajectory.radius)
    labels, is_ambiguous = assign_approximate_labels(
        coarse_points, trajectory.places, trajectory.margins, radii
    )
    for step in (0, 1):
        if len(near_ties := np.flatnonzero(is_ambiguous[step])):
            labels[step, near_ties] = nearest(
                screen.points[rows[near_ties]], trajectory.places[step]
            )
    deferred, n_covered = np.zeros(len(rows), bool), 1
    while (
        n_covered + 1 < n_steps
        and np.count_nonzero(expanded := deferred | is_ambiguous[n_covered + 1])
        <= max_deferred
    ):
        deferred, n_covered = expanded, n_covered + 1
    old_labels = labels[:n_covered]
    new_labels = labels[1 : n_covered + 1]
    changes = np.flatnonzero((old_labels != new_labels) & ~deferred)
    iterations, changed = np.divmod(changes, max(1, len(rows)))
    changed_points = screen.points.take(rows[changed], axis=0)
    offsets = iterations * k
    deltas = flows(
        changed_points,
        offsets + old_labels.take(changes),
        offsets + new_labels.take(changes),
        n_covered * k,
    )
    deferred = screen.points.take(rows[deferred], axis=0)
    n_evaluated = len(screen.points) + labels.size
    return TrajectorySummary(
        deltas.reshape(n_covered, k, dim + 1), deferred, n_evaluated
    )


def _forecast_centroids(
    history: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an autoregressive forecast of centroid positions and each centroid's last residual."""
    shifts = np.diff(history, axis=0).reshape(len(history) - 1, -1)
    lagged = np.column_stack(
        [shifts[lag : lag - _ORDER].ravel() for lag in range(_ORDER)]
    )
    weights = np.linalg.lstsq(lagged, shifts[_ORDER:].ravel())[0]
    residuals = (shifts[-1] - weights @ shifts[-_ORDER - 1 : -1]).reshape(
        history.shape[1:]
    )
    max_shift, shifts = 4 * np.abs(shifts[-1]).max(), list(shifts)
    for _ in range(horizon):
        shifts.append(np.clip(weights @ shifts[-_ORDER:], -max_shift, max_shift))
    positions = history[-1] + np.cumsum(shifts[-horizon:], axis=0).reshape(
        horizon, *history.shape[1:]
    )
    return positions, np.linalg.norm(residuals, axis=1)
