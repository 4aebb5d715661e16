"""Lloyd's k-means for many random starts and many values of k at once.

MLlib fits one start at a time and scans the data once per iteration, so ten starts for each k from
2 to 20 would take tens of thousands of scans. Three optimizations reduce that cost:

* Each scan is shared by all runs that are still active.
* A scan aggregates the points that clearly belong to one centre, and retains a bounded number of
  boundary points. Until the centres have moved far enough to reassign an aggregated point,
  iterating on the boundary points alone is exactly equivalent to iterating on all points. See
  Jin, Goswami and Agrawal, "Fast and exact out-of-core and distributed k-means" (2006). A scan
  uses slightly extrapolated centres, and retains no points while they move too fast to benefit.
* Each point's label and a bound on its margin are cached with it and reused across scans. A scan
  recomputes distances only for points whose bound the centres' movement has invalidated. The bounds
  are refreshed once that has cost as much as a full recomputation. Distances are computed in single
  precision, except where rounding could change a label.

As the data grows, that bounded number of points tolerates less centre movement, until each
iteration needs a scan. Large fits therefore follow a forecast trajectory of the centres instead
(see ``kernels.courses``). The retained points then only need to cover the forecast error, which
shrinks as points are added, and nothing is stored per point and run. Both strategies produce the
same iterations.

Every start is sampled from all points, and every iteration accounts for all points. Only centres
are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from soundshelf.kernels import lloyd
from soundshelf.kernels.arrays import coalesce_batches, squared_norms, to_matrix
from soundshelf.kernels.courses import (
    Course,
    Descent,
    TrajectorySummary,
    joint_flows,
    summarize_trajectories,
)
from soundshelf.kernels.leads import Bounds, Measured, Screen, max_margin_decreases
from soundshelf.operators.sampling import DEFAULT_SEED, draw_ordered_samples
from soundshelf.runtime import (
    core_count,
    eager_shuffle_cleanup,
    materialize,
    materialize_with_count,
    materialized_meanwhile,
    session_setting,
)

DEFAULT_K = 10
# Maximum boundary points that one scan retains: per run, and across all runs.
BORDERLINE_PER_RUN = 100_000
BORDERLINE_PER_SCAN = 1_500_000
# Each scan task emits one row per run, so this bounds the rows that a run has to aggregate.
MAX_SCAN_TASKS = 20_000
# Refreshing bounds takes a separate job, which costs about as much as distances for this many points.
JOB_POINTS = 5_000_000
# A fit uses forecast trajectories when its point count times its run count reaches this threshold.
FORECAST_FROM = 4_000_000
# Approximate limit on the points that a trajectory scan retains per run.
HELD_PER_RUN = 400_000
_BLOCK_ROWS = 16_384
# For trajectory scans: the maximum points per task, and the number of blocks processed at a time.
_TASK_ROWS, _BLOCKS_AT_ONCE = 4_000_000, 6
# Send blocks to Python one at a time. Larger batches need copies that do not fit the CPU caches.
_BLOCKWISE = "spark.sql.execution.arrow.maxBytesPerBatch", 2**20
# At a run's current step size: the maximum iterations that one scan covers, and extrapolates by.
_HORIZON, _AHEAD = 16, 6
# The fraction of a margin that extrapolation may use, since the margin is only an estimate.
_TRUSTED = 0.8

PLACE_TYPE = "struct<label: int, distance: double>"
_FIGURES = "run int, totals binary, affordable double, measured long"
_TALLY = f"{_FIGURES}, borderline binary, safe_lead double"
_PROGRESS = f"{_FIGURES}, anchors binary, rounds int, finished boolean"
_PASSAGE = "run int, flows binary, held binary, measured long"
_DESCENT = (
    "run long, trail binary, totals binary, rounds long, measured long, horizon long, "
    "caution double, finished boolean"
)
_COUNTERS = "rounds", "measured", "horizon", "caution", "finished"


class KMeansSettings(NamedTuple):
    """Settings for a k-means fit.

    Attributes:
        starts: Random starts for each k; the one with the lowest cost on all points is selected.
        max_rounds: Maximum iterations per start. A run stops earlier once no label changes.
        seed: Random seed for the starts, which do not depend on row order or partitioning.
    """

    starts: int = 10
    max_rounds: int = 300
    seed: int = DEFAULT_SEED


@dataclass(frozen=True, eq=False)
class Clustering:
    """The result of a k-means run. Each point is labelled by the nearest of ``anchors``.

    ``centres`` are the means of the resulting clusters; they equal the anchors at convergence.
    ``cost`` is the within-cluster sum of squared distances. ``measured`` counts how many times a
    point's distances were computed; standard Lloyd iterations compute them for every point.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    cost: float
    rounds: int
    measured: int

    def assign(
        self, vector: Column | str, labels: Sequence[int] | None = None
    ) -> Column:
        """Return a point's ``label`` and ``distance`` to its centre; see :func:`nearest_centre`."""
        return nearest_centre(vector, self.centres, labels, self.anchors)


def nearest_centre(
    vector: Column | str,
    centres: np.ndarray,
    labels: Sequence[int] | None = None,
    anchors: np.ndarray | None = None,
) -> Column:
    """Return a struct of the nearest centre's ``label`` and the ``distance`` to it.

    Ties go to the first centre. Labels start at 1 unless given. If ``anchors`` is given, points are
    assigned by nearest anchor, and the distance is to the corresponding centre.
    """
    label_values = np.array(
        range(1, len(centres) + 1) if labels is None else labels, np.int32
    )
    assignment_centres = centres if anchors is None else anchors

    @F.arrow_udf(PLACE_TYPE)
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors, centres.shape[1])
        nearest = np.array(
            [squared_norms(points - anchor) for anchor in assignment_centres]
        ).argmin(axis=0)
        distance = np.sqrt(squared_norms(points - centres[nearest]))
        return pa.StructArray.from_arrays(
            [label_values[nearest], distance], ["label", "distance"]
        )

    return assign_cluster(vector)


def fit_kmeans(
    points: DataFrame, k: int, settings: KMeansSettings = KMeansSettings()
) -> Clustering:
    """Cluster rows with a unique ``id`` and a centred ``vector``, such as z-scores."""
    return PointBlocks(points).best_of_starts(k, settings)


class _RunState(NamedTuple):
    """A run's state between scans. Its last iteration moved from ``previous`` to ``centres``."""

    previous: np.ndarray
    centres: np.ndarray
    rounds: int = 0
    measured: int = 0
    affordable: float = 0.0
    aims_ahead: bool = True

    def aim(self) -> tuple[np.ndarray, float]:
        """Return the next scan's target centres, and the margin below which it retains points."""
        step_size = max_margin_decreases(self.previous, self.centres).max()
        if not 0 < _TRUSTED * step_size < self.affordable:
            return self.centres, 0.0
        margin = min(self.affordable, _HORIZON * step_size)
        lookahead = self.aims_ahead * min(_AHEAD, _TRUSTED * margin / step_size)
        return self.centres + lookahead * (self.centres - self.previous), margin


class PointBlocks:
    """Vectors checkpointed as dense blocks for reuse across fits."""

    def __init__(self, points: DataFrame):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, _BLOCK_ROWS):
                block = to_matrix(chunk["vector"])
                row = [block.tobytes(), len(block), squared_norms(block).sum()]
                yield pa.record_batch(
                    [[value] for value in row], ["block", "rows", "squares"]
                )

        self.rows = points.select("id", "vector")
        self.spark = points.sparkSession
        blocks = points.select("vector").mapInArrow(
            serialize_blocks, "block binary, rows long, squares double"
        )
        blocks = materialize(blocks)
        totals = blocks.agg(F.count("*"), F.sum("rows"), F.sum("squares")).first()
        self.n_blocks, self.count, self.squares = (total or 0 for total in totals)
        self.blocks = blocks.select("block").coalesce(MAX_SCAN_TASKS)
        self._best: dict[KMeansSettings, dict[int, Clustering]] = {}

    def best_of_starts(self, k: int, settings: KMeansSettings) -> Clustering:
        """Return the best fit for ``k`` over the random starts, reusing any cached sweep result."""
        return self._best.get(settings, {}).get(k) or next(self.sweep([k], settings))[k]

    def best_by_seed(
        self, k: int, seeds: Sequence[int], settings: KMeansSettings = KMeansSettings()
    ) -> list[Clustering]:
        """Return the :meth:`best_of_starts` result for each of ``seeds``, using shared scans."""
        starts_by_seed = (
            self.random_starts([k], settings._replace(seed=seed)) for seed in seeds
        )
        results: list[list[Clustering]] = [[] for _ in seeds]
        for clusterings in self._iterate(
            [start for seed_starts in starts_by_seed for start in seed_starts], settings
        ):
            for run_id, clustering in clusterings.items():
                results[run_id // settings.starts].append(clustering)
        return [
            _sort_by_centre(min(runs, key=_clustering_sort_key)) for runs in results
        ]

    def sweep(
        self, ks: Sequence[int], settings: KMeansSettings
    ) -> Iterator[dict[int, Clustering]]:
        """Fit every k in shared scans, yielding the best clusterings by k as they complete.

        Runs with no empty clusters are preferred. Clusters are sorted by their centres.
        """
        results: dict[int, list[Clustering]] = {k: [] for k in ks}
        starts = self.random_starts(list(results), settings)
        for clusterings in self._iterate(starts, settings):
            for clustering in clusterings.values():
                results[len(clustering.centres)].append(clustering)
            completed_ks = [
                k for k, runs in results.items() if len(runs) == settings.starts
            ]
            if completed_ks:
                best = {
                    k: _sort_by_centre(min(results.pop(k), key=_clustering_sort_key))
                    for k in completed_ks
                }
                self._best.setdefault(settings, {}).update(best)
                yield best

    def refine(self, centres: np.ndarray, settings: KMeansSettings) -> Clustering:
        """Run Lloyd iterations from the given centres, preserving their order."""
        return next(
            results[0] for results in self._iterate([centres], settings) if results
        )

    def random_starts(
        self, ks: Sequence[int], settings: KMeansSettings
    ) -> list[np.ndarray]:
        """Sample k distinct initial centres from all points, independently for each start and k.

        Only samples with too many duplicates are redrawn from the deduplicated vectors.
        """
        if min(ks) < 1 or settings.starts < 1 or settings.max_rounds < 1:
            raise ValueError("k, starts and max_rounds must be at least 1")
        # Draw ids are negative to avoid colliding with the samples used to score the clusterings.
        k_by_draw = {
            -(k * settings.starts + n): k for n in range(settings.starts) for k in ks
        }
        starts = _sample_distinct_vectors(
            self.rows, self.count, k_by_draw, settings.seed
        )
        if incomplete := {
            draw: k for draw, k in k_by_draw.items() if len(starts[draw]) < k
        }:
            deduplicated = self.rows.groupBy("vector").agg(F.min("id").alias("id"))
            deduplicated, count = materialize_with_count(deduplicated)
            if count < max(ks):
                raise ValueError(
                    f"cannot form {max(ks)} clusters from {count} distinct points"
                )
            starts |= _sample_distinct_vectors(
                deduplicated, count, incomplete, settings.seed
            )
        return list(starts.values())

    def _iterate(
        self, starts: Sequence[np.ndarray], settings: KMeansSettings
    ) -> Iterator[dict[int, Clustering]]:
        """Scan until all runs finish, yielding newly finished results by run id after each scan."""
        if self.count * len(starts) >= FORECAST_FROM:
            return self._along_forecasts(starts, settings)
        return self._within_bounds(starts, settings)

    def _along_forecasts(
        self, starts: Sequence[np.ndarray], settings: KMeansSettings
    ) -> Iterator[dict[int, Clustering]]:
        initial_runs = (
            Descent.starting_at(start, self.squares, settings.max_rounds)
            for start in starts
        )
        runs = dict(enumerate(initial_runs))
        n_cores = core_count(self.spark)
        # Every scan waits for its slowest task, so each core gets an equal share of the blocks.
        n_tasks = min(
            n_cores * math.ceil(self.count / (n_cores * _TASK_ROWS)), MAX_SCAN_TASKS
        )
        with (
            session_setting(self.spark, *_BLOCKWISE),
            eager_shuffle_cleanup(self.spark),
            materialized_meanwhile(self._dealt(min(n_tasks, self.n_blocks))) as blocks,
        ):
            while runs:
                max_retained = self._held_budget(len(runs))
                trajectories = {
                    run_id: run.course(max_retained) for run_id, run in runs.items()
                }
                summaries = _scan_trajectories(
                    blocks, trajectories, max_retained / self.count
                )
                for row in _advance_along_trajectories(
                    summaries, runs, trajectories, max_retained
                ).collect():
                    runs[row.run] = _restore_run(row, runs[row.run])
                finished_ids = [run_id for run_id, run in runs.items() if run.finished]
                yield {
                    run_id: _to_clustering(runs.pop(run_id)) for run_id in finished_ids
                }

    def _dealt(self, n_tasks: int) -> DataFrame:
        """Repartition the blocks round-robin into ``n_tasks`` partitions."""
        blocks = self.blocks.withColumn("part", F.spark_partition_id())
        counts = np.zeros(MAX_SCAN_TASKS, int)
        for partition_id, count in blocks.groupBy("part").count().collect():
            counts[partition_id] = count
        end_offsets = F.lit(np.trim_zeros(counts, "b").cumsum().tolist())
        # The lower 33 bits of this id are the row number within the partition.
        block_index = (
            F.get(end_offsets, "part") - F.monotonically_increasing_id() % 2**33
        )
        blocks = blocks.withColumn("task", (block_index % n_tasks).cast("int"))
        return blocks.repartitionById(n_tasks, "task").select("block")

    def _held_budget(self, n_runs: int) -> int:
        """Return how many points each run may retain, capping the total at a large scan's input."""
        per_run_share = max(BORDERLINE_PER_SCAN, self.count) // max(n_runs, 25)
        return min(HELD_PER_RUN, per_run_share, self.count // 4)

    def _within_bounds(
        self, starts: Sequence[np.ndarray], settings: KMeansSettings
    ) -> Iterator[dict[int, Clustering]]:
        runs = {
            run_id: _RunState(centres, centres) for run_id, centres in enumerate(starts)
        }
        while runs:
            reference_centres = {run_id: run.centres for run_id, run in runs.items()}
            runs = {
                run_id: run._replace(measured=run.measured + self.count)
                for run_id, run in runs.items()
            }
            with (
                session_setting(self.spark, *_BLOCKWISE),
                materialized_meanwhile(
                    _with_bounds(self.blocks, reference_centres)
                ) as blocks,
            ):
                n_recomputed = 0
                while runs and n_recomputed < self.count * len(runs) + JOB_POINTS:
                    max_retained = self._borderline_budget(len(runs))
                    partial_aggregates = _compute_partial_aggregates(
                        blocks, reference_centres, runs, max_retained // self.n_blocks
                    )
                    progress = sorted(
                        _advance_runs(
                            partial_aggregates, self.squares, runs, settings
                        ).collect()
                    )
                    n_recomputed += sum(
                        max(0, row.measured - max_retained) for row in progress
                    )
                    yield {
                        row.run: result
                        for row in progress
                        if (result := self._record(row, runs))
                    }

    def _borderline_budget(self, n_runs: int) -> int:
        return min(BORDERLINE_PER_RUN, BORDERLINE_PER_SCAN // n_runs, self.count // 4)

    def _record(self, row: Row, runs: dict[int, _RunState]) -> Clustering | None:
        """Update a run's state in ``runs``. If it has finished, remove it and return its result."""
        run = runs.pop(row.run)
        run = run._replace(
            measured=run.measured + row.measured, affordable=row.affordable
        )
        anchors, totals = (
            _unpack(data, len(run.centres)) for data in (row.anchors, row.totals)
        )
        centres = lloyd.cluster_means(totals, anchors)
        sizes = totals[:, -1]
        if row.finished:
            cost = lloyd.cost(self.squares, sizes, centres)
            return Clustering(anchors, centres, sizes, cost, row.rounds, run.measured)
        if row.rounds > run.rounds:
            runs[row.run] = run._replace(
                previous=anchors, centres=centres, rounds=row.rounds
            )
        else:
            runs[row.run] = run._replace(aims_ahead=False)
        return None


def _sample_distinct_vectors(
    rows: DataFrame, count: int, k_by_draw: dict[int, int], seed: int
) -> dict[int, np.ndarray]:
    """For each draw, return up to the first k distinct vectors among 2k random rows."""
    samples = draw_ordered_samples(
        rows, 2 * max(k_by_draw.values()), list(k_by_draw), count, seed
    )
    vectors = {draw: {} for draw in k_by_draw}
    for draw, rank, vector in sorted(
        samples.select("draw", "rank", "vector").collect()
    ):
        if rank <= 2 * k_by_draw[draw]:
            vectors[draw].setdefault(tuple(vector))
    return {draw: np.array(list(vectors[draw])[:k]) for draw, k in k_by_draw.items()}


def _with_bounds(blocks: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add a ``bounds`` array to each block, with one entry per run in the order of ``centres``."""
    width = next(iter(centres.values())).shape[1]

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block.as_py() for batch in batches for block in batch["block"]):
            screen = _build_screen(block, width)
            bounds = [
                Bounds.of(screen, run_centres).to_bytes()
                for run_centres in centres.values()
            ]
            yield pa.record_batch({"block": [block], "bounds": [bounds]})

    return blocks.mapInArrow(compute_bounds, "block binary, bounds array<binary>")


def _compute_partial_aggregates(
    blocks: DataFrame,
    reference_centres: dict[int, np.ndarray],
    runs: dict[int, _RunState],
    quota: int,
) -> DataFrame:
    """Scan the blocks once, emitting one row of partial aggregates per run and task."""
    width = next(iter(runs.values())).centres.shape[1]
    targets = {run_id: run.aim() for run_id, run in runs.items()}
    margin_decreases = {
        run_id: max_margin_decreases(reference_centres[run_id], targets[run_id][0])
        for run_id in runs
    }
    bounds_index = {run_id: index for index, run_id in enumerate(reference_centres)}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(targets, 0.0)
        boundary_points = {run_id: [] for run_id in targets}
        margin_budget = dict.fromkeys(targets, np.inf)
        safe_margin = dict.fromkeys(targets, np.inf)
        n_evaluated, row = dict.fromkeys(targets, 0), None
        for row in (row for batch in batches for row in batch.to_struct_array()):
            screen = _build_screen(row["block"].as_buffer(), width)
            stored_bounds = row["bounds"].values
            n_points = len(screen.points)
            for run_id, (target, margin) in targets.items():
                bounds = Bounds.from_bytes(
                    stored_bounds[bounds_index[run_id]].as_py(), n_points, *target.shape
                )
                summary = bounds.tally(
                    screen, target, margin_decreases[run_id], margin, quota
                )
                totals[run_id] += summary.totals
                margin_budget[run_id] = min(margin_budget[run_id], summary.affordable)
                n_evaluated[run_id] += summary.measured
                boundary_points[run_id].append(summary.borderline.to_bytes())
                safe_margin[run_id] = min(safe_margin[run_id], summary.safe_lead)
        if row is not None:
            yield pa.record_batch(
                {
                    "run": pa.array(list(targets), pa.int32()),
                    "totals": [sums.tobytes() for sums in totals.values()],
                    "affordable": list(margin_budget.values()),
                    "measured": list(n_evaluated.values()),
                    "borderline": list(map(b"".join, boundary_points.values())),
                    "safe_lead": list(safe_margin.values()),
                }
            )

    return blocks.mapInArrow(aggregate_partition, _TALLY)


def _advance_runs(
    partial_aggregates: DataFrame,
    squares: float,
    runs: dict[int, _RunState],
    settings: KMeansSettings,
) -> DataFrame:
    """Merge each run's partial aggregates, and iterate on its boundary points while still exact."""

    def advance_run(partials: pa.Table) -> pa.Table:
        run = runs[partials["run"][0].as_py()]
        target = run.aim()[0]
        safe_margin = partials["safe_lead"].to_numpy().min()
        totals = sum(
            _unpack(part, len(target)) for part in partials["totals"].to_pylist()
        )
        boundary_points = Measured.from_bytes(
            b"".join(partials["borderline"].to_pylist()), target.shape[1]
        )
        anchors = target
        centres = run.centres
        n_iterations = run.rounds
        finished = False
        total_evaluated = partials["measured"].to_numpy().sum()
        while not finished and (
            np.array_equal(target, centres)
            or max_margin_decreases(target, centres).max() < safe_margin
        ):
            delta, n_evaluated = boundary_points.follow(anchors, centres)
            totals = totals + delta
            total_evaluated = total_evaluated + n_evaluated
            anchors = centres
            centres = lloyd.cluster_means(totals, centres)
            n_iterations = n_iterations + 1
            converged = lloyd.has_converged(squares, totals[:, -1], anchors, centres)
            finished = converged or n_iterations >= settings.max_rounds
        return pa.table(
            {
                "run": partials["run"][:1],
                "totals": [totals.tobytes()],
                "affordable": [partials["affordable"].to_numpy().min()],
                "measured": [total_evaluated],
                "anchors": [anchors.tobytes()],
                "rounds": pa.array([n_iterations], pa.int32()),
                "finished": [finished],
            }
        )

    n_tasks = min(len(runs), core_count(partial_aggregates.sparkSession))
    return (
        partial_aggregates.repartitionById(n_tasks, "run")
        .groupBy("run")
        .applyInArrow(advance_run, _PROGRESS)
    )


def _scan_trajectories(
    blocks: DataFrame, trajectories: dict[int, Course], fraction: float
) -> DataFrame:
    """Scan the blocks once, emitting each run's per-task flows and about ``fraction`` of its points."""
    width = next(iter(trajectories.values())).places.shape[2]
    schema = pa.schema(
        {"run": "int32", "flows": "binary", "held": "binary", "measured": "int64"}
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flows = {}
        n_evaluated = dict.fromkeys(trajectories, 0)
        for chunk in coalesce_batches(batches, _BLOCKS_AT_ONCE):
            points = _concat_blocks(chunk["block"], width)
            retained_rows = []
            for run_id, summary in summarize_trajectories(
                points, trajectories, _point_quota(fraction, len(points))
            ):
                flows[run_id] = joint_flows(
                    flows.get(run_id, 0 * summary.flows), summary.flows
                )
                n_evaluated[run_id] += summary.measured
                if len(summary.held):
                    retained_rows.append(
                        {"run": run_id, "held": summary.held.tobytes()}
                    )
            yield pa.RecordBatch.from_pylist(retained_rows, schema)
        flow_rows = [
            {
                "run": run_id,
                "flows": flows[run_id].tobytes(),
                "measured": n_evaluated[run_id],
            }
            for run_id in flows
        ]
        yield pa.RecordBatch.from_pylist(flow_rows, schema)

    return blocks.mapInArrow(scan_partition, _PASSAGE)


def _point_quota(fraction: float, n_points: int) -> int:
    """Return ``fraction`` of ``n_points``, plus headroom for sampling variance.

    The headroom prevents a small block from truncating a trajectory.
    """
    return int(fraction * n_points + 4 * math.sqrt(fraction * n_points) + 4)


def _advance_along_trajectories(
    summaries: DataFrame,
    runs: dict[int, Descent],
    trajectories: dict[int, Course],
    most: int,
) -> DataFrame:
    """Merge each run's trajectory summaries, and advance by as many iterations as they cover."""

    def advance_run(partials: pa.Table) -> pa.Table:
        run_id = partials["run"][0].as_py()
        k, width = runs[run_id].trail.shape[1:]
        flows, retained, n_evaluated = (
            partials[name].drop_null() for name in TrajectorySummary._fields
        )
        flows = (
            np.frombuffer(part.as_py()).reshape(-1, k, width + 1) for part in flows
        )
        retained = _concat_blocks(retained, width)
        n_evaluated = sum(n_evaluated.to_pylist())
        summary = TrajectorySummary(reduce(joint_flows, flows), retained, n_evaluated)
        run = runs[run_id].advanced(trajectories[run_id], summary, most)
        row = {
            "run": run_id,
            "trail": run.trail.tobytes(),
            "totals": run.totals.tobytes(),
        }
        return pa.Table.from_pylist(
            [row | {name: getattr(run, name) for name in _COUNTERS}]
        )

    n_tasks = min(len(runs), core_count(summaries.sparkSession))
    task_id = F.expr(
        f"int(array_position(array({', '.join(map(str, runs))}), run) % {n_tasks})"
    )
    summaries = summaries.withColumn("task", task_id).repartitionById(n_tasks, "task")
    return summaries.groupBy("task", "run").applyInArrow(advance_run, _DESCENT)


def _restore_run(row: Row, run: Descent) -> Descent:
    """Return ``run`` updated from an output row of :func:`_advance_along_trajectories`."""
    centre_history = np.frombuffer(row.trail).reshape(-1, *run.trail.shape[1:])
    counters = {name: row[name] for name in _COUNTERS}
    return run._replace(
        trail=centre_history, totals=_unpack(row.totals, len(run.totals)), **counters
    )


def _to_clustering(run: Descent) -> Clustering:
    (anchors, centres), sizes = run.trail[-2:], run.totals[:, -1]
    cost = lloyd.cost(run.squares, sizes, centres)
    return Clustering(anchors, centres, sizes, cost, run.rounds, run.measured)


def _unpack(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data).reshape(rows, -1)


def _concat_blocks(blocks: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(block.as_buffer() for block in blocks)).reshape(
        -1, width
    )


def _build_screen(block: bytes | pa.Buffer, width: int) -> Screen:
    return Screen.of(np.frombuffer(block).reshape(-1, width))


def _clustering_sort_key(clustering: Clustering) -> tuple[int, float]:
    return np.count_nonzero(clustering.sizes == 0), clustering.cost


def _sort_by_centre(fit: Clustering) -> Clustering:
    order = np.lexsort(fit.centres.T[::-1])
    anchors = fit.anchors[order]
    centres = fit.centres[order]
    sizes = fit.sizes[order]
    return replace(fit, anchors=anchors, centres=centres, sizes=sizes)
