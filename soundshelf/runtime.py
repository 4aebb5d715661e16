"""Utilities shared by all jobs: checkpoints, output paths, task counts and bounded collects."""

import ctypes
import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from itertools import takewhile
from queue import SimpleQueue
from threading import Event, Lock, get_ident
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Input bytes per merge bucket: about a thousand input splits.
LANE_BYTES = 128 * 2**30
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_saved_settings: dict[tuple[int, str], list[str]] = {}
_settings_lock = Lock()
# Keyed by thread id. A plain dict rather than a thread-local, because `materialize` may be pickled
# by value along with the globals it uses.
_tracked_checkpoints: dict[int, list[str] | None] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="soundshelf-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    active_dir = sc.getCheckpointDir()
    if active_dir is None or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/soundshelf/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if (tracked_paths := _tracked_checkpoints.get(get_ident())) is not None:
        tracked_paths.append(_get_checkpoint_path(checkpointed))
    return checkpointed


def materialize_with_count(
    df: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count rows, weighted by ``weight``, in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        df.observe(observation, F.sum(F.lit(weight)).alias("total"))
    )
    return checkpointed, observation.get["total"] or 0


@contextmanager
def materialized_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the checkpoint when the block exits."""
    checkpointed = materialize(df)
    try:
        yield checkpointed
    finally:
        _remove_checkpoint(df.sparkSession, _get_checkpoint_path(checkpointed))


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session setting for the duration of a block.

    If blocks overlap across threads, the last one to exit restores the original value.
    """
    with _settings_lock:
        previous_values = _saved_settings.setdefault((id(spark), key), [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(key, previous_values.pop())


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when each action ends, not at a later garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP, True)


@contextmanager
def freeing_disk(spark: SparkSession) -> Iterator[None]:
    """Like :func:`eager_shuffle_cleanup`, but also delete this thread's new checkpoints on exit.

    Only collected values and written tables are therefore safe to use after the block.
    """
    outer_paths = _tracked_checkpoints.get(get_ident())
    tracked_paths = _tracked_checkpoints[get_ident()] = []
    try:
        with eager_shuffle_cleanup(spark):
            yield
    finally:
        _tracked_checkpoints[get_ident()] = outer_paths
        for checkpoint in tracked_paths:
            _remove_checkpoint(spark, checkpoint)


def release_freed_memory() -> None:
    """Return the Python worker's freed memory to the operating system. Call from inside a task.

    Workers are reused across tasks, and both Arrow and the C allocator retain freed memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _get_checkpoint_path(checkpointed: DataFrame) -> str:
    return checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()


def _remove_checkpoint(spark: SparkSession, checkpoint: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def shuffle_tasks(spark: SparkSession) -> int:
    """Return a task count for CPU-heavy stages whose small partitions AQE would coalesce."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count that uses every core, with at most ``rows_per_task`` rows per task."""
    return max(core_count(spark), math.ceil(rows / rows_per_task))


def input_bytes(df: DataFrame) -> int | None:
    """Return the total size of ``df``'s input files, or None if it has a non-file source."""
    jvm_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [jvm_leaves.apply(i) for i in range(jvm_leaves.size())]
    if any(leaf.nodeName() != "LogicalRelation" for leaf in leaves):
        return None
    size = sum(leaf.relation().sizeInBytes() for leaf in leaves)
    # A source of unknown size reports Long.MaxValue.
    return size if size < 2**63 - 1 else None


def coalesce_by_size(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Coalesce input splits, without a shuffle, for work that has a high fixed cost per task.

    The task count grows with the input, and never falls below the number of cores.
    """
    size = input_bytes(df)
    return (
        df
        if size is None
        else df.coalesce(task_count(df.sparkSession, size, bytes_per_task))
    )


def merge_bucket_count(df: DataFrame) -> int:
    """Return the bucket count for merging partial aggregates, so no single task merges them all."""
    return 1 + (input_bytes(df) or 0) // LANE_BYTES


def merge_bucket_id(df: DataFrame) -> Column:
    """Return each row's merge bucket as ``_lane``, assigned round-robin by partition id."""
    return (F.spark_partition_id() % merge_bucket_count(df)).alias("_lane")


def collect_bounded(df: DataFrame, most: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``most`` rows."""
    rows = df.take(most + 1)
    if len(rows) > most:
        raise ValueError(f"more than {most:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        # Each thread needs its own copy of the caller's job properties, since Spark writes to them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def prefetch_batches(spark: SparkSession, items: Iterable) -> Iterator[list]:
    """Prefetch ``items`` on a background thread, yielding everything queued so far as a batch."""
    queue = SimpleQueue()
    cancelled = Event()
    sentinel = object()

    def produce() -> None:
        try:
            for item in takewhile(lambda _: not cancelled.is_set(), items):
                queue.put(item)
        finally:
            queue.put(sentinel)

    with ThreadPoolExecutor(max_workers=1) as pool:
        producer = pool.submit(inheritable_thread_target(spark)(produce))
        try:
            batch = []
            while (item := queue.get()) is not sentinel:
                batch.append(item)
                if queue.empty():
                    yield batch
                    batch = []
            if batch:
                yield batch
        finally:
            cancelled.set()
        producer.result()
