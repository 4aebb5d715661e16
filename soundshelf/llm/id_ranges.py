"""Range partitioning by document id, for operations that depend on id order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundshelf.runtime import input_bytes, shuffle_tasks, task_count

# Cap on the target number of ranges. Past it, each range gets larger instead.
MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 32
_INPUT_BYTES_PER_RANGE = 64 * 2**20
_INT64_MIN = np.iinfo(np.int64).min


def compute_range_upper_bounds(docs: DataFrame, n_ranges: int) -> np.ndarray:
    """Return ascending, inclusive ``doc_id`` upper bounds for about ``n_ranges`` balanced ranges.

    Unlike Spark's range partitioning, this reads only the id column and is deterministic.
    """
    count, max_id = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    fraction = min(n_ranges, MAX_RANGES) * _SAMPLES_PER_RANGE / max(count, 1)
    sample = (
        docs.select("doc_id")
        .dropna()
        .filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
    )
    sorted_ids = np.sort(sample.distinct().toArrow()["doc_id"].to_numpy())
    return np.unique(
        np.append(sorted_ids[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], max_id or 0)
    )


def assign_ranges(ids: pa.Array, upper_bounds: np.ndarray) -> np.ndarray:
    """Return the range index of each id. Null ids are assigned to the first range."""
    return np.searchsorted(upper_bounds, ids.fill_null(_INT64_MIN).to_numpy()).astype(
        np.int32
    )


def partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition ``doc_id`` and ``text`` once, so :func:`cyclic_lead` is partition-local.

    Each partition also gets a copy of the rows at the previous range's upper bound, flagged as
    ``borrowed``. The first partition wraps around to the maximum id. Keep ``part`` and ``tie``
    until the end, then drop the borrowed rows. Null text becomes an empty string, and other
    columns are dropped.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    sort_keys = texts.select(F.coalesce("doc_id", F.lit(_INT64_MIN)).alias("doc_id"))
    tasks_by_size = task_count(spark, input_bytes(texts) or 0, _INPUT_BYTES_PER_RANGE)
    bounds = compute_range_upper_bounds(
        sort_keys, max(tasks_by_size, shuffle_tasks(spark))
    )

    @F.arrow_udf("struct<part: int, is_top: boolean>")
    def lookup_range(ids: pa.Array) -> pa.Array:
        columns = assign_ranges(ids, bounds), pc.is_in(
            ids.fill_null(_INT64_MIN), pa.array(bounds)
        )
        return pa.StructArray.from_arrays(columns, ["part", "is_top"])

    with_range = texts.select(
        "*", F.xxhash64("text").alias("tie"), lookup_range("doc_id").alias("place")
    )
    overlap_flag = F.explode(F.sequence(F.lit(0), F.col("place.is_top").cast("int")))
    partition_id = (F.col("place.part") + F.col("borrowed")) % len(bounds)
    with_overlap = (
        with_range.withColumn("borrowed", overlap_flag)
        .withColumn("part", partition_id)
        .drop("place")
    )
    return with_overlap.repartitionById(len(bounds), "part")


def cyclic_lead(column: Column | str) -> Column:
    """Return the next row's value by descending id, for rows from :func:`partition_with_overlap`.

    The last row wraps around to the first. Null ids sort last, and ties on id are broken by a hash
    of the text.
    """
    window = Window.partitionBy("part").orderBy("borrowed", F.desc("doc_id"), "tie")
    return F.lead(column).over(window)
