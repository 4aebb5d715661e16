"""Helpers for streaming input tables and writing the results with exactly-once semantics."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from soundshelf.kernels.arrays import sort_and_deduplicate
from soundshelf.runtime import create_small_df
from soundshelf.sources import files
from soundshelf.sources.tables import read_table, resolve_table_path

BYTES_PER_BATCH = 64 * 2**30
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a file stream, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(read_table(spark, input_dir, table_name).schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob matching a file or directory.
    escaped_path = re.sub(
        r"([*?\[\]{}\\])", r"\\\1", resolve_table_path(spark, input_dir, table_name)
    )
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late a duplicate arrives.

    No watermark is set, as it would drop late rows and let late duplicates through. The state holds
    only the keys, stored on disk by RocksDB. Streaming deduplication has no map-side step, so each
    Arrow batch is deduplicated before the shuffle to stop a hot key overloading one state store.
    """
    pre_deduped_df = stream.mapInArrow(
        lambda batches: (sort_and_deduplicate(b, key) for b in batches), stream.schema
    )
    return pre_deduped_df.dropDuplicates([key])


def read_song_updates(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream ``song_updates``, excluding withdrawals and deduplicating by ``update_id``."""
    updates = read_stream(spark, input_dir, "song_updates", files_per_batch)
    return deduplicate_stream(
        updates.filter(~F.col("withdrawn")).drop("name", "artists"), "update_id"
    )


def utc_date(df: DataFrame, col_name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(col_name) / 86_400).cast("int")
        )
    return F.col(col_name).cast("date")


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Process all available data, checkpointing to ``<output_dir>/progress``."""
    provider_unset = spark.conf.get(_STATE_STORE, None) is None
    if provider_unset:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        writer = writer.option("checkpointLocation", f"{output_dir}/progress")
        query = writer.trigger(availableNow=True).start()
    finally:
        if provider_unset:
            spark.conf.unset(_STATE_STORE)
    query.awaitTermination()


def append_stream_to_table(
    stream: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    """Append a stream to ``table_name`` using Spark's file sink, and return the table."""
    spark = stream.sparkSession
    path = f"{output_dir}/{table_name}"
    run_available_now(
        spark, stream.writeStream.format("parquet").option("path", path), output_dir
    )
    return spark.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    mode: str = "append",
) -> None:
    """Pass each micro-batch and its batch ID to ``process_batch``, which must be idempotent."""
    run_available_now(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        output_dir,
    )


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID. A batch replayed on restart overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: str

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting its partition."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._load(self.path).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        return self._load(f"{self.path}/batch={batch_id}")

    def read_last(self) -> DataFrame:
        """Read the batch with the highest ID."""
        batch_ids = files.list_partition_values(self.spark, self.path, "batch")
        return self.read_batch(max(batch_ids, default=0))

    def _load(self, path: str) -> DataFrame:
        if not files.exists(self.spark, path):
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)
