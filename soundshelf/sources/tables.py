"""Read input tables and write plain Parquet output."""

import hashlib
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import quoted
from soundshelf.runtime import core_count, input_bytes
from soundshelf.schema import column_type
from soundshelf.sources import files
from soundshelf.sources.csv_files import resolve_csv_schema, read_csv

# Typical size of a Parquet row group, the smallest unit of a file that a task can read.
SPLIT_BYTES = 128 * 2**20


def resolve_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return a table's file or directory path, preferring ``<name>.parquet`` to ``<name>.csv``."""
    stem = f"{str(input_dir).rstrip('/')}/{name}"
    for path in (f"{stem}.parquet", f"{stem}.csv"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"there is neither {stem}.parquet nor {stem}.csv")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table. For CSV, types are inferred only for unknown columns."""
    path = resolve_table_path(spark, input_dir, name)
    if path.endswith(".csv"):
        return read_csv(
            spark, path, resolve_csv_schema(spark, path, partial(column_type, name))
        )
    return spark.read.parquet(path)


def fingerprint(df: DataFrame, *settings: object) -> str:
    """Return a short hash of the data and ``settings``, used as a cache key for saved results.

    The hash takes one scan and is independent of row order and storage location.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64("*", *(F.col(quoted(name)).isNull() for name in df.columns))
    checksum = df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()
    return hashlib.sha256(repr((df.dtypes, *checksum, *settings)).encode()).hexdigest()[
        :16
    ]


def row_position(df: DataFrame) -> Column:
    """Return a row index for a source scan, stable across retries and distinct for duplicates."""
    try:
        has_index = "row_index" in df.select("_metadata.*").columns
    except AnalysisException:
        # A CSV file that is read in splits has no metadata column.
        has_index = False
    return (
        F.col("_metadata.row_index") if has_index else F.monotonically_increasing_id()
    )


def repartition_if_small(df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Repartition a small table with few files to parallelize CPU-heavy work.

    A table with at least one file or split per core is returned unchanged, avoiding a shuffle.
    """
    if has_enough_splits(df, split_bytes):
        return df
    return df.repartition(core_count(df.sparkSession))


def has_enough_splits(df: DataFrame, split_bytes: int = SPLIT_BYTES) -> bool:
    """Return whether ``df`` has at least one input file or split per core."""
    cores = core_count(df.sparkSession)
    return (input_bytes(df) or 0) >= cores * split_bytes or len(
        df.inputFiles()
    ) >= cores


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and return a DataFrame that reads it back."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
