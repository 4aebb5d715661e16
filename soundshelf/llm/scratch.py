"""Manage intermediate tables and files in the scratch directory shared by all executors."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from soundshelf.runtime import output_folder
from soundshelf.sources import files

_PARQUET = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
}
_created_tables: ContextVar[list[str] | None] = ContextVar("tables_made", default=None)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new scratch path, fully qualified so that Spark and :func:`open_store` agree on it."""
    return files.qualify_path(spark, output_folder(spark, None, name))


def materialize_to_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table. Unlike a checkpoint, it is compressed and prunable."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.options(**_PARQUET).parquet(path)
    if (table_paths := _created_tables.get()) is not None:
        table_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tidying_up() -> Iterator[None]:
    """On exit, delete the tables created by :func:`materialize_to_table` within this context."""
    table_paths = []
    reset_token = _created_tables.set(table_paths)
    try:
        yield
    finally:
        _created_tables.reset(reset_token)
        for filesystem, path in map(open_store, table_paths):
            filesystem.delete_dir(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize ``df`` with :func:`materialize_to_table` and delete the table on exit."""
    with tidying_up():
        yield materialize_to_table(df, name)


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to a PyArrow filesystem and path, for use inside tasks.

    Qualify it with ``files.qualify_path`` on the driver first, because a path without a scheme is
    treated as local here.
    """
    if urlparse(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
