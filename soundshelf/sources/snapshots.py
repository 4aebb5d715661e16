"""Versioned tables and directories that never expose partial data after an interrupted write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from soundshelf.sources import files


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table that writes each snapshot to a new ``<path>/version=<n>`` directory.

    A version becomes visible once it is marked complete, so readers see either the old or the new
    snapshot, and a new version can be computed from the current one. Old versions are never deleted
    here; expire them with a storage retention policy. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def current(self) -> DataFrame | None:
        """Return the latest complete version, or None if there is none."""
        for version in reversed(self._versions()):
            if files.has_marker(self.spark, self._folder(version)):
                return self.spark.read.parquet(self._folder(version))
        return None

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return a DataFrame that reads it back."""
        version_dir = self._folder(max(self._versions(), default=0) + 1)
        df.write.parquet(version_dir, compression="zstd")
        files.mark(self.spark, version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def current_or(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the current version, first publishing ``build()`` if none exists."""
        current_df = self.current()
        return self.publish(build()) if current_df is None else current_df

    def _versions(self) -> list[int]:
        return files.list_partition_values(self.spark, self.path, "version")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


@dataclass(frozen=True)
class StagedDirectory:
    """A directory that is only replaced as a whole, at a stable path that any tool can read.

    New content is staged in ``<path>.versions/version=<n>/new``. Once it is complete, the existing
    content is moved to that version's ``old`` directory for rollback, and the staged content is
    moved to ``path``. Like Spark's own output committer, this requires atomic directory renames.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def current(self) -> str:
        """Return ``path``, or the latest backup if a writer failed between its two renames."""
        if files.exists(self.spark, self.path):
            return self.path
        backups = (
            f"{self._folder(version)}/old" for version in reversed(self._versions())
        )
        return next(
            (backup for backup in backups if files.exists(self.spark, backup)),
            self.path,
        )

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging directory that replaces the content if the block exits without error."""
        version_dir = self._folder(max(self._versions(), default=0) + 1)
        yield f"{version_dir}/new"
        if files.exists(self.spark, self.path):
            files.move_dir(self.spark, self.path, f"{version_dir}/old")
        files.move_dir(self.spark, f"{version_dir}/new", self.path)

    def _versions(self) -> list[int]:
        return files.list_partition_values(
            self.spark, f"{self.path}.versions", "version"
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}.versions/version={version}"
