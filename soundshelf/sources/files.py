"""File system operations missing from Spark's API, using Hadoop to support any storage backend."""

from pyspark.sql import SparkSession

COMPLETE = "COMPLETE"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, using the default file system if it has no scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, key: str) -> list[int]:
    """Return the values ``n`` of the ``<path>/<key>=<n>`` partitions in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        int(name.partition("=")[2]) for name in names if name.startswith(f"{key}=")
    )


def move_dir(spark: SparkSession, folder: str, target: str) -> None:
    """Move ``folder`` to ``target``, which must not already exist."""
    (fs, source), (_, destination) = _get_fs_and_path(spark, folder), _get_fs_and_path(
        spark, target
    )
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {folder} to {target}")


def mark(spark: SparkSession, folder: str, marker: str = COMPLETE) -> None:
    """Create an empty marker file in a fully written directory. An overwrite removes the marker."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/_{marker}")
    fs.create(marker_path).close()


def has_marker(spark: SparkSession, folder: str, marker: str = COMPLETE) -> bool:
    """Return whether ``folder`` contains the marker file created by :func:`mark`."""
    return exists(spark, f"{folder}/_{marker}")
