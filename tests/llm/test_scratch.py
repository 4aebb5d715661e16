"""Test that tasks resolve paths the same way as Spark and that intermediate tables are cleaned up."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from soundshelf.llm import token_files
from soundshelf.llm.scratch import (
    open_store,
    new_scratch_path,
    materialize_to_table,
    tidying_up,
)
from soundshelf.runtime import create_small_df


@contextmanager
def another_default_file_system(spark, mounted: Path):
    """Temporarily set ``fs.defaultFS`` to a ViewFs that maps ``/data`` to the given local directory."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", mounted.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        yield
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_task_paths_are_qualified_with_default_file_system(
    spark, tmp_path, monkeypatch
):
    def raise_with_shard_dir(rows, shard_dir: str, shard_bytes: int):
        raise RuntimeError(shard_dir)

    monkeypatch.setattr(token_files, "_write_shards", raise_with_shard_dir)
    monkeypatch.setattr(
        "soundshelf.llm.scratch.output_folder", lambda *args: "/data/spill"
    )
    tokens = create_small_df(spark, [(1, bytes(8))], "doc_id long, ids binary")
    with another_default_file_system(spark, tmp_path):
        assert new_scratch_path(spark, "spill") == "viewfs://cluster/data/spill"
        with pytest.raises(RuntimeError, match="^viewfs://cluster/data/tokens/shards$"):
            token_files._write_ranked_tokens(tokens, "/data/tokens", 1000)


@pytest.mark.parametrize("location", ["unheard-of://host/data", "unheard-of:/data"])
def test_unsupported_scheme_raises_instead_of_using_local_disk(location):
    with pytest.raises(ValueError):
        open_store(location)


def test_cleanup_removes_only_tables_created_inside_context(spark):
    retained_df = materialize_to_table(spark.range(3), "kept")
    with pytest.raises(RuntimeError), tidying_up():
        temp_files = materialize_to_table(spark.range(5), "passing").inputFiles()
        raise RuntimeError
    assert retained_df.count() == 3
    assert temp_files and not any(
        Path(open_store(file)[1]).exists() for file in temp_files
    )
