"""Test checkpointing, bounded collects and concurrent execution."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from soundshelf.runtime import (
    collect_bounded,
    run_concurrently,
    materialize_with_count,
    output_folder,
    prefetch_batches,
    get_checkpoint_dir,
)


def test_intermediate_data_uses_configured_checkpoint_dir(
    spark, tmp_path, spark_settings
):
    spark_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    spark_settings({"spark.checkpoint.dir": str(tmp_path)})
    materialized_df, count = materialize_with_count(spark.range(3))
    assert any(tmp_path.rglob("part-*")) and count == materialized_df.count() == 3
    first_dir, second_dir = (output_folder(spark, None, "job") for _ in range(2))
    assert first_dir.startswith(str(tmp_path)) and first_dir != second_dir


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    session = Mock(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    context.master = "local[2]"
    checkpoint_dir = get_checkpoint_dir(session)
    assert checkpoint_dir.startswith(str(tmp_path))
    context.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 5 things"):
        collect_bounded(spark.range(6), 5, "things")


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    context, barrier = spark.sparkContext, Barrier(2)

    def run_step(name: str) -> str:
        context.setLocalProperty("owner", context.getLocalProperty("owner") + name)
        barrier.wait(timeout=30)
        return context.getLocalProperty("owner")

    context.setLocalProperty("owner", "main/")
    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "main/a",
        "main/b",
    ]


def test_prefetch_yields_completed_items_before_raising(spark):
    def yield_then_fail():
        yield from range(5)
        raise RuntimeError("stopped on purpose")

    received = []
    with pytest.raises(RuntimeError, match="stopped"):
        for batch in prefetch_batches(spark, yield_then_fail()):
            received += batch
    assert received == list(range(5))
