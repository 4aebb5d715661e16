"""Test the command-line interface."""

import pytest

from soundshelf import cli
from soundshelf.jobs import JOBS


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_job_help_lists_arguments(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "input_dir" in capsys.readouterr().out


def test_job_runs_and_writes_result(spark, small_dir, out):
    cli.main(["sample_songs", small_dir, "--size", "7", "--result", out])
    assert spark.read.parquet(out).count() == 7
