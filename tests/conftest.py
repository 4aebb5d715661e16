"""Shared pytest fixtures for the Spark session and input directories."""

import os
from itertools import count
from pathlib import Path

import pytest

from soundshelf.session import build_session
from tests.tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "soundshelf-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample dataset of about 1,000 songs."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample dataset of about 10,000 songs, above the broadcast limit and metric sample sizes."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A few hundred synthetic songs with ties, duplicates, infinities and edge-case text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def little_dir(request) -> str:
    """Datasets small enough for quadratic brute-force checks."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    """Path to a temporary output directory."""
    return str(tmp_path / "out")


@pytest.fixture
def spark_settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate a job crash by failing the nth call to a function, before or after it runs."""

    def inject_failure(target, name: str, call: int = 1, after: bool = False) -> None:
        original = getattr(target, name)
        call_counter = count(1)

        def failing_wrapper(*args, **kwargs):
            if next(call_counter) != call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(target, name, failing_wrapper)

    return inject_failure
