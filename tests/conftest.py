from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedsift.storage.store import Store
from tests.sessions import TINY_LIMITS, start_session


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order the end-to-end query tests last, since their checks run in the background."""
    items.sort(key=lambda item: item.originalname == "test_query")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("session"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "state [1]"))


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    for key, value in TINY_LIMITS.items():
        spark.conf.set(key, value)
    yield
    for key in TINY_LIMITS:
        spark.conf.unset(key)


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with default and tiny limits to cover the code paths below and above the size thresholds."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
