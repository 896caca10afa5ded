"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from growthsieve.session import build_session
from growthsieve.sinks import csv_export
from growthsieve.sinks.versions import VersionedFolder
from growthsieve.store import Store
from tests.awkward_market import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving to expose accidental conversions of timezone-naive timestamps.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def market() -> str:
    """Return the path to a market dataset of about 140 companies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small market dataset full of edge cases and invalid records, and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(params=["market", "awkward_market"])
def any_market(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over both market datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stopped_before(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str], AbstractContextManager]:
    """Return a context manager that injects and expects a failure at the directory with the given path suffix.

    The failure occurs just before a commit or partway through a CSV write.
    """
    original_commit = VersionedFolder.commit
    original_write = csv_export._write

    @contextmanager
    def inject_failure(path_suffix: str) -> Iterator[None]:
        def failing_commit(folder, *args, **kwargs):
            if folder.path.endswith(path_suffix):
                raise RuntimeError("stopped by the test")
            original_commit(folder, *args, **kwargs)

        def failing_write(root, outputs, lines, *args):
            if any(
                f"{root}/{output.place}".endswith(path_suffix) for output in outputs
            ):
                original_write(root, outputs, lines.limit(1), *args)
                raise RuntimeError("stopped by the test")
            return original_write(root, outputs, lines, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionedFolder, "commit", failing_commit)
            patch.setattr(csv_export, "_write", failing_write)
            yield

    return inject_failure
