from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.raw_data import RawLayerBuilder
from tillworks import create_session
from tillworks.sources.store import TableStore

pytest.register_assert_rewrite("tests.support.compare", "tests.support.plans")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            # Results must not depend on the session time zone, so test in one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def raw(spark, tmp_path) -> RawLayerBuilder:
    """Return a raw layer of empty tables for a test to populate."""
    return RawLayerBuilder(tmp_path / "raw")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Record retry delays instead of sleeping."""
    delays: list[float] = []
    monkeypatch.setattr("tillworks.plans.retry.sleep", delays.append)
    return delays


@pytest.fixture
def break_off(monkeypatch):
    """Patch a method to raise ``OSError`` on selected calls, simulating a storage outage or crash.

    If ``after`` is true, the original method runs before the error is raised.
    """

    def inject_failure(
        target, method: str, times: int = 1, when=lambda *_: True, after: bool = False
    ):
        original = getattr(target, method)
        failures_left = [times]

        def flaky_method(*args, **kwargs):
            if not (failures_left[0] and when(*args)):
                return original(*args, **kwargs)
            failures_left[0] -= 1
            if after:
                original(*args, **kwargs)
            raise OSError("made-up outage")

        monkeypatch.setattr(target, method, flaky_method)

    return inject_failure
