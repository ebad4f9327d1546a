"""Shared fixtures for the Spark session and source data directories."""

import os
from functools import partial
from pathlib import Path

import pytest

from tallydesk.session import start_session
from tallydesk.sources import scratch
from tests.records import deliver
from tests.results import get_executed_plan
from tests.unruly import generate_fuzz_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory) -> str:
    return deliver(tmp_path_factory.mktemp("unruly"), **generate_fuzz_tables())


@pytest.fixture
def desk(tmp_path):
    """Return a function that appends rows to a per-test source directory and returns its path."""
    return partial(deliver, tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def whole_plan(monkeypatch, configure):
    """Return a function that gets a DataFrame's executed plan, preceded by those of all materialized intermediates."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write_and_read = scratch._write_and_read

    def capture_plan_and_write(df, *args):
        plans.append(get_executed_plan(df))
        return original_write_and_read(df, *args)

    monkeypatch.setattr(scratch, "_write_and_read", capture_plan_and_write)
    return lambda result_df: "\n".join([*plans, get_executed_plan(result_df)])
