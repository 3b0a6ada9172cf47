import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from courseloom.session import build_session
from courseloom.sources.store import Store
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import get_physical_plan, write_tables

# Datasets that every query is tested against. "awkward" (edge cases) and "empty" are generated by the tests.
DEFAULT_DATA_SETS = "sf0.01,awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default=DEFAULT_DATA_SETS,
        help="folders of TEST_DATA_DIR, awkward or empty",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("data_sets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request, awkward_dir, empty_dir) -> str:
    generated_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    return generated_dirs.get(request.param) or str(
        request.getfixturevalue("data_root") / request.param
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def written_plans(monkeypatch) -> list:
    """Record the physical plan of each subsequent write, since a job's result usually just reads its output back."""
    plans = []

    def with_plan_recording(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "json", "csv", "text", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_recording(getattr(DataFrameWriter, name))
        )
    return plans
