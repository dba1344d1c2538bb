"""Shared fixtures for the Spark session and the test datasets.

``TEST_DATA_DIR`` points to the directory of generated datasets. Two more are built here:
``awkward`` and ``empty``. Use ``--dataset`` to override the default selection.
"""

import os

import pytest

from barloom.operators import joins, ranking
from barloom.session import build_session
from barloom.sources.store import Store
from tests import awkward
from tests.support import write_dataset

DEFAULT_DATASETS = ["sf0.01", "awkward"]
BUILT_DATASETS = {"awkward": awkward.tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help=f"a data set to test on, instead of {DEFAULT_DATASETS}",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("dataset", None) or DEFAULT_DATASETS,
            indirect=True,
        )


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    name = request.param
    if name in BUILT_DATASETS:
        return write_dataset(tmp_path_factory.mktemp(name), **BUILT_DATASETS[name]())
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone is neither UTC nor the market's, since results must not depend on it."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("barloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_tasks(spark, monkeypatch):
    """Force the large-input code paths on small data: multiple tasks, salting and no broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
