import os

import pytest

from fleetvitals.session import build_session
from fleetvitals.storage.workspace import Scratch
from tests.awkward_fleet import write_edge_case_fleet
from tests.brute_force.log import Fleet
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--fleet",
        action="append",
        help="tables to run every job on: a folder in TEST_DATA_DIR, 'empty' or 'awkward-<seed>'",
    )


def pytest_generate_tests(metafunc):
    if "fleet" in metafunc.fixturenames:
        names = metafunc.config.getoption("fleet") or ["awkward-0"]
        metafunc.parametrize("fleet", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in an unusual time zone to verify that results do not depend on it."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet(request, tmp_path_factory):
    if request.param == "empty":
        return Fleet(write_tables(tmp_path_factory.mktemp("empty")))
    if request.param.startswith("awkward-"):
        seed = int(request.param.removeprefix("awkward-"))
        return Fleet(write_edge_case_fleet(tmp_path_factory.mktemp("awkward"), seed))
    return _load_sample_fleet(request.param)


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture DataFrames materialized as scratch tables, which the final query plan does not show."""
    captured_dfs, original_table = [], Scratch.table

    def spy_table(scratch, df):
        captured_dfs.append(df)
        return original_table(scratch, df)

    monkeypatch.setattr(Scratch, "table", spy_table)
    return captured_dfs


@pytest.fixture(scope="session")
def small_sample():
    return _load_sample_fleet("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return _load_sample_fleet("sf0.1")


def _load_sample_fleet(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Fleet(f"{os.environ['TEST_DATA_DIR']}/{name}")
