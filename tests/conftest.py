import os
from pathlib import Path

import pytest

from marketlake.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import add_rows, settings

# Disable the optimizing JIT compiler, whose overhead outweighs its benefit on small inputs.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """The directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data) -> str:
    return str(data / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    """An input directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def root(tmp_path) -> str:
    """A temporary root path for a new warehouse."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep eight partitions and test their boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
