import os

import pytest

from outagelens.session import build_session
from tests.support import awkward
from tests.support.compare import Expected
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # This zone has a DST gap within the test data, exposing any session time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, which don't benefit from the C2 JIT or many shuffle partitions.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory, sample_dir):
    """Return the directories of the realistic, edge-case and empty input datasets."""
    return {
        "sample": sample_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), files=3, **awkward.generate_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def expected(data_dirs):
    """Return the reference SQL results for each input dataset."""
    return {name: Expected(data_dir) for name, data_dir in data_dirs.items()}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
