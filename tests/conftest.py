import os

import pytest

from riskweave.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Force ranking across multiple range partitions, even for small test tables.
            "spark.riskweave.minRowsPerRange": "2",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_dir):
    """Write small tables of edge-case values and return their directory."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(odd_tables.build_tables(data_dir), edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
