import os

import pytest

from tradestat.session import build_session

# The folder holding sf0.001, sf0.01, sf0.1 and odd.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tradestat-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


@pytest.fixture()
def work(spark, tmp_path):
    return str(tmp_path)
