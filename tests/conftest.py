import os
import tempfile

import pytest

from cabtrail.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="cabtrail-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabtrail-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "seq long, value string")
