import os
import tempfile

import pytest

from loomgraph.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "loomgraph-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="loomgraph-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
