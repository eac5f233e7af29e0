import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = (SparkSession.builder.master("local[4]").appName("tidemark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)
