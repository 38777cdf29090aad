"""Shared fixtures for the Spark session, test datasets and warehouse."""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from starmill import Warehouse, schemas
from starmill.session import create_literal_df
from tests.datasets import EDGE_CASE_DATASET, write_dataset
from tests.support import MEMBER_NAMES


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC session without the package's tuning. Neither should affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, tmp_path_factory):
    """Return the directory of the sample, edge-case or empty dataset."""
    if request.param == "sample":
        return sample_dir
    dataset = EDGE_CASE_DATASET if request.param == "awkward" else {}
    return write_dataset(tmp_path_factory.mktemp(request.param), dataset)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the module's selected ``QUERIES`` concurrently, since each mostly waits on small jobs."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_query(name):
        return request.module.QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def bucket(tmp_path):
    folder = tmp_path / "bucket"
    folder.mkdir()
    return folder


@pytest.fixture
def members(spark):
    """Return master list members that match the default names in ``make_feed_line``."""
    rows = [(dimension, 1, name) for dimension, name in MEMBER_NAMES.items()]
    return create_literal_df(spark, rows, schemas.MASTER_MEMBERS)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
