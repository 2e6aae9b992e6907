import os
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from sunledger import settings
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A time zone with DST exposes any code that converts away from wall-clock time.
        .config("spark.sql.session.timeZone", "America/Denver")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet():
    """Data directory with two months of weather and power output for twenty sites."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Data directory of edge cases: nulls, duplicates, ties, DST transitions and malformed text."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["fleet", "odd"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def mounted(configure, tmp_path):
    """Mount `tmp_path` at a ViewFS URI that resolves only with the session's Hadoop config."""
    mount_table = f"mount{uuid4().hex}"
    configure({f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()})
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def tiny_slices(configure):
    """Make small datasets exercise the code paths for very large groups and long time series."""
    configure({settings.SLICE_ROWS: 3, settings.BLOCK_HOURS: 5})
