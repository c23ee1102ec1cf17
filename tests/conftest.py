"""Shared fixtures for the Spark session and test extracts."""

import os

import pytest
from pyspark.sql import SparkSession

from loadbay import LoadRequest
from loadbay.storage import unique_name
from tests.awkward_extract import write_edge_case_extract
from tests.support import SHOP_TABLES, write_lines


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .appName("loadbay tests - parquet")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not be affected by a time zone with a 45-minute offset or by dynamic partition overwrite.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Large memory pages, the optimizing JIT and call-site tracking only slow down thousands of tiny jobs.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_extract():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    extract_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_extract(extract_dir)
    return str(extract_dir)


@pytest.fixture(params=["sample_extract", "awkward_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop_load(tmp_path):
    """Write text files for a small fact table and a small dimension table, and return a request to load them."""
    write_lines(tmp_path / "raw/sale/a.dat", "1|10|1.50|", "1|11||", "|12|2.00|")
    write_lines(tmp_path / "raw/sale/b.dat", "2|13|1.005|", "1|10|1.50|")
    write_lines(tmp_path / "raw/store/a.dat", "1|Côte|")
    write_lines(tmp_path / "raw/store/b.dat", "2||")
    return LoadRequest(
        str(tmp_path / "raw"),
        str(tmp_path / "out"),
        table_set=SHOP_TABLES,
        database=unique_name("shop"),
    )
