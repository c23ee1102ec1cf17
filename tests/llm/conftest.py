"""Shared fixtures for the corpus tests."""

import os

import pytest

from loadbay.session import scoped_settings


@pytest.fixture(scope="package", autouse=True)
def several_partitions(spark):
    """Prevent small test tables from being broadcast or coalesced into a single partition after each shuffle."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
