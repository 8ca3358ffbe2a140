"""Shared test fixtures. The TEST_DATA_DIR environment variable points to the sample dataset directory."""

import os
from pathlib import Path

import pytest

from marketstrata.session import create_session
from marketstrata.storage.warehouse import Warehouse
from tests.support.inputs import write_inputs
from tests.support.odd_marketplace import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -Xmn1g -XX:ReservedCodeCacheSize=1g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.trial(spark)


@pytest.fixture(scope="session")
def samples():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
