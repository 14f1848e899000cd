"""Shared pytest fixtures for the Spark session and test warehouses."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scrubline.session import prepare_session
from tests.support import STRATEGY_CONFS, override_conf
from tests.warehouses import generate_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return prepare_session(session)


@pytest.fixture(params=STRATEGY_CONFS)
def any_strategy(request, spark):
    """Run a test once per matching strategy, from the shortest criteria lists to the longest."""
    with override_conf(spark, STRATEGY_CONFS[request.param]):
        yield


@pytest.fixture
def scratch(spark, tmp_path_factory):
    """Provide a per-test checkpoint directory that can be inspected for leftover files."""
    checkpoint_dir = tmp_path_factory.mktemp("scratch")
    with override_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_conf(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            yield checkpoint_dir


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_warehouse(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_warehouse(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})
