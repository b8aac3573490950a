"""Shared fixtures: a local SparkSession and directories of raw test tables."""

import os

import pytest

from tallyard.operators import sieve
from tallyard.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            # The next three settings reduce the overhead of running thousands of tiny jobs.
            "spark.sql.ui.explainMode": "simple",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of about 12,000 order lines."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a dataset ten times the size of `sample_dir`, large enough for model evaluation."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings):
    settings(CLUSTER_LIKE_CONF)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force tables of any size through the prefilters normally applied only to large tables."""
    monkeypatch.setattr(sieve, "SMALL_BYTES", 0)
