"""Shared fixtures for Spark sessions and data directories."""

from __future__ import annotations

import os

import pytest

from patronage import start_session
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Stockholm",
    }
    return start_session("patronage-tests", options)


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """A session with automatic broadcast joins disabled, so that joins use their large-table code path."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_data(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write_folder(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write_folder(tmp_path_factory.mktemp("empty"))
