import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import sample_data
from tillhouse import settings
from tillhouse.lake import Lake
from tillhouse.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("tests", options)


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a non-UTC session with auto-broadcast disabled and a low hot-key threshold.

    This makes small inputs exercise the same code paths as large ones.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.HOT_KEY_ROWS, "3")
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return sample_data.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **sample_data.awkward()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return sample_data.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["usual", "awkward", "empty"])
def setting(
    request, spark, strained, awkward_data, empty_data
) -> tuple[SparkSession, str]:
    """Return the session and data directory for running the built-in queries."""
    if request.param == "usual":
        return spark, str(request.getfixturevalue("test_data") / "sf0.01")
    return (
        (strained, awkward_data) if request.param == "awkward" else (spark, empty_data)
    )
