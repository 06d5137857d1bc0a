"""Shared fixtures for the Spark session and input directories."""

import pytest

from tests.messy import generate_messy_tables
from tests.support import as_if_large, sample_dir, write_inputs
from wardflow.session import get_session
from wardflow.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("wardflow-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        spark.conf.set(name, value)


@pytest.fixture
def without_broadcast(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    """Parametrize a test over the sample tables and the messy tables, the latter with broadcast joins disabled."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    request.getfixturevalue("without_broadcast")
    return request.getfixturevalue("messy_dir")
