import os
from pathlib import Path

import pytest

from tallyhouse.model import open_model
from tallyhouse.operators.joins import SKEW_JOIN_BYTES_CONF
from tallyhouse.session import build_session
from tallyhouse.sources import layouts
from tests.extracts import write_extracts

# Disable automatic broadcast joins and force skew handling, as if every growing table were large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SKEW_JOIN_BYTES_CONF: "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny plans, so the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture
def model_of(spark, tmp_path_factory):
    """Return a factory that builds a model from rows keyed by source name."""
    return lambda **rows_by_source: open_model(
        spark, write_extracts(tmp_path_factory.mktemp("in"), **rows_by_source)
    )


@pytest.fixture
def inspected(monkeypatch):
    """Record the names of files whose schemas are read individually on the driver."""
    file_names = []
    original_schema_of = layouts._schema_of

    def spy_schema_of(spark, path, *args):
        file_names.append(Path(path).name)
        return original_schema_of(spark, path, *args)

    monkeypatch.setattr(layouts, "_schema_of", spy_schema_of)
    return file_names


@pytest.fixture(scope="session")
def tables():
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample extracts")
    return Path(os.environ["TEST_DATA_DIR"])
