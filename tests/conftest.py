import os

import pytest
from pyspark.sql import SparkSession

from reelmart.storage.warehouse import Warehouse
from tests import odd_rows
from tests.support import read_rows, get_supplied_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone far from UTC to expose time zone dependencies."""
    # The tests run many tiny jobs, for which compilation costs more time than it saves.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.codegen.wholeStage", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Provide the smallest supplied dataset, extended with handwritten edge-case rows."""
    small_data_dir = get_supplied_data_dir("sf0.001")
    tables = {
        table: read_rows(small_data_dir, table) + rows
        for table, rows in odd_rows.tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def medium():
    """Provide a supplied dataset that is large enough for model training."""
    return get_supplied_data_dir("sf0.01")
