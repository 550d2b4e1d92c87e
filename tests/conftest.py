import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from gridmorrow.session import ROCKSDB_STATE_SETTINGS, build_session
from tests.samples import to_arrow_table, write_input_file

pytest.register_assert_rewrite("tests.comparing")

# Use the default charset of a JVM started without a locale, as is common on clusters.
JVM_OPTIONS = "-Dfile.encoding=US-ASCII"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings | ROCKSDB_STATE_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def elsewhere(spark) -> SparkSession:
    """Return a non-ANSI session in a time zone with different DST transitions and a half-hour UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def tiny_inputs() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_inputs() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def inputs(spark, tmp_path) -> Callable[..., str]:
    """Provide a function that appends one file to each named input table and returns the inputs directory."""

    def write_inputs(**tables: list[dict]) -> str:
        for table, rows in tables.items():
            write_input_file(tmp_path / "inputs", table, rows)
        return str(tmp_path / "inputs")

    return write_inputs


@pytest.fixture
def frame(spark) -> Callable[[str, list[dict]], DataFrame]:
    """Provide a factory that builds a DataFrame from rows using the named input table's schema."""
    return lambda table, rows: spark.createDataFrame(to_arrow_table(table, rows))
