import os
from pathlib import Path

import pytest

from mixlens.session import create_session_builder
from mixlens.sources import files
from tests import odd_rows
from tests.support import read_rows, write_marker_or_stop, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder("mixlens tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of tiny Spark jobs, too short to benefit from the C2 JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_folder):
    """Return the rows of the smallest sample tables plus the edge cases from ``odd_rows``."""
    sample_dir = data_folder / "sf0.001"
    return {
        name: read_rows(sample_dir, name) + rows
        for name, rows in odd_rows.TABLES.items()
    }


@pytest.fixture(scope="session")
def odd_root(odd_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="module")
def stoppable():
    """Patch marker writes so that a module's tests can simulate interruptions with ``stopped_at``."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_marker", write_marker_or_stop)
        yield


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
