"""Shared fixtures: a single local Spark session and common source tables."""

import os
from pathlib import Path

import pytest

from starkiln.session import session_builder
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import CHECKPOINT_SETTING
from starkiln.warehouse.star import LiveStar
from tests.support.awkward import awkward_tables
from tests.support.sessions import without_broadcasts
from tests.support.stars import round_to_four_decimals, collect_star_tables
from tests.support.tables import make_valid_tables, write_sources

# The tests run thousands of tiny jobs, so startup overhead dominates processing time.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
TEST_SPARK_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("starkiln-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{TEST_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
        )
        .config(map=TEST_SPARK_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    return without_broadcasts(spark)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_spark(request, spark, shuffling_spark):
    """Run a test with and without broadcast joins, covering the query plans for small and large tables."""
    return spark if request.param == "broadcast" else shuffling_spark


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), files=2, **awkward_tables()
    )


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("clean"), **make_valid_tables())


@pytest.fixture(scope="session")
def clean_contents(spark, clean_dir):
    """Return the rows that every load mode is expected to store for the clean source tables."""
    return round_to_four_decimals(
        collect_star_tables(LiveStar.from_folder(spark, clean_dir))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_dir):
    return Sources.from_folder(spark, awkward_dir)


@pytest.fixture
def clean(spark, clean_dir):
    return Sources.from_folder(spark, clean_dir)


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    """Return a factory that builds `Sources` from the given rows. Omitted tables are empty."""
    return lambda **tables: Sources.from_folder(
        spark, write_sources(tmp_path_factory.mktemp("sources"), **tables)
    )


@pytest.fixture
def star_of(sources_of):
    return lambda **tables: LiveStar(sources_of(**tables))
