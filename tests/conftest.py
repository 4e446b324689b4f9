"""Fixtures shared by all tests."""

import os

import pytest

from rollbook.plans.refresh import Refresh
from rollbook.session import MAX_GROUP_ROWS_CONF, build_session, temporary_settings
from rollbook.sources.catalog import Catalog
from rollbook.sources.landing import LandingZone
from rollbook.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables

SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
}


@pytest.fixture(scope="session")
def spark():
    """A local Spark session that retries failed tasks, as a cluster would."""
    session = build_session("local[*, 2]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tables(spark, tiny_tables, tmp_path_factory):
    """A folder that combines the tiny sample tables with the edge-case tables."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        on_top_of=tiny_tables,
        **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def published(spark, tables, tmp_path_factory):
    """A catalog populated by a full refresh of ``tables``. Tests must treat it as read-only."""
    catalog = Catalog(spark, str(tmp_path_factory.mktemp("published")))
    Refresh(catalog, full=True).run(read_table(spark, tables, "raw_records"))
    return catalog


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request, spark):
    """Run a test twice: with defaults, then treating groups of more than three rows as skewed."""
    split_settings = {
        MAX_GROUP_ROWS_CONF: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(
        spark, split_settings if request.param == "split groups" else {}
    ):
        yield


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing zone"))
