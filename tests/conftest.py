import os
from uuid import uuid4

import pytest

from pitwall.plans.layers import Layers
from pitwall.session import build_session, local_settings, session_settings
from pitwall.sources.catalog import quote_identifier
from tests.awkward import make_edge_case_tables
from tests.rows import write_snapshot
from tests.running import NON_DEFAULT_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **local_settings(8),
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8, 2]",
        "spark.driver.memory": "4g",
        # Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("pitwall-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def layers(spark, tmp_path):
    return Layers.prefixed(
        str(tmp_path / "work area"), f"test_{uuid4().hex[:8]}_"
    ).prepare(spark)


@pytest.fixture
def restart(spark, layers):
    """Return a function that simulates a process restart by resetting the catalog state for `layers`."""

    def reset_catalog() -> None:
        for schema in layers.schemas:
            # Change the schema location first so that DROP leaves the data files in place, as a process exit would.
            spark.sql(
                f"ALTER SCHEMA {quote_identifier(schema)} SET LOCATION '{layers.root}/nowhere'"
            )
            spark.sql(f"DROP SCHEMA {quote_identifier(schema)} CASCADE")
        layers.prepare(spark)

    return reset_catalog


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast and partition coalescing, which enables salting and slicing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def foreign_settings(spark):
    with session_settings(spark, NON_DEFAULT_SETTINGS):
        yield
