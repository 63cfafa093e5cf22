"""Pytest fixtures for the Spark session, extract directories and stores."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.runtime import build_session
from starloom.sources.jdbc import JdbcStore
from starloom.sources.stores import CatalogStore, ParquetStore
from tests.support.odd_extracts import generate_edge_case_rows, write_extracts

# Force large-table execution plans on small tables: many partitions and shuffle joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local session in a time zone where DST skips midnight; results must not depend on the zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "100",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    derby_log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.System.setProperty("derby.stream.error.file", str(derby_log_path))
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Run the test with automatic broadcast joins and partition coalescing disabled."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing sample extracts at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(samples: Path) -> str:
    """Extracts with a few thousand typical orders."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large(samples: Path) -> str:
    """Extracts with enough rows to evaluate estimates and models."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small extracts of edge-case rows."""
    return write_extracts(
        tmp_path_factory.mktemp("odd"),
        samples / "sf0.001",
        generate_edge_case_rows(seed=1),
    )


@pytest.fixture(scope="session")
def empty(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Extracts without any rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"), samples / "sf0.001", {})


@pytest.fixture(params=["typical", "odd", "empty"])
def extracts(request: pytest.FixtureRequest) -> str:
    """Parametrize over typical, edge-case and empty extracts. Edge cases use large-data settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ParquetStore:
    """An empty Parquet store."""
    return ParquetStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def catalog(spark: SparkSession) -> CatalogStore:
    """An empty database in the session's catalog."""
    database_name = f"marts_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database_name}")
    return CatalogStore(spark, database_name)


@pytest.fixture
def database(spark: SparkSession) -> JdbcStore:
    """An empty in-memory Derby database, embedded in the driver JVM."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    # Disable predicate pushdown: Derby stores Spark strings as CLOBs, which it can't compare.
    options = {"pushDownPredicate": "false"}
    return JdbcStore(
        spark, url, "marts", options, connections=4, min_rows_per_reader=50
    )
