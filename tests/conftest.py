import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.hostile_tables import write_empty_tables, write_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny plans, so the JVM's optimising JIT compiler only adds overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def made_up_tables(data_root, tmp_path_factory) -> dict[str, Path]:
    table_dirs = {name: tmp_path_factory.mktemp(name) for name in ("hostile", "empty")}
    write_edge_case_tables(
        table_dirs["hostile"],
        data_root / "sf0.001",
        seed=int(os.environ.get("HOSTILE_SEED", "1")),
    )
    write_empty_tables(table_dirs["empty"], data_root / "sf0.001")
    return table_dirs


@pytest.fixture(params=["sf0.01", "hostile", "empty"])
def data_dir(request, data_root, made_up_tables) -> Path:
    """Return a directory containing all tables: realistic, edge-case (run with large-table settings) or empty."""
    if request.param == "hostile":
        request.getfixturevalue("as_if_large")
    return made_up_tables.get(request.param, data_root / request.param)
