"""Fixtures for the Spark session, sample data and generated test tables."""

import os
from pathlib import Path

import pytest

from citeloom.session import get_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, INPUT_TABLES, configured, create_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    rows_by_table = generate_edge_case_tables(seed=7)
    for table in INPUT_TABLES:
        df = create_df(spark, table, rows_by_table[table.name]).repartition(2)
        df.write.parquet(f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        create_df(spark, table, []).write.parquet(f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    """Provide the sample data with default config, then edge-case data with large-scale config."""
    if request.param == "odd_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)
