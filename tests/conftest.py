"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pyarrow.parquet as pq
import pytest

from cellmeter import catalog
from cellmeter.operators.skew import MIN_ROWS_PER_TASK_CONF
from cellmeter.schemas import INPUT_TABLES
from cellmeter.session import build_session
from cellmeter.sources.tables import table_path
from tests.builders import arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cellmeter-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def split_small_keys(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    spark.conf.set(MIN_ROWS_PER_TASK_CONF, "3")
    yield
    spark.conf.unset(MIN_ROWS_PER_TASK_CONF)


@pytest.fixture
def query(spark, tmp_path_factory):
    """Return a function that runs a named query on the given rows per table. Omitted tables are empty."""

    def run_query(name, **rows_by_table):
        data_dir = str(tmp_path_factory.mktemp("tables"))
        for table_name, schema in INPUT_TABLES.items():
            pq.write_table(
                arrow_table(schema, rows_by_table.pop(table_name, [])),
                table_path(data_dir, table_name),
            )
        assert not rows_by_table
        return catalog.queries()[name](spark, data_dir)

    return run_query
