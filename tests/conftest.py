"""Shared fixtures for the Spark session and test data directories."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hallwatch.session import build_session
from hallwatch.sources.schemas import EXTRACTS
from tests.awkward_rows import EDGE_CASE_ROWS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # Tests run thousands of tiny stages, where JIT compilation takes longer than execution.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # A time zone with DST and an unusual UTC offset exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of extracts for 200 centers, about ten of which are anomalous."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the directory of extracts for 2,000 centers, enough to evaluate a model on a holdout set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(make_extracts):
    """Return a directory of small, handwritten extracts covering every kind of data quality issue."""
    return make_extracts(**EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def make_extracts(spark, tmp_path_factory):
    """Return a factory that writes each table's row dicts to Parquet. Omitted columns are null, omitted tables empty."""

    def write_extracts(**tables):
        output_dir = tmp_path_factory.mktemp("extracts")
        for name, table in EXTRACTS.items():
            schema = to_arrow_schema(StructType.fromDDL(table.ddl))
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    return write_extracts


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
