"""Helpers for reading corpus tables and managing an operator's intermediate tables."""

import contextlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hallwatch.runtime import scratch_scope

_STEP_SETTINGS = {
    # Without this, shuffle files remain until garbage collection and accumulate on disk across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each task holds off-heap copies of a batch, which are large for text data at the default batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a parameter table that is embedded in the query plan, so reading it starts no Python worker."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema))


@contextlib.contextmanager
def in_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope the Spark settings and intermediate tables of an operator that materializes its steps.

    Yields a function that materializes the final result, the only table retained on exit.
    """
    with contextlib.ExitStack() as exit_stack, scratch_scope() as materialize_result:
        for name, value in _STEP_SETTINGS.items():
            exit_stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield materialize_result
