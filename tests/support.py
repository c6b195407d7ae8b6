"""Test helpers for comparing Spark results with reference SQL and with each other."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hallwatch.sources.batches import BatchStore


class Stopped(Exception):
    """Raised to simulate an application crash."""


def inject_failure_before_commit(monkeypatch, should_fail):
    """Make every ``BatchStore`` fail between writing and committing a batch if ``should_fail(root, name)`` is true."""
    original_commit = BatchStore.commit

    def commit_or_fail(store, name, attempt):
        if should_fail(store.root, name):
            raise Stopped(name)
        original_commit(store, name, attempt)

    monkeypatch.setattr(BatchStore, "commit", commit_or_fail)


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def points(spark, x, **extra_columns):
    """Return a DataFrame of the rows of matrix ``x`` with a sequential ``id``, and its coordinate column names."""
    x = np.asarray(x, dtype=float).reshape(len(x), -1)
    coordinates = {f"x{axis}": x[:, axis] for axis in range(x.shape[1])}
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(x)), **coordinates, **extra_columns})
    ), list(coordinates)


def to_indexed_pandas(df, *index_columns):
    """Convert a DataFrame to pandas, indexed and sorted by the given columns, if any."""
    pandas_df = df.toArrow().to_pandas()
    return (
        pandas_df.set_index(list(index_columns)).sort_index()
        if index_columns
        else pandas_df
    )


def collect_sorted_tuples(df):
    """Collect a DataFrame as a list of tuples in a deterministic order, nulls first."""
    return _sort_rows(tuple(row) for row in df.collect())


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written by its physical plan."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return a pandas DataFrame."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=result.columns, dtype=object)


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame matches the SQL query's result, comparing only the columns that the query returns."""
    expected = run_sql(data_dir, sql)
    assert_same_rows(
        df.select(*expected.columns).collect(), expected.itertuples(index=False)
    )


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = _sort_rows(map(tuple, actual)), _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(map(_values_equal, actual_row, expected_row))
    ]
    assert mismatches == []


def _sort_rows(rows):
    def floats_last_sort_key(row):
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=floats_last_sort_key)


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
