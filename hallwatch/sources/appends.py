"""Append-only tables with numbered batches, each committed atomically across all tables.

A run writes all its batches in one pass, then commits them one at a time. Commit markers are read as a table, so
committed and pending batches are found with joins, which scales to any number of batches. A log supports only one
writer at a time.

    <root>/<table>/attempt=<attempt>/batch=<number>/...   data files
    <root>/committed/<number>~<attempt>.json              commit marker
"""

import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hallwatch.runtime import run_concurrently
from hallwatch.sources.batches import read_parquet_folders
from hallwatch.sources.folders import Folder

_COMMIT_MARKER_SCHEMA = "batch bigint, attempt string"


class AppendLog:
    """A log of batches under one root directory. Reads see the commits as of construction or the last refresh."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._markers = Folder(spark, f"{root}/committed")
        self.refresh()

    def refresh(self) -> None:
        """Reload the list of commit markers."""
        self.is_empty = not self._root.contains("committed")
        if self.is_empty:
            self._committed = read_parquet_folders(
                self.spark, [], _COMMIT_MARKER_SCHEMA
            )
        else:
            # A marker truncated by an interrupted write is invalid JSON, so its batch stays uncommitted.
            self._committed = (
                self.spark.read.schema(_COMMIT_MARKER_SCHEMA)
                .json(self._markers.location)
                .dropna()
            )

    def batches(self) -> DataFrame:
        """Return the committed ``batch`` numbers."""
        return self._committed.select("batch")

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table's rows from committed batches only."""
        if self.is_empty:
            return read_parquet_folders(self.spark, [], schema)
        df = self.spark.read.schema(f"{schema}, {_COMMIT_MARKER_SCHEMA}").parquet(
            f"{self._root.location}/{table}"
        )
        return df.join(self._committed, ["batch", "attempt"], "semi").drop(
            "batch", "attempt"
        )

    def append(self, batches_df: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        """Write ``tables`` partitioned by ``batch``, then commit the batches in ``batches_df`` in row order."""
        attempt_id = f"run-{uuid.uuid4().hex}"

        def write_table(table: str) -> None:
            tables[table].write.partitionBy("batch").parquet(
                f"{self._root.location}/{table}/attempt={attempt_id}"
            )

        run_concurrently(self.spark, *(partial(write_table, table) for table in tables))
        for (batch_id,) in batches_df.select("batch").toLocalIterator():
            self.commit(batch_id, attempt_id)

    def commit(self, batch_id: int, attempt_id: str) -> None:
        """Write the commit marker that makes a fully written batch visible to readers."""
        self._markers.write_text(
            f"{batch_id}~{attempt_id}.json",
            json.dumps({"batch": batch_id, "attempt": attempt_id}),
        )
