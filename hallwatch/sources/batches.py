"""Atomic, idempotent batch writes.

Each attempt writes to its own directory. An empty commit marker, created last, makes the batch visible. Nothing is
renamed, overwritten or deleted, so the guarantees also hold on object stores. A store supports only one writer at
a time.

    <root>/<attempt>/batch=<name>/...             data files
    <root>/_committed/<number>~<name>~<attempt>   commit marker
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hallwatch.sources.folders import Folder

log = logging.getLogger(__name__)


def format_run_name(run_timestamp: datetime) -> str:
    """Format a run timestamp as a batch name."""
    return run_timestamp.strftime("%Y%m%dT%H%M%S.%f")


class BatchStore:
    """A store of named batches of files under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._root = Folder(spark, root)
        self._markers = Folder(spark, f"{root}/_committed")

    def newest_first(self, pattern: str = "*") -> Iterator[tuple[str, str]]:
        """Yield the name and path of each committed batch matching the glob ``pattern``, latest commit first."""
        for marker in self._markers.names_descending(f"*~{pattern}~*"):
            _, name, attempt_id = marker.split("~")
            yield name, self._folder(name, attempt_id)

    def committed(self) -> dict[str, str]:
        """Return the path of every committed batch, keyed by batch name."""
        return dict(self.newest_first())

    def latest(self) -> str:
        """Return the path of the most recently committed batch."""
        for _, path in self.newest_first():
            return path
        raise FileNotFoundError(f"No complete batch in {self.root}")

    def commit(self, name: str, attempt_id: str) -> None:
        """Write the commit marker that makes a fully written batch visible to readers."""
        self._root.make_child(f"{attempt_id}/batch={name}")
        sequence_number = (
            int(next(self._markers.names_descending(), "0").partition("~")[0]) + 1
        )
        self._markers.write_text(f"{sequence_number:010d}~{name}~{attempt_id}", "")
        log.info("Stored %s", self._folder(name, attempt_id))

    def write_once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Write a batch with ``write_fn`` and commit it, unless it is already committed. Return the batch path."""
        for _, path in self.newest_first(name):
            log.info("Already stored: %s", path)
            return path
        attempt_id = uuid.uuid4().hex
        write_fn(self._folder(name, attempt_id))
        self.commit(name, attempt_id)
        return self._folder(name, attempt_id)

    def append_missing(
        self, column: str, values: Sequence, build_df: Callable[[list], DataFrame]
    ) -> list:
        """Append a batch for each given value of ``column`` that is not yet committed, and return those values.

        ``build_df`` takes the missing values and returns their rows. The batches are written in a single pass and
        then committed one at a time, in the order of ``values``.
        """
        committed = self.committed()
        missing = [
            value for value in dict.fromkeys(values) if str(value) not in committed
        ]
        if missing:
            attempt_id = uuid.uuid4().hex
            df = build_df(missing).withColumn("batch", F.col(column).cast("string"))
            df.write.partitionBy("batch").parquet(f"{self._root.location}/{attempt_id}")
            for value in missing:
                self.commit(str(value), attempt_id)
        return missing

    def read(self, schema: str | StructType) -> DataFrame:
        """Read all committed batches into one DataFrame."""
        return read_parquet_folders(self.spark, list(self.committed().values()), schema)

    def _folder(self, name: str, attempt_id: str) -> str:
        return f"{self._root.location}/{attempt_id}/batch={name}"


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read Parquet directories into one DataFrame. Return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )
