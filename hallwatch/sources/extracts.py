"""Readers for the exam board's raw extracts: a directory with one ``<name>.parquet`` or ``<name>.csv`` per table."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from hallwatch.sources.csv_files import read_csv_by_name
from hallwatch.sources.folders import Folder
from hallwatch.sources.schemas import EXTRACTS

Tables = Mapping[str, DataFrame]


class Extracts(Tables):
    """One delivery's extracts, keyed by table name and lazily loaded with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._opened: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACTS)

    def __len__(self) -> int:
        return len(EXTRACTS)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def is_csv(self, name: str) -> bool:
        """Return whether a table was delivered as CSV."""
        return self._folder.contains(f"{name}.csv")

    def _open(self, name: str) -> DataFrame:
        """Read a table, resolving columns by name. Missing columns are null; validation reports the required ones."""
        table = EXTRACTS[name]
        path = f"{self._folder.location}/{name}"
        if self.is_csv(name):
            return read_csv_by_name(self._spark, f"{path}.csv", table)
        return self._spark.read.schema(table.ddl).parquet(f"{path}.parquet")


def stream_extract(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an extract's Parquet files as they arrive in ``landing_dir``."""
    reader = spark.readStream.schema(EXTRACTS[name].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
