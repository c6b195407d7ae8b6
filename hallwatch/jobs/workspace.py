"""Output locations for jobs under a shared root directory."""

from pyspark.sql import SparkSession

from hallwatch.runtime import create_scratch_dir
from hallwatch.sources.batches import BatchStore


class Workspace:
    """Batch stores under ``root``, where downstream jobs read upstream output. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_dir(spark, "workspace")

    def store(self, name: str) -> BatchStore:
        return BatchStore(self.spark, f"{self.root}/{name}")
