"""Read and write the files of one warehouse load and its appended sessions.

Each table is a Parquet folder. Facts are partitioned by ``verdict``, which is either ``loaded`` or the reason a row
was quarantined. Valid and rejected rows can therefore be written in a single pass, and partition pruning lets
readers skip the rejected ones.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.operators.versions import latest_per_key
from hallwatch.runtime import COMPACT_PARQUET_OPTIONS
from hallwatch.sources.appends import AppendLog
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.folders import Folder
from hallwatch.sources.schemas import FACTS, WAREHOUSE

LOADED = "loaded"

# The tables that an appended session adds rows to.
SESSION_FACTS = ("fact_exam_performance", "fact_invigilator_assignment")
SESSION_DIMENSIONS = (
    "dim_session",
    "dim_date",
    "dim_question_paper_set",
    "dim_candidate",
    "dim_invigilator",
)

# Invigilator details are versioned by their source assignment ID, so a newer assignment can supersede them.
DETAILS_VERSION_COL = "invigilator_assignment_id"


class Warehouse:
    """Access to the sixteen tables, quarantined rows and validation report in one load's folder.

    The list of appended sessions is cached on first read, so later appends are not visible to this instance.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the latest completed load, ignoring failed and in-progress loads."""
        folder = BatchStore(spark, root).latest()
        if not Folder(spark, folder).contains("dim_center"):
            raise ValueError(
                f"{root} holds the results of another job, not a warehouse."
            )
        return cls(spark, folder)

    @cached_property
    def appended(self) -> AppendLog:
        """The log of appended sessions, with one batch per session."""
        return AppendLog(self._spark, f"{self._folder}/appended")

    def reopened(self) -> "Warehouse":
        """Return a new instance for the same load that includes all sessions appended so far."""
        return Warehouse(self._spark, self._folder)

    def table(self, name: str) -> DataFrame:
        """Read a dimension or fact table, excluding quarantined rows."""
        df = self._stored(name)
        return (df.filter(F.col("verdict") == LOADED) if name in FACTS else df).select(
            *WAREHOUSE[name].columns
        )

    def quarantine(self, name: str) -> DataFrame:
        """Return a fact table's rejected rows with their ``reject_reason``."""
        rejected_df = self._stored(name).filter(F.col("verdict") != LOADED)
        return rejected_df.select(
            *FACTS[name].columns, F.col("verdict").alias("reject_reason")
        )

    def verdicts(self, name: str) -> DataFrame:
        """Return the ``verdict`` of every stored row in a table. Dimension rows are never rejected."""
        return self._stored(name).select(
            F.col("verdict") if name in FACTS else F.lit(LOADED).alias("verdict")
        )

    def sessions(self) -> DataFrame:
        """Return each ``exam_session_id`` whose sittings or invigilator assignments were loaded or appended."""
        loaded_df = self._spark.read.schema("exam_session_id bigint").parquet(
            f"{self._folder}/sessions"
        )
        return loaded_df.union(self.appended.batches())

    def validation_report(self) -> DataFrame:
        """Return the violation count for every rule the extracts were validated against."""
        return self._spark.read.parquet(f"{self._folder}/validation_report")

    def write_table(self, name: str, df: DataFrame) -> None:
        """Write a dimension table, ``sessions`` or ``validation_report``."""
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(f"{self._folder}/{name}")

    def write_fact(self, name: str, df: DataFrame) -> None:
        """Write fact rows that have a ``verdict``. Files are sorted by center so that scans can skip other centers."""
        partitions = [
            "verdict",
            *(["session_date_key"] if "session_date_key" in df.columns else []),
        ]
        sorted_df = df.sortWithinPartitions(*partitions, "center_id")
        sorted_df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            *partitions
        ).parquet(f"{self._folder}/{name}")

    def _stored(self, name: str) -> DataFrame:
        table = WAREHOUSE[name]
        extra_ddl = (
            ", verdict string"
            if name in FACTS
            else f", {DETAILS_VERSION_COL} bigint" * (name == "dim_invigilator")
        )
        loaded_df = self._spark.read.schema(table.ddl + extra_ddl).parquet(
            f"{self._folder}/{name}"
        )
        if name not in (*SESSION_FACTS, *SESSION_DIMENSIONS) or self.appended.is_empty:
            return loaded_df
        appended_df = self.appended.read(name, table.ddl + extra_ddl)
        if name == "dim_invigilator":
            return latest_per_key(
                loaded_df.unionByName(appended_df), [table.key], [DETAILS_VERSION_COL]
            )
        # Deduplicate dimensions, since sessions appended together may each have added the same candidate or date.
        return loaded_df.unionByName(
            appended_df if name in FACTS else appended_df.dropDuplicates([table.key])
        )
