"""Streaming monitors for new and updated complaints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.plans.star import Star
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.schemas import EXTRACTS
from hallwatch.streaming.tables import VersionedTable

SEVERE_LEVELS = ("high", "critical")


class CurrentComplaints(VersionedTable):
    """A persisted table with the most recently received version of each complaint."""

    extract = "complaint"

    def __init__(self, store: BatchStore, **options):
        super().__init__(
            store,
            EXTRACTS[self.extract].ddl,
            ["complaint_id"],
            "received_at",
            **options
        )

    def current(self) -> DataFrame:
        """Return the latest version of each complaint."""
        return self.rows()


class DailyComplaints(CurrentComplaints):
    """Complaint counts per state and day. A corrected complaint counts toward its new center's state and new date.

    Retractions repeat the ``state_name`` lookup, so start a new store if a center is reassigned to another state.
    """

    def __init__(self, store: BatchStore, star: Star, **options):
        self._states = star["dim_center"].selectExpr(
            "center_id AS exam_center_id", "state_name"
        )
        super().__init__(
            store,
            contributions=self._count,
            group=["state_name", "complaint_date"],
            **options
        )

    def current(self) -> DataFrame:
        """Return the ``complaints`` and ``severe`` counts for each state and day with at least one complaint."""
        return self.totals().filter("complaints > 0")

    def _count(self, changes_df: DataFrame, _: Column) -> DataFrame:
        return (
            changes_df.filter("complaint_date IS NOT NULL")
            .join(self._states, "exam_center_id", "left")
            .select(
                F.coalesce("state_name", F.lit("unknown")).alias("state_name"),
                "complaint_date",
                F.col("sign").alias("complaints"),
                F.when(F.col("severity").isin(*SEVERE_LEVELS), F.col("sign"))
                .otherwise(0)
                .alias("severe"),
            )
        )
