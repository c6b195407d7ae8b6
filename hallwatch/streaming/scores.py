"""Monitor centers for score anomalies while answer sheets are still being scored and rescored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.joins import with_totals
from hallwatch.plans.results import SHEET_KEY
from hallwatch.plans.risk import behavior_bounds, score_anomaly_component
from hallwatch.plans.sittings import MEASURES, aggregate_sittings, with_rates
from hallwatch.plans.star import Star, with_center_details
from hallwatch.runtime import create_scratch_dir
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.key_ranges import write_sorted_by_key
from hallwatch.sources.schemas import EXTRACTS, Table
from hallwatch.streaming.tables import VersionedTable

_SCORE_TABLE = Table(
    {
        name: EXTRACTS["score"].columns[name]
        for name in (*SHEET_KEY, "score_id", *MEASURES)
    }
)


class CenterScoreMonitor(VersionedTable):
    """Per-center averages and score anomaly index, based on the latest score for each answer sheet.

    Attendance is read from ``star`` once. Sums are exact, so rescoring fully retracts the previous score.
    """

    extract = "score"

    def __init__(self, store: BatchStore, star: Star, **options):
        present_df = with_center_details(
            star.attendance.filter("present > 0").drop("sittings"), star
        )
        folder = create_scratch_dir(store.spark, "attendance")
        write_sorted_by_key(present_df, "candidate_id", folder)
        self._present = store.spark.read.schema(present_df.schema).parquet(folder)
        super().__init__(
            store,
            _SCORE_TABLE.ddl,
            SHEET_KEY,
            "score_id",
            self._total,
            group=["center_id"],
            **options,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super().absorb(
            _SCORE_TABLE.conform(batch_df.filter("candidate_id IS NOT NULL")), batch_id
        )

    def current(self) -> DataFrame:
        """Return one row per center with at least one scored answer sheet from a candidate who was present."""
        metrics_df = with_totals(with_rates(self.totals()), **behavior_bounds())
        return metrics_df.select(
            "center_id",
            F.col("present").alias("scored"),
            *MEASURES.values(),
            score_anomaly_component().alias("score_anomaly_index"),
        )

    def _total(self, changes_df: DataFrame, key_filter: Column) -> DataFrame:
        signed_df = changes_df.join(
            self._present.filter(key_filter), SHEET_KEY
        ).withColumn("present", F.expr("present * sign"))
        return aggregate_sittings(signed_df, ["center_id"])
