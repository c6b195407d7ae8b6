"""Star schema access for reports and models, backed by a loaded warehouse or derived from extracts on the fly."""

import copy
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.plans import dimensions, facts
from hallwatch.plans.results import (
    QUALIFIED,
    SHEET_KEY,
    compute_pass_marks,
    get_latest_scores,
)
from hallwatch.plans.sittings import (
    MEASURES,
    center_rates,
    is_present,
    count_attendance,
)
from hallwatch.runtime import run_concurrently, materialize
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.extracts import Extracts, Tables
from hallwatch.sources.warehouse import Warehouse

BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    "dim_date": dimensions.dim_date,
    "dim_candidate_category": dimensions.dim_candidate_category,
    "dim_pwbd_status": dimensions.dim_pwbd_status,
    "dim_candidate": dimensions.dim_candidate,
    "dim_center": dimensions.dim_center,
    "dim_session": dimensions.dim_session,
    "dim_invigilator": dimensions.dim_invigilator,
    "dim_question_paper_set": dimensions.dim_question_paper_set,
    "fact_exam_performance": facts.fact_exam_performance,
    "fact_complaint": facts.fact_complaint,
    **{table: partial(facts.event_fact, table) for table in facts.EVENT_KINDS},
    "fact_audit": facts.fact_audit,
    "fact_audit_finding": facts.fact_audit_finding,
    "fact_invigilator_assignment": facts.fact_invigilator_assignment,
}


class Star:
    """Provides warehouse tables by name and the sitting counts that reports aggregate.

    Sitting counts include ``candidate_id``, ``exam_session_id`` and a ``center_id`` that may be missing from the
    center dimension. Use the narrowest of ``attendance``, ``sittings`` and ``graded_sittings`` that has the columns
    you need, because each wider one may cost an extra join.
    """

    def __init__(self, table: Callable[[str], DataFrame]):
        self._table = table
        self._opened: dict[str, DataFrame] = {}
        self._stored_rates: DataFrame | None = None
        self._stored_scores: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._table(name)
        return self._opened[name]

    @cached_property
    def centers(self) -> DataFrame:
        """The center dimension, for callers that do not need location names."""
        return self["dim_center"]

    @cached_property
    def session_dates(self) -> DataFrame:
        """The ``session_date`` of each ``exam_session_id``."""
        return self["dim_session"].selectExpr(
            "session_id AS exam_session_id", "session_date"
        )

    @cached_property
    def attendance(self) -> DataFrame:
        """The ``sittings`` and ``present`` counts, without score measures."""
        return self.sittings.drop(*MEASURES)

    @cached_property
    def sittings(self) -> DataFrame:
        """Attendance counts plus the measures from the latest score record."""
        return self.graded_sittings.drop("passed")

    @cached_property
    def graded_sittings(self) -> DataFrame:
        """Attendance counts and score measures, plus the number of present sittings that ``passed``."""
        fact = self["fact_exam_performance"].withColumn(
            "present", is_present().cast("bigint")
        )
        return fact.selectExpr(
            "candidate_id",
            "session_id AS exam_session_id",
            "center_id",
            "1L AS sittings",
            "present",
            *MEASURES,
            f"if(qualification_status = '{QUALIFIED}', present, 0L) AS passed",
        )

    @cached_property
    def finding_counts(self) -> DataFrame:
        """The ``finding_count`` of each ``center_id`` that has audit findings."""
        return (
            self["fact_audit_finding"]
            .groupBy("center_id")
            .agg(F.count("*").alias("finding_count"))
        )

    def center_rates(self, sitting_counts: DataFrame) -> DataFrame:
        """Return totals, rates and means per center for ``sitting_counts``, which must come from this star.

        Materialized rates are reused when available and may include additional columns.
        """
        return (
            center_rates(sitting_counts)
            if self._stored_rates is None
            else self._stored_rates
        )

    def store_center_rates(self) -> None:
        """Materialize the per-center rates once for reuse by the risk index, models and statistics in a job."""
        self._stored_rates = materialize(center_rates(self.graded_sittings))

    def centers_with(self, *columns: str) -> DataFrame:
        """Return the cheapest form of the center dimension that contains ``columns``."""
        return (
            self.centers
            if set(columns) <= set(self.centers.columns)
            else self["dim_center"]
        )

    def stored(self, names: Collection[str]) -> Tables:
        """Return the named tables for repeated reads. Tables in a loaded warehouse are already materialized."""
        return {name: self[name] for name in names}

    def present_scores(self, *center_cols: str) -> DataFrame:
        """Return ``total_score`` values with their ``present`` counts and ``center_cols``, for known centers only."""
        if self._stored_scores is not None:
            return self._stored_scores
        return with_center_details(
            self.sittings.filter("present > 0"), self, *center_cols
        )

    def with_stored_scores(self, *center_cols: str) -> "Star":
        """Return a copy with center rates and score frequencies by ``center_cols`` materialized for reuse."""
        score_counts = (
            self.present_scores(*center_cols)
            .groupBy(*center_cols, "total_score")
            .agg(F.sum("present").alias("present"))
        )
        star_copy = copy.copy(self)
        star_copy._stored_scores = materialize(score_counts)
        if star_copy._stored_rates is None:
            star_copy.store_center_rates()
        return star_copy


class DerivedStar(Star):
    """A star schema derived from extracts. Sitting counts are computed without building the main fact table.

    ``traits`` lists additional columns of the candidate extract to include in the sitting counts.
    """

    def __init__(self, extracts: Tables, traits: Sequence[str] = ()):
        super().__init__(lambda name: BUILDERS[name](extracts))
        self._extracts = extracts
        self._traits = traits

    @cached_property
    def centers(self) -> DataFrame:
        return self._extracts["exam_center"].withColumnRenamed(
            "exam_center_id", "center_id"
        )

    @cached_property
    def session_dates(self) -> DataFrame:
        return self._extracts["exam_session"].select("exam_session_id", "session_date")

    @cached_property
    def attendance(self) -> DataFrame:
        return self._at_centers(count_attendance(self._extracts["allocation"]))

    @cached_property
    def sittings(self) -> DataFrame:
        return self._at_centers(
            count_attendance(self._extracts["allocation"]).join(
                self._sheets, SHEET_KEY, "left"
            )
        )

    @cached_property
    def graded_sittings(self) -> DataFrame:
        graded = self.sittings.join(
            compute_pass_marks(self._sheets), "exam_session_id", "left"
        )
        return graded.withColumn(
            "passed", F.expr("if(total_score >= pass_mark, present, 0L)")
        ).drop("pass_mark")

    @cached_property
    def finding_counts(self) -> DataFrame:
        audits = self._extracts["center_audit"].selectExpr(
            "audit_id",
            "exam_center_id AS center_id",
            "size(array_compact(findings)) AS findings",
        )
        audits_with_findings = audits.filter("findings > 0").distinct()
        return audits_with_findings.groupBy("center_id").agg(
            F.sum("findings").alias("finding_count")
        )

    def stored(self, names: Collection[str]) -> Tables:
        def materialize_table(name: str) -> DataFrame:
            return materialize(self[name])

        return dict(
            zip(
                names,
                run_concurrently(
                    self.centers.sparkSession,
                    *(partial(materialize_table, name) for name in names),
                ),
            )
        )

    @cached_property
    def _sheets(self) -> DataFrame:
        return get_latest_scores(
            self._extracts["score"].select(*SHEET_KEY, "score_id", *MEASURES)
        ).drop("score_id")

    def _at_centers(self, sitting_counts: DataFrame) -> DataFrame:
        registrations = facts.get_registrations(self._extracts["candidate"])
        return sitting_counts.join(
            registrations.select("candidate_id", "center_id", *self._traits),
            "candidate_id",
        )


def open_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the star schema in ``data_dir``, which holds either a loaded warehouse or raw extracts."""
    if any(BatchStore(spark, data_dir).newest_first()):
        return Star(Warehouse.current(spark, data_dir).table)
    return DerivedStar(Extracts(spark, data_dir))


def with_center_details(df: DataFrame, star: Star, *columns: str) -> DataFrame:
    """Inner join to the center dimension to add ``columns``, dropping rows with an unknown ``center_id``."""
    return df.join(
        star.centers_with(*columns).select("center_id", *columns), "center_id"
    )
