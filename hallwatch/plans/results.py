"""Candidate results: the latest score record with its rank, percentile and qualification status per session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.operators.joins import attach
from hallwatch.operators.ranking import compute_rank_counts
from hallwatch.operators.versions import latest_per_key
from hallwatch.runtime import materialize
from hallwatch.sources.extracts import Extracts

SHEET_KEY = ["candidate_id", "exam_session_id"]
SUBJECTS = ("physics_score", "chemistry_score", "biology_score")
QUALIFIED = "qualified"


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score record for each candidate and session."""
    return latest_per_key(
        scores.filter("candidate_id IS NOT NULL"), SHEET_KEY, ["score_id"]
    )


def with_subject_total(
    scores: DataFrame, subject_cols: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Set ``total_score`` to the sum of the subject scores, rounded half-even to one decimal. Null if any is null."""
    total = F.bround(F.expr(" + ".join(f"`{subject}`" for subject in subject_cols)), 1)
    return scores.withColumn("total_score", total.cast("decimal(7,2)"))


def build_grading_scale(scores: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Compute ``rank``, ``percentile`` and ``qualification_status`` for each distinct total score per session.

    Ties share the best rank and use their mean position for the percentile. A total qualifies at or above the
    session's exact ``cutoff`` quantile. Ranking distinct totals keeps the ranking cost independent of session size.
    """
    session_size = "(below + equal + above)"
    percentile_thousandths = (
        f"(100000 * (2 * below + equal + 1) + {session_size}) div (2 * {session_size})"
    )
    meets_cutoff = f"below + equal - 1 >= ({session_size} - 1) * {cutoff}"
    return compute_rank_counts(
        scores, "total_score", by=["exam_session_id"]
    ).selectExpr(
        "exam_session_id",
        "total_score",
        "above + 1 AS rank",
        f"CAST(({percentile_thousandths}) * 0.001 AS decimal(6,3)) AS percentile",
        f"if({meets_cutoff}, '{QUALIFIED}', 'not_qualified') AS qualification_status",
    )


def with_results(
    df: DataFrame, latest_scores: DataFrame, cutoff: float = 0.5
) -> DataFrame:
    """Add rank, percentile and qualification status to ``df``, relative to the session's ``latest_scores``."""
    return attach(
        df,
        materialize(build_grading_scale(latest_scores, cutoff)),
        ["exam_session_id", "total_score"],
    )


def compute_pass_marks(scores: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Compute and materialize each session's ``pass_mark``, the lowest qualifying total score."""
    qualifying = build_grading_scale(scores, cutoff).filter(
        f"qualification_status = '{QUALIFIED}'"
    )
    return materialize(
        qualifying.groupBy("exam_session_id").agg(
            F.expr("min(total_score) AS pass_mark")
        )
    )


def publish_candidate_results(
    spark: SparkSession, data_dir: str, from_subjects: bool = False
) -> DataFrame:
    """Return each scored candidate's national rank, percentile and qualification status against the session median.

    If ``from_subjects`` is true, recompute totals from the subject scores instead of using the reported totals.
    """
    latest_scores = get_latest_scores(Extracts(spark, data_dir)["score"])
    latest_scores = (
        with_subject_total(latest_scores) if from_subjects else latest_scores
    )
    totals = materialize(
        latest_scores.select(*SHEET_KEY, "total_score").filter(
            "total_score IS NOT NULL"
        )
    )
    return with_results(totals, totals)


def results_from_subject_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute results from subject scores. ``status_changed`` flags a status that differs under reported totals."""
    scores = get_latest_scores(Extracts(spark, data_dir)["score"]).withColumn(
        "reported_total", F.col("total_score")
    )
    totals = materialize(
        with_subject_total(scores).select(*SHEET_KEY, "total_score", "reported_total")
    )
    reported_pass_marks = compute_pass_marks(
        totals.selectExpr("exam_session_id", "reported_total AS total_score")
    )
    return (
        with_results(totals.filter("total_score IS NOT NULL"), totals)
        .join(reported_pass_marks, "exam_session_id", "left")
        .selectExpr(
            *SHEET_KEY,
            "total_score",
            "rank",
            "percentile",
            "qualification_status",
            "reported_total",
            f"(qualification_status = '{QUALIFIED}') <> (reported_total >= pass_mark) AS status_changed",
        )
    )
