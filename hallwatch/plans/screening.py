"""Anomaly screening of individual registrations and score records. A flag is a lead for manual review, not proof."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.operators.components import connected_components, map_ids_to_components
from hallwatch.operators.dbscan import run_dbscan
from hallwatch.operators.isolation_forest import isolation_scores
from hallwatch.operators.joins import attach, with_totals
from hallwatch.operators.outliers import flag_top_fraction
from hallwatch.operators.scaling import Scaler
from hallwatch.plans.results import SHEET_KEY, SUBJECTS, get_latest_scores
from hallwatch.plans.sittings import is_present
from hallwatch.runtime import materialize, materialize_with_count
from hallwatch.sources.extracts import Extracts

SHEET_FEATURES = (*SUBJECTS, "response_time_variance", "changed_answer_correct_rate")
IDENTIFIERS = ("national_id_number", "device_fingerprint")


def _get_complete_sheets(scores: DataFrame) -> DataFrame:
    feature_exprs = (f"double({feature}) AS {feature}" for feature in SHEET_FEATURES)
    return get_latest_scores(
        scores.selectExpr(*SHEET_KEY, "score_id", *feature_exprs)
    ).dropna()


def link_candidates(
    candidates: DataFrame, identifier_cols: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Return candidates transitively linked by shared identifiers, with their group's id, size and center count.

    Each shared value is represented by its lowest candidate id (``anchor``). A value shared by thousands thus yields
    one edge per candidate instead of one per pair, and only candidates with multiple shared values connect anchors.
    """
    candidate_identifiers = candidates.select(
        "candidate_id",
        "assigned_center_id",
        F.posexplode(F.array(*identifier_cols)).alias("kind", "value"),
    ).filter("value <> ''")
    shared_identifiers = (
        candidate_identifiers.groupBy("kind", "value")
        .agg(
            F.min("candidate_id").alias("anchor"),
            F.max("candidate_id").alias("highest"),
        )
        .filter("anchor < highest")
        .drop("highest")
    )
    linked_candidates = materialize(
        attach(
            candidate_identifiers,
            materialize(shared_identifiers),
            ["kind", "value"],
            "inner",
        )
        .groupBy("candidate_id", "assigned_center_id")
        .agg(
            F.min("anchor").alias("group_id"), F.collect_set("anchor").alias("anchors")
        )
    )
    components = connected_components(
        linked_candidates.selectExpr("group_id AS a", "explode(anchors) AS b")
    )
    members = materialize(
        map_ids_to_components(linked_candidates.drop("anchors"), "group_id", components)
    )
    group_aggs = {
        "group_size": F.count("*"),
        "centers": F.count_distinct("assigned_center_id"),
    }
    return with_totals(members, ["group_id"], **group_aggs).drop("assigned_center_id")


def linked_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate registrations, grouped by shared national id or registration device."""
    return link_candidates(Extracts(spark, data_dir)["candidate"])


def isolation_forest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an isolation forest on complete records' subject scores and answering behavior; flag the top 5 percent."""
    features, row_count = materialize_with_count(
        _get_complete_sheets(Extracts(spark, data_dir)["score"])
    )
    scored = isolation_scores(features, "score_id", SHEET_FEATURES, count=row_count)
    return flag_top_fraction(scored.drop(*SHEET_FEATURES), "raw_score").drop("excess")


def room_score_clusters(
    spark: SparkSession, data_dir: str, eps: float = 0.8, min_samples: int = 4
) -> DataFrame:
    """Cluster candidates with near-identical scores and answering behavior per room and session using DBSCAN.

    Features are standardized nationally, so ``eps`` has the same scale in every room.
    """
    extracts = Extracts(spark, data_dir)
    room_key = ["room_id", "exam_session_id"]
    present_allocations = extracts["allocation"].filter(
        is_present() & F.col("room_id").isNotNull()
    )
    sittings = present_allocations.select(
        "allocation_id", "candidate_id", *room_key
    ).distinct()
    features = materialize(
        attach(
            sittings, _get_complete_sheets(extracts["score"]), SHEET_KEY, "inner"
        ).drop("candidate_id", "score_id")
    )
    standardized = Scaler.fit(features, SHEET_FEATURES).transform(features)
    members = materialize(
        run_dbscan(
            standardized, "allocation_id", SHEET_FEATURES, eps, min_samples, by=room_key
        )
    )
    members_with_size = with_totals(members, ["cluster_id"], cluster_size=F.count("*"))
    return features.select("allocation_id", *room_key).join(
        members_with_size, "allocation_id"
    )
