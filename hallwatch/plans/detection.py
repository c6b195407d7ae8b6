"""Three unsupervised anomaly detectors for centers and their majority-vote ensemble. No detector uses the label."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.functions.bands import confidence_tier
from hallwatch.operators.dbscan import run_dbscan
from hallwatch.operators.evaluation import evaluate_flags
from hallwatch.operators.isolation_forest import isolation_scores
from hallwatch.operators.joins import attach
from hallwatch.operators.neighbors import compute_local_outlier_factors
from hallwatch.operators.outliers import flag_top_fraction
from hallwatch.operators.ranking import with_row_position
from hallwatch.plans.features import FEATURES, LABEL, CenterFeatures
from hallwatch.plans.star import open_star
from hallwatch.runtime import run_concurrently, materialize

DETECTOR_FLAGS = {
    "isolation_forest": "isolation_forest_anomaly",
    "lof": "lof_anomaly",
    "dbscan": "dbscan_anomaly",
}

# Radius within which the approximate neighbor search probes other cells, as a fraction of the exact search radius.
APPROXIMATE_REACH = 0.6


def isolate_centers(features: CenterFeatures) -> DataFrame:
    """Compute isolation forest scores, offset so that the flagged top 5 percent of centers have positive scores."""
    scores = isolation_scores(
        features.standardized, "center_id", FEATURES, count=features.count
    )
    flagged = flag_top_fraction(scores.select("center_id", "raw_score"), "raw_score")
    return flagged.withColumnsRenamed(
        {"excess": "isolation_forest_score", "flagged": "isolation_forest_anomaly"}
    )


def compare_with_peers(
    features: CenterFeatures, neighbors: int = 15, reach: float = 1.0
) -> DataFrame:
    """Compute local outlier factors (LOF) and flag the top 5 percent.

    A dense cluster of more than ``neighbors`` anomalous centers is not flagged, as they are each other's neighbors.
    """
    lof_scores = compute_local_outlier_factors(
        features.standardized, "center_id", FEATURES, neighbors, reach
    )
    return (
        flag_top_fraction(lof_scores, "lof_score")
        .drop("excess")
        .withColumnRenamed("flagged", "lof_anomaly")
    )


def cluster_centers(
    features: CenterFeatures, eps: float = 1.8, min_samples: int = 4
) -> DataFrame:
    """Run DBSCAN and number the clusters from 0 by smallest core point id. Noise points get -1 and are flagged."""
    members = materialize(
        run_dbscan(features.standardized, "center_id", FEATURES, eps, min_samples)
    )
    cluster_labels = with_row_position(
        members.filter("center_id = cluster_id").select("cluster_id"), ["cluster_id"]
    )
    return features.table.join(
        attach(members, cluster_labels, "cluster_id"), "center_id", "left"
    ).selectExpr(
        "center_id",
        "coalesce(is_core, false) AS is_core",
        "coalesce(int(position), -1) AS dbscan_cluster",
        "position IS NULL AS dbscan_anomaly",
    )


def with_ensemble_vote(flags: DataFrame, min_votes: int = 2) -> DataFrame:
    """Add each center's detector vote count, ensemble anomaly flag and confidence tier."""
    votes = F.expr(" + ".join(f"int({flag})" for flag in DETECTOR_FLAGS.values()))
    return flags.withColumns(
        {
            "ensemble_anomaly_votes": votes,
            "ensemble_anomaly": votes >= min_votes,
            "ml_ensemble_confidence": confidence_tier(votes),
        }
    )


def run_detectors(features: CenterFeatures) -> DataFrame:
    """Run the detectors concurrently. Return one row per center with their outputs, the ensemble vote and the label."""
    detectors = (isolate_centers, compare_with_peers, cluster_centers)
    spark = features.standardized.sparkSession
    detections = features.table.select("center_id", LABEL)
    for detector_output in run_concurrently(
        spark, *(partial(detector, features) for detector in detectors)
    ):
        detections = detections.join(detector_output, "center_id")
    return with_ensemble_vote(detections)


def evaluate_detectors(detections: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each detector and the ensemble."""
    return evaluate_flags(
        detections,
        {**DETECTOR_FLAGS, "ensemble": "ensemble_anomaly"},
        LABEL,
        name="detector",
    )


def isolation_forest_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag centers that are global outliers using an isolation forest."""
    return isolate_centers(CenterFeatures.of(open_star(spark, data_dir)))


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag centers that are local outliers relative to their 15 nearest neighbors."""
    return compare_with_peers(CenterFeatures.of(open_star(spark, data_dir)))


def approx_local_outlier_factor(
    spark: SparkSession, data_dir: str, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Estimate local outlier factors using approximate nearest neighbors to reduce the number of comparisons."""
    return compare_with_peers(
        CenterFeatures.of(open_star(spark, data_dir)), reach=reach
    ).drop("k_distance")


def dbscan_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster centers with DBSCAN and flag the noise points."""
    return cluster_centers(CenterFeatures.of(open_star(spark, data_dir)))


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag centers that at least two of the three detectors classify as anomalous."""
    return run_detectors(CenterFeatures.of(open_star(spark, data_dir))).select(
        "center_id",
        *DETECTOR_FLAGS.values(),
        "ensemble_anomaly_votes",
        "ensemble_anomaly",
        "ml_ensemble_confidence",
    )


def detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector and the ensemble against the ground-truth labels."""
    return evaluate_detectors(
        run_detectors(CenterFeatures.of(open_star(spark, data_dir)))
    )
