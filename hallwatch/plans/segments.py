"""Operational segmentation of centers, to distinguish poorly equipped centers from potentially fraudulent ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.functions.numbers import round_half_even
from hallwatch.operators.kmeans import kmeans_segments
from hallwatch.plans.features import FEATURES, LABEL, CenterFeatures
from hallwatch.plans.star import open_star

# Segment labels.
HIGH_RISK = "High-Risk Operational Profile"
CONSTRAINED = "Resource-Constrained"
WELL_RESOURCED = "High-Performing / Well-Resourced"


def segment_centers(features: CenterFeatures, num_segments: int = 4) -> DataFrame:
    """Return each center's ``kmeans_segment`` and its ``squared_distance`` to the segment centroid."""
    assignments = kmeans_segments(
        features.standardized, "center_id", FEATURES, k=num_segments
    )
    return assignments.withColumnRenamed("segment", "kmeans_segment")


def profile_segments(features: DataFrame, assignments: DataFrame) -> DataFrame:
    """Summarize each segment with unscaled feature means, size, percentage of anomalous centers and a label."""
    profiles = (
        features.join(assignments, "center_id")
        .groupBy("kmeans_segment")
        .agg(
            *(round_half_even(F.avg(feature)).alias(feature) for feature in FEATURES),
            F.count("*").alias("n_centers"),
            round_half_even(
                F.try_divide(100 * F.count_if(LABEL), F.count(LABEL))
            ).alias("pct_anomalous"),
        )
    )
    return label_segments(profiles)


def label_segments(profiles: DataFrame) -> DataFrame:
    """Label each segment by its percentage of anomalous centers, or else by its camera count relative to the median.

    The unpartitioned window is safe because there are only a few segments.
    """
    has_few_cameras = F.col("cctv_camera_count") < F.median("cctv_camera_count").over(
        Window.partitionBy()
    )
    label = (
        F.when(F.col("pct_anomalous") > 50, HIGH_RISK)
        .when(has_few_cameras, CONSTRAINED)
        .otherwise(WELL_RESOURCED)
    )
    return profiles.withColumn("segment_label", label)


def center_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the centers into four segments with k-means."""
    return segment_centers(CenterFeatures.of(open_star(spark, data_dir)))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and label each of the four segments."""
    features = CenterFeatures.of(open_star(spark, data_dir))
    return profile_segments(features.table, segment_centers(features))
