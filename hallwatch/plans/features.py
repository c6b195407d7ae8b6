"""The ten center-level features shared by all detectors, the classifier and the segmentation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hallwatch.operators.joins import with_event_counts
from hallwatch.operators.scaling import Scaler
from hallwatch.plans.star import Star, open_star
from hallwatch.runtime import materialize_with_count

# Model inputs, in fixed order. Attribution ties are broken in favor of the later feature.
FEATURES = (
    "avg_score",
    "score_std",
    "avg_response_time_variance",
    "avg_changed_answer_rate",
    "complaint_count",
    "incident_count",
    "cctv_camera_count",
    "biometric_device_count",
    "perimeter_security_rating",
    "internet_reliability_score",
)

# Ground-truth label for training the classifier and evaluating the detectors. Never used as a feature.
LABEL = "is_anomalous"


def build_feature_table(star: Star) -> DataFrame:
    """Build one row per center with present candidates: ``n_present``, the features (0 if null) and the label."""
    behavior_features = star.center_rates(star.sittings).selectExpr(
        "center_id",
        "present AS n_present",
        "avg_score",
        "score_std",
        "avg_rt_variance AS avg_response_time_variance",
        "avg_changed_correct_rate AS avg_changed_answer_rate",
    )
    centers = with_event_counts(
        behavior_features.filter("n_present > 0").join(star.centers, "center_id"),
        "center_id",
        complaint_count=star["fact_complaint"],
        incident_count=star["fact_incident"],
    )
    imputed_exprs = (
        f"coalesce(double({feature}), 0D) AS {feature}" for feature in FEATURES
    )
    return centers.selectExpr("center_id", "n_present", *imputed_exprs, LABEL)


@dataclass(frozen=True)
class CenterFeatures:
    """The materialized feature table and its row count. Models read this and never rescan the candidate-level facts."""

    table: DataFrame
    count: int

    @classmethod
    def of(cls, star: Star) -> "CenterFeatures":
        return cls(*materialize_with_count(build_feature_table(star)))

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.table, FEATURES)

    @cached_property
    def standardized(self) -> DataFrame:
        """The features as z-scores, without the label."""
        return self.scaler.transform(self.table.select("center_id", *FEATURES))


def center_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix: answering behavior, complaints, incidents and infrastructure for each center."""
    return build_feature_table(open_star(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features so that none dominates distance calculations. Centers are weighted equally."""
    return CenterFeatures.of(open_star(spark, data_dir)).standardized
