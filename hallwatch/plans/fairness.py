"""Fairness audit: check scores and flags for regional bias and for bias against under-resourced normal centers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.functions.numbers import round_float_noise
from hallwatch.operators.fairness import (
    CORRELATION_THRESHOLD,
    check_flag_independence,
    group_correlations,
    partial_correlations,
    check_proxy_confounding,
)
from hallwatch.plans.classifier import RiskModel
from hallwatch.plans.detection import run_detectors
from hallwatch.plans.facts import get_registrations
from hallwatch.plans.features import FEATURES, LABEL, CenterFeatures
from hallwatch.plans.risk import (
    COMPOSITE_SCORE_COL,
    risk_scores,
    compute_unrounded_composites,
)
from hallwatch.plans.star import DerivedStar, Star, open_star, with_center_details
from hallwatch.runtime import run_concurrently, materialize
from hallwatch.sources.extracts import Extracts, Tables


def correlate_risk_with_state(star: Star, scores: DataFrame) -> DataFrame:
    """Correlate ``risk_probability`` with each state's indicator, and mark the largest absolute correlation."""
    scores_with_state = materialize(
        with_center_details(
            scores.select("center_id", "risk_probability"), star, "state_name"
        )
    )
    # An unpartitioned window is safe here: its input has one row per state in the master data.
    strength_window = Window.orderBy(
        F.round(F.abs("correlation"), 12).desc_nulls_last(), "group_value"
    )
    return group_correlations(
        scores_with_state, ["state_name"], "risk_probability"
    ).select(
        F.col("group_value").alias("state_name"),
        F.col("members").alias("centers"),
        F.col("mean_score").alias("mean_probability"),
        "correlation",
        "flagged",
        (
            F.col("correlation").isNotNull()
            & (F.row_number().over(strength_window) == 1)
        ).alias("is_largest"),
    )


def check_flag_state_independence(star: Star, detections: DataFrame) -> DataFrame:
    """Test whether ``ensemble_anomaly`` is independent of the state."""
    flags_with_state = with_center_details(
        detections.select("center_id", "ensemble_anomaly"), star, "state_name"
    )
    return check_flag_independence(
        flags_with_state, "state_name", "ensemble_anomaly"
    ).withColumnRenamed("members", "centers")


def check_connectivity_confounding(star: Star, scores: DataFrame) -> DataFrame:
    """Correlate ``risk_probability`` with internet reliability among centers labeled normal."""
    proxy_col = "internet_reliability_score"
    normal_centers = with_center_details(
        scores.filter(~F.col(LABEL)).select("center_id", "risk_probability"),
        star,
        proxy_col,
    )
    result = check_proxy_confounding(normal_centers, proxy_col, "risk_probability")
    return result.withColumnsRenamed(
        {"members": "normal_centers", "score_stddev": "risk_stddev"}
    )


def fairness_state_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the model's risk probability correlates with any single state, without control variables."""
    star = open_star(spark, data_dir)
    return correlate_risk_with_state(
        star, RiskModel.train(CenterFeatures.of(star).table).scores()
    )


def fairness_flag_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the detectors' majority-vote flags are concentrated in some states."""
    star = open_star(spark, data_dir)
    return check_flag_state_independence(star, run_detectors(CenterFeatures.of(star)))


def fairness_proxy_confound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the model penalizes normal centers for poor connectivity."""
    star = open_star(spark, data_dir)
    return check_connectivity_confounding(
        star, RiskModel.train(CenterFeatures.of(star).table).scores()
    )


def risk_index_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the interpretable risk index correlates with any state or building type."""
    attributes = ("state_name", "building_type")
    scores = materialize(
        risk_scores(open_star(spark, data_dir), *attributes).select(
            *attributes, COMPOSITE_SCORE_COL
        )
    )
    return group_correlations(
        scores, attributes, COMPOSITE_SCORE_COL
    ).withColumnRenamed("members", "centers")


def _build_exposures(star: Star, extracts: Tables) -> DataFrame:
    """Build each center's ``exposure``: 1 for its state and building type, and its candidate share per category."""
    center_attributes = star["dim_center"].selectExpr(
        "center_id",
        "stack(2, 'state', state_name, 'building_type', building_type) AS (attribute, level)",
        "1D AS exposure",
    )
    category_names = extracts["lookup_entry"].selectExpr(
        "entry_id AS category_id", "entry_name AS level"
    )
    candidates = get_registrations(extracts["candidate"]).join(
        category_names, "category_id", "left"
    )
    counts = candidates.groupBy("center_id", "level").count()
    shares = counts.selectExpr(
        "center_id",
        "'category'",
        "level",
        "count / sum(count) OVER (PARTITION BY center_id)",
    )
    return center_attributes.union(shares).filter("level IS NOT NULL")


def fairness_controlled_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the index and the model for bias by state, building type or category, controlling for the ten features."""
    extracts = Extracts(spark, data_dir)
    star = DerivedStar(extracts)
    features = CenterFeatures.of(star)
    risk_index, model = run_concurrently(
        spark,
        lambda: compute_unrounded_composites(star),
        lambda: RiskModel.train(features.table),
    )
    scores = risk_index.join(model.scores(), "center_id").selectExpr(
        "center_id", f"{COMPOSITE_SCORE_COL} AS index_r", "risk_probability AS model_r"
    )
    centers = materialize(features.standardized.join(scores, "center_id"))
    correlations = partial_correlations(
        centers,
        "center_id",
        FEATURES,
        ["index_r", "model_r"],
        _build_exposures(star, extracts),
    )
    max_abs_corr = round_float_noise(F.expr("greatest(abs(index_r), abs(model_r), 0D)"))
    return correlations.withColumnRenamed("members", "centers").withColumn(
        "flagged", max_abs_corr > CORRELATION_THRESHOLD
    )
