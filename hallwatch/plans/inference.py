"""The statistical baseline: hypothesis tests, correlations, intervals and outlier rules that need no trained model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.functions.bands import tier
from hallwatch.functions.statistics import wald_margin
from hallwatch.operators.evaluation import evaluate_flags, roc_auc
from hallwatch.operators.hypothesis_tests import (
    chi_square_test,
    complete_contingency_table,
    correlation_matrix,
    cross_tabulate,
    one_way_anova,
)
from hallwatch.operators.joins import with_event_counts, union_all
from hallwatch.operators.outliers import iqr_outliers, zscore_outliers
from hallwatch.plans.centers import compute_center_means
from hallwatch.plans.risk import COMPOSITE_SCORE_COL, WEIGHTS, risk_scores
from hallwatch.plans.star import Star, open_star, with_center_details
from hallwatch.runtime import run_concurrently, materialize_with_count

# Camera tiers: 0 to 2, 3 to 5 and 6 to 100 cameras.
CAMERA_TIER_EDGES = (-1, 2, 5, 100)
CAMERA_TIERS = ("low", "medium", "high")

INFRASTRUCTURE_COLUMNS = (
    "cctv_camera_count",
    "biometric_device_count",
    "perimeter_security_rating",
    "internet_reliability_score",
)
SMALL_SAMPLE_THRESHOLD = 50


def _complaints_by_state(star: Star) -> DataFrame:
    complaints_with_state = with_center_details(
        star["fact_complaint"], star, "state_name"
    )
    return cross_tabulate(complaints_with_state, "state_name", "complaint_category")


def state_independence_tests(star: Star) -> DataFrame:
    """Run chi-square independence tests of state against complaint category and against the center label."""
    centers = star["dim_center"]
    crosstabs = run_concurrently(
        centers.sparkSession,
        partial(_complaints_by_state, star),
        partial(cross_tabulate, centers, "state_name", "is_anomalous"),
    )
    return union_all(
        chi_square_test(crosstab, "state_name", variable).select(
            F.lit(variable).alias("variable"), "*"
        )
        for variable, crosstab in zip(("complaint_category", "is_anomalous"), crosstabs)
    )


def camera_tier_test(star: Star) -> DataFrame:
    """Run a one-way ANOVA of candidate scores across the camera tiers of their centers."""
    camera_tier = tier(F.col("cctv_camera_count"), CAMERA_TIER_EDGES, CAMERA_TIERS)
    scores = star.present_scores("cctv_camera_count").withColumn("tier", camera_tier)
    return one_way_anova(
        scores, "tier", "total_score", weight="present"
    ).withColumnRenamed("groups", "tiers")


def correlate_infrastructure(star: Star) -> DataFrame:
    """Compute the correlation matrix of the centers' infrastructure metrics and complaint counts."""
    centers = with_event_counts(
        star.centers, "center_id", complaint_count=star["fact_complaint"]
    )
    return correlation_matrix(centers, [*INFRASTRUCTURE_COLUMNS, "complaint_count"])


def pass_rates(star: Star, small_sample: int = SMALL_SAMPLE_THRESHOLD) -> DataFrame:
    """Compute each center's pass rate among present candidates, with a 95% Wald interval (not clipped to [0, 1])."""
    rate = F.col("pass_rate")
    margin = wald_margin(rate, F.col("present"))
    return with_center_details(
        star.center_rates(star.graded_sittings).filter("present > 0"), star
    ).select(
        "center_id",
        F.col("present").alias("n_candidates"),
        rate,
        (rate - margin).alias("ci_low"),
        (rate + margin).alias("ci_high"),
        (2 * margin).alias("ci_width"),
        (F.col("present") < small_sample).alias("small_sample"),
    )


def small_sample_summary(intervals: DataFrame) -> DataFrame:
    """Return one row with the count and mean interval width of the small-sample centers in ``pass_rates``."""
    return intervals.filter("small_sample").selectExpr(
        "count(*) AS small_centers", "avg(ci_width) AS small_ci_width"
    )


def mean_score_outliers(star: Star) -> DataFrame:
    """Return each center's mean score with z-score and IQR outlier flags."""
    means, center_count = materialize_with_count(
        compute_center_means(star, "is_anomalous")
    )
    return iqr_outliers(
        zscore_outliers(means, "avg_score"), "avg_score", count=center_count
    )


def evaluate_outlier_rules(outliers: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for the two rules in ``mean_score_outliers``."""
    return evaluate_flags(
        outliers,
        {"zscore": "z_outlier", "iqr": "iqr_outlier"},
        "is_anomalous",
        name="rule",
    )


def state_category_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by state and category, including zero cells, with the counts expected under independence."""
    return complete_contingency_table(
        _complaints_by_state(open_star(spark, data_dir)),
        "state_name",
        "complaint_category",
    )


def chi_square_state_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the complaint category and the center anomaly label depend on the state."""
    return state_independence_tests(open_star(spark, data_dir))


def anova_camera_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether scores differ between centers in the low, medium and high camera tiers."""
    return camera_tier_test(open_star(spark, data_dir))


def infrastructure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether weak infrastructure correlates with complaints."""
    return correlate_infrastructure(open_star(spark, data_dir))


def pass_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rate confidence intervals per center, so that small centers are not flagged for sampling noise."""
    return pass_rates(open_star(spark, data_dir))


def center_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the centers whose mean score is an outlier."""
    return mean_score_outliers(open_star(spark, data_dir))


def outlier_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the z-score and IQR outlier rules detect the known anomalous centers."""
    return evaluate_outlier_rules(center_score_outliers(spark, data_dir))


def risk_index_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the risk index and each of its components against the anomaly label."""
    scores = risk_scores(open_star(spark, data_dir), "is_anomalous")
    return roc_auc(scores, [*WEIGHTS, COMPOSITE_SCORE_COL], "is_anomalous", "center_id")
