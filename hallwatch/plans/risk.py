"""The explainable integrity risk index: a weighted sum of six components, each scored from 0 to 100.

Each fact table is first aggregated to one row per center. The components are column expressions over that row and
its peer statistics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.functions.numbers import round_half_away, round_float_noise
from hallwatch.operators.joins import with_event_counts, with_totals
from hallwatch.operators.ranking import percent_rank, get_top_rows, with_rank_counts
from hallwatch.operators.scaling import min_max_bounds, min_max_scaled
from hallwatch.plans.centers import REPORT_ROWS, compute_complaint_rank_counts
from hallwatch.plans.star import Star, open_star, with_center_details
from hallwatch.runtime import materialize

COMPOSITE_SCORE_COL = "composite_integrity_risk_score"

# Component weights for the composite score. They are set by board policy, not fitted to data.
WEIGHTS = {
    "score_anomaly_index": 0.30,
    "complaint_index": 0.25,
    "attendance_index": 0.15,
    "capacity_index": 0.10,
    "infra_risk_index": 0.10,
    "historical_risk_index": 0.10,
}

# Alert thresholds (exclusive) and quick score weights for the two watch list components.
ALERT_THRESHOLDS = {"score_anomaly_index": 60, "complaint_index": 80}
QUICK_WEIGHTS = {"score_anomaly_index": 0.55, "complaint_index": 0.45}

_BEHAVIOR_COLUMNS = ("avg_rt_variance", "avg_changed_correct_rate")
_DETAIL_COLUMNS = ("center_name", "state_name", "is_anomalous")


@dataclass(frozen=True)
class RiskPolicy:
    """Weights and scoring options for the risk index.

    Two components of the established index are counterintuitive: attendance scores highest at the expected rate, and
    the center with the most audit findings scores lowest. This remains the default to keep scores comparable with
    historical ones. The two boolean flags invert those components.
    """

    weights: Mapping[str, float] = field(default_factory=WEIGHTS.copy)
    expected_attendance: float = 0.955
    unusual_attendance_raises_risk: bool = False
    findings_raise_risk: bool = False

    def attendance_part(self) -> Column:
        expected = self.expected_attendance
        closeness = 100 * (1 - F.abs(F.col("attendance_rate") - expected) / expected)
        return 100 - closeness if self.unusual_attendance_raises_risk else closeness

    def historical_part(self) -> Column:
        return percent_rank(
            "finding_standing", descending=not self.findings_raise_risk, scale=100
        )

    def parts(self) -> dict[str, Column]:
        """Return the six unrounded components for ``with_peer_statistics`` output. Each is null if its input is."""
        return {
            "score_anomaly_index": score_anomaly_component(),
            "complaint_index": _complaint_component(),
            "attendance_index": self.attendance_part(),
            "capacity_index": _capacity_component(),
            "infra_risk_index": _equipment_component(),
            "historical_risk_index": self.historical_part(),
        }


CORRECTED_POLICY = RiskPolicy(
    unusual_attendance_raises_risk=True, findings_raise_risk=True
)


def behavior_bounds() -> dict[str, Column]:
    """Return the min-max aggregates across centers that ``score_anomaly_component`` requires."""
    return {
        "variance_extent": min_max_bounds("avg_rt_variance"),
        "rate_extent": min_max_bounds("avg_changed_correct_rate"),
    }


def score_anomaly_component() -> Column:
    """Return a score that is high for low response time variance and a high rate of answers changed to correct."""
    pacing_uniformity = 1 - min_max_scaled("avg_rt_variance", "variance_extent")
    return 50 * pacing_uniformity + 50 * min_max_scaled(
        "avg_changed_correct_rate", "rate_extent"
    )


def _complaint_component() -> Column:
    return percent_rank("complaint_standing", scale=100)


def _capacity_component() -> Column:
    return 100.0 - F.col("internet_reliability_score")


def _equipment_component() -> Column:
    return 100 * (1 - F.try_divide("equipment", "most_equipment"))


def _unrounded_weighted_sum(
    components: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    return sum(
        weight * F.zeroifnull(components[name]) for name, weight in weights.items()
    )


def _rounded_weighted_sum(
    components: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    return round_half_away(_unrounded_weighted_sum(components, weights))


def _round_components(components: Mapping[str, Column]) -> list[Column]:
    return [
        round_half_away(F.zeroifnull(component)).alias(name)
        for name, component in components.items()
    ]


def select_infrastructure(centers: DataFrame, *details: str) -> DataFrame:
    """Select center connectivity and ``equipment``, the sum of cameras, biometric devices and perimeter rating."""
    equipment_expr = "int(cctv_camera_count) + biometric_device_count + perimeter_security_rating AS equipment"
    return centers.selectExpr(
        "center_id", *details, "internet_reliability_score", equipment_expr
    )


def _build_center_measures(star: Star, *details: str) -> DataFrame:
    """Build one row per center with the center-level inputs to the risk components."""
    rates = star.center_rates(star.sittings).select(
        "center_id", "attendance_rate", *_BEHAVIOR_COLUMNS
    )
    centers = select_infrastructure(star.centers_with(*details), *details)
    joined = centers.join(rates, "center_id", "left").join(
        star.finding_counts, "center_id", "left"
    )
    return with_event_counts(
        joined, "center_id", complaint_count=star["fact_complaint"]
    )


def with_peer_statistics(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the cross-center aggregates and rank counts that the components require, within each ``by`` group."""
    measures = materialize(measures)
    return with_rank_counts(
        with_totals(
            measures, by, **behavior_bounds(), most_equipment=F.max("equipment")
        ),
        by,
        among=measures,
        complaint_standing="complaint_count",
        finding_standing="finding_count",
    )


def compute_policy_scores(
    policy: RiskPolicy, peer_stats: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute components and composite to one decimal. Null components are 0; the composite uses unrounded values."""
    components = policy.parts()
    return peer_stats.select(
        "center_id",
        *passthrough_cols,
        *_round_components(components),
        _rounded_weighted_sum(components, policy.weights).alias(COMPOSITE_SCORE_COL),
    )


def risk_scores(
    star: Star, *details: str, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Compute each center's risk scores, preceded by the center dimension columns named in ``details``."""
    return compute_policy_scores(
        policy, with_peer_statistics(_build_center_measures(star, *details)), *details
    )


def compute_unrounded_composites(
    star: Star, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Compute each center's composite score without rounding."""
    return with_peer_statistics(_build_center_measures(star)).select(
        "center_id",
        _unrounded_weighted_sum(policy.parts(), policy.weights).alias(
            COMPOSITE_SCORE_COL
        ),
    )


def watch_list_measures(star: Star) -> DataFrame:
    """Build one row per center with the watch list's input measures."""
    centers = star["dim_center"].select("center_id", *_DETAIL_COLUMNS)
    joined = centers.join(
        star.center_rates(star.sittings).select("center_id", *_BEHAVIOR_COLUMNS),
        "center_id",
        "left",
    )
    return with_event_counts(
        joined, "center_id", complaint_count=star["fact_complaint"]
    )


def watch_list(measures: DataFrame) -> DataFrame:
    """Return centers above the score anomaly or complaint alert threshold, with a ``quick_risk_score``."""
    peer_stats = with_rank_counts(
        with_totals(measures, **behavior_bounds()),
        among=measures,
        complaint_standing="complaint_count",
    )
    components = {
        "score_anomaly_index": score_anomaly_component(),
        "complaint_index": _complaint_component(),
    }
    has_alert = F.greatest(
        *(
            round_float_noise(components[name]) > threshold
            for name, threshold in ALERT_THRESHOLDS.items()
        )
    )
    return peer_stats.filter(has_alert).select(
        "center_id",
        *_DETAIL_COLUMNS,
        *_round_components(components),
        _rounded_weighted_sum(components, QUICK_WEIGHTS).alias("quick_risk_score"),
    )


def ranked_watch_list(star: Star) -> DataFrame:
    """Return the watch list sorted by descending quick score, breaking ties by ascending center id."""
    return materialize(watch_list(materialize(watch_list_measures(star)))).orderBy(
        *watch_list_sort_order()
    )


def watch_list_sort_order() -> tuple[Column, Column]:
    """Return the sort expressions for displaying the watch list."""
    return F.desc("quick_risk_score"), F.asc("center_id")


def score_anomaly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each center with a present candidate on low response time variance and answers changed to correct."""
    star = open_star(spark, data_dir)
    behavior = (
        star.center_rates(star.sittings)
        .filter("present > 0")
        .select("center_id", *_BEHAVIOR_COLUMNS)
    )
    peer_stats = with_totals(
        materialize(with_center_details(behavior, star)), **behavior_bounds()
    )
    return peer_stats.select(
        "center_id",
        *_BEHAVIOR_COLUMNS,
        score_anomaly_component().alias("score_anomaly_index"),
    )


def complaint_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each center by the percent rank of its complaint count."""
    return compute_complaint_rank_counts(open_star(spark, data_dir)).select(
        "center_id", "complaint_count", _complaint_component().alias("complaint_index")
    )


def attendance_index(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Score each center with a sitting by how close its attendance is to the expected rate."""
    star = open_star(spark, data_dir)
    return with_center_details(star.center_rates(star.attendance), star).select(
        "center_id",
        "sittings",
        "attendance_rate",
        policy.attendance_part().alias("attendance_index"),
    )


def infrastructure_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each center on poor connectivity and on security equipment relative to the best-equipped center."""
    peer_stats = with_totals(
        select_infrastructure(open_star(spark, data_dir).centers),
        most_equipment=F.max("equipment"),
    )
    return peer_stats.select(
        "center_id",
        _capacity_component().alias("capacity_index"),
        _equipment_component().alias("infra_risk_index"),
    )


def historical_risk_index(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Score each center with audit findings by the percent rank of its finding count among those centers."""
    star = open_star(spark, data_dir)
    finding_counts = materialize(with_center_details(star.finding_counts, star))
    return with_rank_counts(finding_counts, finding_standing="finding_count").select(
        "center_id",
        "finding_count",
        policy.historical_part().alias("historical_risk_index"),
    )


def composite_risk_top(
    spark: SparkSession,
    data_dir: str,
    limit: int = REPORT_ROWS,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Return the top ``limit`` centers by composite risk score, with all six components."""
    scores = risk_scores(open_star(spark, data_dir), *_DETAIL_COLUMNS, policy=policy)
    return get_top_rows(scores, COMPOSITE_SCORE_COL, "center_id", limit)


def high_risk_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centers whose score anomaly or complaint index exceeds its alert threshold, highest quick score first."""
    return ranked_watch_list(open_star(spark, data_dir))


def risk_policy_comparison(
    spark: SparkSession,
    data_dir: str,
    default: RiskPolicy = RiskPolicy(),
    corrected: RiskPolicy = CORRECTED_POLICY,
) -> DataFrame:
    """Compare each center's composite score and audit priority rank under two policies."""
    peer_stats = with_peer_statistics(
        _build_center_measures(open_star(spark, data_dir))
    )
    policies = {"default_score": default, "corrected_score": corrected}
    composites = [
        _rounded_weighted_sum(policy.parts(), policy.weights).alias(name)
        for name, policy in policies.items()
    ]
    scores = materialize(peer_stats.select("center_id", *composites))
    return with_rank_counts(
        scores, by_default="default_score", by_corrected="corrected_score"
    ).selectExpr(
        *scores.columns,
        "by_default.above + 1 AS default_rank",
        "by_corrected.above + 1 AS corrected_rank",
        "by_default.above - by_corrected.above AS rank_gain",
    )
