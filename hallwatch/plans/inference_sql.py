"""The statistical baseline in plain SQL. P-values are omitted because SQL has no tail probability functions."""

from hallwatch.plans.centers_sql import CENTER_MEANS, CENTERS_WITH_EVENT_COUNTS
from hallwatch.plans.dimensions_sql import CENTER_DIMENSION
from hallwatch.plans.facts_sql import COMPLAINT_FACT
from hallwatch.plans.inference import INFRASTRUCTURE_COLUMNS
from hallwatch.plans.risk import COMPOSITE_SCORE_COL, WEIGHTS
from hallwatch.plans.risk_sql import RISK_SCORES
from hallwatch.plans.sittings_sql import GRADED_SITTINGS, PRESENT_SCORES


def _state_contingency_sql(source_sql: str, variable: str) -> str:
    """Build the SQL for the full contingency table of a query's ``state_name`` and another column."""
    return f"""
        WITH known AS (SELECT * FROM ({source_sql}) WHERE state_name IS NOT NULL AND {variable} IS NOT NULL),
        grid AS (
            SELECT state_name, unnest((SELECT list(DISTINCT {variable}) FROM known)) AS {variable}
            FROM known GROUP BY state_name
        )
        SELECT state_name, {variable}, count(center_id) AS observed,
               sum(observed) OVER (PARTITION BY state_name) * sum(observed) OVER (PARTITION BY {variable})
               / sum(observed) OVER () AS expected
        FROM grid LEFT JOIN known USING (state_name, {variable}) GROUP BY state_name, {variable}
    """


COMPLAINTS_BY_STATE_AND_CATEGORY = _state_contingency_sql(
    f"SELECT * FROM ({COMPLAINT_FACT}) JOIN ({CENTER_DIMENSION}) USING (center_id)",
    "complaint_category",
)

CHI_SQUARE_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{variable}' AS variable, CAST(coalesce(sum(observed), 0) AS BIGINT) AS n,
           greatest(count(DISTINCT state_name) - 1, 0) * (count(DISTINCT {variable}) - 1) AS dof,
           CASE WHEN dof = 1 THEN sum(greatest(abs(observed - expected) - 0.5, 0) ^ 2 / expected)
                WHEN dof > 1 THEN sum((observed - expected) ^ 2 / expected) END AS statistic
    FROM ({contingency_sql})
    """
    for variable, contingency_sql in (
        ("complaint_category", COMPLAINTS_BY_STATE_AND_CATEGORY),
        ("is_anomalous", _state_contingency_sql(CENTER_DIMENSION, "is_anomalous")),
    )
)

CAMERA_TIER_STATISTIC = f"""
    SELECT count(*) AS n, CAST(count(DISTINCT tier) AS INTEGER) AS tiers,
           CASE WHEN tiers > 1 AND count(DISTINCT (tier, total_score)) > tiers
                THEN (sum((tier_mean - grand_mean) ^ 2) / (tiers - 1))
                     / (sum((total_score - tier_mean) ^ 2) / (n - tiers)) END AS f_statistic
    FROM (
        SELECT total_score, least(cctv_camera_count // 3, 2) AS tier,
               avg(total_score) OVER (PARTITION BY tier) AS tier_mean, avg(total_score) OVER () AS grand_mean
        FROM ({PRESENT_SCORES}) WHERE cctv_camera_count BETWEEN 0 AND 100
    )
"""

_VARIABLES = (*INFRASTRUCTURE_COLUMNS, "complaint_count")

INFRASTRUCTURE_CORRELATIONS = f"WITH centers AS MATERIALIZED ({CENTERS_WITH_EVENT_COUNTS})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
           CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
    FROM centers WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in _VARIABLES for b in _VARIABLES
)

PASS_RATE_INTERVALS = f"""
    SELECT center_id, n AS n_candidates, p AS pass_rate, p - 1.96 * sqrt(p * (1 - p) / n) AS ci_low,
           p + 1.96 * sqrt(p * (1 - p) / n) AS ci_high, ci_high - ci_low AS ci_width, n < 50 AS small_sample
    FROM (
        SELECT center_id, count(*) AS n, avg(CAST(passed AS INTEGER)) AS p
        FROM ({GRADED_SITTINGS}) WHERE present GROUP BY center_id
    )
"""

MEAN_SCORE_OUTLIERS = f"""
    SELECT center_id, mean AS avg_score, is_anomalous, z_score,
           coalesce(round(abs(z_score), 10) > 2, false) AS z_outlier,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           round(greatest(lower_fence - mean, mean - upper_fence), 10) > 0 AS iqr_outlier
    FROM (
        SELECT *, quantile_cont(mean, 0.25) OVER () AS q1, quantile_cont(mean, 0.75) OVER () AS q3,
               CASE WHEN min(mean) OVER () < max(mean) OVER ()
                    THEN (mean - avg(mean) OVER ()) / stddev_pop(mean) OVER () END AS z_score
        FROM ({CENTER_MEANS})
    )
"""

OUTLIER_RULE_METRICS = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, count(*) AS labelled, count(*) FILTER (is_anomalous) AS positives,
           count(*) FILTER ({flag}) AS flagged, count(*) FILTER ({flag} AND is_anomalous) AS true_positives,
           true_positives / greatest(flagged, 1) AS "precision", true_positives / greatest(positives, 1) AS recall,
           2 * true_positives / greatest(flagged + positives, 1) AS f1
    FROM ({MEAN_SCORE_OUTLIERS}) WHERE is_anomalous IS NOT NULL
    """ for rule, flag in (("zscore", "z_outlier"), ("iqr", "iqr_outlier")))

RISK_INDEX_AUC = f"""
    SELECT score_name, count(*) FILTER (is_anomalous) AS positives, count(*) FILTER (NOT is_anomalous) AS negatives,
           sum(normal_up_to - normal_tied / 2) FILTER (is_anomalous) / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, count(*) FILTER (NOT is_anomalous) OVER (PARTITION BY score_name ORDER BY value) AS normal_up_to,
               count(*) FILTER (NOT is_anomalous) OVER (PARTITION BY score_name, value) AS normal_tied
        FROM (UNPIVOT ({RISK_SCORES}) ON COLUMNS('_index$|_score$') INTO NAME score_name VALUE value)
    )
    RIGHT JOIN (SELECT unnest({[*WEIGHTS, COMPOSITE_SCORE_COL]}) AS score_name) USING (score_name)
    GROUP BY score_name
"""
