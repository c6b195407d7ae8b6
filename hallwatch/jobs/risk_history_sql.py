"""Plain SQL equivalents of the risk history jobs."""

from hallwatch.functions.numbers_sql import round_one_decimal
from hallwatch.plans.facts_sql import AUDIT_FINDINGS, CURRENT_COMPLAINTS
from hallwatch.plans.risk_sql import INFRASTRUCTURE_INDEXES, RISK_SCORES
from hallwatch.plans.sittings_sql import SITTINGS

SNAPSHOT_SCORES = f"SELECT * EXCLUDE (center_name, state_name, building_type, is_anomalous) FROM ({RISK_SCORES})"

# The history produced by repeated snapshots of unchanged data. Format with the list of snapshot ``timestamps``.
SNAPSHOT_HISTORY = f"""
    SELECT center_id, unnest({{timestamps}}::TIMESTAMP[]) AS computed_at, * EXCLUDE (center_id) FROM ({SNAPSHOT_SCORES})
"""

_COMPOSITE = "0.30 * anomaly + 0.25 * complained + 0.15 * attended + 0.10 * (infrastructure + history)"

SCORES_AS_OF_EXAM_DATES = f"""
    WITH runs AS (
        SELECT *, unnest((SELECT list(DISTINCT session_date) FROM exam_session)) AS as_of
        FROM ({INFRASTRUCTURE_INDEXES})
    ),
    behavior AS (
        SELECT center_id, as_of, avg(CAST(present AS INTEGER)) AS rate,
               avg(response_time_variance) FILTER (present) AS v, avg(changed_answer_correct_rate) FILTER (present) AS c
        FROM ({SITTINGS}) JOIN exam_session USING (exam_session_id) JOIN runs USING (center_id)
        WHERE session_date <= as_of GROUP BY ALL
    ),
    measures AS (
        SELECT *,
               (
                   SELECT count(*) FROM ({CURRENT_COMPLAINTS})
                   WHERE exam_center_id = runs.center_id AND complaint_date <= runs.as_of
               ) AS complaints,
               (
                   SELECT count(*) FROM ({AUDIT_FINDINGS}) AS finding
                   WHERE finding.center_id = runs.center_id AND audit_date <= runs.as_of
               ) AS findings
        FROM runs LEFT JOIN behavior USING (center_id, as_of)
    ),
    parts AS (
        SELECT center_id, as_of,
               coalesce(
                   50 * (1 - (v - min(v) OVER run) / nullif(max(v) OVER run - min(v) OVER run, 0))
                   + 50 * (c - min(c) OVER run) / nullif(max(c) OVER run - min(c) OVER run, 0), 0
               ) AS anomaly,
               100 * percent_rank() OVER (PARTITION BY as_of ORDER BY complaints) AS complained,
               coalesce(100 * (1 - abs(rate - 0.955) / 0.955), 0) AS attended,
               100 * percent_rank() OVER (PARTITION BY as_of, findings > 0 ORDER BY findings DESC) AS history,
               coalesce(capacity_index, 0) + coalesce(infra_risk_index, 0) AS infrastructure
        FROM measures WINDOW run AS (PARTITION BY as_of)
    )
    SELECT center_id, as_of, {round_one_decimal("anomaly")} AS score_anomaly_index,
           {round_one_decimal("complained")} AS complaint_index, {round_one_decimal("attended")} AS attendance_index,
           {round_one_decimal("history")} AS historical_risk_index,
           {round_one_decimal(_COMPOSITE)} AS composite_integrity_risk_score
    FROM parts
"""

BAND_MOVEMENTS = f"""
    SELECT center_id, as_of, latest_score, previous_score,
           {round_one_decimal("latest_score - previous_score")} AS score_change,
           bands[latest_level] AS risk_band, bands[previous_level] AS previous_band,
           coalesce(latest_level > previous_level, false) AS alert
    FROM (
        SELECT *, ['Low', 'Medium', 'High', 'Critical'] AS bands,
               1 + (latest_score >= 30)::INT + (latest_score >= 50)::INT + (latest_score >= 70)::INT AS latest_level,
               1 + (previous_score >= 30)::INT + (previous_score >= 50)::INT + (previous_score >= 70)::INT
                   AS previous_level
        FROM (
            SELECT center_id, as_of, composite_integrity_risk_score AS latest_score,
                   lag(latest_score) OVER (PARTITION BY center_id ORDER BY as_of) AS previous_score
            FROM ({SCORES_AS_OF_EXAM_DATES}) QUALIFY as_of = max(as_of) OVER (PARTITION BY center_id)
        )
    )
"""
