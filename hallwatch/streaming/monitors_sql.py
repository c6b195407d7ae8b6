"""Batch SQL equivalents of the streaming monitors' final results, computed over the full extracts."""

from hallwatch.plans.dimensions_sql import CENTER_DIMENSION
from hallwatch.plans.facts_sql import CURRENT_COMPLAINTS
from hallwatch.plans.risk_sql import SCORE_ANOMALY_INDEX
from hallwatch.plans.sittings_sql import SITTINGS

COMPLAINTS_BY_STATE_AND_DAY = f"""
    SELECT coalesce(state_name, 'unknown') AS state_name, complaint_date, count(*) AS complaints,
           count(*) FILTER (severity IN ('high', 'critical')) AS severe
    FROM ({CURRENT_COMPLAINTS}) LEFT JOIN ({CENTER_DIMENSION}) ON center_id = exam_center_id
    WHERE complaint_date IS NOT NULL GROUP BY ALL
"""

CENTER_SCORE_METRICS = f"""
    SELECT *
    FROM (
        SELECT center_id, count(*) AS scored, avg(total_score) AS avg_score
        FROM ({SITTINGS}) WHERE present AND score_id IS NOT NULL GROUP BY center_id
    )
    JOIN ({SCORE_ANOMALY_INDEX}) USING (center_id)
"""

DEVICE_FAILURES = """
    SELECT device_id, time_bucket(INTERVAL 15 MINUTE, capture_timestamp) AS window_start, count(*) AS attempts,
           count(*) FILTER (match_status = 'no_match') AS no_matches,
           count(*) FILTER (match_status = 'error') AS errors, (no_matches + errors) / attempts AS failure_rate,
           count(*) FILTER (received_at > capture_timestamp + INTERVAL 1 HOUR) AS late
    FROM (SELECT DISTINCT * FROM biometric_log) WHERE device_id IS NOT NULL
    GROUP BY device_id, window_start
"""
