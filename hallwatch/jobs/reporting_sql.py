"""Plain SQL equivalent of the reporting view query, run directly on the extracts."""

from hallwatch.plans.centers_sql import PERFORMANCE_SUMMARY
from hallwatch.plans.risk_sql import WATCH_LIST

WATCH_LIST_WITH_SUMMARY = f"""
    SELECT center_id, watched.center_name, watched.state_name, district_name, quick_risk_score,
           candidates_allocated, attendance_rate_pct, avg_total_score, complaint_count, incident_count
    FROM ({WATCH_LIST}) AS watched JOIN ({PERFORMANCE_SUMMARY}) USING (center_id)
"""
