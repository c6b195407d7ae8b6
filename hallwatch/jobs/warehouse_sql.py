"""Plain SQL equivalents of the warehouse jobs."""

from hallwatch.plans import dimensions_sql, facts_sql, risk_sql

EVENT_FACTS = """
    WITH events AS (
        SELECT DISTINCT *, exam_center_id AS center_id, CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key
        FROM center_event
    )
    SELECT center_event_id, 'fact_incident' AS fact_table, center_id, date_key, incident_type, severity, description
    FROM events WHERE event_kind = 'incident'
    UNION ALL BY NAME
    SELECT center_event_id, 'fact_investigation' AS fact_table, center_id, date_key,
           lead_agency, inquiry_status, arrest_count
    FROM events WHERE event_kind = 'investigation'
    UNION ALL BY NAME
    SELECT center_event_id, 'fact_social_media_signal' AS fact_table, center_id, date_key,
           platform, threat_level, post_engagement_count
    FROM events WHERE event_kind = 'social_signal'
"""

SESSION_TOTALS = f"""
    SELECT session_id, count(*) AS sittings, count(*) FILTER (attendance_status = 'present') AS present,
           count(total_score) AS scored, CAST(sum(total_score) AS DECIMAL(20, 2)) AS score_sum
    FROM ({facts_sql.PERFORMANCE_FACT}) GROUP BY session_id
"""

CENTER_SUMMARIES = f"""
    SELECT center_id, coalesce(sittings, 0) AS sittings, coalesce(duties, 0) AS duties,
           score_anomaly_index, attendance_index, composite_integrity_risk_score
    FROM ({risk_sql.RISK_SCORES})
    LEFT JOIN (SELECT center_id, count(*) AS sittings FROM ({facts_sql.PERFORMANCE_FACT}) GROUP BY 1) USING (center_id)
    LEFT JOIN (SELECT center_id, count(*) AS duties FROM ({facts_sql.STAFFING_FACT}) GROUP BY 1) USING (center_id)
"""

_DIMENSION_ROWS = {
    "dim_date": dimensions_sql.DATE_DIMENSION,
    "dim_center": dimensions_sql.CENTER_DIMENSION,
    "dim_session": dimensions_sql.SESSION_DIMENSION,
    "dim_candidate": dimensions_sql.CANDIDATE_DIMENSION,
    "dim_invigilator": dimensions_sql.INVIGILATOR_DIMENSION,
    "dim_candidate_category": "SELECT * FROM lookup_entry WHERE entry_kind = 'category'",
    "dim_pwbd_status": "SELECT * FROM lookup_entry WHERE entry_kind = 'disability'",
    "dim_question_paper_set": "SELECT * FROM lookup_entry WHERE entry_kind = 'paper_set'",
}

_FACT_ROWS = {
    "fact_exam_performance": facts_sql.PERFORMANCE_FACT,
    "fact_complaint": facts_sql.COMPLAINT_FACT,
    "fact_invigilator_assignment": facts_sql.STAFFING_FACT,
    "fact_audit": "SELECT DISTINCT audit_id, exam_center_id AS center_id FROM center_audit",
    "fact_audit_finding": facts_sql.AUDIT_FINDINGS,
    **{
        name: f"SELECT * FROM ({EVENT_FACTS}) WHERE fact_table = '{name}'"
        for name in ("fact_incident", "fact_investigation", "fact_social_media_signal")
    },
}

_UNKNOWN_CENTER = "center_id IS NOT NULL AND center_id NOT IN (SELECT exam_center_id FROM exam_center)"

ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) FILTER (NOT rejected) AS rows_loaded,
           count(*) FILTER (rejected) AS rows_rejected
    FROM (SELECT {reject_condition} AS rejected FROM ({query}))
    """
    for queries, reject_condition in (
        (_DIMENSION_ROWS, "false"),
        (_FACT_ROWS, _UNKNOWN_CENTER),
    )
    for name, query in queries.items()
)
