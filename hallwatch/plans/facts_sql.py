"""The fact tables in plain SQL."""

from hallwatch.plans.results_sql import CANDIDATE_RESULTS, LATEST_SCORES

CURRENT_COMPLAINTS = """
    SELECT * FROM complaint QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY received_at DESC) = 1
"""

PERFORMANCE_FACT = f"""
    SELECT allocation_id, candidate_id, assigned_center_id AS center_id, exam_session_id AS session_id,
           CAST(strftime(session_date, '%Y%m%d') AS INTEGER) AS session_date_key,
           question_paper_set_id, attendance_status, entry_timestamp, exit_timestamp,
           match_status AS biometric_match_status, match_score AS biometric_match_score,
           physics_score, chemistry_score, biology_score, sheet.total_score,
           response_time_variance, changed_answer_correct_rate, percentile, rank, qualification_status
    FROM (SELECT DISTINCT * FROM allocation)
    LEFT JOIN (SELECT DISTINCT candidate_id, assigned_center_id FROM candidate) USING (candidate_id)
    LEFT JOIN exam_session USING (exam_session_id)
    LEFT JOIN ({LATEST_SCORES}) AS sheet USING (candidate_id, exam_session_id)
    LEFT JOIN ({CANDIDATE_RESULTS}) USING (candidate_id, exam_session_id)
    LEFT JOIN (
        SELECT * FROM biometric_log
        QUALIFY row_number() OVER (
            PARTITION BY candidate_id, exam_session_id ORDER BY capture_timestamp DESC, biometric_log_id DESC
        ) = 1
    ) USING (candidate_id, exam_session_id)
"""

COMPLAINT_FACT = f"""
    SELECT complaint_id, exam_center_id AS center_id,
           CAST(strftime(complaint_date, '%Y%m%d') AS INTEGER) AS complaint_date_key,
           complaint_category, severity, investigation_status
    FROM ({CURRENT_COMPLAINTS})
"""

AUDIT_FINDINGS = """
    SELECT audit_id, exam_center_id AS center_id, audit_date, CAST(finding_no AS INTEGER) AS finding_no,
           finding.audit_finding_id, finding.finding_type, finding.severity
    FROM (
        SELECT *, unnest(findings) AS finding, generate_subscripts(findings, 1) AS finding_no
        FROM (SELECT DISTINCT * FROM center_audit)
    )
    WHERE finding IS NOT NULL
"""

AUDIT_FACTS = f"""
    SELECT audit_id, coalesce(finding_no, 0) AS finding_no, exam_center_id AS center_id,
           CAST(strftime(visit.audit_date, '%Y%m%d') AS INTEGER) AS audit_date_key,
           audit_trigger, audit_finding_id, finding_type, severity
    FROM (SELECT DISTINCT * FROM center_audit) AS visit LEFT JOIN ({AUDIT_FINDINGS}) USING (audit_id)
"""

STAFFING_FACT = """
    SELECT DISTINCT invigilator_assignment_id, invigilator_id, exam_center_id AS center_id,
           exam_session_id AS session_id, attendance_status
    FROM invigilator_assignment LEFT JOIN room USING (room_id)
"""
