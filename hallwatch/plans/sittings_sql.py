"""Sittings in plain SQL: one row per sitting at a known center, with center attributes and the latest scores."""

from hallwatch.plans.dimensions_sql import CENTER_DIMENSION
from hallwatch.plans.results_sql import CANDIDATE_RESULTS, LATEST_SCORES

SITTINGS = f"""
    SELECT *, coalesce(attendance_status = 'present', false) AS present
    FROM (SELECT DISTINCT * FROM allocation)
    JOIN (
        SELECT DISTINCT candidate_id, assigned_center_id AS center_id, category_id, gender, pwbd_status_id
        FROM candidate
    ) USING (candidate_id)
    JOIN ({CENTER_DIMENSION}) USING (center_id)
    LEFT JOIN ({LATEST_SCORES}) USING (candidate_id, exam_session_id)
"""

GRADED_SITTINGS = f"""
    SELECT sitting.*, coalesce(qualification_status = 'qualified', false) AS passed
    FROM ({SITTINGS}) AS sitting LEFT JOIN ({CANDIDATE_RESULTS}) USING (candidate_id, exam_session_id)
"""

PRESENT_SCORES = f"SELECT * FROM ({SITTINGS}) WHERE present AND total_score IS NOT NULL"
