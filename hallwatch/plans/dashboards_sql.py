"""The dashboard tables in plain SQL."""

from hallwatch.plans.centers_sql import CENTERS_WITH_EVENT_COUNTS
from hallwatch.plans.risk_sql import WATCH_LIST
from hallwatch.plans.sittings_sql import GRADED_SITTINGS, PRESENT_SCORES, SITTINGS

KEY_FIGURES_BY_PLACE = f"""
    WITH centers AS (
        SELECT *, center_id IN (SELECT center_id FROM ({WATCH_LIST})) AS watched FROM ({CENTERS_WITH_EVENT_COUNTS})
    ),
    places AS (
        SELECT * REPLACE ('ALL' AS state_name, 'ALL' AS district_name), 'nation' AS geo_level FROM centers
        UNION ALL SELECT * REPLACE ('ALL' AS district_name), 'state' FROM centers WHERE state_name IS NOT NULL
        UNION ALL SELECT *, 'district' FROM centers WHERE state_name IS NOT NULL
    )
    SELECT geo_level, state_name, district_name, centers, candidates, sittings, complaints, high_risk,
           attendance_rate, avg_score, pass_rate
    FROM (
        SELECT geo_level, state_name, district_name, count(*) AS centers,
               CAST(sum(complaint_count) AS BIGINT) AS complaints, count(*) FILTER (watched) AS high_risk
        FROM places GROUP BY ALL
    )
    JOIN (
        SELECT geo_level, places.state_name, places.district_name, count(DISTINCT candidate_id) AS candidates,
               count(allocation_id) AS sittings, avg(CAST(present AS INTEGER)) AS attendance_rate,
               avg(total_score) FILTER (present) AS avg_score,
               avg(CAST(passed AS INTEGER)) FILTER (present) AS pass_rate
        FROM places LEFT JOIN ({GRADED_SITTINGS}) USING (center_id) GROUP BY ALL
    ) USING (geo_level, state_name, district_name)
"""

COHORT_RESULTS = f"""
    SELECT sitting.exam_session_id, coalesce(entry_name, 'unknown') AS category_name,
           coalesce(gender, 'unknown') AS gender, pwbd_status_id IS NOT NULL AS has_disability,
           count(*) AS sittings, count(*) FILTER (sitting.present) AS present,
           avg(total_score) FILTER (sitting.present) AS avg_score,
           avg(CAST(passed AS INTEGER)) FILTER (sitting.present) AS pass_rate
    FROM ({GRADED_SITTINGS}) AS sitting LEFT JOIN lookup_entry ON entry_id = category_id
    GROUP BY ALL
"""

STATE_TRENDS = f"""
    SELECT *, avg(avg_score) OVER (
               PARTITION BY state_name ORDER BY session_date, exam_session_id ROWS 2 PRECEDING
           ) AS moving_avg_score
    FROM (
        SELECT state_name, exam_session_id, session_date, count(*) AS n, avg(total_score) AS avg_score
        FROM ({PRESENT_SCORES}) JOIN exam_session USING (exam_session_id)
        WHERE state_name IS NOT NULL GROUP BY ALL
    )
"""

SESSION_OPERATIONS = f"""
    SELECT center_id, exam_session_id, session_date, shift_code, sittings, attendance_rate,
           sittings / seats AS utilization, coalesce(staff, 0) AS invigilators,
           sittings / staff AS sittings_per_invigilator, coalesce(attempts, 0) AS checks,
           coalesce(errors, 0) AS check_errors, coalesce(events, 0) AS incidents
    FROM (
        SELECT center_id, exam_session_id, count(*) AS sittings, avg(CAST(present AS INTEGER)) AS attendance_rate
        FROM ({SITTINGS}) GROUP BY ALL
    )
    JOIN exam_session USING (exam_session_id)
    LEFT JOIN (
        SELECT exam_center_id AS center_id, sum(capacity) AS seats FROM room WHERE capacity > 0 GROUP BY ALL
    ) USING (center_id)
    LEFT JOIN (
        SELECT exam_center_id AS center_id, exam_session_id, count(DISTINCT invigilator_id) AS staff
        FROM invigilator_assignment JOIN room USING (room_id)
        WHERE attendance_status IN ('present', 'late') GROUP BY ALL
    ) USING (center_id, exam_session_id)
    LEFT JOIN (
        SELECT assigned_center_id AS center_id, exam_session_id, count(DISTINCT biometric_log_id) AS attempts,
               count(DISTINCT biometric_log_id) FILTER (match_status = 'error') AS errors
        FROM biometric_log JOIN candidate USING (candidate_id) GROUP BY ALL
    ) USING (center_id, exam_session_id)
    LEFT JOIN (
        SELECT exam_center_id AS center_id, event_date AS session_date, count(DISTINCT center_event_id) AS events
        FROM center_event WHERE event_kind = 'incident' GROUP BY ALL
    ) USING (center_id, session_date)
"""
