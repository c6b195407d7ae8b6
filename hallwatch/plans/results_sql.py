"""Candidate results in plain SQL."""

LATEST_SCORES = """
    SELECT * FROM score WHERE candidate_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY candidate_id, exam_session_id ORDER BY score_id DESC) = 1
"""

_SHEET_RESULTS_TEMPLATE = """
    SELECT candidate_id, exam_session_id, total_score, rank,
           CAST(floor(100000 * mean_position / n + 0.5) / 1000 AS DECIMAL(6, 3)) AS percentile,
           CASE WHEN total_score >= median THEN 'qualified' ELSE 'not_qualified' END AS qualification_status
    FROM (
        SELECT *, avg(position) OVER (PARTITION BY exam_session_id, total_score) AS mean_position
        FROM (
            SELECT *,
                   rank() OVER (PARTITION BY exam_session_id ORDER BY total_score DESC) AS rank,
                   row_number() OVER (PARTITION BY exam_session_id ORDER BY total_score) AS position,
                   count(*) OVER (PARTITION BY exam_session_id) AS n,
                   median(CAST(total_score AS DECIMAL(12, 4))) OVER (PARTITION BY exam_session_id) AS median
            FROM ({sheets}) WHERE total_score IS NOT NULL
        )
    )
"""

CANDIDATE_RESULTS = _SHEET_RESULTS_TEMPLATE.format(sheets=LATEST_SCORES)

_SUBJECT_TOTALS = f"""
    SELECT candidate_id, exam_session_id, total_score AS reported_total,
           CAST(10 * (physics_score::DECIMAL(12, 2) + chemistry_score + biology_score) AS DOUBLE) AS tenths,
           CAST(round_even(tenths, 0) / 10 AS DECIMAL(7, 2)) AS total_score
    FROM ({LATEST_SCORES})
"""

SUBJECT_RESULTS = f"""
    SELECT added.*, reported_total, added.qualification_status <> reported.qualification_status AS status_changed
    FROM ({_SHEET_RESULTS_TEMPLATE.format(sheets=_SUBJECT_TOTALS)}) AS added
    JOIN ({_SUBJECT_TOTALS}) USING (candidate_id, exam_session_id)
    LEFT JOIN ({CANDIDATE_RESULTS}) AS reported USING (candidate_id, exam_session_id)
"""
