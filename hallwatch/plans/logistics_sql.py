"""Seating and staffing in plain SQL."""

SEATS = """
    SELECT room_id, seat_no, exam_center_id AS center_id, (seat_no - 1) // 6 + 1 AS seat_row,
           (seat_no - 1) % 6 + 1 AS seat_column, printf('S%03d', seat_no) AS seat_label
    FROM (SELECT *, CAST(unnest(generate_series(1, capacity)) AS INTEGER) AS seat_no FROM room WHERE capacity > 0)
"""

SEATED_CANDIDATES = f"""
    SELECT candidate_id, center_id,
           row_number() OVER (PARTITION BY center_id ORDER BY candidate_id) <= coalesce(seats, 0) AS seated
    FROM (SELECT DISTINCT candidate_id, assigned_center_id AS center_id FROM candidate)
    LEFT JOIN (SELECT center_id, count(*) AS seats FROM ({SEATS}) GROUP BY center_id) USING (center_id)
"""

DUTY_ROSTER = """
    WITH staff AS (
        SELECT *, row_number() OVER (PARTITION BY exam_center_id ORDER BY invigilator_id) - 1 AS turn
        FROM (SELECT DISTINCT exam_center_id, invigilator_id FROM invigilator_assignment JOIN room USING (room_id))
    ),
    rooms AS (
        SELECT *, (row_number() OVER (PARTITION BY exam_center_id ORDER BY room_id) - 1) % team AS turn
        FROM room
        LEFT JOIN (SELECT exam_center_id, count(*) AS team FROM staff GROUP BY ALL) USING (exam_center_id)
        WHERE exam_center_id IS NOT NULL
    )
    SELECT room_id, exam_center_id AS center_id, invigilator_id, coalesce(team, 0) AS staff_count
    FROM rooms LEFT JOIN staff USING (exam_center_id, turn)
"""

DOUBLE_BOOKINGS = """
    SELECT invigilator_id, exam_session_id, count(DISTINCT room_id) AS rooms, count(DISTINCT exam_center_id) AS centers
    FROM invigilator_assignment LEFT JOIN room USING (room_id)
    WHERE attendance_status IN ('present', 'late') GROUP BY ALL HAVING rooms > 1
"""

ROOM_COVERAGE = """
    SELECT room_id, exam_session_id, exam_center_id AS center_id, capacity, allocated,
           CASE WHEN capacity > 0 THEN allocated / capacity END AS utilization,
           coalesce(on_duty, 0) AS invigilators, allocated > 30 * coalesce(on_duty, 0) AS understaffed
    FROM (SELECT room_id, exam_session_id, count(DISTINCT allocation_id) AS allocated FROM allocation GROUP BY ALL)
    JOIN room USING (room_id)
    LEFT JOIN (
        SELECT room_id, exam_session_id, count(DISTINCT invigilator_id) AS on_duty
        FROM invigilator_assignment WHERE attendance_status IN ('present', 'late') GROUP BY ALL
    ) USING (room_id, exam_session_id)
"""
