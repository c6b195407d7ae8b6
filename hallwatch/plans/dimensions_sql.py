"""The dimension tables in plain SQL."""

from hallwatch.plans.facts_sql import CURRENT_COMPLAINTS

DATE_DIMENSION = f"""
    SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
           CAST(isodow(full_date) - 1 AS SMALLINT) AS day_of_week, dayname(full_date) AS day_name,
           CAST(month(full_date) AS SMALLINT) AS month, monthname(full_date) AS month_name,
           CAST(quarter(full_date) AS SMALLINT) AS quarter, CAST(year(full_date) AS SMALLINT) AS year,
           isodow(full_date) >= 6 AS is_weekend
    FROM (
        SELECT session_date AS full_date FROM exam_session
        UNION SELECT event_date FROM center_event
        UNION SELECT audit_date FROM center_audit
        UNION SELECT complaint_date FROM ({CURRENT_COMPLAINTS})
    )
    WHERE full_date IS NOT NULL
"""

CENTER_DIMENSION = """
    SELECT exam_center_id AS center_id, center_name, center_code, address, building_type,
           city_name, district_name, state_name, total_room_count, power_backup_available,
           internet_reliability_score, cctv_camera_count, biometric_device_count, metal_detector_count,
           perimeter_security_rating, last_audit_date, is_anomalous
    FROM exam_center
    LEFT JOIN (
        SELECT city.entry_id AS city_id, city.entry_name AS city_name,
               district.entry_name AS district_name, state.entry_name AS state_name
        FROM lookup_entry AS city
        JOIN lookup_entry AS district ON district.entry_id = city.parent_id
        JOIN lookup_entry AS state ON state.entry_id = district.parent_id
    ) USING (city_id)
"""

SESSION_DIMENSION = """
    SELECT sitting.exam_session_id AS session_id, exam_cycle_id, cycle.cycle_year,
           examination.entry_name AS examination_name, session_date, shift_code, start_time, end_time
    FROM exam_session AS sitting
    LEFT JOIN lookup_entry AS cycle ON cycle.entry_id = exam_cycle_id
    LEFT JOIN lookup_entry AS examination ON examination.entry_id = cycle.parent_id
"""

CANDIDATE_DIMENSION = """
    SELECT DISTINCT candidate_id, nullif(full_name, '') AS full_name, date_of_birth, nullif(gender, '') AS gender,
           category_id, pwbd_status_id, nullif(national_id_type, '') AS national_id_type,
           sha256(nullif(national_id_number, '')) AS national_id_number_hash, registered_at
    FROM candidate
"""

INVIGILATOR_DIMENSION = """
    SELECT invigilator_id, full_name, experience_years FROM invigilator_assignment
    QUALIFY row_number() OVER (PARTITION BY invigilator_id ORDER BY invigilator_assignment_id DESC) = 1
"""
