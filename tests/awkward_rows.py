"""A small exam board dataset covering edge cases and data quality issues. All names, IDs and text are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal


def _rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _decimal_marks(*values):
    return tuple(None if value is None else Decimal(str(value)) for value in values)


def _make_audit_finding(finding_id):
    return {
        "audit_finding_id": finding_id,
        "finding_type": "open_door",
        "severity": "low",
    }


BASE_DATE = date(2025, 10, 5)
# This local time falls in a daylight saving gap in the test time zone.
DST_GAP_TIMESTAMP = datetime(2025, 10, 5, 2, 15)
HOUR = timedelta(hours=1)
MAX_BIGINT = 2**63 - 1

EDGE_CASE_ROWS = {
    "lookup_entry": _rows_to_dicts(
        "entry_id entry_kind parent_id entry_name cycle_year",
        (1, "state", None, "North, Outer", None),
        (2, "state", None, "Söder", None),
        (11, "district", 1, "Vale", None),
        (12, "district", 2, "Vale", None),
        (13, "district", 99, "Adrift", None),
        (21, "city", 11, "Ford", None),
        (22, "city", 12, "Ford", None),
        (23, "city", 13, "Lost", None),
        (31, "examination", None, "Entry Test", None),
        (32, "cycle", 31, "Main", 2025),
        (33, "cycle", 98, "Extra", 2026),
        (41, "category", None, "Open", None),
        (42, "category", None, "unknown", None),
        (51, "disability", None, "Large print", None),
        (61, "paper_set", None, "Booklet", None),
    ),
    "exam_session": _rows_to_dicts(
        "exam_session_id exam_cycle_id session_date",
        (1, 32, BASE_DATE),
        (2, 33, BASE_DATE),
        (3, 97, date(2026, 5, 3)),
        (4, None, date(2026, 6, 1)),
    ),
    "exam_center": _rows_to_dicts(
        "exam_center_id city_id center_name building_type internet_reliability_score cctv_camera_count"
        " biometric_device_count perimeter_security_rating is_anomalous",
        (1, 21, 'The "Old" Hall,\nEast', "campus", 90, 8, 3, 5, False),
        (2, 21, "x" * 201, "campus", 20, 0, 0, 1, True),
        (3, 22, " padded ", "school", 118, 3, 1, 0, False),
        (4, 22, None, None, None, None, None, None, None),
        (5, 23, "Broken place", "school", 55, 32000, 32000, 3, False),
        (6, None, "Nobody came", "school", 70, 5, 2, 2, True),
        (7, 22, "Never used", "hall", 60, -1, 2, 4, True),
    ),
    "room": _rows_to_dicts(
        "room_id exam_center_id capacity",
        (1, 1, 2),
        (2, 1, 1),
        (3, 2, 5000),
        (4, 3, 0),
        (5, 3, None),
        (6, None, 7),
        (7, 99, -3),
        (8, 1, None),
    ),
    "candidate": _rows_to_dicts(
        "candidate_id full_name gender category_id pwbd_status_id national_id_number device_fingerprint"
        " assigned_center_id",
        (1, "Ana \\ Bo", "female", 41, None, "N1", "d1", 1),
        (1, "Ana \\ Bo", "female", 41, None, "N1", "d1", 1),
        (2, "", "Female ", 42, 51, "N1", "d2", 1),
        (3, " ", "", None, None, "n1", "d2", 1),
        (4, None, None, 96, 95, "", "", 1),
        (5, "\U0001f600" * 150, "male", 41, None, "", "", 2),
        (6, "Cy", "male", 41, None, None, "N1", 2),
        (7, "Di", "other", 41, None, "N7", None, 3),
        (8, "Ed", "male", 41, None, "N7", None, 4),
        (9, "Flo", "male", 41, None, "N9", "d9", 5),
        (9, "Flo", "male", 41, None, "N9", "d9", 5),
        (10, "Gus", "male", 41, None, "N10", "d10", 6),
        (11, "Hal", "male", 41, None, "N11", "d1", None),
        (MAX_BIGINT, "Ivy", "male", 41, None, "N12", "d12", 99),
    ),
    "allocation": _rows_to_dicts(
        "allocation_id candidate_id exam_session_id room_id seat_no attendance_status entry_timestamp exit_timestamp",
        (1, 1, 1, 1, 1, "present", DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP + HOUR),
        (1, 1, 1, 1, 1, "present", DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP + HOUR),
        (2, 1, 1, 1, 2, "present", DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP),
        (3, 2, 1, 1, 2, "present", DST_GAP_TIMESTAMP, None),
        (4, 3, 1, 2, None, "Present", None, None),
        (5, 4, 1, 2, None, None, None, None),
        (6, 5, 1, 3, 1, "present", DST_GAP_TIMESTAMP + HOUR, DST_GAP_TIMESTAMP),
        (7, 6, 1, None, 1, "present", None, None),
        (8, 7, 1, None, 1, "present", None, None),
        (9, 8, 2, 4, 1, "present", None, None),
        (10, 9, 3, 94, 1, "present", None, None),
        (11, 10, 3, 5, 1, "absent", None, None),
        (12, 11, 3, 6, 1, "present", None, None),
        (13, MAX_BIGINT, 3, 7, 1, "present", None, None),
        (14, None, 3, 1, 1, "present", None, None),
        (15, 93, 3, 1, 2, "present", None, None),
        (16, 1, 3, 2, 1, "present", None, None),
        (17, 5, 92, 3, 1, "present", None, None),
        (18, 2, 1, 3, 9, "absent", None, None),
    ),
    "invigilator_assignment": _rows_to_dicts(
        "invigilator_assignment_id invigilator_id room_id exam_session_id attendance_status full_name",
        (1, 1, 1, 1, "present", "Jo"),
        (1, 1, 1, 1, "present", "Jo"),
        (2, 1, 1, 1, "late", "Jo Junior"),
        (3, 2, 2, 1, "absent", "Kim"),
        (4, 2, 3, 2, "Late", None),
        (5, 3, None, 1, "present", "Lu"),
        (6, 3, 6, 3, "present", "Lu"),
        (7, 4, 7, 91, None, "Mo"),
        (8, 4, 94, 3, "present", "Mo"),
    ),
    "biometric_log": _rows_to_dicts(
        "biometric_log_id candidate_id exam_session_id capture_timestamp device_id match_score match_status"
        " received_at",
        (1, 1, 1, DST_GAP_TIMESTAMP, "a", 90, "match", DST_GAP_TIMESTAMP + HOUR),
        (1, 1, 1, DST_GAP_TIMESTAMP, "a", 90, "match", DST_GAP_TIMESTAMP + HOUR),
        (
            2,
            1,
            1,
            DST_GAP_TIMESTAMP,
            "a",
            None,
            "error",
            DST_GAP_TIMESTAMP + HOUR + timedelta(microseconds=1),
        ),
        (
            3,
            1,
            1,
            DST_GAP_TIMESTAMP - timedelta(microseconds=1),
            "a",
            10,
            "no_match",
            DST_GAP_TIMESTAMP,
        ),
        (4, 2, 1, DST_GAP_TIMESTAMP, "A", 255, "Match", DST_GAP_TIMESTAMP + 72 * HOUR),
        (5, None, 3, DST_GAP_TIMESTAMP, None, 80, "match", DST_GAP_TIMESTAMP),
        (6, 5, 1, DST_GAP_TIMESTAMP + HOUR / 4, "a", 80, None, DST_GAP_TIMESTAMP),
    ),
    "score": _rows_to_dicts(
        "score_id candidate_id exam_session_id physics_score chemistry_score biology_score total_score"
        " response_time_variance changed_answer_correct_rate",
        (1, 1, 1, *_decimal_marks(1, 1, 1, 3, 9, 0.1)),
        (2, 1, 1, *_decimal_marks(100, 100, 0.05, 200.05, 12, 0.2)),
        (2, 1, 1, *_decimal_marks(100, 100, 0.05, 200.05, 12, 0.2)),
        (3, 2, 1, *_decimal_marks(50, 50, 50, 150, 15, 0.3)),
        (4, 2, 1, *_decimal_marks(50, None, 50, None, None, 0.3)),
        (5, 3, 1, *_decimal_marks(-1, 185, 10, 150, 20, 0.1)),
        (6, 5, 1, *_decimal_marks(160, 160, 160, 480, 1, 0.9)),
        (7, 6, 1, *_decimal_marks(160, 160, 160, 480, 1.5, None)),
        (8, 7, 1, *_decimal_marks(100, 100, 0.05, 200.05, 14, 0.25)),
        (9, 9, 3, *_decimal_marks(70, 70, 70, 210, None, 0.4)),
        (10, 10, 3, *_decimal_marks(10, 10, 10, 30, 18, 0.2)),
        (11, None, 3, *_decimal_marks(1, 2, 3, 6, 5, 0.5)),
        (12, 90, 3, *_decimal_marks(90, 90, 90, 270, 11, 0.3)),
        (13, 5, 92, *_decimal_marks(150, 150, 150, 450, 2, 0.8)),
    ),
    "complaint": _rows_to_dicts(
        "complaint_id exam_center_id complaint_category severity complaint_date received_at",
        (1, 1, "noise", "low", BASE_DATE - timedelta(400), DST_GAP_TIMESTAMP),
        (1, 2, "leak", "critical", BASE_DATE, DST_GAP_TIMESTAMP + HOUR),
        (1, 2, "leak", "critical", BASE_DATE, DST_GAP_TIMESTAMP + HOUR),
        (2, 3, "leak", "high", BASE_DATE, DST_GAP_TIMESTAMP),
        (2, None, None, None, None, DST_GAP_TIMESTAMP + HOUR),
        (3, 99, "noise", "High", BASE_DATE, DST_GAP_TIMESTAMP),
        (4, 3, "Leak", "high", date(2026, 5, 4), DST_GAP_TIMESTAMP),
        (5, 5, "noise", "low", None, DST_GAP_TIMESTAMP),
        *(
            (
                10 + n,
                2,
                "noise",
                "low",
                BASE_DATE + timedelta(n * n // 9 * 7 + n % 3),
                DST_GAP_TIMESTAMP,
            )
            for n in range(15)
        ),
        *(
            (30 + n, 2, "leak", "low", BASE_DATE + timedelta(n % 2), DST_GAP_TIMESTAMP)
            for n in range(5)
        ),
    ),
    "center_event": _rows_to_dicts(
        "center_event_id event_kind exam_center_id event_date description lead_agency platform",
        (
            1,
            "incident",
            2,
            BASE_DATE,
            'He said "stop",\nthen left. ' * 1000,
            "stray",
            None,
        ),
        (
            1,
            "incident",
            2,
            BASE_DATE,
            'He said "stop",\nthen left. ' * 1000,
            "stray",
            None,
        ),
        (2, "incident", 99, None, None, None, None),
        (3, "Incident", 1, date(2024, 2, 29), None, None, None),
        (4, "investigation", 2, BASE_DATE, "stray", "Desk", None),
        (5, "social_signal", None, BASE_DATE, None, None, "board"),
    ),
    "center_audit": _rows_to_dicts(
        "audit_id exam_center_id audit_date findings",
        (1, 2, BASE_DATE, [_make_audit_finding(1), None, _make_audit_finding(1)]),
        (1, 2, BASE_DATE, [_make_audit_finding(1), None, _make_audit_finding(1)]),
        (2, 2, None, [{}]),
        (3, 1, date(2026, 1, 1), [_make_audit_finding(2)]),
        (4, 3, BASE_DATE, []),
        (5, 3, BASE_DATE, None),
        (6, 4, BASE_DATE, [None]),
        (7, 99, BASE_DATE, [_make_audit_finding(3), _make_audit_finding(4)]),
        (8, None, BASE_DATE, [_make_audit_finding(5)]),
    ),
}
