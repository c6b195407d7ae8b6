"""Schemas for the exam board's twelve extracts and the sixteen warehouse tables.

Schemas are never inferred from files. Files also don't enforce key, length or range constraints, so these are
declared here and checked by the validation jobs.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table's ordered column types and constraints. The first column is the primary key."""

    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    other_keys: tuple[tuple[str, ...], ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int | None]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, **source_cols: str) -> DataFrame:
        """Select and cast this table's columns. ``source_cols`` maps target to source names where they differ."""
        return df.selectExpr(
            *(
                f"CAST(`{source_cols.get(name, name)}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


_SITTING_KEY = ("candidate_id", "exam_session_id")

EXTRACTS = {
    "lookup_entry": Table(
        {
            "entry_id": "bigint",
            "entry_kind": "string",
            "parent_id": "bigint",
            "entry_code": "string",
            "entry_name": "string",
            "cycle_year": "smallint",
            "exam_session_id": "bigint",
        },
        parents={"parent_id": "lookup_entry"},
    ),
    "exam_session": Table(
        {
            "exam_session_id": "bigint",
            "exam_cycle_id": "bigint",
            "session_date": "date",
            "shift_code": "string",
            "start_time": "string",
            "end_time": "string",
        },
        parents={"exam_cycle_id": "lookup_entry"},
    ),
    "exam_center": Table(
        {
            "exam_center_id": "bigint",
            "city_id": "bigint",
            "center_name": "string",
            "center_code": "string",
            "address": "string",
            "building_type": "string",
            "total_room_count": "smallint",
            "power_backup_available": "boolean",
            "internet_reliability_score": "smallint",
            "cctv_camera_count": "smallint",
            "biometric_device_count": "smallint",
            "metal_detector_count": "smallint",
            "perimeter_security_rating": "smallint",
            "last_audit_date": "date",
            "is_anomalous": "boolean",
        },
        required=("exam_center_id", "city_id"),
        parents={"city_id": "lookup_entry"},
        max_lengths={"center_name": 200, "center_code": 20, "address": 250},
        ranges={
            "internet_reliability_score": (0, 100),
            "perimeter_security_rating": (1, 5),
        },
    ),
    "room": Table(
        {
            "room_id": "bigint",
            "exam_center_id": "bigint",
            "room_number": "string",
            "capacity": "int",
            "cctv_covered": "boolean",
        },
        parents={"exam_center_id": "exam_center"},
        ranges={"capacity": (1, None)},
    ),
    "candidate": Table(
        {
            "candidate_id": "bigint",
            "full_name": "string",
            "date_of_birth": "date",
            "gender": "string",
            "category_id": "bigint",
            "pwbd_status_id": "bigint",
            "email": "string",
            "phone_number": "string",
            "national_id_type": "string",
            "national_id_number": "string",
            "device_fingerprint": "string",
            "registered_at": "timestamp_ntz",
            "assigned_center_id": "bigint",
        },
        required=("candidate_id", "full_name", "assigned_center_id"),
        parents={
            "assigned_center_id": "exam_center",
            "category_id": "lookup_entry",
            "pwbd_status_id": "lookup_entry",
        },
        max_lengths={"full_name": 150, "gender": 10, "national_id_type": 20},
    ),
    "allocation": Table(
        {
            "allocation_id": "bigint",
            "candidate_id": "bigint",
            "exam_session_id": "bigint",
            "room_id": "bigint",
            "seat_no": "int",
            "distance_from_preference_km": "double",
            "attendance_status": "string",
            "entry_timestamp": "timestamp_ntz",
            "exit_timestamp": "timestamp_ntz",
            "absence_reason": "string",
        },
        required=("candidate_id", "seat_no"),
        other_keys=(_SITTING_KEY,),
        parents={
            "candidate_id": "candidate",
            "exam_session_id": "exam_session",
            "room_id": "room",
        },
        max_lengths={"attendance_status": 10},
    ),
    "invigilator_assignment": Table(
        {
            "invigilator_assignment_id": "bigint",
            "invigilator_id": "bigint",
            "room_id": "bigint",
            "exam_session_id": "bigint",
            "attendance_status": "string",
            "full_name": "string",
            "experience_years": "smallint",
        },
        parents={"exam_session_id": "exam_session", "room_id": "room"},
        max_lengths={"full_name": 150},
    ),
    "biometric_log": Table(
        {
            "biometric_log_id": "bigint",
            "candidate_id": "bigint",
            "exam_session_id": "bigint",
            "capture_timestamp": "timestamp_ntz",
            "device_id": "string",
            "match_score": "smallint",
            "match_status": "string",
            "retry_count": "smallint",
            "received_at": "timestamp_ntz",
        },
        other_keys=(_SITTING_KEY,),
        parents={"candidate_id": "candidate", "exam_session_id": "exam_session"},
        max_lengths={"match_status": 10},
        ranges={"match_score": (0, 100)},
    ),
    "score": Table(
        {
            "score_id": "bigint",
            "candidate_id": "bigint",
            "exam_session_id": "bigint",
            "physics_score": "decimal(6,2)",
            "chemistry_score": "decimal(6,2)",
            "biology_score": "decimal(6,2)",
            "total_score": "decimal(6,2)",
            "response_time_variance": "decimal(6,2)",
            "changed_answer_correct_rate": "decimal(5,3)",
            "question_paper_set_id": "bigint",
            "computed_at": "timestamp_ntz",
        },
        required=("candidate_id", "total_score"),
        other_keys=(_SITTING_KEY,),
        parents={
            "candidate_id": "candidate",
            "exam_session_id": "exam_session",
            "question_paper_set_id": "lookup_entry",
        },
        ranges={
            "physics_score": (0, 180),
            "chemistry_score": (0, 180),
            "biology_score": (0, 180),
        },
    ),
    "complaint": Table(
        {
            "complaint_id": "bigint",
            "exam_center_id": "bigint",
            "complaint_category": "string",
            "severity": "string",
            "complaint_date": "date",
            "investigation_status": "string",
            "received_at": "timestamp_ntz",
        },
        parents={"exam_center_id": "exam_center"},
        max_lengths={
            "complaint_category": 50,
            "severity": 10,
            "investigation_status": 30,
        },
    ),
    "center_event": Table(
        {
            "center_event_id": "bigint",
            "event_kind": "string",
            "exam_center_id": "bigint",
            "event_date": "date",
            "incident_type": "string",
            "severity": "string",
            "description": "string",
            "lead_agency": "string",
            "inquiry_status": "string",
            "arrest_count": "smallint",
            "platform": "string",
            "threat_level": "string",
            "post_engagement_count": "int",
        },
        parents={"exam_center_id": "exam_center"},
        max_lengths={"lead_agency": 50},
    ),
    "center_audit": Table(
        {
            "audit_id": "bigint",
            "exam_center_id": "bigint",
            "audit_date": "date",
            "audit_trigger": "string",
            "findings": "array<struct<audit_finding_id: bigint, finding_type: string, severity: string>>",
        },
        parents={"exam_center_id": "exam_center"},
    ),
}

DIMENSIONS = {
    "dim_date": Table(
        {
            "date_key": "int",
            "full_date": "date",
            "day_of_week": "smallint",
            "day_name": "string",
            "month": "smallint",
            "month_name": "string",
            "quarter": "smallint",
            "year": "smallint",
            "is_weekend": "boolean",
        },
        required=("full_date",),
    ),
    "dim_candidate_category": Table(
        {"category_id": "bigint", "category_code": "string", "category_name": "string"},
        required=("category_code", "category_name"),
        max_lengths={"category_code": 10, "category_name": 50},
    ),
    "dim_pwbd_status": Table(
        {
            "pwbd_status_id": "bigint",
            "status_code": "string",
            "accommodation": "string",
        },
        max_lengths={"status_code": 50, "accommodation": 100},
    ),
    "dim_candidate": Table(
        {
            "candidate_id": "bigint",
            "full_name": "string",
            "date_of_birth": "date",
            "gender": "string",
            "category_id": "bigint",
            "pwbd_status_id": "bigint",
            "national_id_type": "string",
            "national_id_number_hash": "string",
            "registered_at": "timestamp_ntz",
        },
        parents={
            "category_id": "dim_candidate_category",
            "pwbd_status_id": "dim_pwbd_status",
        },
        max_lengths={"full_name": 150, "gender": 10, "national_id_type": 20},
    ),
    "dim_center": Table(
        {
            "center_id": "bigint",
            "center_name": "string",
            "center_code": "string",
            "address": "string",
            "building_type": "string",
            "city_name": "string",
            "district_name": "string",
            "state_name": "string",
            "total_room_count": "smallint",
            "power_backup_available": "boolean",
            "internet_reliability_score": "smallint",
            "cctv_camera_count": "smallint",
            "biometric_device_count": "smallint",
            "metal_detector_count": "smallint",
            "perimeter_security_rating": "smallint",
            "last_audit_date": "date",
            "is_anomalous": "boolean",
        },
        max_lengths={
            "center_name": 200,
            "center_code": 20,
            "address": 250,
            "building_type": 30,
            "city_name": 100,
            "district_name": 100,
            "state_name": 100,
        },
    ),
    "dim_session": Table(
        {
            "session_id": "bigint",
            "exam_cycle_id": "bigint",
            "cycle_year": "smallint",
            "examination_name": "string",
            "session_date": "date",
            "shift_code": "string",
            "start_time": "string",
            "end_time": "string",
        },
        max_lengths={
            "examination_name": 100,
            "shift_code": 20,
            "start_time": 10,
            "end_time": 10,
        },
    ),
    "dim_invigilator": Table(
        {
            "invigilator_id": "bigint",
            "full_name": "string",
            "experience_years": "smallint",
        },
        max_lengths={"full_name": 150},
    ),
    "dim_question_paper_set": Table(
        {
            "question_paper_set_id": "bigint",
            "session_id": "bigint",
            "set_code": "string",
        },
        parents={"session_id": "dim_session"},
        max_lengths={"set_code": 10},
    ),
}

_EVENT_COLUMNS = {"center_event_id": "bigint", "center_id": "bigint", "date_key": "int"}
_EVENT_FOREIGN_KEYS = {"center_id": "dim_center", "date_key": "dim_date"}

FACTS = {
    "fact_exam_performance": Table(
        {
            "allocation_id": "bigint",
            "candidate_id": "bigint",
            "center_id": "bigint",
            "session_id": "bigint",
            "session_date_key": "int",
            "question_paper_set_id": "bigint",
            "attendance_status": "string",
            "entry_timestamp": "timestamp_ntz",
            "exit_timestamp": "timestamp_ntz",
            "biometric_match_status": "string",
            "biometric_match_score": "smallint",
            "physics_score": "decimal(6,2)",
            "chemistry_score": "decimal(6,2)",
            "biology_score": "decimal(6,2)",
            "total_score": "decimal(6,2)",
            "response_time_variance": "decimal(6,2)",
            "changed_answer_correct_rate": "decimal(5,3)",
            "percentile": "decimal(6,3)",
            "rank": "bigint",
            "qualification_status": "string",
        },
        parents={
            "candidate_id": "dim_candidate",
            "center_id": "dim_center",
            "session_id": "dim_session",
            "session_date_key": "dim_date",
            "question_paper_set_id": "dim_question_paper_set",
        },
        max_lengths={
            "attendance_status": 10,
            "biometric_match_status": 10,
            "qualification_status": 20,
        },
    ),
    "fact_complaint": Table(
        {
            "complaint_id": "bigint",
            "center_id": "bigint",
            "complaint_date_key": "int",
            "complaint_category": "string",
            "severity": "string",
            "investigation_status": "string",
        },
        parents={"center_id": "dim_center", "complaint_date_key": "dim_date"},
        max_lengths={
            "complaint_category": 50,
            "severity": 10,
            "investigation_status": 30,
        },
    ),
    "fact_incident": Table(
        {
            **_EVENT_COLUMNS,
            "incident_type": "string",
            "severity": "string",
            "description": "string",
        },
        parents=_EVENT_FOREIGN_KEYS,
        max_lengths={"incident_type": 50, "severity": 10},
    ),
    "fact_investigation": Table(
        {
            **_EVENT_COLUMNS,
            "lead_agency": "string",
            "inquiry_status": "string",
            "arrest_count": "smallint",
        },
        parents=_EVENT_FOREIGN_KEYS,
        max_lengths={"lead_agency": 50, "inquiry_status": 20},
    ),
    "fact_social_media_signal": Table(
        {
            **_EVENT_COLUMNS,
            "platform": "string",
            "threat_level": "string",
            "post_engagement_count": "int",
        },
        parents=_EVENT_FOREIGN_KEYS,
        max_lengths={"platform": 20, "threat_level": 10},
    ),
    "fact_audit": Table(
        {
            "audit_id": "bigint",
            "center_id": "bigint",
            "audit_date_key": "int",
            "audit_trigger": "string",
        },
        parents={"center_id": "dim_center", "audit_date_key": "dim_date"},
        max_lengths={"audit_trigger": 30},
    ),
    "fact_audit_finding": Table(
        {
            "audit_finding_id": "bigint",
            "audit_id": "bigint",
            "center_id": "bigint",
            "audit_date_key": "int",
            "finding_no": "int",
            "finding_type": "string",
            "severity": "string",
        },
        parents={"audit_id": "fact_audit"},
        max_lengths={"finding_type": 50, "severity": 10},
    ),
    "fact_invigilator_assignment": Table(
        {
            "invigilator_assignment_id": "bigint",
            "invigilator_id": "bigint",
            "center_id": "bigint",
            "session_id": "bigint",
            "attendance_status": "string",
        },
        parents={
            "invigilator_id": "dim_invigilator",
            "center_id": "dim_center",
            "session_id": "dim_session",
        },
        max_lengths={"attendance_status": 10},
    ),
}

# As in a relational database, a warehouse table's primary key must not be null.
WAREHOUSE = {
    name: replace(table, required=(table.key, *table.required))
    for name, table in {**DIMENSIONS, **FACTS}.items()
}
