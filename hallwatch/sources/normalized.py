"""Build extracts from an exam board's normalized database export, which has one CSV file per entity.

The twelve extracts denormalize these files: infrastructure is joined to centers, seats and attendance to allocations,
and findings to audits. Three event types are unioned into one feed and eight master lists into one lookup table.
To avoid collisions in a unioned table, each ID is suffixed with a digit identifying its source, so state 4 becomes
entry 41 and district 4 becomes entry 42. If appending the digit would overflow, the ID and digit are hashed instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.operators.joins import attach, union_all
from hallwatch.operators.versions import latest_per_key
from hallwatch.sources.csv_files import read_csv_by_name
from hallwatch.sources.schemas import EXTRACTS, Table


@dataclass(frozen=True)
class _SourceMapping:
    """Maps a source file to one record type in a shared table. ``columns`` maps target names to source names."""

    digit: int
    file: str
    key: str
    columns: dict[str, str]
    parent: str | None = None

    def shared_id(self, column: str) -> str:
        suffixed_id = f"try_add(try_multiply({column}, 10), {self.digit})"
        return f"if({column} IS NULL, NULL, coalesce({suffixed_id}, xxhash64({column}, {self.digit})))"


_LOOKUP_MAPPINGS = {
    "state": _SourceMapping(
        1,
        "dim_state",
        "state_id",
        {"entry_code": "state_code", "entry_name": "state_name"},
    ),
    "district": _SourceMapping(
        2, "dim_district", "district_id", {"entry_name": "district_name"}, "state"
    ),
    "city": _SourceMapping(
        3, "dim_city", "city_id", {"entry_name": "city_name"}, "district"
    ),
    "examination": _SourceMapping(
        4, "dim_examination", "examination_id", {"entry_name": "examination_name"}
    ),
    "cycle": _SourceMapping(
        5,
        "dim_exam_cycle",
        "exam_cycle_id",
        {"entry_name": "cycle_label"},
        "examination",
    ),
    "category": _SourceMapping(
        6,
        "dim_candidate_category",
        "category_id",
        {"entry_code": "category_code", "entry_name": "category_name"},
    ),
    "disability": _SourceMapping(
        7,
        "dim_pwbd_status",
        "pwbd_status_id",
        {"entry_code": "disability_type", "entry_name": "accommodation_required"},
    ),
    "paper_set": _SourceMapping(
        8, "question_paper_set", "question_paper_set_id", {"entry_code": "set_code"}
    ),
}

_NAMED_BY_CODE = ("disability", "paper_set")

_EVENT_MAPPINGS = {
    "incident": _SourceMapping(
        1, "incident_log", "incident_id", {"event_date": "incident_date"}
    ),
    "investigation": _SourceMapping(
        2,
        "investigation",
        "investigation_id",
        {"event_date": "start_date", "inquiry_status": "status"},
    ),
    "social_signal": _SourceMapping(
        3,
        "social_media_monitoring_log",
        "monitoring_log_id",
        {"event_date": "detected_date"},
    ),
}


# Required columns per file: primary keys, join keys and fields needed downstream. Any other column missing from a
# file is filled with nulls.
_REQUIRED_COLUMNS = {
    "dim_exam_session": ("exam_session_id", "session_date"),
    "exam_center": ("exam_center_id", "city_id"),
    "center_infrastructure": ("exam_center_id", "cctv_camera_count"),
    "room": ("room_id", "exam_center_id"),
    "seat": ("seat_id", "room_id", "seat_number"),
    "candidate": ("candidate_id", "assigned_center_id"),
    "application": ("application_id", "candidate_id", "device_fingerprint"),
    "allocation": ("allocation_id", "candidate_id", "exam_session_id", "seat_id"),
    "attendance": ("allocation_id", "attendance_status", "entry_timestamp"),
    "invigilator": ("invigilator_id",),
    "invigilator_assignment": (
        "invigilator_assignment_id",
        "invigilator_id",
        "room_id",
        "exam_session_id",
    ),
    "biometric_verification_log": (
        "biometric_log_id",
        "candidate_id",
        "capture_timestamp",
    ),
    "score": ("score_id", "candidate_id", "total_score"),
    "complaint": ("complaint_id", "exam_center_id", "complaint_date"),
    "audit": ("audit_id", "exam_center_id"),
    "audit_finding": ("audit_finding_id", "audit_id"),
    **{
        mapping.file: (mapping.key, "exam_center_id", *mapping.columns.values())
        for mapping in _EVENT_MAPPINGS.values()
    },
    **{
        mapping.file: (
            mapping.key,
            *mapping.columns.values(),
            *([_LOOKUP_MAPPINGS[mapping.parent].key] if mapping.parent else []),
        )
        for mapping in _LOOKUP_MAPPINGS.values()
    },
}


class NormalizedExport:
    """Reads a folder of normalized CSVs. Single-session exports may omit session IDs from scores and biometric logs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._needed = dict(_REQUIRED_COLUMNS)
        self._sessions = self._read("dim_exam_session", "exam_session")
        min_id, max_id = self._sessions.agg(
            F.min("exam_session_id"), F.max("exam_session_id")
        ).first()
        self._session = F.coalesce(
            "exam_session_id", F.lit(min_id if min_id == max_id else None)
        )
        if min_id != max_id:
            for file in ("score", "biometric_verification_log"):
                self._needed[file] += ("exam_session_id",)

    def extract(self, name: str) -> DataFrame:
        """Return the named extract. Exported ranks and results are excluded because they are recomputed downstream."""
        readers = {
            "lookup_entry": lambda: union_all(
                self._master_list(kind, mapping)
                for kind, mapping in _LOOKUP_MAPPINGS.items()
            ),
            "exam_session": lambda: self._sessions,
            "exam_center": self._centers,
            "room": lambda: self._read("room", "room"),
            "candidate": self._candidates,
            "allocation": self._allocations,
            "invigilator_assignment": self._assignments,
            "biometric_log": lambda: self._read(
                "biometric_verification_log", "biometric_log"
            ).withColumns(
                {
                    "exam_session_id": self._session,
                    "received_at": F.coalesce("received_at", "capture_timestamp"),
                }
            ),
            "score": lambda: self._read("score", "score").withColumn(
                "exam_session_id", self._session
            ),
            "complaint": lambda: self._read("complaint", "complaint").withColumn(
                "received_at",
                F.expr("coalesce(received_at, complaint_date, DATE '1970-01-01')"),
            ),
            "center_event": lambda: union_all(
                self._events(kind, mapping) for kind, mapping in _EVENT_MAPPINGS.items()
            ),
            "center_audit": self._audits,
        }
        return EXTRACTS[name].conform(_with_lookup_ids(readers[name]()))

    def _read(self, file: str, extract_name: str, **source_columns: str) -> DataFrame:
        """Read a file with an extract's schema. ``source_columns`` maps target to source names where they differ."""
        columns = EXTRACTS[extract_name].columns
        return self._columns(
            file,
            **{
                source_columns.get(name, name): dtype for name, dtype in columns.items()
            },
        ).toDF(*columns)

    def _columns(self, file: str, **columns: str) -> DataFrame:
        return read_csv_by_name(
            self._spark,
            f"{self._folder}/{file}.csv",
            Table(columns),
            self._needed[file],
        )

    def _master_list(self, kind: str, mapping: _SourceMapping) -> DataFrame:
        parent = _LOOKUP_MAPPINGS.get(mapping.parent)
        source_columns = {
            "entry_id": mapping.key,
            **mapping.columns,
            **({"parent_id": parent.key} if parent else {}),
        }
        return self._read(mapping.file, "lookup_entry", **source_columns).withColumns(
            {
                "entry_id": F.expr(mapping.shared_id("entry_id")),
                "entry_kind": F.lit(kind),
                "parent_id": F.expr(
                    parent.shared_id("parent_id") if parent else "parent_id"
                ),
                "entry_name": (
                    F.coalesce("entry_name", "entry_code")
                    if kind in _NAMED_BY_CODE
                    else F.col("entry_name")
                ),
            }
        )

    def _events(self, kind: str, mapping: _SourceMapping) -> DataFrame:
        return self._read(
            mapping.file, "center_event", center_event_id=mapping.key, **mapping.columns
        ).withColumns(
            {
                "center_event_id": F.expr(mapping.shared_id("center_event_id")),
                "event_kind": F.lit(kind),
            }
        )

    def _centers(self) -> DataFrame:
        center_columns = [
            "city_id",
            "center_name",
            "center_code",
            "address",
            "building_type",
            "total_room_count",
        ]
        infrastructure = self._read(
            "center_infrastructure",
            "exam_center",
            is_anomalous="is_synthetic_anomalous_center",
        )
        return _join_details(
            self._read("exam_center", "exam_center"),
            infrastructure.drop(*center_columns),
            "exam_center_id",
        )

    def _candidates(self) -> DataFrame:
        applications = self._columns(
            "application",
            application_id="bigint",
            candidate_id="bigint",
            device_fingerprint="string",
        )
        candidates = self._read(
            "candidate", "candidate", national_id_number="national_id_number_hash"
        )
        return _join_details(
            candidates,
            latest_per_key(applications, ["candidate_id"], ["application_id"]),
            "candidate_id",
        )

    def _allocations(self) -> DataFrame:
        seats = self._columns(
            "seat", seat_id="bigint", room_id="bigint", seat_number="string"
        ).selectExpr(
            "seat_id",
            "room_id",
            "try_cast(trim(LEADING 'S' FROM seat_number) AS int) AS seat_no",
        )
        attendance = self._read("attendance", "allocation").select(
            "allocation_id",
            "attendance_status",
            "entry_timestamp",
            "exit_timestamp",
            "absence_reason",
        )
        allocations = self._read(
            "allocation", "allocation", room_id="seat_id"
        ).withColumnRenamed("room_id", "seat_id")
        return _join_details(
            _join_details(allocations, seats, "seat_id"), attendance, "allocation_id"
        )

    def _assignments(self) -> DataFrame:
        invigilators = self._columns(
            "invigilator",
            invigilator_id="bigint",
            full_name="string",
            experience_years="smallint",
        )
        return _join_details(
            self._read("invigilator_assignment", "invigilator_assignment"),
            invigilators,
            "invigilator_id",
        )

    def _audits(self) -> DataFrame:
        fields = {
            "audit_finding_id": "bigint",
            "finding_type": "string",
            "severity": "string",
        }
        findings = self._columns("audit_finding", audit_id="bigint", **fields)
        findings_by_audit = findings.groupBy("audit_id").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("findings")
        )
        return _join_details(
            self._read("audit", "center_audit"), findings_by_audit, "audit_id"
        )


def _join_details(df: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Join ``details`` on its primary key ``key``, replacing any non-key columns of the same name in ``df``."""
    return attach(
        df.drop(*(column for column in details.columns if column != key)), details, key
    )


def _with_lookup_ids(df: DataFrame) -> DataFrame:
    """Remap foreign keys that reference a master list to the corresponding lookup table IDs."""
    mappings = [
        mapping for mapping in _LOOKUP_MAPPINGS.values() if mapping.key in df.columns
    ]
    return df.withColumns(
        {mapping.key: F.expr(mapping.shared_id(mapping.key)) for mapping in mappings}
    )
