"""Test that a per-entity CSV export produces the same star schema as extracts do. All rows are synthetic."""

from decimal import Decimal

import pytest

from hallwatch.jobs.conversion import convert_export
from hallwatch.plans.star import open_star
from hallwatch.plans.validation import validate_foreign_keys
from hallwatch.sources.extracts import Extracts
from tests.support import collect_sorted_tuples

EXPORT = {
    "dim_state": "state_id,state_name,state_code\n1,North,NO",
    "dim_district": "district_id,state_id,district_name\n1,1,Vale",
    "dim_city": "city_id,district_id,city_name,total_capacity\n1,1,Ford,900",
    "dim_examination": "examination_id,authority_id,examination_name\n1,1,Entry Test",
    "dim_exam_cycle": "exam_cycle_id,examination_id,cycle_year,cycle_label\n1,1,2026,Main",
    "dim_exam_session": "exam_session_id,exam_cycle_id,subject_id,session_date\n1,1,,2026-05-03",
    "dim_candidate_category": "category_id,category_code,category_name\n1,OP,Open",
    "dim_pwbd_status": "pwbd_status_id,disability_type,accommodation_required\n1,visual,Large print",
    "question_paper_set": "question_paper_set_id,exam_session_id,set_code\n1,1,A",
    "exam_center": 'exam_center_id,city_id,center_name\n1,1,"Hall, East"\n2,9,Annex',
    "center_infrastructure": "exam_center_id,cctv_camera_count,is_synthetic_anomalous_center\n1,4,True",
    "room": "room_id,exam_center_id,capacity\n5,1,30",
    "seat": "seat_id,room_id,seat_number\n70,5,S007",
    "candidate": "candidate_id,category_id,pwbd_status_id,national_id_number_hash,assigned_center_id\n1,1,1.0,ab,1",
    "application": "application_id,candidate_id,device_fingerprint\n1,1,old\n2,1,new",
    "allocation": "allocation_id,candidate_id,seat_id,exam_session_id\n1,1,70,1",
    "attendance": "attendance_id,allocation_id,attendance_status,entry_timestamp\n1,1.0,present,2026-05-03 13:10:00",
    "invigilator": "invigilator_id,full_name,experience_years\n3,Jo,12",
    "invigilator_assignment": "invigilator_assignment_id,invigilator_id,room_id,exam_session_id\n1,3,5,1",
    "biometric_verification_log": "biometric_log_id,candidate_id,capture_timestamp,match_score\n1,1.0,2026-05-03,93",
    "score": "score_id,candidate_id,total_score,question_paper_set_id,rank\n1,1,267.1,1,99",
    "complaint": "complaint_id,exam_center_id,complaint_date\n1,1,2026-05-04",
    "incident_log": "incident_id,exam_center_id,incident_date\n1,1,2026-05-03",
    "investigation": "investigation_id,exam_center_id,start_date,status\n1,1,2026-05-20,active",
    "social_media_monitoring_log": "monitoring_log_id,exam_center_id,detected_date\n1,1,2026-05-02",
    "audit": "audit_id,exam_center_id,audit_date\n1,1,2026-06-01\n2,2,2026-06-02",
    "audit_finding": "audit_finding_id,audit_id,finding_type,severity\n8,1,open_door,low\n7,1,no_camera,high",
}


def test_converts_export_to_consistent_extracts(spark, tmp_path):
    for name, csv_text in EXPORT.items():
        (tmp_path / f"{name}.csv").write_text(csv_text)
    extracts_dir = str(tmp_path / "extracts")
    assert (
        convert_export(spark, str(tmp_path), extracts_dir)
        .filter("violations > 0 OR row_count = 0")
        .isEmpty()
    )
    city_fk_violation = ("exam_center", "city_id", "lookup_entry", 1, 1)
    assert collect_sorted_tuples(
        validate_foreign_keys(spark, extracts_dir).filter("violations > 0")
    ) == [city_fk_violation]

    star = open_star(spark, extracts_dir)
    extracts = Extracts(spark, extracts_dir)
    centers_df = star["dim_center"].select(
        "center_name", "state_name", "cctv_camera_count", "is_anomalous"
    )
    assert collect_sorted_tuples(centers_df) == [
        ("Annex", None, None, None),
        ("Hall, East", "North", 4, True),
    ]
    assert collect_sorted_tuples(
        star["dim_session"].select("cycle_year", "examination_name")
    ) == [(2026, "Entry Test")]
    fact_df = star["fact_exam_performance"].select(
        "attendance_status", "biometric_match_score", "total_score", "rank"
    )
    assert collect_sorted_tuples(fact_df) == [("present", 93, Decimal("267.1"), 1)]
    assert collect_sorted_tuples(
        star["fact_investigation"].select("date_key", "inquiry_status")
    ) == [(20260520, "active")]
    assert collect_sorted_tuples(
        star["fact_audit_finding"].select("finding_no", "audit_finding_id")
    ) == [(1, 7), (2, 8)]
    assert collect_sorted_tuples(star["dim_invigilator"]) == [(3, "Jo", 12)]
    assert collect_sorted_tuples(
        extracts["allocation"].select("room_id", "seat_no")
    ) == [(5, 7)]
    assert collect_sorted_tuples(
        extracts["candidate"].select("pwbd_status_id", "device_fingerprint")
    ) == [(17, "new")]


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"seat": None}, "seat.csv"),
        ({"seat": "seat_id,room_id\n70,5"}, "seat.csv lacks the column seat_number"),
        (
            {
                "dim_exam_session": "exam_session_id,session_date\n1,2026-05-03\n2,2026-05-04"
            },
            "column exam_session_id",
        ),
    ],
)
def test_incomplete_export_error_names_missing_file_or_column(
    spark, tmp_path, changes, message
):
    for name, csv_text in {**EXPORT, **changes}.items():
        if csv_text:
            (tmp_path / f"{name}.csv").write_text(csv_text)
    with pytest.raises(Exception, match=message):
        convert_export(spark, str(tmp_path), str(tmp_path / "extracts"))
    assert not (tmp_path / "extracts").exists()
