"""Test that each session is appended to the warehouse atomically and exactly once."""

from datetime import date
from pathlib import Path

import pytest

from hallwatch.jobs import warehouse, warehouse_sql
from hallwatch.jobs.workspace import Workspace
from hallwatch.plans import risk_sql
from hallwatch.plans.risk import composite_risk_top
from hallwatch.plans.star import open_star
from hallwatch.sources.appends import AppendLog
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.extracts import Extracts
from hallwatch.sources.schemas import FACTS, WAREHOUSE
from hallwatch.sources.warehouse import Warehouse
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import Stopped, assert_matches_sql, collect_sorted_tuples


def inject_failure_before_session_commit(monkeypatch, session_id):
    original_commit = AppendLog.commit

    def commit_or_fail(log, batch, attempt):
        if batch == session_id:
            raise Stopped(batch)
        original_commit(log, batch, attempt)

    monkeypatch.setattr(AppendLog, "commit", commit_or_fail)


def snapshot_warehouse(stored_warehouse):
    return {
        name: (
            collect_sorted_tuples(stored_warehouse.table(name)),
            name in FACTS and collect_sorted_tuples(stored_warehouse.quarantine(name)),
        )
        for name in WAREHOUSE
    }


def files(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_initial_load_plus_resumed_append_matches_full_load(
    spark, awkward_dir, make_extracts, tmp_path, monkeypatch
):
    initial_rows = {
        name: [row for row in EDGE_CASE_ROWS[name] if row["exam_session_id"] == 2]
        for name in warehouse.SESSION_EXTRACTS
    }
    output_dir = str(tmp_path / "output")
    warehouse_dir = str(tmp_path / "output" / "warehouse")
    warehouse.warehouse_load(
        spark, make_extracts(**{**EDGE_CASE_ROWS, **initial_rows}), output_dir
    )
    files_after_load = files(warehouse_dir)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_session_commit(patch, 3)
        warehouse.warehouse_append(spark, awkward_dir, output_dir)
    visible_sessions_df = (
        open_star(spark, warehouse_dir)["fact_exam_performance"]
        .select("session_id")
        .distinct()
    )
    assert (
        collect_sorted_tuples(visible_sessions_df)
        == collect_sorted_tuples(Warehouse.current(spark, warehouse_dir).sessions())
        == [(1,), (2,)]
    )

    warehouse.warehouse_append(spark, awkward_dir, output_dir)
    full_warehouse = warehouse.load_warehouse(
        Extracts(spark, awkward_dir), BatchStore(spark, str(tmp_path / "full"))
    )
    assert snapshot_warehouse(
        Warehouse.current(spark, warehouse_dir)
    ) == snapshot_warehouse(full_warehouse)
    assert_matches_sql(
        composite_risk_top(spark, warehouse_dir), awkward_dir, risk_sql.RISKIEST_CENTERS
    )
    assert_matches_sql(
        warehouse.summarize_centers(open_star(spark, warehouse_dir)),
        awkward_dir,
        warehouse_sql.CENTER_SUMMARIES,
    )

    files_after_append = files(warehouse_dir)
    warehouse.warehouse_append(spark, awkward_dir, output_dir)
    assert (
        files_after_load.items()
        < files_after_append.items()
        == files(warehouse_dir).items()
    )


def test_append_upserts_referenced_dimension_rows(spark, make_extracts):
    def make_assignment(assignment_id, invigilator_id, session_id, name):
        return dict(
            invigilator_assignment_id=assignment_id,
            invigilator_id=invigilator_id,
            exam_session_id=session_id,
            full_name=name,
        )

    initial_dir = make_extracts(
        invigilator_assignment=[
            make_assignment(5, 1, 1, "Kept"),
            make_assignment(6, 2, 1, "Replaced"),
        ]
    )
    incremental_dir = make_extracts(
        exam_session=[
            dict(exam_session_id=session_id, session_date=date(2026, 5, 3))
            for session_id in (2, 3)
        ],
        lookup_entry=[
            dict(entry_id=9, entry_kind="paper_set", entry_name="A", exam_session_id=2)
        ],
        candidate=[dict(candidate_id=7)],
        allocation=[
            dict(allocation_id=session_id, candidate_id=7, exam_session_id=session_id)
            for session_id in (2, 3)
        ],
        invigilator_assignment=[
            make_assignment(4, 1, 2, "Older"),
            make_assignment(7, 2, 3, "Newer"),
        ],
    )
    initial_warehouse = warehouse.load_warehouse(
        Extracts(spark, initial_dir), Workspace(spark).store("warehouse")
    )
    updated_warehouse = warehouse.append_sessions(
        Extracts(spark, incremental_dir), initial_warehouse
    )
    expected_keys = {
        "dim_session": [2, 3],
        "dim_date": [20260503],
        "dim_question_paper_set": [9],
        "dim_candidate": [7],
    }
    assert {
        name: [row[0] for row in collect_sorted_tuples(updated_warehouse.table(name))]
        for name in expected_keys
    } == expected_keys
    assert collect_sorted_tuples(updated_warehouse.table("dim_invigilator")) == [
        (1, "Kept", None),
        (2, "Newer", None),
    ]


def test_standalone_fact_append_resumes_from_uncommitted_session(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def read_session_totals():
        return warehouse.compute_session_totals(
            warehouse.read_appended_sittings(AppendLog(spark, str(tmp_path)))
        )

    extracts = Extracts(spark, awkward_dir)
    log = AppendLog(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_session_commit(patch, 3)
        warehouse.append_sittings(extracts, log)
    # Simulate a truncated commit marker.
    (tmp_path / "committed" / "3~run-0.json").write_text('{"batch": 3, "attempt": "run')
    assert collect_sorted_tuples(read_session_totals().select("session_id")) == [
        (1,),
        (2,),
    ]

    files_before_resume = files(tmp_path)
    for _ in range(2):
        warehouse.append_sittings(extracts, log)
        assert_matches_sql(
            read_session_totals(), awkward_dir, warehouse_sql.SESSION_TOTALS
        )
    assert files_before_resume.items() < files(tmp_path).items()


def test_open_star_rejects_non_warehouse_store(spark, tmp_path):
    BatchStore(spark, str(tmp_path)).write_once("run", spark.range(1).write.parquet)
    with pytest.raises(ValueError, match="not a warehouse"):
        open_star(spark, str(tmp_path))
