"""Test that jobs persist their query results, commit atomically and resume after a failure."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from hallwatch.cli import main, reports
from hallwatch.jobs import exports_sql, reporting_sql, risk_history_sql, warehouse_sql
from hallwatch.jobs.audit_queue import audit_queue
from hallwatch.jobs.exports import ranked_report_export
from hallwatch.jobs.final_risk import (
    append_final_risk,
    read_final_risk_history,
    final_risk_publish,
)
from hallwatch.jobs.model_suite import ModelRun, ml_suite
from hallwatch.jobs.reporting import risk_dashboard, sql_reporting_layer
from hallwatch.jobs.risk_history import (
    backfill_snapshot,
    append_snapshots,
    backfill,
    monthly_integrity_report,
    get_latest_snapshots,
)
from hallwatch.jobs.statistics import statistics_report
from hallwatch.jobs.warehouse import (
    ExtractValidationError,
    load_warehouse,
    count_table_rows,
)
from hallwatch.jobs.workspace import Workspace
from hallwatch.plans import (
    classifier,
    detection,
    dimensions_sql,
    distributions_sql,
    facts_sql,
    inference_sql,
    risk_sql,
    segments,
)
from hallwatch.plans.blend import (
    FINAL_SCORE_COL,
    MODEL_SCORE_COL,
    STATISTICAL_SCORE_COL,
    top_k_recovery,
)
from hallwatch.plans.risk import COMPOSITE_SCORE_COL, CORRECTED_POLICY
from hallwatch.plans.star import open_star
from hallwatch.plans.validation import validate_warehouse_constraints
from hallwatch.runtime import run_concurrently, get_checkpoint_dir
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.extracts import Extracts
from hallwatch.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    to_indexed_pandas,
    run_sql,
    inject_failure_before_commit,
    collect_sorted_tuples,
)

RUN_TIMESTAMP = datetime(2026, 8, 1)
STAGES = (
    "warehouse",
    "statistics",
    "risk_history",
    "models",
    "final_risk",
    "audit_queue",
)


@pytest.fixture(scope="module")
def audit(spark, sample_dir, tmp_path_factory):
    """Run the full pipeline, inject a failure just before the final risk commit, then restart it."""
    output_dir = str(tmp_path_factory.mktemp("audit"))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(
            patch, lambda root, name: root.endswith("final_risk")
        )
        audit_queue(spark, sample_dir, output_dir, RUN_TIMESTAMP)
    workspace = Workspace(spark, output_dir)
    committed_before_restart = {
        stage: workspace.store(stage).committed() for stage in STAGES
    }
    queue = to_indexed_pandas(
        audit_queue(spark, sample_dir, output_dir, RUN_TIMESTAMP), "priority"
    )
    leaked_checkpoints = set(checkpoint_dir.iterdir()) - existing_checkpoints
    return SimpleNamespace(
        output=output_dir,
        workspace=workspace,
        finished_first=committed_before_restart,
        queue=queue,
        left=leaked_checkpoints,
    )


def test_completed_and_failed_stages_clean_up_checkpoints(audit):
    assert audit.left == set()


def test_restart_skips_committed_stages(audit):
    assert [stage for stage in STAGES if not audit.finished_first[stage]] == [
        "final_risk",
        "audit_queue",
    ]
    for stage in STAGES:
        runs = audit.workspace.store(stage).committed()
        assert len(runs) == 1
        assert audit.finished_first[stage] in ({}, runs)


def test_audit_queue_contains_top_centers_by_final_score(audit):
    final_scores = to_indexed_pandas(read_final_risk_history(audit.workspace))
    top_centers = final_scores.sort_values(
        [FINAL_SCORE_COL, "center_id"], ascending=[False, True]
    ).head(20)
    assert audit.queue.index.tolist() == list(range(1, 21))
    assert audit.queue.to_dict("records") == top_centers[audit.queue.columns].to_dict(
        "records"
    )
    assert audit.queue.drop(columns="is_anomalous").notna().all(axis=None)
    assert (
        audit.queue["is_anomalous"].eq(True).sum()
        >= 0.8 * final_scores["is_anomalous"].eq(True).sum()
    )


def test_final_scores_match_between_warehouse_and_extracts(spark, sample_dir, audit):
    from_extracts_df = final_risk_publish(spark, sample_dir, at=RUN_TIMESTAMP)
    assert_same_rows(
        from_extracts_df.collect(), read_final_risk_history(audit.workspace).collect()
    )
    risk_index_sql = f"SELECT center_id, is_anomalous, {COMPOSITE_SCORE_COL} AS {STATISTICAL_SCORE_COL} FROM ({risk_sql.RISK_SCORES})"
    assert_matches_sql(from_extracts_df, sample_dir, risk_index_sql)

    final_scores = to_indexed_pandas(from_extracts_df, "center_id")
    model_outputs = to_indexed_pandas(
        ml_suite(spark, sample_dir, audit.output, RUN_TIMESTAMP), "center_id"
    )
    assert final_scores[MODEL_SCORE_COL].dropna().to_dict() == pytest.approx(
        (100 * model_outputs["risk_probability"]).to_dict(), abs=0.05
    )
    unscored = final_scores.drop(model_outputs.index)
    assert (
        unscored[[FINAL_SCORE_COL, "segment_label", "top_factor_1"]]
        .isna()
        .all(axis=None)
    )
    assert set(zip(unscored["risk_band"], unscored["ml_ensemble_confidence"])) == {
        ("Low", "Low Confidence")
    }


def test_stored_top_k_recovery_matches_query(spark, sample_dir, audit):
    stored_df = spark.read.parquet(
        f"{audit.workspace.store('audit_queue').latest()}/top_recovery"
    )
    assert collect_sorted_tuples(
        top_k_recovery(spark, sample_dir)
    ) == collect_sorted_tuples(stored_df)
    assert (
        to_indexed_pandas(stored_df, "score_name").at["final", "recovered"]
        == audit.queue["is_anomalous"][:10].eq(True).sum()
    )


def test_model_suite_writes_all_artifacts(audit):
    assert {
        entry.name for entry in Path(audit.workspace.store("models").latest()).iterdir()
    } == {
        "center_outputs.csv",
        "top_factors.csv",
        "segment_profiles.csv",
        "complaint_forecast.csv",
        "forecast_summary",
        "detector_metrics",
        "holdout_report",
        "fairness_state_correlation",
        "fairness_flag_independence",
        "fairness_proxy_confound",
        "model",
    }


def test_model_suite_matches_standalone_queries(spark, sample_dir, audit):
    columns_by_query = {
        detection.isolation_forest_centers: [
            "isolation_forest_score",
            "isolation_forest_anomaly",
        ],
        detection.local_outlier_factor: ["lof_score", "lof_anomaly"],
        detection.dbscan_centers: ["dbscan_cluster", "dbscan_anomaly"],
        detection.ensemble_vote: ["ensemble_anomaly_votes"],
        classifier.risk_model_scores: ["risk_probability"],
        segments.center_segments: ["kmeans_segment"],
    }
    suite_df = ml_suite(spark, sample_dir, audit.output, RUN_TIMESTAMP)

    def assert_matches_suite(query):
        columns = ["center_id", *columns_by_query[query]]
        assert_same_rows(
            suite_df.select(columns).collect(),
            query(spark, sample_dir).select(columns).collect(),
        )

    run_concurrently(
        spark,
        *(
            lambda query=query: assert_matches_suite(query)
            for query in columns_by_query
        ),
    )


def test_sql_views_expose_all_committed_runs(
    spark, sample_dir, audit, tmp_path, monkeypatch, capsys
):
    warehouse_dir = f"{audit.output}/warehouse"
    workspace = Workspace(spark, str(tmp_path))
    star = open_star(spark, warehouse_dir)
    model_run = ModelRun(spark, audit.workspace.store("models").latest())
    exam_date = run_sql(
        sample_dir, "SELECT min(session_date)::TIMESTAMP FROM exam_session"
    ).iat[0, 0]
    backfill_snapshot(star, workspace.store("risk_history"), exam_date)
    append_snapshots(
        star, workspace.store("risk_history"), RUN_TIMESTAMP, datetime(2026, 9, 1)
    )
    for run_at in (exam_date, RUN_TIMESTAMP):
        append_final_risk(star, workspace, model_run, run_at)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, lambda root, name: True)
        append_final_risk(star, workspace, model_run, datetime(2026, 9, 1))

    runs = to_indexed_pandas(
        risk_dashboard(spark.newSession(), warehouse_dir, workspace.root),
        "run_at",
        "center_id",
    )
    assert runs.index.levels[0].tolist() == [exam_date, RUN_TIMESTAMP]
    first_run = runs.loc[exam_date]
    second_run = runs.loc[RUN_TIMESTAMP]
    historical_scores = run_sql(
        sample_dir,
        f"FROM ({risk_history_sql.SCORES_AS_OF_EXAM_DATES}) WHERE as_of = '{exam_date:%F}'",
    )
    assert (
        first_run[COMPOSITE_SCORE_COL].to_dict()
        == historical_scores.set_index("center_id")[COMPOSITE_SCORE_COL].to_dict()
    )
    final_scores = to_indexed_pandas(
        read_final_risk_history(audit.workspace), "center_id"
    )
    published_cols = [FINAL_SCORE_COL, MODEL_SCORE_COL, "risk_band", "top_factor_1"]
    assert second_run[published_cols].equals(final_scores[published_cols])
    assert first_run["score_change"].isna().all()
    assert (
        second_run["score_change"].tolist()
        == (final_scores[STATISTICAL_SCORE_COL] - first_run[COMPOSITE_SCORE_COL])
        .round(1)
        .tolist()
    )
    for run in (first_run, second_run):
        ranked = run.sort_values(
            [FINAL_SCORE_COL, "center_id"], ascending=[False, True]
        )
        assert ranked["priority"].tolist() == list(range(1, len(final_scores) + 1))

    main(
        [
            "sql",
            warehouse_dir,
            "SELECT count(*) || ' rows' FROM fact_final_risk_score",
            "--results",
            workspace.root,
        ]
    )
    assert f"{len(runs)} rows" in capsys.readouterr().out


def test_multi_file_export_preserves_row_order(
    spark, sample_dir, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("hallwatch.sources.csv_files.ROWS_PER_FILE", 3)
    assert_matches_sql(
        ranked_report_export(spark, sample_dir), sample_dir, exports_sql.RANKED_RECORDS
    )


@pytest.mark.parametrize("saved", [False, True])
def test_watch_list_prints_highest_risk_first(
    spark, sample_dir, settings, tmp_path, capsys, saved
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    main(
        [
            *["--save", str(tmp_path / "list.csv")] * saved,
            "--rows",
            "5",
            "report",
            "high_risk_centers",
            sample_dir,
        ]
    )
    printed_ids = [
        int(line.split("|")[1]) for line in capsys.readouterr().out.splitlines()[3:8]
    ]
    top_centers = run_sql(
        sample_dir,
        f"FROM ({risk_sql.WATCH_LIST}) ORDER BY quick_risk_score DESC, center_id LIMIT 5",
    )
    assert printed_ids == top_centers["center_id"].tolist()


def test_run_defaults_to_single_current_timestamp(spark, awkward_dir):
    started_at = datetime.now()
    [(computed_at,)] = (
        monthly_integrity_report(spark, awkward_dir)
        .select("computed_at")
        .distinct()
        .collect()
    )
    assert started_at <= computed_at <= datetime.now()


def test_monthly_reports_append_to_snapshot_history(spark, awkward_dir, tmp_path):
    months = [datetime(2026, 7, 1), RUN_TIMESTAMP]
    *_, history_df = (
        monthly_integrity_report(spark, awkward_dir, str(tmp_path), run_at)
        for run_at in months
    )
    assert_matches_sql(
        history_df,
        awkward_dir,
        risk_history_sql.SNAPSHOT_HISTORY.format(timestamps=[*map(str, months)]),
    )


def test_single_null_key_violates_warehouse_constraint(spark, make_extracts):
    report_df = validate_warehouse_constraints(
        spark, make_extracts(center_audit=[{"audit_trigger": "routine"}])
    )
    assert collect_sorted_tuples(report_df.where("violations > 0")) == [
        ("fact_audit", "required", "audit_id", 1)
    ]


def test_statistics_report_matches_reference_sql(spark, sample_dir, audit):
    def query_sample(query, *index_cols):
        result = run_sql(sample_dir, query)
        return result.set_index(list(index_cols)) if index_cols else result

    findings = dict(statistics_report(spark, sample_dir).collect())
    assert findings == pytest.approx(
        dict(
            statistics_report(spark, sample_dir, audit.output, RUN_TIMESTAMP).collect()
        )
    )

    state_means = query_sample(distributions_sql.STATE_SUMMARY)["score_mean"]
    rule_metrics = query_sample(inference_sql.OUTLIER_RULE_METRICS, "rule")[
        ["flagged", "precision", "recall"]
    ]
    chi2_stats = query_sample(inference_sql.CHI_SQUARE_STATISTICS, "variable")[
        "statistic"
    ]
    correlations = query_sample(
        inference_sql.INFRASTRUCTURE_CORRELATIONS, "variable_a", "variable_b"
    )["correlation"]["complaint_count"]
    ci_widths = query_sample(
        f"SELECT ci_width FROM ({inference_sql.PASS_RATE_INTERVALS}) WHERE small_sample"
    )["ci_width"]
    assert all(
        0 <= findings.pop(name) <= 1 for name in ("category_p", "label_p", "anova_p")
    )
    assert findings == pytest.approx(
        {
            **query_sample(distributions_sql.SCORE_SUMMARY).drop(columns="n").iloc[0],
            "state_mean_min": state_means.min(),
            "state_mean_max": state_means.max(),
            **{
                f"{rule}_{name}": rule_metrics.at[rule, name]
                for rule in rule_metrics.index
                for name in rule_metrics.columns
            },
            "category_chi2": chi2_stats["complaint_category"],
            "label_chi2": chi2_stats["is_anomalous"],
            "anova_f": query_sample(inference_sql.CAMERA_TIER_STATISTIC).at[
                0, "f_statistic"
            ],
            "cameras_complaints_r": correlations["cctv_camera_count"],
            "perimeter_complaints_r": correlations["perimeter_security_rating"],
            "small_centers": len(ci_widths),
            "small_ci_width": ci_widths.mean(),
        }
    )


def test_views_read_from_warehouse_and_can_be_republished(
    spark, sample_dir, awkward_dir, audit
):
    expected_sql = reporting_sql.WATCH_LIST_WITH_SUMMARY
    assert_matches_sql(
        sql_reporting_layer(spark, f"{audit.output}/warehouse"),
        sample_dir,
        expected_sql,
    )
    assert_matches_sql(
        sql_reporting_layer(spark, awkward_dir), awkward_dir, expected_sql
    )


def test_load_replaces_warehouse_atomically(
    spark, awkward_dir, make_extracts, tmp_path, monkeypatch
):
    root = str(tmp_path / "warehouse")
    store = BatchStore(spark, root)
    empty_extracts_dir = make_extracts()
    warehouse = load_warehouse(Extracts(spark, awkward_dir), store)
    assert_matches_sql(
        warehouse.table("dim_center"), awkward_dir, dimensions_sql.CENTER_DIMENSION
    )
    valid_facts_sql = f"SELECT * FROM ({facts_sql.PERFORMANCE_FACT}) WHERE center_id IS DISTINCT FROM 99"
    assert_matches_sql(
        warehouse.table("fact_exam_performance"), awkward_dir, valid_facts_sql
    )
    rejected_df = warehouse.quarantine("fact_audit_finding").select(
        "audit_finding_id", "reject_reason"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (3, "unknown_center"),
        (4, "unknown_center"),
    ]
    assert warehouse.validation_report().count() == 9 + 15 + 20 + 20

    with pytest.raises(
        ExtractValidationError, match=r"exam_center.center_name \(max_length\): 1$"
    ):
        load_warehouse(Extracts(spark, awkward_dir), store, enforce=["max_length"])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, lambda root, name: True)
        load_warehouse(Extracts(spark, empty_extracts_dir), store)
    assert_matches_sql(
        count_table_rows(Warehouse.current(spark, root)),
        awkward_dir,
        warehouse_sql.ROW_COUNTS,
    )

    load_warehouse(Extracts(spark, empty_extracts_dir), store)
    assert_matches_sql(
        count_table_rows(Warehouse.current(spark, root)),
        empty_extracts_dir,
        warehouse_sql.ROW_COUNTS,
    )


def test_warehouse_validation_reports_constraint_violations(spark, awkward_dir):
    assert collect_sorted_tuples(
        validate_warehouse_constraints(spark, awkward_dir).where("violations > 0")
    ) == [
        ("dim_candidate", "foreign_key", "category_id", 1),
        ("dim_candidate", "foreign_key", "pwbd_status_id", 1),
        ("dim_candidate_category", "required", "category_code", 2),
        ("dim_center", "max_length", "center_name", 1),
        ("fact_audit", "foreign_key", "center_id", 1),
        ("fact_audit_finding", "required", "audit_finding_id", 1),
        ("fact_audit_finding", "unique", "audit_finding_id", 1),
        ("fact_complaint", "foreign_key", "center_id", 1),
        ("fact_exam_performance", "foreign_key", "candidate_id", 1),
        ("fact_exam_performance", "foreign_key", "center_id", 1),
        ("fact_exam_performance", "foreign_key", "session_id", 1),
        ("fact_incident", "foreign_key", "center_id", 1),
        ("fact_invigilator_assignment", "foreign_key", "center_id", 1),
        ("fact_invigilator_assignment", "foreign_key", "session_id", 1),
    ]


def test_existing_snapshot_is_not_overwritten(spark, awkward_dir, tmp_path):
    star = open_star(spark, awkward_dir)
    history_store = BatchStore(spark, str(tmp_path))
    june = datetime(2026, 6, 1)
    july = datetime(2026, 7, 1)
    append_snapshots(star, history_store, july)
    append_snapshots(star, history_store, june, july, policy=CORRECTED_POLICY)
    for as_of, score_col in ((None, "default_score"), (june, "corrected_score")):
        expected_sql = f"SELECT center_id, {score_col} AS {COMPOSITE_SCORE_COL} FROM ({risk_sql.POLICY_COMPARISON})"
        assert_matches_sql(
            get_latest_snapshots(history_store, as_of), awkward_dir, expected_sql
        )


def test_resumed_backfill_is_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    star = open_star(spark, awkward_dir)
    history_store = BatchStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, lambda root, name: name == "2026-06-01")
        backfill(star, history_store)
    assert backfill(star, history_store) == [date(2026, 6, 1)]
    assert backfill(star, history_store) == []
    assert history_store.read("center_id bigint").count() == 7 * 3


def test_cli_runs_and_saves_report(spark, awkward_dir, tmp_path, capsys):
    assert {"composite_risk_top", "linked_registrations"} < set(reports())
    main(
        [
            "--save",
            str(tmp_path / "sessions.csv"),
            "report",
            "build_dim_session",
            awkward_dir,
        ]
    )
    assert "Entry Test" in capsys.readouterr().out
    assert list((tmp_path / "sessions.csv").glob("*.csv"))


def test_cli_runs_sql_against_warehouse_tables(spark, audit, capsys):
    main(
        [
            "sql",
            f"{audit.output}/warehouse",
            "SELECT concat(count(*), ' sessions') FROM dim_session",
        ]
    )
    assert "7 sessions" in capsys.readouterr().out


def test_cli_resumes_job_by_run_timestamp(spark, sample_dir, audit, capsys):
    main(
        [
            "--rows",
            "1",
            "audit",
            sample_dir,
            audit.output,
            "--at",
            RUN_TIMESTAMP.isoformat(),
        ]
    )
    assert str(audit.queue.at[1, "center_id"]) in capsys.readouterr().out
