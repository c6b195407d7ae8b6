"""Check queries with no SQL equivalent against brute-force references and each other, using realistic extracts."""

from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from hallwatch.plans import (
    classifier,
    detection,
    fairness,
    forecasts,
    logistics,
    screening,
    segments,
)
from hallwatch.plans.dimensions_sql import CENTER_DIMENSION
from hallwatch.plans.features import FEATURES
from hallwatch.plans.features_sql import CENTER_FEATURES, STANDARDIZED_FEATURES
from hallwatch.plans.logistics_sql import SEATS
from hallwatch.plans.results_sql import LATEST_SCORES
from hallwatch.plans.risk_sql import UNROUNDED_COMPOSITES
from hallwatch.plans.sittings import MEASURES
from hallwatch.runtime import run_concurrently
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    run_sql,
    collect_sorted_tuples,
)

SHEET_FEATURES = list(screening.SHEET_FEATURES)


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    """Return a helper that runs queries concurrently and indexes each pandas result by its first column."""

    def run_query(query):
        df = query(spark, sample_dir)
        return to_indexed_pandas(df, df.columns[0])

    return lambda *queries: run_concurrently(
        spark, *(lambda query=query: run_query(query) for query in queries)
    )


@pytest.fixture(scope="module")
def known(sample_dir):
    """Return SQL reference data for the centers that have features."""
    features, scaled, centers = (
        run_sql(sample_dir, sql).set_index("center_id").sort_index()
        for sql in (CENTER_FEATURES, STANDARDIZED_FEATURES, CENTER_DIMENSION)
    )
    return SimpleNamespace(
        ids=features.index.to_numpy(),
        features=features[list(FEATURES)].astype(float),
        x=scaled.to_numpy(dtype=float),
        centers=centers.loc[features.index],
    )


@pytest.fixture(scope="module")
def scores(run):
    return run(classifier.risk_model_scores)[0]


def test_detectors_and_ensemble_vote_match_reference(run, known):
    forest, lof, approx_lof, clusters, ensemble, metrics, by_state = run(
        detection.isolation_forest_centers,
        detection.local_outlier_factor,
        detection.approx_local_outlier_factor,
        detection.dbscan_centers,
        detection.ensemble_vote,
        detection.detector_metrics,
        fairness.fairness_flag_independence,
    )
    reference_scores = brute_force.isolation_forest_scores(
        known.x, np.random.default_rng(0)
    )
    assert np.corrcoef(forest["raw_score"], reference_scores)[0, 1] > 0.9
    assert forest["isolation_forest_anomaly"].equals(
        forest["raw_score"] > forest["raw_score"].quantile(0.95)
    )

    _, expected_lof = brute_force.local_outlier_factors(known.x, 15)
    assert lof["lof_score"].to_numpy() == pytest.approx(expected_lof)
    assert (
        lof["lof_anomaly"].tolist()
        == (expected_lof > np.quantile(expected_lof, 0.95)).tolist()
    )
    assert approx_lof["lof_score"].to_numpy() == pytest.approx(expected_lof, rel=0.05)

    members = brute_force.dbscan_clusters(known.ids, known.x, 1.8, 4)
    cluster_ids = sorted({cluster for _, _, cluster in members})
    assert list(clusters[~clusters["dbscan_anomaly"]].itertuples()) == [
        (center_id, is_core, cluster_ids.index(cluster), False)
        for center_id, is_core, cluster in members
    ]

    votes = (
        forest["isolation_forest_anomaly"].astype(int)
        + lof["lof_anomaly"]
        + clusters["dbscan_anomaly"]
    )
    assert ensemble["ensemble_anomaly_votes"].tolist() == votes.tolist()
    assert (
        metrics.loc["ensemble", "true_positives"]
        == ((votes >= 2) & known.centers["is_anomalous"].eq(True)).sum()
    )
    assert (
        by_state["flagged"].to_dict()
        == (votes >= 2).groupby(known.centers["state_name"]).sum().to_dict()
    )


def test_classifier_is_evaluated_on_holdout_set(run, known, scores):
    split, report, saved_model_scores = run(
        classifier.stratified_split,
        classifier.risk_model_holdout_report,
        classifier.saved_model_scoring,
    )
    assert split["split"].equals(scores["split"][scores["is_anomalous"].notna()])
    holdout = scores[scores["split"] == "test"]
    auc = brute_force.roc_area(holdout["risk_probability"], holdout["is_anomalous"])
    assert auc > 0.8
    assert report["roc_auc"].tolist() == pytest.approx([auc] * 4)
    is_correct = holdout["predicted"] == holdout["is_anomalous"]
    assert report["accuracy"].tolist() == pytest.approx([is_correct.mean()] * 4)
    assert (
        saved_model_scores["reloaded_probability"].tolist()
        == saved_model_scores["risk_probability"].tolist()
    )
    assert saved_model_scores["risk_probability"].equals(scores["risk_probability"])
    assert saved_model_scores["scaled_avg_score"].to_numpy() == pytest.approx(
        known.x[:, 0]
    )


@pytest.mark.parametrize(
    ("query", "label", "allowance"),
    [
        (classifier.risk_model_scores, "is_anomalous", 0.05),
        (classifier.risk_model_weak_labels, "investigated", 0.1),
    ],
)
def test_holdout_auc_is_comparable_to_mean_score_baseline(
    spark, large_dir, query, label, allowance
):
    holdout = to_indexed_pandas(
        query(spark, large_dir).where("split = 'test'"), "center_id"
    )
    assert holdout[label].value_counts().min() >= 20
    mean_scores = run_sql(large_dir, CENTER_FEATURES).set_index("center_id")[
        "avg_score"
    ][holdout.index]
    model_auc, baseline_auc = (
        brute_force.roc_area(y_score, holdout[label])
        for y_score in (holdout["risk_probability"], mean_scores)
    )
    assert model_auc >= baseline_auc - allowance


def test_approximate_lof_is_close_to_exact_across_many_cells(spark, make_extracts):
    rng, ids = np.random.default_rng(5), range(9000)
    infrastructure_cols = (
        "cctv_camera_count",
        "biometric_device_count",
        "perimeter_security_rating",
        "internet_reliability_score",
    )

    def generate_marks(*columns):
        return {column: Decimal(int(rng.normal(500, 100))) / 100 for column in columns}

    extracts_dir = make_extracts(
        exam_center=[
            dict(
                exam_center_id=id_, **dict(zip(infrastructure_cols, rng.poisson(20, 4)))
            )
            for id_ in ids
        ],
        candidate=[dict(candidate_id=id_, assigned_center_id=id_) for id_ in ids],
        allocation=[
            dict(
                allocation_id=id_,
                candidate_id=id_,
                exam_session_id=1,
                attendance_status="present",
            )
            for id_ in ids
        ],
        score=[
            dict(
                score_id=id_,
                candidate_id=id_,
                exam_session_id=1,
                **generate_marks(*MEASURES),
            )
            for id_ in ids
        ],
    )
    exact_lof = to_indexed_pandas(
        detection.local_outlier_factor(spark, extracts_dir), "center_id"
    )
    approx_lof = to_indexed_pandas(
        detection.approx_local_outlier_factor(spark, extracts_dir), "center_id"
    )
    relative_errors = (approx_lof["lof_score"] / exact_lof["lof_score"] - 1).abs()
    assert relative_errors.max() > 0
    assert (relative_errors <= 0.05).mean() >= 0.95
    assert approx_lof["lof_anomaly"][exact_lof["lof_anomaly"]].mean() >= 0.8


def test_partial_correlations_match_least_squares_residual_correlations(
    spark, sample_dir, known, scores
):
    def residualize(values):
        values = values.reindex(known.ids).fillna(0).to_numpy(dtype=float)
        design_matrix = np.column_stack([np.ones(len(values)), known.features])
        return values - design_matrix @ np.linalg.lstsq(design_matrix, values)[0]

    candidates = run_sql(
        sample_dir,
        "SELECT DISTINCT candidate_id, assigned_center_id, entry_name FROM candidate "
        "LEFT JOIN lookup_entry ON entry_id = category_id",
    )
    exposures = {
        "state": pd.get_dummies(known.centers["state_name"]),
        "building_type": pd.get_dummies(known.centers["building_type"]),
        "category": pd.get_dummies(candidates["entry_name"])
        .groupby(candidates["assigned_center_id"])
        .mean(),
    }
    risk_index = (
        run_sql(sample_dir, UNROUNDED_COMPOSITES)
        .set_index("center_id")["composite"]
        .astype(float)
    )
    expected = []
    for attribute, table in exposures.items():
        for level, exposure in table.astype(float).items():
            correlations = [
                np.corrcoef(residualize(exposure), residualize(score))[0, 1]
                for score in (risk_index, scores["risk_probability"])
            ]
            center_count = int((exposure.reindex(known.ids) > 0).sum())
            expected.append(
                (
                    attribute,
                    level,
                    center_count,
                    *map(float, correlations),
                    bool(np.abs(correlations).max() > 0.3),
                )
            )
    assert_same_rows(
        fairness.fairness_controlled_audit(spark, sample_dir).collect(), expected
    )


def test_partial_correlations_are_null_with_fewer_centers_than_features(
    spark, awkward_dir, make_extracts
):
    correlations_df = fairness.fairness_controlled_audit(spark, awkward_dir).select(
        "index_r", "model_r", "flagged"
    )
    assert set(collect_sorted_tuples(correlations_df)) == {(None, None, False)}
    assert fairness.fairness_controlled_audit(spark, make_extracts()).isEmpty()


def test_out_of_fold_scores_cover_each_labelled_center_once(run, scores):
    [oof_scores] = run(classifier.risk_model_out_of_fold_scores)
    assert oof_scores.index.equals(scores.index[scores["is_anomalous"].notna()])
    fold_sizes = pd.crosstab(oof_scores["fold"], oof_scores["is_anomalous"])
    assert fold_sizes.index.tolist() == [0, 1, 2, 3, 4]
    assert (fold_sizes.max() - fold_sizes.min()).max() <= 1
    assert (
        0.8
        < brute_force.roc_area(
            oof_scores["risk_probability"], oof_scores["is_anomalous"]
        )
        < 1
    )


def test_attributions_reconstruct_predicted_probability(run, known, scores):
    attributions, top_factors, importance = run(
        classifier.risk_attributions,
        classifier.top_risk_factors,
        classifier.global_feature_importance,
    )
    attribution_matrix = attributions.pivot(columns="feature", values="attribution")
    log_odds = attribution_matrix.sum(axis=1) + attributions["base_value"].iloc[0]
    assert (1 / (1 + np.exp(-log_odds))).tolist() == pytest.approx(
        scores["risk_probability"].tolist()
    )
    feature_values = attributions.pivot(columns="feature_index", values="feature_value")
    assert feature_values.to_numpy() == pytest.approx(known.features.to_numpy())
    top_features = attribution_matrix.abs().idxmax(axis=1).items()
    assert top_factors["top_factor_1"].tolist() == [
        f"{name} ({attribution_matrix.at[row, name]:+.3f})"
        for row, name in top_features
    ]
    assert importance["mean_abs_attribution"].to_dict() == pytest.approx(
        attribution_matrix.abs().mean().to_dict()
    )


def test_fairness_correlations_are_consistent_with_model_scores(run, known, scores):
    by_state, confound = run(
        fairness.fairness_state_correlation, fairness.fairness_proxy_confound
    )
    indicators = pd.get_dummies(known.centers["state_name"]).astype(float)
    expected = indicators.corrwith(scores["risk_probability"])
    assert by_state["correlation"].to_dict() == pytest.approx(expected.to_dict())
    assert by_state.index[by_state["is_largest"]].tolist() == [expected.abs().idxmax()]
    normal_centers = known.centers[known.centers["is_anomalous"].eq(False)]
    correlation = (
        normal_centers["internet_reliability_score"]
        .astype(float)
        .corr(scores["risk_probability"])
    )
    assert confound["correlation"].to_dict() == pytest.approx(
        {len(normal_centers): correlation}
    )


def test_weak_labels_match_investigation_events(run, known, sample_dir):
    [weak_label_scores] = run(classifier.risk_model_weak_labels)
    investigated = run_sql(
        sample_dir,
        "SELECT exam_center_id FROM center_event WHERE event_kind = 'investigation'",
    )
    assert set(weak_label_scores.index[weak_label_scores["investigated"]]) == set(
        investigated["exam_center_id"]
    ) & set(known.ids)
    train_scores = weak_label_scores[weak_label_scores["split"] == "train"]
    assert (
        brute_force.roc_area(
            train_scores["risk_probability"], train_scores["investigated"]
        )
        > 0.95
    )


def test_segment_profiles_match_segment_assignments(run, known):
    assignments, profiles = run(segments.center_segments, segments.segment_profiles)
    rng = np.random.default_rng(0)
    best_cost = min(brute_force.kmeans_cost(known.x, 4, rng) for _ in range(10))
    assert assignments["squared_distance"].sum() < 1.05 * best_cost
    means = known.features.groupby(assignments["kmeans_segment"]).mean()
    assert profiles[list(FEATURES)].to_numpy() == pytest.approx(
        means.to_numpy(), abs=0.050001
    )
    assert profiles["n_centers"].sum() == len(known.ids)
    has_few_cameras = (
        profiles["cctv_camera_count"] < profiles["cctv_camera_count"].median()
    )
    labels = np.where(has_few_cameras, segments.CONSTRAINED, segments.WELL_RESOURCED)
    labels = np.where(profiles["pct_anomalous"] > 50, segments.HIGH_RISK, labels)
    assert profiles["segment_label"].tolist() == labels.tolist()


def test_changepoint_forecast_covers_history_and_30_day_horizon(run):
    piecewise, linear = run(
        forecasts.complaint_forecast_changepoints, forecasts.complaint_forecast
    )
    assert piecewise.index.equals(linear.index)
    assert (
        0.7
        < piecewise["y"]
        .between(piecewise["yhat_lower"], piecewise["yhat_upper"])[:-30]
        .mean()
        < 0.95
    )


def test_isolation_forest_scores_every_complete_score_sheet(spark, sample_dir):
    actual = to_indexed_pandas(
        screening.isolation_forest_candidates(spark, sample_dir), "score_id"
    )
    score_sheets = (
        run_sql(sample_dir, LATEST_SCORES)
        .set_index("score_id")
        .sort_index()[SHEET_FEATURES]
        .dropna()
    )
    reference_scores = brute_force.isolation_forest_scores(
        score_sheets.to_numpy(dtype=float), np.random.default_rng(0)
    )
    assert actual.index.tolist() == score_sheets.index.tolist()
    assert np.corrcoef(actual["raw_score"], reference_scores)[0, 1] > 0.9
    assert actual["flagged"].equals(
        actual["raw_score"] > actual["raw_score"].quantile(0.95)
    )


def test_room_clusters_match_brute_force(spark, sample_dir):
    sittings = run_sql(
        sample_dir,
        f"""
        SELECT DISTINCT allocation_id, room_id, exam_session_id, {", ".join(SHEET_FEATURES)}
        FROM allocation JOIN ({LATEST_SCORES}) USING (candidate_id, exam_session_id)
        WHERE attendance_status = 'present'
        """,
    ).dropna()
    x = sittings[SHEET_FEATURES].astype(float)
    x = (x - x.mean()) / x.std(ddof=0)
    expected = []
    for group_key, group in sittings.groupby(["room_id", "exam_session_id"]):
        members = brute_force.dbscan_clusters(
            group["allocation_id"].tolist(), x.loc[group.index], 0.8, 4
        )
        clusters = [cluster for _, _, cluster in members]
        expected += [
            (id_, *map(int, group_key), is_core, cluster, clusters.count(cluster))
            for id_, is_core, cluster in members
        ]
    assert expected
    assert_same_rows(
        screening.room_score_clusters(spark, sample_dir).collect(), expected
    )


def test_linked_registrations_match_brute_force(spark, sample_dir):
    candidates = run_sql(sample_dir, "SELECT DISTINCT * FROM candidate").set_index(
        "candidate_id"
    )
    edges = [
        (candidate_ids[0], candidate_id)
        for column in screening.IDENTIFIERS
        for candidate_ids in candidates[candidates[column].str.len() > 0]
        .groupby(column)
        .groups.values()
        for candidate_id in candidate_ids
    ]
    expected = pd.DataFrame({"group_id": brute_force.components(edges)}).join(
        candidates["assigned_center_id"]
    )
    centers_by_group = expected.pop("assigned_center_id").groupby(expected["group_id"])
    expected = expected.assign(
        size=centers_by_group.transform("size"),
        centers=centers_by_group.transform("nunique"),
    )
    assert collect_sorted_tuples(
        screening.linked_registrations(spark, sample_dir)
    ) == sorted(expected.itertuples())


def test_registrations_link_only_on_equal_values_in_same_column(spark, awkward_dir):
    expected = [
        (1, 1, 4, 1),
        (2, 1, 4, 1),
        (3, 1, 4, 1),
        (7, 7, 2, 2),
        (8, 7, 2, 2),
        (11, 1, 4, 1),
    ]
    assert (
        collect_sorted_tuples(screening.linked_registrations(spark, awkward_dir))
        == expected
    )


def test_allocated_seats_are_valid_unique_and_randomized(run, sample_dir):
    allocation, rerun_allocation = run(
        logistics.allocate_seats, logistics.allocate_seats
    )
    assert allocation.equals(rerun_allocation)
    seat_key = ["center_id", "room_id", "seat_no"]
    assigned_seats = allocation[allocation["seated"]][seat_key]
    assert not assigned_seats.duplicated().any()
    assert set(assigned_seats.itertuples(index=False)) <= set(
        run_sql(sample_dir, SEATS)[seat_key].itertuples(index=False)
    )
    assert (
        assigned_seats.groupby("room_id")["seat_no"].diff().dropna() > 0
    ).mean() == pytest.approx(0.5, abs=0.03)
    assert (
        allocation[~allocation["seated"]][["room_id", "seat_no"]].isna().all(axis=None)
    )
