"""Test gradient boosting, Shapley values, k-means and forecasts against their mathematical definitions."""

from datetime import date, timedelta

import numpy as np
import pytest

from hallwatch.operators.boosting import BoostingSettings, fit_classifier
from hallwatch.operators.changepoints import changepoint_forecast
from hallwatch.operators.explanations import (
    base_value,
    feature_importance,
    shapley_values,
    with_top_factors,
)
from hallwatch.operators.forecasting import (
    daily_counts,
    forecast_summary,
    linear_forecast,
)
from hallwatch.operators.kmeans import kmeans_segments
from hallwatch.operators.scaling import Scaler
from hallwatch.runtime import ConvergenceError
from hallwatch.sources.models import ModelBundle
from tests import brute_force
from tests.support import to_indexed_pandas, points, table, collect_sorted_tuples

MONDAY = date(2025, 1, 6)


@pytest.fixture(scope="module")
def noisy_problem(spark):
    """Build an imbalanced dataset whose label depends jointly on three features; the fourth is constant."""
    rng = np.random.default_rng(9)
    x = np.column_stack(
        [rng.normal(size=(3000, 2)), rng.integers(0, 4, 3000), np.ones(3000)]
    )
    labels = x[:, 0] * x[:, 1] + 0.5 * x[:, 2] + rng.normal(0, 0.3, 3000) > 2
    df, feature_cols = points(spark, x, label=labels)
    return df, feature_cols, x, labels


@pytest.fixture(scope="module")
def model(noisy_problem):
    df, feature_cols, _, _ = noisy_problem
    return fit_classifier(df.where("id < 2000"), "id", feature_cols, "label")


def test_classifier_achieves_high_holdout_auc(noisy_problem, model):
    df, _, _, labels = noisy_problem
    scores = to_indexed_pandas(df.select("id", model.probability().alias("p")), "id")[
        "p"
    ]
    assert len(model.trees) == 150
    assert brute_force.roc_area(scores[2000:], labels[2000:]) > 0.96


def test_class_weights_are_balanced(noisy_problem, model):
    _, _, _, labels = noisy_problem
    assert model.trees[-1].cover.sum() == pytest.approx(2 * (~labels[:2000]).sum())


@pytest.mark.parametrize("rows_per_class", [100, 250_000])
def test_model_is_independent_of_partitioning(noisy_problem, rows_per_class):
    df, feature_cols, _, labels = noisy_problem
    settings = BoostingSettings(trees=11, rows_per_class=rows_per_class)
    baseline_model = fit_classifier(df, "id", feature_cols, "label", settings)
    repartitioned_model = fit_classifier(
        df.repartition(5), "id", feature_cols, "label", settings
    )
    assert [tree.to_record(0) for tree in repartitioned_model.trees] == [
        tree.to_record(0) for tree in baseline_model.trees
    ]
    assert baseline_model.trees[0].cover.sum() == pytest.approx(
        2 * min(rows_per_class, (~labels).sum())
    )


def test_split_thresholds_use_all_training_rows(spark):
    values = np.random.default_rng(3).permutation(60_000)
    class_boundary = 100 * (len(values) - 2) // 254
    df, feature_cols = points(spark, values, label=values > class_boundary)
    [stump] = fit_classifier(
        df, "id", feature_cols, "label", BoostingSettings(trees=1, depth=1)
    ).trees
    assert stump.threshold.tolist() == [class_boundary + 0.5]


def test_log_odds_plateau_at_minimum_hessian_for_separable_classes(spark):
    df, feature_cols = points(spark, np.arange(140), label=np.arange(140) >= 133)
    fitted_model = fit_classifier(df, "id", feature_cols, "label")
    log_odds = to_indexed_pandas(
        df.select("id", fitted_model.log_odds().alias("odds")), "id"
    )["odds"]
    assert log_odds.round(3).tolist() == [-4.908] * 133 + [4.908] * 7


@pytest.mark.parametrize(
    ("condition", "prior"), [("label", 1.0), ("NOT label", 0.0), ("id < 0", 0.0)]
)
def test_model_predicts_prior_when_a_class_is_missing(noisy_problem, condition, prior):
    df, feature_cols, _, _ = noisy_problem
    constant_model = fit_classifier(df.where(condition), "id", feature_cols, "label")
    first_row = df.select(
        constant_model.probability(),
        constant_model.log_odds(),
        shapley_values(constant_model),
    ).first()
    assert (*first_row, base_value(constant_model)) == (prior, None, [0, 0, 0, 0], None)


def test_attributions_match_brute_force_shapley_values(noisy_problem, model):
    df, _, x, _ = noisy_problem
    explanations = to_indexed_pandas(
        df.select(
            "id", shapley_values(model).alias("parts"), model.log_odds().alias("odds")
        ),
        "id",
    )
    attributions = np.stack(explanations["parts"])
    assert attributions.sum(axis=1) + base_value(model) == pytest.approx(
        explanations["odds"].to_numpy(), abs=1e-9
    )
    assert not attributions[:, 3].any()
    for row in range(4):
        assert attributions[row] == pytest.approx(
            brute_force.shapley_values(model.trees, x[row]), abs=1e-9
        )


def test_model_bundle_save_load_round_trip(spark, noisy_problem, model, tmp_path):
    df, feature_cols, _, _ = noisy_problem
    bundle = ModelBundle(model, Scaler.fit(df, feature_cols))
    bundle.save(spark, str(tmp_path / "model"))
    loaded = ModelBundle.load(spark, str(tmp_path / "model"))
    assert loaded.scaler == bundle.scaler
    assert (
        df.select(*reversed(feature_cols))
        .where(loaded.classifier.probability() != model.probability())
        .isEmpty()
    )


def test_attribution_ties_rank_later_feature_first(spark):
    df = table(
        spark,
        "id int, parts array<double>",
        [(1, [-4.9081, 0.0, -0.0, 0.0]), (2, [0.5, -0.5, 0.0, 0.0])],
    )
    assert collect_sorted_tuples(with_top_factors(df, "parts", "abcd")) == [
        (1, "a (-4.908)", "d (+0.000)", "c (+0.000)"),
        (2, "b (-0.500)", "a (+0.500)", "d (+0.000)"),
    ]
    importance = to_indexed_pandas(
        feature_importance(df, "parts", "abcd"), "importance_rank"
    )
    assert importance["feature"].tolist() == list("abdc")
    assert importance["mean_abs_attribution"].tolist() == pytest.approx(
        [2.70405, 0.25, 0, 0]
    )


def test_kmeans_converges_to_low_cost_fixed_point(spark):
    rng = np.random.default_rng(10)
    x = np.concatenate(
        [
            rng.normal(size=(600, 3)) + 9 * rng.integers(0, 4, (600, 1)),
            np.ones((300, 3)),
        ]
    )
    df, feature_cols = points(spark, x)
    assignments = to_indexed_pandas(kmeans_segments(df, "id", feature_cols), "id")
    centroids = np.array(
        [x[assignments["segment"] == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert assignments["segment"].drop_duplicates().tolist() == [0, 1, 2, 3]
    assert assignments["segment"].tolist() == squared_distances.argmin(axis=1).tolist()
    assert assignments["squared_distance"].to_numpy() == pytest.approx(
        squared_distances.min(axis=1)
    )
    assert assignments["squared_distance"].sum() <= 1.001 * min(
        brute_force.kmeans_cost(x, 4, rng) for _ in range(10)
    )


def test_kmeans_isolates_small_distant_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(13)
    x = np.concatenate(
        [
            rng.normal(size=(60_000, 3)) + 7 * rng.integers(0, 3, (60_000, 1)),
            np.eye(3) + 300,
        ]
    )
    df, feature_cols = points(spark, x)
    assignments = to_indexed_pandas(kmeans_segments(df, "id", feature_cols), "id")
    assert assignments.index[assignments["segment"] == 3].tolist() == [
        60_000,
        60_001,
        60_002,
    ]
    best_cost = min(brute_force.kmeans_cost(x, 4, rng) for _ in range(10))
    assert assignments["squared_distance"].sum() <= 1.0001 * best_cost


def test_fit_raises_when_not_converged(spark, monkeypatch):
    df, feature_cols = points(spark, np.random.default_rng(14).normal(size=(300, 2)))
    with pytest.raises(ConvergenceError, match="after 2 passes"):
        kmeans_segments(df, "id", feature_cols, most_passes=2)
    monkeypatch.setattr("hallwatch.operators.changepoints._MOST_STEPS", 1)
    with pytest.raises(Exception, match="still moving"):
        changepoint_forecast(
            make_time_series(spark, bent={day: abs(day - 20) for day in range(40)}),
            ["name"],
        ).collect()


def test_segment_count_is_capped_by_distinct_points(spark):
    df, feature_cols = points(spark, [5, 1, 5, 1, 5])
    assert collect_sorted_tuples(kmeans_segments(df, "id", feature_cols)) == [
        (row_id, row_id % 2, 0.0) for row_id in range(5)
    ]


def make_time_series(spark, **counts_by_series):
    rows = [
        (name, MONDAY + timedelta(int(day)), int(y))
        for name, counts in counts_by_series.items()
        for day, y in counts.items()
    ]
    return table(spark, "name string, ds date, y bigint", rows)


def test_linear_forecast_matches_least_squares_fit(spark):
    rng = np.random.default_rng(11)
    days = np.sort(rng.choice(90, 61, replace=False))
    y = rng.poisson(5 + days / 10 + 3 * (days % 7 == 0))
    forecast = to_indexed_pandas(
        linear_forecast(
            make_time_series(spark, long=dict(zip(days, y)), short={1: 1}), ["name"]
        ),
        "ds",
    )
    all_days = np.concatenate([days, days[-1] + np.arange(1, 31)])
    design_matrix = np.column_stack([all_days, all_days[:, None] % 7 == np.arange(7)])
    coefficients, [squared_error], _, _ = np.linalg.lstsq(design_matrix[:61], y)
    assert forecast["yhat"].to_numpy() == pytest.approx(design_matrix @ coefficients)
    assert (forecast["yhat_upper"] - forecast["yhat"]).to_numpy() == pytest.approx(
        1.2816 * (squared_error / 53) ** 0.5
    )


def test_forecast_requires_ten_observed_days(spark):
    daily_df = make_time_series(
        spark,
        nine={7 * week: 1 for week in range(9)},
        ten={7 * week: 7 * week for week in range(10)},
    )
    summary_df = forecast_summary(daily_df, ["name"]).select(
        "name", "history_days", "skipped", "mean_forecast"
    )
    assert collect_sorted_tuples(summary_df) == [
        ("nine", 9, True, None),
        ("ten", 10, False, pytest.approx(63 + 15.5)),
    ]


def test_daily_counts_fills_gaps_with_zero(spark):
    events_df = table(
        spark, "day date", [(MONDAY,), (MONDAY,), (MONDAY + timedelta(2),), (None,)]
    )
    assert [
        y
        for _, y in collect_sorted_tuples(
            daily_counts(events_df, "day", fill_gaps=True)
        )
    ] == [2, 0, 1]


def test_changepoint_forecast_outperforms_linear_on_holdout(spark):
    days = np.arange(330)
    signal = 100 + np.minimum(days, 300 - days) + 20 * (days % 7 == 0)
    y = signal + np.random.default_rng(12).normal(0, 4, 330).round()
    daily_df = make_time_series(spark, bent=dict(zip(days[:300], y)), short={1: 1})
    piecewise = to_indexed_pandas(changepoint_forecast(daily_df, ["name"]), "ds")
    linear = to_indexed_pandas(linear_forecast(daily_df, ["name"]), "ds")
    assert (
        np.abs(piecewise["yhat"] - signal)[300:].mean()
        < 3
        < 30
        < np.abs(linear["yhat"] - signal)[300:].mean()
    )
    assert (
        0.72
        < ((piecewise["yhat_lower"] <= y) & (y <= piecewise["yhat_upper"])).mean()
        < 0.88
    )
    interval_widths = (piecewise["yhat_upper"] - piecewise["yhat_lower"]).to_numpy()
    assert interval_widths[-1] > interval_widths[0]
    assert piecewise["y"].isna().tolist() == [False] * 300 + [True] * 30
