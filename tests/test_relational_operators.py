"""Tests for joins, ranks, quantiles, data quality checks and statistics on small inputs with known results."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from hallwatch.operators.evaluation import (
    classification_report,
    evaluate_flags,
    roc_auc,
)
from hallwatch.operators.fairness import (
    check_flag_independence,
    group_correlations,
    check_proxy_confounding,
)
from hallwatch.operators.histograms import histogram
from hallwatch.operators.hypothesis_tests import (
    chi_square_test,
    complete_contingency_table,
    cross_tabulate,
    one_way_anova,
)
from hallwatch.operators.joins import attach, with_totals
from hallwatch.operators.outliers import iqr_outliers, zscore_outliers
from hallwatch.operators.quality import (
    check_foreign_keys,
    check_required,
    check_unique,
    check_values,
)
from hallwatch.operators.quantiles import exact_quantiles
from hallwatch.operators.ranking import (
    with_row_position,
    percent_rank,
    with_rank_counts,
)
from hallwatch.operators.sampling import sample_rows, split_by_class
from hallwatch.operators.scaling import Scaler
from hallwatch.plans.blend import FINAL_SCORE_COL, blend_scores
from hallwatch.plans.results import with_results, with_subject_total
from hallwatch.plans.risk import COMPOSITE_SCORE_COL
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    points,
    table,
    collect_sorted_tuples,
)


def make_single_column_df(spark, data_type, values):
    return table(spark, f"value {data_type}", [(value,) for value in values])


def test_attach_does_not_match_null_join_keys(spark):
    df = table(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = table(spark, "key int, name string", [(1, "one"), (None, "nobody")])
    assert collect_sorted_tuples(attach(df, lookup_df, "key")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]


def test_totals_treat_null_as_a_group(spark):
    df = table(spark, "key int", [(1,), (None,), (None,)])
    assert collect_sorted_tuples(with_totals(df, ["key"], size=F.count("*"))) == [
        (None, 2),
        (None, 2),
        (1, 1),
    ]


def test_percent_rank_is_equal_for_ties_and_skips_nulls(spark):
    rank_counts_df = with_rank_counts(
        make_single_column_df(spark, "int", [0, 0, 1, 3, None]), standing="value"
    )
    ranks_df = rank_counts_df.select(
        "value",
        percent_rank("standing", scale=100),
        percent_rank("standing", descending=True),
    )
    expected = [
        (None, None, None),
        (0, 0.0, 2 / 3),
        (0, 0.0, 2 / 3),
        (1, 200 / 3, 1 / 3),
        (3, 100.0, 0.0),
    ]
    assert_same_rows(ranks_df.collect(), expected)


def test_row_positions_are_consecutive_across_partitions_of_skewed_group(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 40, 1)) AS team"
    )
    numbered_pdf = to_indexed_pandas(with_row_position(df, ["id"], by=["team"]), "id")
    teams = numbered_pdf.groupby("team", dropna=False)
    assert numbered_pdf["position"].tolist() == teams.cumcount().tolist()
    assert (
        numbered_pdf["group_size"].tolist()
        == teams["position"].transform("size").tolist()
    )


@pytest.mark.parametrize("sortable", [10, 100_000])
def test_quantiles_are_exact_with_many_ties(spark, sortable):
    values = np.concatenate(
        [np.random.default_rng(0).lognormal(size=6000), np.full(3001, 1.5)]
    )
    probabilities = [0.0, 0.25003, 0.6, 0.95007, 1.0]
    actual = exact_quantiles(
        make_single_column_df(spark, "double", [*values, None]),
        "value",
        probabilities,
        sortable=sortable,
    )
    assert actual == pytest.approx(np.quantile(values, probabilities), rel=1e-12)


def test_quantile_of_all_null_column_is_none(spark):
    assert exact_quantiles(
        make_single_column_df(spark, "double", [None]), "value", [0.5]
    ) == [None]


def test_split_is_stratified_and_independent_of_row_order(spark):
    label_expr = (
        "CASE WHEN id < 190 THEN 0 WHEN id < 195 THEN 1 WHEN id = 195 THEN 2 END AS y"
    )
    df = spark.range(203).selectExpr("id", label_expr)
    split_pdf = to_indexed_pandas(split_by_class(df, "id", "y"), "id")
    assert split_pdf[split_pdf["split"] == "test"].groupby("y").size().to_dict() == {
        0: 57,
        1: 2,
    }
    assert set(split_pdf[split_pdf["y"].isna()]["split"]) == {"unlabelled"}
    assert (
        abs(np.corrcoef(np.arange(190), split_pdf["split"][:190] == "test")[0, 1])
        < 0.25
    )
    assert to_indexed_pandas(split_by_class(df.repartition(5), "id", "y"), "id").equals(
        split_pdf
    )


def test_training_sample_is_independent_of_split(spark):
    train_df = split_by_class(
        spark.range(10_000).withColumn("y", F.lit(True)), "id", "y"
    ).where("split = 'train'")
    assert sample_rows(train_df, "id", size=100, count=7000).count() == 100


def test_scaler_uses_population_stddev_and_zeroes_constant_column(spark):
    df, columns = points(spark, [[1, 0.1], [2, 0.1], [3, 0.1]])
    scaled_pdf = to_indexed_pandas(Scaler.fit(df, columns).transform(df), "id")
    assert scaled_pdf["x0"].tolist() == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
    assert scaled_pdf["x1"].tolist() == [0, 0, 0]


def test_histogram_edges_are_exact(spark):
    values = [
        Decimal(text) for text in ("0.00", "0.10", "0.29", "0.30", "0.70", "1.00")
    ]
    bins_pdf = to_indexed_pandas(
        histogram(make_single_column_df(spark, "decimal(6,2)", values), "value", 10),
        "bin",
    )
    assert bins_pdf["n"].tolist() == [1, 1, 1, 1, 0, 0, 0, 1, 0, 1]
    assert (
        bins_pdf["density"] * (bins_pdf["bin_high"] - bins_pdf["bin_low"])
    ).sum() == pytest.approx(1)


def test_histogram_widens_range_for_constant_column(spark):
    bins_df = histogram(make_single_column_df(spark, "double", [3.0, 3.0]), "value", 2)
    assert collect_sorted_tuples(bins_df) == [
        (1, 2.5, 3.0, 0, 0.0),
        (2, 3.0, 3.5, 2, 2.0),
    ]


def test_iqr_outliers_use_interpolated_quartiles_and_strict_comparison(spark):
    fences_pdf = to_indexed_pandas(
        iqr_outliers(
            make_single_column_df(spark, "double", [1.0, 2.0, 4.0, 8.0]), "value"
        ),
        "value",
    )
    assert fences_pdf[["lower_fence", "upper_fence"]].iloc[0].tolist() == [
        -3.125,
        9.875,
    ]
    boundary_df = iqr_outliers(
        make_single_column_df(spark, "double", [0.1, 0.1, 0.2, 0.3, 0.6]), "value"
    )
    assert not to_indexed_pandas(boundary_df)["iqr_outlier"].any()


def test_zscore_of_exactly_two_is_not_an_outlier(spark):
    scored_pdf = to_indexed_pandas(
        zscore_outliers(
            make_single_column_df(spark, "double", [0.1, 0.1, 0.1, 0.1, 0.7]), "value"
        ),
        "value",
    )
    assert scored_pdf["z_score"].max() == pytest.approx(2)
    assert not scored_pdf["z_outlier"].any()


@pytest.mark.parametrize(
    ("counts", "statistic", "dof"),
    [
        ([[10, 20], [20, 10]], 5.4, 1),
        ([[5, 0], [0, 5]], 6.4, 1),
        ([[4, 0, 0], [0, 2, 2]], 8.0, 2),
        ([[3, 4]], None, 0),
    ],
)
def test_chi_square_includes_empty_cells_and_applies_yates_correction(
    spark, counts, statistic, dof
):
    pairs = [
        (row, column)
        for (row, column), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    df = table(spark, "a int, b int", [*pairs, (None, 0)])
    result = chi_square_test(cross_tabulate(df, "a", "b"), "a", "b").first()
    assert (result.n, result.statistic, result.dof) == (
        len(pairs),
        pytest.approx(statistic),
        dof,
    )
    assert result.significant is (statistic is not None)


def test_completes_high_cardinality_contingency_table(spark):
    crosstab_df = cross_tabulate(
        spark.range(2500).selectExpr("id AS a", "id % 2 AS b"), "a", "b"
    )
    completed_pdf = to_indexed_pandas(
        complete_contingency_table(crosstab_df, "a", "b"), "a", "b"
    )
    assert completed_pdf["observed"].tolist() == [1, 0, 0, 1] * 1250
    assert set(completed_pdf["expected"]) == {0.5}


def test_anova(spark):
    groups = {"a": [1, 2, 3], "b": [2, 3, 4], "c": [5, 6, 7], "d": [None], None: [99]}
    df = table(
        spark,
        "team string, value int",
        [(team, value) for team in groups for value in groups[team]],
    )
    assert tuple(one_way_anova(df, "team", "value").first()) == pytest.approx(
        (9, 3, 13, 0.006592, True), abs=1e-6
    )


def test_anova_is_undefined_without_within_group_variance(spark):
    df = table(
        spark,
        "team int, value decimal(6,2)",
        [(1, Decimal("0.1"))] * 3 + [(2, Decimal("0.7"))] * 3,
    )
    assert tuple(one_way_anova(df, "team", "value").first()) == (
        6,
        2,
        None,
        None,
        False,
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(spark):
    rng = np.random.default_rng(1)
    labels = rng.random(400) < 0.2
    scores = np.column_stack([(labels + rng.normal(size=400)).round(1), np.zeros(400)])
    df, columns = points(spark, scores, label=labels)
    auc_scores = to_indexed_pandas(roc_auc(df, columns, "label", "id"), "score_name")[
        "roc_auc"
    ]
    assert auc_scores.tolist() == pytest.approx(
        [brute_force.roc_area(scores[:, 0], labels), 0.5]
    )
    assert collect_sorted_tuples(
        roc_auc(df.where("id < 0"), ["x0"], "label", "id")
    ) == [("x0", 0, 0, None)]


def test_classification_report(spark):
    outcomes = (
        [(False, False)] * 6
        + [(False, True)] * 2
        + [(True, True), (True, False), (None, True)]
    )
    report_df = classification_report(
        table(spark, "y boolean, said boolean", outcomes), "y", "said", ("no", "yes")
    )
    expected = [
        ("no", 6 / 7, 0.75, 0.8, 8, 0.7),
        ("yes", 1 / 3, 0.5, 0.4, 2, 0.7),
        ("macro_avg", 25 / 42, 0.625, 0.6, 10, 0.7),
        ("weighted_avg", 0.8 * 6 / 7 + 0.2 / 3, 0.7, 0.72, 10, 0.7),
    ]
    assert_same_rows(report_df.collect(), expected)


def test_flag_metrics_are_zero_without_flags_or_positives(spark):
    df = table(spark, "y boolean, flag boolean", [(False, False), (None, True)])
    assert collect_sorted_tuples(evaluate_flags(df, {"rule": "flag"}, "y", "name")) == [
        ("rule", 1, 0, 0, 0, 0.0, 0.0, 0.0)
    ]


def test_group_correlation_is_null_when_group_contains_all_rows(spark):
    df = table(
        spark,
        "a string, b string, score double",
        [("x", "p", 1.0), ("x", None, 2.0), ("x", None, 4.0)],
    )
    r = float(np.corrcoef([1, 0, 0], [1, 2, 4])[0, 1])
    expected = [("a", "x", 3, 7 / 3, None, False), ("b", "p", 1, 1.0, r, True)]
    assert_same_rows(group_correlations(df, ["a", "b"], "score").collect(), expected)


def test_flag_independence_reports_no_concentration_without_flags(spark):
    df = table(
        spark, "team string, flag boolean", [("a", False), ("b", False), (None, True)]
    )
    assert collect_sorted_tuples(check_flag_independence(df, "team", "flag")) == [
        (team, 1, 0, None, 0, None, False) for team in "ab"
    ]


@pytest.mark.parametrize(
    ("slope", "verdict"),
    [(-0.1, "concerning"), (0.1, "acceptable"), (-1e-9, "undefined")],
)
def test_proxy_confounding_verdicts(spark, slope, verdict):
    df = table(
        spark,
        "proxy int, score double",
        [(proxy, 0.5 + slope * proxy) for proxy in range(4)],
    )
    assert check_proxy_confounding(df, "proxy", "score").first().verdict == verdict


def test_uniqueness_check_treats_null_keys_as_equal(spark):
    tables = {
        "t": make_single_column_df(spark, "bigint", [1, 1, 1, 2, None, None]),
        "none": make_single_column_df(spark, "bigint", []),
    }
    report_df = check_unique(tables, [("t", ["value"]), ("none", ["value"])])
    assert collect_sorted_tuples(report_df) == [
        ("none", "value", 0, 0, 0),
        ("t", "value", 6, 3, 2),
    ]


def test_foreign_key_check_counts_orphan_keys_and_rows(spark):
    tables = {
        "child": make_single_column_df(spark, "bigint", [1, 9, 9, None]),
        "parent": make_single_column_df(spark, "bigint", [1, 1]),
    }
    assert collect_sorted_tuples(
        check_foreign_keys(tables, [("child", "value", "parent")])
    ) == [("child", "value", "parent", 1, 2)]


def test_missing_required_column_is_reported(spark):
    report_df = check_required(
        make_single_column_df(spark, "string", ["a", " ", "", None]),
        ["value", "absent"],
    )
    assert collect_sorted_tuples(report_df) == [("absent", 4, 4), ("value", 4, 2)]


def test_length_check_counts_code_points_and_range_check_is_inclusive(spark):
    df = table(
        spark,
        "text string, number int",
        [("\U0001f600\U0001f600", 1), ("ab ", 5), (None, 6), ("", None)],
    )
    report_df = check_values(df, {"text": 2}, {"number": (1, 5)})
    assert collect_sorted_tuples(report_df) == [
        ("number", "range", 3, 1),
        ("text", "max_length", 3, 1),
    ]


@pytest.mark.parametrize(("cutoff", "qualifying"), [(0.5, 3), (0.7, 1), (0.0, 4)])
def test_tied_candidates_share_rank_and_percentile(spark, cutoff, qualifying):
    scores_df = table(
        spark,
        "exam_session_id int, a int, b int",
        [(1, 4, 6), (1, 10, 10), (1, 20, 0), (1, 20, 20)],
    )
    totals_df = with_subject_total(scores_df, ["a", "b"])
    results_pdf = to_indexed_pandas(
        with_results(totals_df, totals_df, cutoff), "total_score"
    )
    assert results_pdf["rank"].tolist() == [4, 2, 2, 1]
    assert results_pdf["percentile"].tolist() == [25, 62.5, 62.5, 100]
    assert (
        results_pdf["qualification_status"].tolist()
        == ["not_qualified"] * (4 - qualifying) + ["qualified"] * qualifying
    )


def test_blend_rounds_half_to_even_and_requires_model_score(spark):
    composite_df = table(
        spark,
        f"center_id int, {COMPOSITE_SCORE_COL} double",
        [(1, 87.2), (2, 81.8), (3, 53.2), (4, 90.0)],
    )
    predictions_df = table(
        spark,
        "center_id int, risk_probability double",
        [(1, 0.9927), (2, 0.9927), (3, 0.0073), (5, 0.6125)],
    )
    blended_df = blend_scores(composite_df, predictions_df).select(
        "center_id", FINAL_SCORE_COL, "risk_band"
    )
    expected = [
        (1, 93.2, "Critical"),
        (2, 90.6, "Critical"),
        (3, 27.0, "Low"),
        (4, None, "Low"),
        (5, 30.6, "Medium"),
    ]
    assert collect_sorted_tuples(blended_df) == expected
