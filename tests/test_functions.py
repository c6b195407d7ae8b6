"""Test column expressions on edge cases and boundary values."""

import hashlib
import math
import statistics
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hallwatch.functions.bands import confidence_tier, risk_band, tier
from hallwatch.functions.dates import from_date_key, to_date_key, timestamp_ntz_literal
from hallwatch.functions.moments import Moments
from hallwatch.functions.numbers import round_half_away, round_half_even
from hallwatch.functions.statistics import (
    chi_square_tail,
    correlation,
    f_tail,
    wald_margin,
)
from hallwatch.functions.text import pseudonym
from tests.support import table


def apply_to_values(spark, column_func, data_type, values):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_func(F.col("value"))).collect()]


def evaluate_column(spark, column):
    return table(spark, "value int", [(0,)]).select(column).first()[0]


def test_rounding_detects_ties_despite_floating_point_error(spark):
    values = [0.15 * 3, 0.25, -0.25, 0.35, 0.2499999, None]
    assert apply_to_values(spark, round_half_away, "double", values) == [
        0.5,
        0.3,
        -0.3,
        0.4,
        0.2,
        None,
    ]
    assert apply_to_values(spark, round_half_even, "double", values) == [
        0.4,
        0.2,
        -0.2,
        0.4,
        0.2,
        None,
    ]


def test_risk_band_lower_bounds_are_inclusive(spark):
    bands = apply_to_values(spark, risk_band, "double", [29.9, 30.0, 50.0, 70.0, None])
    assert bands == ["Low", "Medium", "High", "Critical", "Low"]


def test_confidence_tier_depends_on_vote_count(spark):
    tiers = apply_to_values(spark, confidence_tier, "int", [0, 1, 2, 3, None])
    assert tiers == [
        f"{level} Confidence" for level in ("Low", "Medium", "High", "High", "Low")
    ]


def test_tier_upper_bounds_are_inclusive(spark):
    values = [-1, 0, 2, 3, 5, 6, 100, 101, None]
    tiers = apply_to_values(
        spark, lambda value: tier(value, (-1, 2, 5, 100), "lmh"), "int", values
    )
    assert tiers == [None, "l", "l", "m", "m", "h", "h", None, None]


def test_date_keys_round_trip(spark):
    dates = [date(2026, 5, 3), date(2024, 2, 29), date(1, 1, 1), None]
    keys = [20260503, 20240229, 10101, None]
    assert apply_to_values(spark, lambda _: to_date_key("value"), "date", dates) == keys
    assert (
        apply_to_values(spark, lambda _: from_date_key("value"), "int", keys) == dates
    )


def test_timestamp_ntz_literal_ignores_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 10, 5, 2, 15, 0, 7)
    assert (
        evaluate_column(spark, timestamp_ntz_literal(dst_gap_timestamp))
        == dst_gap_timestamp
    )


def test_pseudonym_hashes_text_without_normalization(spark):
    # These identifiers are synthetic.
    digests = apply_to_values(spark, pseudonym, "string", [" Zé1", "", None])
    assert digests == [hashlib.sha256(" Zé1".encode()).hexdigest(), None, None]


def test_weighted_moments_match_moments_of_repeated_values(spark):
    df = table(
        spark,
        "value decimal(6,2), weight bigint",
        [(Decimal("0.10"), 3), (Decimal("7.25"), 2), (None, 9)],
    )
    moments = Moments("value", "weight")
    repeated_values = [0.1] * 3 + [7.25] * 2
    actual = df.agg(moments.count, moments.mean, moments.stddev).first()
    assert tuple(actual) == pytest.approx(
        (5, statistics.mean(repeated_values), statistics.stdev(repeated_values))
    )


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    df = table(
        spark, "value decimal(6,2), weight bigint", [(Decimal("9999.99"), 10**8)] * 3
    )
    moments = Moments("value", "weight")
    assert tuple(df.agg(moments.mean, moments.stddev).first()) == (9999.99, 0.0)


@pytest.mark.parametrize(
    ("statistic", "dof", "p_value"),
    [
        (5.4, 1, 0.020137),
        (44.39, 54, 0.8214),
        (0, 3, 1),
        (1000, 2, math.exp(-500)),
        (1400, 2, 0),
        (1e12, 1, 0),
    ],
)
def test_chi_square_tail(spark, statistic, dof, p_value):
    assert evaluate_column(
        spark, chi_square_tail(F.lit(statistic), F.lit(dof))
    ) == pytest.approx(p_value, rel=2e-4, abs=0)


@pytest.mark.parametrize(
    ("statistic", "within"), [(13.0, 6), (444.6, 18731), (0.0, 5), (3.0, 10**9)]
)
def test_f_tail_matches_closed_form_for_three_groups(spark, statistic, within):
    expected = math.exp(-within / 2 * math.log1p(2 * statistic / within))
    actual = evaluate_column(spark, f_tail(F.lit(statistic), F.lit(2), F.lit(within)))
    assert actual == pytest.approx(expected, abs=0, rel=1e-6)


def test_correlation_is_null_if_column_is_constant_among_complete_rows(spark):
    df = table(
        spark,
        "a double, b double, c double",
        [(0.1, 1.0, 2.0), (0.1, 2.0, 0.0), (0.7, None, 1.0)],
    )
    assert tuple(
        df.agg(
            correlation("a", "b"), correlation("b", "c"), correlation("a", "a")
        ).first()
    ) == (None, -1, 1)


def test_wald_interval_lower_bound(spark):
    assert 50 / 94 - evaluate_column(
        spark, wald_margin(F.lit(50 / 94), F.lit(94))
    ) == pytest.approx(0.431042, abs=1e-6)
