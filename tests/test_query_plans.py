"""Tests for physical plan properties that determine whether a query scales to large, skewed tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hallwatch.operators.cells import Cells, coordinates, root_cell
from hallwatch.operators.joins import attach, with_totals
from hallwatch.operators.neighbors import limit_duplicate_points
from hallwatch.plans import (
    centers,
    distributions,
    facts,
    features,
    logistics,
    risk,
    validation,
)
from hallwatch.sources.extracts import Extracts
from tests.support import points, collect_sorted_tuples


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Simulate large tables by disabling automatic broadcast joins and lowering the skew threshold to 4 KB."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: attach(df, df.groupBy("key").count(), "key"),
        lambda df: with_totals(df, ["key"], size=F.count("*")),
    ],
    ids=["attach", "with_totals"],
)
def test_skew_join_optimization_applies_with_aggregated_side(spark, join):
    joined_df = join(
        spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        facts.build_fact_exam_performance,
        centers.center_performance_summary,
        features.center_features,
        logistics.room_staffing_coverage,
        risk.composite_risk_top,
        validation.reconcile_exam_records,
        validation.validate_foreign_keys,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, awkward_dir, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python|InPandas|InArrow",
        get_executed_plan(query(spark, awkward_dir)),
    )


def test_duplicate_points_are_limited_before_shuffle(spark):
    duplicates_df = spark.range(0, 1000, 1, 4).selectExpr(
        "id", "array(double(id % 2)) AS x"
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(limit_duplicate_points(duplicates_df, 3)),
    )
    assert limit_duplicate_points(duplicates_df, 3).count() == 6


def test_report_prunes_unused_columns(spark, awkward_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(distributions.state_score_summary(spark, awkward_dir)),
    )
    assert (
        "score_id:bigint,candidate_id:bigint,exam_session_id:bigint,total_score:decimal(6,2)"
        in read_schemas
    )
    assert "candidate_id:bigint,assigned_center_id:bigint" in read_schemas


def test_event_fact_pushes_filter_down_to_scan(spark, awkward_dir):
    assert "EqualTo(event_kind,incident)" in get_executed_plan(
        facts.event_fact("fact_incident", Extracts(spark, awkward_dir))
    )


def test_exam_performance_fact_shuffles_each_large_table_once(spark, awkward_dir):
    plan = get_executed_plan(facts.build_fact_exam_performance(spark, awkward_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert len([key for key in shuffle_keys if "candidate" in key]) == 4


def test_points_are_never_shuffled_by_region_alone(spark, monkeypatch):
    df, columns = points(spark, np.random.default_rng(0).normal(size=(600, 3)))
    cells = Cells.split(
        df.select("id", coordinates(columns), root_cell()), 3, cell_rows=40
    )

    def get_exchanges_and_visits():
        visits_df = cells.visits(cells.points.withColumn("radius", F.lit(0.5))).select(
            "id", "cell"
        )
        return re.findall(
            r"Exchange (?:hashpartitioning|SinglePartition)(.*)",
            get_executed_plan(visits_df),
        ), collect_sorted_tuples(visits_df)

    exchanges, broadcast_visits = get_exchanges_and_visits()
    assert broadcast_visits and all(keys.startswith("(id#") for keys in exchanges)
    monkeypatch.setattr("hallwatch.operators.cells._MOST_BROADCAST_CORNERS", 0)
    exchanges, salted_visits = get_exchanges_and_visits()
    assert len(exchanges) > 1 and all(
        re.search(r"\(id#|lane#", keys) for keys in exchanges
    )
    assert salted_visits == broadcast_visits
