"""Publish the final risk table from the stored risk history and the exported model results."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.functions.bands import confidence_tier
from hallwatch.functions.dates import timestamp_ntz_literal
from hallwatch.jobs.model_suite import TOP_FACTOR_COLUMNS, ModelRun, run_model_suite
from hallwatch.jobs.risk_history import append_snapshots, get_latest_snapshots
from hallwatch.jobs.workspace import Workspace
from hallwatch.plans.blend import (
    FINAL_SCORE_COL,
    MODEL_SCORE_COL,
    STATISTICAL_SCORE_COL,
    blend_scores,
)
from hallwatch.plans.features import LABEL
from hallwatch.plans.star import Star, open_star
from hallwatch.runtime import run_concurrently, scratch_scope
from hallwatch.sources.batches import format_run_name
from hallwatch.sources.schemas import Table

FINAL_RISK = Table(
    {
        "center_id": "bigint",
        STATISTICAL_SCORE_COL: "double",
        MODEL_SCORE_COL: "double",
        FINAL_SCORE_COL: "double",
        "risk_band": "string",
        "ml_ensemble_confidence": "string",
        "kmeans_segment": "int",
        "segment_label": "string",
        **dict.fromkeys(TOP_FACTOR_COLUMNS, "string"),
        LABEL: "boolean",
        "scored_at": "timestamp_ntz",
    }
)


def build_final_risk(
    centers: DataFrame, snapshots: DataFrame, model_run: ModelRun, at: datetime
) -> DataFrame:
    """Build the final risk row for each center. Detector votes set the confidence tier but do not affect the score."""
    blended = (
        blend_scores(snapshots, model_run.center_outputs().drop(LABEL))
        .join(
            model_run.top_factors().select("center_id", *TOP_FACTOR_COLUMNS),
            "center_id",
            "left",
        )
        .join(centers.select("center_id", LABEL), "center_id", "left")
    )
    metadata = {
        "ml_ensemble_confidence": confidence_tier(F.col("ensemble_anomaly_votes")),
        "scored_at": timestamp_ntz_literal(at),
    }
    return FINAL_RISK.conform(blended.withColumns(metadata))


def append_final_risk(
    star: Star, workspace: Workspace, model_run: ModelRun, at: datetime
) -> DataFrame:
    """Blend ``model_run`` with the latest snapshots as of ``at``, append the run if it is new, and return it."""

    def write_run(run_dir: str) -> None:
        snapshots = get_latest_snapshots(workspace.store("risk_history"), until=at)
        build_final_risk(star.centers, snapshots, model_run, at).write.parquet(run_dir)

    run_dir = workspace.store("final_risk").write_once(format_run_name(at), write_run)
    return workspace.spark.read.schema(FINAL_RISK.ddl).parquet(run_dir)


def publish_final_risk(star: Star, workspace: Workspace, at: datetime) -> DataFrame:
    """Append the run for timestamp ``at`` to the final risk table and return its rows.

    The run's risk snapshot and model results are computed first, unless they already exist in the workspace.
    """
    _, model_run = run_concurrently(
        workspace.spark,
        partial(append_snapshots, star, workspace.store("risk_history"), at),
        partial(run_model_suite, star, workspace.store("models"), at),
    )
    return append_final_risk(star, workspace, model_run, at)


def read_final_risk_history(workspace: Workspace) -> DataFrame:
    """Read all runs of the final risk table."""
    return workspace.store("final_risk").read(FINAL_RISK.ddl)


def final_risk_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Compute blended risk scores for all centers, append them to ``<output_dir>/final_risk``, and return them."""
    workspace = Workspace(spark, output_dir)
    with scratch_scope():
        return publish_final_risk(
            open_star(spark, data_dir), workspace, at or datetime.now()
        )
