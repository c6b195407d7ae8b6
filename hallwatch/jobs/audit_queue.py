"""Resumable end-to-end pipeline from raw extracts to a prioritized queue of centers to audit."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.jobs.final_risk import FINAL_RISK, publish_final_risk
from hallwatch.jobs.statistics import run_statistics
from hallwatch.jobs.warehouse import load_warehouse
from hallwatch.jobs.workspace import Workspace
from hallwatch.operators.ranking import get_top_rows
from hallwatch.plans.blend import FINAL_SCORE_COL, count_top_k_anomalies
from hallwatch.plans.centers import REPORT_ROWS
from hallwatch.plans.star import Star
from hallwatch.runtime import run_concurrently, scratch_scope
from hallwatch.sources.batches import format_run_name
from hallwatch.sources.csv_files import read_csv, write_csv
from hallwatch.sources.extracts import Extracts
from hallwatch.sources.schemas import Table

AUDIT_QUEUE_TABLE = Table(
    {
        "priority": "int",
        **{
            name: dtype
            for name, dtype in FINAL_RISK.columns.items()
            if name not in ("kmeans_segment", "scored_at")
        },
    }
)


def rank_centers_for_audit(risk_df: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the top ``limit`` centers by final score with a ``priority`` rank, breaking ties by lowest id."""
    priority = F.row_number().over(Window.orderBy(F.desc(FINAL_SCORE_COL), "center_id"))
    return AUDIT_QUEUE_TABLE.conform(
        get_top_rows(risk_df, FINAL_SCORE_COL, "center_id", limit).withColumn(
            "priority", priority
        )
    )


def audit_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
    limit: int = REPORT_ROWS,
) -> DataFrame:
    """Load extracts from ``data_dir``, run statistics, risk index and models, publish, and return the audit queue.

    Each stage writes to ``output_dir`` under the run timestamp ``at`` and reads only the persisted output of
    upstream stages. To resume an interrupted run, pass the same timestamp; completed stages are skipped. Each
    stage cleans up its intermediate tables on exit.
    """
    workspace = Workspace(spark, output_dir)
    at = at or datetime.now()

    def run_pipeline(run_dir: str) -> None:
        star = Star(
            load_warehouse(
                Extracts(spark, data_dir),
                workspace.store("warehouse"),
                format_run_name(at),
            ).table
        )

        def write_statistics() -> None:
            with scratch_scope():
                run_statistics(star, workspace.store("statistics"), at)

        def score_and_export_queue() -> None:
            with scratch_scope():
                risk_df = publish_final_risk(star, workspace, at)
            run_concurrently(
                spark,
                lambda: write_csv(
                    rank_centers_for_audit(risk_df, limit), f"{run_dir}/audit_queue.csv"
                ),
                lambda: count_top_k_anomalies(risk_df).write.parquet(
                    f"{run_dir}/top_recovery"
                ),
            )

        with scratch_scope():
            star.store_center_rates()
            run_concurrently(spark, score_and_export_queue, write_statistics)

    run_dir = workspace.store("audit_queue").write_once(
        format_run_name(at), run_pipeline
    )
    return read_csv(spark, f"{run_dir}/audit_queue.csv", AUDIT_QUEUE_TABLE.ddl)
