"""SQL layer for analysts and dashboards: warehouse tables, two reports and all stored runs, exposed as temp views."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.jobs.final_risk import read_final_risk_history
from hallwatch.jobs.risk_history import SNAPSHOT_SCHEMA
from hallwatch.jobs.workspace import Workspace
from hallwatch.operators.ranking import with_row_position
from hallwatch.plans.blend import FINAL_SCORE_COL
from hallwatch.plans.centers import summarize_performance
from hallwatch.plans.risk import watch_list_sort_order, watch_list, watch_list_measures
from hallwatch.plans.star import Star, open_star
from hallwatch.sources.schemas import WAREHOUSE

VIEW_SOURCES = (
    "dim_center",
    "fact_exam_performance",
    "fact_complaint",
    "fact_incident",
)

WATCH_LIST_QUERY = """
    SELECT center_id, watched.center_name, watched.state_name, summary.district_name, watched.quick_risk_score,
           summary.candidates_allocated, summary.attendance_rate_pct, summary.avg_total_score,
           summary.complaint_count, summary.incident_count
    FROM vw_high_risk_centers AS watched
    JOIN vw_center_performance_summary AS summary USING (center_id)
"""

RISK_TREND_QUERY = """
    SELECT center_id, scored_at AS run_at, center_name, state_name, district_name, composite_integrity_risk_score,
           round(composite_integrity_risk_score - lag(composite_integrity_risk_score) OVER runs, 1) AS score_change,
           ml_risk_score_0_100, final_integrity_risk_score, risk_band, top_factor_1
    FROM fact_final_risk_score
    JOIN (SELECT *, computed_at AS scored_at FROM fact_risk_score_history) USING (center_id, scored_at)
    JOIN dim_center USING (center_id)
    WINDOW runs AS (PARTITION BY center_id ORDER BY scored_at)
"""


def publish_views(
    spark: SparkSession, star: Star, tables: Iterable[str] = WAREHOUSE
) -> None:
    """Create or replace temp views for ``tables``, ``vw_center_performance_summary`` and ``vw_high_risk_centers``.

    Tables derived from extracts are materialized first to avoid recomputing them on every dashboard query.
    """
    for name, table in star.stored({*VIEW_SOURCES, *tables}).items():
        table.createOrReplaceTempView(name)
    published_star = Star(spark.table)
    summarize_performance(published_star).createOrReplaceTempView(
        "vw_center_performance_summary"
    )
    high_risk_centers = watch_list(watch_list_measures(published_star)).orderBy(
        *watch_list_sort_order()
    )
    high_risk_centers.createOrReplaceTempView("vw_high_risk_centers")


def publish_results(workspace: Workspace) -> None:
    """Create or replace the views ``fact_risk_score_history`` and ``fact_final_risk_score`` of all complete runs.

    They need only the stored folders, so any later session can publish them without scoring again.
    """
    workspace.store("risk_history").read(SNAPSHOT_SCHEMA).createOrReplaceTempView(
        "fact_risk_score_history"
    )
    read_final_risk_history(workspace).createOrReplaceTempView("fact_final_risk_score")


def sql_reporting_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the reporting views and query them for the watch list joined to each center's summary."""
    publish_views(spark, open_star(spark, data_dir), VIEW_SOURCES)
    return spark.sql(WATCH_LIST_QUERY)


def risk_dashboard(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Return each center's scores, run-over-run change and audit ``priority`` for every run in ``output_dir``.

    Priority is ranked by final score descending, with nulls last and ties broken by lowest id.
    """
    open_star(spark, data_dir)["dim_center"].createOrReplaceTempView("dim_center")
    publish_results(Workspace(spark, output_dir))
    trend = spark.sql(RISK_TREND_QUERY)
    ranked = with_row_position(
        trend, [F.desc(FINAL_SCORE_COL), "center_id"], by=["run_at"]
    )
    return ranked.selectExpr(*trend.columns, "position + 1 AS priority")
