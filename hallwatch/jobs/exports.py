"""Export ranked reports as human-readable CSV files."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.jobs.workspace import Workspace
from hallwatch.operators.joins import union_all
from hallwatch.operators.ranking import with_row_position
from hallwatch.plans.distributions import describe_states
from hallwatch.plans.risk import ranked_watch_list
from hallwatch.plans.star import open_star
from hallwatch.runtime import run_concurrently
from hallwatch.sources.csv_files import read_csv_by_name, write_csv
from hallwatch.sources.reports import with_file_position
from hallwatch.sources.schemas import Table

# Report name -> (function that builds the sorted report, ranking column).
REPORTS = {
    "watch_list": (ranked_watch_list, "quick_risk_score"),
    "state_summary": (describe_states, "score_mean"),
}


def ranked_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the watch list and the state summary to ``<output_dir>/reports``, highest score first.

    Large reports span multiple files, ordered by file name. Returns each exported record's ``position``.
    """
    star = open_star(spark, data_dir)

    def export_report(run_dir: str, name: str) -> None:
        write_csv(REPORTS[name][0](star), f"{run_dir}/{name}.csv")

    def export_all(run_dir: str) -> None:
        run_concurrently(
            spark, *(partial(export_report, run_dir, name) for name in REPORTS)
        )

    run_dir = (
        Workspace(spark, output_dir)
        .store("reports")
        .write_once(uuid.uuid4().hex, export_all)
    )

    def read_report(name: str, score_col: str) -> DataFrame:
        schema = Table(
            {"center_id": "bigint", "state_name": "string", score_col: "double"}
        )
        report_df = read_csv_by_name(
            spark, f"{run_dir}/{name}.csv", schema
        ).withColumnRenamed(score_col, "score")
        return with_file_position(report_df).withColumn("report", F.lit(name))

    exported_df = union_all(
        read_report(name, score_col) for name, (_, score_col) in REPORTS.items()
    )
    return with_row_position(
        exported_df, ["_file", "_record"], by=["report"]
    ).selectExpr(
        "report", "position + 1 AS position", "center_id", "state_name", "score"
    )
