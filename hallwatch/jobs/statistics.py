"""Statistical baseline job: writes exported tables, chart data and a summary table of findings."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hallwatch.jobs.workspace import Workspace
from hallwatch.operators.joins import union_all
from hallwatch.plans import distributions, inference
from hallwatch.plans.star import Star, open_star
from hallwatch.runtime import run_concurrently, scratch_scope
from hallwatch.sources.batches import BatchStore, format_run_name
from hallwatch.sources.reports import store_table

# Table builders by output file name. Human-readable reports are CSV; data for charts and other programs is Parquet.
TABLES: dict[str, Callable[[Star], DataFrame]] = {
    "state_summary.csv": distributions.describe_states,
    "center_outliers.csv": inference.mean_score_outliers,
    "correlation_matrix.csv": inference.correlate_infrastructure,
    "pass_rate_intervals.csv": inference.pass_rates,
    "score_summary": distributions.describe_scores,
    "score_histogram": distributions.bin_scores,
    "score_density": distributions.bin_scores_by_label,
    "attendance_histogram": distributions.bin_attendance,
    "daily_complaints": distributions.complaints_per_day,
    "state_tests": inference.state_independence_tests,
    "camera_tier_test": inference.camera_tier_test,
}


def _aggregate_metrics(table: DataFrame, **metric_exprs: str) -> DataFrame:
    """Return one ``metric, value`` row per named SQL expression. Each must reduce ``table`` to a single number."""
    entries = ", ".join(
        f"'{name}', double({expr})" for name, expr in metric_exprs.items()
    )
    return table.selectExpr(f"map({entries}) AS metrics").selectExpr(
        "explode(metrics) AS (metric, value)"
    )


def _summarize_findings(tables: dict[str, DataFrame]) -> DataFrame:
    outlier_metrics = {
        f"{rule}_{metric}": f"max(`{metric}`) FILTER (WHERE rule = '{rule}')"
        for rule in ("zscore", "iqr")
        for metric in ("flagged", "precision", "recall")
    }
    chi2_metrics = {
        f"{prefix}_{metric}": f"max({column}) FILTER (WHERE variable = '{variable}')"
        for prefix, variable in (
            ("category", "complaint_category"),
            ("label", "is_anomalous"),
        )
        for metric, column in (("chi2", "statistic"), ("p", "p_value"))
    }
    correlation_metrics = {
        f"{prefix}_complaints_r": f"max(correlation) FILTER (WHERE variable_a = '{variable}')"
        for prefix, variable in (
            ("cameras", "cctv_camera_count"),
            ("perimeter", "perimeter_security_rating"),
        )
    }
    score_metrics = {
        name: name for name in ("score_mean", "score_median", "score_stddev")
    }
    small_sample_df = inference.small_sample_summary(tables["pass_rate_intervals.csv"])
    return union_all(
        [
            _aggregate_metrics(tables["score_summary"], **score_metrics),
            _aggregate_metrics(
                tables["state_summary.csv"],
                state_mean_min="min(score_mean)",
                state_mean_max="max(score_mean)",
            ),
            _aggregate_metrics(
                inference.evaluate_outlier_rules(tables["center_outliers.csv"]),
                **outlier_metrics,
            ),
            _aggregate_metrics(tables["state_tests"], **chi2_metrics),
            _aggregate_metrics(
                tables["camera_tier_test"], anova_f="f_statistic", anova_p="p_value"
            ),
            _aggregate_metrics(
                tables["correlation_matrix.csv"].filter(
                    "variable_b = 'complaint_count'"
                ),
                **correlation_metrics,
            ),
            _aggregate_metrics(
                small_sample_df,
                small_centers="small_centers",
                small_ci_width="small_ci_width",
            ),
        ]
    )


def run_statistics(star: Star, store: BatchStore, at: datetime) -> DataFrame:
    """Write all baseline tables for run timestamp ``at``, unless that run already exists, and return its findings.

    Sittings are aggregated once into score counts and once by center. All tables reuse those aggregates.
    """
    spark = store.spark

    def write_run(run_dir: str) -> None:
        shared_star = star.with_stored_scores(
            "state_name", "is_anomalous", "cctv_camera_count"
        )

        def write_table(name: str) -> DataFrame:
            return store_table(TABLES[name](shared_star), f"{run_dir}/{name}")

        stored_tables = run_concurrently(
            spark, *(partial(write_table, name) for name in TABLES)
        )
        _summarize_findings(dict(zip(TABLES, stored_tables))).write.parquet(
            f"{run_dir}/findings"
        )

    run_dir = store.write_once(format_run_name(at), write_run)
    return spark.read.schema("metric string, value double").parquet(
        f"{run_dir}/findings"
    )


def statistics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Write the baseline statistics to ``<output_dir>/statistics``, and return the findings, one row per metric."""
    workspace = Workspace(spark, output_dir)
    with scratch_scope():
        return run_statistics(
            open_star(spark, data_dir),
            workspace.store("statistics"),
            at or datetime.now(),
        )
