"""Center rankings and performance summaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.functions.moments import Moments
from hallwatch.functions.numbers import round_half_away
from hallwatch.operators.joins import with_event_counts
from hallwatch.operators.ranking import percent_rank, get_top_rows, with_rank_counts
from hallwatch.plans.star import Star, open_star, with_center_details
from hallwatch.runtime import materialize, materialize_with_count

REPORT_ROWS = 20


def compute_center_means(star: Star, *detail_cols: str) -> DataFrame:
    """Compute ``avg_score``, the mean total score of present candidates, for each center that has scores."""
    means = (
        star.center_rates(star.sittings)
        .select("center_id", "avg_score")
        .filter("avg_score IS NOT NULL")
    )
    return with_center_details(means, star, *detail_cols)


def compute_complaint_rank_counts(star: Star, *detail_cols: str) -> DataFrame:
    """Compute each center's ``complaint_count`` and its rank counts across all centers, ``complaint_standing``."""
    centers = star.centers.select("center_id", *detail_cols)
    complaint_counts = materialize(
        with_event_counts(centers, "center_id", complaint_count=star["fact_complaint"])
    )
    return with_rank_counts(complaint_counts, complaint_standing="complaint_count")


def summarize_performance(star: Star) -> DataFrame:
    """Aggregate attendance, scores, complaints and incidents per center. Scores cover all sittings, present or not."""
    moments = Moments("total_score", "sittings")
    metrics = {
        "candidates_allocated": F.sum("sittings"),
        "candidates_present": F.sum("present"),
        "attendance_rate_pct": round_half_away(
            100 * F.sum("present") / F.sum("sittings")
        ),
        "avg_total_score": round_half_away(moments.mean),
        "score_stddev": round_half_away(moments.stddev),
    }
    sittings = star.sittings.groupBy("center_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    events = {
        "complaint_count": star["fact_complaint"],
        "incident_count": star["fact_incident"],
    }
    return (
        with_event_counts(
            star["dim_center"].join(sittings, "center_id", "left"),
            "center_id",
            **events,
        )
        .fillna(0, ["candidates_allocated", "candidates_present"])
        .select(
            "center_id",
            "center_name",
            "state_name",
            "district_name",
            *metrics,
            *events,
            "is_anomalous",
        )
    )


def center_ranking(
    spark: SparkSession, data_dir: str, limit: int = REPORT_ROWS
) -> DataFrame:
    """Return the top centers by mean score, with their national and state ranks.

    Ranking after the limit is safe because any center that outranks a returned center is also returned.
    """
    means, n_centers = materialize_with_count(
        compute_center_means(open_star(spark, data_dir), "center_name", "state_name")
    )
    ranks = {
        "national_rank": F.rank()
        .over(Window.orderBy(F.desc("avg_score")))
        .cast("bigint"),
        "state_rank": F.rank()
        .over(Window.partitionBy("state_name").orderBy(F.desc("avg_score")))
        .cast("bigint"),
    }
    return (
        get_top_rows(means, "avg_score", "center_id", limit)
        .withColumns(ranks)
        .select(
            "center_id",
            "center_name",
            "state_name",
            round_half_away(F.col("avg_score")).alias("avg_score"),
            *ranks,
            ((F.col("national_rank") - 1) / max(n_centers - 1, 1)).alias(
                "national_percentile"
            ),
        )
        .orderBy("national_rank", "center_id")
    )


def complaint_percentiles(
    spark: SparkSession, data_dir: str, limit: int = REPORT_ROWS
) -> DataFrame:
    """Return the top centers by complaint count, with their percent rank (the fraction of other centers with fewer)."""
    ranked = compute_complaint_rank_counts(
        open_star(spark, data_dir), "center_name"
    ).select(
        "center_id",
        "center_name",
        "complaint_count",
        percent_rank("complaint_standing").alias("complaint_percentile"),
    )
    return get_top_rows(ranked, "complaint_count", "center_id", limit)


def center_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per center with attendance, score mean and standard deviation, complaints and incidents."""
    return summarize_performance(open_star(spark, data_dir))
