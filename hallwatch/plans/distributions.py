"""Score, attendance and complaint distributions. Scores are the total scores of present candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.functions.dates import from_date_key
from hallwatch.functions.moments import Moments
from hallwatch.functions.numbers import round_half_away
from hallwatch.operators.forecasting import daily_counts
from hallwatch.operators.histograms import histogram
from hallwatch.operators.quantiles import quantile_from_rank_counts
from hallwatch.operators.ranking import compute_rank_counts
from hallwatch.plans.star import Star, open_star, with_center_details

PERCENTS = (1, 25, 50, 75, 95, 99)


def describe_scores(star: Star) -> DataFrame:
    """Return one row with the count, mean, exact median and sample standard deviation of all scores."""
    moments = Moments("total_score", "equal")
    return compute_rank_counts(
        star.present_scores(), "total_score", weight="present"
    ).agg(
        moments.count.alias("n"),
        moments.mean.alias("score_mean"),
        quantile_from_rank_counts("total_score", 0.5).alias("score_median"),
        moments.stddev.alias("score_stddev"),
    )


def describe_states(star: Star) -> DataFrame:
    """Compute the mean, sample standard deviation and count of scores per state, sorted by descending mean."""
    moments = Moments("total_score", "present")
    return (
        star.present_scores("state_name")
        .filter("state_name IS NOT NULL")
        .groupBy("state_name")
        .agg(
            moments.mean.alias("score_mean"),
            moments.stddev.alias("score_stddev"),
            moments.count.alias("n"),
        )
        .orderBy(F.desc("score_mean"), "state_name")
    )


def bin_scores(star: Star, bins: int = 40) -> DataFrame:
    """Compute a histogram of all scores."""
    return histogram(star.present_scores(), "total_score", bins, weight="present").drop(
        "density"
    )


def bin_scores_by_label(star: Star, bins: int = 30) -> DataFrame:
    """Compute separate score histograms, with densities, for anomalous and normal centers."""
    labelled = star.present_scores("is_anomalous").filter("is_anomalous IS NOT NULL")
    return histogram(
        labelled, "total_score", bins, by=["is_anomalous"], weight="present"
    )


def bin_attendance(star: Star, bins: int = 25) -> DataFrame:
    """Compute a histogram of center attendance rates, as percentages rounded to one decimal."""
    attendance_pct = round_half_away(100 * F.col("attendance_rate")).cast(
        "decimal(4,1)"
    )
    rates = with_center_details(star.center_rates(star.attendance), star).select(
        attendance_pct.alias("percent")
    )
    return (
        histogram(rates, "percent", bins)
        .drop("density")
        .withColumnRenamed("n", "centers")
    )


def complaint_series(
    complaints: DataFrame, by: Sequence[str] = (), fill_gaps: bool = False
) -> DataFrame:
    """Aggregate the complaint fact table into a daily time series with date ``ds`` and row count ``y``."""
    return daily_counts(
        complaints.withColumn("day", from_date_key("complaint_date_key")),
        "day",
        by,
        fill_gaps,
    )


def complaints_per_day(star: Star) -> DataFrame:
    """Count complaints per day nationwide, omitting days with none."""
    return complaint_series(star["fact_complaint"]).toDF("complaint_date", "complaints")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the national score distribution with its mean, exact median and standard deviation."""
    return describe_scores(open_star(spark, data_dir))


def state_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores by state, weighting every sitting equally."""
    return describe_states(open_star(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores in 40 equal-width bins. A second mode near the maximum is an early sign of score inflation."""
    return bin_scores(open_star(spark, data_dir))


def score_density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score densities for anomalous and normal centers, which are comparable despite unequal class sizes."""
    return bin_scores_by_label(open_star(spark, data_dir))


def attendance_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count centers by attendance rate in 25 equal-width bins."""
    return bin_attendance(open_star(spark, data_dir))


def daily_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per day. A complaint whose date was corrected counts on the corrected day only."""
    return complaints_per_day(open_star(spark, data_dir))


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute nearest-rank percentiles of the total score for each state and session.

    They are approximate only in that they are observed scores rather than interpolated values. Counts per distinct
    score are as compact as a quantile sketch and have no rank error.
    """
    scores = (
        open_star(spark, data_dir)
        .present_scores("state_name")
        .filter("state_name IS NOT NULL")
    )
    group_cols = ["state_name", "exam_session_id"]
    return (
        compute_rank_counts(scores, "total_score", group_cols, weight="present")
        .withColumn("n", F.expr("below + equal + above"))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(
            "greatest((n * `percent` + 99) div 100, 1) BETWEEN below + 1 AND below + equal"
        )
        .select(*group_cols, "percent", "n", "total_score")
    )
