"""Additive aggregates over sittings, the grain of all candidate statistics.

A sitting is a candidate's allocation to a session. Reports use sitting counts: pre-aggregated rows holding the number
of ``sittings`` and how many of those were ``present``. Aggregating per candidate and session before any join avoids
join key skew, however many rows a single candidate id has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.moments import Moments, exact_mean

# Maps each score measure to the column name of its mean.
MEASURES = {
    "total_score": "avg_score",
    "response_time_variance": "avg_rt_variance",
    "changed_answer_correct_rate": "avg_changed_correct_rate",
}


def is_present() -> Column:
    """Check whether ``attendance_status`` is exactly ``present``. A null status evaluates to false."""
    return F.col("attendance_status").eqNullSafe("present")


def count_attendance(allocations: DataFrame) -> DataFrame:
    """Deduplicate allocations and count ``sittings`` and ``present`` sittings per candidate and session."""
    return (
        allocations.filter("candidate_id IS NOT NULL")
        .select(
            "allocation_id",
            "candidate_id",
            "exam_session_id",
            is_present().alias("is_present"),
        )
        .distinct()
        .groupBy("candidate_id", "exam_session_id")
        .agg(F.count("*").alias("sittings"), F.count_if("is_present").alias("present"))
    )


def aggregate_sittings(
    sitting_counts: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum sitting counts per group, with each available measure's count and sum (thousandths) over present sittings."""
    input_cols = sitting_counts.columns
    aggs = [
        F.sum(name).alias(name)
        for name in ("sittings", "present", "passed")
        if name in input_cols
    ]
    for measure in MEASURES:
        if measure in input_cols:
            moments = Moments(measure, "present")
            aggs += [
                moments.count.alias(f"{measure}_count"),
                moments.thousandths.alias(f"{measure}_sum"),
            ]
    return sitting_counts.groupBy(*by).agg(*aggs, *extra_aggs)


def with_rates(totals: DataFrame) -> DataFrame:
    """Add attendance rate, pass rate and means where their input columns exist. A zero denominator yields null."""
    input_cols = totals.columns
    rates = {
        mean_col: exact_mean(f"{measure}_sum", f"{measure}_count")
        for measure, mean_col in MEASURES.items()
        if f"{measure}_sum" in input_cols
    }
    if "sittings" in input_cols:
        rates["attendance_rate"] = F.try_divide("present", "sittings")
    if "passed" in input_cols:
        rates["pass_rate"] = F.try_divide("passed", "present")
    return totals.withColumns(rates)


def center_rates(sitting_counts: DataFrame) -> DataFrame:
    """Compute totals, rates, means and ``score_std`` per ``center_id``, including ids not in the center dimension."""
    stddev_aggs = (
        [Moments("total_score", "present").stddev.alias("score_std")]
        if "total_score" in sitting_counts.columns
        else []
    )
    return with_rates(aggregate_sittings(sitting_counts, ["center_id"], *stddev_aggs))
