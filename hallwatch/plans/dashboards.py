"""Aggregate tables for the executive, candidate and operations dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.functions.dates import to_date_key
from hallwatch.operators.aggregates import add_up
from hallwatch.operators.joins import attach, with_event_counts, union_all
from hallwatch.plans.facts import event_fact, get_registrations
from hallwatch.plans.results import SHEET_KEY
from hallwatch.plans.risk import watch_list
from hallwatch.plans.sittings import is_present, aggregate_sittings, with_rates
from hallwatch.plans.star import DerivedStar, open_star, with_center_details
from hallwatch.runtime import materialize
from hallwatch.sources.extracts import Extracts

ALL_PLACES = "ALL"
UNKNOWN = "unknown"


def executive_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs to district, state and national level. Centers without a location only count nationally.

    Each candidate belongs to one center, so even distinct candidate counts are additive across centers.
    """
    star = open_star(spark, data_dir)
    per_candidate = aggregate_sittings(
        star.graded_sittings, ["center_id", "candidate_id"]
    ).drop("candidate_id")
    complaints = star["fact_complaint"].selectExpr("center_id", "1L AS complaint_count")
    totals = add_up(
        union_all([per_candidate.withColumn("candidates", F.expr("1L")), complaints]),
        ["center_id"],
    )
    locations = star["dim_center"].select(
        "center_id", "center_name", "state_name", "district_name", "is_anomalous"
    )
    count_cols = ["candidates", "sittings", "complaint_count"]
    centers = materialize(
        locations.join(with_rates(totals), "center_id", "left").fillna(0, count_cols)
    )

    high_risk_centers = watch_list(centers).selectExpr("center_id", "1L AS watched")
    geo_levels_expr = (
        f"stack(3, 'nation', '{ALL_PLACES}', '{ALL_PLACES}', 'state', state_name, '{ALL_PLACES}',"
        " 'district', state_name, district_name) AS (geo_level, state_name, district_name)"
    )
    geo_cols = ["geo_level", "state_name", "district_name"]
    additive_cols = [
        *count_cols,
        "present",
        "passed",
        "total_score_count",
        "total_score_sum",
    ]
    contributions = (
        centers.join(high_risk_centers, "center_id", "left")
        .selectExpr(
            geo_levels_expr,
            "1L AS centers",
            "coalesce(watched, 0L) AS high_risk",
            *additive_cols,
        )
        .filter("state_name IS NOT NULL")
    )
    return with_rates(add_up(contributions, geo_cols)).selectExpr(
        *geo_cols,
        "centers",
        "candidates",
        "sittings",
        "complaint_count AS complaints",
        "high_risk",
        "attendance_rate",
        "avg_score",
        "pass_rate",
    )


def candidate_cohort_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance, mean score and pass rate by session, admission category, gender and disability."""
    extracts = Extracts(spark, data_dir)
    star = DerivedStar(extracts, traits=("category_id", "gender", "pwbd_status_id"))
    sittings = star.graded_sittings.withColumn(
        "has_disability", F.expr("pwbd_status_id IS NOT NULL")
    )
    totals = aggregate_sittings(
        with_center_details(sittings, star),
        ["exam_session_id", "category_id", "gender", "has_disability"],
    )
    lookup = extracts["lookup_entry"].selectExpr(
        "entry_id AS category_id", "entry_name AS category_name"
    )
    joined = (
        totals.join(lookup, "category_id", "left")
        .drop("category_id")
        .fillna(UNKNOWN, ["category_name", "gender"])
    )
    cohort_cols = ["exam_session_id", "category_name", "gender", "has_disability"]
    return with_rates(add_up(joined, cohort_cols)).select(
        *cohort_cols, "sittings", "present", "avg_score", "pass_rate"
    )


def state_session_trend(
    spark: SparkSession, data_dir: str, sessions: int = 3
) -> DataFrame:
    """Compute each state's mean score per session and a moving average over its last ``sessions`` scored sessions."""
    star = open_star(spark, data_dir)
    sittings = with_center_details(star.sittings, star, "state_name").filter(
        "state_name IS NOT NULL"
    )
    means = with_rates(
        aggregate_sittings(sittings, ["state_name", "exam_session_id"])
    ).filter("total_score_count > 0")
    window = (
        Window.partitionBy("state_name")
        .orderBy("session_date", "exam_session_id")
        .rowsBetween(1 - sessions, 0)
    )
    return means.join(star.session_dates, "exam_session_id").select(
        "state_name",
        "exam_session_id",
        "session_date",
        F.col("total_score_count").alias("n"),
        "avg_score",
        F.avg("avg_score").over(window).alias("moving_avg_score"),
    )


def operations_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance, seat utilization, staffing, biometric check errors and incidents per center and session.

    Biometric checks are attributed to the candidate's center, even if the candidate has no allocation. Incidents are
    joined by date, so a center's sessions on the same day report the same incidents.
    """
    extracts = Extracts(spark, data_dir)
    rooms = extracts["room"].withColumnRenamed("exam_center_id", "center_id")
    keys = ["center_id", "exam_session_id"]

    is_error = F.col("match_status").eqNullSafe("error").alias("failed")
    attempts = extracts["biometric_log"].select(
        "biometric_log_id", *SHEET_KEY, is_error
    )
    checks = attempts.distinct().selectExpr(
        *SHEET_KEY, "1L AS checks", "bigint(failed) AS check_errors"
    )
    allocations = extracts["allocation"].select(
        "allocation_id", *SHEET_KEY, is_present().alias("came")
    )
    sittings = allocations.distinct().selectExpr(
        *SHEET_KEY, "1L AS sittings", "bigint(came) AS present"
    )
    centers = get_registrations(extracts["candidate"]).select(
        "candidate_id", "center_id"
    )
    totals = add_up(
        attach(union_all([sittings, checks]), centers, "candidate_id", "inner").drop(
            "candidate_id"
        ),
        keys,
    )

    seats = (
        rooms.filter("capacity > 0")
        .groupBy("center_id")
        .agg(F.sum("capacity").alias("seats"))
    )
    duties = (
        extracts["invigilator_assignment"]
        .filter("attendance_status IN ('present', 'late')")
        .join(rooms, "room_id")
    )
    staff_counts = duties.groupBy(*keys).agg(
        F.count_distinct("invigilator_id").alias("invigilators")
    )
    metrics = (
        with_center_details(totals.filter("sittings > 0"), DerivedStar(extracts))
        .join(staff_counts, keys, "left")
        .join(seats, "center_id", "left")
        .join(
            extracts["exam_session"].withColumn(
                "date_key", to_date_key("session_date")
            ),
            "exam_session_id",
        )
    )
    enriched = with_event_counts(
        metrics,
        ["center_id", "date_key"],
        incidents=event_fact("fact_incident", extracts),
    )
    return enriched.fillna(0, ["invigilators", "checks", "check_errors"]).selectExpr(
        *keys,
        "session_date",
        "shift_code",
        "sittings",
        "present / sittings AS attendance_rate",
        "sittings / seats AS utilization",
        "invigilators",
        "try_divide(sittings, invigilators) AS sittings_per_invigilator",
        "checks",
        "check_errors",
        "incidents",
    )
