"""Build the eight fact tables of the star schema from the extracts, deduplicating re-sent rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.functions.dates import to_date_key
from hallwatch.operators.joins import attach, find_hot_keys
from hallwatch.operators.versions import latest_per_key
from hallwatch.plans.results import SHEET_KEY, build_grading_scale, get_latest_scores
from hallwatch.runtime import (
    COMPACT_PARQUET_OPTIONS,
    run_concurrently,
    materialize,
    materialize_with_count,
)
from hallwatch.sources.extracts import Extracts, Tables
from hallwatch.sources.schemas import FACTS

# Maps each event fact table to the event_kind it contains.
EVENT_KINDS = {
    "fact_incident": "incident",
    "fact_investigation": "investigation",
    "fact_social_media_signal": "social_signal",
}

HOT_CANDIDATE_ROWS = 200_000

_CANDIDATE_TABLES = ("allocation", "candidate", "score", "biometric_log")
_SITTING_COLUMNS = (
    "allocation_id",
    *SHEET_KEY,
    "attendance_status",
    "entry_timestamp",
    "exit_timestamp",
)
_BIOMETRIC_CHECK_ORDER = ["capture_timestamp", "biometric_log_id"]


def get_latest_complaints(complaints: DataFrame) -> DataFrame:
    """Return the most recently received version of each complaint."""
    return latest_per_key(complaints, ["complaint_id"], ["received_at"])


def get_registrations(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate, with the ``center_id`` assigned for all of their sessions."""
    return candidates.withColumnRenamed(
        "assigned_center_id", "center_id"
    ).dropDuplicates(["candidate_id"])


def fact_exam_performance(
    extracts: Tables, hot_rows: int = HOT_CANDIDATE_ROWS
) -> DataFrame:
    """Build one row per sitting, with its center, attendance, latest biometric check, latest scores and result.

    Each table is shuffled once, by candidate. Hot keys (IDs with about ``hot_rows`` rows or more, such as a
    placeholder ID) go through a separate, more expensive plan that splits them across many tasks.
    """
    tables = {name: extracts[name] for name in _CANDIDATE_TABLES}
    (hot_keys, hot_key_count), grading_scale = run_concurrently(
        tables["score"].sparkSession,
        lambda: materialize_with_count(
            find_hot_keys(tables.values(), "candidate_id", hot_rows).toDF("hot_id")
        ),
        lambda: materialize(
            build_grading_scale(get_latest_scores(tables["score"])),
            **COMPACT_PARQUET_OPTIONS,
        ),
    )

    def filter_by_hot_keys(how: str) -> Tables:
        return {
            name: df.join(hot_keys, F.expr("candidate_id <=> hot_id"), how)
            for name, df in tables.items()
        }

    if hot_key_count:
        sittings = _build_sittings_by_candidate(filter_by_hot_keys("anti")).unionByName(
            _build_hot_candidate_sittings(filter_by_hot_keys("semi"))
        )
    else:
        sittings = _build_sittings_by_candidate(tables)
    session_dates = extracts["exam_session"].select(
        "exam_session_id", to_date_key("session_date").alias("session_date_key")
    )
    return FACTS["fact_exam_performance"].conform(
        attach(sittings, grading_scale, ["exam_session_id", "total_score"]).join(
            session_dates, "exam_session_id", "left"
        ),
        session_id="exam_session_id",
        biometric_match_status="match_status",
        biometric_match_score="match_score",
    )


def _build_sittings_by_candidate(tables: Tables) -> DataFrame:
    def get_latest_records(table_name: str, order_cols: list[str]) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*SHEET_KEY).orderBy(*map(F.desc, order_cols))
        )
        df = (
            tables[table_name]
            .filter("candidate_id IS NOT NULL")
            .repartition("candidate_id")
        )
        latest = df.withColumn("age", recency_rank).filter("age = 1").drop("age")
        return latest.withColumnsRenamed(
            {"candidate_id": "of_candidate", "exam_session_id": "in_session"}
        )

    # Match sessions with BETWEEN: an equality would add the session to the join key and trigger extra shuffles.
    join_condition = F.expr(
        "candidate_id = of_candidate AND exam_session_id BETWEEN in_session AND in_session"
    )
    centers = get_registrations(tables["candidate"].repartition("candidate_id")).select(
        "candidate_id", "center_id"
    )
    sittings = (
        tables["allocation"]
        .select(*_SITTING_COLUMNS)
        .repartition("candidate_id")
        .distinct()
    )
    sittings = sittings.join(centers, "candidate_id", "left")
    for details in (
        get_latest_records("score", ["score_id"]),
        get_latest_records("biometric_log", _BIOMETRIC_CHECK_ORDER),
    ):
        sittings = sittings.join(details, join_condition, "left").drop(
            "of_candidate", "in_session"
        )
    return sittings


def _build_hot_candidate_sittings(tables: Tables) -> DataFrame:
    """Build sittings for hot keys, using map-side deduplication and joins whose skewed partitions Spark can split."""
    latest_checks = latest_per_key(
        tables["biometric_log"].filter("candidate_id IS NOT NULL"),
        SHEET_KEY,
        _BIOMETRIC_CHECK_ORDER,
    )
    centers = get_registrations(tables["candidate"]).select("candidate_id", "center_id")
    sittings = attach(
        tables["allocation"].select(*_SITTING_COLUMNS).distinct(),
        centers,
        "candidate_id",
    )
    return attach(
        sittings,
        get_latest_scores(tables["score"]).join(latest_checks, SHEET_KEY, "full"),
        SHEET_KEY,
    )


def fact_complaint(extracts: Tables) -> DataFrame:
    """Build the complaint fact table from the latest version of each complaint."""
    complaints = get_latest_complaints(extracts["complaint"]).withColumn(
        "complaint_date_key", to_date_key("complaint_date")
    )
    return FACTS["fact_complaint"].conform(complaints, center_id="exam_center_id")


def event_fact(table: str, extracts: Tables) -> DataFrame:
    """Build the incident, investigation or social media fact table, keeping only the columns in its schema."""
    events = extracts["center_event"].filter(F.col("event_kind") == EVENT_KINDS[table])
    dated_events = events.withColumn("date_key", to_date_key("event_date"))
    return (
        FACTS[table]
        .conform(dated_events, center_id="exam_center_id")
        .dropDuplicates(["center_event_id"])
    )


def _audits(extracts: Tables) -> DataFrame:
    audits = (
        extracts["center_audit"]
        .dropDuplicates(["audit_id"])
        .withColumnRenamed("exam_center_id", "center_id")
    )
    return audits.withColumn("audit_date_key", to_date_key("audit_date"))


def _audits_by_finding(extracts: Tables) -> DataFrame:
    """Explode audits to one row per finding. An audit without findings keeps one row with a null ``finding_no``."""
    numbered_findings_sql = "transform(findings, (finding, place) -> named_struct('finding_no', place + 1, 'finding', finding))"
    exploded_findings = F.inline_outer(
        F.expr(f"filter({numbered_findings_sql}, entry -> entry.finding IS NOT NULL)")
    )
    return (
        _audits(extracts)
        .select("*", exploded_findings)
        .select("*", "finding.*")
        .drop("findings", "finding")
    )


def fact_audit(extracts: Tables) -> DataFrame:
    """Build the audit fact table, with one row per audit visit."""
    return FACTS["fact_audit"].conform(_audits(extracts))


def fact_audit_finding(extracts: Tables) -> DataFrame:
    """Build one row per finding, denormalizing the audit's center and date so that counts need no join."""
    return FACTS["fact_audit_finding"].conform(
        _audits_by_finding(extracts).filter("finding_no IS NOT NULL")
    )


def fact_invigilator_assignment(extracts: Tables) -> DataFrame:
    """Build one row per invigilator assignment, looking up the center from the assigned room."""
    assignments = (
        extracts["invigilator_assignment"]
        .drop("full_name", "experience_years")
        .distinct()
    )
    return FACTS["fact_invigilator_assignment"].conform(
        assignments.join(extracts["room"], "room_id", "left"),
        center_id="exam_center_id",
        session_id="exam_session_id",
    )


def build_fact_exam_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main fact table, with one row per sitting, from the extracts in ``data_dir``."""
    return fact_exam_performance(Extracts(spark, data_dir))


def build_fact_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complaint fact table from the extracts in ``data_dir``."""
    return fact_complaint(Extracts(spark, data_dir))


def build_fact_invigilator_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invigilator assignment fact table from the extracts in ``data_dir``."""
    return fact_invigilator_assignment(Extracts(spark, data_dir))


def build_audit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten audits and their findings into one table. An audit without findings has one row with ``finding_no`` 0."""
    return _audits_by_finding(Extracts(spark, data_dir)).selectExpr(
        "audit_id",
        "coalesce(finding_no, 0) AS finding_no",
        "center_id",
        "audit_date_key",
        "audit_trigger",
        "audit_finding_id",
        "finding_type",
        "severity",
    )
