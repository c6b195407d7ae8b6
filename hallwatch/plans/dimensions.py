"""The eight dimensions of the star schema, built from the extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.functions.dates import to_date_key
from hallwatch.functions.text import empty_to_null, pseudonym
from hallwatch.operators.joins import union_all
from hallwatch.operators.versions import latest_per_key, deduplicate_rows
from hallwatch.plans.facts import get_latest_complaints
from hallwatch.sources.extracts import Extracts, Tables
from hallwatch.sources.schemas import DIMENSIONS
from hallwatch.sources.warehouse import DETAILS_VERSION_COL


def dim_date(extracts: Tables) -> DataFrame:
    """Return one row per date that has a session, complaint, event or audit."""
    sources = [
        (extracts["exam_session"], "session_date"),
        (extracts["center_event"], "event_date"),
        (extracts["center_audit"], "audit_date"),
        (get_latest_complaints(extracts["complaint"]), "complaint_date"),
    ]
    return build_calendar(
        union_all(
            table.select(F.col(column).alias("full_date")) for table, column in sources
        )
    )


def build_calendar(dates: DataFrame) -> DataFrame:
    """Build a date dimension row for each distinct non-null ``full_date``. Monday is day 0 of the week."""
    calendar_cols = {
        "date_key": to_date_key("full_date"),
        "day_of_week": F.weekday("full_date"),
        "day_name": F.date_format("full_date", "EEEE"),
        "month": F.month("full_date"),
        "month_name": F.date_format("full_date", "MMMM"),
        "quarter": F.quarter("full_date"),
        "year": F.year("full_date"),
        "is_weekend": F.weekday("full_date") >= 5,
    }
    return DIMENSIONS["dim_date"].conform(
        dates.select("full_date").dropna().distinct().withColumns(calendar_cols)
    )


def dim_center(extracts: Tables) -> DataFrame:
    """Return one row per center. If the city, district or state lookup has no match, all three names are null."""
    entries = extracts["lookup_entry"]
    cities = entries.selectExpr(
        "entry_id AS city_id", "entry_name AS city_name", "parent_id AS district_id"
    )
    districts = entries.selectExpr(
        "entry_id AS district_id",
        "entry_name AS district_name",
        "parent_id AS state_id",
    )
    states = entries.selectExpr("entry_id AS state_id", "entry_name AS state_name")
    locations = cities.join(districts, "district_id").join(states, "state_id")
    centers = extracts["exam_center"].join(locations, "city_id", "left")
    return DIMENSIONS["dim_center"].conform(centers, center_id="exam_center_id")


def dim_session(extracts: Tables) -> DataFrame:
    """Return one row per session, with its cycle year and examination name."""
    entries = extracts["lookup_entry"]
    cycles = entries.selectExpr(
        "entry_id AS exam_cycle_id", "cycle_year", "parent_id AS examination_id"
    )
    exams = entries.selectExpr(
        "entry_id AS examination_id", "entry_name AS examination_name"
    )
    sessions = (
        extracts["exam_session"]
        .join(cycles, "exam_cycle_id", "left")
        .join(exams, "examination_id", "left")
    )
    return DIMENSIONS["dim_session"].conform(sessions, session_id="exam_session_id")


def dim_candidate(extracts: Tables) -> DataFrame:
    """Return one row per candidate, with contact details dropped and the national id hashed."""
    cleaned_cols = {
        column: empty_to_null(column)
        for column in ("full_name", "gender", "national_id_type")
    }
    candidates = extracts["candidate"].drop(
        "email", "phone_number", "device_fingerprint", "assigned_center_id"
    )
    candidates = deduplicate_rows(candidates, "candidate_id")
    masked = candidates.withColumns(
        {**cleaned_cols, "national_id_number_hash": pseudonym("national_id_number")}
    )
    return DIMENSIONS["dim_candidate"].conform(masked)


def newest_assignments(extracts: Tables, *by: str) -> DataFrame:
    """Return the latest assignment's id and invigilator details for each invigilator and ``by`` group."""
    details = extracts["invigilator_assignment"].select(
        *DIMENSIONS["dim_invigilator"].columns, DETAILS_VERSION_COL, *by
    )
    return latest_per_key(details, ["invigilator_id", *by], [DETAILS_VERSION_COL])


def dim_invigilator(extracts: Tables) -> DataFrame:
    """Return one row per invigilator, with the details from their latest assignment."""
    return newest_assignments(extracts).drop(DETAILS_VERSION_COL)


def _master_list(extracts: Tables, kind: str) -> DataFrame:
    return extracts["lookup_entry"].filter(F.col("entry_kind") == kind)


def dim_candidate_category(extracts: Tables) -> DataFrame:
    """Return one row per admission category."""
    return DIMENSIONS["dim_candidate_category"].conform(
        _master_list(extracts, "category"),
        category_id="entry_id",
        category_code="entry_code",
        category_name="entry_name",
    )


def dim_pwbd_status(extracts: Tables) -> DataFrame:
    """Return one row per disability accommodation."""
    return DIMENSIONS["dim_pwbd_status"].conform(
        _master_list(extracts, "disability"),
        pwbd_status_id="entry_id",
        status_code="entry_code",
        accommodation="entry_name",
    )


def dim_question_paper_set(extracts: Tables) -> DataFrame:
    """Return one row per version of a session's question paper."""
    return DIMENSIONS["dim_question_paper_set"].conform(
        _master_list(extracts, "paper_set"),
        question_paper_set_id="entry_id",
        session_id="exam_session_id",
        set_code="entry_code",
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the extracts in ``data_dir``."""
    return dim_date(Extracts(spark, data_dir))


def build_dim_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the center dimension, denormalizing location and infrastructure, from the extracts in ``data_dir``."""
    return dim_center(Extracts(spark, data_dir))


def build_dim_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session dimension from the extracts in ``data_dir``."""
    return dim_session(Extracts(spark, data_dir))


def build_dim_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pseudonymized candidate dimension from the extracts in ``data_dir``."""
    return dim_candidate(Extracts(spark, data_dir))


def build_dim_invigilator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invigilator dimension from the extracts in ``data_dir``."""
    return dim_invigilator(Extracts(spark, data_dir))
