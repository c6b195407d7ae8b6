"""Plan and validate seating and invigilator assignments for an exam session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.operators.joins import attach
from hallwatch.operators.ranking import with_row_position
from hallwatch.operators.sampling import SEED, lottery
from hallwatch.plans.facts import get_registrations
from hallwatch.runtime import run_concurrently, parallelism
from hallwatch.sources.extracts import Extracts

SEATS_PER_ROW = 6
CANDIDATES_PER_INVIGILATOR = 30
_SEATS_PER_SECTION = 4096


def explode_room_seats(
    rooms: DataFrame, seats_per_row: int = SEATS_PER_ROW
) -> DataFrame:
    """Explode rooms with a positive capacity to one row per seat. Very large rooms are chunked across many tasks."""
    last_seat_sql = (
        f"first_seat + least(capacity - first_seat, {_SEATS_PER_SECTION - 1})"
    )
    return (
        rooms.filter("capacity > 0")
        .withColumn(
            "first_seat",
            F.expr(f"explode(sequence(1, capacity, {_SEATS_PER_SECTION}))"),
        )
        .repartition(parallelism(rooms.sparkSession), "room_id", "first_seat")
        .withColumn(
            "seat_no", F.expr(f"explode(sequence(first_seat, {last_seat_sql}))")
        )
        .selectExpr(
            "room_id",
            "seat_no",
            "exam_center_id AS center_id",
            f"int((seat_no - 1) div {seats_per_row}) + 1 AS seat_row",
            f"(seat_no - 1) % {seats_per_row} + 1 AS seat_column",
            "concat('S', if(seat_no < 100, lpad(string(seat_no), 3, '0'), string(seat_no))) AS seat_label",
        )
    )


def assign_seats(
    candidates: DataFrame, seats: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign each center's randomly ordered seats to its candidates in ID order. Candidates over capacity get none."""
    seats = seats.select("center_id", "room_id", "seat_no")
    numbered_candidates, randomized_seats = run_concurrently(
        seats.sparkSession,
        lambda: with_row_position(
            candidates.select("candidate_id", "center_id"),
            ["candidate_id"],
            by=["center_id"],
        ),
        lambda: with_row_position(
            seats,
            [lottery("room_id", "seat_no", seed=seed), "room_id", "seat_no"],
            by=["center_id"],
        ),
    )
    return numbered_candidates.join(
        randomized_seats.drop("group_size"), ["center_id", "position"], "left"
    ).selectExpr(
        "candidate_id",
        "center_id",
        "seat_no IS NOT NULL AS seated",
        "room_id",
        "seat_no",
    )


def assign_staff_round_robin(rooms: DataFrame, staff: DataFrame) -> DataFrame:
    """Assign each center's ``staff`` to its ``rooms`` round-robin, both in ID order. A center may have no staff."""
    numbered_rooms, numbered_staff = run_concurrently(
        rooms.sparkSession,
        lambda: with_row_position(rooms, ["room_id"], by=["center_id"]),
        lambda: with_row_position(staff, ["invigilator_id"], by=["center_id"]),
    )
    staff_counts = numbered_staff.filter("position = 0").selectExpr(
        "center_id", "group_size AS staff_count"
    )
    rooms_with_staff_position = attach(
        numbered_rooms, staff_counts, "center_id"
    ).selectExpr(
        "room_id",
        "center_id",
        "staff_count",
        "coalesce(position % staff_count, position) AS position",
    )
    return attach(
        rooms_with_staff_position, numbered_staff, ["center_id", "position"]
    ).selectExpr(
        "room_id",
        "center_id",
        "invigilator_id",
        "coalesce(staff_count, 0L) AS staff_count",
    )


def _filter_on_duty(assignments: DataFrame) -> DataFrame:
    return assignments.filter("attendance_status IN ('present', 'late')")


def expand_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered seats of every room, arranged in rows of six."""
    return explode_room_seats(Extracts(spark, data_dir)["room"])


def allocate_seats(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Build a seating plan for a new session. Seats are randomized to separate candidates who register together."""
    extracts = Extracts(spark, data_dir)
    return assign_seats(
        get_registrations(extracts["candidate"]),
        explode_room_seats(extracts["room"]),
        seed,
    )


def assign_invigilators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a duty roster for a new session. A center's staff is everyone previously assigned to one of its rooms."""
    extracts = Extracts(spark, data_dir)
    rooms = (
        extracts["room"]
        .selectExpr("room_id", "exam_center_id AS center_id")
        .filter("center_id IS NOT NULL")
    )
    staff = (
        extracts["invigilator_assignment"]
        .join(rooms, "room_id")
        .select("center_id", "invigilator_id")
        .distinct()
    )
    return assign_staff_round_robin(rooms, staff)


def invigilator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invigilators recorded as on duty in multiple rooms in one session, which implies an unsupervised room."""
    extracts = Extracts(spark, data_dir)
    assignments = _filter_on_duty(extracts["invigilator_assignment"]).select(
        "invigilator_id", "exam_session_id", "room_id"
    )
    return (
        assignments.distinct()
        .join(extracts["room"], "room_id", "left")
        .groupBy("invigilator_id", "exam_session_id")
        .agg(
            F.count("room_id").alias("rooms"),
            F.count_distinct("exam_center_id").alias("centers"),
        )
        .filter("rooms > 1")
    )


def room_staffing_coverage(
    spark: SparkSession,
    data_dir: str,
    per_invigilator: int = CANDIDATES_PER_INVIGILATOR,
) -> DataFrame:
    """Compute each used room's utilization per session, and flag rooms with too few invigilators on duty."""
    extracts = Extracts(spark, data_dir)
    key_cols = ["room_id", "exam_session_id"]
    allocation_counts = (
        extracts["allocation"]
        .groupBy(*key_cols)
        .agg(F.count_distinct("allocation_id").alias("allocated"))
    )
    on_duty_counts = (
        _filter_on_duty(extracts["invigilator_assignment"])
        .groupBy(*key_cols)
        .agg(F.count_distinct("invigilator_id").alias("on_duty"))
    )
    return (
        allocation_counts.join(on_duty_counts, key_cols, "left")
        .join(extracts["room"], "room_id")
        .selectExpr(
            *key_cols,
            "exam_center_id AS center_id",
            "capacity",
            "allocated",
            "if(capacity > 0, allocated / capacity, NULL) AS utilization",
            "coalesce(on_duty, 0L) AS invigilators",
            f"allocated > {per_invigilator} * coalesce(on_duty, 0L) AS understaffed",
        )
    )
