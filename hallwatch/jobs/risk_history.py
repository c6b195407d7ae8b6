"""Risk index history: monthly snapshots, backfills as of past exam dates, and risk band changes between snapshots."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.functions.bands import risk_band
from hallwatch.functions.dates import from_date_key, timestamp_ntz_literal
from hallwatch.functions.numbers import round_half_away
from hallwatch.jobs.workspace import Workspace
from hallwatch.operators.aggregates import add_up
from hallwatch.operators.joins import union_all
from hallwatch.operators.versions import latest_per_key
from hallwatch.plans.risk import (
    COMPOSITE_SCORE_COL,
    WEIGHTS,
    RiskPolicy,
    with_peer_statistics,
    select_infrastructure,
    risk_scores,
    compute_policy_scores,
)
from hallwatch.plans.sittings import aggregate_sittings, with_rates
from hallwatch.plans.star import Star, open_star
from hallwatch.runtime import scratch_scope
from hallwatch.sources.batches import BatchStore, format_run_name

_SCORE_FIELDS = ", ".join(f"{name} double" for name in (*WEIGHTS, COMPOSITE_SCORE_COL))
SNAPSHOT_SCHEMA = f"center_id bigint, computed_at timestamp_ntz, {_SCORE_FIELDS}"
BACKFILL_SCHEMA = f"center_id bigint, as_of date, {_SCORE_FIELDS}"


def append_snapshots(
    star: Star, history: BatchStore, *runs: datetime, policy: RiskPolicy = RiskPolicy()
) -> None:
    """Append a snapshot of all centers, scored on the full dataset, for each timestamp in ``runs`` not yet stored."""
    get_scores = cache(partial(risk_scores, star, policy=policy))

    def write_snapshot(at: datetime, path: str) -> None:
        get_scores().withColumn("computed_at", timestamp_ntz_literal(at)).write.parquet(
            path
        )

    for at in runs:
        history.write_once(format_run_name(at), partial(write_snapshot, at))


def backfill_snapshot(
    star: Star, history: BatchStore, at: datetime, policy: RiskPolicy = RiskPolicy()
) -> None:
    """Append a point-in-time snapshot for ``at``, using only data dated on or before that day."""

    def write_snapshot(path: str) -> None:
        scores = compute_scores_as_of(star, [at.date()], policy).drop("as_of")
        scores.withColumn("computed_at", timestamp_ntz_literal(at)).write.parquet(path)

    history.write_once(format_run_name(at), write_snapshot)


def get_latest_snapshots(
    history: BatchStore, until: datetime | None = None
) -> DataFrame:
    """Return the latest snapshot for each center, ignoring any computed after ``until`` if it is given."""
    snapshots = history.read(SNAPSHOT_SCHEMA)
    if until:
        snapshots = snapshots.filter(
            F.col("computed_at") <= timestamp_ntz_literal(until)
        )
    return latest_per_key(snapshots, ["center_id"], ["computed_at"])


def _count_per_day(fact_df: DataFrame, date_key_col: str, count_col: str) -> DataFrame:
    return fact_df.groupBy("center_id", from_date_key(date_key_col).alias("day")).agg(
        F.count("*").alias(count_col)
    )


def compute_scores_as_of(
    star: Star, dates: Sequence[date], policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Compute each center's risk index as of each of ``dates``, from sittings, complaints and audits up to that date.

    Each fact table is scanned once. Daily aggregates are assigned to the earliest as-of date on or after their day,
    then accumulated with running sums.
    """
    sittings = aggregate_sittings(
        star.sittings.drop("total_score"), ["center_id", "exam_session_id"]
    )
    daily_aggregates = [
        sittings.join(star.session_dates, "exam_session_id").withColumnRenamed(
            "session_date", "day"
        ),
        _count_per_day(star["fact_complaint"], "complaint_date_key", "complaint_count"),
        _count_per_day(star["fact_audit_finding"], "audit_date_key", "finding_count"),
    ]
    as_of_dates = F.lit(sorted(dates))
    key_cols = ["center_id", "as_of"]
    first_as_of = F.get(F.filter(as_of_dates, lambda as_of: F.col("day") <= as_of), 0)
    deltas = add_up(
        union_all(daily_aggregates)
        .withColumn("as_of", first_as_of)
        .drop("day", "exam_session_id"),
        key_cols,
    )
    running_window = Window.partitionBy("center_id").orderBy("as_of")
    totals = (
        select_infrastructure(star.centers)
        .withColumn("as_of", F.explode(as_of_dates))
        .join(deltas, key_cols, "left")
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in deltas.columns
                if name not in key_cols
            }
        )
    )
    measures = with_rates(totals).fillna(0, ["complaint_count"])
    return compute_policy_scores(
        policy, with_peer_statistics(measures, by=["as_of"]), "as_of"
    )


def backfill(
    star: Star, history: BatchStore, policy: RiskPolicy = RiskPolicy()
) -> list[date]:
    """Write one run for each exam date missing from the history, and return those dates."""
    exam_dates = sorted(
        day for (day,) in star.session_dates.select("session_date").distinct().collect()
    )
    return history.append_missing(
        "as_of", exam_dates, lambda dates: compute_scores_as_of(star, dates, policy)
    )


def detect_band_movements(history: DataFrame, time_col: str) -> DataFrame:
    """Compare each center's two latest snapshots by ``time_col``. ``alert`` flags a move to a higher risk band."""
    latest_first_window = Window.partitionBy("center_id").orderBy(F.desc(time_col))
    latest = F.col("latest_score")
    previous = F.col("previous_score")
    return (
        history.select(
            "center_id",
            time_col,
            F.col(COMPOSITE_SCORE_COL).alias("latest_score"),
            F.lead(COMPOSITE_SCORE_COL)
            .over(latest_first_window)
            .alias("previous_score"),
            F.row_number().over(latest_first_window).alias("age"),
        )
        .filter("age = 1")
        .drop("age")
        .withColumns(
            {
                "score_change": round_half_away(latest - previous),
                "risk_band": risk_band(latest),
                "previous_band": F.when(previous.isNotNull(), risk_band(previous)),
            }
        )
        .withColumn(
            "alert",
            F.expr("coalesce(score_change > 0 AND risk_band <> previous_band, false)"),
        )
    )


def monthly_integrity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Append a snapshot of all centers to ``<output_dir>/risk_history``, and return the history."""
    history = Workspace(spark, output_dir).store("risk_history")
    with scratch_scope():
        append_snapshots(open_star(spark, data_dir), history, at or datetime.now())
    return history.read(SNAPSHOT_SCHEMA)


def risk_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the index as of every exam date into ``<output_dir>/risk_backfill``, to track risk across exam cycles.

    The two infrastructure components only have current values. They contribute to the composite score, but are
    dropped from the returned DataFrame.
    """
    history = Workspace(spark, output_dir).store("risk_backfill")
    backfill(open_star(spark, data_dir), history)
    return history.read(BACKFILL_SCHEMA).drop("capacity_index", "infra_risk_index")


def latest_risk_movement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the centers that moved into a higher risk band between the last two exam dates."""
    return detect_band_movements(
        risk_history_backfill(spark, data_dir, output_dir), "as_of"
    )
