"""Convert a database export with one CSV file per entity into the extracts that all other jobs read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hallwatch.operators.joins import attach
from hallwatch.operators.versions import deduplicate_rows
from hallwatch.plans.facts import get_registrations
from hallwatch.plans.star import DerivedStar
from hallwatch.plans.validation import primary_key_report
from hallwatch.runtime import COMPACT_PARQUET_OPTIONS, run_concurrently
from hallwatch.sources.extracts import Extracts, Tables
from hallwatch.sources.normalized import NormalizedExport
from hallwatch.sources.schemas import EXTRACTS


def write_extracts(spark: SparkSession, export_dir: str, output_dir: str) -> Extracts:
    """Write an export's twelve extracts to a new directory. Nothing is written if a file or column is missing."""
    export = NormalizedExport(spark, export_dir)
    tables = run_concurrently(
        spark, *(partial(export.extract, name) for name in EXTRACTS)
    )

    def write_extract(name: str, df: DataFrame) -> None:
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            f"{output_dir}/{name}.parquet"
        )

    run_concurrently(
        spark, *(partial(write_extract, name, df) for name, df in zip(EXTRACTS, tables))
    )
    return Extracts(spark, output_dir)


def build_sitting_reconciliation(extracts: Tables) -> DataFrame:
    """Return each exam sitting with a value from every join in the conversion, to reconcile against the source."""
    star = DerivedStar(extracts)
    centers = star["dim_center"].select("center_id", "state_name", "cctv_camera_count")
    centers = centers.join(star.finding_counts, "center_id", "left").fillna(
        0, "finding_count"
    )
    candidates = get_registrations(extracts["candidate"]).select(
        "candidate_id", "device_fingerprint", "center_id"
    )
    sittings = extracts["allocation"].select(
        "allocation_id",
        "candidate_id",
        "exam_session_id",
        "attendance_status",
        "entry_timestamp",
        "room_id",
        "seat_no",
    )
    return attach(
        deduplicate_rows(sittings, "allocation_id"),
        attach(candidates, centers, "center_id"),
        "candidate_id",
    )


def convert_export(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Convert a per-entity CSV export to twelve extracts in a new directory and return their row and key counts."""
    return primary_key_report(write_extracts(spark, data_dir, output_dir))
