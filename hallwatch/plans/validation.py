"""Validation of tables against their declared constraints, and cross-table reconciliation of exam records."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.operators.joins import attach, union_all
from hallwatch.operators.quality import (
    check_foreign_keys,
    check_required,
    check_unique,
    check_values,
)
from hallwatch.plans.results import SHEET_KEY, SUBJECTS, get_latest_scores
from hallwatch.plans.sittings import is_present
from hallwatch.plans.star import open_star
from hallwatch.runtime import run_concurrently
from hallwatch.sources.extracts import Extracts, Tables
from hallwatch.sources.schemas import EXTRACTS, WAREHOUSE, Table

TableSchemas = Mapping[str, Table]

_SEAT_KEY = ["exam_session_id", "room_id", "seat_no"]


def _with_table_name(table_name: str, check_results: DataFrame) -> DataFrame:
    return check_results.select(F.lit(table_name).alias("table_name"), "*")


def required_column_report(
    tables: Tables, layout: TableSchemas = EXTRACTS
) -> DataFrame:
    """Count missing values in each required column."""
    return union_all(
        _with_table_name(name, check_required(tables[name], schema.required))
        for name, schema in layout.items()
        if schema.required
    )


def primary_key_report(tables: Tables, layout: TableSchemas = EXTRACTS) -> DataFrame:
    """Count duplicates of each table's primary key and of the main fact table's candidate and session join key."""
    keys = [
        (name, key)
        for name, schema in layout.items()
        for key in ((schema.key,), *schema.other_keys)
    ]
    return check_unique(tables, keys)


def foreign_key_report(tables: Tables, layout: TableSchemas = EXTRACTS) -> DataFrame:
    """Count foreign key values with no match in the parent table."""
    foreign_keys = [
        (name, column, parent)
        for name, schema in layout.items()
        for column, parent in schema.parents.items()
    ]
    return check_foreign_keys(tables, foreign_keys)


def value_report(tables: Tables, layout: TableSchemas = EXTRACTS) -> DataFrame:
    """Count violations of each declared string length and numeric range constraint."""
    return union_all(
        _with_table_name(
            name, check_values(tables[name], schema.max_lengths, schema.ranges)
        )
        for name, schema in layout.items()
        if schema.max_lengths or schema.ranges
    )


def validation_report(
    spark: SparkSession, tables: Tables, layout: TableSchemas = EXTRACTS
) -> DataFrame:
    """Run all four check types concurrently and return ``table_name, check_name, column_name, violations``."""
    report_exprs = {
        required_column_report: ("'required'", "column_name"),
        primary_key_report: ("'unique'", "key_columns"),
        foreign_key_report: ("'foreign_key'", "column_name"),
        value_report: ("check_name", "column_name"),
    }

    # A report has only one row per constraint, so collect it to the driver instead of materializing it.
    def run_report(
        report_fn: Callable[[Tables, TableSchemas], DataFrame],
        check_expr: str,
        column_expr: str,
    ) -> DataFrame:
        columns = (
            "table_name",
            f"{check_expr} AS check_name",
            f"{column_expr} AS column_name",
            "violations",
        )
        return spark.createDataFrame(
            report_fn(tables, layout).selectExpr(*columns).toArrow()
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(run_report, report_fn, *exprs)
                for report_fn, exprs in report_exprs.items()
            ),
        )
    )


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the columns a load requires. A column absent from a file is missing in every row."""
    return required_column_report(Extracts(spark, data_dir))


def validate_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each raw extract, including redelivered rows."""
    return primary_key_report(Extracts(spark, data_dir))


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign key values for every relationship between the extracts."""
    return foreign_key_report(Extracts(spark, data_dir))


def validate_value_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of string length and numeric range constraints, which the source files do not enforce."""
    return value_report(Extracts(spark, data_dir))


def validate_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sixteen warehouse tables against the constraints that a relational database would enforce."""
    return validation_report(
        spark, open_star(spark, data_dir).stored(WAREHOUSE), WAREHOUSE
    )


def reconcile_exam_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sitting and inconsistency across its attendance, seat, biometric and score records."""
    extracts = Extracts(spark, data_dir)
    allocations = extracts["allocation"]
    sittings = allocations.select(
        "allocation_id",
        "candidate_id",
        *_SEAT_KEY,
        is_present().alias("present"),
        F.expr("exit_timestamp <= entry_timestamp AS left_too_early"),
    ).distinct()
    total_mismatch_expr = f"total_score <> {' + '.join(SUBJECTS)} AS misadded"
    latest_scores = get_latest_scores(
        extracts["score"].selectExpr(*SHEET_KEY, "score_id", total_mismatch_expr)
    )
    biometric_matches = (
        extracts["biometric_log"]
        .filter("match_status = 'match'")
        .select(*SHEET_KEY)
        .distinct()
    )
    scores_and_matches = latest_scores.join(
        biometric_matches.withColumn("identified", F.lit(True)), SHEET_KEY, "full"
    )
    seats = allocations.groupBy(*_SEAT_KEY).agg(
        F.expr("min(allocation_id) < max(allocation_id) AS shared")
    )
    issue_rules = {
        "score_without_presence": "score_id IS NOT NULL AND NOT present",
        "present_without_score": "present AND score_id IS NULL",
        "present_without_match": "present AND identified IS NULL",
        "total_mismatch": "misadded",
        "exit_not_after_entry": "left_too_early",
        "seat_shared": "shared",
    }
    issue_expr = F.explode(
        F.array(
            *(
                F.when(F.expr(condition), issue)
                for issue, condition in issue_rules.items()
            )
        )
    )
    return (
        attach(
            attach(sittings, scores_and_matches, SHEET_KEY),
            seats.filter("shared"),
            _SEAT_KEY,
        )
        .select("allocation_id", issue_expr.alias("issue"), *SHEET_KEY)
        .filter("issue IS NOT NULL")
    )
