"""Warehouse load jobs: full loads from source extracts, and incremental appends of new sessions."""

import uuid
from collections import ChainMap
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.jobs.workspace import Workspace
from hallwatch.operators.joins import with_event_counts, create_single_row_df, union_all
from hallwatch.plans.dimensions import build_calendar, newest_assignments
from hallwatch.plans.facts import EVENT_KINDS, event_fact, fact_exam_performance
from hallwatch.plans.risk import COMPOSITE_SCORE_COL, risk_scores
from hallwatch.plans.sittings import is_present
from hallwatch.plans.star import BUILDERS, Star
from hallwatch.plans.validation import validation_report
from hallwatch.runtime import (
    COMPACT_PARQUET_OPTIONS,
    run_concurrently,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from hallwatch.sources.appends import AppendLog
from hallwatch.sources.batches import BatchStore
from hallwatch.sources.extracts import Extracts, Tables
from hallwatch.sources.schemas import DIMENSIONS, EXTRACTS, FACTS, WAREHOUSE
from hallwatch.sources.warehouse import LOADED, SESSION_FACTS, Warehouse

# Extracts keyed by session, and the lookup extracts needed by an incremental append.
SESSION_EXTRACTS = ("allocation", "biometric_log", "score", "invigilator_assignment")
_LOOKUP_EXTRACTS = ("exam_session", "candidate", "room", "lookup_entry")


class ExtractValidationError(ValueError):
    """Raised when the extracts fail an enforced validation check."""


def load_warehouse(
    extracts: Extracts,
    store: BatchStore,
    run_name: str | None = None,
    enforce: Sequence[str] = (),
) -> Warehouse:
    """Validate the extracts and load all sixteen tables as a new version, which becomes current once complete.

    Fact rows that reference unknown centers are quarantined; other violations are only reported. ``enforce`` lists
    the check types (``required``, ``unique``, ``foreign_key``, ``max_length``, ``range``) whose violations fail the
    load. A ``run_name`` that has already been loaded is skipped.
    """
    spark = store.spark

    def write_version(path: str) -> None:
        warehouse = Warehouse(spark, path)
        with scratch_scope():
            tables = _stage_extracts(spark, extracts, list(extracts))
            warehouse.write_table(
                "validation_report", validation_report(spark, tables).coalesce(1)
            )
            if enforce:
                _raise_on_violations(warehouse.validation_report(), enforce)
            _load_tables(spark, warehouse, tables)

    return Warehouse(
        spark, store.write_once(run_name or uuid.uuid4().hex, write_version)
    )


def _load_tables(spark: SparkSession, warehouse: Warehouse, tables: Tables) -> None:
    """Write the dimensions, then the facts. Counts needed by the facts run concurrently with the dimension writes."""
    dimension_builders = {name: BUILDERS[name] for name in DIMENSIONS}
    dimension_builders |= {
        "dim_invigilator": newest_assignments,
        "sessions": _get_session_ids,
    }

    def load_dimension(name: str) -> None:
        warehouse.write_table(name, dimension_builders[name](tables))

    def load_fact(name: str, df: DataFrame, unknown_centers: DataFrame) -> None:
        warehouse.write_fact(name, _with_verdict(df, unknown_centers))

    fact_builders = [partial(BUILDERS[name], tables) for name in FACTS]
    facts = run_concurrently(
        spark,
        *fact_builders,
        *(partial(load_dimension, name) for name in dimension_builders),
    )
    unknown_centers = _find_unknown_centers(warehouse, tables)
    run_concurrently(
        spark,
        *(
            partial(load_fact, name, df, unknown_centers)
            for name, df in zip(FACTS, facts)
        ),
    )


def _stage_extracts(
    spark: SparkSession, extracts: Extracts, names: Sequence[str]
) -> Tables:
    """Stage CSV extracts as typed Parquet tables, since validation and builders read each extract several times."""

    def stage_extract(name: str) -> DataFrame:
        return (
            materialize(extracts[name], **COMPACT_PARQUET_OPTIONS)
            if extracts.is_csv(name)
            else extracts[name]
        )

    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(stage_extract, name) for name in names)),
        )
    )


def _raise_on_violations(report: DataFrame, checks: Sequence[str]) -> None:
    failed_checks = report.filter(
        F.col("check_name").isin(*checks) & (F.col("violations") > 0)
    ).collect()
    if failed_checks:
        messages = (
            f"{table}.{column} ({check}): {violations}"
            for table, check, column, violations in failed_checks
        )
        raise ExtractValidationError("Violations in " + "; ".join(sorted(messages)))


def _find_unknown_centers(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Return each ``center_id`` that is referenced in the extracts but missing from ``dim_center``.

    This set is usually small enough to broadcast even when the dimension is not, which avoids shuffling each fact.
    """
    referenced_ids = union_all(
        df.selectExpr(f"{column} AS center_id")
        for name, df in tables.items()
        for column, parent in EXTRACTS[name].parents.items()
        if parent == "exam_center"
    )
    unknown_centers = (
        referenced_ids.dropna()
        .distinct()
        .join(warehouse.table("dim_center"), "center_id", "anti")
    )
    return materialize(unknown_centers, **COMPACT_PARQUET_OPTIONS)


def _with_verdict(df: DataFrame, unknown_centers: DataFrame) -> DataFrame:
    """Add a ``verdict`` column that marks each fact row as loaded, or as rejected for an unknown center."""
    flagged_df = df.join(
        unknown_centers.withColumn("rejected", F.lit(True)), "center_id", "left"
    )
    return flagged_df.select(
        *df.columns,
        F.when(F.col("rejected"), "unknown_center").otherwise(LOADED).alias("verdict"),
    )


def _get_session_ids(
    tables: Tables, names: Sequence[str] = ("allocation", "invigilator_assignment")
) -> DataFrame:
    return (
        union_all(tables[name].select("exam_session_id") for name in names)
        .dropna()
        .distinct()
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the loaded and rejected rows of each table from the stored files."""
    verdict_dfs = [
        warehouse.verdicts(name).withColumn("table_name", F.lit(name))
        for name in WAREHOUSE
    ]
    table_names_df = create_single_row_df(verdict_dfs[0].sparkSession).select(
        F.explode(F.lit(list(WAREHOUSE))).alias("table_name")
    )
    return (
        union_all([*verdict_dfs, table_names_df])
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("verdict") == LOADED).alias("rows_loaded"),
            F.count_if(F.col("verdict") != LOADED).alias("rows_rejected"),
        )
    )


def append_sessions(extracts: Extracts, warehouse: Warehouse) -> Warehouse:
    """Append the sessions that have sittings or duties in the extracts but none in the warehouse, in date and id order.

    Each session is committed atomically to both of its fact tables, under the same rules as a full load. Missing
    candidates, paper sets and calendar rows are added with it, as are updated invigilator details. Existing files
    are not modified, and rerunning after an interruption appends the remaining sessions. Returns the updated warehouse.
    """
    spark = warehouse.appended.spark
    warehouse.appended.refresh()
    with scratch_scope():
        tables = _stage_extracts(
            spark, extracts, (*SESSION_EXTRACTS, *_LOOKUP_EXTRACTS)
        )
        pending, id_bounds = materialize_with_metrics(
            _get_session_ids(tables).join(
                warehouse.sessions(), "exam_session_id", "anti"
            ),
            lowest=F.min("exam_session_id"),
            highest=F.max("exam_session_id"),
        )
        if id_bounds["lowest"] is not None:
            # Unlike a join, a range predicate is pushed down to Parquet, skipping row groups with only other sessions.
            in_range = F.col("exam_session_id").between(
                id_bounds["lowest"], id_bounds["highest"]
            )
            tables = ChainMap(
                {name: tables[name].filter(in_range) for name in SESSION_EXTRACTS},
                tables,
            )
            tables = _filter_by_sessions(
                tables, pending, (*SESSION_EXTRACTS, "exam_session")
            )
            unknown_centers, new_dimension_rows, *fact_dfs = run_concurrently(
                spark,
                partial(_find_unknown_centers, warehouse, tables),
                partial(_find_new_dimension_rows, warehouse, tables),
                *(partial(BUILDERS[name], tables) for name in SESSION_FACTS),
            )
            facts = {
                name: _with_verdict(df, unknown_centers).withColumn(
                    "batch", F.col("session_id")
                )
                for name, df in zip(SESSION_FACTS, fact_dfs)
            }
            ordered_batches = (
                pending.join(tables["exam_session"], "exam_session_id", "left")
                .withColumnRenamed("exam_session_id", "batch")
                .orderBy(F.asc_nulls_last("session_date"), "batch")
            )
            warehouse.appended.append(ordered_batches, {**facts, **new_dimension_rows})
    return warehouse.reopened()


def _filter_by_sessions(
    tables: Tables, sessions: DataFrame, names: Sequence[str]
) -> Tables:
    """Filter the named extracts to ``sessions`` up front, since a session's results depend only on its own rows."""
    return ChainMap(
        {
            name: tables[name].join(sessions, "exam_session_id", "semi")
            for name in names
        },
        tables,
    )


def _find_new_dimension_rows(warehouse: Warehouse, tables: Tables) -> Tables:
    """Return the dimension rows required by each ``batch`` that are not yet in the warehouse."""
    batch_dates = tables["exam_session"].selectExpr(
        "exam_session_id AS batch", "session_date AS full_date"
    )
    sessions = batch_dates.selectExpr("batch", "batch AS session_id")
    required = {
        "dim_session": BUILDERS["dim_session"](tables).join(sessions, "session_id"),
        "dim_question_paper_set": BUILDERS["dim_question_paper_set"](tables).join(
            sessions, "session_id"
        ),
        "dim_date": build_calendar(batch_dates).join(batch_dates, "full_date"),
    }
    missing = {
        name: df.join(warehouse.table(name), DIMENSIONS[name].key, "anti")
        for name, df in required.items()
    }
    invigilators = newest_assignments(tables, "exam_session_id").withColumnRenamed(
        "exam_session_id", "batch"
    )
    return {
        **missing,
        "dim_candidate": _find_new_candidates(warehouse, tables),
        "dim_invigilator": invigilators,
    }


def _find_new_candidates(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Return the new candidates in each ``batch``, filtering by id first so that only their rows are pseudonymized."""
    allocated_ids = (
        tables["allocation"]
        .selectExpr("exam_session_id AS batch", "candidate_id")
        .dropna()
        .distinct()
    )
    new_ids = materialize(
        allocated_ids.join(warehouse.table("dim_candidate"), "candidate_id", "anti"),
        **COMPACT_PARQUET_OPTIONS,
    )
    new_candidates = materialize(
        tables["candidate"].join(new_ids, "candidate_id", "semi"),
        **COMPACT_PARQUET_OPTIONS,
    )
    return BUILDERS["dim_candidate"]({"candidate": new_candidates}).join(
        new_ids, "candidate_id"
    )


def append_sittings(extracts: Tables, log: AppendLog) -> None:
    """Append sessions missing from ``log`` to a standalone exam performance fact, in id order. No rows are rejected."""
    log.refresh()
    with scratch_scope():
        loaded_ids = log.batches().toDF("exam_session_id")
        pending = materialize(
            _get_session_ids(extracts, ["allocation"]).join(
                loaded_ids, "exam_session_id", "anti"
            )
        )
        sittings = fact_exam_performance(
            _filter_by_sessions(
                extracts, pending, ("allocation", "biometric_log", "score")
            )
        )
        batches = pending.toDF("batch").orderBy("batch")
        log.append(
            batches, {"sittings": sittings.withColumn("batch", F.col("session_id"))}
        )


def read_appended_sittings(log: AppendLog) -> DataFrame:
    """Read the exam performance fact written by ``append_sittings``."""
    return log.read("sittings", FACTS["fact_exam_performance"].ddl)


def compute_session_totals(sittings: DataFrame) -> DataFrame:
    """Compute control totals for the exam performance fact, one row per session."""
    return sittings.groupBy("session_id").agg(
        F.count("*").alias("sittings"),
        F.count_if(is_present()).alias("present"),
        F.count("total_score").alias("scored"),
        F.sum(F.col("total_score").cast("decimal(10,2)")).alias("score_sum"),
    )


def summarize_centers(star: Star) -> DataFrame:
    """Return each center's ``sittings`` and ``duties`` counts, risk score and two session-dependent components."""
    scores = risk_scores(star).select(
        "center_id", "score_anomaly_index", "attendance_index", COMPOSITE_SCORE_COL
    )
    facts = {
        "sittings": star["fact_exam_performance"],
        "duties": star["fact_invigilator_assignment"],
    }
    return with_event_counts(scores, "center_id", **facts).select(
        "center_id", *facts, *scores.columns[1:]
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the extracts into ``<output_dir>/warehouse``, and return the loaded and rejected row counts per table."""
    return count_table_rows(
        load_warehouse(
            Extracts(spark, data_dir), Workspace(spark, output_dir).store("warehouse")
        )
    )


def warehouse_append(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Append new sessions to ``<output_dir>/warehouse``, and return the control totals of all its sessions."""
    warehouse = Warehouse.current(
        spark, Workspace(spark, output_dir).store("warehouse").root
    )
    return compute_session_totals(
        append_sessions(Extracts(spark, data_dir), warehouse).table(
            "fact_exam_performance"
        )
    )


def build_event_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the center event feed into its three fact tables, write them, and return their union."""
    extracts = Extracts(spark, data_dir)

    def write_facts(run_dir: str) -> None:
        write_tasks = (
            partial(event_fact(name, extracts).write.parquet, f"{run_dir}/{name}")
            for name in EVENT_KINDS
        )
        run_concurrently(spark, *write_tasks)

    run_dir = (
        Workspace(spark, output_dir)
        .store("event_facts")
        .write_once(uuid.uuid4().hex, write_facts)
    )

    def read_fact(name: str) -> DataFrame:
        key_col, *other_cols = FACTS[name].columns
        df = spark.read.schema(FACTS[name].ddl).parquet(f"{run_dir}/{name}")
        return df.select(key_col, F.lit(name).alias("fact_table"), *other_cols)

    return union_all(read_fact(name) for name in EVENT_KINDS)
