"""Command-line interface. Run ``python -m hallwatch --help``, or pass this file to ``spark-submit``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from hallwatch import plans
from hallwatch.jobs import (
    audit_queue,
    conversion,
    exports,
    final_risk,
    model_suite,
    reporting,
    risk_history,
    statistics,
    warehouse,
)
from hallwatch.jobs.workspace import Workspace
from hallwatch.plans.star import open_star
from hallwatch.session import build_session
from hallwatch.sources.extracts import stream_extract
from hallwatch.sources.reports import sort_by_file_position, store_table
from hallwatch.streaming.biometrics import DeviceFailureMonitor
from hallwatch.streaming.complaints import CurrentComplaints, DailyComplaints
from hallwatch.streaming.scores import CenterScoreMonitor

UNDATED_JOBS = {
    "convert": conversion.convert_export,
    "load": warehouse.warehouse_load,
    "append": warehouse.warehouse_append,
    "backfill": risk_history.risk_history_backfill,
    "movements": risk_history.latest_risk_movement,
    "export": exports.ranked_report_export,
    "dashboard": reporting.risk_dashboard,
}
DATED_JOBS = {
    "audit": audit_queue.audit_queue,
    "snapshot": risk_history.monthly_integrity_report,
    "statistics": statistics.statistics_report,
    "models": model_suite.ml_suite,
    "publish": final_risk.final_risk_publish,
}
MONITORS = {"complaints": CurrentComplaints, "devices": DeviceFailureMonitor}
CENTER_MONITORS = {"daily-complaints": DailyComplaints, "scores": CenterScoreMonitor}

_DATA_HELP = "a folder of extracts, or a loaded warehouse"
_TIMESTAMP_HELP = (
    "the timestamp that names the run; the same one resumes it after a stop"
)
_OUTPUT_HELP = "the folder in which all jobs keep their results"


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the report functions in ``hallwatch.plans`` by signature and return them keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(plans.__path__))
    return {
        name: function
        for module in module_names
        for name, function in inspect.getmembers(
            import_module(f"{plans.__name__}.{module}"), inspect.isfunction
        )
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _job(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    job_kwargs = {"at": options.at} if "at" in options else {}
    return job(spark, options.data_dir, options.output_dir, **job_kwargs)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reporting.publish_views(spark, open_star(spark, options.data_dir))
    if options.results:
        reporting.publish_results(Workspace(spark, options.results))
    return spark.sql(options.statement)


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Workspace(spark, options.output_dir).store(options.monitor)
    if options.monitor in MONITORS:
        monitor = MONITORS[options.monitor](store)
    else:
        monitor = CENTER_MONITORS[options.monitor](
            store, open_star(spark, options.data_dir)
        )
    stream = stream_extract(
        spark, options.inbox, monitor.extract, options.files_per_batch
    )
    monitor.follow(stream, options.every).awaitTermination()
    return monitor.current()


def _add_job_commands(subparsers) -> None:
    for name, job in {**DATED_JOBS, **UNDATED_JOBS}.items():
        command = subparsers.add_parser(name, help=_get_doc_summary(job))
        command.add_argument("data_dir", help=_DATA_HELP)
        command.add_argument("output_dir", help=_OUTPUT_HELP)
        if name in DATED_JOBS:
            command.add_argument(
                "--at", type=datetime.fromisoformat, required=True, help=_TIMESTAMP_HELP
            )
        command.set_defaults(run=partial(_job, job))


def _add_report_commands(subparsers) -> None:
    reports_by_name = dict(sorted(reports().items()))
    command = subparsers.add_parser(
        "report",
        help="Run one report or model.",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {_get_doc_summary(function)}"
            for name, function in reports_by_name.items()
        ),
    )
    command.add_argument("name", choices=reports_by_name, metavar="name")
    command.add_argument("data_dir", help=_DATA_HELP)
    command.set_defaults(
        run=lambda spark, options: reports_by_name[options.name](
            spark, options.data_dir
        )
    )

    command = subparsers.add_parser(
        "sql", help="Run a SQL statement on the warehouse tables and reporting views."
    )
    command.add_argument("data_dir", help=_DATA_HELP)
    command.add_argument("statement")
    command.add_argument(
        "--results",
        help="an output folder whose risk history and final scores to query as well",
    )
    command.set_defaults(run=_sql)


def _add_monitor_commands(subparsers) -> None:
    follow_parser = subparsers.add_parser(
        "follow", help="Keep stored figures current as Parquet files arrive."
    )
    monitor_subparsers = follow_parser.add_subparsers(required=True, dest="monitor")
    for name, monitor in {**MONITORS, **CENTER_MONITORS}.items():
        command = monitor_subparsers.add_parser(name, help=_get_doc_summary(monitor))
        command.add_argument(
            "inbox", help=f"the folder in which {monitor.extract} files arrive"
        )
        if name in CENTER_MONITORS:
            command.add_argument("data_dir", help=_DATA_HELP)
        command.add_argument("output_dir", help=_OUTPUT_HELP)
        command.add_argument(
            "--every",
            help='keep running, at intervals such as "1 minute", instead of catching up',
        )
        command.add_argument("--files-per-batch", type=int)
        command.set_defaults(run=_follow)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hallwatch", description="Decide which test centers to audit first."
    )
    parser.add_argument(
        "--save",
        help="also write the result to this new folder, as CSV if it ends in .csv",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_job_commands(subparsers)
    _add_report_commands(subparsers)
    _add_monitor_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed, and print the first rows of the result."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hallwatch").setLevel(logging.INFO)
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if options.save:
        result = sort_by_file_position(store_table(result, options.save))
    result.show(options.rows, truncate=False)


if __name__ == "__main__":
    main()
