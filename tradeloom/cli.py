"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tradeloom.catalog import PACKAGES, discover_queries
from tradeloom.plans import jobs
from tradeloom.quality.checks import NOT_NULL, run_all_checks
from tradeloom.quality.marts import summarize_country_mappings, diff_country_mappings
from tradeloom.session import build_session, materialize, scratch_scope
from tradeloom.sources.database import JDBC_CONFIG_PREFIX, Database
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.tables import stream_table
from tradeloom.storage.audit import Run
from tradeloom.storage.warehouse import Warehouse
from tradeloom.streaming import marts, monitoring, rates, trade
from tradeloom.streaming.runner import run_available_now

logger = logging.getLogger(__name__)

# Batch jobs that read from a landing zone.
JOBS = {
    "daily-ingest": jobs.daily_ingest,
    "indicator-ingest": jobs.indicator_ingest,
    "dictionary-ingest": jobs.dictionary_ingest,
    "model-refresh": jobs.model_refresh,
    "model-update": jobs.model_update,
    "landing-to-marts": jobs.landing_to_marts,
    "log-run-results": jobs.run_results_ingest,
}

# Maps each stream name to its source tables and streaming job.
STREAMS = {
    "rates": (["rate_payloads"], rates.ingest_payloads),
    "rate-medians": (["fx_daily"], rates.track_monthly_medians),
    "workbooks": (["workbooks"], trade.ingest_workbooks),
    "country-flows": (["trade_raw"], trade.track_country_flows),
    "marts": (["rate_payloads", "workbooks"], marts.track_marts),
    "model-totals": (["run_results"], monitoring.track_model_totals),
    "hourly-health": (["etl_log"], monitoring.track_hourly_health),
    "repairs": (["etl_log"], monitoring.track_repairs),
}


def _start_run(spark: SparkSession, arguments: argparse.Namespace) -> Run:
    warehouse = Warehouse(spark, arguments.warehouse)
    retry_policy = {
        "retries": arguments.retries,
        "retry_delay_seconds": arguments.retry_delay,
    }
    if arguments.run_id:
        run = Run.resume(
            warehouse, arguments.run_date, arguments.run_id, **retry_policy
        )
    else:
        run = Run(warehouse, arguments.run_date, **retry_policy)
    logger.info("run id: %s", run.run_id)
    return run


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    options = {"year": arguments.year} if "year" in arguments else {}
    arguments.job(
        _start_run(spark, arguments), LandingZone(spark, arguments.landing), **options
    )
    return 0


def _update_list(spark: SparkSession, arguments: argparse.Namespace) -> int:
    run = _start_run(spark, arguments)
    with scratch_scope(spark):
        before_df = materialize(summarize_country_mappings(run.warehouse.read))
        jobs.list_update(run, arguments.list)
        diff_country_mappings(
            before_df, summarize_country_mappings(run.warehouse.read)
        ).orderBy("label", "year").show(100, False)
    return 0


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(
            f"name the database in the Spark setting {JDBC_CONFIG_PREFIX}url"
        )
    jobs.publish(_start_run(spark, arguments), database, arguments.whole)
    return 0


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    source_names, job = STREAMS[arguments.name]
    sources = [stream_table(spark, arguments.landing, name) for name in source_names]
    writer = job(*sources, Warehouse(spark, arguments.warehouse))
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)
    return 0


def _run_checks(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.require(*NOT_NULL)
    results = run_all_checks(warehouse.read).collect()
    failed_checks = [check for check in results if check.failures]
    for check in failed_checks:
        print(
            f"{check.check_name} {check.table_name}.{check.column_name}: {check.failures} failures"
        )
    print(f"{len(results) - len(failed_checks)} of {len(results)} data tests passed")
    return 1 if failed_checks else 0


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result_df = arguments.query(spark, arguments.tables)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()
    return 0


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    landing_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    landing_parser.add_argument(
        "--landing", required=True, help="folder of the deliveries"
    )
    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--run-date", required=True, type=dt.date.fromisoformat, help="YYYY-MM-DD"
    )
    run_parser.add_argument(
        "--run-id",
        help="name of the run; steps that succeeded under it on that date are skipped",
    )
    run_parser.add_argument(
        "--retries",
        type=int,
        default=1,
        help="further attempts at a failed step (default 1)",
    )
    run_parser.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a retry (default 300)",
    )

    parser = argparse.ArgumentParser(
        prog="tradeloom", description="Foreign-trade and macro-indicator jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, parents=[landing_parser, run_parser], help=_get_docstring_summary(job)
        )
        if job is jobs.indicator_ingest:
            subparser.add_argument(
                "--year", type=int, help="default: the year before the run date's"
            )
        subparser.set_defaults(handler=_run_job, job=job)

    list_update_parser = subparsers.add_parser(
        "list-update",
        parents=[warehouse_parser, run_parser],
        help=_get_docstring_summary(jobs.list_update),
    )
    list_update_parser.add_argument(
        "--list",
        required=True,
        help="the edited spelling list, a file or a folder of files",
    )
    list_update_parser.set_defaults(handler=_update_list)

    publish_parser = subparsers.add_parser(
        "publish",
        parents=[warehouse_parser, run_parser],
        help=_get_docstring_summary(jobs.publish),
    )
    publish_parser.add_argument(
        "--whole",
        action="store_true",
        help="send all days and years, not only the changed ones",
    )
    publish_parser.set_defaults(handler=_publish)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[landing_parser],
        help="Process the files that landed since the last call.",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep running, and look for new files at this interval, such as '5 minutes'",
    )
    stream_parser.set_defaults(handler=_run_stream)

    check_parser = subparsers.add_parser(
        "check",
        parents=[warehouse_parser],
        help="Run the data tests; exit with 1 if any fails.",
    )
    check_parser.set_defaults(handler=_run_checks)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query; 'query --help' lists them."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in discover_queries(*PACKAGES).items():
        subparser = query_subparsers.add_parser(
            name, help=_get_docstring_summary(function)
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of input tables, or a warehouse"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: show the first rows",
        )
        subparser.set_defaults(handler=_run_query, query=function)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    return arguments.handler(build_session(), arguments)
