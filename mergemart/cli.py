"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mergemart.analytics import headline
from mergemart.analytics.cycle_time import cycle_time_by_week
from mergemart.analytics.people import activity_by_verdict
from mergemart.analytics.review_coverage import first_response_times
from mergemart.analytics.summaries import quarterly_scorecard, repository_summary
from mergemart.cleaning.pull_requests import clean_pull_requests
from mergemart.cleaning.tables import rebuild_clean_tables
from mergemart.plans.full_load import full_reload, reload_by_repository_id
from mergemart.plans.graphql_sweep import load_graphql_sweeps, build_sweep_report
from mergemart.plans.incremental_load import backfill
from mergemart.plans.payload_load import load_from_staging, load_payloads
from mergemart.plans.upkeep import compact
from mergemart.quality.constraints import count_constraint_violations
from mergemart.quality.reconciliation import reconcile_facts
from mergemart.quality.validation import VALIDATION_MODES, ValidationError
from mergemart.session import build_session
from mergemart.sources import landing as landed
from mergemart.sources.landing import Landing
from mergemart.sources.store import ConcurrentWriteError, MissingTablesError, Store
from mergemart.sources.tables import SchemaError
from mergemart.staging.loads import PAYLOAD_INPUTS, stage_new_payloads
from mergemart.staging.retention import purge_history
from mergemart.streaming.payloads import land_payloads
from mergemart.streaming.pull_requests import (
    keep_daily_metrics_current,
    keep_pull_requests_live,
)
from mergemart.streaming.review_activity import keep_review_activity_current
from mergemart.streaming.review_watch import watch_first_reviews
from mergemart.warehouse.daily_metrics import load_file_counts
from mergemart.warehouse.dates import create_warehouse
from mergemart.warehouse.file_snapshots import load_file_snapshots
from mergemart.warehouse.merge_methods import MERGE_METHODS, fill_merge_methods
from mergemart.warehouse.renames import with_stable_repo_names
from mergemart.warehouse.repositories import (
    KEYED_BY_ID,
    KeyedByIdError,
    enrich_repositories,
)
from mergemart.warehouse.star import StoredStarSchema
from mergemart.warehouse.tables import FILE_SNAPSHOTS, STAR_TABLES
from mergemart.warehouse.users import enrich_users
from mergemart.warehouse.views import create_views

QUERY_PACKAGES = (
    "plans",
    "staging",
    "cleaning",
    "warehouse",
    "quality",
    "analytics",
    "learning",
    "streaming",
)

REPORTS = {
    "repositories": repository_summary,
    "cycle-time": cycle_time_by_week,
    "responsiveness": first_response_times,
    "activity": activity_by_verdict,
    "scorecard": quarterly_scorecard,
    "merges": headline.weekly_merges,
    "coverage": headline.coverage_of_merges,
}
REPORT_FILTERS = {"repositories": "organisation", "activity": None, "scorecard": None}
STREAMS = {
    "payloads": (land_payloads, landed.PR_PAYLOADS, landed.REVIEW_PAYLOADS),
    "pull-requests": (keep_pull_requests_live, landed.RAW_PULL_REQUESTS),
    "daily-metrics": (keep_daily_metrics_current, landed.RAW_PULL_REQUESTS),
    "review-activity": (keep_review_activity_current, landed.RAW_REVIEWS),
    "review-watch": (watch_first_reviews, landed.RAW_PULL_REQUESTS, landed.RAW_REVIEWS),
}

_EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    KeyedByIdError,
    MissingTablesError,
    SchemaError,
    ValidationError,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"mergemart.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mergemart").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    job = options.pop("job")
    output_path = options.pop("output", None)
    display_limit = options.pop("show", None)
    if "landing" in options:
        options["landing"] = Landing(spark, options["landing"], options.pop("format"))
    if "store" in options:
        options["store"] = Store(spark, options["store"])
    try:
        result = job(**options)
        if output_path:
            result.write.parquet(output_path)
        elif isinstance(result, DataFrame):
            _sort_for_display(result, job).show(display_limit, truncate=60)
    except _EXPECTED_ERRORS as error:
        print(f"mergemart: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _enrich(store: Store, landing: Landing) -> None:
    store.require(*STAR_TABLES)
    store.together(
        lambda: enrich_repositories(store, landing.read(landed.REPO_METADATA)),
        lambda: enrich_users(store, landing.read(landed.USER_PROFILES)),
    )


def _load_files(store: Store, landing: Landing) -> None:
    with store.transaction():
        store.require(*STAR_TABLES)
        load_file_snapshots(
            store, landing.read(landed.REPO_FILES), landing.read(landed.REPO_TRACKING)
        )
        load_file_counts(
            store, _resolve_repo_names(store, landing, store.read(FILE_SNAPSHOTS))
        )


def _fill_merge_methods(store: Store, landing: Landing, default: str | None) -> None:
    store.require(*STAR_TABLES)
    fill_merge_methods(
        store,
        clean_pull_requests(
            _resolve_repo_names(store, landing, landing.pull_requests())
        ),
        default,
    )


def _resolve_repo_names(store: Store, landing: Landing, df: DataFrame) -> DataFrame:
    """Map the repository names in ``df`` to the names this warehouse uses as lookup keys."""
    return (
        with_stable_repo_names(df, landing.read(landed.REPO_METADATA))
        if store.get_property(KEYED_BY_ID)
        else df
    )


def _nightly_payloads(
    store: Store, landing: Landing, run_id: str, streamed: bool, purge: bool
) -> None:
    stage_new_payloads(
        store,
        landing,
        run_id,
        sources=[landed.PR_DETAILS] if streamed else PAYLOAD_INPUTS,
    )
    load_from_staging(store)
    if purge:
        purge_history(store)
        store.release_replaced()


def _sweep(store: Store, landing: Landing) -> DataFrame:
    load_graphql_sweeps(store, landing)
    return build_sweep_report(store)


def _reconcile(store: Store, reloaded: str) -> DataFrame:
    return reconcile_facts(store, Store(store.spark, reloaded))


def _replay(store: Store, landing: Landing, as_of: datetime) -> None:
    rebuild_clean_tables(store, landing.pull_requests(), landing.reviews(), as_of)


def _stream(
    store: Store,
    landing: Landing,
    name: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    start_query, *sources = STREAMS[name]
    start_query(
        store,
        *[landing.read_stream(source, files_per_batch) for source in sources],
        every,
    ).awaitTermination()


def _list_unused(store: Store) -> None:
    for folder in store.unused_folders():
        print(folder)


def _check(store: Store) -> DataFrame:
    store.require(*STAR_TABLES)
    return count_constraint_violations(store).filter("violating_rows > 0")


def _report(store: Store, name: str, **only: str | None) -> DataFrame:
    store.require(*STAR_TABLES)
    if name == "test-files":
        return headline.read_test_file_trend(store, **only)
    if name == "kpis":
        create_views(store)
        return headline.compute_weekly_kpis(store.spark, **only)
    return REPORTS[name](StoredStarSchema(store), **only)


def _sql(store: Store, statement: str) -> DataFrame:
    store.require(*STAR_TABLES)
    create_views(store)
    return store.spark.sql(statement)


def _query(landing: Landing, name: str) -> DataFrame:
    return discover_queries()[name](landing.spark, landing.folder)


def _sort_for_display(result: DataFrame, job: Callable) -> DataFrame:
    """Sort by all columns, since reports are unsorted with key columns first. SQL results keep their order."""
    return result if job is _sql else result.orderBy(*result.columns)


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mergemart", description="Pull-request and code-review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    landing_args, store_args, validation_args, resume_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    landing_args.add_argument("landing", help="folder of landed tables")
    landing_args.add_argument(
        "--format", choices=("parquet", "orc", "json"), default="parquet"
    )
    store_args.add_argument("store", help="warehouse folder")
    validation_args.add_argument(
        "--validation", choices=VALIDATION_MODES, default="report"
    )
    resume_args.add_argument(
        "--run-id", required=True, help="give the same id again to resume from staging"
    )
    output_args.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to print"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    def add_command(
        name: str, job: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command(
        "init",
        create_warehouse,
        "create the warehouse tables and the calendar",
        store_args,
    )
    add_command(
        "reload",
        full_reload,
        "rebuild the star schema from all raw records",
        landing_args,
        store_args,
        validation_args,
    )
    add_command(
        "reload-by-id",
        reload_by_repository_id,
        "rebuild it with renamed repositories as one",
        landing_args,
        store_args,
    )
    nightly = add_command(
        "nightly",
        backfill,
        "load the raw records that landed since the last run",
        landing_args,
        store_args,
    )
    nightly.add_argument(
        "--runs",
        dest="run_count",
        type=int,
        default=1,
        help="catch up in this many steps",
    )
    payloads = add_command(
        "nightly-payloads",
        _nightly_payloads,
        "the same for JSON responses",
        landing_args,
        store_args,
        resume_args,
    )
    payloads.add_argument(
        "--streamed",
        action="store_true",
        help="the payloads stream stages all but the details",
    )
    payloads.add_argument(
        "--purge",
        action="store_true",
        help="then purge staging and free what this run wrote",
    )
    summary = "load new JSON responses through the clean tables"
    add_command(
        "load-payloads",
        load_payloads,
        summary,
        landing_args,
        store_args,
        resume_args,
        validation_args,
    )
    add_command(
        "sweep",
        _sweep,
        "load GraphQL pages and report on their repositories",
        landing_args,
        store_args,
        output_args,
    )
    merge_methods = add_command(
        "merge-methods",
        _fill_merge_methods,
        "infer how merged PRs were merged",
        landing_args,
        store_args,
    )
    merge_methods.add_argument(
        "--default",
        choices=MERGE_METHODS,
        help="assume this where there is no evidence",
    )
    add_command(
        "enrich",
        _enrich,
        "fill the dimensions from descriptions and profiles",
        landing_args,
        store_args,
    )
    add_command(
        "load-files",
        _load_files,
        "load daily test-file counts",
        landing_args,
        store_args,
    )
    replay = add_command(
        "replay",
        _replay,
        "rebuild the clean tables as they stood at a past time",
        landing_args,
        store_args,
    )
    replay.add_argument("--as-of", type=_instant, required=True)
    add_command(
        "purge",
        purge_history,
        "drop staged records that are loaded and superseded",
        store_args,
    )
    add_command(
        "compact",
        compact,
        "fold the changes of past loads into their tables",
        store_args,
    )
    add_command(
        "unused",
        _list_unused,
        "list the data folders that no table needs any more",
        store_args,
    )
    stream = add_command(
        "stream",
        _stream,
        "keep a table current as files land",
        landing_args,
        store_args,
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    add_command(
        "check",
        _check,
        "list the constraints that stored rows break",
        store_args,
        output_args,
    )
    reports = add_command(
        "report", _report, "run a report on the warehouse", store_args
    )
    report_subparsers = reports.add_subparsers(required=True, dest="name")
    for name in (*REPORTS, "test-files", "kpis"):
        report = report_subparsers.add_parser(name, parents=[output_args])
        if filter_name := REPORT_FILTERS.get(name, "repository"):
            report.add_argument(f"--{filter_name}", help="report on this one only")
    reconcile = add_command(
        "reconcile",
        _reconcile,
        "list the facts that a reload would change",
        store_args,
        output_args,
    )
    reconcile.add_argument(
        "reloaded", help="a second warehouse folder, reloaded from the same records"
    )
    add_command(
        "sql",
        _sql,
        "run SQL on the warehouse's tables and views",
        store_args,
        output_args,
    ).add_argument("statement")
    query = add_command(
        "query", _query, "run a ready-made query on landed Parquet tables", output_args
    )
    query.add_argument("landing", help="folder of landed tables")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.set_defaults(format="parquet")
    return parser
