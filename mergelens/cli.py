"""Command-line interface with one subcommand per job. Each prints the first rows of its reports."""

from __future__ import annotations

import logging
import time
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from mergelens.jobs import extract, feed, incremental, marts, panels, refresh, stage
from mergelens.operators import snapshots, versions
from mergelens.operators.dashboard import DEFAULT_CAP_HOURS
from mergelens.plans.catalogue import discover_queries
from mergelens.session import build_session
from mergelens.sources import api, inputs
from mergelens.sources.landing import LandingZone
from mergelens.streaming.catalogue import STREAMING_JOBS
from mergelens.streaming.runner import await_all

Reports = dict[str, DataFrame]


def _load_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.repository:
        registry = inputs.create_registry(spark, args.repository)
    else:
        registry = inputs.read_with_schema(spark, args.registry, "repo_registry")
    if args.registry_changes:
        return versions.current_registry(
            registry,
            inputs.read_with_schema(spark, args.registry_changes, "registry_changes"),
        )
    return registry


def _load_responses(
    spark: SparkSession, args: Namespace, repositories: DataFrame
) -> DataFrame:
    if args.responses:
        return inputs.read_with_schema(spark, args.responses, "api_pages")
    return api.fetch_responses(
        repositories,
        args.run_no,
        args.pages,
        pacing=api.RateLimitPolicy(args.connections),
    )


def _report_failed_requests(spark: SparkSession, args: Namespace) -> Reports:
    return {
        "failed_requests": extract.failed_requests(spark, args.landing).orderBy(
            "run_no", ascending=False
        )
    }


def _refresh(spark: SparkSession, args: Namespace) -> Reports:
    """Fetch, land, stage, model, export and report."""
    registry = _load_registry(spark, args)
    responses = (
        _load_responses(spark, args, registry) if args.start_at == "extract" else None
    )
    output_dirs = args.landing, args.warehouse, args.export
    return refresh.full_refresh(
        responses, registry, *output_dirs, args.pages, args.start_at
    )


def _extract(spark: SparkSession, args: Namespace) -> Reports:
    """Fetch the latest pages and overwrite the snapshots in the landing zone."""
    registry = _load_registry(spark, args)
    responses = _load_responses(spark, args, registry)
    saved_records = extract.extract_and_land(
        responses, registry, args.landing, args.pages
    )
    return {"saved_records": saved_records, **_report_failed_requests(spark, args)}


def _refresh_keep_last_good(spark: SparkSession, args: Namespace) -> Reports:
    """Fetch, land and stage, keeping the last good snapshot of any repository whose fetch fails."""
    registry = _load_registry(spark, args)
    responses = _load_responses(spark, args, registry)
    freshness = refresh.refresh_keep_last_good(
        responses, registry, args.landing, args.warehouse, args.pages
    )
    failed_fetches = refresh.failed_fetches(spark, args.warehouse)
    return {
        "snapshot_freshness": freshness,
        "failed_fetches": failed_fetches,
        **_report_failed_requests(spark, args),
    }


def _backfill(spark: SparkSession, args: Namespace) -> Reports:
    """Resume backfilling the landed snapshots from where the last run stopped."""
    registry = _load_registry(spark, args)
    responses = _load_responses(
        spark, args, extract.get_pending_backfills(registry, args.landing)
    )
    return {
        "saved_records": extract.resume_backfill(responses, registry, args.landing),
        **_report_failed_requests(spark, args),
    }


def _poll(spark: SparkSession, args: Namespace) -> Reports:
    """Fetch pull requests and append new and changed ones to the feed read by the update and stream commands."""
    registry = _load_registry(spark, args)
    return feed.extend_feed(
        _load_responses(spark, args, registry), registry, args.tables, args.pages
    )


def _parse(spark: SparkSession, args: Namespace) -> Reports:
    """Parse the landing zone into input tables for the query and seed commands."""
    return stage.parse_landed(_load_registry(spark, args), args.landing, args.tables)


def _stage(spark: SparkSession, args: Namespace) -> Reports:
    """Rebuild the staging table from the landing zone."""
    return {"staging_summary": stage.stage_landed(spark, args.landing, args.warehouse)}


def _stage_files(spark: SparkSession, args: Namespace) -> Reports:
    """Rebuild the staging table from a directory of JSON array files."""
    return stage.stage_snapshot_files(
        inputs.read_snapshot_files(spark, args.files), args.warehouse
    )


def _validate(spark: SparkSession, args: Namespace) -> Reports:
    """Validate the landing zone or a directory of JSON array files, and quarantine invalid data."""
    if args.landing:
        return {"verdicts": stage.validate_landed(spark, args.landing, args.quarantine)}
    files = inputs.read_snapshot_files(spark, args.files)
    return {"verdicts": stage.validate_snapshot_files(files, args.quarantine)}


def _profile(spark: SparkSession, args: Namespace) -> Reports:
    """List the fields and JSON types in the landing zone or in a directory of JSON array files."""
    if args.landing:
        files = snapshots.to_single_object_files(
            LandingZone(spark, args.landing).read()
        )
    else:
        files = inputs.read_snapshot_files(spark, args.files)
    return {"payload_field_profile": snapshots.payload_field_profile(files)}


def _model(spark: SparkSession, args: Namespace) -> Reports:
    """Rebuild the three marts from the staging table."""
    return {
        "mart_row_counts": marts.build_star_schema(
            _load_registry(spark, args), args.warehouse
        )
    }


def _export(spark: SparkSession, args: Namespace) -> Reports:
    """Export the marts as Snappy Parquet."""
    return {"export_sizes": marts.export_marts(spark, args.warehouse, args.export)}


def _report(spark: SparkSession, args: Namespace) -> Reports:
    """Compute the three reports from the marts."""
    return marts.run_reports(spark, args.warehouse)


def _inspect(spark: SparkSession, args: Namespace) -> Reports:
    """Show the stored marts."""
    return marts.read_stored_marts(spark, args.warehouse).tables()


def _dashboard(spark: SparkSession, args: Namespace) -> Reports:
    """Compute the dashboard metrics and panels from the export."""
    return panels.refresh_dashboard(
        spark, args.export, args.panels, args.select, args.cap_hours
    )


def _seed(spark: SparkSession, args: Namespace) -> Reports:
    """Initialize a warehouse for incremental loads with the update command."""
    raw = inputs.read_with_schema(spark, args.raw, "raw_pull_requests")
    return {
        "cycle_time_percentiles": incremental.seed_warehouse(
            raw, _load_registry(spark, args), args.warehouse
        )
    }


def _update(spark: SparkSession, args: Namespace) -> Reports:
    """Upsert polled pull request versions into a seeded warehouse."""
    updates = inputs.read_with_schema(spark, args.updates, "pr_updates")
    report = incremental.apply_updates(
        updates, _load_registry(spark, args), args.warehouse
    )
    return {"cycle_time_percentiles": report}


def _audit(spark: SparkSession, args: Namespace) -> Reports:
    """Reconcile a seeded warehouse's fact table against a directory of JSON array files."""
    return incremental.audit_fact(
        inputs.read_snapshot_files(spark, args.files), args.warehouse
    )


def _query(spark: SparkSession, args: Namespace) -> Reports:
    """Run a predefined query over a directory of input tables."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    return {args.name: result}


def _stream(spark: SparkSession, args: Namespace) -> Reports:
    """Start or resume a streaming job over a directory of input tables."""
    await_all(*STREAMING_JOBS[args.name](spark, args.tables, args.folder, args.every))
    return {}


def _parse_page_limit(text: str) -> int | None:
    if text == "all":
        return None
    if not text.isdigit() or int(text) < 1:
        raise ArgumentTypeError("give a positive number or 'all'")
    return int(text)


def _add_registry_args(parser: ArgumentParser) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--registry", metavar="PATH", help="Parquet table of the tracked repositories"
    )
    source_group.add_argument(
        "--repository", metavar="OWNER/NAME", nargs="+", help="or just their names"
    )
    parser.add_argument(
        "--registry-changes",
        metavar="PATH",
        help="Parquet table of later registrations",
    )
    return parser


def _add_snapshot_args(parser: ArgumentParser) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", metavar="PATH", help="the landing zone")
    source_group.add_argument(
        "--files", metavar="PATH", help="or a folder of JSON array files"
    )
    return parser


def _add_fetch_args(parser: ArgumentParser, pages: int | None) -> ArgumentParser:
    parser.add_argument(
        "--responses",
        metavar="PATH",
        help="recorded responses to use instead of the API",
    )
    parser.add_argument(
        "--pages",
        type=_parse_page_limit,
        default=pages,
        help="pages per repository, or 'all'",
    )
    parser.add_argument(
        "--connections", type=int, default=api.RateLimitPolicy().connections
    )
    epoch_minutes = int(time.time() // 60)
    parser.add_argument(
        "--run-no", type=int, default=epoch_minutes, help="must rise from run to run"
    )
    return _add_registry_args(parser)


def _add_job_args(
    parser: ArgumentParser, jobs: Mapping[str, Callable]
) -> ArgumentParser:
    parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of those listed below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(f"{name:31}{job.__doc__}" for name, job in jobs.items())
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="mergelens", description="Pull-request analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], Reports],
        *path_options: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in path_options:
            subparser.add_argument(f"--{option}", metavar="PATH", required=True)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to show per report",
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = _add_fetch_args(
        add_command("refresh", _refresh, "landing", "warehouse", "export"), pages=2
    )
    refresh_parser.add_argument("--start-at", choices=refresh.STAGES, default="extract")
    _add_fetch_args(add_command("extract", _extract, "landing"), pages=3)
    _add_fetch_args(
        add_command("keep-last-good", _refresh_keep_last_good, "landing", "warehouse"),
        pages=None,
    )
    _add_fetch_args(add_command("backfill", _backfill, "landing"), pages=None)
    _add_fetch_args(add_command("poll", _poll, "tables"), pages=2)
    _add_registry_args(add_command("parse", _parse, "landing", "tables"))
    add_command("stage", _stage, "landing", "warehouse")
    add_command("stage-files", _stage_files, "files", "warehouse")
    _add_snapshot_args(add_command("validate", _validate, "quarantine"))
    _add_snapshot_args(add_command("profile", _profile))
    _add_registry_args(add_command("model", _model, "warehouse"))
    add_command("export", _export, "warehouse", "export")
    add_command("report", _report, "warehouse")
    add_command("inspect", _inspect, "warehouse")
    dashboard_parser = add_command("dashboard", _dashboard, "export", "panels")
    dashboard_parser.add_argument(
        "--select", metavar="NAME", nargs="*", help="repositories to show; default all"
    )
    dashboard_parser.add_argument("--cap-hours", type=float, default=DEFAULT_CAP_HOURS)
    _add_registry_args(add_command("seed", _seed, "raw", "warehouse"))
    _add_registry_args(add_command("update", _update, "updates", "warehouse"))
    add_command("audit", _audit, "files", "warehouse")
    query_parser = _add_job_args(
        add_command("query", _query, "tables"), discover_queries()
    )
    query_parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder to write the result to, as Parquet",
    )
    stream_parser = _add_job_args(
        add_command("stream", _stream, "tables", "folder"), STREAMING_JOBS
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it the job ends",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mergelens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    for name, report in args.run(spark, args).items():
        print(name)
        report.show(args.show, truncate=False)
