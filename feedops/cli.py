"""Command-line interface for batch jobs, streaming jobs, landing directory ingestion and maintenance."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from feedops.defaults import AVAILABLE_NOW_TRIGGER, ONE_SECOND_TRIGGER, SPARK_CONF
from feedops.plans import (
    accounts,
    archives,
    carriers,
    downloads,
    faults,
    forecasts,
    freshness,
    history,
    layout_drafts,
    layouts,
    listings,
    liveness,
    monitor,
    plain_files,
    refresh,
    saved_logs,
    snapshots,
)
from feedops.plans.ingest import ingest_landing, landed_files
from feedops.sources.folders import obsolete_loads, releasing_scratch
from feedops.streaming.deaths import confirmed_deaths, follow_confirmed_deaths
from feedops.streaming.downloads import (
    follow_active_downloads,
    follow_progress_samples,
    follow_status,
    follow_throughput,
)
from feedops.streaming.mirror import (
    follow_archives,
    follow_new_versions,
    follow_snapshots,
)
from feedops.streaming.workers import (
    follow_liveness,
    follow_open_steps,
    follow_silence,
    standing_deaths,
)

JOBS = [
    refresh.nightly_refresh,
    refresh.triggered_refresh,
    refresh.socrata_refresh,
    refresh.ftp_refresh,
    refresh.sms_refresh,
    refresh.refresh_backfill,
    refresh.refresh_restart,
    refresh.refresh_and_recheck,
    accounts.monitored_refresh,
    plain_files.adopt_mirror,
    plain_files.refresh_and_load,
    plain_files.mirror_export,
    freshness.refresh_plan,
    freshness.check_report,
    freshness.dataset_table,
    freshness.poll_versions,
    freshness.version_store_upsert,
    freshness.freshness_replay,
    freshness.refresh_lag,
    freshness.publication_cadence,
    listings.file_name_months,
    listings.newest_files,
    listings.candidate_month_probes,
    listings.retention_list,
    listings.mirror_reconciliation,
    listings.missing_months,
    listings.catalogue_audit,
    archives.payload_screening,
    archives.archive_members,
    archives.archive_extraction,
    archives.extracted_lines,
    archives.monthly_reports_load,
    archives.monthly_reports_upsert,
    layout_drafts.draft_layouts,
    layouts.layout_load,
    snapshots.snapshot_load,
    snapshots.snapshot_quarantine,
    snapshots.snapshot_header_drift,
    snapshots.snapshot_quality,
    snapshots.alias_feed_groups,
    carriers.snapshot_changes,
    carriers.carrier_record_history,
    carriers.unknown_carriers,
    carriers.approx_distinct_carriers,
    carriers.downstream_carrier_analysis,
    history.status_report,
    history.logged_status,
    history.latest_status_by_type,
    history.history_report,
    history.recent_updates,
    history.current_status,
    history.history_detail_fields,
    history.step_durations,
    history.run_results,
    history.any_updated_rollup,
    history.daily_outcomes,
    history.failure_streaks,
    history.failure_reasons,
    history.crash_recovery,
    history.missed_nightly_runs,
    saved_logs.history_import,
    saved_logs.history_merge,
    saved_logs.history_export,
    saved_logs.saved_log_pairing,
    downloads.running_bytes,
    downloads.progress_samples,
    downloads.download_summary,
    downloads.download_stalls,
    downloads.slow_downloads,
    downloads.download_concurrency,
    downloads.host_traffic,
    downloads.approx_speed_quantiles,
    downloads.approx_heavy_feeds,
    liveness.heartbeat_gaps,
    liveness.worker_availability,
    liveness.watchdog_verdicts,
    liveness.downloads_hit_by_outage,
    forecasts.new_version_forecast,
    forecasts.step_failure_risk,
    forecasts.download_time_model,
]

# Reports that only read the store written by another job.
VIEWS = [
    monitor.run_pulse,
    faults.open_faults,
    accounts.run_outcomes,
    accounts.feed_accounts,
    accounts.retry_report,
    layouts.feed_table,
    layouts.loaded_cells,
    archives.rejected_lines,
    landed_files,
    standing_deaths,
    confirmed_deaths,
]

STREAMS = [
    follow_new_versions,
    follow_snapshots,
    follow_archives,
    follow_active_downloads,
    follow_progress_samples,
    follow_throughput,
    follow_status,
    follow_open_steps,
    follow_liveness,
    follow_confirmed_deaths,
    follow_silence,
]

_OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedops", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    jobs = commands.add_parser("run", help="Run a batch job or report.").add_subparsers(
        required=True, metavar="JOB"
    )
    for job in JOBS + VIEWS:
        job_parser = _add_command(jobs.add_parser, job.__name__, job)
        job_parser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it the first rows are shown",
        )
    streams = commands.add_parser("follow", help="Follow a stream.").add_subparsers(
        required=True, metavar="JOB"
    )
    for stream in STREAMS:
        stream_parser = _add_command(
            streams.add_parser, stream.__name__.removeprefix("follow_"), stream
        )
        stream_parser.add_argument(
            "--catch-up",
            action="store_true",
            help="work off what has arrived, then stop",
        )
    _add_command(commands.add_parser, "ingest", ingest_landing)
    _add_command(commands.add_parser, "compact", refresh.compact_mirror)
    _add_command(commands.add_parser, "obsolete", obsolete_loads)
    _add_command(commands.add_parser, "obsolete-payloads", refresh.obsolete_payloads)

    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    function = options.pop("function")
    spark = (
        spark
        or SparkSession.builder.appName("feedops").config(map=SPARK_CONF).getOrCreate()
    )
    with releasing_scratch(spark):
        _execute_command(spark, command, function, options)


def _execute_command(
    spark: SparkSession, command: str, function: Callable, options: dict
) -> None:
    if command == "run":
        output_path = options.pop("output")
        result = function(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=False)
    elif command == "follow":
        trigger = (
            AVAILABLE_NOW_TRIGGER if options.pop("catch_up") else ONE_SECOND_TRIGGER
        )
        function(spark, trigger=trigger, **options).awaitTermination()
    elif command == "ingest":
        group_cols = ["section", "change", "status"]
        function(spark, **options).groupBy(*group_cols).count().orderBy(
            *group_cols
        ).show(200)
    elif command == "obsolete":
        for folder in function(spark, **options):
            print(folder)
    elif command == "obsolete-payloads":
        for file in function(spark, **options).toLocalIterator():
            print(file.path)
    else:
        function(spark, **options)


def _add_command(
    add_parser: Callable, name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand built from the function's signature. Parameters with defaults become optional flags."""
    subparser = add_parser(
        name, help=function.__doc__.splitlines()[0], description=function.__doc__
    )
    subparser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name in ("spark", "trigger", "clock"):
            continue
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), action="store_true"
            )
        else:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_OPTION_PARSERS.get(parameter.annotation, str),
                default=(
                    datetime.now(UTC).date()
                    if parameter.name == "check_date"
                    else parameter.default
                ),
                help="default: %(default)s",
            )
    return subparser
