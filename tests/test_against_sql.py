"""Compare each job that can be expressed in SQL with its reference query, run in DuckDB."""

import pytest

from feedops import cli
from feedops.plans import (
    archives_sql,
    downloads_sql,
    freshness_sql,
    history_sql,
    listings_sql,
    liveness_sql,
    refresh_sql,
)
from tests.awkward import write_tables
from tests.comparison import assert_matches_sql, assert_rows, run_sql

JOBS_BY_NAME = {job.__name__: job for job in cli.JOBS}
SQL_BY_JOB = {
    "any_updated_rollup": history_sql.ANY_UPDATED_ROLLUP,
    "approx_heavy_feeds": downloads_sql.SKEWED_FEEDS,
    "candidate_month_probes": listings_sql.CANDIDATE_MONTH_PROBES,
    "catalogue_audit": listings_sql.CATALOGUE_AUDIT,
    "check_report": freshness_sql.CHECK_REPORT,
    "crash_recovery": history_sql.CRASH_RECOVERY,
    "current_status": downloads_sql.CURRENT_STATUS,
    "daily_outcomes": history_sql.DAILY_OUTCOMES,
    "dataset_table": freshness_sql.DATASET_TABLE,
    "download_concurrency": downloads_sql.DOWNLOAD_CONCURRENCY,
    "download_stalls": downloads_sql.DOWNLOAD_STALLS,
    "download_summary": downloads_sql.DOWNLOAD_SUMMARY,
    "downloads_hit_by_outage": liveness_sql.DOWNLOADS_HIT_BY_OUTAGE,
    "failure_reasons": history_sql.FAILURE_REASONS,
    "failure_streaks": history_sql.FAILURE_STREAKS,
    "file_name_months": listings_sql.FILE_NAME_MONTHS,
    "freshness_replay": freshness_sql.FRESHNESS_REPLAY,
    "ftp_refresh": refresh_sql.FTP_REFRESH,
    "heartbeat_gaps": liveness_sql.HEARTBEAT_GAPS,
    "history_detail_fields": history_sql.HISTORY_DETAIL_FIELDS,
    "history_export": history_sql.HISTORY_EXPORT,
    "history_import": history_sql.HISTORY_IMPORT,
    "history_merge": history_sql.HISTORY_MERGE,
    "history_report": downloads_sql.HISTORY_REPORT,
    "host_traffic": downloads_sql.HOST_TRAFFIC,
    "latest_status_by_type": history_sql.LATEST_STATUS_BY_TYPE,
    "mirror_reconciliation": listings_sql.MIRROR_RECONCILIATION,
    "missed_nightly_runs": history_sql.MISSED_NIGHTLY_RUNS,
    "missing_months": listings_sql.MISSING_MONTHS,
    "newest_files": listings_sql.NEWEST_FILES,
    "payload_screening": archives_sql.PAYLOAD_SCREENING,
    "poll_versions": freshness_sql.POLL_VERSIONS,
    "progress_samples": downloads_sql.PROGRESS_SAMPLES,
    "publication_cadence": freshness_sql.PUBLICATION_CADENCE,
    "recent_updates": history_sql.RECENT_UPDATES,
    "refresh_and_recheck": refresh_sql.REFRESH_AND_RECHECK,
    "refresh_backfill": refresh_sql.REFRESH_BACKFILL,
    "refresh_lag": freshness_sql.REFRESH_LAG,
    "refresh_plan": freshness_sql.REFRESH_PLAN,
    "refresh_restart": refresh_sql.REFRESH_RESTART,
    "retention_list": listings_sql.RETENTION_LIST,
    "run_results": history_sql.RUN_RESULTS,
    "running_bytes": downloads_sql.RUNNING_BYTES,
    "saved_log_pairing": history_sql.SAVED_LOG_PAIRING,
    "slow_downloads": downloads_sql.SLOW_DOWNLOADS,
    "sms_refresh": refresh_sql.SMS_REFRESH,
    "socrata_refresh": refresh_sql.SOCRATA_REFRESH,
    "status_report": history_sql.STATUS_REPORT,
    "step_durations": history_sql.STEP_DURATIONS,
    "triggered_refresh": refresh_sql.TRIGGERED_REFRESH,
    "version_store_upsert": freshness_sql.VERSION_STORE_UPSERT,
    "watchdog_verdicts": liveness_sql.WATCHDOG_VERDICTS,
    "worker_availability": liveness_sql.WORKER_AVAILABILITY,
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(job_result, tables_dir, name):
    (columns, rows), (expected_columns, expected_rows) = job_result, run_sql(
        tables_dir, SQL_BY_JOB[name]
    )
    assert columns == expected_columns
    assert_rows(rows, expected_rows)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "crash_recovery",
        "current_status",
        "download_concurrency",
        "downloads_hit_by_outage",
        "failure_reasons",
        "failure_streaks",
        "freshness_replay",
        "progress_samples",
        "publication_cadence",
        "refresh_lag",
        "saved_log_pairing",
        "slow_downloads",
        "watchdog_verdicts",
    ],
)
def test_skew_handling_does_not_change_results(spark, awkward, name):
    assert_matches_sql(JOBS_BY_NAME[name](spark, awkward), awkward, SQL_BY_JOB[name])


@pytest.mark.parametrize(
    "name",
    ["any_updated_rollup", "check_report", "history_report", "triggered_refresh"],
)
def test_fixed_rows_are_returned_for_empty_input(spark, tmp_path, name):
    empty_tables_dir = write_tables(tmp_path)
    assert_matches_sql(
        JOBS_BY_NAME[name](spark, empty_tables_dir), empty_tables_dir, SQL_BY_JOB[name]
    )
