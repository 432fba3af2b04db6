"""Rows worked out by hand for ties, exact limits and daylight saving time. All input is made up for the tests."""

import hashlib
import json
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from feedops.cli import JOBS
from feedops.plans.downloads import approx_heavy_feeds
from feedops.plans.listings import candidate_month_probes
from tests.awkward import make_poll_response, timestamp_at, make_sidecar, write_tables
from tests.comparison import assert_rows

MB = 2**20


def march_datetime(day: int, time: str) -> datetime:
    return datetime.fromisoformat(f"2025-03-{day:02d}T{time}")


# Clocks in Los Angeles jump from 02:00 to 03:00 at the second of these versions.
V1, V2, V3, POLLED = (
    march_datetime(9, time) for time in ("09:59", "10:00", "10:02", "10:03")
)
STORED_VERSION = V1 + timedelta(seconds=0.5)
HANDOVER = timestamp_at(120.500001)
LAST_CHUNK = timestamp_at(121.500001)
LAST_BEAT = timestamp_at(120.000001)
NOV = "Crash_2024Nov.zip"
FEB = "Crash_2025Feb.zip"
FEB_UPPER = "Crash_2025FEB.zip"
JAN = "Marks_2025Jan.zip"
QUOTED_FLAG_JSON = '{"updated": "true"}'
SAVED_LOG_JSON = json.dumps(
    [
        {"type": "ftp", "status": status, "timestamp": timestamp_at(second).isoformat()}
        for second, status in [
            (0, "updating"),
            (1, "success"),
            (1, "failed"),
            (1, "updating"),
            (2, "updating"),
        ]
    ]
)

FLEET_TABLES = {
    "feeds": [
        ("Roll", "socrata", "https://Data.Example:8/x"),
        ("Idle", "socrata", ""),
        ("Crash", "ftp", ""),
    ]
    + [("Marks", "sms", "")],
    "feed_metadata": [
        (1, "Roll", V2, 200, make_poll_response(V1)),
        (2, "Roll", POLLED, 200, make_poll_response(V3)),
        (3, "Roll", POLLED, 399, make_poll_response(V2)),
    ],
    "feed_state": [(1, "Roll", V2, make_sidecar(STORED_VERSION))],
    "csv_snapshots": [("Roll", V2, V2, "")] * 2,
    "file_manifest": [
        *(
            ("Crash", "remote", name, size, None)
            for name, size in [(NOV, 10), (FEB, 10), (FEB_UPPER, None)]
        ),
        *(
            ("Crash", "local", name, size, None)
            for name, size in [(NOV, 10), (FEB, 4), (FEB, 4), ("notes", 1)]
        ),
    ],
    "archives": [
        ("Marks", JAN, V1, 200, "text/html", b"PK"),
        ("Marks", "Marks_2025Feb.zip", V1, 200, "TEXT/HTML", b"PK"),
        ("Marks", "Marks_2025Mar.zip", V1, 206, None, b"\n<HTML"),
    ],
    "update_history": [
        (1, "r1", "ada", "socrata", "updating", timestamp_at(0), None),
        (
            2,
            "r1",
            "ada",
            "socrata",
            "failed",
            timestamp_at(5),
            '{"error": "Slow\\nmore"}',
        ),
        (3, "r1", "ada", "socrata", "success", timestamp_at(5), '{"updated": true}'),
        (4, "r2", "ada", "socrata", "updating", timestamp_at(10), None),
        (5, "r2", "ada", "socrata", "failed", timestamp_at(9), '{"error": "Slow"}'),
        (6, "r2", "ada", "socrata", "failed", timestamp_at(9), '{"error": "Slow"}'),
        (7, "r3", "ada", "ftp", "updating", timestamp_at(20), None),
        (8, "r4", "ada", "ftp", "updating", timestamp_at(20), None),
        (9, "r5", "ada", "socrata", "no_update", timestamp_at(30), QUOTED_FLAG_JSON),
        (10, None, "ada", "sms", "Success", timestamp_at(30), None),
    ],
    "history_files": [(name, "ada", SAVED_LOG_JSON) for name in ("log", "copy")],
    "progress": [
        ("Roll", "r1", 0, "ada", timestamp_at(0), "start", 99),
        ("Roll", "r1", 1, "ada", timestamp_at(0.499999), "chunk", MB),
        ("Roll", "r1", 2, "ada", timestamp_at(0.5), "chunk", None),
        *[("Roll", "r1", 3, "ada", timestamp_at(60.5), "chunk", MB)] * 2,
        ("Roll", "r1", 4, "ada", HANDOVER, "finish", None),
        ("Roll", "r2", 0, "bo", HANDOVER, "chunk", MB),
        ("Roll", "r2", 1, "bo", LAST_CHUNK, "chunk", MB),
    ],
    "heartbeats": [
        ("bo", timestamp_at(100), timestamp_at(80)),
        ("bo", timestamp_at(101), timestamp_at(100)),
        ("bo", timestamp_at(121), timestamp_at(100)),
        ("bo", timestamp_at(122), None),
        ("bo", timestamp_at(141), LAST_BEAT),
    ],
}

RUNS = [
    ("r1", "socrata", True),
    ("r2", "socrata", False),
    ("r3", "ftp", False),
    ("r4", "ftp", False),
]
RUNS += [("r5", "socrata", False)]

EXPECTED_ROWS_BY_JOB = {
    "status_report": [
        ("ada", "socrata", timestamp_at(30), "no_update", QUOTED_FLAG_JSON),
        ("ada", "sms", timestamp_at(30), "Success", None),
        ("ada", "ftp", timestamp_at(20), "updating", None),
    ],
    "latest_status_by_type": [
        ("socrata", 9, "r5", "ada", "no_update", timestamp_at(30), QUOTED_FLAG_JSON),
        ("sms", 10, None, "ada", "Success", timestamp_at(30), None),
        ("ftp", 7, "r3", "ada", "updating", timestamp_at(20), None),
    ],
    "current_status": [
        ("bo", "download", "downloading", "Roll", LAST_CHUNK, 2.0, 2.0, None),
        (
            "ada",
            "socrata",
            "no_update",
            None,
            timestamp_at(30),
            None,
            None,
            QUOTED_FLAG_JSON,
        ),
    ],
    "step_durations": [
        (
            "ada",
            "r1",
            "socrata",
            timestamp_at(0),
            timestamp_at(5),
            "failed",
            5.0,
            "Slow\nmore",
        ),
        (
            "ada",
            "r2",
            "socrata",
            timestamp_at(10),
            timestamp_at(9),
            "failed",
            -1.0,
            "Slow",
        ),
        ("ada", "r3", "ftp", timestamp_at(20), None, "unfinished", None, None),
        ("ada", "r4", "ftp", timestamp_at(20), None, "unfinished", None, None),
        ("ada", "r5", "socrata", None, timestamp_at(30), "no_update", None, None),
    ],
    "run_results": [
        ("ada", f"r{number}", timestamp_at(second), False, False, False, outcome)
        for number, (second, outcome) in enumerate(
            [
                (0, "failed"),
                (9, "failed"),
                (20, "unfinished"),
                (20, "unfinished"),
                (30, "no_update"),
            ],
            1,
        )
    ],
    "any_updated_rollup": [
        *(
            ("step", "ada", run, family, flag, 1, int(flag))
            for run, family, flag in RUNS
        ),
        *(("run", "ada", run, None, flag, 1, int(flag)) for run, _, flag in RUNS),
        ("worker", "ada", None, None, True, 5, 1),
        ("all", None, None, None, True, 5, 1),
    ],
    "crash_recovery": [
        ("ada", "r3", timestamp_at(20), "r5", 2, 10.0),
        ("ada", "r4", timestamp_at(20), "r5", 1, 10.0),
    ],
    "failure_streaks": [
        (
            "ada",
            "socrata",
            2,
            timestamp_at(5),
            timestamp_at(9),
            2,
            "Slow",
            timestamp_at(30),
        )
    ],
    "failure_reasons": [("socrata", "Slow", 2, 1, timestamp_at(9), 1)],
    "daily_outcomes": [
        (date(2025, 3, 8), "socrata", 2, 0, 0, 2, 0, 1, 2.0),
        (date(2025, 3, 8), "ftp", 2, 0, 0, 0, 2, 1, None),
    ],
    "history_detail_fields": [
        (2, "error", "failed", "string", "Slow\nmore", None, None),
        (3, "updated", "success", "boolean", None, True, None),
        (5, "error", "failed", "string", "Slow", None, None),
        (6, "error", "failed", "string", "Slow", None, None),
        (9, "updated", "no_update", "string", "true", None, None),
    ],
    "saved_log_pairing": [
        ("ada", "ftp", timestamp_at(0), "abandoned", None, None),
        ("ada", "ftp", timestamp_at(1), "failed", timestamp_at(1), 0.0),
        ("ada", "ftp", timestamp_at(2), "open", None, None),
    ],
    "running_bytes": [
        ("Roll", "r1", 1, timestamp_at(0.499999), MB, 0.499999, 1.0, 1 / 0.499999),
        ("Roll", "r1", 2, timestamp_at(0.5), MB, 0.5, 1.0, 2.0),
        ("Roll", "r1", 3, timestamp_at(60.5), 2 * MB, 60.5, 2.0, 2 / 60.5),
        ("Roll", "r2", 0, HANDOVER, MB, 0.0, 1.0, 10.0),
        ("Roll", "r2", 1, LAST_CHUNK, 2 * MB, 1.0, 2.0, 2.0),
    ],
    "progress_samples": [
        ("Roll", "r1", 2, timestamp_at(0.5), 1.0, 2.0),
        ("Roll", "r1", 3, timestamp_at(60.5), 2.0, 2 / 60.5),
        ("Roll", "r2", 1, LAST_CHUNK, 2.0, 2.0),
    ],
    "download_stalls": [
        ("Roll", "r1", 4, timestamp_at(60.5), HANDOVER, 60.000001, "finish", 2 * MB)
    ],
    "download_concurrency": [
        (march_datetime(9, "01:00"), 1, 1, timestamp_at(0)),
        (march_datetime(9, "02:00"), 2, 1, march_datetime(9, "02:00")),
    ],
    "download_summary": [
        (
            "Roll",
            "r1",
            "ada",
            "socrata",
            timestamp_at(0),
            120.500001,
            3,
            2 * MB,
            2 / 120.500001,
            True,
            "failed",
        ),
        ("Roll", "r2", "bo", "socrata", HANDOVER, 1.0, 2, 2 * MB, 2.0, False, None),
    ],
    "host_traffic": [("data.example", date(2025, 3, 9), 4 * MB, 2, 1, 1.0)],
    "heartbeat_gaps": [
        ("bo", timestamp_at(100), LAST_BEAT, timestamp_at(120), 20.000001),
        ("bo", LAST_BEAT, None, timestamp_at(140.000001), 20.999999),
    ],
    "watchdog_verdicts": [
        ("bo", timestamp_at(121), "too_old", 21.0, True),
        ("bo", timestamp_at(122), "no_flag", None, False),
        ("bo", timestamp_at(141), "too_old", 20.999999, False),
    ],
    "worker_availability": [("bo", 3, 2, 1.0, 61.0, 60 / 61)],
    "downloads_hit_by_outage": [
        ("Roll", "r2", LAST_BEAT, "bo", LAST_CHUNK, 2 * MB, None)
    ],
    "poll_versions": [
        (1, "Roll", V2, V1, march_datetime(9, "01:59"), None),
        (2, "Roll", POLLED, V3, march_datetime(9, "03:02"), None),
        (3, "Roll", POLLED, V2, march_datetime(9, "03:00"), None),
    ],
    "freshness_replay": [
        (1, "Roll", V1, 1, STORED_VERSION, "ahead"),
        (2, "Roll", V3, 1, STORED_VERSION, "behind"),
        (3, "Roll", V2, 1, STORED_VERSION, "behind"),
    ],
    "refresh_lag": [
        ("Roll", V1, V2, V2, 60.0, "stored"),
        ("Roll", V2, POLLED, None, None, "pending"),
        ("Roll", V3, POLLED, None, None, "pending"),
    ],
    "publication_cadence": [("Roll", 3, V3, 90.0, 1, False)],
    "version_store_upsert": [("Roll", 1, V2, STORED_VERSION, "ok", STORED_VERSION)],
    "refresh_plan": [
        (
            "Roll",
            "socrata",
            "2025-03-09T09:59:00",
            "2025-03-09T10:00:00",
            True,
            "stale",
            None,
        ),
        ("Idle", "socrata", None, None, None, "remote_error", None),
        ("Crash", "ftp", FEB, FEB_UPPER, False, "current", True),
        ("Marks", "sms", None, JAN, True, "no_local", None),
    ],
    "check_report": [("socrata", 2, 1, 1, 0), ("sms", 1, 0, 1, 0), ("ftp", 1, 0, 0, 1)],
    "dataset_table": [
        (
            "Roll",
            "SOCRATA DATASETS",
            "Mar 9, 2025, 01:59 AM",
            "Mar 9, 2025, 03:00 AM",
            "Updating",
            2.0,
            2.0,
        ),
        ("Idle", "SOCRATA DATASETS", "Not Found", "Not Found", "Error", None, None),
        ("Crash", "FTP DATASETS", FEB, FEB_UPPER, "Updated", None, None),
        ("Marks", "SMS DATASETS", "Not Found", JAN, "Needs Update", None, None),
    ],
    "file_name_months": [
        *(
            ("Crash", side, NOV, "2024Nov", date(2024, 11, 1), "2024Nov", True)
            for side in ("remote", "local")
        ),
        *(
            ("Crash", side, FEB, "2025Feb", date(2025, 2, 1), "2025Feb", True)
            for side in ("remote", "local")
        ),
        ("Crash", "remote", FEB_UPPER, "2025FEB", date(2025, 2, 1), "2025Feb", True),
        ("Crash", "local", "notes", None, None, None, False),
    ],
    "newest_files": [
        ("Crash", "remote", FEB_UPPER, date(2025, 2, 1), None, 3, True),
        ("Crash", "local", FEB, date(2025, 2, 1), 4, 2, False),
    ],
    "missing_months": [
        ("Crash", month, date(2024, 11, 1), date(2025, 2, 1))
        for month in (date(2024, 12, 1), date(2025, 1, 1))
    ],
    "mirror_reconciliation": [
        ("Crash", NOV, 10, 10, "same_size", None),
        ("Crash", FEB, 10, 4, "cut_short", 6),
        ("Crash", FEB_UPPER, None, None, "remote_only", None),
        ("Crash", "notes", None, 1, "local_only", None),
    ],
    "payload_screening": [
        ("Marks", JAN, 2, True, True, False, "web_page"),
        ("Marks", "Marks_2025Feb.zip", 2, True, False, False, "accepted"),
        ("Marks", "Marks_2025Mar.zip", 6, False, False, True, "bad_status"),
    ],
    "catalogue_audit": [
        ("Roll", "socrata", 3, 1, 1, 0, 0, 2, "in_use"),
        ("Idle", "socrata", 0, 0, 0, 0, 0, 0, "unused"),
        ("Crash", "ftp", 0, 0, 0, 6, 0, 0, "in_use"),
        ("Marks", "sms", 0, 0, 0, 0, 3, 0, "in_use"),
    ],
    "socrata_refresh": [
        ("Roll", "updated", STORED_VERSION, V2, 0, hashlib.sha256().hexdigest()),
        ("Idle", "check_failed", None, None, None, None),
    ],
    "refresh_restart": [("Roll", STORED_VERSION, V2, 1, 0), ("Idle", None, None, 0, 0)],
    "refresh_backfill": [("Roll", date(2025, 3, 9), "updated", V2)],
    "ftp_refresh": [("Crash", FEB, FEB_UPPER, "no_update", FEB, None, 0)],
    "sms_refresh": [("Marks", None, JAN, "failed", None, None, 0)],
    "recent_updates": [
        (
            "ada",
            1,
            1,
            "ftp",
            "success",
            V2,
            march_datetime(9, "03:00"),
            None,
            None,
            None,
        ),
        (
            "ada",
            2,
            2,
            "ftp",
            "success",
            V2,
            march_datetime(9, "03:00"),
            None,
            None,
            None,
        ),
        (
            "ada",
            3,
            0,
            "ftp",
            "success",
            V1,
            march_datetime(9, "01:59"),
            None,
            None,
            None,
        ),
    ],
    "missed_nightly_runs": [
        (
            "ada",
            date(2025, 3, 8),
            march_datetime(9, "06:00"),
            march_datetime(8, "06:00"),
        ),
        (
            "ada",
            date(2025, 3, 10),
            march_datetime(11, "05:00"),
            march_datetime(10, "05:59:59.999999"),
        ),
    ],
    "slow_downloads": [("Roll", "r0", "ada", "socrata", 0.5, 4.0, 5)],
}

# The jobs that need other rows in one table.
INPUT_ROWS_BY_JOB = {
    "recent_updates": {
        "update_history": [
            (seq, None, "ada", "ftp", "success", ts, None)
            for seq, ts in enumerate([V1, V2, V2])
        ]
    },
    "missed_nightly_runs": {
        "update_history": [
            (1, None, "ada", "ftp", "updating", march_datetime(8, "06:00"), None),
            (2, None, "ada", "ftp", "updating", march_datetime(9, "07:00"), None),
            (
                3,
                None,
                "ada",
                "ftp",
                "updating",
                march_datetime(10, "05:59:59.999999"),
                None,
            ),
            (4, None, "ada", "ftp", "success", march_datetime(11, "06:00"), None),
        ]
    },
    "slow_downloads": {
        "progress": [
            ("Roll", f"r{number}", seq, "ada", timestamp_at(seq), kind, size)
            for number, size in enumerate([MB // 2, MB, 4 * MB, 4 * MB, 9 * MB])
            for seq, kind in enumerate(["chunk", "finish"])
        ]
    },
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    """Run all jobs side by side; one alone leaves most cores idle."""
    jobs = {job.__name__: job for job in JOBS}
    folder = tmp_path_factory.mktemp("boundaries")

    def run(name: str) -> list:
        return jobs[name](
            spark,
            write_tables(
                folder / name, **FLEET_TABLES | INPUT_ROWS_BY_JOB.get(name, {})
            ),
        ).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in EXPECTED_ROWS_BY_JOB}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_JOB)
def test_job_gives_the_rows_worked_out_by_hand(results, name):
    assert_rows(results[name].result(), EXPECTED_ROWS_BY_JOB[name])


def test_steps_of_thirty_days_repeat_and_skip_months(spark, tables):
    answers = [
        ("2024Dec", 200, b"PK"),
        ("2025JAN", 200, b"PK"),
        ("2025Feb", 200, b"PK"),
        ("2025Mar", 404, b"PK"),
    ]
    answers += [("2025Apr", 200, b"pk")]
    tables_dir = tables(
        feeds=[("Marks", "sms", "")],
        archives=[
            ("Marks", f"Marks_{month}.zip", V1, status, "text/html", body)
            for month, status, body in answers
        ],
    )
    expected = [
        ("Marks", date(2025, 1, 29), 5, 2, "Marks_2025Feb.zip"),
        ("Marks", date(2025, 1, 30), 3, 1, "Marks_2024Dec.zip"),
        ("Marks", date(2025, 1, 31), 4, 1, "Marks_2024Dec.zip"),
    ]
    assert_rows(
        candidate_month_probes(spark, tables_dir, date(2025, 1, 29), date(2025, 1, 31)),
        expected,
    )


def test_a_feed_is_heavy_from_exactly_half_a_percent_with_its_repeated_rows(
    spark, tables
):
    counts = {"Edge": 5, "Rare": 3, "Roll": 992}
    events = [
        (feed, "r", 0, "ada", timestamp_at(0), "start", None)
        for feed, rows in counts.items()
        for _ in range(rows)
    ]
    assert_rows(
        approx_heavy_feeds(spark, tables(progress=events)),
        [("Edge", 5, 1000), ("Roll", 992, 1000)],
    )
