"""Tests for report parameters and the CLI that passes them."""

import json
from pathlib import Path

import pytest

from feedops.cli import main
from feedops.plans.freshness import check_report
from feedops.plans.history import history_report, latest_status_by_type
from feedops.plans.listings import retention_list
from feedops.sources.folders import list_active_loads
from tests.awkward import START, make_poll_response, timestamp_at, write_tables
from tests.comparison import assert_rows


def test_in_progress_row_does_not_count_toward_limit(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        update_history=[
            (seq, None, "ada", "socrata", "success", timestamp_at(min(seq, 8)), None)
            for seq in range(10)
        ],
        progress=[
            ("Roll", "r", seq, "ada", timestamp_at(seq), "chunk", 1) for seq in range(2)
        ],
    )
    assert_rows(
        history_report(spark, tables_dir, limit=3).select("entry_no", "seq"),
        [(0, None), (1, 8), (2, 9), (3, 7)],
    )
    assert_rows(
        latest_status_by_type(spark, tables_dir, "socrata").select("seq"), [(8,)]
    )
    assert latest_status_by_type(spark, tables_dir, "sms").isEmpty()
    with pytest.raises(ValueError, match="negative"):
        history_report(spark, tables_dir, limit=-1)


def test_retention_keeps_requested_number_of_versions(spark, tmp_path, store):
    file_names = [
        "Crash_2024Dec.zip",
        "Crash_2024Nov.zip",
        "Crash_2024Sep.zip",
        "notes",
    ]
    tables_dir = write_tables(
        tmp_path,
        feeds=[("Crash", "ftp", ""), ("Bare", "ftp", "")],
        file_manifest=[
            ("Bare", "local", "notes", None, None),
            *(("Crash", "local", name, 1, None) for name in file_names),
        ],
    )
    removals_df = retention_list(spark, tables_dir, store, keep=2).select(
        "file_name", "reason", "kept_file"
    )
    assert_rows(
        removals_df,
        [
            (file_names[2], "superseded", file_names[0]),
            ("notes", "stray", file_names[0]),
        ],
    )
    retained_df = spark.read.parquet(*list_active_loads(spark, store)).select(
        "feed", "file_name"
    )
    assert_rows(
        retained_df,
        [("Bare", "notes"), ("Crash", file_names[0]), ("Crash", file_names[1])],
    )


def test_check_report_is_nested_by_family_and_feed(spark, tmp_path, store):
    tables_dir = write_tables(
        tmp_path,
        feeds=[("New", "socrata", ""), ("Down", "socrata", ""), ("Crash", "ftp", "")],
        feed_metadata=[
            (1, "New", START, 200, make_poll_response(START)),
            (2, "Down", START, 503, None),
        ],
        file_manifest=[("Crash", "local", "Crash_2024Dec.zip", 1, None)],
    )
    check_report(spark, tables_dir, store)
    documents = [
        json.loads(line)
        for path in Path(store).glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(documents, key=list) == [
        {
            "ftp": {
                "Crash": {
                    "local_file": "Crash_2024Dec.zip",
                    "server_file": None,
                    "update_needed": False,
                }
            }
        },
        {
            "socrata": {
                "New": {
                    "local_date": None,
                    "server_date": "2025-03-09T01:58:00",
                    "update_needed": True,
                },
                "Down": {"error": "no version from the server: http_error"},
            }
        },
    ]


def test_cli_runs_job_with_typed_options(spark, tmp_path, store):
    tables_dir = write_tables(
        tmp_path,
        heartbeats=[
            ("ada", timestamp_at(second), timestamp_at(second)) for second in (0, 2, 5)
        ],
    )
    main(
        ["run", "heartbeat_gaps", tables_dir, "--limit-s", "2.5", "--output", store],
        spark,
    )
    assert_rows(
        spark.read.parquet(store),
        [("ada", timestamp_at(2), timestamp_at(5), timestamp_at(4.5), 3.0)],
    )


def test_cli_runs_streaming_query(spark, frame, tmp_path, store, stored):
    polls_df = frame(
        "feed_metadata", [(1, "Roll", START, 200, make_poll_response(START))]
    )
    polls_df.write.parquet(str(tmp_path / "feed_metadata.parquet"))
    main(["follow", "new_versions", str(tmp_path), store, "--catch-up"], spark)
    assert_rows(stored("announcements"), [("Roll", START, 1)])


def test_cli_lists_obsolete_loads(spark, tables, store, capsys):
    for _ in range(3):
        retention_list(spark, tables(), store)
    main(["obsolete", store], spark)
    assert capsys.readouterr().out.split() == list_active_loads(spark, store, before=1)
