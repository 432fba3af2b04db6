"""Incremental loads stay correct under out-of-order batches, replays and failures.

The malformed records and files in this module are synthetic test data.
"""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, lit, pmod

from feedops.plans.archives import (
    BLOCK_SCHEMA,
    archive_extraction,
    extracted_lines,
    monthly_reports_load,
    monthly_reports_upsert,
    upsert_reports,
)
from feedops.plans.carriers import carrier_record_history, merge_carrier_history
from feedops.plans.freshness import upsert_commits
from feedops.plans.freshness_sql import VERSION_STORE_UPSERT
from feedops.plans.saved_logs import (
    IMPORTED_HISTORY_SCHEMA,
    MERGED_HISTORY_SCHEMA,
    history_import,
    history_merge,
)
from feedops.plans.snapshots import snapshot_load
from feedops.sources.folders import read_current_rows, list_active_loads
from tests import brute_force
from tests.awkward import START, timestamp_at, make_zip
from tests.brute_force import CARRIER_HEADER, REPORT_HEADER
from tests.comparison import assert_matches_sql, assert_rows
from tests.failures import dying_after_writes


@pytest.fixture
def crash_tables(tables):
    """Return a factory that writes one FTP feed's archives from per-month text; None simulates a failed transfer."""

    def write_tables(**text_by_month: str | None) -> str:
        archives = []
        for month, text in text_by_month.items():
            body = None if text is None else make_zip((f"2025{month}_Crash.txt", text))
            archives.append(
                ("Crash", f"Crash_2025{month}.zip", START, None, None, body)
            )
        return tables(feeds=[("Crash", "ftp", "")], archives=archives)

    return write_tables


@pytest.fixture
def frequent_compaction(monkeypatch) -> None:
    monkeypatch.setattr("feedops.sources.folders.COMPACT_FROM_LOADS", 3)


def test_version_store_upsert_is_idempotent(spark, awkward, store):
    commits_df = spark.read.parquet(f"{awkward}/feed_state.parquet")
    is_early = day("committed_at") < 11
    for batch_filter in (is_early, ~is_early, is_early):
        versions_df = upsert_commits(commits_df.filter(batch_filter), store)
    assert_matches_sql(versions_df, awkward, VERSION_STORE_UPSERT)


@pytest.mark.usefixtures("frequent_compaction")
def test_report_upsert_handles_out_of_order_files_replays_and_failures(
    spark, awkward, store
):
    archives_df, feeds_df = (
        spark.read.parquet(f"{awkward}/{name}.parquet")
        for name in ("archives", "feeds")
    )
    is_early = col("file_name").rlike("2024|Jan")
    with dying_after_writes(1):
        upsert_reports(archives_df.filter(is_early), feeds_df, store)
    upsert_reports(archives_df.filter(~is_early), feeds_df, store)
    upsert_reports(archives_df, feeds_df, store)
    assert_rows(
        monthly_reports_upsert(spark, awkward, store),
        brute_force.monthly_reports_upsert(awkward),
    )


@pytest.mark.usefixtures("frequent_compaction")
def test_carrier_history_merge_handles_replays_and_failures(spark, awkward, store):
    snapshots_df = spark.read.parquet(f"{awkward}/csv_snapshots.parquet")
    version = col("version_ts").cast("string")
    merge_carrier_history(snapshots_df.filter(version <= str(timestamp_at(600))), store)
    with dying_after_writes(1):
        merge_carrier_history(
            snapshots_df.filter(
                version.between(str(timestamp_at(601)), str(timestamp_at(30_000)))
            ),
            store,
        )
    merge_carrier_history(snapshots_df.filter(version > str(timestamp_at(600))), store)
    assert_rows(
        carrier_record_history(spark, awkward, store),
        brute_force.carrier_record_history(awkward),
    )


def test_history_with_late_arriving_snapshots_matches_full_rebuild(
    spark, awkward, store
):
    snapshots_df = spark.read.parquet(f"{awkward}/csv_snapshots.parquet")
    for bucket in range(3):
        history_df = merge_carrier_history(
            snapshots_df.filter(pmod(F.hash("feed", "version_ts"), lit(3)) == bucket),
            store,
        )
    assert_rows(history_df, brute_force.carrier_record_history(awkward))


def test_archive_is_reprocessed_only_if_corrupt_and_refetched(
    frame, store, monkeypatch
):
    def fail_on_unpack(*_):
        raise SystemError("opened again")

    feeds_df = frame("feeds", [("Crash", "ftp", "")])
    bodies = {
        "Jan": b"cut",
        "Feb": make_zip(("2025Feb_Crash.txt", "")),
        "Xyz": make_zip(("2025Xyz_Crash.txt", "x")),
    }
    archives = [
        ("Crash", f"Crash_2025{month}.zip", START, None, None, body)
        for month, body in bodies.items()
    ]
    upsert_reports(frame("archives", archives), feeds_df, store)
    with monkeypatch.context() as patched:
        patched.setattr("feedops.plans.archives._unpack_target", fail_on_unpack)
        assert upsert_reports(frame("archives", archives), feeds_df, store).isEmpty()
    valid_zip = make_zip(("2025Jan_Crash.txt", f"{REPORT_HEADER}\n1,,2025-01-01,,,"))
    refetched_df = frame(
        "archives",
        [("Crash", "Crash_2025Jan.zip", timestamp_at(1), None, None, valid_zip)],
    )
    assert upsert_reports(refetched_df, feeds_df, store).count() == 1


def test_snapshot_load_overwrites_only_its_feed(spark, tables, store, stored):
    def load_snapshots(version, **bodies):
        snapshots = [(feed, version, START, body) for feed, body in bodies.items()]
        return snapshot_load(spark, tables(csv_snapshots=snapshots), store)

    one_row_csv = f"{CARRIER_HEADER}\n1,,,,,,"
    load_snapshots(
        timestamp_at(0),
        Changed=one_row_csv,
        Emptied=one_row_csv,
        Broken=one_row_csv,
        Untouched=one_row_csv,
    )
    carriers_df = load_snapshots(
        timestamp_at(1),
        Changed=f"{CARRIER_HEADER}\nx,,,,,,\n2,,,,,,",
        Emptied=CARRIER_HEADER,
        Broken="<html>",
    )
    assert_rows(
        carriers_df.select("feed", "carrier_no"),
        [("Changed", 2), ("Broken", 1), ("Untouched", 1)],
    )
    assert_rows(
        stored("quarantine"),
        [
            ("Changed", timestamp_at(1), 1, "carrier_no", 7, "x"),
            ("Broken", timestamp_at(1), 0, "bad_header", None, None),
        ],
    )


def test_newer_table_overwrites_reports_and_quarantine_even_when_empty(
    spark, crash_tables, store
):
    tables_dir = crash_tables(Jan=f"{REPORT_HEADER}\n1,,2025-01-01,,,\nbad", Feb=None)
    assert_rows(
        monthly_reports_load(spark, tables_dir, store).select("report_no", "bad_line"),
        [(1, None), (None, "bad")],
    )
    assert monthly_reports_load(spark, crash_tables(Mar=""), store).isEmpty()


@pytest.mark.usefixtures("frequent_compaction")
def test_extracted_lines_are_overwritten_per_period(spark, crash_tables, store):
    extracted_lines(spark, crash_tables(Jan="a", Feb="b\nc", Xyz="d"), store)
    lines_df = extracted_lines(spark, crash_tables(Feb="e", Xyz="f"), store)
    assert_rows(
        lines_df.select("period", "line"),
        [(date(2025, 1, 1), "a"), (date(2025, 2, 1), "e"), (None, "f")],
    )
    assert_rows(
        extracted_lines(spark, crash_tables(Jan=""), store).select("line"),
        [("e",), ("f",)],
    )


def test_extraction_leaves_no_stale_rows(spark, crash_tables, store):
    archive_extraction(spark, crash_tables(Jan="a"), store)
    outcomes_df = archive_extraction(spark, crash_tables(Feb="b", Mar=None), store)
    members_df = read_current_rows(spark, store, BLOCK_SCHEMA, ["feed"]).dropna(
        subset="content"
    )
    assert_rows(
        members_df.select("target_name", "content"), [("2025Feb_Crash.txt", b"b")]
    )
    assert_rows(outcomes_df.select("outcome"), [("extracted",), ("unreadable",)])
    assert archive_extraction(spark, crash_tables(), store).isEmpty()


def test_history_import_preserves_details_and_reports_unparseable_input(
    spark, tables, store
):
    entry = '{"type": "ftp", "status": "x", "timestamp": "2025-03-09T01:58:00", "details": {"tries": [1, true]}}'
    history_import(
        spark, tables(history_files=[("emptied", "ada", f"[{entry}]")]), store
    )
    files = [
        ("a", "ada", f"[7, {entry}]"),
        ("cut", "ada", f"[{entry}"),
        ("emptied", "ada", "[]"),
    ]
    history_import(spark, tables(history_files=files), store)

    imported_df = read_current_rows(
        spark, store, IMPORTED_HISTORY_SCHEMA, ["file_path"]
    )
    is_entry = col("kind") == "entry"
    assert_rows(
        imported_df.filter(is_entry).drop("kind"),
        [("a", 1, "ada", "ftp", "x", START, '{"tries":[1,true]}')],
    )
    assert_rows(
        imported_df.filter(~is_entry).select("file_path", "entry_no", "worker", "kind"),
        [
            ("a", 0, "ada", "broken_element"),
            ("cut", None, "ada", "unreadable_file"),
            ("emptied", None, "ada", "empty_file"),
        ],
    )


def test_history_import_is_empty_without_files_but_raises_on_missing_directory(
    spark, tmp_path
):
    assert history_import(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        history_import(spark, str(tmp_path / "mistyped"))


def test_history_merge_preserves_log_and_appends_entries_with_higher_seq(
    spark, awkward, store
):
    for _ in range(2):
        history_merge(spark, awkward, store)
    assert len(list_active_loads(spark, store)) == 2
    merged_df = spark.read.schema(MERGED_HISTORY_SCHEMA).parquet(
        *list_active_loads(spark, store)
    )
    log_entries = spark.read.parquet(f"{awkward}/update_history.parquet").collect()
    assert_rows(
        merged_df.filter(col("file_path").isNull()).drop("file_path"), log_entries
    )
    new_entries = merged_df.dropna(subset="file_path").collect()
    assert len({entry.seq for entry in new_entries}) == len(new_entries)
    assert min(entry.seq for entry in new_entries) > max(
        entry.seq for entry in log_entries
    )
    assert any(entry.details for entry in new_entries)
