"""A CSV file that becomes unreadable after its header must not be treated as an empty snapshot."""

import pytest

from feedops.plans.carriers import carrier_record_history, snapshot_changes
from feedops.plans.snapshots import snapshot_load, snapshot_quality, snapshot_quarantine
from tests.awkward import timestamp_at
from tests.brute_force import CARRIER_HEADER
from tests.comparison import assert_rows
from tests.test_linked_payloads import externalize_payloads

FIRST_SNAPSHOT = (
    "Roll",
    timestamp_at(0),
    timestamp_at(9),
    f"{CARRIER_HEADER}\n1,,,,,,",
)
MALFORMED_SNAPSHOT = (
    "Roll",
    timestamp_at(1),
    timestamp_at(9),
    f"{CARRIER_HEADER}\n1,,,,,,\n2,,,,,,{'x' * 900}",
)
LAST_SNAPSHOT = (
    "Roll",
    timestamp_at(2),
    timestamp_at(9),
    f"{CARRIER_HEADER}\n1,,,,,,\n3,,,,,,",
)
OTHER_FEED_SNAPSHOT = (
    "Other",
    timestamp_at(0),
    timestamp_at(9),
    f"{CARRIER_HEADER}\n7,,,,,,",
)


@pytest.fixture
def in_files(tables, tmp_path, monkeypatch):
    """Return a factory for input tables whose snapshots are stored in external files.

    Scanning `MALFORMED_SNAPSHOT` fails on its oversized line until the patches are undone.
    """
    monkeypatch.setattr("feedops.sources.csv_files.RANGE_BYTES", 100)
    monkeypatch.setattr("feedops.sources.csv_files.MAX_LINE_BYTES", 200)
    return lambda *snapshots: externalize_payloads(
        tables(csv_snapshots=list(snapshots)), tmp_path / "files"
    )


def test_unreadable_snapshot_preserves_existing_feed_rows(
    spark, tables, in_files, store
):
    snapshot_load(spark, tables(csv_snapshots=[FIRST_SNAPSHOT]), store)
    loaded_df = snapshot_load(
        spark, in_files(FIRST_SNAPSHOT, MALFORMED_SNAPSHOT, OTHER_FEED_SNAPSHOT), store
    )
    assert_rows(
        loaded_df.select("feed", "version_ts", "carrier_no"),
        [("Roll", timestamp_at(0), 1), ("Other", timestamp_at(0), 7)],
    )


def test_snapshot_stays_quarantined_until_read_successfully(
    spark, in_files, store, monkeypatch
):
    tables_dir = in_files(FIRST_SNAPSHOT, MALFORMED_SNAPSHOT)
    quarantined_row = (
        "Roll",
        timestamp_at(1),
        0,
        "unreadable",
        None,
        "a line is longer than 200 bytes",
    )
    assert_rows(snapshot_quarantine(spark, tables_dir, store), [quarantined_row])
    monkeypatch.undo()
    assert_rows(snapshot_quarantine(spark, tables_dir, store), [])


def test_unreadable_snapshot_produces_no_deletes_or_shrunk_flag(spark, in_files):
    tables_dir = in_files(FIRST_SNAPSHOT, MALFORMED_SNAPSHOT, LAST_SNAPSHOT)
    assert_rows(
        snapshot_changes(spark, tables_dir),
        [("Roll", timestamp_at(2), 3, timestamp_at(0), "insert", None)],
    )
    assert_rows(
        snapshot_quality(spark, tables_dir).select("version_ts", "shrunk"),
        [(timestamp_at(0), None), (timestamp_at(2), False)],
    )


def test_history_backfills_snapshot_once_readable(spark, in_files, store, monkeypatch):
    tables_dir = in_files(FIRST_SNAPSHOT, MALFORMED_SNAPSHOT, LAST_SNAPSHOT)
    current_rows = [(1, timestamp_at(0), None), (3, timestamp_at(2), None)]
    columns = ["carrier_no", "valid_from", "valid_to"]
    assert_rows(
        carrier_record_history(spark, tables_dir, store).select(*columns), current_rows
    )
    monkeypatch.undo()
    assert_rows(
        carrier_record_history(spark, tables_dir, store).select(*columns),
        [*current_rows, (2, timestamp_at(1), timestamp_at(2))],
    )
