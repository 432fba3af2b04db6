"""Tests for incremental ingestion of a landing directory into the same tables."""

import hashlib
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat_ws

from feedops.defaults import AVAILABLE_NOW_TRIGGER
from feedops.plans import ingest
from feedops.plans.ingest import ingest_landing
from feedops.plans.refresh import read_current_snapshots, socrata_refresh
from feedops.sources.inputs import read_input
from feedops.streaming.mirror import follow_new_versions
from tests.awkward import make_poll_response, timestamp_at
from tests.comparison import assert_rows
from tests.failures import dying_after_writes
from tests.test_landing import put

INITIAL_LANDING_FILES = {
    "feeds.csv": "feed,family,url\nRoll,socrata,u\n",
    "metadata/Roll/metadata.json": make_poll_response(timestamp_at(1)),
    "snapshots/Roll/rows.csv": "one",
    "metadata/Calm/metadata.json": make_poll_response(timestamp_at(5)),
    "snapshots/Calm/rows.csv": "calm",
    "remote/Crash/a.zip": "PK linked",
    "remote/Crash/b.zip": "PKr",
    "local/Crash/b.zip": "PKl",
    "remote/Crash/empty.zip": "",
}


def write_landing_files(root: Path, files: dict[str, str], mtime: int) -> None:
    put(root, files)
    for name in files:
        os.utime(root / name, (mtime, mtime))


def test_ingest_reads_only_new_or_changed_files_and_rerun_is_noop(
    spark, tmp_path, store, stored
):
    root = tmp_path / "landing"
    tables_dir = str(tmp_path / "tables")
    write_landing_files(root, INITIAL_LANDING_FILES, 100)
    assert {
        row.change for row in ingest_landing(spark, str(root), tables_dir, 5).collect()
    } == {"new"}
    follow_new_versions(
        spark, tables_dir, store, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()

    # Change the content but keep the size and mtime, to detect whether an unchanged file is re-read.
    write_landing_files(root, {"snapshots/Calm/rows.csv": "MOLE"}, 100)
    changed_files = {
        "metadata/Roll/metadata.json": make_poll_response(timestamp_at(2)),
        "snapshots/Roll/rows.csv": "two",
    }
    changed_files |= {
        "feeds.csv": INITIAL_LANDING_FILES["feeds.csv"] + "Calm,socrata,u\n",
        "remote/Crash/a.zip": "PK",
    }
    write_landing_files(root, changed_files | {"remote/Crash/c.zip": "PK large"}, 200)
    (root / "remote/Crash/b.zip").unlink()
    report_df = ingest_landing(spark, str(root), tables_dir, 5)
    assert_rows(
        report_df.select(
            concat_ws("/", "section", "feed", "file_name"),
            "change",
            "status",
            "times_ingested",
        ),
        [
            ("metadata/Roll/metadata.json", "changed", "ingested", 2),
            ("snapshots/Roll/rows.csv", "changed", "ingested", 2),
            ("metadata/Calm/metadata.json", "unchanged", "ingested", 1),
            ("snapshots/Calm/rows.csv", "unchanged", "ingested", 1),
            ("remote/Crash/a.zip", "changed", "ingested", 2),
            ("remote/Crash/b.zip", "gone", "gone", 1),
            ("local/Crash/b.zip", "unchanged", "ingested", 1),
            ("remote/Crash/c.zip", "new", "linked", 1),
            ("remote/Crash/empty.zip", "unchanged", "ingested", 1),
        ],
    )
    assert_rows(
        read_input(spark, tables_dir, "archives").select(
            "file_name", "body", "signature", "file_bytes"
        ),
        [
            ("a.zip", b"PK", b"PK", None),
            ("b.zip", b"PKl", b"PK", None),
            ("c.zip", None, b"PK", 8),
        ]
        + [("empty.zip", b"", b"", None)],
    )
    manifest_df = read_input(spark, tables_dir, "file_manifest").select(
        "side", "file_name"
    )
    assert_rows(
        manifest_df,
        [
            ("local", "b.zip"),
            *(("remote", name) for name in ("a.zip", "c.zip", "empty.zip")),
        ],
    )

    socrata_refresh(spark, tables_dir, f"{tmp_path}/mirror")
    snapshots_df = read_current_snapshots(spark, f"{tmp_path}/mirror").select(
        "feed", "version_ts", "body"
    )
    assert_rows(
        snapshots_df,
        [("Roll", timestamp_at(2), b"two"), ("Calm", timestamp_at(5), b"calm")],
    )
    follow_new_versions(
        spark, tables_dir, store, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert_rows(
        stored("announcements").drop("poll_id"),
        [
            ("Roll", timestamp_at(1)),
            ("Roll", timestamp_at(2)),
            ("Calm", timestamp_at(5)),
        ],
    )

    paths_before = set(Path(tables_dir).rglob("*"))
    assert {
        row.change for row in ingest_landing(spark, str(root), tables_dir).collect()
    } == {"unchanged"}
    assert set(Path(tables_dir).rglob("*")) == paths_before


def test_ingest_is_exactly_once_despite_failure_before_or_after_commit(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "landing"
    tables_dir = str(tmp_path / "tables")
    original_publish = ingest._publish
    write_landing_files(root, INITIAL_LANDING_FILES, 100)
    with dying_after_writes(2):
        ingest_landing(spark, str(root), tables_dir)

    def publish_partially_then_fail(*args) -> None:
        with monkeypatch.context() as patched:
            patched.setattr(ingest, "_PUBLISHED", ingest._PUBLISHED[:3])
            original_publish(*args)
        if Path(tables_dir, "archives.parquet").exists():
            raise OSError("died on purpose")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="died on purpose"
    ):
        patched.setattr(ingest, "_publish", publish_partially_then_fail)
        ingest_landing(spark, str(root), tables_dir, max_body_bytes=5, hash_linked=True)

    report_df = ingest_landing(spark, str(root), tables_dir).filter(
        col("status") != "listed"
    )
    expected_files = [
        name
        for name in INITIAL_LANDING_FILES
        if not name.startswith(("feeds", "local"))
    ]
    assert_rows(
        report_df.select(
            concat_ws("/", "section", "feed", "file_name"), "times_ingested", "sha256"
        ),
        [
            (name, 1, hashlib.sha256(INITIAL_LANDING_FILES[name].encode()).hexdigest())
            for name in expected_files
        ],
    )
    row_counts = {
        "feeds": 1,
        "feed_metadata": 2,
        "csv_snapshots": 2,
        "archives": 3,
        "file_manifest": 4,
        "progress": 0,
    }
    assert {
        table: read_input(spark, tables_dir, table).count() for table in row_counts
    } == row_counts


def test_missing_feed_catalog_raises_instead_of_ingesting_as_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"feeds\.csv"):
        ingest_landing(spark, f"{tmp_path}/mistyped", f"{tmp_path}/tables")
