"""Test that a run cleans up its own intermediate tables and nothing else."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feedops.cli import main
from feedops.operators.side_jobs import side_jobs
from feedops.plans.refresh import read_current_snapshots
from feedops.sources.folders import (
    ensure_checkpoint_dir,
    releasing_scratch,
    new_shared_path,
    written_down,
)
from feedops.streaming import mirror
from tests.awkward import make_poll_response, timestamp_at, make_zip
from tests.comparison import assert_rows
from tests.test_linked_payloads import (
    AVAILABLE_NOW_TRIGGER,
    digest,
    externalize_payloads,
)
from tests.test_stream_retries import copy_table_to_inbox


@pytest.fixture
def left_behind(spark):
    """Return a callable giving the name prefixes of new checkpoint subdirectories, excluding Spark's own RDD checkpoints."""
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.iterdir())
    return lambda: {
        folder.name.rpartition("-")[0]
        for folder in set(checkpoint_dir.iterdir()) - existing_dirs
    } - {"rdd"}


@pytest.fixture
def linked(tables, tmp_path) -> str:
    tables_dir = tables(
        feeds=[("Roll", "socrata", ""), ("T", "ftp", "")],
        feed_metadata=[
            (1, "Roll", timestamp_at(9), 200, make_poll_response(timestamp_at(0)))
        ],
        csv_snapshots=[("Roll", timestamp_at(0), timestamp_at(9), "rows")],
        archives=[
            (
                "T",
                "T_2025Mar.zip",
                timestamp_at(0),
                None,
                None,
                make_zip(("2025Mar_T.txt", "line")),
            )
        ],
    )
    return externalize_payloads(tables_dir, tmp_path / "files")


def test_scratch_scope_cleans_up_own_and_side_job_tables_even_on_failure(
    spark, left_behind
):
    df = spark.range(3, numPartitions=1)
    with releasing_scratch(spark), ThreadPoolExecutor(1) as unrelated_executor:
        outer_df = written_down(df, "outer")
        with pytest.raises(OSError, match="on purpose"), releasing_scratch(spark):
            with side_jobs(spark, 1) as submit_side_job:
                submit_side_job(written_down, written_down(df, "inner"), "aside")
            unrelated_executor.submit(written_down, df, "foreign").result()
            df.write.parquet(new_shared_path(spark, "result"))
            assert left_behind() == {"outer", "inner", "aside", "foreign", "result"}
            raise OSError("died on purpose")
        assert left_behind() == {"outer", "foreign", "result"} and outer_df.count() == 3
    assert left_behind() == {"foreign", "result"}


def test_cli_cleans_up_scratch_tables_and_keeps_store_and_output(
    spark, linked, store, tmp_path, left_behind
):
    output = str(tmp_path / "output")
    main(
        ["run", "socrata_refresh", linked, "--store", store, "--output", output], spark
    )
    assert not left_behind()
    assert_rows(
        spark.read.parquet(output).select("feed", "outcome"), [("Roll", "updated")]
    )
    assert_rows(
        read_current_snapshots(spark, store).select("feed", "sha256"),
        [("Roll", digest(b"rows"))],
    )


def test_micro_batches_clean_up_scratch_tables(spark, linked, tmp_path, left_behind):
    inbox = tmp_path / "inbox"
    snapshots_dir = str(tmp_path / "snapshots")
    lines_dir = str(tmp_path / "lines")
    for table in ("csv_snapshots", "archives"):
        copy_table_to_inbox(linked, table, inbox)
    mirror.follow_snapshots(
        spark, str(inbox), snapshots_dir, linked, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    mirror.follow_archives(
        spark, str(inbox), lines_dir, linked, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert not left_behind()
    assert_rows(
        mirror.summarise_snapshots(spark, snapshots_dir, linked).select(
            "stored_sha256"
        ),
        [(digest(b"rows"),)],
    )
    assert_rows(
        mirror.summarise_extractions(spark, lines_dir),
        [("T", 1, 0, 1, "T_2025Mar.zip")],
    )
