"""Test that a refresh computes each intermediate result once and handles edge-case rows consistently."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, isnull, lit

from feedops.plans.archives import ARCHIVE_KEY
from feedops.plans.faults import read_faults, record_attempts
from feedops.plans.refresh import bootstrap_listing, fetch_payloads, ftp_refresh
from feedops.sources.folders import get_next_load_no
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_rows
from tests.executions import executed_plans, count_scans
from tests.test_landing import put
from tests.test_linked_payloads import externalize_payloads

ATTEMPTS_SCHEMA = "feed string, file string, cause string"


@pytest.mark.parametrize(("linked_every", "archive_scans"), [(1, 1), (2, 2)])
def test_source_tables_are_rescanned_only_for_inline_payloads(
    spark, tables, tmp_path, store, linked_every, archive_scans
):
    tables_dir = externalize_payloads(
        tables(**generate_edge_case_tables()), tmp_path / "files", linked_every
    )
    for step in (
        lambda: bootstrap_listing(spark, tables_dir, store, "ftp"),
        lambda: ftp_refresh(spark, tables_dir, store),
    ):
        with executed_plans(spark) as plans:
            step()
        assert (
            count_scans(plans, "archives.parquet"),
            count_scans(plans, "file_manifest.parquet"),
        ) == (archive_scans, 1)


def test_fetch_payloads_handles_duplicates_null_keys_and_missing_payloads(
    spark, tmp_path, store
):
    put(tmp_path, {"a": b"linked"})
    existing_path = f"file:{tmp_path}/a"
    missing_path = f"file:{tmp_path}/gone"
    source_rows = [
        ("Row", b"", None),
        ("File", None, existing_path),
        ("Both", b"own", existing_path),
        ("Gone", None, missing_path),
    ]
    source_rows += [
        ("Neither", None, None),
        (None, b"lost", None),
        (None, None, existing_path),
        ("Current", b"old", None),
    ]
    source_df = spark.createDataFrame(
        2 * source_rows, "feed string, body binary, path string"
    )
    source_df = source_df.withColumn("file_name", lit("a.zip"))

    def fetch(due_df):
        fetched_df = fetch_payloads(
            source_df, due_df.select(*ARCHIVE_KEY), ARCHIVE_KEY, store, has_copies=True
        )
        return fetched_df.select("feed", "body", col("fault").isNotNull())

    assert_rows(
        fetch(source_df.filter(~col("feed").eqNullSafe("Current"))),
        [
            ("Row", b"", False),
            ("File", b"linked", False),
            ("Both", b"own", False),
            ("Gone", None, True),
        ],
    )
    assert_rows(fetch(source_df.limit(0)), [])


def test_existing_faults_are_scanned_once_and_not_broadcast(spark, store):
    for _ in range(2):
        with executed_plans(spark) as plans:
            record_attempts(
                spark.createDataFrame([("A", "1", "lost")], ATTEMPTS_SCHEMA),
                store,
                "download",
            )
    assert count_scans(plans, "/faults/") == 1
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_record_attempts_handles_duplicates_conflicts_and_null_keys(spark, store):
    first_run = [
        ("Twice", "1", "lost"),
        ("Mixed", "1", "lost"),
        ("Nameless", None, "lost"),
        (None, "1", "lost"),
    ]
    second_run = [
        *2 * [("Twice", "1", None)],
        ("Mixed", "1", None),
        ("Mixed", "1", "cut"),
        ("Nameless", None, "cut"),
    ]
    runs = [
        [*first_run, ("Back", "1", "lost")],
        [*second_run, (None, "1", None), ("Back", "1", None)],
        [("Back", "1", "cut")],
    ]
    for attempts in (*runs, [("Twice", "1", None)], []):
        record_attempts(
            spark.createDataFrame(attempts, ATTEMPTS_SCHEMA), store, "download"
        )
    assert get_next_load_no(spark, f"{store}/faults") == len(runs)
    faults = read_faults(spark, store).select(
        "feed", "cause", "failed_runs", "resolution", isnull("closed_at")
    )
    assert Counter(map(tuple, faults.collect())) == {
        ("Twice", "lost", 1, "succeeded", False): 2,
        ("Mixed", "cut", 2, None, True): 1,
        ("Nameless", "cut", 1, None, True): 1,
        ("Nameless", "lost", 1, "superseded", False): 1,
        (None, "lost", 1, None, True): 1,
        ("Back", "cut", 2, None, True): 1,
    }
