"""Refresh jobs that keep a mirror of all feeds up to date.

A mirror is a directory, `store`, with the following layout:

    socrata/snapshots     downloaded CSV payloads; a feed's latest commit references its current snapshot
    socrata/commits       recent commits to each feed's version file
    <sms|ftp>/archives    downloaded files; the listing references each feed's current files
    <sms|ftp>/listing     the current files, fully rewritten by each refresh
    <family>/outcomes     the outcome of each refresh for each feed, including failures
    extracted             target members extracted from the current archives
    history               the worker log; each run appends a start and a final entry per family
    faults                unreadable files, with the cause and the number of failed runs
    runs/<number>         download events and heartbeats, written while the run is in progress
    payloads/<sha256>     payloads too large to store inline in `body`, saved as plain files

A payload is always written before the commit or listing that references it. If a run crashes between the two
writes, every feed keeps its previous data and the next run completes the work. A new mirror is bootstrapped from
the local versions, files and log in the input tables. Every job holds the mirror's lease from its first check
to its last write, so a concurrent job blocks and then works from the state that the first job wrote.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    length,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    to_json,
    when,
    zeroifnull,
)

from feedops.defaults import (
    HEARTBEAT_INTERVAL_S,
    CHECK_DATE,
    FAMILIES,
    MONTHLY_FAMILIES,
)
from feedops.functions.file_names import is_removable, latest_first_sort_key
from feedops.functions.times import format_iso_timestamp, utc_now
from feedops.operators.joins import hint_shuffle_join
from feedops.operators.side_jobs import side_jobs
from feedops.plans.archives import ARCHIVE_KEY, BLOCK_SCHEMA, replace_extracted
from feedops.plans.faults import record_attempts
from feedops.plans.freshness import (
    check_files,
    check_versions,
    get_local_versions,
    parse_polls,
    refresh_plan,
)
from feedops.plans.listings import get_eligible_files
from feedops.plans.monitor import Run, finish_downloads, monitored_run
from feedops.plans.snapshots import SNAPSHOT_KEY
from feedops.sources import schemas
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    resolve_optional_paths,
    list_active_loads,
    new_load_path,
    get_next_load_no,
    qualify_path,
    new_shared_path,
    written_down,
)
from feedops.sources.inputs import read_input
from feedops.sources.landing import (
    get_linked_files,
    list_files,
    ingest_inline_payloads,
    ingest_file_payloads,
)
from feedops.sources.leases import sole_writer
from feedops.sources.live_logs import ProgressLog, wall_clock

logger = logging.getLogger(__name__)

SNAPSHOTS_SCHEMA = "feed string, version_ts timestamp_ntz, size_bytes bigint, sha256 string, body binary"
# `fetch_no` is the number of the load that stored the file. It distinguishes repeated downloads of one file name.
# `sha256` is null for a listed file whose payload is missing from the mirror.
LISTING_SCHEMA = (
    "feed string, file_name string, fetch_no bigint, size_bytes bigint, sha256 string"
)
FETCHED_FILES_SCHEMA = f"{LISTING_SCHEMA}, body binary"

# Error recorded when a download fails because there was no file to read.
NO_PAYLOAD_ERROR = "the server sent no usable payload"


# Inline and file-backed payloads


def locate_payloads(source: DataFrame, pending: DataFrame, key: list[str]) -> DataFrame:
    """Materialize the locations (`in_row` or `path`) of the pending payloads available in `source`, without bodies.

    Most payloads need no download, so later steps query this table instead of rescanning `source`.
    The result can be passed back as `pending`, in which case it is returned unchanged.
    """
    if "in_row" in pending.columns:
        return pending
    file_cols = [
        name for name in ("path", "file_bytes", "size_bytes") if name in source.columns
    ]
    fetchable = source.dropna(
        "all", subset=[name for name in ("path", "body") if name in source.columns]
    )
    locations = fetchable.select(
        *key, *file_cols, col("body").isNotNull().alias("in_row")
    )
    return written_down(
        locations.join(hint_shuffle_join(pending), key, "left_semi"), "due-payloads"
    )


def fetch_payloads(
    source: DataFrame,
    pending: DataFrame,
    key: list[str],
    store: str,
    progress: ProgressLog | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Return `size_bytes`, `sha256` and `body` for each available pending payload, or a `fault` if it is unreadable.

    Only pending payloads are hashed or opened. Large files are copied into the mirror and have a null `body`.
    """
    body = col("body")
    pending = locate_payloads(source, pending, key)
    pending_inline = pending.filter(col("in_row"))
    bodies = (
        source.limit(0) if pending_inline.isEmpty() else source.filter(body.isNotNull())
    )
    inline_payloads = bodies.join(pending_inline, key, "left_semi").select(
        *key, body.cast("binary")
    )
    inline_payloads = (
        inline_payloads.dropDuplicates(key) if has_copies else inline_payloads
    )
    if progress:
        inline_payloads = ingest_inline_payloads(inline_payloads, progress)
    else:
        inline_payloads = inline_payloads.withColumns(
            {"size_bytes": length(body).cast("bigint"), "sha256": sha2(body, 256)}
        )
    fetched = inline_payloads.select(
        *key, "size_bytes", "sha256", "body", lit(None).cast("string").alias("fault")
    )
    if (
        files := get_linked_files(
            pending.filter(~col("in_row")).withColumn("body", lit(None))
        )
    ) is None:
        return fetched
    file_payloads = ingest_file_payloads(
        files.dropDuplicates(key), f"{store}/payloads", progress
    )
    return fetched.unionByName(
        written_down(file_payloads.select(*fetched.columns), "fetched-files")
    )


def _split_off_faults(
    fetched: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into `(payloads, faults)`. Only files can have faults, so evaluating the faults rereads no payloads."""
    has_fault = col("fault").isNotNull()
    return fetched.filter(~has_fault).drop("fault"), fetched.filter(has_fault).select(
        *key, "fault"
    )


def _record_outcomes(
    outcomes: DataFrame, store: str, family: str, run: Run | None
) -> DataFrame:
    """Append a family's outcomes to its table, record the download attempts, and return the persisted outcomes.

    Each input row has the feed's `outcome`, the `file` to download, if any, and an `error` if something failed.
    """
    spark = outcomes.sparkSession
    table_path = f"{store}/{family}/outcomes"
    run_cols = {
        "run_id": lit(run and run.run_id).cast("string"),
        "run_no": lit(run and run.run_no).cast("int"),
    }
    records = outcomes.withColumns(run_cols | {"refreshed_at": utc_now()})
    load_path = new_load_path(spark, table_path)
    records.write.parquet(load_path)
    compact_loads(spark, table_path, records.schema.toNullable().toDDL())

    outcomes = spark.read.schema(outcomes.schema).parquet(load_path)
    checked = outcomes.filter(col("outcome") != "check_failed")
    record_attempts(checked.withColumnRenamed("error", "cause"), store, "download")
    return outcomes.drop("file", "error")


def _read_payloads_by_key(
    store: str, table: str, schema: str, keys: DataFrame
) -> DataFrame:
    """Read the stored payloads matching `keys`, each with a `body` or a `path`. Loads with no match are pruned."""
    spark = keys.sparkSession
    loads = list_active_loads(spark, f"{store}/{table}")
    reader = spark.read.schema(schema)
    stored = reader.parquet(*loads)
    if len(loads) > 2:
        partitioned = reader.option("basePath", f"{store}/{table}").parquet(*loads)
        matching_loads = (
            partitioned.join(hint_shuffle_join(keys), keys.columns, "left_semi")
            .select("load_no")
            .distinct()
            .collect()
        )
        stored = partitioned.filter(
            col("load_no").isin([row.load_no for row in matching_loads])
        ).select(*stored.columns)
    path = when(
        col("body").isNull(),
        concat(lit(f"{qualify_path(spark, store)}/payloads/"), "sha256"),
    )
    return stored.join(keys, keys.columns, "left_semi").withColumn("path", path)


# Socrata feeds: full CSV snapshots versioned by timestamp


def bootstrap_versions(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Seed the mirror with each feed's latest commit in `feed_state`, unless the mirror already has commits."""
    if not list_active_loads(spark, f"{store}/socrata/commits"):
        feed_state = read_input(spark, tables_dir, "feed_state", optional=True)
        latest = feed_state.groupBy("feed").agg(
            F.max(struct("committed_at", "commit_id", "sidecar")).alias("commit")
        )
        latest = latest.select(
            "commit.commit_id", "feed", "commit.committed_at", "commit.sidecar"
        )
        latest.write.parquet(new_load_path(spark, f"{store}/socrata/commits"))


def store_snapshots(
    snapshots: DataFrame,
    pending: DataFrame,
    store: str,
    progress: ProgressLog | None = None,
) -> DataFrame:
    """Store the payload for each `(feed, version_ts)` in `pending` and return the `fault` of each unreadable one.

    Snapshots that are already stored are skipped.
    """
    spark = pending.sparkSession
    table_path = f"{store}/socrata/snapshots"
    if loads := list_active_loads(spark, table_path):
        pending = pending.join(
            hint_shuffle_join(spark.read.schema(SNAPSHOTS_SCHEMA).parquet(*loads)),
            SNAPSHOT_KEY,
            "left_anti",
        )
        pending = locate_payloads(snapshots, pending, SNAPSHOT_KEY)
        if pending.isEmpty():
            return pending.select(
                *SNAPSHOT_KEY, lit(None).cast("string").alias("fault")
            ).limit(0)
    fetched = fetch_payloads(
        snapshots, pending, SNAPSHOT_KEY, store, progress, has_copies=True
    )
    payloads, faults = _split_off_faults(fetched, SNAPSHOT_KEY)
    payloads.write.parquet(new_load_path(spark, table_path))
    return faults


def record_versions(versions: DataFrame, store: str) -> None:
    """Commit `version_ts` for each feed. `last_commit` is the timestamp and ID of its latest commit, or null.

    A new commit gets the next ID and is never dated before `last_commit`, so it sorts last despite clock skew.
    Compaction retains only each feed's latest commit and the snapshot it references.
    """
    spark = versions.sparkSession
    table_path = f"{store}/socrata/commits"
    new_commits = versions.select(
        zeroifnull(col("last_commit.commit_id") + 1).alias("commit_id"),
        "feed",
        greatest("last_commit.committed_at", utc_now()).alias("committed_at"),
        to_json(
            struct(format_iso_timestamp(col("version_ts")).alias(schemas.VERSION_FIELD))
        ).alias("sidecar"),
    )
    new_commits.write.parquet(new_load_path(spark, table_path))

    def filter_current_snapshots(stored: DataFrame) -> DataFrame:
        return stored.join(
            read_current_versions(spark, store), SNAPSHOT_KEY, "left_semi"
        )

    compact_loads(spark, table_path, schemas.FEED_STATE, ["feed"])
    compact_loads(
        spark,
        f"{store}/socrata/snapshots",
        SNAPSHOTS_SCHEMA,
        keep=filter_current_snapshots,
    )


def _check_socrata(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Check all socrata feeds against the mirror. The remote version is returned as `version_ts`."""
    bootstrap_versions(spark, tables_dir, store)
    feeds = read_input(spark, tables_dir, "feeds")
    polls = read_input(spark, tables_dir, "feed_metadata")
    commits = spark.read.schema(schemas.FEED_STATE).parquet(
        *list_active_loads(spark, f"{store}/socrata/commits")
    )

    # Materialize the checks so Spark knows their size and, if they are small, broadcasts them in the payload join.
    return written_down(
        check_versions(feeds, polls, commits), "checks"
    ).withColumnRenamed("remote_ts", "version_ts")


def _store_checked_snapshots(
    checks: DataFrame, tables_dir: str, store: str, run: Run | None = None
) -> DataFrame:
    """Store the pending snapshots and return the checks, with `error` also set for unreadable snapshots."""
    snapshots = read_input(checks.sparkSession, tables_dir, "csv_snapshots")
    faults = store_snapshots(
        snapshots,
        checks.filter(col("update_needed")),
        store,
        run and run.progress("socrata"),
    )
    checks = checks.join(hint_shuffle_join(faults), SNAPSHOT_KEY, "left")
    return checks.withColumn("error", coalesce("error", "fault")).drop("fault")


@sole_writer
def store_due_snapshots(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Run phase one of a refresh: check all socrata feeds, store the pending snapshots and return the checks."""
    return _store_checked_snapshots(
        _check_socrata(spark, tables_dir, store), tables_dir, store
    )


@sole_writer
def advance_versions(checks: DataFrame, store: str) -> DataFrame:
    """Run phase two of a refresh: commit each pending version whose snapshot is stored and return the outcomes."""
    spark = checks.sparkSession
    ensure_checkpoint_dir(spark)
    stored = (
        spark.read.schema(SNAPSHOTS_SCHEMA)
        .parquet(*list_active_loads(spark, f"{store}/socrata/snapshots"))
        .drop("body")
    )

    outcome = (
        when(col("update_needed").isNull(), "check_failed")
        .when(~col("update_needed"), "no_update")
        .when(col("sha256").isNull(), "download_failed")
        .otherwise("updated")
    )
    outcomes = (
        checks.join(hint_shuffle_join(stored), SNAPSHOT_KEY, "left")
        .withColumn("outcome", outcome)
        .checkpoint()
    )
    is_updated = col("outcome") == "updated"
    if not outcomes.filter(is_updated).isEmpty():
        record_versions(outcomes.filter(is_updated), store)

    download_error = when(col("outcome") == "download_failed", NO_PAYLOAD_ERROR)
    return outcomes.select(
        "feed",
        "outcome",
        col("local_ts").alias("version_before"),
        when(is_updated, col("version_ts"))
        .otherwise(col("local_ts"))
        .alias("version_after"),
        when(is_updated, col("size_bytes")).alias("stored_bytes"),
        when(is_updated, col("sha256")).alias("stored_sha256"),
        when(col("update_needed"), format_iso_timestamp(col("version_ts"))).alias(
            "file"
        ),
        coalesce("error", download_error).alias("error"),
    )


def _refresh_socrata(
    checks: DataFrame, tables_dir: str, store: str, run: Run | None = None
) -> DataFrame:
    """Store the pending snapshots, commit their versions, then record the outcome of every feed."""
    outcomes = advance_versions(
        _store_checked_snapshots(checks, tables_dir, store, run), store
    )
    return _record_outcomes(outcomes, store, "socrata", run)


@sole_writer
def socrata_refresh(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the socrata feeds and return each feed's outcome and current version.

    A failed feed keeps its snapshot and version. Its error is recorded and other feeds are unaffected.
    """
    store = store or new_shared_path(spark, "mirror")
    return _refresh_socrata(_check_socrata(spark, tables_dir, store), tables_dir, store)


def read_current_versions(spark: SparkSession, store: str) -> DataFrame:
    """Read each feed's current `version_ts` and its `last_commit` from the mirror."""
    commits = spark.read.schema(schemas.FEED_STATE).parquet(
        *list_active_loads(spark, f"{store}/socrata/commits")
    )
    return get_local_versions(commits).withColumnRenamed("local_ts", "version_ts")


def read_current_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Read the stored snapshot referenced by each feed's latest commit."""
    return _read_payloads_by_key(
        store,
        "socrata/snapshots",
        SNAPSHOTS_SCHEMA,
        read_current_versions(spark, store).select(*SNAPSHOT_KEY),
    )


@sole_writer
def refresh_restart(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Simulate crash recovery: stop a refresh between storing and committing, restart it, then run it again.

    The result is read from the mirror and shows, per feed, that no data was lost or duplicated.
    """
    store = store or new_shared_path(spark, "mirror")
    feeds = read_input(spark, tables_dir, "feeds")

    store_due_snapshots(spark, tables_dir, store)
    commits_at_stop = spark.read.schema(schemas.FEED_STATE).parquet(
        *list_active_loads(spark, f"{store}/socrata/commits")
    )
    for _ in range(2):
        advance_versions(store_due_snapshots(spark, tables_dir, store), store)
    commits_at_end = spark.read.schema(schemas.FEED_STATE).parquet(
        *list_active_loads(spark, f"{store}/socrata/commits")
    )

    new_commit_counts = (
        commits_at_end.exceptAll(commits_at_stop)
        .groupBy("feed")
        .agg(F.count("*").alias("new_commits"))
    )
    snapshot_sizes = (
        read_current_snapshots(spark, store)
        .groupBy("feed")
        .agg(F.sum("size_bytes").alias("stored_bytes"))
    )
    return (
        feeds.filter(col("family") == "socrata")
        .select("feed")
        .join(
            get_local_versions(commits_at_stop).select(
                "feed", col("local_ts").alias("version_at_stop")
            ),
            "feed",
            "left",
        )
        .join(
            get_local_versions(commits_at_end).select(
                "feed", col("local_ts").alias("version_at_end")
            ),
            "feed",
            "left",
        )
        .join(new_commit_counts, "feed", "left")
        .join(snapshot_sizes, "feed", "left")
        .fillna(0)
    )


@sole_writer
def refresh_backfill(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill an empty mirror by replaying a refresh at the end of each day with polls. Return the daily outcomes.

    A version is accepted if and only if it is fetchable and newer than the current one. Each day's version
    is therefore the running maximum of the fetchable versions, so a single window over one row per day
    replays all days at once. Only each feed's final snapshot and version are stored. A feed whose
    snapshot is unreadable is left for the next refresh.
    """
    ensure_checkpoint_dir(spark)
    store = store or new_shared_path(spark, "mirror")
    if list_active_loads(spark, f"{store}/socrata/commits"):
        raise ValueError(
            f"a backfill needs an empty mirror, but {store} holds versions"
        )
    feeds = read_input(spark, tables_dir, "feeds")
    polls = read_input(spark, tables_dir, "feed_metadata")
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    last_polls = (
        polls.groupBy("feed", col("polled_at").cast("date").alias("round_date"))
        .agg(F.max(struct("polled_at", "poll_id", "http_status", "body")).alias("poll"))
        .select("feed", "round_date", "poll.*")
    )
    fetchable = snapshots.filter(col("body").isNotNull() | col("path").isNotNull())
    fetchable = fetchable.select(*SNAPSHOT_KEY, col("version_ts").alias("fetchable_ts"))
    feed_window = Window.partitionBy("feed").orderBy("round_date")
    previous_version = F.max("fetchable_ts").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = (
        when(col("version_ts").isNull(), "check_failed")
        .when(col("version_ts") <= previous_version, "no_update")
        .when(col("fetchable_ts").isNull(), "download_failed")
        .otherwise("updated")
    )
    daily_outcomes = (
        parse_polls(last_polls)
        .join(fetchable.distinct(), SNAPSHOT_KEY, "left")
        .join(feeds.filter(col("family") == "socrata"), "feed", "left_semi")
        .withColumns(
            {
                "outcome": outcome,
                "held_version": greatest(previous_version, "fetchable_ts"),
            }
        )
        .select("feed", "round_date", "outcome", "held_version")
        .checkpoint()
    )

    final_versions = (
        daily_outcomes.filter(col("outcome") == "updated")
        .groupBy("feed")
        .agg(F.max("held_version").alias("version_ts"))
    )
    final_versions = final_versions.join(
        store_snapshots(snapshots, final_versions, store), SNAPSHOT_KEY, "left_anti"
    )
    null_commit = lit(None).cast("struct<committed_at timestamp_ntz, commit_id bigint>")
    record_versions(final_versions.withColumn("last_commit", null_commit), store)
    return daily_outcomes


# Monthly feeds: one ZIP file per month


def bootstrap_listing(
    spark: SparkSession,
    tables_dir: str,
    store: str,
    family: str,
    with_payloads: bool = True,
) -> None:
    """Seed the mirror with a family's local files from `file_manifest`, unless it already has a listing."""
    if list_active_loads(spark, f"{store}/{family}/listing"):
        return
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")
    manifest = read_input(spark, tables_dir, "file_manifest", optional=True)

    family_feeds = feeds.filter(col("family") == family)
    local_files = manifest.filter(col("side") == "local").join(
        hint_shuffle_join(family_feeds), "feed", "left_semi"
    )
    stored = spark.read.schema(LISTING_SCHEMA).parquet()
    if with_payloads:
        local_files = written_down(local_files.select(*ARCHIVE_KEY), "local-files")
        stored, _ = store_files(archives, local_files, store, family)
    listing = (
        local_files.select(*ARCHIVE_KEY)
        .distinct()
        .join(hint_shuffle_join(stored), ARCHIVE_KEY, "left")
    )
    listing.write.parquet(new_load_path(spark, f"{store}/{family}/listing", full=True))


def store_files(
    archives: DataFrame,
    pending: DataFrame,
    store: str,
    family: str,
    progress: ProgressLog | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Store the files in `pending`, skipping those already listed with the same name and hash.

    Returns the listing rows of the stored files and the `fault` of each unreadable file.
    """
    spark = pending.sparkSession
    table_path = f"{store}/{family}/archives"
    fetch_no = get_next_load_no(spark, table_path)
    fetched, faults = _split_off_faults(
        fetch_payloads(archives, pending, ARCHIVE_KEY, store, progress), ARCHIVE_KEY
    )
    fetched = fetched.withColumn("fetch_no", lit(fetch_no).cast("bigint"))
    if listing_loads := list_active_loads(spark, f"{store}/{family}/listing"):
        fetched = fetched.join(
            spark.read.schema(LISTING_SCHEMA).parquet(*listing_loads),
            [*ARCHIVE_KEY, "sha256"],
            "left_anti",
        )
    load_path = new_load_path(spark, table_path, fetch_no)
    fetched.write.parquet(load_path)
    return spark.read.schema(LISTING_SCHEMA).parquet(load_path), faults


def _fetch_missing_files(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Fetch and store the listed files whose payloads are missing from the mirror, where available."""
    archives = read_input(spark, tables_dir, "archives")
    union = partial(DataFrame.unionByName, allowMissingColumns=True)

    def fetch_family(family: str) -> DataFrame:
        listing = spark.read.schema(LISTING_SCHEMA).parquet(
            *list_active_loads(spark, f"{store}/{family}/listing")
        )
        missing = locate_payloads(
            archives, listing.filter(col("sha256").isNull()), ARCHIVE_KEY
        )
        if missing.isEmpty():
            return listing.select("feed")
        stored, faults = store_files(archives, missing, store, family)
        updated_listing = listing.join(
            hint_shuffle_join(stored), ARCHIVE_KEY, "left_anti"
        ).unionByName(stored)
        updated_listing.write.parquet(
            new_load_path(spark, f"{store}/{family}/listing", full=True)
        )
        return reduce(union, [listing.select("feed"), stored, faults])

    with side_jobs(spark, len(MONTHLY_FAMILIES)) as submit:
        futures = [submit(fetch_family, family) for family in MONTHLY_FAMILIES]
    attempts = reduce(union, (future.result() for future in futures))
    record_attempts(
        attempts.withColumnsRenamed({"file_name": "file", "fault": "cause"}),
        store,
        "catch_up",
    )


def _check_monthly(
    spark: SparkSession, tables_dir: str, store: str, family: str, check_date: date
) -> DataFrame:
    """Check all feeds of a monthly family against the mirror's current listing."""
    bootstrap_listing(spark, tables_dir, store, family)
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")
    manifest = read_input(spark, tables_dir, "file_manifest", optional=True)
    current_listing = spark.read.schema(LISTING_SCHEMA).parquet(
        *list_active_loads(spark, f"{store}/{family}/listing")
    )

    # Materialize the checks so Spark knows their size and, if they are small, broadcasts them in the payload join.
    local_files = current_listing.withColumn("side", lit("local"))
    listing = manifest.filter(col("side") == "remote").unionByName(
        local_files, allowMissingColumns=True
    )
    return written_down(
        check_files(feeds, listing, archives, family, check_date), "checks"
    )


def _refresh_monthly(
    checks: DataFrame, tables_dir: str, store: str, family: str, run: Run | None = None
) -> DataFrame:
    """Store the latest archive of each stale feed in a family, and only then drop the files it supersedes.

    A feed whose download fails or returns an HTML page keeps all its files. Other feeds are unaffected.
    """
    spark = checks.sparkSession
    ensure_checkpoint_dir(spark)
    archives = read_input(spark, tables_dir, "archives")
    current_listing = spark.read.schema(LISTING_SCHEMA).parquet(
        *list_active_loads(spark, f"{store}/{family}/listing")
    )

    if family == "sms":
        archives = archives.filter(
            col("content_type").isNull() | ~col("content_type").contains("text/html")
        )
    pending = checks.filter(col("update_needed")).select(
        "feed", col("remote_file").alias("file_name")
    )
    available = locate_payloads(archives, pending, ARCHIVE_KEY)
    stored, faults = store_files(
        archives, available, store, family, run and run.progress(family)
    )
    # A file with no month in its name is downloaded on every run. Reuse the stored copy if its content is unchanged.
    already_stored = current_listing.filter(col("sha256").isNotNull()).join(
        hint_shuffle_join(pending), ARCHIVE_KEY
    )
    reusable = already_stored.join(hint_shuffle_join(stored), ARCHIVE_KEY, "left_anti")
    fetchable = available.select(*ARCHIVE_KEY).join(
        hint_shuffle_join(faults), ARCHIVE_KEY, "left_anti"
    )
    stored = stored.unionByName(
        fetchable.join(hint_shuffle_join(reusable), ARCHIVE_KEY)
    ).checkpoint()

    new_files = stored.select(
        "feed",
        col("file_name").alias("new_file"),
        col("size_bytes").alias("stored_bytes"),
    )
    old_files = current_listing.withColumn("family", lit(family))
    is_updated = col("new_file").isNotNull()
    retained_files = old_files.join(
        hint_shuffle_join(new_files), "feed", "left"
    ).filter(~(is_updated & is_removable()))
    listing_path = new_load_path(spark, f"{store}/{family}/listing", full=True)
    retained_files.select(*stored.columns).unionByName(stored).write.parquet(
        listing_path
    )

    def filter_listed_files(fetched: DataFrame) -> DataFrame:
        return fetched.join(
            spark.read.schema(LISTING_SCHEMA).parquet(listing_path),
            [*ARCHIVE_KEY, "fetch_no"],
            "left_semi",
        )

    compact_loads(
        spark,
        f"{store}/{family}/archives",
        FETCHED_FILES_SCHEMA,
        keep=filter_listed_files,
    )

    removable_counts = (
        old_files.filter(is_removable())
        .join(hint_shuffle_join(stored), ARCHIVE_KEY, "left_anti")
        .groupBy("feed")
        .count()
    )
    outcome = (
        when(col("remote_file").isNull(), "no_remote")
        .when(~col("update_needed"), "no_update")
        .when(~is_updated, "failed")
        .otherwise("updated")
    )
    outcomes = (
        checks.join(hint_shuffle_join(new_files), "feed", "left")
        .join(hint_shuffle_join(removable_counts), "feed", "left")
        .join(hint_shuffle_join(faults), "feed", "left")
        .select(
            "feed",
            "local_file",
            "remote_file",
            outcome.alias("outcome"),
            coalesce("new_file", "local_file").alias("held_file"),
            "stored_bytes",
            when(is_updated, zeroifnull("count")).otherwise(0).alias("removed_files"),
            when(col("update_needed"), col("remote_file")).alias("file"),
            when(outcome == "failed", coalesce("fault", lit(NO_PAYLOAD_ERROR))).alias(
                "error"
            ),
        )
    )
    return _record_outcomes(outcomes, store, family, run)


@sole_writer
def ftp_refresh(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the ftp feeds: fetch the latest listed archive unless the mirror has that month or a later one."""
    store = store or new_shared_path(spark, "mirror")
    checks = _check_monthly(spark, tables_dir, store, "ftp", CHECK_DATE)
    return _refresh_monthly(checks, tables_dir, store, "ftp")


@sole_writer
def sms_refresh(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    check_date: date = CHECK_DATE,
) -> DataFrame:
    """Refresh the sms feeds: fetch the latest available candidate around `check_date` unless that name is mirrored."""
    store = store or new_shared_path(spark, "mirror")
    checks = _check_monthly(spark, tables_dir, store, "sms", check_date)
    return _refresh_monthly(checks, tables_dir, store, "sms")


def read_current_files(
    spark: SparkSession, store: str, families: Sequence[str] = MONTHLY_FAMILIES
) -> DataFrame:
    """Read the stored files referenced by the current listings of the monthly families."""
    files = []
    for family in families:
        listing = spark.read.schema(LISTING_SCHEMA).parquet(
            *list_active_loads(spark, f"{store}/{family}/listing")
        )
        files.append(
            _read_payloads_by_key(
                store,
                f"{family}/archives",
                FETCHED_FILES_SCHEMA,
                listing.select(*ARCHIVE_KEY, "fetch_no"),
            )
        )
    return reduce(DataFrame.unionByName, files)


# Run orchestration


def _bootstrap_history(spark: SparkSession, tables_dir: str, store: str) -> int:
    """Seed the mirror's history from `update_history` unless it already exists. Return the next unused `seq`."""
    reader = spark.read.schema(schemas.UPDATE_HISTORY)
    if not list_active_loads(spark, f"{store}/history"):
        input_history = reader.parquet(
            *resolve_optional_paths(spark, f"{tables_dir}/update_history.parquet")
        )
        input_history.write.parquet(new_load_path(spark, f"{store}/history"))
    history = reader.parquet(*list_active_loads(spark, f"{store}/history"))
    return history.agg(zeroifnull(F.max("seq") + 1)).first()[0]


@sole_writer
def run_families(
    spark: SparkSession,
    tables_dir: str,
    store: str,
    families: Sequence[str],
    check_date: date,
    worker: str = "feedops",
    clock: Callable[[], datetime] = wall_clock,
    beat_s: float = HEARTBEAT_INTERVAL_S,
    afterwards: Callable[[], None] = lambda: None,
) -> tuple[Run, dict[str, DataFrame]]:
    """Refresh each of the given families once, in order. Return the run and the outcomes of those that completed.

    Each family logs 'updating' and then 'success' or 'no_update' to the mirror's history, with UTC timestamps from
    `clock`. If a family's refresh raises, it logs 'failed' with the error and the remaining families still run.
    The checks download nothing and are too small to saturate a cluster, so they all start up front and run in parallel.
    Downloads report progress, and the run sends a heartbeat every `beat_s` seconds until `afterwards` has returned.
    """
    if unknown := set(families) - set(FAMILIES):
        raise ValueError(f"unknown families: {sorted(unknown)}")
    ensure_checkpoint_dir(spark)
    run_id = f"r{uuid.uuid4().hex[:12]}"

    def check_family(family: str) -> DataFrame:
        if family == "socrata":
            return _check_socrata(spark, tables_dir, store)
        return _check_monthly(spark, tables_dir, store, family, check_date)

    def log_status(family: str, status: str, **details: object) -> None:
        seq = next(seq_counter)
        entry = spark.range(seq, seq + 1, numPartitions=1).select(
            col("id").alias("seq"),
            lit(run_id).alias("run_id"),
            lit(worker).alias("worker"),
            lit(family).alias("update_type"),
            lit(status).alias("status"),
            lit(clock().isoformat()).cast("timestamp_ntz").alias("ts"),
            lit(json.dumps(details)).alias("details"),
        )
        entry.write.parquet(new_load_path(spark, f"{store}/history"))
        compact_loads(spark, f"{store}/history", schemas.UPDATE_HISTORY)

    def refresh_family(family: str, checks: DataFrame) -> DataFrame:
        try:
            if family == "socrata":
                return _refresh_socrata(checks, tables_dir, store, run)
            return _refresh_monthly(checks, tables_dir, store, family, run)
        finally:
            submit(
                finish_downloads,
                checks.filter(col("update_needed")),
                run.progress(family),
            )

    outcomes = {}
    with (
        monitored_run(spark, store, run_id, worker, beat_s) as run,
        side_jobs(spark, len(FAMILIES)) as submit,
        side_jobs(spark, len(FAMILIES), must_succeed=False) as submit_check,
    ):
        check_futures = {
            family: submit_check(check_family, family) for family in set(families)
        }
        seq_counter = count(_bootstrap_history(spark, tables_dir, store))
        for family in dict.fromkeys(families):
            log_status(family, "updating", message=f"Refresh of {family} feeds begins")
            try:
                outcomes[family] = refresh_family(
                    family, check_futures[family].result()
                )
            except Exception as error:
                logger.exception("the refresh of the %s feeds broke off", family)
                log_status(family, "failed", error=str(error))
            else:
                updated = (
                    not outcomes[family].filter(col("outcome") == "updated").isEmpty()
                )
                log_status(
                    family, "success" if updated else "no_update", updated=updated
                )
        afterwards()
    return run, outcomes


@sole_writer
def extract_held_files(spark: SparkSession, feeds: DataFrame, store: str) -> None:
    """Sync `<store>/extracted` with the mirror's current archives.

    Extraction is incremental: it only processes feeds whose archives changed or were unreadable last time.
    """
    files = read_current_files(spark, store)
    feeds = feeds.filter(col("family").isin(*MONTHLY_FAMILIES))
    if list_active_loads(spark, f"{store}/extracted"):
        extractions = read_current_rows(
            spark, f"{store}/extracted", BLOCK_SCHEMA, ["feed"]
        ).filter(col("block_no") == 0)
        changed_archives = (
            files.filter(col("file_name").endswith(".zip"))
            .unionByName(
                extractions.filter(col("fault").isNull()), allowMissingColumns=True
            )
            .groupBy(*ARCHIVE_KEY, "sha256")
            .count()
            .filter(col("count") == 1)
        )
        feeds = written_down(
            feeds.join(hint_shuffle_join(changed_archives), "feed", "left_semi"),
            "changed-feeds",
        )
        if feeds.isEmpty():
            return
    attempts = replace_extracted(files, feeds, f"{store}/extracted").filter(
        zeroifnull("block_no") == 0
    )
    record_attempts(
        attempts.withColumnsRenamed({"file_name": "file", "fault": "cause"}),
        store,
        "extraction",
    )


@sole_writer
def nightly_refresh(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    check_date: date = CHECK_DATE,
    worker: str = "feedops",
    clock: Callable[[], datetime] = wall_clock,
) -> DataFrame:
    """Run the nightly job: check, store, commit versions, prune, extract and log. Return one row per catalogue feed."""
    store = store or new_shared_path(spark, "mirror")
    feeds = read_input(spark, tables_dir, "feeds")

    def fetch_and_extract() -> None:
        _fetch_missing_files(spark, tables_dir, store)
        extract_held_files(spark, feeds, store)

    _, outcomes_by_family = run_families(
        spark,
        tables_dir,
        store,
        FAMILIES,
        check_date,
        worker,
        clock,
        afterwards=fetch_and_extract,
    )

    family_results = []
    for family in FAMILIES:
        if family in outcomes_by_family:
            family_outcomes = outcomes_by_family[family]
        else:
            # The family's refresh raised: mark all its feeds as failed and read their current versions from the mirror.
            if family == "socrata":
                local_versions = read_current_versions(spark, store).withColumnRenamed(
                    "version_ts", "version_after"
                )
            else:
                listing = spark.read.schema(LISTING_SCHEMA).parquet(
                    *list_active_loads(spark, f"{store}/{family}/listing")
                )
                eligible = get_eligible_files(
                    listing.withColumn("side", lit("local"))
                ).filter(col("family") == family)
                local_versions = eligible.groupBy("feed").agg(
                    min_by("file_name", latest_first_sort_key()).alias("held_file")
                )
            family_outcomes = feeds.filter(col("family") == family).withColumn(
                "outcome", lit("failed")
            )
            family_outcomes = family_outcomes.join(
                hint_shuffle_join(local_versions), "feed", "left"
            )
        current_version = (
            format_iso_timestamp(col("version_after"), fraction=False)
            if family == "socrata"
            else col("held_file")
        )
        family_results.append(
            family_outcomes.select(
                "feed",
                lit(family).alias("family"),
                "outcome",
                current_version.alias("held"),
            )
        )
    outcomes = reduce(DataFrame.unionByName, family_results)

    is_updated = col("outcome") == "updated"
    is_unchanged = col("outcome").isin("no_update", "no_remote")
    extractions = read_current_rows(
        spark, f"{store}/extracted", BLOCK_SCHEMA, ["feed"]
    ).filter(col("block_no") == 0)
    extraction_outcomes = extractions.select(
        "feed", col("file_name").alias("held"), col("outcome").alias("extraction")
    )
    return outcomes.join(
        hint_shuffle_join(extraction_outcomes), ["feed", "held"], "left"
    ).select(
        "feed",
        "family",
        when(is_updated, "updated")
        .when(is_unchanged, "no_update")
        .otherwise("failed")
        .alias("outcome"),
        "held",
        when(
            col("family") != "socrata", col("extraction").eqNullSafe("extracted")
        ).alias("extracted"),
        outcomes.agg(count_if(is_updated) > 0).scalar().alias("run_updated"),
    )


@sole_writer
def triggered_refresh(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    families: Sequence[str] = ("socrata",),
    check_date: date = CHECK_DATE,
    worker: str = "feedops",
    clock: Callable[[], datetime] = wall_clock,
) -> DataFrame:
    """Refresh the given families on demand, append to the worker log, and return one row per known family."""
    store = store or new_shared_path(spark, "mirror")
    run, outcomes_by_family = run_families(
        spark, tables_dir, store, families, check_date, worker, clock
    )

    history = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *list_active_loads(spark, f"{store}/history")
    )
    history_summary = history.groupBy(col("update_type").alias("family")).agg(
        max_by("status", when(col("run_id") == run.run_id, col("seq"))).alias(
            "final_status"
        ),
        F.count("*").alias("history_entries"),
    )
    update_counts = {
        family: df.filter(col("outcome") == "updated").count()
        for family, df in outcomes_by_family.items()
    }
    count_structs = [
        struct(lit(family), lit(update_counts.get(family, 0)).cast("bigint"))
        for family in FAMILIES
    ]
    return (
        spark.tvf.inline(array(*count_structs))
        .toDF("family", "feeds_updated")
        .withColumn("updated", col("feeds_updated") > 0)
        .join(history_summary, "family", "left")
        .fillna(0)
    )


@sole_writer
def refresh_and_recheck(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    check_date: date = CHECK_DATE,
) -> DataFrame:
    """Check the mirror, refresh it and check it again. Return each feed's freshness before and after the refresh."""
    store = store or new_shared_path(spark, "mirror")

    # A plan is pinned to the loads that exist when it is built. Loads are immutable, so the refresh cannot affect it.
    plan_before = refresh_plan(spark, tables_dir, check_date, mirror=store)
    _, outcomes_by_family = run_families(spark, tables_dir, store, FAMILIES, check_date)
    plan_after = refresh_plan(spark, tables_dir, check_date, mirror=store)

    all_outcomes = spark.read.schema("feed string, outcome string").parquet()
    for outcomes in outcomes_by_family.values():
        all_outcomes = all_outcomes.union(outcomes.select("feed", "outcome"))
    return (
        plan_before.select("feed", col("reason").alias("reason_before"))
        .join(all_outcomes, "feed", "left")
        .join(plan_after, "feed")
        .select(
            "feed",
            "family",
            "reason_before",
            col("outcome").eqNullSafe("updated").alias("updated"),
            col("reason").alias("reason_after"),
            col("local_version").alias("local_after"),
        )
    )


@sole_writer
def compact_mirror(spark: SparkSession, store: str) -> None:
    """Compact the current payloads, the commits and the history into a single load per table.

    Tables are also compacted automatically, a few loads at a time. This forces a full compaction, so once the
    next load is written, all earlier loads are obsolete, along with any superseded inline payloads they contain.
    """
    commits = spark.read.schema(schemas.FEED_STATE).parquet(
        *list_active_loads(spark, f"{store}/socrata/commits")
    )
    history = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *list_active_loads(spark, f"{store}/history")
    )

    tables = {
        "socrata/snapshots": read_current_snapshots(spark, store),
        "socrata/commits": commits,
        "history": history,
    }
    tables |= {
        f"{family}/archives": read_current_files(spark, store, [family])
        for family in MONTHLY_FAMILIES
    }
    for name, df in tables.items():
        if len(list_active_loads(spark, f"{store}/{name}")) > 1:
            df.drop("path").write.parquet(
                new_load_path(spark, f"{store}/{name}", full=True)
            )


def obsolete_payloads(spark: SparkSession, store: str) -> DataFrame:
    """List the files in `<store>/payloads` that no stored row references. They can be deleted while no job is running.

    A superseded payload stays referenced until its table is compacted, so call `compact_mirror` first to find them all.
    """
    tables = [
        "socrata/snapshots",
        *(f"{family}/archives" for family in MONTHLY_FAMILIES),
    ]
    loads = [
        load
        for table in tables
        for load in list_active_loads(spark, f"{store}/{table}")
    ]
    referenced_hashes = spark.read.schema("sha256 string").parquet(*loads)

    files = list_files(spark, f"{store}/payloads").filter(col("feed").isNull())
    return files.join(
        referenced_hashes, col("file_name") == col("sha256"), "left_anti"
    ).select("path", "size_bytes")
