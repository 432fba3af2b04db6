"""Freshness checks that compare the remote and local version of each feed.

The reports and the refresh share `check_versions` and `check_files`, so they use the same definition of
stale. Each side is aggregated to one row per feed before it is joined to the catalogue.
"""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    convert_timezone,
    count,
    count_if,
    create_map,
    inline,
    is_variant_null,
    least,
    lit,
    map_from_entries,
    map_values,
    min_by,
    pmod,
    struct,
    to_json,
    to_variant_object,
    upper,
    when,
    xxhash64,
)

from feedops.defaults import CHECK_DATE, FAMILIES, MONTHLY_FAMILIES, LOCAL_TIMEZONE
from feedops.functions.file_names import (
    PROBE_OFFSET_DAYS,
    is_eligible,
    extract_month_token,
    latest_first_sort_key,
    parse_month,
)
from feedops.functions.json_values import parse_strict_json, get_typed_value
from feedops.functions.times import (
    format_display_time,
    floor_timestamp,
    from_epoch_micros,
    format_iso_timestamp,
    parse_iso_timestamp,
    seconds_between,
)
from feedops.operators.hot_keys import (
    exact_medians,
    find_hot_keys,
    with_preceding_aggregates,
)
from feedops.operators.joins import hint_shuffle_join
from feedops.plans.downloads import get_active_download_samples
from feedops.plans.listings import find_available_archives
from feedops.plans.monitor import read_progress_events
from feedops.sources import schemas
from feedops.sources.folders import (
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
    new_shared_path,
)
from feedops.sources.inputs import read_input
from feedops.sources.leases import sole_writer
from feedops.sources.schemas import VERSION_FIELD

FEEDS_PER_DOCUMENT = 500

# The last second of the year 9999. Larger values are invalid, e.g. epoch milliseconds.
_MAX_EPOCH_S = 253_402_300_799

_CHECK_RESULT_TYPE = (
    "struct<local_date string, server_date string, local_file string, server_file string,"
    " update_needed boolean, error string>"
)
_COMMIT_TYPE = "struct<committed_at timestamp_ntz, commit_id bigint, version_ts timestamp_ntz, state string>"
VERSION_STORE_SCHEMA = f"feed string, latest {_COMMIT_TYPE}, latest_good {_COMMIT_TYPE}"


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each poll's HTTP status and body into `version_ts`, or an `error` code if it has no valid version."""
    status = col("http_status")
    version_field = col("document")[VERSION_FIELD]
    epoch_s = col("seconds")
    has_version = (status < 400) & epoch_s.between(1, _MAX_EPOCH_S)
    error = (
        when(has_version, None)
        .when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .when(col("document").isNull(), "bad_json")
        .when(
            version_field.isNull() | is_variant_null(version_field) | (epoch_s == 0),
            "missing",
        )
        .otherwise("bad_value")
    )
    return (
        polls.withColumn(
            "document",
            parse_strict_json(col("body"), f"struct<{VERSION_FIELD} variant>"),
        )
        .withColumn("seconds", get_typed_value(version_field, "bigint"))
        .withColumns(
            {
                "version_ts": when(has_version, from_epoch_micros(epoch_s * 1_000_000)),
                "error": error,
            }
        )
        .drop("http_status", "body", "document", "seconds")
    )


def parse_commits(commits: DataFrame) -> DataFrame:
    """Parse each commit's sidecar into `version_ts` and a `state`: 'ok', 'no_version' or 'unreadable'."""
    version_field = col("document")[VERSION_FIELD]
    state = (
        when(col("version_ts").isNotNull(), "ok")
        .when(col("document").isNotNull() & version_field.isNull(), "no_version")
        .otherwise("unreadable")
    )
    return (
        commits.withColumn(
            "document",
            parse_strict_json(col("sidecar"), f"struct<{VERSION_FIELD} variant>"),
        )
        .withColumn(
            "version_ts", parse_iso_timestamp(get_typed_value(version_field, "string"))
        )
        .withColumn("state", state)
        .drop("sidecar", "document")
    )


def get_local_versions(commits: DataFrame) -> DataFrame:
    """Return the version (`local_ts`), time, ID and `unreadable` flag of each feed's latest commit."""
    latest_commits = commits.groupBy("feed").agg(
        F.max(struct("committed_at", "commit_id", "sidecar")).alias("commit")
    )
    return parse_commits(latest_commits.select("feed", "commit.*")).select(
        "feed",
        col("version_ts").alias("local_ts"),
        struct("committed_at", "commit_id").alias("last_commit"),
        (col("state") == "unreadable").alias("unreadable"),
    )


def check_versions(feeds: DataFrame, polls: DataFrame, commits: DataFrame) -> DataFrame:
    """Compare the latest poll of each socrata feed with its latest commit. Older records are not parsed."""
    latest_polls = polls.groupBy("feed").agg(
        F.max(struct("polled_at", "poll_id", "http_status", "body")).alias("poll")
    )
    remote_versions = parse_polls(
        latest_polls.select("feed", "poll.*")
    ).withColumnRenamed("version_ts", "remote_ts")

    reason = (
        when(col("remote_ts").isNull(), "remote_error")
        .when(col("unreadable"), "local_error")
        .when(col("local_ts").isNull(), "no_local")
        .when(col("remote_ts") > col("local_ts"), "stale")
        .otherwise("current")
    )
    remote_error = concat(
        lit("no version from the server: "), coalesce("error", lit("never_polled"))
    )
    local_error = when(col("unreadable"), "the local version file is unreadable")
    return (
        feeds.filter(col("family") == "socrata")
        .join(hint_shuffle_join(remote_versions), "feed", "left")
        .join(hint_shuffle_join(get_local_versions(commits)), "feed", "left")
        .withColumn("reason", reason)
        .withColumn(
            "error",
            when(col("remote_ts").isNull(), remote_error).otherwise(local_error),
        )
        .withColumn(
            "update_needed", when(col("error").isNull(), col("reason") != "current")
        )
        .select(
            "feed",
            "family",
            "local_ts",
            "remote_ts",
            "last_commit",
            "reason",
            "update_needed",
            "error",
        )
    )


def check_files(
    feeds: DataFrame,
    listing: DataFrame,
    archives: DataFrame,
    family: str,
    check_date: date,
) -> DataFrame:
    """Compare the latest remote and local file of each feed in a monthly family.

    `listing` contains both local and remote file names. An sms server has no directory listing, so its remote
    files are the available archives probed around the check date, and any name mismatch marks the feed stale.
    """
    files = listing.select("feed", "side", "file_name")
    is_local = col("side") == "local"
    if family == "sms":
        available_archives = find_available_archives(
            archives, (check_date + timedelta(days=days) for days in PROBE_OFFSET_DAYS)
        )
        files = files.filter(is_local).unionByName(
            available_archives.select("feed", lit("remote").alias("side"), "file_name")
        )
        is_current = col("remote_file") == col("local_file")
    else:
        is_current = col("remote_period") <= col("local_period")

    latest_files = (
        files.withColumn("family", lit(family))
        .filter(is_eligible())
        .withColumn("token", extract_month_token())
        .withColumn("period", parse_month(col("token")))
        .withColumn("age", latest_first_sort_key())
        .groupBy("feed")
        .agg(
            min_by("file_name", when(is_local, col("age"))).alias("local_file"),
            min_by("file_name", when(~is_local, col("age"))).alias("remote_file"),
            F.max(when(is_local, col("period"))).alias("local_period"),
            F.max(when(~is_local, col("period"))).alias("remote_period"),
        )
    )
    reason = (
        when(col("remote_file").isNull(), "no_remote")
        .when(col("local_file").isNull(), "no_local")
        .when(is_current, "current")
        .otherwise("stale")
    )
    return (
        feeds.filter(col("family") == family)
        .join(hint_shuffle_join(latest_files), "feed", "left")
        .select("feed", "family", "local_file", "remote_file", reason.alias("reason"))
        .withColumn("update_needed", col("reason").isin("no_local", "stale"))
    )


def _check_all_feeds(
    spark: SparkSession, tables_dir: str, check_date: date, mirror: str | None
) -> DataFrame:
    """Check every catalogue feed against the mirror's local state and return one row per feed.

    The local state falls back to the input tables if there is no mirror or it has never refreshed the family.
    """
    feeds = read_input(spark, tables_dir, "feeds")
    polls = read_input(spark, tables_dir, "feed_metadata")
    archives = read_input(spark, tables_dir, "archives")
    manifest = read_input(spark, tables_dir, "file_manifest", optional=True).select(
        "feed", "side", "file_name"
    )
    if mirror and (load_paths := list_active_loads(spark, f"{mirror}/socrata/commits")):
        commits = spark.read.schema(schemas.FEED_STATE).parquet(*load_paths)
    else:
        commits = read_input(spark, tables_dir, "feed_state", optional=True)

    checks = check_versions(feeds, polls, commits)
    for family in MONTHLY_FAMILIES:
        listing = manifest
        if mirror and (
            load_paths := list_active_loads(spark, f"{mirror}/{family}/listing")
        ):
            local_listing = (
                spark.read.schema(manifest.schema)
                .parquet(*load_paths)
                .withColumn("side", lit("local"))
            )
            listing = manifest.filter(col("side") == "remote").unionByName(
                local_listing
            )
        checks = checks.unionByName(
            check_files(feeds, listing, archives, family, check_date),
            allowMissingColumns=True,
        )
    return checks


def refresh_plan(
    spark: SparkSession,
    tables_dir: str,
    check_date: date = CHECK_DATE,
    mirror: str | None = None,
) -> DataFrame:
    """Return each catalogue feed's local and remote version, whether refreshing `mirror` would download it, and why."""
    return _check_all_feeds(spark, tables_dir, check_date, mirror).select(
        "feed",
        "family",
        coalesce(
            format_iso_timestamp(col("local_ts"), fraction=False), "local_file"
        ).alias("local_version"),
        coalesce(
            format_iso_timestamp(col("remote_ts"), fraction=False), "remote_file"
        ).alias("remote_version"),
        "update_needed",
        "reason",
        (col("local_file") != col("remote_file")).alias("names_differ"),
    )


def check_report(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    check_date: date = CHECK_DATE,
    mirror: str | None = None,
) -> DataFrame:
    """Write the check results as nested JSON to the new directory `store`, and return the report's counts per family.

    Each line is a document like `{"ftp": {"Crash": {...}}}` with a few hundred of the family's feeds.
    """
    store = store or new_shared_path(spark, "check-report")
    feeds = read_input(spark, tables_dir, "feeds")

    documents_per_family = max(1, math.ceil(feeds.count() / FEEDS_PER_DOCUMENT))
    date_cols = [
        format_iso_timestamp(col("local_ts")).alias("local_date"),
        format_iso_timestamp(col("remote_ts")).alias("server_date"),
    ]
    file_cols = ["local_file", col("remote_file").alias("server_file")]
    result = (
        when(col("error").isNotNull(), to_variant_object(struct("error")))
        .when(
            col("family") == "socrata",
            to_variant_object(struct(*date_cols, "update_needed")),
        )
        .otherwise(to_variant_object(struct(*file_cols, "update_needed")))
    )
    documents = (
        _check_all_feeds(spark, tables_dir, check_date, mirror)
        .groupBy("family", pmod(xxhash64("feed"), lit(documents_per_family)))
        .agg(map_from_entries(collect_list(struct("feed", result))).alias("results"))
    )
    documents.select(to_json(create_map("family", "results"))).write.text(store)

    report = spark.read.schema(
        ", ".join(f"{name} map<string, {_CHECK_RESULT_TYPE}>" for name in FAMILIES)
    ).json(store)
    counts = (
        report.unpivot([], list(FAMILIES), "family", "results")
        .select("family", inline(map_values("results")))
        .groupBy("family")
        .agg(
            count("*").alias("feeds"),
            count("error").alias("errors"),
            count_if("update_needed").alias("needing_update"),
            count_if(~col("update_needed")).alias("not_needing_update"),
        )
    )
    families = spark.tvf.explode(lit(list(FAMILIES))).toDF("family")
    return families.join(counts, "family", "left").fillna(0)


def dataset_table(
    spark: SparkSession,
    tables_dir: str,
    check_date: date = CHECK_DATE,
    zone: str = LOCAL_TIMEZONE,
    mirror: str | None = None,
) -> DataFrame:
    """Build the operator overview: formatted versions, a status label and metrics for any active download."""
    progress = read_progress_events(spark, tables_dir, mirror)

    local_time = format_display_time(
        convert_timezone(lit("UTC"), lit(zone), "local_ts")
    )
    server_time = format_display_time(
        convert_timezone(lit("UTC"), lit(zone), "remote_ts")
    )
    status = (
        when(col("mb").isNotNull(), "Updating")
        .when(col("error").isNotNull(), "Error")
        .when(col("update_needed"), "Needs Update")
        .otherwise("Updated")
    )
    return (
        _check_all_feeds(spark, tables_dir, check_date, mirror)
        .join(get_active_download_samples(progress), "feed", "left")
        .select(
            "feed",
            concat(upper("family"), lit(" DATASETS")).alias("section"),
            coalesce(local_time, "local_file", lit("Not Found")).alias("local_text"),
            coalesce(server_time, "remote_file", lit("Not Found")).alias("server_text"),
            status.alias("status"),
            "mb",
            "mb_per_s",
        )
    )


def poll_versions(
    spark: SparkSession, tables_dir: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return the deduplicated polls, each with its parsed version or an error code."""
    polls = read_input(spark, tables_dir, "feed_metadata")

    version_local = convert_timezone(lit("UTC"), lit(zone), "version_ts").alias(
        "version_local"
    )
    return (
        parse_polls(polls)
        .distinct()
        .select("poll_id", "feed", "polled_at", "version_ts", version_local, "error")
    )


@sole_writer
def upsert_commits(commits: DataFrame, store: str) -> DataFrame:
    """Upsert commits into the version store, which has one row per feed, and return its updated contents.

    The store keeps each feed's latest commit and its latest commit with a valid version. Both are
    max aggregates, so the upsert is idempotent and batches can arrive out of order.
    """
    spark = commits.sparkSession
    existing = spark.read.schema(VERSION_STORE_SCHEMA).parquet(
        *list_active_loads(spark, store)
    )

    commit = struct("committed_at", "commit_id", "version_ts", "state")
    merged = (
        parse_commits(commits)
        .select(
            "feed",
            commit.alias("latest"),
            when(col("state") == "ok", commit).alias("latest_good"),
        )
        .unionByName(existing)
        .groupBy("feed")
        .agg(F.max("latest").alias("latest"), F.max("latest_good").alias("latest_good"))
    )
    load_path = new_load_path(spark, store, full=True)
    merged.write.parquet(load_path)

    versions = spark.read.schema(VERSION_STORE_SCHEMA).parquet(load_path)
    return versions.select(
        "feed",
        "latest.commit_id",
        "latest.committed_at",
        "latest.version_ts",
        "latest.state",
        col("latest_good.version_ts").alias("last_good_version"),
    )


def version_store_upsert(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the input commits into a version store, which may already contain older or newer commits."""
    store = store or new_shared_path(spark, "versions")
    commits = read_input(spark, tables_dir, "feed_state")

    return upsert_commits(commits, store)


def freshness_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every historical poll with the local version as of the poll time.

    The as-of join unions polls and commits into one timeline per feed, avoiding a many-to-many join.
    """
    polls = read_input(spark, tables_dir, "feed_metadata")
    commits = read_input(spark, tables_dir, "feed_state")

    hot_keys = find_hot_keys(
        polls.select("feed").unionByName(commits.select("feed")), ["feed"]
    )
    poll_events = parse_polls(polls).select(
        "feed", col("polled_at").alias("at"), "poll_id", "version_ts"
    )
    commit_events = parse_commits(commits).withColumnRenamed("committed_at", "at")
    # Commits have a null poll_id, so they sort before polls with the same timestamp.
    timeline = with_preceding_aggregates(
        poll_events.unionByName(commit_events, allowMissingColumns=True),
        ["feed"],
        ["at", "poll_id", "commit_id"],
        hot_keys,
        drop_copies=True,
        held=(
            "last",
            when(col("poll_id").isNull(), struct("commit_id", "version_ts", "state")),
        ),
    )

    remote_ts = col("version_ts")
    local_ts = col("held.version_ts")
    freshness_status = (
        when(remote_ts.isNull(), "remote_error")
        .when(col("held.state") == "unreadable", "local_error")
        .when(local_ts.isNull(), "no_local")
        .when(remote_ts > local_ts, "behind")
        .when(remote_ts < local_ts, "ahead")
        .otherwise("current")
    )
    return timeline.filter(col("poll_id").isNotNull()).select(
        "poll_id",
        "feed",
        remote_ts.alias("remote_ts"),
        "held.commit_id",
        local_ts.alias("local_ts"),
        freshness_status.alias("verdict"),
    )


def refresh_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, for each published version, when the local copy caught up with it and whether it was ever stored."""
    polls = read_input(spark, tables_dir, "feed_metadata")
    commits = read_input(spark, tables_dir, "feed_state")

    hot_keys = find_hot_keys(
        polls.select("feed").unionByName(commits.select("feed")), ["feed"]
    )
    # Published versions have second precision, so truncating committed versions does not affect the >= comparison.
    committed_versions = parse_commits(commits).withColumn(
        "version_ts", floor_timestamp(col("version_ts"), timedelta(seconds=1))
    )
    versions = (
        parse_polls(polls)
        .unionByName(committed_versions, allowMissingColumns=True)
        .filter(col("version_ts").isNotNull())
        .groupBy("feed", "version_ts")
        .agg(
            F.min("polled_at").alias("first_seen"),
            F.min("committed_at").alias("stored_at"),
        )
    )
    state = (
        when(col("stored_at").isNotNull(), "stored")
        .when(col("overtaken_at").isNotNull(), "skipped")
        .otherwise("pending")
    )
    return (
        with_preceding_aggregates(
            versions,
            ["feed"],
            ["version_ts"],
            hot_keys,
            descending=True,
            overtaken_at=("min", col("stored_at")),
        )
        .filter(col("first_seen").isNotNull())
        .withColumn("caught_up_at", least("stored_at", "overtaken_at"))
        .withColumn("lag_s", seconds_between(col("version_ts"), col("caught_up_at")))
        .select(
            "feed",
            "version_ts",
            "first_seen",
            "caught_up_at",
            "lag_s",
            state.alias("state"),
        )
    )


def publication_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each feed's median interval between versions, its version regression count, and whether an update is overdue."""
    ensure_checkpoint_dir(spark)
    polls = read_input(spark, tables_dir, "feed_metadata")

    hot_keys = find_hot_keys(polls, ["feed"])
    version = col("version_ts")
    valid_polls = parse_polls(polls).filter(version.isNotNull()).drop("error")
    versions = (
        with_preceding_aggregates(
            valid_polls,
            ["feed"],
            ["polled_at", "poll_id"],
            hot_keys,
            drop_copies=True,
            highest=("max", version),
        )
        .groupBy("feed", "version_ts")
        .agg(
            count_if(version < col("highest")).alias("regressions"),
            F.max("polled_at").alias("last_poll"),
        )
    )
    gaps = (
        with_preceding_aggregates(
            versions, ["feed"], ["version_ts"], hot_keys, earlier=("max", version)
        )
        .withColumn("gap_s", seconds_between(col("earlier"), version))
        .checkpoint()
    )
    is_overdue = seconds_between(col("newest_version"), col("last_poll")) > 2 * col(
        "median_gap_s"
    )
    return (
        gaps.groupBy("feed")
        .agg(
            count("*").alias("versions"),
            F.max(version).alias("newest_version"),
            F.sum("regressions").alias("regressions"),
            F.max("last_poll").alias("last_poll"),
        )
        .join(
            exact_medians(gaps, ["feed"], "gap_s", hot_keys).withColumnRenamed(
                "median", "median_gap_s"
            ),
            "feed",
            "left",
        )
        .select(
            "feed",
            "versions",
            "newest_version",
            "median_gap_s",
            "regressions",
            is_overdue.alias("overdue"),
        )
    )
