"""Import plain files of any size into the mirror, load its payloads into tables, and export it as plain files.

Payloads are streamed without decoding, so they are preserved byte for byte.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from feedops.defaults import CHECK_DATE, FAMILIES, MONTHLY_FAMILIES
from feedops.functions.file_names import (
    is_eligible,
    extract_month_token,
    latest_first_sort_key,
    parse_month,
)
from feedops.plans.archives import (
    ARCHIVE_KEY,
    BLOCK_SCHEMA,
    REPORT_SCHEMA,
    extract_blocks,
    parse_reports,
    split_lines,
)
from feedops.plans.faults import record_attempts
from feedops.plans.freshness import parse_commits
from feedops.plans.refresh import (
    LISTING_SCHEMA,
    bootstrap_listing,
    read_current_files,
    read_current_snapshots,
    read_current_versions,
    nightly_refresh,
    record_versions,
    run_families,
    store_files,
    store_snapshots,
)
from feedops.plans.snapshots import (
    CARRIER_SCHEMA,
    CARRIER_LAYOUT,
    USABLE_BODY_PATTERN,
    carrier_records,
    read_file_records,
)
from feedops.sources import schemas
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
    new_scratch_path,
    new_shared_path,
)
from feedops.sources.inputs import read_input
from feedops.sources.landing import (
    list_files,
    read_files,
    ingest_file_payloads,
    write_files,
)
from feedops.sources.leases import sole_writer

# Both tables have three `section` partitions, replaced together in a single write: 'valid' rows, 'quarantine' rows
# with a rejection reason, and 'payloads', with one row per feed whose reason is set if the payload failed to load.
_LOADED_BASE_SCHEMA = "feed string, sha256 string, size_bytes bigint, row_no bigint, reason string, bad_value string"
LOADED_CARRIERS_SCHEMA = f"{_LOADED_BASE_SCHEMA}, {CARRIER_SCHEMA}, section string"
LOADED_REPORTS_SCHEMA = f"{_LOADED_BASE_SCHEMA}, {REPORT_SCHEMA}, section string"


@sole_writer
def adopt_mirror(
    spark: SparkSession, tables_dir: str, folder: str, store: str
) -> DataFrame:
    """Import the plain files under `folder` into the mirror `store` and return each file's outcome.

    A socrata feed requires `<feed>/<feed>.csv` and `<feed>/<feed>_metadata.json`; for a monthly feed, the latest
    eligible archive is imported. Other files are 'uncatalogued', 'stray' or 'superseded', or 'no_version' or
    'no_snapshot' if their companion file is missing. An 'unreadable' required file blocks only its own feed and is
    recorded in the fault table. The source folder is never modified. If the mirror already has a later version of
    a feed, or any of its archives, that data is retained, so a rerun is idempotent apart from retrying failed files.
    """
    ensure_checkpoint_dir(spark)
    feeds = read_input(spark, tables_dir, "feeds")
    files = (
        list_files(spark, folder)
        .join(feeds, "feed", "left")
        .withColumn("side", lit("local"))
    )

    file_name = col("file_name")
    is_socrata = col("family") == "socrata"
    is_snapshot = is_socrata & (file_name == concat("feed", lit(".csv")))
    is_sidecar = is_socrata & (file_name == concat("feed", lit("_metadata.json")))
    is_archive = ~is_socrata & is_eligible() & ~file_name.contains("/")
    sidecars = read_files(files.filter(is_sidecar).select("feed", "path"))
    sidecars = sidecars.withColumn(
        "sidecar", make_valid_utf8(col("body").cast("string"))
    )
    versions = parse_commits(
        sidecars.select("feed", "sidecar", col("fault").alias("sidecar_fault"))
    )
    payload_names = (
        files.filter(is_snapshot | is_archive)
        .withColumn("period", parse_month(extract_month_token()))
        .groupBy("feed")
        .agg(min_by("file_name", latest_first_sort_key()).alias("payload_name"))
    )
    outcome = (
        when(col("family").isNull(), "uncatalogued")
        .when(~(is_snapshot | is_sidecar | is_archive), "stray")
        .when(is_archive & (file_name != col("payload_name")), "superseded")
        .when(is_socrata & col("version_ts").isNull(), "no_version")
        .when(col("payload_name").isNull(), "no_snapshot")
        .otherwise("adopted")
    )
    classified_files = (
        files.join(
            payload_names.join(versions, "feed", "full").hint("rebalance"),
            "feed",
            "left",
        )
        .withColumn("outcome", outcome)
        .withColumn("version_ts", when(col("outcome") == "adopted", col("version_ts")))
        .select(
            *ARCHIVE_KEY,
            "family",
            "path",
            "size_bytes",
            "outcome",
            "version_ts",
            "sidecar_fault",
        )
    )
    file_outcomes = ingest_file_payloads(classified_files, inline_bytes=-1).checkpoint()

    adopted = file_outcomes.filter(
        (col("outcome") == "adopted") & col("fault").isNull()
    ).drop("fault")
    current_versions = read_current_versions(spark, store).withColumnRenamed(
        "version_ts", "held_ts"
    )
    snapshots = adopted.filter(is_snapshot).join(current_versions, "feed", "left")
    version_ts = col("version_ts")
    pending_snapshots = snapshots.filter(version_ts >= coalesce("held_ts", version_ts))
    faults = store_snapshots(
        adopted.filter(is_snapshot), pending_snapshots, store
    ).select("feed", "fault")
    new_versions = snapshots.filter(
        col("held_ts").isNull() | (version_ts > col("held_ts"))
    ).join(faults, "feed", "left_anti")
    if (
        not list_active_loads(spark, f"{store}/socrata/commits")
        or not new_versions.isEmpty()
    ):
        record_versions(new_versions, store)

    for family in MONTHLY_FAMILIES:
        listing_paths = list_active_loads(spark, f"{store}/{family}/listing")
        current_listing = spark.read.schema(LISTING_SCHEMA).parquet(*listing_paths)
        archives = adopted.filter(col("family") == family)
        missing_archives = archives.join(
            current_listing.filter(col("sha256").isNotNull()), "feed", "left_anti"
        )
        if not listing_paths or not missing_archives.isEmpty():
            stored, failed = store_files(archives, missing_archives, store, family)
            updated_listing = current_listing.join(
                stored, "feed", "left_anti"
            ).unionByName(stored)
            updated_listing.write.parquet(
                new_load_path(spark, f"{store}/{family}/listing", full=True)
            )
            faults = faults.union(failed.select("feed", "fault"))

    # A payload can fail while its size and checksum are computed, or later while it is copied.
    is_adopted = col("outcome") == "adopted"
    has_payload_fault = col("payload_fault").isNotNull()
    faults = faults.union(
        file_outcomes.filter(is_adopted & ~is_sidecar).select("feed", "fault").dropna()
    )
    cause = when(is_sidecar, col("sidecar_fault")).when(
        is_adopted, col("payload_fault")
    )
    outcome = when(col("cause").isNotNull(), "unreadable").when(
        is_adopted & has_payload_fault, "no_snapshot"
    )
    file_outcomes = (
        file_outcomes.join(faults.toDF("feed", "payload_fault"), "feed", "left")
        .withColumn("cause", cause)
        .withColumn("outcome", outcome.otherwise(col("outcome")))
        .withColumn("version_ts", when(is_adopted, version_ts))
    )
    required_files = file_outcomes.filter(
        is_sidecar | col("outcome").isin("adopted", "unreadable")
    )
    record_attempts(
        required_files.withColumnRenamed("file_name", "file"), store, "adoption"
    )
    return file_outcomes.select(
        *ARCHIVE_KEY, "size_bytes", "sha256", "outcome", "version_ts"
    )


@sole_writer
def refresh_and_load(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    check_date: date = CHECK_DATE,
) -> DataFrame:
    """Refresh all feeds, load payloads into `<store>/carriers` and `<store>/reports`, and summarise each updated feed.

    Only the payloads of stale feeds are fetched. Any stored payload that differs from the last one loaded
    replaces its feed's rows, so a rerun is idempotent and recovers from a failed run. A stored payload
    that cannot be read is marked 'unreadable', recorded in the fault table, and retried by the next run.
    """
    store = store or new_shared_path(spark, "mirror")
    feeds = read_input(spark, tables_dir, "feeds")

    def load_payloads() -> None:
        loaded = _load_carriers(spark, store).unionByName(
            _load_reports(spark, feeds, store), allowMissingColumns=True
        )
        cause = when(col("reason") == "unreadable", col("bad_value")).alias("cause")
        attempts = loaded.filter(col("section") == "payloads").select(
            "feed", col("sha256").alias("file"), cause
        )
        record_attempts(attempts, store, "load")

    for family in MONTHLY_FAMILIES:
        bootstrap_listing(spark, tables_dir, store, family, with_payloads=False)
    _, outcomes_by_family = run_families(
        spark, tables_dir, store, FAMILIES, check_date, afterwards=load_payloads
    )

    updated_feeds = feeds.limit(0).select("feed", "family")
    for family, outcomes in outcomes_by_family.items():
        updated_feeds = updated_feeds.union(
            outcomes.filter(col("outcome") == "updated").select("feed", lit(family))
        )
    carriers = read_current_rows(
        spark, f"{store}/carriers", LOADED_CARRIERS_SCHEMA, ["feed"]
    )
    reports = read_current_rows(
        spark, f"{store}/reports", LOADED_REPORTS_SCHEMA, ["feed"]
    )
    is_valid = col("section") == "valid"
    failure_reason = when(col("section") == "payloads", col("reason"))
    totals = (
        carriers.unionByName(reports, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            F.max("size_bytes").alias("stored_bytes"),
            F.max("sha256").alias("stored_sha256"),
            coalesce(F.max(failure_reason), lit("loaded")).alias("load_state"),
            count_if(is_valid).alias("valid_rows"),
            count_if(col("section") == "quarantine").alias("invalid_rows"),
            zeroifnull(F.sum(when(is_valid, coalesce("power_units", "points")))).alias(
                "control_total"
            ),
        )
    )
    return updated_feeds.join(totals, "feed")


def _read_processed_payloads(spark: SparkSession, table: str, schema: str) -> DataFrame:
    df = read_current_rows(spark, table, schema, ["feed"])
    return df.filter(
        (col("section") == "payloads") & ~col("reason").eqNullSafe("unreadable")
    )


def _upsert_loaded_rows(df: DataFrame, table: str, schema: str) -> DataFrame:
    spark = df.sparkSession
    load_path = new_load_path(df.sparkSession, table)
    df.write.partitionBy("section").parquet(load_path)
    compact_loads(spark, table, schema, ["feed"], partition_by=["section"])
    return spark.read.schema(schema).parquet(load_path)


def _load_carriers(spark: SparkSession, store: str) -> DataFrame:
    table = f"{store}/carriers"
    payload_key = ["feed", "sha256", "size_bytes"]
    processed = _read_processed_payloads(spark, table, LOADED_CARRIERS_SCHEMA)
    pending = read_current_snapshots(spark, store).join(
        processed, payload_key, "left_anti"
    )

    inline_snapshots = pending.filter(col("path").isNull()).withColumn(
        "body", col("body").cast("string")
    )
    inline_snapshots = inline_snapshots.withColumn(
        "is_usable", col("body").rlike(USABLE_BODY_PATTERN)
    )
    # Replace the body of an unusable snapshot with a placeholder header so that it still produces record 0.
    inline_snapshots = inline_snapshots.withColumn(
        "body", when(col("is_usable"), col("body")).otherwise("header")
    )
    file_snapshots = pending.filter(col("path").isNotNull()).drop("body")
    is_header = col("record_no") == 0
    unreadable_reason = when(col("fault").isNotNull(), "unreadable")
    rows = (
        carrier_records(inline_snapshots)
        .unionByName(read_file_records(file_snapshots), allowMissingColumns=True)
        .withColumn("bad_value", coalesce("fault", "bad_value"))
        .withColumn(
            "reason",
            unreadable_reason.when(~col("is_usable"), "bad_header").when(
                ~is_header, col("reason")
            ),
        )
        .withColumn(
            "section",
            when(is_header, "payloads")
            .when(isnull("reason"), "valid")
            .otherwise("quarantine"),
        )
        .select(
            *payload_key,
            col("record_no").alias("row_no"),
            "reason",
            "bad_value",
            *CARRIER_LAYOUT,
            "section",
        )
    )
    return _upsert_loaded_rows(rows, table, LOADED_CARRIERS_SCHEMA)


def _load_reports(spark: SparkSession, feeds: DataFrame, store: str) -> DataFrame:
    table = f"{store}/reports"
    payload_key = ["feed", "sha256", "size_bytes"]
    processed = _read_processed_payloads(spark, table, LOADED_REPORTS_SCHEMA)
    files = read_current_files(spark, store)
    scratch_dir = new_scratch_path(spark, "due-archives")

    latest_fetch_order = struct(
        -col("fetch_no"), ~col("file_name").endswith(".zip"), latest_first_sort_key()
    )
    (
        files.join(feeds, "feed")
        .withColumn("period", parse_month(extract_month_token()))
        .groupBy("feed")
        .agg(
            min_by(
                struct("file_name", "sha256", "size_bytes"), latest_fetch_order
            ).alias("file")
        )
        .select("feed", "file.*")
        .join(processed, payload_key, "left_anti")
        .write.parquet(f"{scratch_dir}/names")
    )
    pending = spark.read.schema(LISTING_SCHEMA).parquet(f"{scratch_dir}/names")
    # Drop the content of members with an unexpected header; only the result of the header check is needed.
    blocks = extract_blocks(files.join(pending, ARCHIVE_KEY, "left_semi"), feeds)
    blocks.withColumn(
        "content", when(col("has_report_header"), col("content"))
    ).write.parquet(f"{scratch_dir}/blocks")
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{scratch_dir}/blocks")

    has_header = col("has_report_header")
    is_valid = col("report").isNotNull()
    unreadable_reason = when(col("fault").isNotNull(), "unreadable")
    header_checks = blocks.filter(col("block_no") == 0).select(
        "feed", has_header, "fault"
    )
    payloads = pending.join(header_checks, "feed", "left").select(
        *payload_key,
        unreadable_reason.when(has_header.isNull(), "not_extracted")
        .when(~has_header, "bad_header")
        .alias("reason"),
        col("fault").alias("bad_value"),
        lit("payloads").alias("section"),
    )
    rows = (
        parse_reports(split_lines(blocks.filter(has_header)))
        .filter(col("is_report"))
        .select(
            "feed",
            col("line_no").alias("row_no"),
            when(~is_valid, "invalid_report").alias("reason"),
            when(~is_valid, col("line")).alias("bad_value"),
            "report.*",
            when(is_valid, "valid").otherwise("quarantine").alias("section"),
        )
    )
    return _upsert_loaded_rows(
        rows.unionByName(payloads, allowMissingColumns=True),
        table,
        LOADED_REPORTS_SCHEMA,
    )


@sole_writer
def mirror_export(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    folder: str | None = None,
    check_date: date = CHECK_DATE,
) -> DataFrame:
    """Run the nightly refresh, export the mirror as plain files under the new `folder`, and list those files.

    The files are `snapshots/<feed>/<feed>.csv`, `versions/<feed>/<feed>_metadata.json`,
    `local/<feed>/<archive>` and `extracted/<feed>/<target name>`, copied byte for byte. If several archives
    of a feed share a target name, the latest one is exported. The catalogue is written to `feeds.csv`,
    so the export can be re-ingested as a landing folder.
    """
    store = store or new_shared_path(spark, "mirror")
    folder = folder or new_shared_path(spark, "export")
    feeds = read_input(spark, tables_dir, "feeds")
    nightly_refresh(spark, tables_dir, store, check_date)
    commits = spark.read.schema(schemas.FEED_STATE).parquet(
        *list_active_loads(spark, f"{store}/socrata/commits")
    )

    latest_sidecar = max_by(
        coalesce("sidecar", lit("")), struct("committed_at", "commit_id")
    )
    versions = commits.groupBy("feed").agg(latest_sidecar.alias("sidecar"))
    blocks = read_current_rows(
        spark, f"{store}/extracted", BLOCK_SCHEMA, ["feed"]
    ).filter(col("outcome") == "extracted")
    latest_archives = blocks.groupBy("feed", "target_name").agg(
        min_by("file_name", latest_first_sort_key()).alias("file_name")
    )
    members = blocks.join(latest_archives.hint("rebalance"), ARCHIVE_KEY, "left_semi")

    single_part_no = lit(0)
    null_path = lit(None).cast("string")
    snapshots = read_current_snapshots(spark, store)
    sections = {
        "snapshots": snapshots.select(
            "feed", concat("feed", lit(".csv")), single_part_no, "body", "path"
        ),
        "versions": versions.select(
            "feed",
            concat("feed", lit("_metadata.json")),
            single_part_no,
            "sidecar",
            null_path,
        ),
        "local": read_current_files(spark, store).select(
            *ARCHIVE_KEY, single_part_no, "body", "path"
        ),
        "extracted": members.select(
            "feed", "target_name", "block_no", "content", null_path
        ),
    }
    feeds.write.csv(f"{folder}/feeds.csv", header=True, escape='"', quoteAll=True)
    listings = []
    for section, parts in sections.items():
        write_files(
            parts.toDF("feed", "file_name", "part_no", "content", "path"),
            f"{folder}/{section}",
        )
        exported_files = list_files(spark, f"{folder}/{section}")
        listings.append(
            exported_files.select(
                lit(section).alias("section"), *ARCHIVE_KEY, "size_bytes"
            )
        )
    return reduce(DataFrame.unionByName, listings)
