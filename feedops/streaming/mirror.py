"""Streaming jobs that keep the mirror up to date by ingesting new versions, snapshots and archives."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, min_by, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedops.defaults import BATCH_BYTES, ONE_SECOND_TRIGGER
from feedops.functions.file_names import latest_first_sort_key
from feedops.functions.times import format_iso_timestamp
from feedops.plans.archives import ARCHIVE_KEY, extract_blocks, split_lines
from feedops.plans.freshness import get_local_versions, parse_polls
from feedops.plans.refresh import (
    SNAPSHOTS_SCHEMA,
    bootstrap_versions,
    record_versions,
    store_snapshots,
)
from feedops.plans.snapshots import SNAPSHOT_KEY, open_snapshots
from feedops.sources import schemas
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
    releasing_scratch,
)
from feedops.sources.inputs import read_input
from feedops.sources.leases import lease
from feedops.streaming.retries import INITIAL_BACKOFF_S, RetryQueue

ANNOUNCEMENTS_SCHEMA = "feed string, version_ts timestamp_ntz, poll_id bigint"
STREAMED_LINES_SCHEMA = (
    "feed string, file_name string, period date, line_no bigint, line string, long_line_bytes bigint, fault string,"
    " outcome string"
)


def follow_new_versions(
    spark: SparkSession, inbox: str, store: str, trigger: dict = ONE_SECOND_TRIGGER
) -> StreamingQuery:
    """Append each feed version to `<store>/announcements` the first time a poll reports it.

    Versions older than one already announced are included. Polls without a version are skipped.
    """
    polls = (
        spark.readStream.schema(schemas.FEED_METADATA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/feed_metadata.parquet")
    )

    def deduplicate_polls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep one poll per version in each Arrow batch to avoid hot keys in the state store."""
        for batch in batches:
            first_polls = (
                pa.table(batch)
                .group_by(SNAPSHOT_KEY, use_threads=False)
                .aggregate([("poll_id", "min")])
            )
            yield from first_polls.rename_columns(
                {"poll_id_min": "poll_id"}
            ).to_batches()

    new_versions = (
        parse_polls(polls)
        .filter(col("version_ts").isNotNull())
        .select(*SNAPSHOT_KEY, "poll_id")
        .mapInArrow(deduplicate_polls, ANNOUNCEMENTS_SCHEMA)
        .dropDuplicates(SNAPSHOT_KEY)
    )

    def write_announcements(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_load_path(spark, f"{store}/announcements", batch_id))
        compact_loads(spark, f"{store}/announcements", ANNOUNCEMENTS_SCHEMA)

    writer = new_versions.writeStream.foreachBatch(write_announcements)
    return writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint")


def follow_snapshots(
    spark: SparkSession,
    inbox: str,
    store: str,
    tables_dir: str,
    trigger: dict = ONE_SECOND_TRIGGER,
    retry_s: float = INITIAL_BACKOFF_S,
) -> StreamingQuery:
    """Write each incoming snapshot that is newer than its feed's local version to the mirror at `store`.

    Feeds that are missing from the catalogue in `tables_dir` or have an unreadable version file are skipped.
    Only versions are compared, so arrival order does not matter and replaying a batch is idempotent.
    Each batch acquires the mirror's lease, so refreshes can run between batches. A snapshot with an unreadable file
    is retried in every batch and on every start, until its feed reaches that version or a newer one. An idle
    stream retries after `retry_s` seconds, then backs off exponentially.
    """
    ensure_checkpoint_dir(spark)
    with lease(spark, store):
        bootstrap_versions(spark, tables_dir, store)
    feeds = read_input(spark, tables_dir, "feeds")
    snapshots = (
        spark.readStream.schema(schemas.LINKED_SNAPSHOTS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/csv_snapshots.parquet")
    )
    retry_queue = RetryQueue(
        spark,
        store,
        schemas.LINKED_SNAPSHOTS,
        SNAPSHOT_KEY,
        format_iso_timestamp(col("version_ts")),
    )

    def read_local_versions() -> DataFrame:
        commits = spark.read.schema(schemas.FEED_STATE).parquet(
            *list_active_loads(spark, f"{store}/socrata/commits")
        )
        return get_local_versions(commits)

    def filter_newer_versions(versions: DataFrame) -> DataFrame:
        return (
            feeds.filter(col("family") == "socrata")
            .join(versions, "feed")
            .join(read_local_versions(), "feed", "left")
            .filter(~col("unreadable").eqNullSafe(True))
            .filter(col("local_ts").isNull() | (col("version_ts") > col("local_ts")))
        )

    @lease(spark, store)
    @releasing_scratch(spark)
    def store_newer_snapshots(batch: DataFrame, batch_id: int) -> None:
        attempted = retry_queue.added_to(batch)
        opened = open_snapshots(attempted)
        latest = (
            opened.filter(col("opening").isNotNull())
            .groupBy("feed")
            .agg(F.max("version_ts").alias("version_ts"))
        )
        updates = (
            filter_newer_versions(latest)
            .select("feed", "version_ts", "last_commit")
            .checkpoint()
        )
        faults = updates.select(
            *SNAPSHOT_KEY, lit(None).cast("string").alias("fault")
        ).limit(0)
        if not updates.isEmpty():
            faults = store_snapshots(attempted, updates, store)
            record_versions(updates.join(faults, SNAPSHOT_KEY, "left_anti"), store)
        if has_files := "fault" in opened.columns:
            faults = faults.unionByName(
                opened.select(*SNAPSHOT_KEY, "fault").dropna(subset="fault")
            )
        if has_files or attempted is not batch:
            retry_queue.settle(
                attempted,
                filter_newer_versions(faults),
                read_local_versions().withColumnRenamed("local_ts", "version_ts"),
            )

    incoming = retry_queue.waking(snapshots).filter(
        col("body").isNotNull() | col("path").isNotNull()
    )
    writer = incoming.writeStream.foreachBatch(store_newer_snapshots)
    return retry_queue.keep_waking(
        writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint"),
        retry_s,
    )


def summarise_snapshots(spark: SparkSession, store: str, tables_dir: str) -> DataFrame:
    """Return the initial version, current version and stored snapshot checksum for each Socrata feed."""
    feeds = read_input(spark, tables_dir, "feeds")
    initial_state = read_input(spark, tables_dir, "feed_state", optional=True)
    commits = spark.read.schema(schemas.FEED_STATE).parquet(
        *list_active_loads(spark, f"{store}/socrata/commits")
    )
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        *list_active_loads(spark, f"{store}/socrata/snapshots")
    )

    return (
        feeds.filter(col("family") == "socrata")
        .join(
            get_local_versions(initial_state).select(
                "feed", col("local_ts").alias("version_before")
            ),
            "feed",
            "left",
        )
        .join(
            get_local_versions(commits).select(
                "feed", col("local_ts").alias("version_after")
            ),
            "feed",
            "left",
        )
        .join(
            snapshots.withColumnRenamed("version_ts", "version_after"),
            ["feed", "version_after"],
            "left",
        )
        .withColumn("updated", ~col("version_after").eqNullSafe(col("version_before")))
        .select(
            "feed",
            "version_before",
            "version_after",
            "updated",
            col("sha256").alias("stored_sha256"),
        )
    )


def follow_archives(
    spark: SparkSession,
    inbox: str,
    store: str,
    tables_dir: str,
    trigger: dict = ONE_SECOND_TRIGGER,
    retry_s: float = INITIAL_BACKOFF_S,
) -> StreamingQuery:
    """Extract incoming archives and append the lines of each target member to the table `<store>/lines`.

    The table is partitioned by outcome. A rejected archive produces one row with the rejection reason as its outcome,
    and an empty member one row with outcome 'extracted'; both have a null line. A replayed batch replaces its own load.
    An archive with an unreadable file produces a row with `fault` set, and is retried in every batch and on
    every start until it is read or redelivered. An idle stream retries after `retry_s` seconds, then backs off
    exponentially.
    """
    feeds = read_input(spark, tables_dir, "feeds")
    archives = (
        spark.readStream.schema(schemas.LINKED_ARCHIVES)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/archives.parquet")
    )
    retry_queue = RetryQueue(
        spark, store, schemas.LINKED_ARCHIVES, ARCHIVE_KEY, col("file_name")
    )

    @releasing_scratch(spark)
    def extract_batch(batch: DataFrame, batch_id: int) -> None:
        attempted = retry_queue.added_to(batch, batch_id)
        load_path = new_load_path(spark, f"{store}/lines", batch_id)
        lines = split_lines(extract_blocks(attempted, feeds)).to(
            StructType.fromDDL(STREAMED_LINES_SCHEMA)
        )
        lines.write.partitionBy("outcome").parquet(load_path)
        unreadable = (
            spark.read.schema(STREAMED_LINES_SCHEMA)
            .parquet(load_path)
            .filter(col("outcome") == "unreadable")
        )
        retry_queue.settle(
            attempted, unreadable.dropna(subset="fault"), attempted, batch_id
        )
        compact_loads(
            spark, f"{store}/lines", STREAMED_LINES_SCHEMA, partition_by=["outcome"]
        )

    writer = retry_queue.waking(archives).writeStream.foreachBatch(extract_batch)
    return retry_queue.keep_waking(
        writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint"),
        retry_s,
    )


def summarise_extractions(spark: SparkSession, store: str) -> DataFrame:
    """Return each feed's extracted and rejected archive counts, line count and latest extracted archive.

    An archive with an unreadable file counts as rejected until it is read successfully.
    """
    lines = read_current_rows(spark, f"{store}/lines", STREAMED_LINES_SCHEMA, [])

    is_extracted = col("outcome") == "extracted"
    return (
        lines.groupBy(*ARCHIVE_KEY, "period", "outcome")
        .agg(
            count("line").alias("line_count"),
            bool_or(col("fault").isNull()).alias("was_read"),
        )
        .withColumn(
            "was_ever_read", bool_or("was_read").over(Window.partitionBy(*ARCHIVE_KEY))
        )
        .filter(col("was_read") == col("was_ever_read"))
        .groupBy("feed")
        .agg(
            count_if(is_extracted).alias("extracted"),
            count_if(~is_extracted).alias("rejected"),
            F.sum("line_count").alias("line_count"),
            min_by("file_name", when(is_extracted, latest_first_sort_key())).alias(
                "newest_file"
            ),
        )
    )
