"""Download progress metrics: running totals, throttled samples, and load on workers and publisher hosts.

A download consists of the events for one feed and run_id, ordered by ts and seq. Events may be duplicated, late
or missing, so a download starts at its first event of any kind. Only chunk events contribute bytes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    regexp_extract,
    sequence,
    struct,
    timestamp_add,
    try_divide,
    when,
    zeroifnull,
)

from feedops.defaults import FINAL_STATUSES, SAMPLE_INTERVAL_S
from feedops.functions.times import (
    epoch_micros,
    floor_timestamp,
    seconds_between,
    periods_between,
)
from feedops.operators.hot_keys import (
    exact_medians,
    find_hot_keys,
    with_preceding_aggregates,
)
from feedops.operators.throttle import throttle
from feedops.sources import schemas
from feedops.sources.folders import ensure_checkpoint_dir, new_scratch_path
from feedops.sources.inputs import read_input

DOWNLOAD_KEY = ["feed", "run_id"]
EVENT_ORDER = ["ts", "seq"]

BYTES_PER_MB = 1024 * 1024

# Lower bound on the elapsed time in speed calculations, to avoid inflated rates at the start of a download.
MIN_ELAPSED_S = 0.1

# The number of consecutive seq values per block; see `with_slots`.
SLOTS_PER_BLOCK = 16

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def event_bytes() -> Column:
    """Return the bytes an event adds to its download: 0 for non-chunk events and chunks of unknown size."""
    return coalesce(when(col("kind") == "chunk", col("chunk_bytes")), lit(0))


def with_running_totals(
    progress: DataFrame, hot_keys: DataFrame | None, **extra_aggs: tuple[str, Column]
) -> DataFrame:
    """Deduplicate events and add `bytes`, the inclusive running `total_bytes`, and the download's `started_at`.

    Aggregates in `extra_aggs` are passed to `with_preceding_aggregates` and share the same shuffle and sort.
    """
    events = with_preceding_aggregates(
        progress.withColumn("bytes", event_bytes()).drop("chunk_bytes"),
        DOWNLOAD_KEY,
        EVENT_ORDER,
        hot_keys,
        drop_copies=True,
        total_bytes=("sum", col("bytes")),
        started_at=("min", col("ts")),
        **extra_aggs,
    )
    return events.withColumns(
        {
            "total_bytes": coalesce("total_bytes", lit(0)) + col("bytes"),
            "started_at": coalesce("started_at", "ts"),
        }
    )


def with_rates(chunks: DataFrame) -> DataFrame:
    """Add `elapsed_s`, `mb` and `mb_per_s` to rows that have `started_at`, `ts` and `total_bytes`."""
    return (
        chunks.withColumn("elapsed_s", seconds_between(col("started_at"), col("ts")))
        .withColumn("mb", col("total_bytes") / BYTES_PER_MB)
        .withColumn("mb_per_s", col("mb") / greatest("elapsed_s", lit(MIN_ELAPSED_S)))
    )


def with_slots(progress: DataFrame) -> DataFrame:
    """Add block and slot columns so that an aggregation can deduplicate events without an extra shuffle.

    Consecutive seq values share a `block`, and each has its own `slot` within it. Keeping one value
    per `chunk_slot` collapses duplicate chunks. Each task can therefore pre-aggregate its rows into
    blocks before the shuffle, and group size stays bounded however long the download is.
    """
    slot = pmod("seq", lit(SLOTS_PER_BLOCK))
    return progress.withColumns(
        {
            "block": col("seq") - slot,
            "slot": slot,
            "chunk_slot": when(col("kind") == "chunk", slot),
            "bytes": event_bytes(),
        }
    )


def slot_aggregates(col_name: str) -> list[Column]:
    """Return one aggregate per slot of a block: the minimum of `col_name` for its chunk, or null if it has no chunk."""
    chunk_slot = col("chunk_slot")
    value = col(col_name)
    return [F.min(when(chunk_slot == slot, value)) for slot in range(SLOTS_PER_BLOCK)]


def block_total_columns(slot_sizes: list[Column]) -> list[Column]:
    """Return a block's `chunks` count and total `bytes`, given the chunk size in each slot."""
    chunk_count = sum(size.isNotNull().cast("int") for size in slot_sizes)
    return [
        chunk_count.alias("chunks"),
        sum(zeroifnull(size) for size in slot_sizes).alias("bytes"),
    ]


def aggregate_downloads(progress: DataFrame) -> DataFrame:
    """Return each download's worker, time range, size and average speed. Only `event_rows` includes duplicates."""
    # Within a block this key sorts events like (ts, seq), and unlike a struct it allows hash aggregation.
    sort_key = epoch_micros(col("ts")) * SLOTS_PER_BLOCK + col("slot")
    blocks = (
        with_slots(progress)
        .withColumn("position", sort_key)
        .groupBy(*DOWNLOAD_KEY, "worker", "block")
        .agg(
            *block_total_columns(slot_aggregates("bytes")),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            min_by("seq", "position").alias("first_seq"),
            max_by("seq", "position").alias("last_seq"),
            bool_or(col("kind") == "finish").alias("finished"),
            count("*").alias("event_rows"),
        )
    )
    return (
        blocks.groupBy(*DOWNLOAD_KEY)
        .agg(
            min_by("worker", struct("first_ts", "first_seq")).alias("worker"),
            F.min("first_ts").alias("started_at"),
            F.max("last_ts").alias("last_event_at"),
            max_by("last_seq", struct("last_ts", "last_seq")).alias("last_seq"),
            F.sum("chunks").alias("chunks"),
            F.sum("bytes").alias("total_bytes"),
            bool_or("finished").alias("finished"),
            F.sum("event_rows").alias("event_rows"),
        )
        .withColumn(
            "duration_s", seconds_between(col("started_at"), col("last_event_at"))
        )
        .withColumn(
            "mb_per_s",
            col("total_bytes")
            / BYTES_PER_MB
            / greatest("duration_s", lit(MIN_ELAPSED_S)),
        )
    )


def get_active_download_samples(
    progress: DataFrame, interval_s: float = SAMPLE_INTERVAL_S
) -> DataFrame:
    """Return the latest sample for each feed whose latest download is unfinished and has at least one sample."""
    spark = progress.sparkSession
    latest_downloads = (
        progress.groupBy(*DOWNLOAD_KEY)
        .agg(F.min("ts"), bool_or(col("kind") == "finish"), count("*"))
        .toDF(*DOWNLOAD_KEY, "started_at", "finished", "events")
        .groupBy("feed")
        .agg(
            F.max(struct("started_at", "run_id", "finished", "events")).alias("newest")
        )
    )
    # Materialize the active downloads so that Spark knows their size. If they are small enough it broadcasts them,
    # and only their events are shuffled and throttled.
    scratch_path = new_scratch_path(spark, "running-downloads")
    latest_downloads.filter(~col("newest.finished")).select(
        "feed", "newest.run_id", "newest.events"
    ).write.parquet(scratch_path)
    active_downloads = spark.read.schema(
        "feed string, run_id string, events bigint"
    ).parquet(scratch_path)

    hot_keys = find_hot_keys(active_downloads, DOWNLOAD_KEY, size="events")
    events = progress.join(active_downloads, DOWNLOAD_KEY, "left_semi")
    if hot_keys is not None:
        # Rebalance because AQE only splits a skewed join if the next operator does not reuse the join's partitioning.
        events = events.hint("rebalance")
    events = with_running_totals(
        events, hot_keys, first_event=("min", struct(*EVENT_ORDER, "worker"))
    )
    samples = throttle(
        events.filter(col("kind") == "chunk"),
        DOWNLOAD_KEY,
        EVENT_ORDER,
        hot_keys,
        "started_at",
        interval_s,
    )
    return (
        with_rates(samples)
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            F.max(struct(*EVENT_ORDER, "first_event.worker", "mb", "mb_per_s")).alias(
                "last"
            )
        )
        .select(*DOWNLOAD_KEY, "last.worker", "last.ts", "last.mb", "last.mb_per_s")
    )


def running_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cumulative bytes and average speed of each download at every chunk."""
    progress = (
        spark.read.schema(schemas.PROGRESS)
        .parquet(f"{tables_dir}/progress.parquet")
        .drop("worker")
    )

    chunks = with_running_totals(
        progress, find_hot_keys(progress, DOWNLOAD_KEY)
    ).filter(col("kind") == "chunk")
    return with_rates(chunks).select(
        *DOWNLOAD_KEY, "seq", "ts", "total_bytes", "elapsed_s", "mb", "mb_per_s"
    )


def progress_samples(
    spark: SparkSession, tables_dir: str, interval_s: float = SAMPLE_INTERVAL_S
) -> DataFrame:
    """Return each download's progress samples, at least `interval_s` apart. Shorter downloads have no samples."""
    progress = (
        spark.read.schema(schemas.PROGRESS)
        .parquet(f"{tables_dir}/progress.parquet")
        .drop("worker")
    )

    hot_keys = find_hot_keys(progress, DOWNLOAD_KEY)
    chunks = (
        with_running_totals(progress, hot_keys)
        .filter(col("kind") == "chunk")
        .drop("kind", "bytes")
    )
    samples = throttle(
        chunks, DOWNLOAD_KEY, EVENT_ORDER, hot_keys, "started_at", interval_s
    )
    return with_rates(samples).select(*DOWNLOAD_KEY, "seq", "ts", "mb", "mb_per_s")


def download_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each download's size, duration and speed, with the final status its run logged for the feed's family."""
    progress = spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet"
    )
    feeds = read_input(spark, tables_dir, "feeds")
    history = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    # Rebalance because AQE only splits a skewed join if neither side comes directly from an aggregate on the join key.
    step_statuses = (
        history.filter(col("status").isin(*FINAL_STATUSES))
        .groupBy("run_id", "worker", col("update_type").alias("family"))
        .agg(min_by("status", struct("ts", "seq")).alias("step_status"))
        .hint("rebalance")
    )
    return (
        aggregate_downloads(progress)
        .join(feeds, "feed", "left")
        .join(step_statuses, ["worker", "run_id", "family"], "left")
        .select(
            *DOWNLOAD_KEY,
            "worker",
            "family",
            "started_at",
            "duration_s",
            "chunks",
            "total_bytes",
            "mb_per_s",
            "finished",
            "step_status",
        )
    )


def download_stalls(
    spark: SparkSession, tables_dir: str, threshold_s: float = 60
) -> DataFrame:
    """Return the gaps longer than `threshold_s` between consecutive events of a download."""
    progress = (
        spark.read.schema(schemas.PROGRESS)
        .parquet(f"{tables_dir}/progress.parquet")
        .drop("worker")
    )

    return (
        with_running_totals(
            progress,
            find_hot_keys(progress, DOWNLOAD_KEY),
            stalled_at=("max", col("ts")),
        )
        .filter(col("ts") - col("stalled_at") > timedelta(seconds=threshold_s))
        .select(
            *DOWNLOAD_KEY,
            "seq",
            "stalled_at",
            col("ts").alias("resumed_at"),
            seconds_between(col("stalled_at"), col("ts")).alias("stall_s"),
            col("kind").alias("ended_by"),
            (col("total_bytes") - col("bytes")).alias("bytes_before"),
        )
    )


def slow_downloads(
    spark: SparkSession,
    tables_dir: str,
    min_peers: int = 5,
    share_of_median: float = 0.25,
) -> DataFrame:
    """Return finished downloads slower than `share_of_median` of the exact median speed for their worker and family."""
    ensure_checkpoint_dir(spark)
    progress = spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet"
    )
    feeds = read_input(spark, tables_dir, "feeds")

    peer_key = ["worker", "family"]
    speeds = (
        aggregate_downloads(progress)
        .filter(col("finished") & (col("total_bytes") > 0))
        .join(feeds, "feed")
        .select(*DOWNLOAD_KEY, *peer_key, "mb_per_s")
        .checkpoint()
    )
    median_speeds = exact_medians(
        speeds, peer_key, "mb_per_s", find_hot_keys(speeds, peer_key)
    )
    return (
        speeds.join(median_speeds.filter(col("members") >= min_peers), peer_key)
        .filter(col("mb_per_s") < col("median") * share_of_median)
        .select(
            *speeds.columns,
            col("median").alias("median_mb_per_s"),
            col("members").alias("peers"),
        )
    )


def download_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each hour's download count, peak concurrency, and the time the peak was first reached.

    A download spans the half-open interval [first event, last event). Intervals are split at hour
    boundaries, so each hour gets an independent sweep line starting from zero. The running sum has two
    levels, instants within a second and seconds within an hour, so window size is bounded for any number of workers.
    """
    progress = spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet"
    )

    hour = timedelta(hours=1)
    start_ts = col("began")
    end_ts = col("ended")
    hour_start = col("hour_start")
    hourly_intervals = (
        progress.groupBy(*DOWNLOAD_KEY)
        .agg(F.min("ts").alias("began"), F.max("ts").alias("ended"))
        .filter(start_ts < end_ts)
        .withColumn("first_hour", floor_timestamp(start_ts, hour))
        .withColumn(
            "hours_on",
            explode(sequence(lit(0), periods_between(col("first_hour"), end_ts, hour))),
        )
        .withColumn("hour_start", timestamp_add("HOUR", "hours_on", "first_hour"))
        .filter(hour_start < end_ts)
    )
    start_event = struct(
        greatest(start_ts, hour_start).alias("instant"), lit(1).alias("change")
    )
    end_event = struct(
        least(end_ts, hour_start + hour).alias("instant"), lit(-1).alias("change")
    )
    deltas = (
        hourly_intervals.select("hour_start", inline(array(start_event, end_event)))
        .groupBy("hour_start", "instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("begun")
        )
        .withColumn("second", floor_timestamp(col("instant"), timedelta(seconds=1)))
    )

    first_peak_ts = min_by("instant", struct(-col("level"), "instant"))
    second_window = Window.partitionBy("hour_start", "second").orderBy("instant")
    per_second_stats = (
        deltas.withColumn("level", F.sum("change").over(second_window))
        .groupBy("hour_start", "second")
        .agg(
            F.sum("change").alias("change"),
            F.sum("begun").alias("begun"),
            F.max("level").alias("level"),
            first_peak_ts.alias("instant"),
        )
    )
    prior_concurrency = F.sum("change").over(
        Window.partitionBy("hour_start").orderBy("second")
    ) - col("change")
    return (
        per_second_stats.withColumn("level", prior_concurrency + col("level"))
        .groupBy("hour_start")
        .agg(
            F.sum("begun").alias("downloads"),
            F.max("level").alias("peak"),
            first_peak_ts.alias("peak_at"),
        )
    )


def host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return bytes, download and feed counts per publisher host and UTC day, with each host's share of daily bytes."""
    ensure_checkpoint_dir(spark)
    progress = spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet"
    )
    feeds = read_input(spark, tables_dir, "feeds")

    daily_by_feed = (
        with_slots(progress.filter(col("kind") == "chunk"))
        .groupBy(*DOWNLOAD_KEY, col("ts").cast("date").alias("utc_date"), "block")
        .agg(*block_total_columns(slot_aggregates("bytes")))
        .groupBy("feed", "utc_date")
        .agg(F.sum("bytes").alias("bytes"), count_distinct("run_id").alias("downloads"))
    )
    host = lower(regexp_extract("url", "://([^/:?]*)", 1))
    daily_by_host = (
        daily_by_feed.join(feeds, "feed", "left")
        .groupBy(when(host != "", host).otherwise("unknown").alias("host"), "utc_date")
        .agg(
            F.sum("bytes").alias("total_bytes"),
            F.sum("downloads").alias("downloads"),
            count("*").alias("feeds"),
        )
        .checkpoint()
    )
    # Small enough to broadcast: one row per calendar day.
    daily_totals = broadcast(
        daily_by_host.groupBy("utc_date").agg(F.sum("total_bytes").alias("day_bytes"))
    )
    day_share = try_divide("total_bytes", "day_bytes").alias("day_share")
    return daily_by_host.join(daily_totals, "utc_date").select(
        *daily_by_host.columns, day_share
    )


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of the download speed at each chunk, per family and UTC day."""
    progress = (
        spark.read.schema(schemas.PROGRESS)
        .parquet(f"{tables_dir}/progress.parquet")
        .drop("worker")
    )
    feeds = read_input(spark, tables_dir, "feeds")

    chunks = with_running_totals(
        progress, find_hot_keys(progress, DOWNLOAD_KEY)
    ).filter(col("kind") == "chunk")
    quantiles = percentile_approx("mb_per_s", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        with_rates(chunks)
        .join(feeds, "feed", "left")
        .fillna({"family": "unknown"})
        .groupBy("family", col("ts").cast("date").alias("utc_date"))
        .agg(
            count("*").alias("chunks"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )


def approx_heavy_feeds(
    spark: SparkSession, tables_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the feeds that account for at least `min_share` of the progress rows, including duplicates.

    With partial aggregation, only one counter per feed and task is shuffled. That costs about
    as much as a sketch would, and the resulting counts are exact.
    """
    progress = spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet"
    )

    return (
        progress.groupBy("feed")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", progress.agg(count("*")).scalar())
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
