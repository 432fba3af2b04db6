"""Streaming jobs over download events: live progress, throttled samples, throughput and periodic worker status."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from feedops.defaults import (
    BATCH_BYTES,
    ONE_SECOND_TRIGGER,
    SAMPLE_INTERVAL_S,
    SPARK_CONF,
)
from feedops.functions.times import (
    epoch_micros,
    floor_timestamp,
    from_epoch_micros,
    utc_now,
)
from feedops.operators.hot_keys import find_hot_keys
from feedops.operators.throttle import throttle
from feedops.plans.downloads import (
    BYTES_PER_MB,
    DOWNLOAD_KEY,
    EVENT_ORDER,
    SLOTS_PER_BLOCK,
    block_total_columns,
    aggregate_downloads,
    slot_aggregates,
    with_running_totals,
    with_rates,
    with_slots,
)
from feedops.sources import schemas
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    list_active_loads,
    new_load_path,
    releasing_scratch,
    written_down,
)
from feedops.sources.inputs import read_input
from feedops.streaming.live_progress import SLICE_S, stream_live_changes

LIVE_SCHEMA = (
    "feed string, run_id string, worker string, ts timestamp_ntz, mb double, mb_per_s double,"
    " progress_text string, speed_text string"
)
SAMPLES_SCHEMA = "feed string, run_id string, seq bigint, ts timestamp_ntz, mb double, mb_per_s double"
THROUGHPUT_SCHEMA = "family string, minute_start timestamp_ntz, chunks bigint, total_bytes bigint, mb_per_s double"
THROUGHPUT_KEY = ["family", "minute_start"]
STATUS_SCHEMA = (
    "worker string, tick_type string, feeds array<string>, total_mb double,"
    " seq bigint, update_type string, status string, ticked_at timestamp_ntz"
)

# Per-download state persisted between micro-batches.
_DOWNLOAD_STATE_SCHEMA = (
    "feed string, run_id string, first_at timestamp_ntz, bytes_before bigint,"
    " last_event struct<ts timestamp_ntz, seq bigint>, last_sample struct<ts timestamp_ntz, mb double, mb_per_s double>"
)
_COUNTED_CHUNKS_SCHEMA = "feed string, run_id string, minute bigint, block bigint, slots int, chunks int, bytes bigint"
_LATEST_ENTRIES_SCHEMA = (
    "worker string, seq bigint, update_type string, status string, ts timestamp_ntz"
)


def _select_next_samples(
    events: DataFrame, hot_keys: DataFrame | None, interval_s: float
) -> DataFrame:
    """Select throttled samples from events already joined with their download state."""
    if hot_keys is not None:
        # Spark splits a skewed join partition only if the next step does not rely on the join's partitioning.
        events = events.hint("rebalance")
    chunks = (
        with_running_totals(events, hot_keys)
        .filter(col("kind") == "chunk")
        .select(
            *DOWNLOAD_KEY,
            *EVENT_ORDER,
            coalesce("first_at", "started_at").alias("started_at"),
            (zeroifnull("bytes_before") + col("total_bytes")).alias("total_bytes"),
            coalesce("last_sample.ts", "first_at", "started_at").alias("quiet_since"),
        )
    )
    samples = with_rates(
        throttle(chunks, DOWNLOAD_KEY, EVENT_ORDER, hot_keys, "quiet_since", interval_s)
    )
    return samples.select(*DOWNLOAD_KEY, "seq", "ts", "mb", "mb_per_s")


def _update_download_state(
    totals: DataFrame, state: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the updated state of each download in the batch, merging in its new totals and latest sample."""
    latest_samples = samples.groupBy(*DOWNLOAD_KEY).agg(
        F.max(struct("ts", "mb", "mb_per_s")).alias("new_sample")
    )
    return (
        totals.join(state, DOWNLOAD_KEY, "left")
        .join(latest_samples, DOWNLOAD_KEY, "left")
        .select(
            *DOWNLOAD_KEY,
            coalesce("first_at", "started_at").alias("first_at"),
            (zeroifnull("bytes_before") + col("total_bytes")).alias("bytes_before"),
            struct(
                col("last_event_at").alias("ts"), col("last_seq").alias("seq")
            ).alias("last_event"),
            coalesce("new_sample", "last_sample").alias("last_sample"),
        )
    )


def _get_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Return `spark` if it uses the RocksDB state store, which keyed state requires, or else a copy that does."""
    state_store_conf = {
        name: value for name, value in SPARK_CONF.items() if ".stateStore." in name
    }
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(provider_key) == state_store_conf[provider_key]:
        return spark
    session = spark.newSession()
    for name, value in (spark.conf.getAll | state_store_conf).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _update_live_table(
    spark: SparkSession, changes: DataFrame, store: str, batch_id: int
) -> None:
    """Rewrite `<store>/live`, upserting or deleting the feeds in a batch of `stream_live_changes` output."""
    live = spark.read.schema(LIVE_SCHEMA).parquet(
        *list_active_loads(spark, f"{store}/live", before=batch_id)
    )
    text_cols = {
        "progress_text": format_string("%.1fMB", "mb"),
        "speed_text": format_string("%.1fMB/s", "mb_per_s"),
    }
    # Each evaluation of `changes` would update the state again, so one aggregation handles both deletes and upserts.
    (
        live.select("feed", struct("*").alias("entry"), lit(False).alias("is_new"))
        .union(changes.withColumns(text_cols).select("feed", struct("*"), lit(True)))
        .groupBy("feed")
        .agg(max_by("entry", "is_new").alias("entry"))
        .select("entry.*")
        .dropna(subset="ts")
        .write.parquet(new_load_path(spark, f"{store}/live", batch_id, full=True))
    )


def follow_active_downloads(
    spark: SparkSession,
    inbox: str,
    store: str,
    trigger: dict = ONE_SECOND_TRIGGER,
    interval_s: float = SAMPLE_INTERVAL_S,
    slice_s: float = SLICE_S,
) -> StreamingQuery:
    """Maintain the latest sample of each active feed in `<store>/live` until its download finishes.

    Events may be out of order or duplicated. A task processes at most `slice_s` seconds of a download at a time,
    which does not affect the results. `interval_s` and `slice_s` must not change for an existing store.
    """
    events = (
        _get_rocksdb_session(spark)
        .readStream.schema(schemas.PROGRESS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/progress.parquet")
    )
    writer = stream_live_changes(events, interval_s, slice_s).writeStream.foreachBatch(
        lambda changes, batch_id: _update_live_table(spark, changes, store, batch_id)
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint")


def follow_progress_samples(
    spark: SparkSession,
    inbox: str,
    store: str,
    trigger: dict = ONE_SECOND_TRIGGER,
    interval_s: float = SAMPLE_INTERVAL_S,
) -> StreamingQuery:
    """Append throttled progress samples to `<store>/samples`. Each download's events must arrive in order.

    `<store>/carried` holds one state row per download: its start time, byte count, last event and last
    sample. Events at or before the last event are dropped as duplicates.
    """
    progress = (
        spark.readStream.schema(schemas.PROGRESS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/progress.parquet")
    )

    @releasing_scratch(spark)
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = read_current_rows(
            spark,
            f"{store}/carried",
            _DOWNLOAD_STATE_SCHEMA,
            DOWNLOAD_KEY,
            before=batch_id,
        )
        is_new = col("last_event").isNull() | (struct(*EVENT_ORDER) > col("last_event"))
        new_events = batch.join(state, DOWNLOAD_KEY, "left").filter(is_new)
        # Compute the totals first: they also identify the hot keys, which saves a scan of the batch.
        totals_cols = [
            *DOWNLOAD_KEY,
            "started_at",
            "last_event_at",
            "last_seq",
            "total_bytes",
            "event_rows",
        ]
        totals = written_down(
            aggregate_downloads(new_events).select(*totals_cols), "download-totals"
        )

        samples_path = new_load_path(spark, f"{store}/samples", batch_id)
        _select_next_samples(
            new_events,
            find_hot_keys(totals, DOWNLOAD_KEY, size="event_rows"),
            interval_s,
        ).write.parquet(samples_path)
        next_state = _update_download_state(
            totals, state, spark.read.schema(SAMPLES_SCHEMA).parquet(samples_path)
        )
        next_state.write.parquet(new_load_path(spark, f"{store}/carried", batch_id))
        compact_loads(spark, f"{store}/samples", SAMPLES_SCHEMA)
        compact_loads(spark, f"{store}/carried", _DOWNLOAD_STATE_SCHEMA, DOWNLOAD_KEY)

    writer = progress.writeStream.foreachBatch(process_batch)
    return writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint")


def follow_throughput(
    spark: SparkSession,
    inbox: str,
    store: str,
    tables_dir: str,
    trigger: dict = ONE_SECOND_TRIGGER,
) -> StreamingQuery:
    """Upsert chunk and byte counts per family and minute into `<store>/minutes`, keyed by `THROUGHPUT_KEY`.

    For deduplication, `<store>/counted` tracks the chunks already counted, with one bitmask row per block of
    chunks. A batch reads only the rows within its own minute range and adds the chunks not yet counted.
    """
    feeds = read_input(spark, tables_dir, "feeds")
    progress = (
        spark.readStream.schema(schemas.PROGRESS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/progress.parquet")
    )
    minute = epoch_micros(floor_timestamp(col("ts"), timedelta(minutes=1)))
    block_key = [*DOWNLOAD_KEY, "minute", "block"]
    chunks = with_slots(progress.filter(col("kind") == "chunk")).withColumn(
        "minute", minute
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counted_blocks = spark.read.schema(_COUNTED_CHUNKS_SCHEMA).parquet(
            *list_active_loads(spark, f"{store}/counted", before=batch_id)
        )
        counted_blocks = counted_blocks.filter(
            col("minute").between(*batch.agg(F.min("minute"), F.max("minute")).first())
        )
        is_new = [
            zeroifnull("counted").bitwiseAND(1 << slot) == 0
            for slot in range(SLOTS_PER_BLOCK)
        ]
        new_sizes = [
            when(is_new[slot], col("sizes")[slot]) for slot in range(SLOTS_PER_BLOCK)
        ]
        new_slot_mask = sum(
            size.isNotNull().cast("int") * (1 << slot)
            for slot, size in enumerate(new_sizes)
        )
        counted_path = new_load_path(spark, f"{store}/counted", batch_id)
        (
            batch.groupBy(*block_key)
            .agg(array(*slot_aggregates("bytes")).alias("sizes"))
            .join(
                counted_blocks.groupBy(*block_key).agg(
                    bit_or("slots").alias("counted")
                ),
                block_key,
                "left",
            )
            .select(
                *block_key,
                new_slot_mask.alias("slots"),
                *block_total_columns(new_sizes),
            )
            .write.parquet(counted_path)
        )

        increments = (
            spark.read.schema(_COUNTED_CHUNKS_SCHEMA)
            .parquet(counted_path)
            .groupBy("feed", from_epoch_micros(col("minute")).alias("minute_start"))
            .agg(F.sum("chunks").alias("chunks"), F.sum("bytes").alias("total_bytes"))
            .join(feeds, "feed", "left")
            .fillna({"family": "unknown"})
        )
        throughput = (
            read_current_rows(
                spark,
                f"{store}/minutes",
                THROUGHPUT_SCHEMA,
                THROUGHPUT_KEY,
                before=batch_id,
            )
            .join(
                increments.select(*THROUGHPUT_KEY).distinct(),
                THROUGHPUT_KEY,
                "left_semi",
            )
            .unionByName(increments, allowMissingColumns=True)
            .groupBy(*THROUGHPUT_KEY)
            .agg(
                F.sum("chunks").alias("chunks"),
                F.sum("total_bytes").alias("total_bytes"),
            )
            .withColumn("mb_per_s", col("total_bytes") / BYTES_PER_MB / 60)
        )
        throughput.write.parquet(new_load_path(spark, f"{store}/minutes", batch_id))
        compact_loads(spark, f"{store}/counted", _COUNTED_CHUNKS_SCHEMA)
        compact_loads(spark, f"{store}/minutes", THROUGHPUT_SCHEMA, THROUGHPUT_KEY)

    writer = chunks.writeStream.foreachBatch(process_batch)
    return writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint")


def follow_status(
    spark: SparkSession, inbox: str, store: str, trigger: dict = ONE_SECOND_TRIGGER
) -> StreamingQuery:
    """On every trigger, write each worker's active downloads, or latest history entry if idle, to `<store>/status`."""
    reader = _get_rocksdb_session(spark).readStream.option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    progress = reader.schema(schemas.PROGRESS).parquet(f"{inbox}/progress.parquet")
    history = reader.schema(schemas.UPDATE_HISTORY).parquet(
        f"{inbox}/update_history.parquet"
    )
    # Emit one empty row per trigger so a micro-batch runs even when there is no new input.
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )
    entries = history.select(
        struct("worker", "seq", "update_type", "status", "ts").alias("entry")
    )
    updates = (
        stream_live_changes(progress, SAMPLE_INTERVAL_S)
        .select(struct("*").alias("change"))
        .unionByName(entries, allowMissingColumns=True)
        .unionByName(ticks, allowMissingColumns=True)
    )

    def apply_updates(batch: DataFrame, batch_id: int) -> None:
        change_count, entry_count = batch.agg(count("change"), count("entry")).first()
        if change_count:
            _update_live_table(
                spark,
                batch.filter(col("change").isNotNull()).select("change.*"),
                store,
                batch_id,
            )
        if entry_count:
            existing = spark.read.schema(_LATEST_ENTRIES_SCHEMA).parquet(
                *list_active_loads(spark, f"{store}/latest", before=batch_id)
            )
            merged = (
                existing.unionByName(
                    batch.filter(col("entry").isNotNull()).select("entry.*")
                )
                .groupBy("worker")
                .agg(
                    max_by(
                        struct(*existing.columns), struct("ts", bitwise_not("seq"))
                    ).alias("entry")
                )
            )
            merged.select("entry.*").write.parquet(
                new_load_path(spark, f"{store}/latest", batch_id, full=True)
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            apply_updates(batch.persist(), batch_id)
        finally:
            batch.unpersist()

        live = spark.read.schema(LIVE_SCHEMA).parquet(
            *list_active_loads(spark, f"{store}/live")
        )
        latest = spark.read.schema(_LATEST_ENTRIES_SCHEMA).parquet(
            *list_active_loads(spark, f"{store}/latest")
        )
        is_idle = col("feeds").isNull()
        status = (
            live.groupBy("worker")
            .agg(
                sort_array(collect_list("feed")).alias("feeds"),
                F.sum("mb").alias("total_mb"),
            )
            .join(latest, "worker", "full")
            .select(
                "worker",
                when(is_idle, "status").otherwise("download").alias("tick_type"),
                coalesce("feeds", array()).alias("feeds"),
                "total_mb",
                *(
                    when(is_idle, col(name)).alias(name)
                    for name in ("seq", "update_type", "status")
                ),
                utc_now().alias("ticked_at"),
            )
        )
        status.write.parquet(
            new_load_path(spark, f"{store}/status", batch_id, full=True)
        )

    writer = updates.writeStream.foreachBatch(process_batch)
    return writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint")
