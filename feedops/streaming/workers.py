"""Streaming jobs that monitor workers: open refresh steps, liveness and heartbeat timeout alarms."""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    current_timestamp,
    explode,
    flatten,
    inline,
    lead,
    lit,
    size,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedops.defaults import (
    BATCH_BYTES,
    ONE_SECOND_TRIGGER,
    FINAL_STATUSES,
    HEARTBEAT_TIMEOUT_S,
)
from feedops.functions.times import epoch_micros, floor_timestamp, from_epoch_micros
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.plans.history import STEP_KEY
from feedops.sources import schemas
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
    get_next_load_no,
)

_STEP_STARTS_SCHEMA = (
    "worker string, run_id string, update_type string, started_at timestamp_ntz"
)
_STEP_STATE_SCHEMA = f"{_STEP_STARTS_SCHEMA}, ended boolean"
OPEN_STEPS_SCHEMA = f"{_STEP_STARTS_SCHEMA}, superseded_at timestamp_ntz, state string"

_BUCKETS_SCHEMA = "worker string, cell bigint, new_beats array<timestamp_ntz>, checked_at timestamp_ntz"
# `declared` is set to the last heartbeat once the death that follows it has been written.
_SERIES_SCHEMA = (
    "worker string, first_beat timestamp_ntz, last_beat timestamp_ntz, beats bigint, deadline timestamp_ntz,"
    " next_beat timestamp_ntz, checked_at timestamp_ntz, declared timestamp_ntz"
)
_SERIES_KEY = ["worker", "first_beat"]
DEATHS_SCHEMA = "worker string, last_beat timestamp_ntz, dead_at timestamp_ntz"

ALARMS_SCHEMA = (
    "worker string, last_beat timestamp_ntz, heard_at timestamp_ntz, raised_at timestamp_ntz,"
    " silent_s double, scope string"
)

# Represents a missing heartbeat and sorts before any real timestamp.
_NO_HEARTBEAT_SENTINEL = -(2**62)


def follow_open_steps(
    spark: SparkSession, inbox: str, store: str, trigger: dict = ONE_SECOND_TRIGGER
) -> StreamingQuery:
    """Maintain the steps that have started but not ended in `<store>/open`, regardless of arrival order.

    A step is 'running' until its worker starts a step of another run, after which it is 'abandoned'.
    """
    ensure_checkpoint_dir(spark)
    history = (
        spark.readStream.schema(schemas.UPDATE_HISTORY)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/update_history.parquet")
    )
    changed_steps = (
        history.where(col("run_id").isNotNull())
        .groupBy(*STEP_KEY)
        .agg(
            F.min(when(col("status") == "updating", col("ts"))).alias("started_at"),
            bool_or(col("status").isin(*FINAL_STATUSES)).alias("ended"),
        )
        .where(col("started_at").isNotNull())
    )

    def update_open_steps(batch: DataFrame, batch_id: int) -> None:
        load_path = new_load_path(spark, f"{store}/steps", batch_id)
        batch.write.parquet(load_path)
        compact_loads(spark, f"{store}/steps", _STEP_STATE_SCHEMA, STEP_KEY)
        # Recompute only the steps from each worker's earliest change onward, plus open steps not superseded before it.
        changes = (
            spark.read.schema(_STEP_STATE_SCHEMA)
            .parquet(load_path)
            .groupBy("worker")
            .agg(F.min("started_at").alias("since"))
        )
        stored = spark.read.schema(OPEN_STEPS_SCHEMA).parquet(
            *list_active_loads(spark, f"{store}/open", before=batch_id)
        )
        stored = stored.join(changes, "worker", "left")
        is_recent = col("started_at") >= col("since")
        is_unaffected = col("since").isNull() | (
            col("superseded_at") < col("since")
        ).eqNullSafe(True)
        steps = (
            read_current_rows(spark, f"{store}/steps", _STEP_STATE_SCHEMA, STEP_KEY)
            .join(changes.hint("rebalance"), "worker")
            .where(is_recent)
            .drop("since")
            .union(
                stored.where(~is_unaffected & ~is_recent).select(
                    *STEP_KEY, "started_at", lit(False)
                )
            )
            .checkpoint()
        )

        # A step is superseded at the worker's next start time, unless only steps of its own run start then.
        # In that case use `handover`: the next start time that does not have the same single run as the previous one.
        only_run = when(F.min("run_id") == F.max("run_id"), F.min("run_id"))
        starts = steps.groupBy("worker", "started_at").agg(only_run.alias("only_run"))
        hot_keys = find_hot_keys(steps, ["worker"])
        start = struct("started_at", "only_run")
        starts = with_preceding_aggregates(
            starts,
            ["worker"],
            ["started_at"],
            hot_keys,
            descending=True,
            next=("last", start),
        )
        run_change_at = when(col("next.only_run") == col("only_run"), None).otherwise(
            col("next.started_at")
        )
        starts = with_preceding_aggregates(
            starts,
            ["worker"],
            ["started_at"],
            hot_keys,
            descending=True,
            handover=("min", run_change_at),
        )

        next_is_same_run = col("next.only_run") == col("run_id")
        recomputed = (
            steps.where(~col("ended"))
            .join(starts, ["worker", "started_at"])
            .withColumn(
                "superseded_at",
                when(next_is_same_run, col("handover")).otherwise(
                    col("next.started_at")
                ),
            )
            .withColumn(
                "state",
                when(col("superseded_at").isNull(), "running").otherwise("abandoned"),
            )
            .select(*STEP_KEY, "started_at", "superseded_at", "state")
        )
        open_steps = stored.where(is_unaffected).drop("since").unionByName(recomputed)
        open_steps.write.parquet(
            new_load_path(spark, f"{store}/open", batch_id, full=True)
        )

    writer = changed_steps.writeStream.outputMode("update").foreachBatch(
        update_open_steps
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint")


def follow_liveness(
    spark: SparkSession,
    inbox: str,
    store: str,
    trigger: dict = ONE_SECOND_TRIGGER,
    limit_s: float = HEARTBEAT_TIMEOUT_S,
    grace_s: float = 0,
) -> StreamingQuery:
    """Sessionise worker heartbeats into series with gaps of at most `limit_s`, and append deaths to `<store>/deaths`.

    A death is written once, when the worker's own checks show the timeout. If those have stopped too, it is written
    once the latest check across all workers is more than `grace_s` past the deadline. A death invalidated by a late
    heartbeat is appended to `<store>/withdrawals`. Use `standing_deaths` to read the remaining deaths and
    `read_heartbeat_series` to read the series.

    Each batch merges its new heartbeats with `latest`, the last series of each worker. Only out-of-order heartbeats
    require reading `cells` (all heartbeats so far, by time bucket) and `closed` (the earlier series).
    """
    ensure_checkpoint_dir(spark)
    timeout = timedelta(seconds=limit_s)
    grace = timedelta(seconds=grace_s)
    heartbeats = (
        spark.readStream.schema(schemas.HEARTBEATS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/heartbeats.parquet")
    )

    def merge_heartbeats(batch: DataFrame, batch_id: int) -> None:
        latest = spark.read.schema(_SERIES_SCHEMA).parquet(
            *list_active_loads(spark, f"{store}/latest", before=batch_id)
        )
        # Buckets are as wide as the timeout, so all heartbeats in a bucket belong to the same series.
        buckets = (
            batch.groupBy(
                "worker",
                epoch_micros(floor_timestamp(col("ts"), timeout)).alias("cell"),
            )
            .agg(
                collect_set("ts").alias("shown"),
                F.max("checked_at").alias("checked_at"),
            )
            .join(latest.select("worker", "first_beat", "last_beat"), "worker", "left")
            .withColumn("new_beats", array_except("shown", array("last_beat")))
            .checkpoint()
        )
        earliest_beat = array_min("new_beats")
        late_bucket = when(earliest_beat < col("last_beat"), col("cell"))
        late_stats = buckets.agg(
            F.min(late_bucket),
            F.max(late_bucket),
            bool_or(earliest_beat < col("first_beat")),
        )
        min_late_bucket, max_late_bucket, affects_closed = late_stats.first()
        if min_late_bucket is not None:
            stored = spark.read.schema(_BUCKETS_SCHEMA).parquet(
                *list_active_loads(spark, f"{store}/cells", before=batch_id)
            )
            stored = stored.where(
                col("cell").between(min_late_bucket, max_late_bucket)
            ).groupBy("worker", "cell")
            stored = stored.agg(flatten(collect_list("new_beats")).alias("noted"))
            unseen_beats = coalesce(array_except("new_beats", "noted"), "new_beats")
            buckets = buckets.join(stored, ["worker", "cell"], "left").withColumn(
                "new_beats", unseen_beats
            )
        load_path = new_load_path(spark, f"{store}/cells", batch_id)
        buckets.select("worker", "cell", "new_beats", "checked_at").write.parquet(
            load_path
        )

        bucket_stats = {
            "first_beat": earliest_beat,
            "last_beat": array_max("new_beats"),
            "beats": size("new_beats"),
        }
        buckets = (
            spark.read.schema(_BUCKETS_SCHEMA)
            .parquet(load_path)
            .withColumns(bucket_stats)
        )
        reopened = latest.limit(0)
        if affects_closed:
            closed = read_current_rows(
                spark, f"{store}/closed", _SERIES_SCHEMA, _SERIES_KEY, before=batch_id
            )
            first_new_beats = buckets.groupBy("worker").agg(
                F.min("first_beat").alias("since")
            )
            reopened = (
                closed.join(first_new_beats, "worker")
                .where(col("next_beat") > col("since"))
                .drop("since")
            )

        worker_window = Window.partitionBy("worker").orderBy("first_beat")
        deadline = col("deadline")
        prev_last_beat = F.max("last_beat").over(
            worker_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = latest.unionByName(reopened).unionByName(
            buckets, allowMissingColumns=True
        )
        is_dead = (
            col("next_beat").isNotNull()
            | (col("checked_at") > deadline)
            | (intervals.agg(F.max("checked_at")).scalar() > deadline + grace)
        )
        is_written = array_contains("written", col("last_beat"))
        series = (
            intervals.withColumn(
                "follows_gap", col("first_beat") - prev_last_beat > timeout
            )
            .withColumn("series", count_if("follows_gap").over(worker_window))
            .groupBy("worker", "series")
            .agg(
                F.min("first_beat").alias("first_beat"),
                F.sum("beats").alias("beats"),
                *(F.max(name).alias(name) for name in ("last_beat", "checked_at")),
                collect_list("declared").alias("written"),
            )
            .withColumn("deadline", col("last_beat") + timeout)
            .withColumn("next_beat", lead("first_beat").over(worker_window))
            .withColumn("checked_at", F.max("checked_at").over(worker_window))
            .withColumn("declared", when(is_dead | is_written, col("last_beat")))
            .checkpoint()
        )
        withdrawn_beat = explode(array_except("written", array("last_beat")))
        changes_by_table = {
            "deaths": series.dropna(subset="declared").where(~is_written),
            "withdrawals": series.select("worker", withdrawn_beat.alias("last_beat")),
        }
        for table, changes in changes_by_table.items():
            deaths = changes.select(
                "worker", "last_beat", (col("last_beat") + timeout).alias("dead_at")
            )
            deaths.write.parquet(new_load_path(spark, f"{store}/{table}", batch_id))
            compact_loads(spark, f"{store}/{table}", DEATHS_SCHEMA)
        # A key-only row is a tombstone for a closed series that a late heartbeat has merged with another.
        series = series.select(*latest.columns)
        is_closed = col("next_beat").isNotNull()
        closed = series.where(is_closed).unionByName(
            reopened.select(*_SERIES_KEY), allowMissingColumns=True
        )
        closed.write.parquet(new_load_path(spark, f"{store}/closed", batch_id))
        series.where(~is_closed).write.parquet(
            new_load_path(spark, f"{store}/latest", batch_id, full=True)
        )
        compact_loads(spark, f"{store}/cells", _BUCKETS_SCHEMA)
        compact_loads(spark, f"{store}/closed", _SERIES_SCHEMA, _SERIES_KEY)

    writer = heartbeats.writeStream.foreachBatch(merge_heartbeats)
    return writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint")


def standing_deaths(spark: SparkSession, store: str) -> DataFrame:
    """Return the recorded worker deaths that have not been invalidated by a late heartbeat."""
    deaths, withdrawals = (
        read_current_rows(spark, f"{store}/{table}", DEATHS_SCHEMA, [])
        for table in ("deaths", "withdrawals")
    )
    return deaths.join(withdrawals, ["worker", "last_beat"], "left_anti")


def read_heartbeat_series(spark: SparkSession, store: str) -> DataFrame:
    """Return all heartbeat series. `dead_at` is set if a later series exists or any worker's check is past the deadline."""
    next_load_no = get_next_load_no(spark, f"{store}/latest")
    latest = spark.read.schema(_SERIES_SCHEMA).parquet(
        *list_active_loads(spark, f"{store}/latest", before=next_load_no)
    )
    closed = read_current_rows(
        spark, f"{store}/closed", _SERIES_SCHEMA, _SERIES_KEY, before=next_load_no
    )

    gap_end = coalesce("next_beat", latest.agg(F.max("checked_at")).scalar())
    dead_at = when(gap_end > col("deadline"), col("deadline")).alias("dead_at")
    return (
        closed.unionByName(latest)
        .where(col("beats") > 0)
        .select(*_SERIES_KEY, "last_beat", "beats", dead_at)
    )


def follow_silence(
    spark: SparkSession,
    inbox: str,
    store: str,
    trigger: dict = ONE_SECOND_TRIGGER,
    limit_s: float = HEARTBEAT_TIMEOUT_S,
) -> StreamingQuery:
    """Raise an alarm when a worker, or the whole stream, is inactive for `limit_s` seconds of processing time.

    Alarms are written as Parquet to `<store>/alarms`, with scope 'worker' or 'stream'. A worker whose checks
    only repeat an old heartbeat counts as inactive. Each timeout raises one alarm, which is reset by new
    activity. A worker is monitored from its first check, and the stream from the start of the query.
    """
    if trigger.get("availableNow"):
        raise ValueError("the alarm waits for time to pass and cannot just catch up")
    timeout_ms = round(limit_s * 1000)
    heartbeats = (
        spark.readStream.schema(schemas.HEARTBEATS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/heartbeats.parquet")
    )
    # Emit one empty row per trigger so the stream is monitored even if no data ever arrives.
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )

    def keep_latest_heartbeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep the latest heartbeat per worker in each Arrow batch to avoid hot keys in the state store."""
        for batch in batches:
            latest = (
                pa.table(batch)
                .group_by("worker", use_threads=False)
                .aggregate([("beat", "max")])
            )
            yield from latest.rename_columns({"beat_max": "beat"}).to_batches()

    def detect_timeout(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        latest_beat = (
            _NO_HEARTBEAT_SENTINEL
            if state.hasTimedOut
            else max(int(pdf["beat"].max()) for pdf in pdfs)
        )
        if state.exists and latest_beat <= state.get[0]:
            beat, last_seen_ms, is_raised = state.get
        else:
            beat = latest_beat
            last_seen_ms = now_ms
            is_raised = False
        is_inactive = now_ms - last_seen_ms > timeout_ms
        state.update((beat, last_seen_ms, is_inactive))
        if not is_inactive:
            state.setTimeoutDuration(max(last_seen_ms + timeout_ms - now_ms, 1))
        elif not is_raised:
            yield pd.DataFrame(
                {
                    "worker": list(key),
                    "beat": [beat],
                    "heard_ms": [last_seen_ms],
                    "raised_ms": [now_ms],
                }
            )

    # The stream itself is tracked under a null worker key, with the arrival of any row counting as its heartbeat.
    worker, beat = col("worker"), col("beat")
    worker_heartbeat = struct(worker, epoch_micros(col("ts")).alias("beat"))
    stream_heartbeat = struct(
        lit(None).cast("string").alias("worker"),
        unix_micros(current_timestamp()).alias("beat"),
    )
    alarms = (
        heartbeats.select(inline(array(worker_heartbeat, stream_heartbeat)))
        .unionByName(ticks, allowMissingColumns=True)
        .fillna({"beat": _NO_HEARTBEAT_SENTINEL})
        .mapInArrow(keep_latest_heartbeats, "worker string, beat bigint")
        .groupBy("worker")
        .applyInPandasWithState(
            detect_timeout,
            outputStructType="worker string, beat bigint, heard_ms bigint, raised_ms bigint",
            stateStructType="beat bigint, heard_ms bigint, is_raised boolean",
            outputMode="append",
            timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
        )
        .select(
            "worker",
            when(
                worker.isNotNull() & (beat != _NO_HEARTBEAT_SENTINEL),
                from_epoch_micros(beat),
            ).alias("last_beat"),
            from_epoch_micros(col("heard_ms") * 1000).alias("heard_at"),
            from_epoch_micros(col("raised_ms") * 1000).alias("raised_at"),
            ((col("raised_ms") - col("heard_ms")) / 1000).alias("silent_s"),
            when(worker.isNull(), "stream").otherwise("worker").alias("scope"),
        )
    )

    writer = alarms.writeStream.format("parquet").partitionBy("scope")
    return writer.trigger(**trigger).start(
        f"{store}/alarms", checkpointLocation=f"{store}/checkpoint"
    )
