"""Detect dead workers from heartbeat gaps, allowing a grace period for late data to fill each gap.

Stream time is the receiver's `arrived_at`. A *recovery heartbeat* is one that follows a given heartbeat of the same
worker within the timeout. A death is *suspected* once a heartbeat and a check from beyond its timeout have both
arrived, and *confirmed* if the grace period expires without a recovery heartbeat. A recovery heartbeat that arrives
after that *revokes* the death. All these timestamps are derived from the data, so they are independent of batch
boundaries, restarts and replay speed.

The state kept between batches is each worker's last check and its heartbeats that have no recovery heartbeat. Each
of these ends a heartbeat session. A late heartbeat inside a session already had a recovery heartbeat when it arrived.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedops.defaults import BATCH_BYTES, ONE_SECOND_TRIGGER, HEARTBEAT_TIMEOUT_S
from feedops.functions.times import epoch_micros, floor_timestamp
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.sources import schemas
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
)

GRACE_PERIOD_S = 10

CONFIRMED_DEATHS_SCHEMA = (
    "worker string, last_beat timestamp_ntz, dead_at timestamp_ntz, suspected_at timestamp_ntz,"
    " confirmed_at timestamp_ntz"
)
REVOCATIONS_SCHEMA = "worker string, last_beat timestamp_ntz, revoked_at timestamp_ntz"

# `place` is a marker's position on the timeline: a heartbeat's own timestamp, or a check's timestamp minus the
# timeout, so that a check applies only to the heartbeats sorted before it.
_MARKERS_SCHEMA = (
    "worker string, place timestamp_ntz, is_beat boolean, arrived_at timestamp_ntz, first_beat timestamp_ntz,"
    " suspected_at timestamp_ntz, is_declared boolean"
)
_MARKER_KEY = ["worker", "place"]


def follow_confirmed_deaths(
    spark: SparkSession,
    inbox: str,
    store: str,
    trigger: dict = ONE_SECOND_TRIGGER,
    limit_s: float = HEARTBEAT_TIMEOUT_S,
    grace_s: float = GRACE_PERIOD_S,
) -> StreamingQuery:
    """Append deaths to `<store>/deaths` once stream time passes `confirmed_at`, and revocations to their own table.

    `heartbeat_arrivals` files must land in arrival order. Checks may be duplicated or arbitrarily late.
    The `watched` table holds pending state; `closed` is read only when a heartbeat predates the current session.
    """
    ensure_checkpoint_dir(spark)
    timeout = timedelta(seconds=limit_s)
    grace_period = timedelta(seconds=grace_s)
    arrivals = (
        spark.readStream.schema(schemas.HEARTBEAT_ARRIVALS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{inbox}/heartbeat_arrivals.parquet")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = spark.read.schema(_MARKERS_SCHEMA).parquet(
            *list_active_loads(spark, f"{store}/watched", before=batch_id)
        )
        worker_bounds = (
            batch.groupBy("worker")
            .agg(F.min("ts").alias("oldest"), F.max("arrived_at").alias("clock"))
            .join(
                state.groupBy("worker").agg(F.max("first_beat").alias("current_since")),
                "worker",
                "left",
            )
            .withColumn("is_late", col("oldest") < col("current_since"))
        )
        stream_time, has_late_data = worker_bounds.agg(
            epoch_micros(F.max("clock")), bool_or("is_late")
        ).first()
        reopened = state.limit(0)
        if has_late_data:
            closed = read_current_rows(
                spark, f"{store}/closed", _MARKERS_SCHEMA, _MARKER_KEY, before=batch_id
            ).filter(col("is_beat"))
            reopened = closed.join(
                worker_bounds.filter(col("is_late")), "worker", "left_semi"
            )

        confirmed_at = col("confirmed_at")
        recovered_at = col("rescued_at")
        is_dead = (epoch_micros(confirmed_at) < stream_time) & (
            recovered_at.isNull() | (recovered_at > confirmed_at)
        )
        markers = (
            _evaluate_markers(batch, state.unionByName(reopened), timeout)
            .withColumns(
                {
                    "last_beat": col("place"),
                    "confirmed_at": col("suspected_at") + grace_period,
                }
            )
            .withColumn("is_dead", col("is_declared") | is_dead.eqNullSafe(True))
            .filter(col("is_kept") | col("is_dead"))
            .checkpoint()
        )
        deaths = markers.filter("is_dead").withColumns(
            {"dead_at": col("place") + timeout, "revoked_at": recovered_at}
        )
        outputs = {
            "deaths": (CONFIRMED_DEATHS_SCHEMA, deaths.filter(~col("is_declared"))),
            "revocations": (REVOCATIONS_SCHEMA, deaths.dropna(subset="revoked_at")),
        }
        for table, (schema, df) in outputs.items():
            df.to(StructType.fromDDL(schema)).write.parquet(
                new_load_path(spark, f"{store}/{table}", batch_id)
            )
            compact_loads(spark, f"{store}/{table}", schema)

        # A session starts at the first heartbeat after the previous session ends.
        session_start = lag("next_beat").over(
            Window.partitionBy("worker", "is_beat").orderBy("place")
        )
        retained_markers = (
            markers.filter(col("is_kept"))
            .withColumns({"first_beat": session_start, "is_declared": col("is_dead")})
            .dropna(subset="place")
        )
        is_closed = col("is_declared") & col("next_beat").isNotNull()
        # A key-only row is a tombstone: it deletes a closed session that a late heartbeat has extended.
        closed = retained_markers.filter(is_closed).unionByName(
            reopened.select(*_MARKER_KEY), allowMissingColumns=True
        )
        closed.select(*state.columns).write.parquet(
            new_load_path(spark, f"{store}/closed", batch_id)
        )
        compact_loads(spark, f"{store}/closed", _MARKERS_SCHEMA, _MARKER_KEY)
        next_state = retained_markers.filter(~is_closed).select(*state.columns)
        next_state.write.parquet(
            new_load_path(spark, f"{store}/watched", batch_id, full=True)
        )

    writer = arrivals.writeStream.foreachBatch(process_batch)
    return writer.trigger(**trigger).start(checkpointLocation=f"{store}/checkpoint")


def _evaluate_markers(
    batch: DataFrame, state: DataFrame, timeout: timedelta
) -> DataFrame:
    """Merge stored and new markers, and compute `rescued_at`, `suspected_at`, `next_beat` and `is_kept`.

    Heartbeats inside an existing session are dropped. Each worker gets a sentinel heartbeat with a null `place`,
    which precedes all its other markers.
    """
    marker_ts = col("place")
    is_beat = col("is_beat")
    arrived_at = col("arrived_at")
    marker_specs = [(col("ts"), True), (col("checked_at") - timeout, False)]
    marker_array = array(
        *(
            struct(ts.alias("place"), lit(flag).alias("is_beat"))
            for ts, flag in marker_specs
        )
    )
    markers = (
        batch.select("worker", "arrived_at", inline(marker_array))
        .dropna(subset="place")
        .unionByName(state, allowMissingColumns=True)
        .groupBy(*_MARKER_KEY, "is_beat")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("arrived_at", "first_beat", "suspected_at", "is_declared")
            )
        )
    )
    sentinels = markers.select("worker", lit(True).alias("is_beat")).distinct()
    timeline = _with_recovery_times(markers.filter(is_beat), timeout).unionByName(
        markers.filter(~is_beat).unionByName(sentinels, allowMissingColumns=True),
        allowMissingColumns=True,
    )
    with_lookahead = with_preceding_aggregates(
        timeline.fillna({"is_declared": False}),
        ["worker"],
        ["place", "is_beat"],
        find_hot_keys(batch, ["worker"]),
        descending=True,
        first_check=("min", when(~is_beat, arrived_at)),
        next_beat=("min", when(is_beat, coalesce("first_beat", marker_ts))),
        next_old_beat=("min", when(is_beat, col("first_beat"))),
    )
    is_suspected = is_beat & marker_ts.isNotNull() & col("first_check").isNotNull()
    suspected_at = when(is_suspected, greatest(arrived_at, "first_check"))
    has_recovery = (col("next_beat") <= marker_ts + timeout).eqNullSafe(True)
    return (
        with_lookahead.filter(
            ~(is_beat & (col("next_old_beat") <= marker_ts + timeout)).eqNullSafe(True)
        )
        .withColumn("suspected_at", coalesce("suspected_at", suspected_at))
        .withColumn(
            "is_kept",
            when(is_beat, ~has_recovery).otherwise(col("first_check").isNull()),
        )
    )


def _with_recovery_times(heartbeats: DataFrame, timeout: timedelta) -> DataFrame:
    """Add `rescued_at`, the earliest arrival of any heartbeat that follows each heartbeat within the timeout.

    With time buckets one timeout wide, that range covers the rest of the heartbeat's bucket and the start of the next.
    Each heartbeat is therefore replicated into the previous bucket, shifted back by the timeout (`is_guest`), so two
    running minimums cover the whole range.
    """
    is_replica = col("is_guest")
    arrived_at = col("arrived_at")
    bucket = Window.partitionBy("worker", floor_timestamp(col("seat"), timeout))
    rest_of_bucket = bucket.orderBy(desc("seat")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    original_min = F.min(when(~is_replica, arrived_at))
    replica_min = F.min(when(is_replica, arrived_at))
    return (
        heartbeats.withColumn("is_guest", explode(lit([False, True])))
        .withColumn(
            "seat", when(is_replica, col("place") - timeout).otherwise(col("place"))
        )
        .withColumn(
            "rescued_at",
            least(
                original_min.over(rest_of_bucket),
                replica_min.over(bucket.orderBy("seat")),
            ),
        )
        .filter(~is_replica)
        .drop("is_guest", "seat")
    )


def confirmed_deaths(spark: SparkSession, store: str) -> DataFrame:
    """Return all deaths written so far, with `revoked_at` set if a recovery heartbeat has since arrived."""
    deaths = read_current_rows(spark, f"{store}/deaths", CONFIRMED_DEATHS_SCHEMA, [])
    return deaths.join(
        read_current_rows(spark, f"{store}/revocations", REVOCATIONS_SCHEMA, []),
        ["worker", "last_beat"],
        "left",
    )
