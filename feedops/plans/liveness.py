"""Reports on worker liveness and the impact of outages.

A heartbeat is a distinct timestamp at which a worker wrote its liveness flag. A gap equal to the timeout
(`limit_s`) is not an outage.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    try_divide,
    when,
)

from feedops.defaults import HEARTBEAT_TIMEOUT_S
from feedops.functions.times import floor_timestamp, seconds_between
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.plans.downloads import DOWNLOAD_KEY, aggregate_downloads
from feedops.sources import schemas
from feedops.sources.folders import ensure_checkpoint_dir


def _bucket_heartbeats(heartbeats: DataFrame, timeout: timedelta) -> DataFrame:
    """Group each worker's heartbeats into `timeout`-wide time buckets, with their count, `last_beat` and `next_beat`.

    An outage cannot occur within a bucket, so only the gaps between buckets matter. The window
    therefore processes one row per bucket, regardless of the heartbeat rate.
    """
    buckets = (
        heartbeats.filter(col("ts").isNotNull())
        .groupBy("worker", floor_timestamp(col("ts"), timeout).alias("cell"))
        .agg(
            F.min("ts").alias("first_beat"),
            F.max("ts").alias("last_beat"),
            count_distinct("ts").alias("beats"),
        )
    )
    return buckets.withColumn(
        "next_beat",
        lead("first_beat").over(Window.partitionBy("worker").orderBy("cell")),
    )


def heartbeat_gaps(
    spark: SparkSession, tables_dir: str, limit_s: float = HEARTBEAT_TIMEOUT_S
) -> DataFrame:
    """Return every worker outage, with the time at which the worker timed out.

    The gap after a worker's final heartbeat extends to the latest check across all workers.
    """
    heartbeats = spark.read.schema(schemas.HEARTBEATS).parquet(
        f"{tables_dir}/heartbeats.parquet"
    )

    timeout = timedelta(seconds=limit_s)
    last_heartbeat = col("last_beat")
    return (
        _bucket_heartbeats(heartbeats, timeout)
        .withColumn(
            "silent_until",
            coalesce("next_beat", heartbeats.agg(F.max("checked_at")).scalar()),
        )
        .filter(col("silent_until") - last_heartbeat > timeout)
        .select(
            "worker",
            "last_beat",
            "next_beat",
            (last_heartbeat + timeout).alias("dead_at"),
            seconds_between(last_heartbeat, col("silent_until")).alias("gap_s"),
        )
    )


def worker_availability(
    spark: SparkSession, tables_dir: str, limit_s: float = HEARTBEAT_TIMEOUT_S
) -> DataFrame:
    """Compute each worker's downtime (heartbeat gap time in excess of the timeout) and availability ratio."""
    heartbeats = spark.read.schema(schemas.HEARTBEATS).parquet(
        f"{tables_dir}/heartbeats.parquet"
    )

    timeout = timedelta(seconds=limit_s)
    observation_end = heartbeats.agg(F.max(greatest("checked_at", "ts"))).scalar()
    return (
        _bucket_heartbeats(heartbeats, timeout)
        .withColumn("silent_until", coalesce("next_beat", observation_end))
        .withColumn(
            "excess_s", seconds_between(col("last_beat") + timeout, col("silent_until"))
        )
        .groupBy("worker")
        .agg(
            F.sum("beats").alias("beats"),
            count_if(col("excess_s") > 0).alias("outages"),
            F.round(F.sum(greatest("excess_s", lit(0))), 6).alias("down_s"),
            seconds_between(F.min("first_beat"), F.max("silent_until")).alias(
                "observed_s"
            ),
        )
        .withColumn(
            "availability", try_divide(col("observed_s") - col("down_s"), "observed_s")
        )
    )


def watchdog_verdicts(
    spark: SparkSession, tables_dir: str, limit_s: float = HEARTBEAT_TIMEOUT_S
) -> DataFrame:
    """Return the checks that require a restart due to a missing or stale heartbeat, flagging each streak's first."""
    heartbeats = spark.read.schema(schemas.HEARTBEATS).parquet(
        f"{tables_dir}/heartbeats.parquet"
    )

    heartbeat_ts = col("ts")
    checked_at = col("checked_at")
    checks = heartbeats.withColumn(
        "restart",
        heartbeat_ts.isNull()
        | (checked_at - heartbeat_ts > timedelta(seconds=limit_s)),
    )
    hot_keys = find_hot_keys(heartbeats, ["worker"])
    return (
        with_preceding_aggregates(
            checks,
            ["worker"],
            ["checked_at"],
            hot_keys,
            drop_copies=True,
            restart_before=("last", col("restart")),
        )
        .filter(col("restart"))
        .select(
            "worker",
            "checked_at",
            when(heartbeat_ts.isNull(), "no_flag").otherwise("too_old").alias("reason"),
            seconds_between(heartbeat_ts, checked_at).alias("age_s"),
            coalesce(~col("restart_before"), lit(True)).alias("first_of_series"),
        )
    )


def downloads_hit_by_outage(
    spark: SparkSession, tables_dir: str, limit_s: float = HEARTBEAT_TIMEOUT_S
) -> DataFrame:
    """Find downloads interrupted by a worker outage, and when they were retried.

    An unfinished download matches if its last event is within the timeout of the last heartbeat before the outage.
    Both sides of the join are grouped into timeout-wide time buckets. A worker's outages are more than
    one timeout apart, so each download joins to at most three of them.
    """
    ensure_checkpoint_dir(spark)
    progress = spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet"
    )

    timeout = timedelta(seconds=limit_s)
    is_finished = col("finished")
    last_event_at = col("last_event_at")
    downloads = (
        aggregate_downloads(progress)
        .withColumns(
            {
                "at": when(is_finished, col("started_at")).otherwise(last_event_at),
                "is_cut": ~is_finished,
            }
        )
        .select(*DOWNLOAD_KEY, "worker", "last_event_at", "total_bytes", "at", "is_cut")
        .checkpoint()
    )
    # On timestamp ties a finished download counts as earlier, so a retry starts strictly after the interruption.
    attempts = with_preceding_aggregates(
        downloads,
        ["feed", "worker"],
        ["at", "is_cut", "run_id"],
        find_hot_keys(downloads, ["feed", "worker"]),
        descending=True,
        retried_at=("min", when(~col("is_cut"), col("at"))),
    )
    interrupted = attempts.filter(col("is_cut")).withColumn(
        "cell", floor_timestamp(last_event_at, timeout)
    )

    outage_bucket = floor_timestamp(col("last_beat"), timeout)
    outages = heartbeat_gaps(spark, tables_dir, limit_s).withColumn(
        "cell",
        explode(array(outage_bucket - timeout, outage_bucket, outage_bucket + timeout)),
    )
    return (
        interrupted.join(outages, ["worker", "cell"])
        .filter(F.abs(last_event_at - col("last_beat")) <= timeout)
        .withColumnRenamed("total_bytes", "lost_bytes")
        .select(
            *DOWNLOAD_KEY,
            "last_beat",
            "worker",
            "last_event_at",
            "lost_bytes",
            "retried_at",
        )
    )
