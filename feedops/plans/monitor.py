"""Progress and heartbeat logging for refresh runs, and reports on those logs.

Each run has a folder `<store>/runs/<number>` with two tables that use the input table schemas: `progress.parquet`,
to which the copy tasks write events during the transfer, and `heartbeats.parquet`. Pass that folder, or
`<store>/runs/*` for all runs, to any download or heartbeat report or stream.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from feedops.defaults import HEARTBEAT_TIMEOUT_S
from feedops.functions.times import seconds_between, utc_now
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.plans.downloads import BYTES_PER_MB, MIN_ELAPSED_S, event_bytes
from feedops.sources import schemas
from feedops.sources.folders import resolve_arrow_path, arrow_path, exists, qualify_path
from feedops.sources.live_logs import ProgressLog, beating, wall_clock

_RUN_RESULT_FILE = "ending.json"


@dataclass(frozen=True)
class Run:
    run_id: str
    worker: str
    folder: str

    @property
    def run_no(self) -> int:
        return int(self.folder.rpartition("/")[2])

    def progress(self, family: str) -> ProgressLog:
        return ProgressLog(
            f"{self.folder}/progress.parquet", self.run_id, self.worker, family
        )


def find_latest_run(spark: SparkSession, store: str) -> str | None:
    """Return the folder of the mirror's latest run. A mirror has a single writer, so no earlier run can be active."""
    filesystem, path = resolve_arrow_path(spark, f"{store}/runs")
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    latest_name = max(
        (entry.base_name for entry in entries if entry.base_name.isdigit()),
        default=None,
    )
    return latest_name and f"{qualify_path(spark, store)}/runs/{latest_name}"


@contextmanager
def monitored_run(
    spark: SparkSession, store: str, run_id: str, worker: str, beat_s: float
) -> Iterator[Run]:
    """Start the mirror's next run (numbered from 1) and emit heartbeats until exit. The caller must hold the lease."""
    if beat_s <= 0:
        raise ValueError("the time between beats must be positive")
    previous_run = find_latest_run(spark, store)
    run_no = int(previous_run.rpartition("/")[2]) + 1 if previous_run else 1
    run = Run(run_id, worker, f"{qualify_path(spark, store)}/runs/{run_no:09d}")
    filesystem, path = arrow_path(run.folder)
    for table in ("progress", "heartbeats"):
        filesystem.create_dir(f"{path}/{table}.parquet")
    with beating(f"{run.folder}/heartbeats.parquet", worker, beat_s):
        yield run
    with filesystem.open_output_stream(f"{path}/{_RUN_RESULT_FILE}") as stream:
        stream.write(
            json.dumps(
                {"run_id": run_id, "ended_at": wall_clock().isoformat()}
            ).encode()
        )


def finish_downloads(due: DataFrame, progress: ProgressLog) -> None:
    """Write a finish event for each `feed` that lacks one because there was nothing to copy or its task aborted."""
    spark = due.sparkSession
    reader = spark.read.schema(schemas.PROGRESS).option(
        "pathGlobFilter", f"{progress.family}-*"
    )
    feed_progress = (
        reader.parquet(progress.folder)
        .unionByName(due.select("feed"), allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            F.max("seq").alias("last_seq"),
            count_if(col("kind") == "finish").alias("finishes"),
        )
    )

    def write_finish_events(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with progress.open("endings") as writer:
            for download in (row for batch in batches for row in batch.to_pylist()):
                if download["last_seq"] is None:
                    writer.report(download["feed"], 0, "start")
                writer.report(
                    download["feed"], (download["last_seq"] or 0) + 1, "finish"
                )
        yield from ()

    feed_progress.filter(col("finishes") == 0).mapInArrow(
        write_finish_events, "unused int"
    ).write.format("noop").mode("append").save()


def read_progress_events(
    spark: SparkSession, tables_dir: str, mirror: str | None
) -> DataFrame:
    """Read the recorded download events, plus any that the mirror's latest run has written so far."""
    run_folder = find_latest_run(spark, mirror) if mirror else None
    run_paths = (
        [f"{run_folder}/progress.parquet"]
        if run_folder and exists(spark, f"{run_folder}/progress.parquet")
        else []
    )
    return spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet", *run_paths
    )


def run_pulse(
    spark: SparkSession, store: str, limit_s: float = HEARTBEAT_TIMEOUT_S
) -> DataFrame:
    """Return the watchdog status of the mirror's latest run: 'ended', 'alive' or 'dead' (needs a restart).

    The result is empty if the mirror has no runs.
    """
    run_folder = find_latest_run(spark, store)
    paths = (
        [f"{run_folder}/heartbeats.parquet"]
        if run_folder and exists(spark, f"{run_folder}/heartbeats.parquet")
        else []
    )
    heartbeats = spark.read.schema(schemas.HEARTBEATS).parquet(*paths)

    status = (
        when(
            lit(bool(run_folder) and exists(spark, f"{run_folder}/{_RUN_RESULT_FILE}")),
            "ended",
        )
        .when(utc_now() - col("last_beat") > timedelta(seconds=limit_s), "dead")
        .otherwise("alive")
    )
    return (
        heartbeats.groupBy("worker")
        .agg(F.min("ts").alias("first_beat"), F.max("ts").alias("last_beat"))
        .withColumns(
            {
                "silent_s": seconds_between(col("last_beat"), utc_now()),
                "verdict": status,
            }
        )
    )


def summarise_run_downloads(spark: SparkSession, run_folder: str) -> DataFrame:
    """Summarise a run's finished downloads: event count, bytes, duration, throughput and heartbeat age at finish."""
    events = spark.read.schema(schemas.PROGRESS).parquet(
        f"{run_folder}/progress.parquet"
    )
    heartbeats = spark.read.schema(schemas.HEARTBEATS).parquet(
        f"{run_folder}/heartbeats.parquet"
    )

    finished_at = F.max(when(col("kind") == "finish", col("ts")))
    downloads = events.groupBy("worker", "feed").agg(
        count("*").alias("events"),
        F.sum(event_bytes()).alias("total_bytes"),
        seconds_between(F.min("ts"), finished_at).alias("duration_s"),
        finished_at.alias("ts"),
    )
    # Union heartbeats and finish events into one timeline. On timestamp ties the heartbeat sorts first.
    timeline = downloads.dropna(subset="ts").unionByName(
        heartbeats.select("worker", "ts", col("ts").alias("beat")),
        allowMissingColumns=True,
    )
    hot_keys = find_hot_keys(events, ["worker"])
    return (
        with_preceding_aggregates(
            timeline,
            ["worker"],
            ["ts", "feed"],
            hot_keys,
            last_beat=("max", col("beat")),
        )
        .filter(col("feed").isNotNull())
        .select(
            "feed",
            "events",
            "total_bytes",
            "duration_s",
            (
                col("total_bytes")
                / BYTES_PER_MB
                / greatest("duration_s", lit(MIN_ELAPSED_S))
            ).alias("mb_per_s"),
            seconds_between(col("last_beat"), col("ts")).alias("beat_age_s"),
        )
    )
