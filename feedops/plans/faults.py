"""Track files that runs failed to read, with the cause, failure count and resolution.

A fault is keyed by feed, file and step. The step is 'download', 'extraction', 'load', 'adoption', 'stream', or
'catch_up' for a file that is listed as present before the mirror has its contents. A fault stays open, and is retried
by every run, until it is resolved as 'succeeded', or as 'superseded' when its feed no longer needs the file.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when, zeroifnull
from pyspark.sql.types import StructType

from feedops.functions.times import utc_now
from feedops.operators.joins import hint_shuffle_join
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
)

FAULTS_SCHEMA = (
    "feed string, step string, file string, cause string, failed_runs int, first_failed_at timestamp_ntz,"
    " last_failed_at timestamp_ntz, closed_at timestamp_ntz, resolution string"
)
_FILE_KEY = ["feed", "file"]
_FAULT_KEY = [*_FILE_KEY, "step"]


def read_faults(spark: SparkSession, store: str) -> DataFrame:
    """Read all of the mirror's faults, both open and closed. For a snapshot, `file` is its version."""
    return read_current_rows(
        spark, f"{store}/faults", FAULTS_SCHEMA, _FAULT_KEY, is_narrow=True
    )


def open_faults(spark: SparkSession, store: str, min_runs: int = 1) -> DataFrame:
    """Return the unresolved faults with at least `min_runs` failed runs."""
    return read_faults(spark, store).filter(
        col("closed_at").isNull() & (col("failed_runs") >= min_runs)
    )


def record_attempts(attempts: DataFrame, store: str, step: str) -> None:
    """Open, increment or close faults from a run's attempts: one row per `feed` and `file`, with a `cause` on failure.

    A feed that needed no files has a row with a null file. Faults of feeds missing from `attempts` are left unchanged.
    Nothing is written if there are no changes.
    """
    spark = attempts.sparkSession
    table_path = f"{store}/faults"
    attempts = attempts.to(StructType.fromDDL("feed string, file string, cause string"))
    if list_active_loads(spark, table_path):
        ensure_checkpoint_dir(spark)
        changes = _compute_fault_changes(
            read_faults(spark, store).filter(col("step") == step), attempts
        ).checkpoint()
    else:
        initial_values = {
            "failed_runs": lit(1),
            "first_failed_at": utc_now(),
            "last_failed_at": utc_now(),
        }
        changes = attempts.filter(col("cause").isNotNull()).withColumns(initial_values)

    if not changes.isEmpty():
        changes.withColumn("step", lit(step)).to(
            StructType.fromDDL(FAULTS_SCHEMA)
        ).write.parquet(new_load_path(spark, table_path))
        compact_loads(spark, table_path, FAULTS_SCHEMA, _FAULT_KEY)


def _compute_fault_changes(
    existing_faults: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the rows to upsert: faults that the attempts open or increment, and existing faults that they close."""
    attempted_feeds = (
        attempts.select("feed").distinct().withColumn("has_attempts", lit(True))
    )
    has_failed = col("cause").isNotNull()
    any_failed = col("any_failed")
    before = col("before")
    # A fault stays open if any attempt on its file failed. `any_failed` is null for files that were not attempted.
    should_close = (
        before.isNotNull() & before["closed_at"].isNull() & ~any_failed.eqNullSafe(True)
    )
    return (
        attempts.filter(col("file").isNotNull() | has_failed)
        .withColumn(
            "any_failed", bool_or(has_failed).over(Window.partitionBy(*_FILE_KEY))
        )
        .join(
            hint_shuffle_join(
                existing_faults.select(*_FILE_KEY, struct("*").alias("before"))
            ),
            _FILE_KEY,
            "full",
        )
        .filter(has_failed | should_close)
        .join(hint_shuffle_join(attempted_feeds), "feed", "left")
        .filter(has_failed | col("has_attempts"))
        .select(
            *_FILE_KEY,
            coalesce("cause", before["cause"]).alias("cause"),
            (zeroifnull(before["failed_runs"]) + has_failed.cast("int")).alias(
                "failed_runs"
            ),
            coalesce(before["first_failed_at"], utc_now()).alias("first_failed_at"),
            when(has_failed, utc_now())
            .otherwise(before["last_failed_at"])
            .alias("last_failed_at"),
            when(should_close, utc_now()).alias("closed_at"),
            when(any_failed.isNull(), "superseded")
            .when(~any_failed, "succeeded")
            .alias("resolution"),
        )
    )
