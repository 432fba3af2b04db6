"""Status, run outcome and failure reports built from the workers' update history.

A run is the set of entries sharing a worker and run_id; a step is a run's entries for one update_type.
A step starts at its earliest 'updating' entry and ends at its first entry with a final status. Either
may be missing. When timestamps tie, the entry appended first (lowest seq) is treated as the latest.
"""

from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    grouping,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    row_number,
    schema_of_variant,
    sequence,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from feedops.defaults import FAMILIES, FINAL_STATUSES, NIGHTLY_RUN_TIME, LOCAL_TIMEZONE
from feedops.functions.json_values import parse_strict_json, get_typed_value
from feedops.functions.times import seconds_between
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.plans.downloads import get_active_download_samples
from feedops.plans.monitor import read_progress_events
from feedops.sources import schemas
from feedops.sources.folders import (
    ensure_checkpoint_dir,
    resolve_optional_paths,
    list_active_loads,
)

RUN_KEY = ["worker", "run_id"]
STEP_KEY = ["worker", "run_id", "update_type"]


def resolve_history_paths(
    spark: SparkSession, tables_dir: str, mirror: str | None
) -> list[str]:
    """Return the mirror's history paths if a run has written there, falling back to the input table."""
    mirror_paths = list_active_loads(spark, f"{mirror}/history") if mirror else []
    return mirror_paths or resolve_optional_paths(
        spark, f"{tables_dir}/update_history.parquet"
    )


def with_detail_fields(df: DataFrame) -> DataFrame:
    """Add `updated`, `message` and `error` from the `details` JSON; each is null if missing or of the wrong type."""
    parsed_details = parse_strict_json(
        col("details"), "struct<updated variant, message variant, error variant>"
    )
    detail_cols = {
        "updated": get_typed_value(col("known.updated"), "boolean"),
        "message": get_typed_value(col("known.message"), "string"),
        "error": get_typed_value(col("known.error"), "string"),
    }
    return df.withColumn("known", parsed_details).withColumns(detail_cols).drop("known")


def aggregate_steps(history_df: DataFrame) -> DataFrame:
    """Aggregate history entries to one row per step.

    Each row has the start time, the first and last entry timestamps, and the timestamp, seq, status
    and details of the entry that ended the step.
    """
    is_final = col("status").isin(*FINAL_STATUSES)
    # This is a sort-based aggregation, which runs faster with the highest-cardinality key first.
    return (
        history_df.filter(col("run_id").isNotNull())
        .groupBy("run_id", "worker", "update_type")
        .agg(
            F.min(when(col("status") == "updating", col("ts"))).alias("started_at"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(when(is_final, struct("ts", "seq", "status"))).alias("end"),
            min_by("details", when(is_final, struct("ts", "seq"))).alias("details"),
        )
        .withColumns(
            {
                "ended_at": col("end.ts"),
                "end_seq": col("end.seq"),
                "end_status": col("end.status"),
                "is_open": col("started_at").isNotNull() & col("end").isNull(),
            }
        )
        .drop("end")
    )


# Worker status and recent activity


def status_report(
    spark: SparkSession, tables_dir: str, mirror: str | None = None
) -> DataFrame:
    """Return the latest entry per worker and family, with status 'unknown' where there is none."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *resolve_history_paths(spark, tables_dir, mirror)
    )

    entry = struct("ts", "status", "details")
    sort_key = struct("ts", bitwise_not("seq"))
    latest_cols = [
        max_by(entry, when(col("update_type") == family, sort_key)).alias(family)
        for family in FAMILIES
    ]
    return (
        history_df.groupBy("worker")
        .agg(*latest_cols)
        .unpivot("worker", list(FAMILIES), "update_type", "entry")
        .select(
            "worker",
            "update_type",
            col("entry.ts").alias("last_update"),
            coalesce("entry.status", lit("unknown")).alias("status"),
            "entry.details",
        )
    )


def logged_status(
    spark: SparkSession, tables_dir: str, mirror: str | None = None
) -> DataFrame:
    """Return the status report with the latest `updated` flag and the entry count per worker and update type."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *resolve_history_paths(spark, tables_dir, mirror)
    )

    counts_df = history_df.groupBy("worker", "update_type").agg(
        count("*").alias("entries")
    )
    return (
        with_detail_fields(status_report(spark, tables_dir, mirror))
        .join(counts_df, ["worker", "update_type"], "left")
        .select(
            "worker",
            "update_type",
            "last_update",
            "status",
            "updated",
            zeroifnull("entries").alias("entries"),
        )
    )


def latest_status_by_type(
    spark: SparkSession,
    tables_dir: str,
    update_type: str | None = None,
    mirror: str | None = None,
) -> DataFrame:
    """Return the latest entry per update type across all workers, optionally filtered to one type."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *resolve_history_paths(spark, tables_dir, mirror)
    )

    if update_type is not None:
        history_df = history_df.filter(col("update_type") == update_type)
    entry = struct("seq", "run_id", "worker", "status", "ts", "details")
    latest_df = history_df.groupBy("update_type").agg(
        max_by(entry, struct("ts", bitwise_not("seq"))).alias("entry")
    )
    return latest_df.select("update_type", "entry.*")


def history_report(
    spark: SparkSession, tables_dir: str, limit: int = 50, mirror: str | None = None
) -> DataFrame:
    """Return the most recent entries across all workers, plus a summary row (entry_no 0) if any download is active."""
    if limit < 0:
        raise ValueError("the limit must not be negative")
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *resolve_history_paths(spark, tables_dir, mirror)
    )
    progress_df = read_progress_events(spark, tables_dir, mirror)

    # The unpartitioned window is safe because it runs after the limit.
    latest_first_order = [desc("ts"), asc("seq")]
    recent_df = (
        history_df.orderBy(*latest_first_order)
        .limit(limit)
        .withColumn("entry_no", row_number().over(Window.orderBy(*latest_first_order)))
        .select("entry_no", "seq", "update_type", "status", "ts", "details")
    )
    in_progress_df = (
        get_active_download_samples(progress_df)
        .agg(F.max("ts").alias("ts"), count("*").alias("active_feeds"))
        .filter(col("active_feeds") > 0)
        .withColumns(
            {
                "entry_no": lit(0),
                "update_type": lit("in_progress"),
                "status": lit("downloading"),
            }
        )
    )
    return recent_df.unionByName(in_progress_df, allowMissingColumns=True)


def recent_updates(
    spark: SparkSession,
    tables_dir: str,
    limit: int = 10,
    zone: str = LOCAL_TIMEZONE,
    mirror: str | None = None,
) -> DataFrame:
    """Return each worker's most recent entries, with typed detail fields and local timestamps.

    Spark applies the limit in each task before the shuffle, and details are parsed only for the remaining rows.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *resolve_history_paths(spark, tables_dir, mirror)
    )

    latest_first_window = Window.partitionBy("worker").orderBy(desc("ts"), "seq")
    recent_df = (
        history_df.withColumn("entry_no", row_number().over(latest_first_window))
        .filter(col("entry_no") <= limit)
        .withColumn("local_ts", convert_timezone(lit("UTC"), lit(zone), "ts"))
    )
    return with_detail_fields(recent_df).select(
        "worker",
        "entry_no",
        "seq",
        "update_type",
        "status",
        "ts",
        "local_ts",
        "updated",
        "message",
        "error",
    )


def current_status(
    spark: SparkSession, tables_dir: str, mirror: str | None = None
) -> DataFrame:
    """Return each worker's active downloads, or its latest history entry if it is idle."""
    ensure_checkpoint_dir(spark)
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *resolve_history_paths(spark, tables_dir, mirror)
    )
    progress_df = read_progress_events(spark, tables_dir, mirror)

    downloading_df = (
        get_active_download_samples(progress_df)
        .withColumns({"update_type": lit("download"), "status": lit("downloading")})
        .select("worker", "update_type", "status", "feed", "ts", "mb", "mb_per_s")
        .checkpoint()
    )
    entry = struct("update_type", "status", "ts", "details")
    idle_df = (
        history_df.groupBy("worker")
        .agg(max_by(entry, struct("ts", bitwise_not("seq"))).alias("entry"))
        .join(downloading_df.select("worker").distinct(), "worker", "left_anti")
        .select("worker", "entry.*")
    )
    return downloading_df.unionByName(idle_df, allowMissingColumns=True)


def history_detail_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each entry's details into one row per top-level field, preserving the value's JSON type."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    value = col("value")
    variant_type = col("variant_type")
    json_type = col("json_type")
    type_name = (
        when(
            variant_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"),
            lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )
    return (
        history_df.withColumn(
            "fields", parse_strict_json(col("details"), "map<string, variant>")
        )
        .select("seq", "status", explode("fields").alias("field_name", "value"))
        .withColumn("variant_type", substring_index(schema_of_variant(value), "<", 1))
        .withColumn("json_type", type_name)
        .select(
            "seq",
            "field_name",
            "status",
            "json_type",
            when(json_type == "string", value.try_cast("string")).alias("text_value"),
            when(json_type == "boolean", value.try_cast("boolean")).alias("bool_value"),
            when(json_type == "number", value.try_cast("double")).alias("number_value"),
        )
    )


# Run outcomes and durations


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each step's start, end, outcome, duration and error; steps with no end are 'unfinished'."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    steps_df = aggregate_steps(history_df).filter(
        col("started_at").isNotNull() | col("ended_at").isNotNull()
    )
    return with_detail_fields(steps_df).select(
        *STEP_KEY,
        "started_at",
        "ended_at",
        coalesce("end_status", lit("unfinished")).alias("outcome"),
        seconds_between(col("started_at"), col("ended_at")).alias("duration_s"),
        "error",
    )


def run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per run with its overall outcome and a flag per family indicating new data."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    is_family = col("update_type").isin(*FAMILIES)
    is_success = col("end_status").eqNullSafe("success")
    family_flags = [
        bool_or((col("update_type") == family) & is_success).alias(family)
        for family in FAMILIES
    ]
    outcome = (
        when(bool_or(is_family & (col("end_status") == "failed")), "failed")
        .when(bool_or(is_family & col("is_open")), "unfinished")
        .when(bool_or(is_family & is_success), "success")
        .otherwise("no_update")
    )
    return (
        aggregate_steps(history_df)
        .groupBy(*RUN_KEY)
        .agg(
            F.min("first_ts").alias("started_at"),
            *family_flags,
            outcome.alias("outcome"),
        )
    )


def any_updated_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up the `updated` flag to the step, run, worker and grand total levels."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    entries_df = history_df.filter(
        col("run_id").isNotNull() & col("update_type").isin(*FAMILIES)
    )
    # Skip parsing details that lack the substring "true", the only way JSON can encode that value.
    entries_df = entries_df.withColumn(
        "details", when(col("details").contains("true"), col("details"))
    )
    step_flags_df = (
        with_detail_fields(entries_df)
        .groupBy(*STEP_KEY)
        .agg(
            bool_or(col("updated").eqNullSafe(True)).alias("updated"),
            lit(1).alias("steps"),
        )
    )
    # A rollup over empty input returns no rows, so add a zero-count placeholder to guarantee the grand total row.
    placeholder_df = spark.range(1, numPartitions=1).select(
        lit(False).alias("updated"), lit(0).alias("steps")
    )
    scope = (
        when(grouping("worker") == 1, "all")
        .when(grouping("run_id") == 1, "worker")
        .when(grouping("update_type") == 1, "run")
        .otherwise("step")
    )
    return (
        step_flags_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*STEP_KEY)
        .agg(
            scope.alias("scope"),
            bool_or("updated").alias("any_updated"),
            F.sum("steps").alias("step_count"),
            count_if("updated").alias("updated_steps"),
        )
        .filter((col("step_count") > 0) | (col("scope") == "all"))
        .select("scope", *STEP_KEY, "any_updated", "step_count", "updated_steps")
    )


def daily_outcomes(
    spark: SparkSession, tables_dir: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Summarize step outcomes by local start date and family."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    local_date = convert_timezone(lit("UTC"), lit(zone), "started_at").cast("date")
    return (
        aggregate_steps(history_df.filter(col("update_type").isin(*FAMILIES)))
        .filter(col("started_at").isNotNull())
        .groupBy(local_date.alias("local_date"), "update_type")
        .agg(
            count("*").alias("started"),
            count_if(col("end_status") == "success").alias("succeeded"),
            count_if(col("end_status") == "no_update").alias("unchanged"),
            count_if(col("end_status") == "failed").alias("failed"),
            count_if("is_open").alias("unfinished"),
            count_distinct("worker").alias("workers"),
            avg(seconds_between(col("started_at"), col("ended_at"))).alias(
                "mean_duration_s"
            ),
        )
    )


# Failed, crashed and missed runs


def failure_streaks(
    spark: SparkSession, tables_dir: str, min_failures: int = 2
) -> DataFrame:
    """Find streaks of consecutive failed steps per worker and update type, with their recovery times.

    Failures are grouped into a streak by the next step that ended without failing.
    """
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    partition_cols = ["worker", "update_type"]
    end_key = struct("ended_at", "end_seq")
    is_failed = col("end_status") == "failed"
    ended_steps_df = with_preceding_aggregates(
        aggregate_steps(history_df).filter(col("ended_at").isNotNull()),
        partition_cols,
        ["ended_at", "end_seq"],
        find_hot_keys(history_df, partition_cols),
        descending=True,
        recovery=("min", when(~is_failed, end_key)),
    )
    streaks_df = (
        ended_steps_df.filter(is_failed)
        .groupBy(*partition_cols, "recovery")
        .agg(
            F.min(end_key).alias("first"),
            F.max("ended_at").alias("last_failed_at"),
            count("*").alias("failures"),
            max_by("details", end_key).alias("details"),
        )
        .filter(col("failures") >= min_failures)
    )
    return with_detail_fields(streaks_df).select(
        *partition_cols,
        col("first.end_seq").alias("first_seq"),
        col("first.ended_at").alias("first_failed_at"),
        "last_failed_at",
        "failures",
        col("error").alias("last_error"),
        col("recovery.ended_at").alias("recovered_at"),
    )


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank failure reasons (the error's first line) by frequency per update type, after deduplicating entries."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    failed_df = history_df.filter(col("status") == "failed")
    first_line = substring_index("error", "\n", 1)
    reasons_df = (
        with_detail_fields(failed_df.drop("seq").distinct())
        .groupBy(
            "update_type",
            when(first_line != "", first_line).otherwise("(none)").alias("reason"),
        )
        .agg(
            count("*").alias("failures"),
            count_distinct("worker").alias("workers"),
            F.max("ts").alias("last_seen"),
        )
    )
    # Handle skew when ranking: if every error message is unique, an update type has as many reasons as failures.
    ranked_df = with_preceding_aggregates(
        reasons_df.withColumn("rarity", -col("failures")),
        ["update_type"],
        ["rarity", "reason"],
        find_hot_keys(failed_df, ["update_type"]),
        ahead=("sum", lit(1)),
    )
    return ranked_df.select(
        *reasons_df.columns, (zeroifnull("ahead") + 1).cast("int").alias("place")
    )


def crash_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each crashed run (one with an unfinished step) to the worker's next run with no unfinished steps."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    runs_df = (
        aggregate_steps(history_df)
        .groupBy(*RUN_KEY)
        .agg(
            F.min("first_ts").alias("started_at"),
            F.max("last_ts").alias("last_ts"),
            bool_or("is_open").alias("broken"),
        )
    )
    order_cols = ["started_at", "run_id"]
    hot_keys = find_hot_keys(history_df, ["worker"])
    runs_df = with_preceding_aggregates(
        runs_df,
        ["worker"],
        order_cols,
        hot_keys,
        descending=True,
        later_runs=("sum", lit(1)),
    )
    runs_df = runs_df.withColumn("runs_left", zeroifnull("later_runs") + 1)
    completed_run = when(~col("broken"), struct("run_id", "last_ts", "runs_left"))
    runs_df = with_preceding_aggregates(
        runs_df,
        ["worker"],
        order_cols,
        hot_keys,
        descending=True,
        recovery=("last", completed_run),
    )
    return runs_df.filter(col("broken")).select(
        *RUN_KEY,
        "started_at",
        col("recovery.run_id").alias("recovery_run_id"),
        (col("runs_left") - zeroifnull("recovery.runs_left")).alias("broken_in_row"),
        seconds_between(col("started_at"), col("recovery.last_ts")).alias("recovery_s"),
    )


def missed_nightly_runs(
    spark: SparkSession,
    tables_dir: str,
    run_time: time = NIGHTLY_RUN_TIME,
    grace_s: int = 3600,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Find the nights since each worker's first entry on which it started no refresh within the grace period.

    Entries are pre-aggregated to one row per worker and night (from one scheduled run time to the
    next), so each window partition holds at most one row per day of history.
    """
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    grace_period = timedelta(seconds=grace_s)
    run_time_offset = timedelta(
        hours=run_time.hour, minutes=run_time.minute, seconds=run_time.second
    )
    night = (convert_timezone(lit("UTC"), lit(zone), "ts") - run_time_offset).cast(
        "date"
    )
    start_ts = when(col("status") == "updating", col("ts"))
    night_window = Window.partitionBy("worker").orderBy("night")
    nights_df = (
        history_df.groupBy("worker", night.alias("night"))
        .agg(
            F.min("ts").alias("first_entry"),
            F.min(start_ts).alias("first_start"),
            F.max(start_ts).alias("last_start"),
        )
        .withColumns(
            {
                "next_night": lead("night").over(night_window),
                "known_since": F.min("first_entry").over(night_window),
                "start_by_morning": F.max("last_start").over(night_window),
                "start_before": F.max("last_start").over(
                    night_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .withColumn("log_end", history_df.agg(F.max("ts")).scalar())
    )

    # Fill date gaps by exploding each night that has entries to cover the empty nights after it.
    last_date = coalesce(
        date_sub("next_night", 1), date_add(col("log_end").cast("date"), 1)
    )
    local_due_at = col("local_date").cast("timestamp_ntz") + run_time_offset
    has_entries = col("local_date") == col("night")
    due_at = col("due_at")
    started_on_time = (
        has_entries
        & col("first_start").isNotNull()
        & (col("first_start") < due_at + grace_period)
    )
    previous_start = when(has_entries, col("start_before")).otherwise(
        col("start_by_morning")
    )
    return (
        nights_df.withColumn("local_date", explode(sequence("night", last_date)))
        .withColumn("due_at", convert_timezone(lit(zone), lit("UTC"), local_due_at))
        .filter(
            due_at.between(col("known_since"), col("log_end") - grace_period)
            & ~started_on_time
        )
        .select(
            "worker", "local_date", "due_at", previous_start.alias("previous_start")
        )
    )
