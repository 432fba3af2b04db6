"""Per-feed summaries of a mirror's refresh runs, built from the mirror's own tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, min_by, struct, when

from feedops.defaults import (
    HEARTBEAT_INTERVAL_S,
    CHECK_DATE,
    FAMILIES,
    MONTHLY_FAMILIES,
)
from feedops.functions.file_names import (
    is_eligible,
    extract_month_token,
    latest_first_sort_key,
    parse_month,
)
from feedops.functions.times import format_iso_timestamp
from feedops.operators.joins import hint_shuffle_join
from feedops.plans.faults import read_faults
from feedops.plans.monitor import summarise_run_downloads
from feedops.plans.refresh import (
    LISTING_SCHEMA,
    NO_PAYLOAD_ERROR,
    read_current_snapshots,
    read_current_versions,
    run_families,
)
from feedops.sources import schemas
from feedops.sources.folders import list_active_loads, new_shared_path
from feedops.sources.inputs import read_input
from feedops.sources.leases import sole_writer

_OUTCOME_SCHEMA = "run_no int, run_id string, feed string, outcome string, file string, stored_bytes bigint, error string"


def run_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """Return each feed's outcome in each refresh of the mirror, with the `file` due for download and any `error`.

    Single-family refreshes are not logged as runs, so they have no `run_no`.
    """
    reader = spark.read.schema(_OUTCOME_SCHEMA)
    outcomes_by_family = {
        family: reader.parquet(*list_active_loads(spark, f"{store}/{family}/outcomes"))
        for family in FAMILIES
    }
    return reduce(
        DataFrame.union,
        (
            df.withColumn("family", lit(family))
            for family, df in outcomes_by_family.items()
        ),
    )


def feed_accounts(spark: SparkSession, store: str) -> DataFrame:
    """Summarise each feed's stored version, the first and last runs that updated it, and its download failures.

    `held` is the stored version or file name, `stored_bytes` is its size if the mirror has the payload, and `commits`
    is the number of retained version files. `read_faults` counts the `failed_runs` in which a file could not be read.
    """
    updated_run_no = when(col("outcome") == "updated", col("run_no"))
    runs_df = run_outcomes(spark, store).groupBy("feed", "family")
    runs_df = runs_df.agg(
        F.min(updated_run_no).alias("first_updated_in"),
        F.max(updated_run_no).alias("last_updated_in"),
        max_by("file", updated_run_no).alias("last_file"),
    )
    failures_df = (
        read_faults(spark, store)
        .filter(col("step") == "download")
        .groupBy("feed")
        .agg(
            F.sum("failed_runs"),
            F.sum(when(col("cause") != NO_PAYLOAD_ERROR, col("failed_runs"))),
        )
        .toDF("feed", "failed_runs", "read_faults")
    )

    commits_df = spark.read.schema(schemas.FEED_STATE).parquet(
        *list_active_loads(spark, f"{store}/socrata/commits")
    )
    sizes_df = read_current_snapshots(spark, store).select(
        "feed", col("size_bytes").alias("stored_bytes")
    )
    stored_df = (
        read_current_versions(spark, store)
        .select(
            "feed",
            lit("socrata").alias("family"),
            format_iso_timestamp(col("version_ts"), fraction=False).alias("held"),
        )
        .join(hint_shuffle_join(sizes_df), "feed", "left")
        .join(
            hint_shuffle_join(
                commits_df.groupBy("feed").agg(count("*").alias("commits"))
            ),
            "feed",
        )
    )
    # The last fetched file takes precedence, even if its name would not be selected from a listing.
    was_fetched = col("file_name").eqNullSafe(col("last_file"))
    file_struct = struct(
        col("file_name").alias("held"), col("size_bytes").alias("stored_bytes")
    )
    for family in MONTHLY_FAMILIES:
        files_df = (
            spark.read.schema(LISTING_SCHEMA)
            .parquet(*list_active_loads(spark, f"{store}/{family}/listing"))
            .withColumns({"family": lit(family), "side": lit("local")})
            .join(hint_shuffle_join(runs_df.hint("rebalance")), ["feed", "family"])
            .filter(was_fetched | is_eligible())
            .withColumn("period", parse_month(extract_month_token()))
            .groupBy("feed", "family")
            .agg(
                min_by(
                    file_struct, struct(~was_fetched, latest_first_sort_key())
                ).alias("file")
            )
        )
        stored_df = stored_df.unionByName(
            files_df.select("feed", "family", "file.*"), allowMissingColumns=True
        )

    summary_df = runs_df.drop("last_file").join(
        hint_shuffle_join(stored_df), ["feed", "family"], "left"
    )
    return summary_df.join(hint_shuffle_join(failures_df), "feed", "left").fillna(
        0, ["commits", "failed_runs", "read_faults"]
    )


def retry_report(spark: SparkSession, store: str) -> DataFrame:
    """For each feed with a payload to download, return the first run that stored it, if any, and the failure count."""
    first_stored_run = col("first_updated_in")
    return (
        feed_accounts(spark, store)
        .filter(first_stored_run.isNotNull() | (col("read_faults") > 0))
        .select(
            "feed",
            "family",
            first_stored_run.alias("stored_in"),
            col("failed_runs").cast("int"),
            "held",
            when(first_stored_run.isNotNull(), col("stored_bytes")).alias(
                "stored_bytes"
            ),
        )
    )


def compare_runs(spark: SparkSession, store: str, **runs: int) -> DataFrame:
    """Return each feed's updated flag per named run, its stored version and its family's history entry count."""
    history_df = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *list_active_loads(spark, f"{store}/history")
    )

    is_updated = col("outcome") == "updated"
    updated_flags = [
        bool_or(is_updated & col("run_no").eqNullSafe(run_no)).alias(name)
        for name, run_no in runs.items()
    ]
    entry_counts_df = history_df.groupBy(col("update_type").alias("family")).agg(
        count("*").alias("family_entries")
    )
    return (
        feed_accounts(spark, store)
        .join(run_outcomes(spark, store).groupBy("feed").agg(*updated_flags), "feed")
        .join(entry_counts_df, "family")
        .select(
            "feed", "family", *runs, "held", "stored_bytes", "commits", "family_entries"
        )
    )


@sole_writer
def monitored_refresh(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    check_date: date = CHECK_DATE,
    worker: str = "feedops",
    beat_s: float = HEARTBEAT_INTERVAL_S,
) -> DataFrame:
    """Refresh all families and summarise each download from the events and heartbeats written during the run."""
    store = store or new_shared_path(spark, "mirror")
    run, _ = run_families(
        spark, tables_dir, store, FAMILIES, check_date, worker, beat_s=beat_s
    )

    updated_df = run_outcomes(spark, store).filter(
        (col("run_no") == run.run_no) & (col("outcome") == "updated")
    )
    downloads_df = summarise_run_downloads(spark, run.folder)
    return (
        downloads_df.join(read_input(spark, tables_dir, "feeds"), "feed")
        .join(updated_df.select("feed", "outcome"), "feed", "left")
        .fillna({"outcome": "failed"})
        .select("feed", "family", "outcome", *downloads_df.columns[1:])
    )
