"""Reports on the feed catalogue and monthly file listings: latest, missing, truncated and expired files."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_intersect,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_format,
    explode,
    lead,
    lit,
    min_by,
    months_between,
    row_number,
    sequence,
    size,
    struct,
    substring,
    when,
)

from feedops.defaults import CHECK_DATE, MONTHLY_FAMILIES
from feedops.functions.file_names import (
    MONTH_NAMES,
    PROBE_OFFSET_DAYS,
    build_archive_name,
    candidate_months,
    is_eligible,
    is_removable,
    extract_month_token,
    latest_first_sort_key,
    parse_month,
)
from feedops.sources import schemas
from feedops.sources.folders import (
    ensure_checkpoint_dir,
    new_load_path,
    new_shared_path,
)
from feedops.sources.inputs import read_input
from feedops.sources.leases import sole_writer


def get_eligible_files(manifest: DataFrame) -> DataFrame:
    """Return one row per listed file and `family` it is eligible for, with the `period` parsed by that family's rules.

    Evaluating each name under both families lets a job aggregate a feed's files before joining the catalogue
    to look up the family, so the files of a hot feed are never shuffled to a single task.
    """
    return (
        manifest.select("feed", "side", "file_name", "size_bytes")
        .distinct()
        .withColumn("family", explode(lit(list(MONTHLY_FAMILIES))))
        .filter(is_eligible())
        .withColumn("token", extract_month_token())
        .withColumn("period", parse_month(col("token")))
    )


def find_available_archives(archives: DataFrame, days: Iterable[date]) -> DataFrame:
    """Find archives named like `<feed>_2025Feb.zip` for the months of `days` whose response has a ZIP signature.

    The suffix filter is pushed down to the scan, and `body` is read only where `signature` is null.
    """
    suffixes = sorted(
        {f"_{day.year:04d}{MONTH_NAMES[day.month - 1].title()}.zip" for day in days}
    )
    has_suffix = reduce(or_, (col("file_name").endswith(suffix) for suffix in suffixes))
    ok_responses = archives.filter((col("http_status") == 200) & has_suffix)
    signature = col("signature")
    return (
        ok_responses.filter(signature == lit(b"PK"))
        .unionByName(
            ok_responses.filter(
                signature.isNull() & (substring("body", 1, 2) == lit(b"PK"))
            )
        )
        .withColumn("family", lit("sms"))
        .select("feed", "file_name", parse_month(extract_month_token()).alias("period"))
        .filter(build_archive_name(col("period")) == col("file_name"))
    )


def file_name_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the month from each listed file name and flag whether the file is eligible for a refresh."""
    feeds = read_input(spark, tables_dir, "feeds")
    manifest = read_input(spark, tables_dir, "file_manifest")

    return (
        manifest.select("feed", "side", "file_name")
        .distinct()
        .join(feeds.filter(col("family").isin(*MONTHLY_FAMILIES)), "feed")
        .withColumn("token", extract_month_token())
        .withColumn("period", parse_month(col("token")))
        .withColumn("period_text", date_format("period", "yyyyMMM"))
        .select(
            "feed",
            "side",
            "file_name",
            "token",
            "period",
            "period_text",
            is_eligible().alias("eligible"),
        )
    )


def newest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest eligible file per feed and side, flagging where sorting by name would pick another file."""
    feeds = read_input(spark, tables_dir, "feeds")
    manifest = read_input(spark, tables_dir, "file_manifest")

    return (
        get_eligible_files(manifest)
        .groupBy("feed", "family", "side")
        .agg(
            min_by(
                struct("file_name", "period", "size_bytes"), latest_first_sort_key()
            ).alias("newest"),
            count("*").alias("eligible_files"),
            F.max("file_name").alias("last_by_name"),
        )
        .join(feeds, ["feed", "family"], "left_semi")
        .withColumn(
            "alphabetical_differs", col("last_by_name") != col("newest.file_name")
        )
        .select("feed", "side", "newest.*", "eligible_files", "alphabetical_differs")
    )


def candidate_month_probes(
    spark: SparkSession,
    tables_dir: str,
    first_date: date = CHECK_DATE.replace(month=1, day=1),
    last_date: date = CHECK_DATE,
) -> DataFrame:
    """Count the available candidate archives per sms feed and day, and report which one a refresh would select."""
    if first_date > last_date:
        raise ValueError("the first date must not lie after the last")
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")

    # Collect only the months that can be probed from this date range, to keep each feed's array small.
    day_offsets = range(
        min(PROBE_OFFSET_DAYS),
        (last_date - first_date).days + max(PROBE_OFFSET_DAYS) + 1,
    )
    available_months = (
        find_available_archives(
            archives, (first_date + timedelta(days=offset) for offset in day_offsets)
        )
        .groupBy("feed")
        .agg(collect_set("period").alias("offered"))
    )
    return (
        feeds.filter(col("family") == "sms")
        .join(available_months, "feed", "left")
        .withColumn("check_date", explode(sequence(lit(first_date), lit(last_date))))
        .withColumn("probed", candidate_months(col("check_date")))
        .withColumn("found", array_intersect("probed", coalesce("offered", array())))
        .select(
            "feed",
            "check_date",
            size("probed").alias("candidates"),
            size("found").alias("on_offer"),
            build_archive_name(array_max("found")).alias("chosen_file"),
        )
    )


@sole_writer
def retention_list(
    spark: SparkSession, tables_dir: str, store: str | None = None, keep: int = 1
) -> DataFrame:
    """List the local files to remove so that each monthly feed retains its `keep` latest versions.

    The remaining listing is written to the table `store`. A feed with no eligible file retains all its files.
    """
    if keep < 1:
        raise ValueError("at least one version must be kept")
    ensure_checkpoint_dir(spark)
    store = store or new_shared_path(spark, "retention")
    feeds = read_input(spark, tables_dir, "feeds")
    manifest = read_input(spark, tables_dir, "file_manifest")

    local_files = manifest.filter(col("side") == "local")
    # Spark applies the rank limit within each task before the shuffle.
    retained_files = (
        get_eligible_files(local_files)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("feed", "family").orderBy(latest_first_sort_key())
            ),
        )
        .filter(col("place") <= keep)
        .groupBy("feed", "family")
        .agg(
            min_by("file_name", "place").alias("kept_file"),
            collect_list("file_name").alias("kept_files"),
        )
        .join(feeds.drop("url"), ["feed", "family"])
        .checkpoint()
    )
    files = (
        local_files.drop("modified_at").distinct().join(retained_files, "feed", "left")
    )
    should_remove = (
        col("kept_files").isNotNull()
        & ~array_contains("kept_files", col("file_name"))
        & is_removable()
    )

    files.filter(~should_remove).select(
        "feed", "file_name", "size_bytes"
    ).write.parquet(new_load_path(spark, store, full=True))
    return files.filter(should_remove).select(
        "feed",
        "file_name",
        parse_month(extract_month_token()).alias("period"),
        "size_bytes",
        when(is_eligible(), "superseded").otherwise("stray").alias("reason"),
        "kept_file",
    )


def mirror_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the remote and local listings of ftp feeds to find truncated downloads and files on only one side."""
    feeds = read_input(spark, tables_dir, "feeds")
    manifest = read_input(spark, tables_dir, "file_manifest")

    is_remote = col("side") == "remote"
    files = manifest.groupBy("feed", "file_name").agg(
        F.max(when(is_remote, col("size_bytes"))).alias("remote_bytes"),
        F.max(when(~is_remote, col("size_bytes"))).alias("local_bytes"),
        bool_or(is_remote).alias("is_listed"),
        bool_or(~is_remote).alias("is_held"),
    )
    local_bytes = col("local_bytes")
    remote_bytes = col("remote_bytes")
    state = (
        when(~col("is_held"), "remote_only")
        .when(~col("is_listed"), "local_only")
        .when(local_bytes < remote_bytes, "cut_short")
        .when(local_bytes > remote_bytes, "oversize")
        .when(local_bytes == remote_bytes, "same_size")
        .otherwise("size_unknown")
    )
    return files.join(feeds.filter(col("family") == "ftp"), "feed", "left_semi").select(
        "feed",
        "file_name",
        "remote_bytes",
        "local_bytes",
        state.alias("state"),
        when(local_bytes < remote_bytes, remote_bytes - local_bytes).alias(
            "missing_bytes"
        ),
    )


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the months missing between each ftp feed's first and last published archive."""
    feeds = read_input(spark, tables_dir, "feeds")
    manifest = read_input(spark, tables_dir, "file_manifest")

    published_months = (
        manifest.filter(col("side") == "remote")
        .withColumn("family", lit("ftp"))
        .filter(is_eligible())
        .select("feed", parse_month(extract_month_token()).alias("previous_period"))
        .distinct()
        .join(feeds.filter(col("family") == "ftp"), "feed", "left_semi")
    )
    # Each partition has one row per calendar month, regardless of the file count. A null month produces no gap.
    month_window = Window.partitionBy("feed").orderBy("previous_period")
    return (
        published_months.withColumn(
            "next_period", lead("previous_period").over(month_window)
        )
        .withColumn(
            "left_out", months_between("next_period", "previous_period").cast("int") - 1
        )
        .filter(col("left_out") > 0)
        .withColumn("step", explode(sequence(lit(1), "left_out")))
        .select(
            "feed",
            add_months("previous_period", "step").alias("period"),
            "previous_period",
            "next_period",
        )
    )


def catalogue_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each feed's records in every table to find unused feeds and orphaned data from retired feeds.

    Only key columns are read, never payloads.
    """
    feeds = read_input(spark, tables_dir, "feeds")
    polls = read_input(spark, tables_dir, "feed_metadata")
    commits = read_input(spark, tables_dir, "feed_state")
    snapshots = read_input(spark, tables_dir, "csv_snapshots")
    manifest = read_input(spark, tables_dir, "file_manifest")
    archives = read_input(spark, tables_dir, "archives")
    progress = spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet"
    )

    records_by_type = {
        "polls": polls.select("feed", "poll_id").distinct(),
        "commits": commits,
        "snapshots": snapshots.select("feed", "version_ts").distinct(),
        "files": manifest.select("feed", "side", "file_name").distinct(),
        "archives": archives,
        "downloads": progress.select("feed", "run_id").distinct(),
    }
    feed_refs = feeds.select("feed", "family")
    for name, df in records_by_type.items():
        feed_refs = feed_refs.unionByName(
            df.select("feed", lit(name).alias("item")), allowMissingColumns=True
        )
    state = (
        when(F.max("family").isNull(), "uncatalogued")
        .when(count("item") == 0, "unused")
        .otherwise("in_use")
    )
    counts = [count_if(col("item") == name).alias(name) for name in records_by_type]
    return feed_refs.groupBy("feed").agg(
        F.max("family").alias("family"), *counts, state.alias("state")
    )
