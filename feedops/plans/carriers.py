"""Carrier-level change data capture (CDC), record history and monthly report metrics.

Each snapshot is deduplicated to the last valid record per carrier. Unusable and unreadable snapshots are skipped.
Reports are aggregated to one row per carrier before any join, so a very frequent carrier does not cause join skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from feedops.functions.file_names import latest_first_sort_key
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.plans.archives import extract_valid_reports
from feedops.plans.snapshots import (
    CARRIER_SCHEMA,
    CARRIER_LAYOUT,
    SNAPSHOT_KEY,
    USABLE_BODY_PATTERN,
    current_records,
    open_snapshots,
    parse_snapshot_records,
)
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
    get_next_load_no,
    new_shared_path,
    written_down,
)
from feedops.sources.inputs import read_input
from feedops.sources.leases import sole_writer

CARRIER_STATES_SCHEMA = (
    f"feed string, valid_from timestamp_ntz, valid_to timestamp_ntz, {CARRIER_SCHEMA}"
)
_STATE_KEY = ["feed", "carrier_no", "valid_from"]
_STATE_FIELDS = [name for name in CARRIER_LAYOUT if name != "carrier_no"]
_MERGED_VERSIONS_SCHEMA = "feed string, version_ts timestamp_ntz"

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _compute_state_transitions(records: DataFrame) -> DataFrame:
    """Return each carrier's state `before` and `after` every version that changes it, with null for an absent carrier.

    Each record is exploded into a row for its own version and a row for its `next_version_ts`. A single
    aggregation by carrier then pairs the two sides, so no task has to process a whole snapshot or feed.
    """
    after_side = struct(col("version_ts").alias("at"), lit(True).alias("is_after"))
    before_side = struct(
        col("next_version_ts").alias("at"), lit(False).alias("is_after")
    )
    before_order, after_order = (
        when(col("is_after") == side, col("record_no")) for side in (False, True)
    )
    return (
        records.withColumn("state", struct(*_STATE_FIELDS))
        .select(
            "feed",
            "carrier_no",
            "record_no",
            "state",
            inline(array(after_side, before_side)),
        )
        .filter(col("at").isNotNull())
        .groupBy("carrier_no", "feed", col("at").alias("version_ts"))
        .agg(
            max_by("state", before_order).alias("before"),
            max_by("state", after_order).alias("after"),
            F.max(after_order).alias("record_no"),
        )
        .filter(~col("before").eqNullSafe(col("after")))
    )


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots of each feed."""
    ensure_checkpoint_dir(spark)
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    usable_snapshots = open_snapshots(snapshots).filter(
        col("opening").rlike(USABLE_BODY_PATTERN)
    )
    records, faults = parse_snapshot_records(usable_snapshots)
    versions = with_preceding_aggregates(
        usable_snapshots.select(*SNAPSHOT_KEY).join(faults, SNAPSHOT_KEY, "left_anti"),
        ["feed"],
        ["version_ts"],
        find_hot_keys(snapshots, ["feed"]),
        descending=True,
        drop_copies=True,
        next_version_ts=("min", col("version_ts")),
    ).checkpoint()
    records = records.filter(col("reason").isNull()).join(versions, SNAPSHOT_KEY)
    version_pairs = versions.toDF("feed", "previous_version_ts", "version_ts").dropna()

    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_fields = [
        when(~before[name].eqNullSafe(after[name]), name) for name in _STATE_FIELDS
    ]
    return (
        _compute_state_transitions(records)
        .join(version_pairs, SNAPSHOT_KEY)
        .withColumn("change", change_type)
        .withColumn(
            "changed_fields",
            when(col("change") == "update", concat_ws(",", *changed_fields)),
        )
        .select(
            *SNAPSHOT_KEY,
            "carrier_no",
            "previous_version_ts",
            "change",
            "changed_fields",
        )
    )


@sole_writer
def merge_carrier_history(snapshots: DataFrame, store: str) -> DataFrame:
    """Merge new snapshots, in any arrival order, into the SCD Type 2 table `<store>/states` and return all states.

    A new version affects the transitions at that version and the next one. These are recomputed, with adjacent
    merged versions reconstructed from the stored states, and only changed states are written. The versions are
    first recorded in the write-ahead log `<store>/merged`. An entry is committed only once the states table has
    the load with the same number, so an interrupted merge is safe to retry. Unreadable files are retried by the
    next merge.
    """
    spark = snapshots.sparkSession
    ensure_checkpoint_dir(spark)
    merge_no = get_next_load_no(spark, f"{store}/states")
    # A state invalidated by a late-arriving snapshot is soft-deleted by giving it an empty validity interval.
    not_deleted = ~col("valid_to").eqNullSafe(col("valid_from"))
    states = read_current_rows(
        spark, f"{store}/states", CARRIER_STATES_SCHEMA, _STATE_KEY
    ).filter(not_deleted)
    merged = spark.read.schema(_MERGED_VERSIONS_SCHEMA).parquet(
        *list_active_loads(spark, f"{store}/merged", before=merge_no)
    )

    usable_snapshots = open_snapshots(snapshots).filter(
        col("opening").rlike(USABLE_BODY_PATTERN)
    )
    unmerged = written_down(
        usable_snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .join(merged, SNAPSHOT_KEY, "left_anti"),
        "unmerged",
    )
    records, faults = parse_snapshot_records(
        usable_snapshots.join(unmerged, SNAPSHOT_KEY, "left_semi")
    )
    log_entry_path = new_load_path(spark, f"{store}/merged", merge_no)
    unmerged.join(faults, SNAPSHOT_KEY, "left_anti").write.parquet(log_entry_path)
    new_versions = spark.read.schema(_MERGED_VERSIONS_SCHEMA).parquet(log_entry_path)

    version = col("version_ts")
    is_new = col("is_new")
    existing_versions = merged.join(new_versions, "feed", "left_semi").withColumn(
        "is_new", lit(False)
    )
    versions = new_versions.withColumn("is_new", lit(True)).unionByName(
        existing_versions
    )
    hot_keys = find_hot_keys(versions, ["feed"])
    lead_aggs = {"next_version_ts": ("min", version), "leads": ("last", is_new)}
    versions = with_preceding_aggregates(
        versions, ["feed"], ["version_ts"], hot_keys, follows=("last", is_new)
    )
    versions = with_preceding_aggregates(
        versions, ["feed"], ["version_ts"], hot_keys, descending=True, **lead_aggs
    ).checkpoint()
    affected_versions = versions.filter(is_new | col("follows")).select(*SNAPSHOT_KEY)

    ends_after_version = col("valid_to").isNull() | (col("valid_to") > version)
    first_new_versions = (
        new_versions.groupBy("feed")
        .agg(F.min(version).alias("version_ts"))
        .hint("rebalance")
    )
    affected_states = (
        states.join(first_new_versions, "feed")
        .filter(ends_after_version)
        .drop("version_ts")
        .checkpoint()
    )
    reconstructed_records = (
        affected_states.join(
            versions.filter(~is_new & (col("leads") | col("follows"))), "feed"
        )
        .filter((col("valid_from") <= version) & ends_after_version)
        .withColumn("record_no", lit(0))
    )
    records = records.filter(col("reason").isNull()).join(versions, SNAPSHOT_KEY)
    records = records.unionByName(reconstructed_records, allowMissingColumns=True)

    carrier_key = ["feed", "carrier_no"]
    state = struct(*_STATE_FIELDS)
    state_ends = affected_states.filter(col("valid_to").isNotNull()).select(
        *carrier_key, col("valid_to").alias("version_ts")
    )
    retained_changes = (
        affected_states.select(
            *carrier_key, col("valid_from").alias("version_ts"), state.alias("after")
        )
        .unionByName(state_ends, allowMissingColumns=True)
        .join(affected_versions, SNAPSHOT_KEY, "left_anti")
        .groupBy(*carrier_key, "version_ts")
        .agg(F.max("after").alias("after"))
    )
    changes = (
        _compute_state_transitions(records)
        .join(affected_versions, SNAPSHOT_KEY, "left_semi")
        .select(*retained_changes.columns)
    )
    changes = changes.unionByName(retained_changes).checkpoint()

    hot_keys = find_hot_keys(changes, carrier_key)
    rebuilt_states = (
        with_preceding_aggregates(
            changes,
            carrier_key,
            ["version_ts"],
            hot_keys,
            descending=True,
            valid_to=("min", version),
        )
        .filter(col("after").isNotNull())
        .select(
            *carrier_key,
            version.alias("valid_from"),
            struct("valid_to", "after.*").alias("now"),
        )
    )
    upserts = (
        affected_states.select(
            *_STATE_KEY, struct("valid_to", *_STATE_FIELDS).alias("was")
        )
        .join(rebuilt_states, _STATE_KEY, "full")
        .filter(~col("now").eqNullSafe(col("was")))
        .withColumn(
            "now", coalesce("now", col("was").withField("valid_to", col("valid_from")))
        )
        .select(*_STATE_KEY, "now.*")
    )
    upserts.write.parquet(new_load_path(spark, f"{store}/states", merge_no))
    compact_loads(spark, f"{store}/states", CARRIER_STATES_SCHEMA, _STATE_KEY)
    compact_loads(spark, f"{store}/merged", _MERGED_VERSIONS_SCHEMA)

    states = read_current_rows(
        spark, f"{store}/states", CARRIER_STATES_SCHEMA, _STATE_KEY
    )
    return states.filter(not_deleted).select(*_STATE_KEY, "valid_to", *_STATE_FIELDS)


def carrier_record_history(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Return every state of every carrier record, with its `valid_from` and `valid_to` versions.

    Snapshots, including late-arriving ones, are merged into any existing history in `store`.
    """
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    return merge_carrier_history(
        snapshots, store or new_shared_path(spark, "carrier-history")
    )


def unknown_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return carriers that appear in monthly reports but in no feed's current snapshot. Restated reports count once."""
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    reported_carriers = (
        extract_valid_reports(archives, feeds)
        .filter(col("carrier_no").isNotNull())
        .groupBy("carrier_no", "feed")
        .agg(
            count_distinct("report_no").alias("reports"),
            F.max("event_date").alias("last_event_date"),
        )
        .groupBy("carrier_no")
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("feeds"),
            F.max("last_event_date").alias("last_event_date"),
        )
    )
    known_carriers = (
        current_records(open_snapshots(snapshots))
        .filter(col("reason").isNull())
        .select("carrier_no")
        .distinct()
    )
    return reported_carriers.join(known_carriers, "carrier_no", "left_anti")


def approx_distinct_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct carriers in the reports using HyperLogLog sketches."""
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")

    monthly_sketches = (
        extract_valid_reports(archives, feeds)
        .filter(col("period").isNotNull() & col("carrier_no").isNotNull())
        .groupBy("period")
        .agg(
            count("*").alias("report_lines"),
            hll_sketch_agg("carrier_no", _SKETCH_BITS).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("period"))
    return monthly_sketches.select(
        "period",
        "report_lines",
        hll_sketch_estimate("sketch").alias("carriers"),
        hll_sketch_estimate(cumulative_sketch).alias("carriers_so_far"),
    )


def downstream_carrier_analysis(
    spark: SparkSession,
    tables_dir: str,
    review_ratio: float = 3.0,
    min_reports: int = 5,
) -> DataFrame:
    """Build a safety profile for every registered carrier and flag those that need review.

    Uses each carrier's record from the most recent current snapshot that contains it, and the latest
    correction of each report. `area_ratio` is the carrier's points per power unit divided by that of its area.
    `review` is true when `area_ratio` is at least `review_ratio` and the carrier has at least `min_reports` reports.
    """
    ensure_checkpoint_dir(spark)
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    record = struct("legal_name", "area", "power_units", "coverage_usd")
    registered_carriers = (
        current_records(open_snapshots(snapshots))
        .filter(col("reason").isNull())
        .groupBy("carrier_no")
        .agg(max_by(record, struct("version_ts", "feed", "record_no")).alias("record"))
    )
    latest_first_order = struct(latest_first_sort_key(), -col("line_no"))
    report_totals = (
        extract_valid_reports(archives, feeds)
        .filter(col("period").isNotNull())
        .groupBy("report_no", "feed")
        .agg(
            min_by(
                struct("carrier_no", "points", "event_date"), latest_first_order
            ).alias("report")
        )
        .select("report.*")
        .groupBy("carrier_no")
        .agg(
            count("*").alias("reports"),
            F.sum("points").alias("points"),
            F.max("event_date").alias("last_event_date"),
        )
    )
    carriers = (
        registered_carriers.join(report_totals, "carrier_no", "left")
        .select("carrier_no", "record.*", "reports", "points", "last_event_date")
        .fillna({"area": "unknown", "reports": 0, "points": 0})
        .withColumn("points_per_unit", try_divide("points", "power_units"))
        .checkpoint()
    )
    # Rebalance because AQE only splits a skewed join if neither side comes directly from an aggregate on the join key.
    area_totals = (
        carriers.filter(col("power_units") > 0)
        .groupBy("area")
        .agg(
            F.sum("points").alias("area_points"),
            F.sum("power_units").alias("area_units"),
        )
        .hint("rebalance")
    )
    needs_review = (col("area_ratio") >= review_ratio) & (col("reports") >= min_reports)
    return (
        carriers.join(area_totals, "area", "left")
        .withColumn(
            "area_ratio",
            try_divide(col("points_per_unit") * col("area_units"), "area_points"),
        )
        .select(
            *carriers.columns,
            "area_ratio",
            needs_review.eqNullSafe(True).alias("review"),
        )
    )
