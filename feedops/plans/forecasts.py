"""Forecasts for planning the nightly window: new versions, download durations and step failures.

Each model is trained on the samples before a cutoff and returns predictions for the later ones, alongside
the actual outcomes. Features use only data available when the sample began. The models are fitted with
deterministic aggregations only, so the same input gives the same predictions on any cluster.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    median,
    pmod,
    struct,
    weekday,
    when,
    zeroifnull,
)

from feedops.defaults import FAMILIES
from feedops.functions.times import periods_between
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.plans.downloads import DOWNLOAD_KEY, aggregate_downloads
from feedops.plans.freshness import parse_polls
from feedops.plans.history import STEP_KEY, aggregate_steps
from feedops.sources import schemas
from feedops.sources.folders import ensure_checkpoint_dir
from feedops.sources.inputs import read_input

TRAINING_END = datetime(2025, 3, 24)


def _predict_probability(
    samples: DataFrame, label_col: str, feature_cols: list[str], prior_cases: float
) -> DataFrame:
    """Return the rows where `is_training` is false, with the probability (`chance`) that the label is true.

    Every feature must be categorical with low cardinality. The probability is the positive rate among
    training rows that match on all features, smoothed towards the rate for all but the last feature,
    and so on recursively, with `prior_cases` as the pseudo-count. Without training data it is 0.5.
    """
    samples = samples.checkpoint()
    is_training = col("is_training")
    feature_counts = samples.groupBy(*feature_cols).agg(
        count_if(is_training).alias("seen"),
        count_if(is_training & col(label_col)).alias("hits"),
    )
    # A global window is safe: the model has one row per feature combination, regardless of input size.
    global_window = Window.partitionBy()
    probability = (F.sum("hits").over(global_window) + 0.5) / (
        F.sum("seen").over(global_window) + 1
    )
    for depth in range(1, len(feature_cols) + 1):
        prefix_window = Window.partitionBy(*feature_cols[:depth])
        probability = (
            F.sum("hits").over(prefix_window) + prior_cases * probability
        ) / (F.sum("seen").over(prefix_window) + prior_cases)
    model = feature_counts.repartition(1).select(
        struct(*feature_cols).alias("cell"), probability.alias("chance")
    )
    return (
        samples.filter(~is_training)
        .withColumn("cell", struct(*feature_cols))
        .join(broadcast(model), "cell")
    )


def new_version_forecast(
    spark: SparkSession, tables_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that a poll finds a version newer than all before it, so unnecessary polls can be skipped.

    Feeds tend to publish at a fixed time of day. The features are how many times that time has passed
    since the last poll, whether it only did so on a weekend for a feed that has never published on one,
    the last interval between versions, and the age of the latest version.
    """
    ensure_checkpoint_dir(spark)
    raw_polls = read_input(spark, tables_dir, "feed_metadata")

    day = timedelta(days=1)
    order_cols = ["polled_at", "poll_id"]
    hot_keys = find_hot_keys(raw_polls, ["feed"])
    version = col("version_ts")
    latest_version = col("newest")
    polled_at = col("polled_at")
    changed = col("changed")
    polls = parse_polls(raw_polls).filter(version.isNotNull()).drop("error")
    polls = (
        with_preceding_aggregates(
            polls,
            ["feed"],
            order_cols,
            hot_keys,
            drop_copies=True,
            newest=("max", version),
            last_poll=("max", polled_at),
        )
        .filter(latest_version.isNotNull())
        .withColumn("changed", version > latest_version)
    )
    polls = with_preceding_aggregates(
        polls,
        ["feed"],
        order_cols,
        hot_keys,
        last_pause=(
            "last",
            when(changed, periods_between(latest_version - day / 2, version, day)),
        ),
        uses_weekends=("max", changed & (weekday(version.cast("date")) >= 5)),
    )

    age_days = periods_between(latest_version, polled_at, day)
    elapsed_publish_slots = age_days - periods_between(
        latest_version, col("last_poll"), day
    )
    only_on_weekend = (
        pmod(weekday(latest_version.cast("date")) + age_days, lit(7))
        - elapsed_publish_slots
        >= 4
    )
    samples = polls.select(
        "poll_id",
        "feed",
        "changed",
        (polled_at < lit(training_end.isoformat()).cast("timestamp_ntz")).alias(
            "is_training"
        ),
        least(elapsed_publish_slots, lit(2)).alias("chances"),
        (only_on_weekend & ~col("uses_weekends").eqNullSafe(True)).alias("days_off"),
        least("last_pause", lit(8)).alias("pause_days"),
        least(greatest(age_days, lit(0)), lit(8)).alias("age_days"),
    )
    predictions = _predict_probability(
        samples,
        "changed",
        ["chances", "days_off", "pause_days", "age_days"],
        prior_cases=5,
    )
    return predictions.select(
        "poll_id", "feed", "changed", col("chance").alias("probability")
    )


def step_failure_risk(
    spark: SparkSession, tables_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that a newly started step will fail.

    Failures occur in bursts, and some workers fail more often than others. The features are the outcome
    of the worker's previous step in the same family and the worker's overall failure rate so far.
    """
    ensure_checkpoint_dir(spark)
    history = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        f"{tables_dir}/update_history.parquet"
    )

    # Each step emits two events: one at prediction time and one, never earlier, when its outcome is known.
    start_event = struct(col("started_at").alias("at"), lit(False).alias("is_known"))
    outcome_event = struct(
        greatest("started_at", "ended_at").alias("at"), lit(True).alias("is_known")
    )
    events = (
        aggregate_steps(history.filter(col("update_type").isin(*FAMILIES)))
        .dropna(subset=["started_at", "ended_at"])
        .select(
            *STEP_KEY,
            (
                col("ended_at") < lit(training_end.isoformat()).cast("timestamp_ntz")
            ).alias("is_training"),
            (col("end_status") == "failed").alias("failed"),
            inline(array(start_event, outcome_event)),
        )
    )
    order_cols = ["at", "is_known", "run_id", "update_type"]
    is_known = col("is_known")
    failed = col("failed")
    events = with_preceding_aggregates(
        events,
        ["worker"],
        order_cols,
        find_hot_keys(history, ["worker"]),
        known=("sum", is_known.cast("int")),
        failures=("sum", (is_known & failed).cast("int")),
    )
    partition_cols = ["worker", "update_type"]
    hot_keys = find_hot_keys(history, partition_cols)
    events = with_preceding_aggregates(
        events,
        partition_cols,
        order_cols,
        hot_keys,
        failed_last=("last", when(is_known, failed)),
    )

    # Bin the failure rate into four buckets in steps of 1/8; a pseudo-count of five successes smooths short histories.
    failure_rate_bucket = least(
        zeroifnull(floor(8 * col("failures") / (col("known") + 5))), lit(3)
    )
    samples = events.filter(~is_known).select(
        *STEP_KEY,
        "failed",
        "is_training",
        "failed_last",
        failure_rate_bucket.alias("proneness"),
    )
    predictions = _predict_probability(
        samples, "failed", ["failed_last", "proneness"], prior_cases=20
    )
    return predictions.select(*STEP_KEY, "failed", col("chance").alias("risk"))


def download_time_model(
    spark: SparkSession, tables_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the duration of each finished download from its size, family and worker.

    Seconds per byte are modelled on a log scale using medians, which are robust to long stalls.
    The estimate is the global median plus one effect per factor: the median residual of the
    training rows with the same factor value, shrunk towards zero for small groups.
    """
    ensure_checkpoint_dir(spark)
    progress = spark.read.schema(schemas.PROGRESS).parquet(
        f"{tables_dir}/progress.parquet"
    )
    feeds = read_input(spark, tables_dir, "feeds")

    total_bytes = col("total_bytes")
    duration_s = col("duration_s")
    is_training = col("is_training")
    samples = (
        aggregate_downloads(progress)
        .filter(col("finished") & (total_bytes > 0) & (duration_s > 0))
        .join(feeds, "feed", "left")
        .select(
            *DOWNLOAD_KEY,
            "total_bytes",
            "duration_s",
            "worker",
            coalesce("family", lit("unknown")).alias("family"),
            floor(ln(total_bytes)).alias("size_class"),
            ln(duration_s / total_bytes).alias("log_pace"),
            (
                col("last_event_at")
                < lit(training_end.isoformat()).cast("timestamp_ntz")
            ).alias("is_training"),
        )
        .checkpoint()
    )

    # Rounding keeps the exact median's aggregation buffer to a small histogram, regardless of group size.
    global_median = (
        samples.filter(is_training).agg(median(F.round("log_pace", 2))).first()[0]
    )
    fitted = samples.withColumn("estimate", lit(global_median).cast("double"))
    effect = (
        median(F.round(col("log_pace") - col("estimate"), 2))
        * count("*")
        / (count("*") + 1)
    )
    for factor in ("family", "worker", "size_class"):
        effects = (
            fitted.filter(is_training)
            .groupBy(factor)
            .agg(effect.alias("effect"))
            .checkpoint()
        )
        fitted = fitted.join(effects, factor, "left")
        fitted = fitted.withColumn(
            "estimate", col("estimate") + zeroifnull("effect")
        ).drop("effect")

    predicted_s = coalesce(total_bytes * exp("estimate"), lit(1.0)).alias("predicted_s")
    return fitted.filter(~is_training).select(
        *DOWNLOAD_KEY, "total_bytes", duration_s.alias("actual_s"), predicted_s
    )
