"""Skew-resistant running aggregates and exact medians.

A standard window or exact median sorts all rows of a key in a single task. This module first detects hot
keys by sampling. All other keys use the standard path. Rows of hot keys are range-partitioned into
consecutive slices, the window runs within each slice, and a one-row summary per slice carries the result
across slice boundaries. Sampling only selects the path: no rows are dropped, and both give the same result.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    last,
    least,
    max_by,
    median,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from feedops.sources.folders import ensure_checkpoint_dir

# Session config: the approximate row count at which a key is too large for a single task.
HOT_KEY_ROWS_SETTING = "spark.feedops.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Columns that identify one slice of a hot key.
SLICE_KEY = ["hot_key", "slice"]

# Maximum number of hot keys to broadcast, at 8 bytes each. Larger sets use a shuffle join.
_BROADCAST_KEYS = 1_000_000
_SAMPLES_PER_HOT_KEY = 16
_SLICES_PER_PARTITION = 4

# Aggregate name -> (aggregate function, function combining the current slice's result with that of preceding slices).
_AGGREGATES = {
    "sum": (
        F.sum,
        lambda current, preceding: coalesce(current + preceding, current, preceding),
    ),
    "min": (F.min, least),
    "max": (F.max, greatest),
    "last": (partial(last, ignorenulls=True), coalesce),
}


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], size: str | None = None
) -> DataFrame | None:
    """Return the `xxhash64` of each hot key as `hot_key_hash`, or None if there are no hot keys.

    Call this on the source table, where it costs one scan of the key columns, and reuse the result for any
    DataFrame derived from it. If the rows are already counted per key, pass the count column as `size`.
    """
    threshold = hot_key_rows(rows.sparkSession)
    key_hash = xxhash64(*keys).alias("hot_key_hash")
    if size:
        hot_keys = rows.filter(col(size) >= threshold).select(key_hash)
    else:
        sample_counts_df = (
            rows.sample(min(1.0, _SAMPLES_PER_HOT_KEY / threshold), seed=0)
            .groupBy(key_hash)
            .count()
        )
        hot_keys = sample_counts_df.filter(
            col("count") >= min(_SAMPLES_PER_HOT_KEY, threshold)
        ).drop("count")
    if hot_keys.isEmpty():
        return None
    ensure_checkpoint_dir(rows.sparkSession)
    # Checkpoint so that the hot and non-hot paths see the same sample.
    hot_keys = hot_keys.checkpoint()
    return broadcast(hot_keys) if hot_keys.count() <= _BROADCAST_KEYS else hot_keys


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with non-hot keys and the rows with hot keys, in that order.

    Hot rows get a `hot_key` struct of their key columns, which serves as a null-safe join key.
    """
    is_hot = xxhash64(*keys) == col("hot_key_hash")
    hot_df = rows.join(hot_keys, is_hot, "left_semi").withColumn(
        "hot_key", struct(*keys)
    )
    return rows.join(hot_keys, is_hot, "left_anti"), hot_df


def assign_range_slices(
    rows: DataFrame, sort_cols: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Range-partition by `sort_cols` and add the partition ID as `slice`. Also return the maximum number of slices."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    num_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    sliced_df = rows.repartitionByRange(num_slices, *sort_cols).withColumn(
        "slice", spark_partition_id()
    )
    # Range boundaries come from random sampling, so checkpoint to keep slice IDs stable when they are reused.
    return sliced_df.checkpoint(), num_slices


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: DataFrame | None,
    *,
    descending: bool = False,
    drop_copies: bool = False,
    **aggregations: tuple[str, Column],
) -> DataFrame:
    """Add running aggregates over the rows preceding each row in its group.

    Specify each new column as `name=(aggregate, value)`, where the aggregate is 'sum', 'min', 'max' or
    'last'. All ignore nulls and return null for the first row. `total=("sum", F.col("x"))` is equivalent to

        F.sum("x").over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))

    `descending` reverses the sort order, so 'last' returns the nearest following value.
    `drop_copies` first deduplicates rows on `keys` and `order`, without an extra shuffle.
    """
    sort_cols = [desc(name) if descending else asc(name) for name in order]
    sort_key = struct(*order)

    non_hot_df, hot_df = (
        (rows, None) if hot_keys is None else split_by_hot_keys(rows, keys, hot_keys)
    )
    key_window = Window.partitionBy(*keys).orderBy(*sort_cols)
    if drop_copies:
        is_duplicate = lag(sort_key).over(key_window).eqNullSafe(sort_key)
        non_hot_df = (
            non_hot_df.withColumn("is_copy", is_duplicate)
            .filter(~col("is_copy"))
            .drop("is_copy")
        )
    agg_exprs = {
        name: _AGGREGATES[aggregate][0](value)
        for name, (aggregate, value) in aggregations.items()
    }
    preceding_rows = key_window.rowsBetween(Window.unboundedPreceding, -1)
    non_hot_df = non_hot_df.withColumns(
        {name: agg_expr.over(preceding_rows) for name, agg_expr in agg_exprs.items()}
    )
    if hot_df is None:
        return non_hot_df

    sliced_df, num_slices = assign_range_slices(
        hot_df.distinct() if drop_copies else hot_df, [*keys, *sort_cols]
    )
    preceding_in_slice = (
        Window.partitionBy(*SLICE_KEY)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_slices = (
        Window.partitionBy("hot_key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggs, prefix_aggs, result_cols = [], [], {}
    for name, (aggregate, value) in aggregations.items():
        agg_fn, combine_fn = _AGGREGATES[aggregate]
        last_in_slice = (min_by if descending else max_by)(
            value, when(value.isNotNull(), sort_key)
        )
        slice_aggs.append(
            (last_in_slice if aggregate == "last" else agg_exprs[name]).alias(name)
        )
        prefix_aggs.append(agg_fn(name).over(preceding_slices).alias(name))
        result_cols[name] = combine_fn(
            agg_exprs[name].over(preceding_in_slice), col("carried")[name]
        )

    prefix_df = (
        sliced_df.groupBy(*SLICE_KEY)
        .agg(*slice_aggs)
        .select(*SLICE_KEY, struct(*prefix_aggs).alias("carried"))
    )
    hot_df = (
        sliced_df.repartition(num_slices, *SLICE_KEY)
        .join(prefix_df, SLICE_KEY)
        .withColumns(result_cols)
    )
    return non_hot_df.unionByName(hot_df.drop(*SLICE_KEY, "carried"))


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Return the exact `median` and count (`members`) of non-null values per key, omitting keys that have none."""
    non_null_df = rows.filter(col(value_col).isNotNull())
    non_hot_df, hot_df = (
        (non_null_df, None)
        if hot_keys is None
        else split_by_hot_keys(non_null_df, keys, hot_keys)
    )
    medians_df = non_hot_df.groupBy(*keys).agg(
        median(value_col).alias("median"), count("*").alias("members")
    )
    if hot_df is None:
        return medians_df

    histogram_df = hot_df.groupBy(*keys, value_col).agg(count("*").alias("times"))
    ranked_df = with_preceding_aggregates(
        histogram_df, keys, [value_col], hot_keys, below=("sum", col("times"))
    ).fillna({"below": 0})
    key_counts_df = (
        hot_df.groupBy("hot_key").agg(count("*").alias("members")).hint("rebalance")
    )
    is_middle = col("members").between(
        2 * col("below"), 2 * (col("below") + col("times"))
    )
    middle_values_df = ranked_df.join(
        key_counts_df, struct(*keys) == col("hot_key")
    ).filter(is_middle)
    return medians_df.unionByName(
        middle_values_df.groupBy(*keys, "members").agg(avg(value_col).alias("median"))
    )
