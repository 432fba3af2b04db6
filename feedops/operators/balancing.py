"""Balance files across partitions by file size.

Spark sizes a task by the rows it reads, and a row that references a file is tiny regardless of the file's size.
By default it would assign thousands of large files to one task. This module sorts files by descending size and
splits them into partitions of roughly equal cost. Each large file gets its own partition, and the largest are
scheduled first so that small files fill idle cores at the end of the stage.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    create_map,
    floor,
    lit,
    log2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedops.operators.hot_keys import (
    find_hot_keys,
    hot_key_rows,
    with_preceding_aggregates,
)

TARGET_PARTITION_BYTES = 128 << 20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 64 << 10


def repartition_by_size(files_df: DataFrame, size_col: str = "size_bytes") -> DataFrame:
    """Repartition the rows by read cost into balanced partitions, with enough partitions to use all cores.

    Each partition holds up to about `TARGET_PARTITION_BYTES`, or a single file. Null sizes count as 0.
    The input is scanned twice, so it should come from a table. Only a histogram of at most 64 rows is collected.
    """
    cost = col("cost")
    size_class = col("size_class")
    costs_df = files_df.select(
        struct("*").alias("file"),
        (zeroifnull(size_col).cast("bigint") + OPEN_COST_BYTES).alias("cost"),
        xxhash64("*").alias("tie_break"),
    ).withColumn("size_class", floor(log2(cost)))
    histogram_df = costs_df.groupBy(size_class).agg(
        F.count("*").alias("files"), F.sum(cost), F.max(cost)
    )
    class_stats = sorted(histogram_df.collect(), reverse=True)
    if not class_stats:
        return files_df

    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    partition_bytes = min(
        TARGET_PARTITION_BYTES,
        math.ceil(sum(total_cost for _, _, total_cost, _ in class_stats) / num_cores),
    )
    large_classes = [
        class_id
        for class_id, _, _, max_cost in class_stats
        if 2 * max_cost > partition_bytes
    ]
    class_offsets, total_weight = [], 0
    for class_id, count, total_cost, _ in class_stats:
        class_offsets += [lit(class_id), lit(total_weight).cast("bigint")]
        total_weight += (
            count * partition_bytes if class_id in large_classes else total_cost
        )

    is_skewed = max(row.files for row in class_stats) >= hot_key_rows(
        files_df.sparkSession
    )
    hot_keys = (
        find_hot_keys(histogram_df, ["size_class"], size="files") if is_skewed else None
    )
    weight = when(size_class.isin(large_classes), partition_bytes).otherwise(cost)
    cumulative_df = with_preceding_aggregates(
        costs_df,
        ["size_class"],
        ["cost", "tie_break"],
        hot_keys,
        descending=True,
        before=("sum", weight),
    )
    partition_id = call_function(
        "div",
        create_map(*class_offsets)[size_class] + zeroifnull("before"),
        lit(partition_bytes),
    )
    return cumulative_df.repartitionById(
        math.ceil(total_weight / partition_bytes), zeroifnull(partition_id).cast("int")
    ).select("file.*")
