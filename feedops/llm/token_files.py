"""Count documents and tokens in flat token files: raw ids with a separator after each document and no index.

Files are read in blocks distributed across tasks, so one huge file takes no longer than many small ones. Each
block reports only its separator positions. A prefix scan over a file's blocks then gives each block the number
of preceding documents and the position where the last one ended, so documents can span any number of blocks.
The token ids themselves are never shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    when,
)

from feedops.llm.resources import cut_lineage
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.sources.folders import resolve_arrow_path
from feedops.sources.landing import list_files

_BLOCKS_PER_TASK = 64


def count_unscanned_bytes(
    spark: SparkSession, folder: str, id_type: str = "<u2", suffix: str = ".bin"
) -> DataFrame:
    """Count the `bytes` a scan skips per file: whole files ('other_suffix') or a partial last id ('stray_bytes')."""
    is_scanned = col("file_name").endswith(suffix)
    size = col("size_bytes")
    unscanned = list_files(spark, folder).select(
        concat_ws("/", "feed", "file_name").alias("file_name"),
        when(is_scanned, "stray_bytes").otherwise("other_suffix").alias("reason"),
        when(is_scanned, size % np.dtype(id_type).itemsize)
        .otherwise(size)
        .alias("bytes"),
    )
    return unscanned.filter(col("bytes") > 0)


def scan_documents(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
    suffix: str = ".bin",
) -> DataFrame:
    """Return one row per document in files ending in `suffix`: `file_name`, `document_no`, `start`, `n_tokens`.

    `document_no` is zero-based and `id_type` is the NumPy dtype of an id. `n_tokens` excludes the separator
    `end_id`, so consecutive separators give a document of 0 tokens. Ids after a file's last separator form a
    document with `is_complete` false. `count_unscanned_bytes` reports other files and trailing partial ids.
    Empty files and folders give no rows; a missing folder raises an error. Files are listed recursively,
    including hidden ones, and `file_name` is the path relative to `folder`.
    """
    filesystem, path = resolve_arrow_path(spark, folder)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        raise NotADirectoryError(folder)
    id_bytes = np.dtype(id_type).itemsize

    def find_separators(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                n_tokens = min(block_tokens, block["file_tokens"] - block["first"])
                with filesystem.open_input_file(f"{path}/{block['file_name']}") as file:
                    ids = np.frombuffer(
                        file.read_at(n_tokens * id_bytes, block["first"] * id_bytes),
                        id_type,
                        n_tokens,
                    )
                ends = np.flatnonzero(ids == end_id) + block["first"]
                yield batch.slice(row_idx, 1).append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    files = list_files(spark, folder).filter(
        col("file_name").endswith(suffix) & (col("size_bytes") >= id_bytes)
    )
    files = files.select(
        concat_ws("/", "feed", "file_name").alias("file_name"),
        floor(col("size_bytes") / id_bytes).alias("file_tokens"),
    )
    block_starts = sequence(
        lit(0).cast("long"), col("file_tokens") - 1, lit(block_tokens)
    )
    blocks = files.withColumn("first", explode(block_starts))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )
    scanned = blocks.repartition(n_partitions, "file_name", "first").mapInArrow(
        find_separators,
        "file_name string, file_tokens long, first long, ends array<long>",
    )
    scanned = cut_lineage(scanned, "separators")

    blocks_with_offsets = with_preceding_aggregates(
        scanned,
        ["file_name"],
        ["first"],
        find_hot_keys(scanned, ["file_name"]),
        documents_before=("sum", F.size("ends")),
        last_end=("max", array_max("ends")),
    ).fillna({"documents_before": 0, "last_end": -1})

    # Treat end of file as the end of the last document, unless that document is empty.
    is_last_block = col("first") + block_tokens >= col("file_tokens")
    ends_with_eof = when(
        is_last_block, array_append("ends", col("file_tokens"))
    ).otherwise(col("ends"))
    start = coalesce(get("ends", col("nth") - 1), "last_end") + 1
    return (
        blocks_with_offsets.withColumn("ends", ends_with_eof)
        .select("*", posexplode("ends").alias("nth", "end"))
        .select(
            "file_name",
            (col("documents_before") + col("nth")).alias("document_no"),
            start.alias("start"),
            (col("end") - start).alias("n_tokens"),
            (col("end") < col("file_tokens")).alias("is_complete"),
        )
        .filter(col("is_complete") | (col("n_tokens") > 0))
    )
