"""Shuffle billions of small numeric entries as compressed blocks instead of one row per entry.

Entries are the columns of a uint64 array whose first row holds uniformly distributed keys. The top bits of a key
determine its partition. If each task split its entries across all partitions in one pass, blocks would shrink as
the data grows. Radix partitioning therefore runs in multiple passes, each using only a few more key bits.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

PACKED_ENTRIES_SCHEMA = "part long, entries long, data binary"

# Each pass splits a partition into at most 2 ** FAN_OUT_BITS subpartitions.
FAN_OUT_BITS = 9

_ENTRIES_AT_ONCE = 1 << 21
_PARTITIONS_PER_TASK = 4


def pack_entries(
    entries: np.ndarray, partition_bits: int, current_bits: int = 0
) -> pa.RecordBatch:
    """Run one partitioning pass over key-sorted entries and return compressed `PACKED_ENTRIES_SCHEMA` rows."""
    partition_bits = min(partition_bits, current_bits + FAN_OUT_BITS)
    codec = pa.Codec("zstd", 1)
    partition_ids = (entries[0] >> np.uint64(64 - partition_bits)).view(np.int64)
    offsets = np.append(
        np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(partition_ids)
    )
    blocks = []
    for start, end in zip(offsets, offsets[1:]):
        chunk = entries[:, start:end].astype("<u8", order="C")
        chunk[0, 1:] = np.diff(chunk[0])
        # Byte-shuffle the values so that the many zero bytes form runs that compress well.
        byte_planes = chunk.view(np.uint8).reshape(len(chunk), -1, 8).transpose(0, 2, 1)
        blocks.append(codec.compress(np.ascontiguousarray(byte_planes), asbytes=True))
    data = pa.array(blocks, pa.binary())
    return pa.record_batch(
        {"part": partition_ids[offsets[:-1]], "entries": np.diff(offsets), "data": data}
    )


def unpack_entries(
    batches: Iterable[pa.RecordBatch], num_fields: int
) -> Iterator[np.ndarray]:
    """Decompress blocks and yield their entries, each with `num_fields` values, in chunks of bounded size."""
    buffer = []
    num_buffered = 0
    codec = pa.Codec("zstd")
    for batch in batches:
        for length, data in zip(
            batch["entries"].to_pylist(), batch["data"], strict=True
        ):
            byte_planes = np.frombuffer(
                codec.decompress(data.as_buffer(), 8 * num_fields * length), np.uint8
            )
            chunk = (
                byte_planes.reshape(num_fields, 8, length)
                .transpose(0, 2, 1)
                .copy()
                .view("<u8")[..., 0]
            )
            np.cumsum(chunk[0], out=chunk[0])
            buffer.append(chunk)
            if (num_buffered := num_buffered + length) >= _ENTRIES_AT_ONCE:
                entries = np.hstack(buffer)
                buffer = []
                num_buffered = 0
                yield entries
    if buffer:
        entries, buffer = np.hstack(buffer), []
        yield entries


def group_by_partition(rows: DataFrame, partition_bits: int) -> GroupedData:
    """Group rows by a `part` id of `partition_bits` bits, scaling the task count so each task gets only a few groups."""
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        2**partition_bits // _PARTITIONS_PER_TASK,
    )
    return rows.repartition(min(num_tasks, 2**partition_bits), "part").groupBy("part")


def deal(blocks: DataFrame, partition_bits: int, num_fields: int) -> GroupedData:
    """Run the remaining partitioning passes on first-pass blocks and group them by final partition."""

    def run_pass(blocks: DataFrame, current_bits: int) -> DataFrame:
        def split_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in unpack_entries(batches, num_fields):
                yield pack_entries(
                    entries[:, np.argsort(entries[0])], partition_bits, current_bits
                )

        return group_by_partition(blocks, current_bits).applyInArrow(
            split_partition, PACKED_ENTRIES_SCHEMA
        )

    for current_bits in range(FAN_OUT_BITS, partition_bits, FAN_OUT_BITS):
        blocks = run_pass(blocks, current_bits)
    return group_by_partition(blocks, partition_bits)
