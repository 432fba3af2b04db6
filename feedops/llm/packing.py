"""Pack tokenized documents into fixed-length training sequences using non-negative least squares (NNLS).

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing plan is computed
from the length histogram alone, whose size depends on the context window rather than the corpus:

1. Enumerate all combinations of up to three lengths that fill a window.
2. Solve for the repeat count of each combination that best matches the histogram, and round.
3. Pack the remaining pieces greedily with best-fit decreasing.

Spark then ranks the pieces of each length, and a piece's rank determines its sequence and offset.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from feedops.llm.resources import split_batches_by_size, cut_lineage
from feedops.llm.token_ids import TextEncoder, read_tokenizer_file

# Lengths are rounded up into at most this many size classes for the NNLS solver.
_NUM_SIZE_CLASSES = 256


class Placement(NamedTuple):
    """Assignment of same-length pieces, starting at `first_rank`, to consecutive sequences, `per_sequence` in each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def tokenize_into_pieces(
    documents_df: DataFrame,
    tokenizer_file: str = "word_bpe_49k.json",
    eos_id: int = 2,
    window: int = 4096,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the result into pieces of at most `window` tokens.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32).
    Null or empty text produces only `eos_id`. Every row is treated as a document, even with a null or duplicate
    `doc_id`. Text length is not limited. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = read_tokenizer_file(tokenizer_file)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        eos_bytes = eos_id.to_bytes(4, "little")
        for batch in split_batches_by_size(batches, "text", 8 << 20):
            pieces = []
            for row_idx, ids in enumerate(
                encoder.encode(batch["text"]).to_numpy(zero_copy_only=False)
            ):
                token_bytes = ids.astype("<u4", copy=False).tobytes() + eos_bytes
                num_tokens = len(ids) + 1
                for start in range(0, num_tokens, window):
                    length = min(window, num_tokens - start)
                    pieces.append(
                        (
                            row_idx,
                            start,
                            length,
                            num_tokens,
                            token_bytes[4 * start : 4 * (start + length)],
                        )
                    )
            row_indices, *columns = map(pa.array, zip(*pieces))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    texts_df = documents_df.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces_df: DataFrame, window: int = 4096, depth: int = 3) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` so that sequences are contiguous and have at most `window` tokens.

    Requires `doc_id`, `start` and a `length` between 1 and `window`. Other columns are passed through, but existing
    `sequence_id` and `offset` columns are replaced. Duplicate pieces are each packed, and empty input produces empty
    output. Pieces of equal length are interchangeable: each takes one of the slots planned for that length.
    """
    spark = pieces_df.sparkSession
    payload_df = pieces_df.drop("sequence_id", "offset").select(
        struct("*").alias("piece")
    )
    numbered_df = cut_lineage(
        payload_df.withColumn("piece_no", monotonically_increasing_id()), "pieces"
    )
    lengths_df = numbered_df.select(
        "piece_no", "piece.doc_id", "piece.start", "piece.length"
    )
    histogram = dict(
        lengths_df.groupBy(when(col("length").between(1, window), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {window}")

    # Avoid skew by ranking within shards and adding shard offsets. With n pieces of the most common length,
    # each window partition holds at most about sqrt(n) rows.
    num_shards = math.isqrt(max(histogram.values(), default=1))
    lengths_df = lengths_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "start"), lit(num_shards))
    )
    cumulative_window = Window.partitionBy("length").orderBy("shard")
    shard_offsets_df = lengths_df.groupBy("length", "shard").count()
    shard_offsets_df = shard_offsets_df.withColumn(
        "before", F.sum("count").over(cumulative_window) - col("count")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "doc_id", "start", "piece_no"
    )
    ranked_df = lengths_df.join(shard_offsets_df, ["length", "shard"])
    ranked_df = ranked_df.withColumn(
        "rank", col("before") + row_number().over(shard_window) - 1
    )

    placements = np.array(plan_packing(histogram, window, depth), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan_df = spark.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )
    relative_rank = col("rank") - col("first_rank")
    assignments_df = (
        ranked_df.join(broadcast(plan_df), "length")
        .filter((relative_rank >= 0) & (relative_rank < col("pieces")))
        .select(
            "piece_no",
            (col("first_sequence") + floor(relative_rank / col("per_sequence"))).alias(
                "sequence_id"
            ),
            (
                col("first_offset")
                + relative_rank % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )
    return numbered_df.join(assignments_df, "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int = 3
) -> list[Placement]:
    """Plan placements for a `{length: count}` histogram. Sequences with the same layout are handled as one range."""
    remaining = Counter(histogram)
    placements = []
    next_sequence = 0
    # Sequence ranges with spare capacity, as (free tokens, first sequence, sequence count), sorted by free tokens.
    open_bins: list[tuple[int, int, int]] = []

    def add_placement(
        length: int,
        per_sequence: int,
        first_sequence: int,
        num_sequences: int,
        free_tokens: int,
    ) -> int:
        num_pieces = per_sequence * num_sequences
        first_rank = histogram[length] - remaining[length]
        placements.append(
            Placement(
                length,
                first_rank,
                num_pieces,
                per_sequence,
                first_sequence,
                window - free_tokens,
            )
        )
        remaining[length] -= num_pieces
        return free_tokens - per_sequence * length

    class_width = -(-window // _NUM_SIZE_CLASSES)
    num_classes = window // class_width
    counts = [
        sum(
            remaining[length]
            for length in range(n * class_width + 1, (n + 1) * class_width + 1)
        )
        for n in range(num_classes)
    ]
    for combination, repeats in solve_combination_counts(counts, depth):
        while repeats:
            # Rounding may request more pieces of a size class than exist; skip those sequences.
            length_ranges = [
                range(size * class_width, (size - 1) * class_width, -1)
                for size in combination
            ]
            selected = Counter()
            for lengths in length_ranges:
                selected[
                    next(
                        (
                            length
                            for length in lengths
                            if remaining[length] > selected[length]
                        ),
                        None,
                    )
                ] += 1
            if None in selected:
                break
            num_sequences, free_tokens = (
                min(
                    repeats,
                    *(remaining[length] // count for length, count in selected.items()),
                ),
                window,
            )
            for length, count in selected.items():
                free_tokens = add_placement(
                    length, count, next_sequence, num_sequences, free_tokens
                )
            insort(open_bins, (free_tokens, next_sequence, num_sequences))
            repeats = repeats - num_sequences
            next_sequence = next_sequence + num_sequences

    open_bins.append((window, next_sequence, remaining.total()))
    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            free_tokens, first_sequence, num_available = open_bins.pop(
                bisect_left(open_bins, (length,))
            )
            per_sequence = min(free_tokens // length, remaining[length])
            num_sequences = min(num_available, remaining[length] // per_sequence)
            insort(
                open_bins,
                (
                    add_placement(
                        length, per_sequence, first_sequence, num_sequences, free_tokens
                    ),
                    first_sequence,
                    num_sequences,
                ),
            )
            if num_sequences < num_available:
                insort(
                    open_bins,
                    (
                        free_tokens,
                        first_sequence + num_sequences,
                        num_available - num_sequences,
                    ),
                )
    return placements


def solve_combination_counts(
    counts: list[int], depth: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return size combinations summing to `len(counts)` and their repeat counts. Size n has `counts[n - 1]` pieces."""
    combinations = list(_size_combinations(len(counts), len(counts), depth))
    packing_matrix = np.zeros((len(counts), len(combinations)))
    for column, combination in enumerate(combinations):
        np.add.at(packing_matrix[:, column], np.array(combination) - 1, 1)
    # Weight residuals by piece length, since leftover short pieces are easy to pack afterwards.
    weights = np.arange(1, len(counts) + 1) / len(counts)
    scale = max(*counts, 1)
    solution = non_negative_least_squares(
        packing_matrix * weights[:, None], np.array(counts) / scale * weights
    )
    repeats = np.rint(solution * scale).astype(np.int64)
    return [
        (combinations[column], int(repeats[column]))
        for column in np.flatnonzero(repeats)
    ]


def _size_combinations(
    total: int, max_size: int, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of up to `depth` sizes, each at most `max_size`, that sum to `total`."""
    if total == 0:
        yield ()
    elif depth:
        for size in range(min(total, max_size), (total - 1) // depth, -1):
            for rest in _size_combinations(total - size, size, depth - 1):
                yield size, *rest


def non_negative_least_squares(
    matrix: np.ndarray, target: np.ndarray, tolerance: float = 1e-8
) -> np.ndarray:
    """Return the x >= 0 that minimises |matrix @ x - target|, using the Lawson-Hanson active set method."""
    passive_set = np.empty(0, np.int64)
    coefficients = np.empty(0)
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, passive_set] @ coefficients) @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, gradient.argmax())
        coefficients = np.append(coefficients, 0.0)
        while True:
            columns = matrix[:, passive_set]
            optimum = np.linalg.solve(
                columns.T @ columns + 1e-14 * np.eye(len(passive_set)), target @ columns
            )
            if (optimum > 0).all():
                coefficients = optimum
                break
            # Step towards the unconstrained optimum until a coefficient reaches zero, then drop it from the passive set.
            step_sizes = np.where(
                optimum <= 0,
                coefficients / np.maximum(coefficients - optimum, 1e-300),
                np.inf,
            )
            coefficients = coefficients + step_sizes.min() * (optimum - coefficients)
            passive_set = np.delete(passive_set, step_sizes.argmin())
            coefficients = np.delete(coefficients, step_sizes.argmin())
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = coefficients
    return solution


def assemble_sequences(
    packed_df: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces' `ids` into one row per sequence with `n_tokens`, piece `offsets` and `ids`.

    The ids are padded to `window` unless the token count is a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, window - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", "n_tokens", offsets, concat(ids, padding).alias("ids")
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, window: int = 4096
) -> DataFrame:
    """Return the sequence and offset of every document piece, with a CRC32 checksum instead of its token ids."""
    pieces_df = tokenize_into_pieces(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), window=window
    )
    return pack_pieces(
        pieces_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        ),
        window,
    )
