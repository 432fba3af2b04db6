"""Approximate nearest neighbour search by Euclidean distance, using an IVF index and adaptive dimension sampling.

Based on Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations" (2023). Vectors are randomly rotated, so any subset of coordinates gives an unbiased sample of
a distance, and stored in column blocks. After each block, a hypothesis test prunes candidates whose partial distance
already places them beyond the query's k-th neighbour. Exact distances are computed for the remaining candidates.

Neither vectors nor queries are broadcast. A task loads one segment of an inverted list at a time and streams all
queries that probe the list against it. A search therefore shuffles each vector twice regardless of the number of
queries, and a skewed list produces more segments rather than larger ones.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feedops.llm.resources import cut_lineage

_BLOCK_COLUMNS = 16
# Standard errors by which a partial distance must exceed the bound to be pruned. Value recommended by the paper.
_SIGNIFICANCE = 2.1

# Approximate upper limits on the number of vectors and coordinates per segment.
_SEGMENT_ROWS = 1 << 15
_VALUES_PER_SEGMENT = 1 << 21
# The default sample has 32 rows per list, capped by total coordinates. The row minimum takes precedence over the cap.
_MIN_SAMPLE_ROWS = 50_000
_MAX_SAMPLE_VALUES = 1 << 25
_BATCH_QUERIES = 512
_TILE_ROWS = 128
_CELL_KEY = ["list_no", "segment"]


@dataclass
class VectorIndex:
    """Inverted file (IVF) index. `entries` holds each vector's `vec_id`, `embedding`, `list_no` and rotated `blocks`."""

    entries: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    probes: int
    left_out: int


def build_index(
    vectors_df: DataFrame,
    sample_rows: int | None = None,
    recall: float = 0.98,
    dimensions: int | None = None,
) -> VectorIndex:
    """Index the `vec_id` and `embedding` rows with the given `dimensions`, which defaults to the most common length.

    The index has about sqrt(n) inverted lists, trained on at most `sample_rows` vectors. The number of probes is tuned
    on the same sample to reach the target `recall` for the ten nearest neighbours. Rows are dropped if the id is null
    or the vector is null, all zeros, or has a null or non-finite component. Vectors of other lengths need a separate
    index and are counted in `left_out`. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    length_counts = dict(valid_df.groupBy(size("embedding")).count().collect())
    dimensions = dimensions or max(
        sorted(length_counts), key=length_counts.get, default=1
    )
    valid_df = valid_df.filter(size("embedding") == dimensions)
    num_rows = length_counts.get(dimensions, 0)
    sample_rows = sample_rows or max(
        _MIN_SAMPLE_ROWS,
        min(32 * math.isqrt(num_rows), _MAX_SAMPLE_VALUES // dimensions),
    )

    row_hash = xxhash64("vec_id", "embedding")
    sample_df = (
        valid_df.filter(pmod(row_hash, lit(max(num_rows, 1))) < sample_rows)
        .orderBy(row_hash)
        .limit(sample_rows)
    )
    sample = (
        _to_matrix(sample_df.toArrow()["embedding"].combine_chunks(), dimensions)
        if num_rows
        else np.ones((1, dimensions))
    )
    holdout, training = np.split(sample, [min(500, len(sample) // 4)])
    centroids = _fit_k_means(
        training, max(1, min(math.isqrt(num_rows), len(training) // 32))
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimensions, dimensions))
    )

    def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["embedding"], dimensions)
            assigned = batch.append_column(
                "list_no", pa.array(_assign_nearest_centroids(points, centroids))
            )
            yield assigned.append_column("blocks", _to_column_blocks(points @ rotation))

    schema = valid_df.schema.toDDL() + ", list_no long, blocks array<array<double>>"
    entries_df = cut_lineage(valid_df.mapInArrow(assign_lists, schema), "vector-index")
    size_by_list = dict(entries_df.groupBy("list_no").count().collect())
    list_sizes = np.array(
        [size_by_list.get(list_no, 0) for list_no in range(len(centroids))]
    )
    num_probes = _estimate_num_probes(holdout, training, centroids, recall)
    return VectorIndex(
        entries_df,
        rotation,
        centroids,
        list_sizes,
        num_probes,
        sum(length_counts.values()) - num_rows,
    )


def search(index: VectorIndex, queries_df: DataFrame, k: int = 10) -> DataFrame:
    """Find the approximate k nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

    Returns `query_id`, 1-based `rank`, `vec_id` and `score` (the exact distance). Ties are broken by the smaller id.
    If there are at most k candidates, all are returned. Duplicate query ids keep the smallest vector, and duplicate
    candidate ids keep the nearest. Invalid queries, queries of another length and an empty index produce no rows.
    Other columns are ignored.
    """
    rotation = index.rotation
    centroids = index.centroids
    list_sizes = index.list_sizes
    num_probes = index.probes
    queries_df = _filter_valid_vectors(queries_df).filter(
        size("embedding") == len(rotation)
    )
    queries_df = queries_df.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("embedding")
    )

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row : row + _TILE_ROWS]
            for batch in batches
            for row in range(0, len(batch), _TILE_ROWS)
        ):
            near_lists, far_lists = [], []
            for list_nos in _partial_squared_distances(
                _to_matrix(batch["embedding"], len(rotation)), centroids
            ).argsort(axis=1):
                num_near = max(
                    num_probes // 16,
                    np.searchsorted(np.cumsum(list_sizes[list_nos]), 2 * k, "right")
                    + 1,
                )
                near_lists.append(list_nos[:num_near])
                far_lists.append(list_nos[num_near:num_probes])
            near_lists, far_lists = (
                pa.array(lists, pa.list_(pa.int64()))
                for lists in (near_lists, far_lists)
            )
            yield batch.append_column("near", near_lists).append_column(
                "far", far_lists
            )

    routed_df = queries_df.mapInArrow(
        route_queries, queries_df.schema.toDDL() + ", near array<long>, far array<long>"
    )
    routed_df = cut_lineage(routed_df, "routed-queries")

    # Scan the nearest few lists first to get a distance bound per query, then use it to prune the remaining lists.
    first_pass_df = routed_df.withColumns(
        {"lists": col("near"), "bound": lit(math.inf)}
    )
    initial_top_k_df = cut_lineage(
        _select_top_k(_scan_lists(index, first_pass_df, k), k), "first-neighbours"
    )
    bounds_df = initial_top_k_df.filter(col("rank") == k).select(
        "query_id", col("score").alias("bound")
    )
    second_pass_df = (
        routed_df.join(bounds_df, "query_id", "left")
        .fillna({"bound": math.inf})
        .withColumn("lists", col("far"))
    )
    return _select_top_k(
        _scan_lists(index, second_pass_df, k).unionByName(
            initial_top_k_df.drop("rank")
        ),
        k,
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors_df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        candidates_df.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _scan_lists(index: VectorIndex, queries_df: DataFrame, k: int) -> DataFrame:
    """Return up to k candidates from every segment of each query's `lists`, pruning by its distance `bound`."""
    probes_df = queries_df.select(
        "query_id", "embedding", "bound", explode("lists").alias("list_no")
    )
    segment_rows = max(
        1, min(_SEGMENT_ROWS, _VALUES_PER_SEGMENT // len(index.rotation))
    )
    # The literal stays small: it has one element per list, and the sample size bounds the number of lists.
    segment_counts = from_json(
        lit(str((-(-index.list_sizes // segment_rows)).clip(1).tolist())), "array<long>"
    )
    num_segments = segment_counts[col("list_no").cast("int")]
    segment_probes_df = probes_df.withColumn(
        "segment", explode(sequence(lit(0).cast("long"), num_segments - 1))
    )
    entries_df = index.entries.withColumn(
        "segment", pmod(xxhash64("vec_id"), num_segments)
    )
    rotation = index.rotation

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack(
                [batch[name].to_numpy() for name in (*_CELL_KEY, "is_query")]
            )
            boundaries = np.append(
                np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1)),
                len(batch),
            )
            yield from (
                (tuple(keys[start]), batch[start:end])
                for start, end in pairwise(boundaries)
            )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_cell = segment = None
        for (*cell, is_query), chunks in groupby(
            split_by_key(batches), key=lambda chunk: chunk[0]
        ):
            if not is_query:
                loaded_cell = cell
                segment = _Segment(
                    pa.concat_batches([rows for _, rows in chunks]), len(rotation)
                )
            elif cell == loaded_cell:
                for _, rows in chunks:
                    for start in range(0, len(rows), _BATCH_QUERIES):
                        yield _scan_segment(
                            rows[start : start + _BATCH_QUERIES], segment, rotation, k
                        )

    # Set the partition count explicitly: a cell costs entries times queries, which Spark cannot infer from byte size.
    num_partitions = max(
        queries_df.sparkSession.sparkContext.defaultParallelism,
        int(index.list_sizes.sum()) // segment_rows,
    )
    return (
        entries_df.withColumn("is_query", lit(0))
        .unionByName(
            segment_probes_df.withColumn("is_query", lit(1)), allowMissingColumns=True
        )
        .repartition(num_partitions, *_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "is_query")
        .mapInArrow(scan_partition, "query_id long, vec_id long, score double")
    )


class _Segment:
    """Index entries of one (list, segment) cell, converted to NumPy once and reused for all queries."""

    def __init__(self, entries: pa.RecordBatch, dimensions: int):
        self.vec_ids = entries["vec_id"].to_numpy()
        self.points = _to_matrix(entries["embedding"], dimensions)
        self.id_nos = np.unique(self.vec_ids, return_inverse=True)[1]
        self.blocks = _to_block_major(entries["blocks"])


def _to_block_major(blocks: pa.ListArray) -> np.ndarray:
    return (
        _to_matrix(blocks.flatten(), _BLOCK_COLUMNS)
        .reshape(len(blocks), -1, _BLOCK_COLUMNS)
        .swapaxes(0, 1)
        .copy()
    )


def _scan_segment(
    queries: pa.RecordBatch, segment: _Segment, rotation: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top k entries per query. Entries are scanned in tiles, each tightening the bounds for the next."""
    dimensions = len(rotation)
    vec_ids = segment.vec_ids
    entry_vectors = segment.points
    entry_blocks = segment.blocks
    query_ids = queries["query_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], dimensions)
    query_blocks = _to_block_major(_to_column_blocks(query_vectors @ rotation))

    bounds, top_k = queries["bound"].to_numpy().copy(), (
        np.empty(0, np.int64),
        np.empty(0),
        np.empty(0, np.int64),
    )
    for start in range(0, len(entry_vectors), _TILE_ROWS):
        query_idx, entry_idx = prune_candidate_pairs(
            query_blocks,
            entry_blocks[:, start : start + _TILE_ROWS],
            bounds,
            dimensions,
        )
        is_not_self = query_ids[query_idx] != vec_ids[entry_idx + start]
        query_idx, entry_idx = query_idx[is_not_self], entry_idx[is_not_self] + start
        distances = np.sqrt(
            np.square(query_vectors[query_idx] - entry_vectors[entry_idx]).sum(axis=1)
        )

        query_idx, scores, entry_idx = (
            np.append(old, new)
            for old, new in zip(top_k, (query_idx, distances, entry_idx))
        )
        order = np.lexsort((vec_ids[entry_idx], scores, query_idx))
        order = order[
            np.sort(
                np.unique(
                    (query_idx * len(entry_vectors) + segment.id_nos[entry_idx])[order],
                    return_index=True,
                )[1]
            )
        ]
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = tuple(
            values[order[rank < k]] for values in (query_idx, scores, entry_idx)
        )
        bounds[query_idx[order[rank == k - 1]]] = scores[order[rank == k - 1]]
    return pa.record_batch(
        {
            "query_id": query_ids[top_k[0]],
            "vec_id": vec_ids[top_k[2]],
            "score": top_k[1],
        }
    )


def prune_candidate_pairs(
    query_blocks: np.ndarray,
    entry_blocks: np.ndarray,
    bounds: np.ndarray,
    dimensions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and entry indices of pairs that pass every test. Blocks have shape (block, vector, column)."""
    # Add a tolerance so that floating-point error does not prune a tie.
    thresholds = bounds**2 * (1 + 1e-9) + 1e-12 * np.square(query_blocks).sum(
        axis=(0, 2)
    )
    sampled_dims = np.minimum(
        _BLOCK_COLUMNS * np.arange(1, len(query_blocks) + 1), dimensions
    )
    ratios = np.minimum(
        sampled_dims / dimensions * (1 + _SIGNIFICANCE / np.sqrt(sampled_dims)) ** 2, 1
    )

    partial_distances = _partial_squared_distances(
        query_blocks[0], entry_blocks[0]
    ) + np.square(query_blocks[0]).sum(axis=1, keepdims=True)
    query_idx, entry_idx = np.nonzero(
        partial_distances <= ratios[0] * thresholds[:, None]
    )
    partial_distances = partial_distances[query_idx, entry_idx]
    for block in range(1, len(query_blocks)):
        differences = query_blocks[block][query_idx] - entry_blocks[block][entry_idx]
        partial_distances += np.einsum("ij,ij->i", differences, differences)
        keep_mask = partial_distances <= ratios[block] * thresholds[query_idx]
        query_idx = query_idx[keep_mask]
        entry_idx = entry_idx[keep_mask]
        partial_distances = partial_distances[keep_mask]
    return query_idx, entry_idx


def _fit_k_means(
    points: np.ndarray, num_clusters: int, num_iterations: int = 10
) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm. The points are already shuffled, so the first ones serve as seeds."""
    centroids = points[:num_clusters].copy()
    for _ in range(num_iterations):
        labels = _assign_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=num_clusters)
        sums = np.column_stack(
            [np.bincount(labels, column, num_clusters) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _estimate_num_probes(
    queries: np.ndarray, points: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Estimate how many lists to probe to reach `recall` against the queries' brute-force top ten neighbours."""
    labels = _assign_nearest_centroids(points, centroids)
    probe_ranks = [[0]]
    for start in range(0, len(queries), 32):
        batch = queries[start : start + 32]
        neighbours = _partial_squared_distances(batch, points).argpartition(
            min(10, len(points)) - 1, axis=1
        )[:, :10]
        list_ranks = (
            _partial_squared_distances(batch, centroids).argsort(axis=1).argsort(axis=1)
        )
        probe_ranks.append(
            np.take_along_axis(list_ranks, labels[neighbours], axis=1).ravel()
        )
    return int(np.quantile(np.concatenate(probe_ranks), recall, method="higher")) + 1


def _partial_squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances minus the squared norm of each row of `points`."""
    return np.square(targets).sum(axis=1) - 2 * points @ targets.T


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // 1024 + 1)
    return np.concatenate(
        [
            _partial_squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _to_column_blocks(points: np.ndarray) -> pa.ListArray:
    """Split each row into a list of fixed-width blocks, zero-padding the last one."""
    padded = np.pad(points, [(0, 0), (0, -points.shape[1] % _BLOCK_COLUMNS)])
    blocks = pa.ListArray.from_arrays(
        np.arange(0, padded.size + 1, _BLOCK_COLUMNS), padded.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(len(points) + 1) * (padded.shape[1] // _BLOCK_COLUMNS), blocks
    )


def nearest_neighbours(
    spark: SparkSession, tables_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the k nearest same-length neighbours of each embedding whose id is divisible by `query_every`."""
    embeddings_df = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    queries_df = embeddings_df.filter(col("vec_id") % query_every == 0)
    lengths = [
        length
        for (length,) in _filter_valid_vectors(queries_df)
        .select(size("embedding"))
        .distinct()
        .collect()
    ]
    indexes = (
        build_index(embeddings_df, dimensions=length)
        for length in sorted(lengths) or [None]
    )
    return reduce(DataFrame.union, (search(index, queries_df, k) for index in indexes))
