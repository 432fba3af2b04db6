"""Partitioned T-occurrence search over posting lists that are too long for a single task.

Each indexed document is assigned to one segment, with others that share a rare shingle with it. A task builds the
inverted index of a segment, which holds that segment's part of every long list, and runs DivideSkip for its probe
documents. A document probes only the segments that contain one of its rarest shingles. Only matching pairs are
materialised as rows.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from feedops.llm.resources import cut_lineage

# Target number of shingles per task, applied separately to the indexed documents and the probe documents.
SEGMENT_POSTINGS = 1_000_000

# DivideSkip's trade-off between merging and probing, from Li, Lu and Lu (ICDE 2008).
_DIVIDE_SKIP_MU = 0.0085

_EDGE_SCHEMA = "doc_id long, other long"


def meets_jaccard_threshold(overlap: Column, percent: int) -> Column:
    """Check whether sets of sizes `size` and `other_size` with this overlap reach `percent`% Jaccard similarity."""
    return 100 * overlap >= percent * (col("size") + col("other_size") - overlap)


def find_cross_group_edges(
    prefixes_df: DataFrame, profiles_df: DataFrame, groups_df: DataFrame, percent: int
) -> DataFrame:
    """Return at least one edge, in either direction, for each pair of groups that match on frequent shingles alone."""
    index_df, probes_df = _build_index_and_probe_entries(
        prefixes_df, groups_df, percent
    )
    if probes_df.isEmpty():
        return prefixes_df.sparkSession.createDataFrame([], _EDGE_SCHEMA)

    bound_aggs = [F.min("size").alias("other_size"), F.max("rest").alias("other_rest")]
    can_match = meets_jaccard_threshold(least("rest", "other_rest"), percent)
    candidates_df = index_df.join(
        probes_df.groupBy("shingle").agg(*bound_aggs).hint("rebalance"), "shingle"
    ).filter(can_match)
    partition_keys_df = candidates_df.groupBy("doc_id", "group", "size").agg(
        F.min("shingle").alias("home")
    )
    members_df = _assign_slices(partition_keys_df, "home").select(
        "doc_id", "group", xxhash64("home", "slice").alias("segment")
    )
    members_df = cut_lineage(members_df, "segments")

    routing_df = (
        candidates_df.join(members_df.drop("group"), "doc_id")
        .groupBy("shingle", "segment")
        .agg(*bound_aggs)
    )
    routed_probes_df = (
        probes_df.join(routing_df, "shingle")
        .filter(can_match)
        .select("segment", "doc_id", "group", "size")
    )
    routed_probes_df = _assign_slices(
        cut_lineage(routed_probes_df.distinct(), "visits"), "segment"
    )

    # Handle skew by replicating each segment once per slice of its probe documents.
    replicated_df = members_df.join(
        routed_probes_df.select("segment", "slice").distinct(), "segment"
    )
    return (
        replicated_df.withColumn("is_member", lit(True))
        .unionByName(routed_probes_df.drop("size").withColumn("is_member", lit(False)))
        .join(profiles_df.select("doc_id", "size", "frequent"), "doc_id")
        .groupBy("segment", "slice")
        .applyInArrow(lambda rows: _search_segment(rows, percent), _EDGE_SCHEMA)
    )


def _build_index_and_probe_entries(
    prefixes_df: DataFrame, groups_df: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix shingles under which each document is indexed, and those it must probe."""
    # Among group members with the same tail, keep only the smallest: it matches everything the others match.
    index_df = (
        prefixes_df.join(groups_df.toDF("doc_id", "group"), "doc_id", "left")
        .groupBy("shingle", "rest", "tail", coalesce("group", "doc_id").alias("group"))
        .agg(F.min(struct("size", "doc_id")).alias("smallest"))
        .select("shingle", "group", "smallest.doc_id", "smallest.size", "rest")
    )
    index_df = cut_lineage(index_df, "prefix-entries")
    list_stats_df = (
        index_df.groupBy("shingle", "group")
        .agg(count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(struct("members", "group"))["group"].alias("largest"),
            F.min("size").alias("other_size"),
        )
        .hint("rebalance")
    )
    # The largest group in a posting list does not probe it, which avoids comparing its members with each other.
    should_probe = (col("group") != col("largest")) & meets_jaccard_threshold(
        col("rest"), percent
    )
    return index_df, cut_lineage(
        index_df.join(list_stats_df, "shingle")
        .filter(should_probe)
        .select(*index_df.columns),
        "asking",
    )


def _assign_slices(documents_df: DataFrame, key: str) -> DataFrame:
    """Add a `slice` salt column that splits each key's documents into buckets of about `SEGMENT_POSTINGS` shingles."""
    slice_counts_df = (
        documents_df.groupBy(key)
        .agg(ceil(F.sum("size") / SEGMENT_POSTINGS).alias("slices"))
        .hint("rebalance")
    )
    return (
        documents_df.join(slice_counts_df, key)
        .withColumn("slice", pmod(xxhash64(key, "doc_id"), "slices"))
        .drop("slices")
    )


def _search_segment(rows: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each probe document to one matching segment member in each other group that has one."""
    is_member, doc_ids, groups, sizes = (
        rows[name].to_numpy() for name in ("is_member", "doc_id", "group", "size")
    )
    members = np.flatnonzero(is_member)
    shingle_sets = rows["frequent"].to_numpy()
    shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets[members]), return_inverse=True
    )
    _, posting_lists = collect_distinct_by_key(
        shingle_ids,
        np.repeat(members, [len(s) for s in shingle_sets[members]]),
        np.arange(len(rows)),
    )
    _, unique_indices, list_ids = np.unique(
        factorize_lists(posting_lists), return_index=True, return_inverse=True
    )
    posting_lists = posting_lists.take(unique_indices).to_numpy(zero_copy_only=False)

    edges = []
    for probe in np.flatnonzero(~is_member):
        positions = shingles.searchsorted(shingle_sets[probe]).clip(
            max=len(shingles) - 1
        )
        probe_list_ids, weights = np.unique(
            list_ids[positions[shingles[positions] == shingle_sets[probe]]],
            return_counts=True,
        )
        # The overlap cannot exceed the other set's size, so a match is at least `percent`% of the probe's size.
        other_sizes = np.maximum(sizes, -(-percent * sizes[probe] // 100))
        min_overlap = -(-percent * (sizes[probe] + other_sizes) // (100 + percent))
        min_overlap[groups == groups[probe]] = sizes[probe] + 1
        matches = batch_divide_skip(posting_lists[probe_list_ids], weights, min_overlap)
        edges += [
            (probe, other)
            for other in matches[np.unique(groups[matches], return_index=True)[1]]
        ]
    return pa.table(
        list(doc_ids[np.array(edges, np.int64).reshape(-1, 2).T]), ["doc_id", "other"]
    )


def batch_divide_skip(
    lists: Sequence[np.ndarray], weights: np.ndarray, required: np.ndarray
) -> np.ndarray:
    """Run vectorised DivideSkip, returning each `n` whose lists have a total weight of at least `required[n]`.

    Each list must be sorted, and every value in `required` must be at least 1.
    """
    merge_ids, probe_ids = split_merge_and_probe_lists(
        lists, weights, int(required.min())
    )
    if not merge_ids:
        return np.empty(0, np.int64)
    merge_lists = [lists[list_id] for list_id in merge_ids]
    counts = np.bincount(
        np.concatenate(merge_lists),
        np.repeat(weights[merge_ids], [len(postings) for postings in merge_lists]),
    )
    candidates = np.flatnonzero(counts)
    slack = counts[candidates] + weights[probe_ids].sum() - required[candidates]
    for list_id in reversed(probe_ids):
        candidates = candidates[slack >= 0]
        slack = slack[slack >= 0]
        if not len(candidates):
            break
        slack -= weights[list_id] * (
            lists[list_id].take(lists[list_id].searchsorted(candidates), mode="clip")
            != candidates
        )
    return candidates[slack >= 0]


def split_merge_and_probe_lists(
    lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> tuple[list[int], list[int]]:
    """Return the indices of the lists to merge and to probe, longest first. Total probe weight is below `threshold`."""
    max_length = max(map(len, lists), default=1)
    weight_budget = min(
        threshold - 1, int(threshold / (_DIVIDE_SKIP_MU * math.log2(max_length) + 1))
    )
    merge_ids, probe_ids = [], []
    for list_id in sorted(range(len(lists)), key=lambda i: -len(lists[i])):
        if weights[list_id] <= weight_budget:
            probe_ids.append(list_id)
            weight_budget -= weights[list_id]
        else:
            merge_ids.append(list_id)
    return merge_ids, probe_ids


def collect_distinct_by_key(
    keys: np.ndarray, codes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Group by key, returning the distinct keys and each key's distinct `values[code]`, ordered by code."""
    packed_pairs = np.sort(keys * len(values) + codes)
    keys, codes = np.divmod(
        packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], max(len(values), 1)
    )
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], pa.ListArray.from_arrays(
        np.append(group_starts, len(keys)), values[codes]
    )


def factorize_lists(lists: pa.ListArray) -> np.ndarray:
    """Return an integer code per int64 list, equal for equal lists, by dictionary-encoding their raw bytes."""
    buffers = [
        None,
        pa.py_buffer(lists.offsets.to_numpy().astype(np.int64) * 8),
        lists.values.buffers()[1],
    ]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(lists), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
