import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from feedops.llm.neighbours import (
    build_index,
    nearest_neighbours,
    search,
    prune_candidate_pairs,
)
from tests.comparison import assert_rows


def create_vectors_df(spark, ids: list, vectors: list):
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns({name: lit("x") for name in ("list_no", "score")})
    )


def validate_and_compute_recall(
    rows: list, vectors: np.ndarray, query_ids: range
) -> float:
    """Assert that scores and ranks are exact, then return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id].astype(float), axis=1
        )
        distances[query_id] = math.inf
        neighbours = sorted(
            (row.score, row.vec_id, row.rank)
            for row in rows
            if row.query_id == query_id
        )
        assert [rank for _, _, rank in neighbours] == list(range(1, 11))
        assert [score for score, _, _ in neighbours] == pytest.approx(
            [distances[vec_id] for _, vec_id, _ in neighbours], rel=1e-12
        )
        hits += len(
            {vec_id for _, vec_id, _ in neighbours}
            & set(distances.argsort(kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


def test_recall_on_fixture_embeddings(spark, recorded):
    vectors = np.array(
        pq.read_table(f"{recorded}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        validate_and_compute_recall(
            nearest_neighbours(spark, recorded).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_recall_with_small_sample_and_one_third_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr("feedops.llm.neighbours._SEGMENT_ROWS", 300)
    monkeypatch.setattr("feedops.llm.neighbours._BATCH_QUERIES", 16)
    rng = np.random.default_rng(0)
    vectors = (
        rng.standard_normal((40, 70))[rng.integers(40, size=6000)]
        + rng.standard_normal((6000, 70))
    ).astype("f4")
    vectors[::3] = vectors[0]
    df = create_vectors_df(spark, range(6000), list(vectors))
    index = build_index(df, sample_rows=3000)
    assert index.list_sizes.sum() == 6000 and index.probes < len(index.centroids) / 2
    rows = search(index, df.filter(col("vec_id") % 50 == 0)).collect()
    assert validate_and_compute_recall(rows, vectors, range(0, 6000, 50)) >= 0.95
    assert sorted(row.vec_id for row in rows if row.query_id == 0) == list(
        range(3, 33, 3)
    )


def test_candidate_is_pruned_after_first_block():
    candidate_blocks = np.zeros((4, 3, 16))
    # All three are within the distance bound, but the second is pruned on its first-block estimate. Rotation makes such vectors rare.
    candidate_blocks[:, 0, 0], candidate_blocks[0, 1, 0], candidate_blocks[3, 2, 0] = (
        0.45,
        0.9,
        0.9,
    )
    assert prune_candidate_pairs(
        np.zeros((4, 1, 16)), candidate_blocks, np.ones(1), 64
    )[1].tolist() == [0, 2]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    vectors = [[1, 0], [1, 1], [2, 0], [2, 0], [4, 4], [1, 0], *invalid_vectors]
    df = create_vectors_df(spark, [0, 2, 1, 1, 3, None, *range(10, 17)], vectors)
    result = search(build_index(df), df.filter(~col("vec_id").between(1, 3)))
    assert_rows(result, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 5.0)])


def test_query_with_rare_dimension_matches_vectors_of_same_dimension(spark, tmp_path):
    df = create_vectors_df(
        spark, [0, 1, 2, 100, 101], [[1, 0], [2, 0], [4, 0], [1, 1, 1], [1, 1, 3]]
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_rows(
        nearest_neighbours(spark, str(tmp_path)),
        [(0, 1, 1, 1.0), (0, 2, 2, 3.0), (100, 1, 101, 2.0)],
    )
    assert build_index(df).left_out == 2


@pytest.mark.parametrize("points", [[], [[1.0, 2.0]]])
def test_no_candidates(spark, points):
    df = create_vectors_df(spark, range(len(points)), points)
    assert search(build_index(df), df).collect() == []
