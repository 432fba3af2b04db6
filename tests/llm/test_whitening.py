import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from feedops.llm.eigenpairs import jacobi_davidson, minres
from feedops.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    whitened_embeddings,
)

INVALID_VECTORS = [
    None,
    [1.0, None, 2.0],
    [float("nan"), 0.0, 0.0],
    [0.0, float("-inf"), 0.0],
]

SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "flat": np.linspace(1, 0.9, 300),
    "tied": np.repeat([5.0, 3.0, 1.0], [4, 20, 276]),
    "of low rank": np.append([1e6, 1.0, 1e-3], np.zeros(297)),
}


def build_symmetric_matrix(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return rotation * eigenvalues @ rotation.T


def create_embeddings_df(spark, vectors: list):
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(pa.float64())),
    ]
    conflicting_columns = {
        name: lit("clash") for name in ("vector", "cell", "n", "whitened")
    }
    return (
        spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
        .coalesce(2)
        .withColumns(conflicting_columns)
    )


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_jacobi_davidson_reaches_double_precision_with_bounded_block_size(spectrum):
    matrix = build_symmetric_matrix(SPECTRA[spectrum])
    block_sizes = []
    eigenvalues, eigenvectors = jacobi_davidson(
        lambda block: block_sizes.append(block.shape[1]) or matrix @ block, 300, 8
    )
    assert np.abs(eigenvalues - SPECTRA[spectrum][:8]).max() < 1e-13 * eigenvalues[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * eigenvalues[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(8)).max() < 1e-13
    assert max(block_sizes) <= 12


def test_minres_solves_batched_indefinite_systems():
    matrix = build_symmetric_matrix(np.linspace(-3, 4, 12))
    shifts = np.array([0.0, 1.0, 2.0])
    rhs = np.random.default_rng(2).standard_normal((12, 3)) * [1, 1, 0]
    solutions = minres(lambda block: matrix @ block - block * shifts, rhs, 16)
    assert np.abs(matrix @ solutions - solutions * shifts - rhs).max() < 1e-10


def test_whitening_handles_large_mean_and_invalid_duplicate_or_short_vectors(spark):
    rows = np.random.default_rng(3).integers(-50, 50, (60, 3)) * [1.0, 5.0, 0.25]
    vectors = [*(rows + 1e12).tolist(), *(rows[:9] + 1e12).tolist(), [1e12 + 4]]
    padded = np.vstack([rows, rows[:9], [4, np.nan, np.nan]])
    centred = np.nan_to_num(padded - np.nanmean(padded, axis=0))
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / 70)
    )

    embeddings_df = create_embeddings_df(spark, vectors + INVALID_VECTORS)
    model = fit_whitening(embeddings_df, components=5)
    whitened = [
        row[1]
        for row in sorted(
            embeddings_df.select("vec_id", whiten(col("embedding"), model)).collect()
        )
    ]
    assert whitened[70:] == [None] * len(INVALID_VECTORS)
    assert np.abs(whitened[:70]) == pytest.approx(
        np.abs(centred @ eigenvectors / np.sqrt(variances)), abs=1e-9
    )
    assert (model.rows, model.total_variance) == (
        70,
        pytest.approx(variances.sum(), rel=1e-12),
    )
    assert identity_error(embeddings_df, model) < 1e-12


def test_drops_zero_variance_components_and_whitens_tied_components(spark):
    embeddings_df = create_embeddings_df(
        spark, [[1.0, 0.0, 7.0], [-1.0, 0.0, 7.0], [0.0, 1.0, 7.0], [0.0, -1.0, 7.0]]
    )
    model = fit_whitening(embeddings_df)
    assert model.variances == pytest.approx([0.5, 0.5])
    assert identity_error(embeddings_df, model) < 1e-14


@pytest.mark.parametrize(
    "vectors", [[], [*INVALID_VECTORS, [], [1e300, 0.0], *[[0.1, 0.7]] * 3]]
)
def test_empty_or_degenerate_input_returns_no_rows(spark, tmp_path, vectors):
    create_embeddings_df(spark, vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_recorded_embeddings_match_dense_eigendecomposition(spark, recorded):
    table = pq.read_table(f"{recorded}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled / len(quantized)
    variances, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(centred.T @ centred / len(quantized))
    )
    expected = centred @ eigenvectors[:, :32] / np.sqrt(variances[:32])

    result = (
        whitened_embeddings(spark, recorded).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(quantized), 32)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (actual["deviation"] == (scaled**2).sum(axis=1, keepdims=True)).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-10
    )
    assert actual["explained"][0] == pytest.approx(
        variances[:32] / variances.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-13
