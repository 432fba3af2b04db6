"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never materialized. Multiplying it by a block of vectors takes one pass over the rows, which
are centred first, and a Jacobi-Davidson iteration on those products finds the leading eigenpairs. Tasks emit only
partial products, which Spark sums. For these passes each vector is serialized as a binary value of packed doubles,
so it is transferred to Python as one buffer instead of element by element.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    count,
    length,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from feedops.llm.eigenpairs import jacobi_davidson
from feedops.llm.resources import cut_lineage

# Components below this fraction of the first component's variance are rounding noise and cannot be whitened.
MIN_VARIANCE_RATIO = 1e-10

# Fixed-point encoding: the job stores a value c as the integer floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000


@dataclass(frozen=True)
class _MeanCentering:
    """Subtracts the mean, split into an approximate `origin` and a small `shift` to preserve precision for large means."""

    origin: np.ndarray
    shift: np.ndarray | float = 0.0

    def __call__(self, vectors: pa.Array) -> np.ndarray:
        """Return the centred vectors as matrix rows, zero-padding short vectors."""
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        if len(values) == len(vectors) * len(self.origin):
            return values.reshape(-1, len(self.origin)) - self.origin - self.shift
        is_present = _presence_mask(vectors, len(self.origin))
        padded = np.zeros(is_present.shape)
        padded[is_present] = values
        return (padded - self.origin - self.shift) * is_present


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA fit on `rows` vectors: the leading `variances`, their unit `directions` as columns, and the total variance."""

    rows: int
    centre: _MeanCentering
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def apply(self, vectors: pa.Array) -> np.ndarray:
        return self.centre(vectors) @ self.directions / np.sqrt(self.variances)


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and contains only finite values."""
    # array_contains returns null if there is no match and the array contains a null.
    finite_checks = [
        ~array_contains(vector, lit(float(name)).cast("float"))
        for name in ("nan", "inf", "-inf")
    ]
    return reduce(and_, finite_checks).eqNullSafe(True)


def _presence_mask(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return (
        np.arange(dimensions)
        < pc.list_value_length(vectors).fill_null(0).to_numpy()[:, None]
    )


def _serialize_vectors(vectors: pa.Array) -> pa.Array:
    """Serialize lists of doubles to binary values. The input must not contain nulls."""
    offsets = np.cumulative_sum(
        8 * pc.list_value_length(vectors).to_numpy(),
        dtype=np.int32,
        include_initial=True,
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(vectors.flatten().to_numpy())]
    return pa.Array.from_buffers(pa.binary(), len(vectors), buffers)


def _deserialize_vectors(serialized: pa.Array) -> pa.Array:
    offsets = np.cumulative_sum(
        pc.binary_length(serialized).to_numpy() // 8,
        dtype=np.int32,
        include_initial=True,
    )
    # Copy the array so that its buffer starts at the first vector even if the input is a slice.
    values = np.frombuffer(
        pa.concat_arrays([serialized]).buffers()[2], float, offsets[-1]
    )
    return pa.ListArray.from_arrays(offsets, values)


def _sum_batch_matrices(
    vectors: DataFrame,
    batch_fn: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum `batch_fn` over all batches of serialized vectors, first within each partition and then element-wise in Spark."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(_deserialize_vectors(batch["vector"])) for batch in batches),
            np.zeros(shape),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    flat_indices, values = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
        .columns
    )
    total = np.zeros(shape)
    total.flat[flat_indices.to_numpy()] = values.to_numpy()
    return total


def _serialize_valid_vectors(embeddings_df: DataFrame, column: str) -> DataFrame:
    """Filter out invalid vectors and serialize the rest."""
    vectors = embeddings_df.select(
        col(column).cast("array<double>").alias("vector")
    ).filter(is_valid_vector(col("vector")))
    return vectors.select(
        arrow_udf(_serialize_vectors, "binary")("vector").alias("vector")
    )


def fit_whitening(
    embeddings_df: DataFrame, components: int = 32, column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading principal components of the embeddings, using the population covariance.

    Vectors that are null or contain a null or non-finite value are excluded. Duplicate rows each count, and vectors
    shorter than the longest are mean-imputed in their missing dimensions. Zero-variance components are dropped, so
    empty or constant input yields no components. Tied variances get arbitrary orthonormal directions, and each
    direction's largest-magnitude entry is positive. Other columns are ignored. The input is scanned only once.
    """
    return _fit_serialized_vectors(
        cut_lineage(_serialize_valid_vectors(embeddings_df, column), "vectors"),
        components,
    )


def _fit_serialized_vectors(vectors: DataFrame, components: int) -> WhiteningModel:
    if components < 1:
        raise ValueError("at least one component is needed")
    num_rows, max_bytes = vectors.agg(
        count("*"), zeroifnull(F.max(length("vector")))
    ).first()
    dimensions = max(max_bytes // 8, 1)

    def compute_moments(centre: _MeanCentering) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean offset from `centre` and the variance of each dimension."""

        def compute_power_sums(batch: pa.Array) -> np.ndarray:
            centred = centre(batch)
            return np.vstack(
                [
                    _presence_mask(batch, dimensions).sum(axis=0),
                    centred.sum(axis=0),
                    (centred**2).sum(axis=0),
                ]
            )

        counts, sums, sums_of_squares = _sum_batch_matrices(
            vectors, compute_power_sums, (3, dimensions)
        )
        means = sums / np.maximum(counts, 1)
        return means, (sums_of_squares - means * sums) / max(num_rows, 1)

    origin, _ = compute_moments(_MeanCentering(np.zeros(dimensions)))
    shift, variances = compute_moments(_MeanCentering(origin))
    centre = _MeanCentering(origin, shift)
    total_variance = float(variances.sum())
    if not np.isfinite(total_variance):
        raise OverflowError("the variance of the vectors is beyond double precision")
    # If all rows are identical, the residual after centring is at most a rounding error of the shift.
    if total_variance <= np.sum(shift**2) * MIN_VARIANCE_RATIO:
        return WhiteningModel(
            num_rows, centre, np.empty(0), np.empty((dimensions, 0)), 0.0
        )

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        def compute_partial_product(batch: pa.Array) -> np.ndarray:
            centred = centre(batch)
            return centred.T @ (centred @ block)

        return (
            _sum_batch_matrices(vectors, compute_partial_product, block.shape)
            / num_rows
        )

    variances, directions = jacobi_davidson(
        multiply_by_covariance, dimensions, components
    )
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(variances))]
    )
    is_significant = variances > MIN_VARIANCE_RATIO * variances[0]
    return WhiteningModel(
        num_rows,
        centre,
        variances[is_significant],
        directions[:, is_significant],
        total_variance,
    )


def whiten(vector: Column, model: WhiteningModel) -> Column:
    """Return the whitened vector, ordered by descending variance, or null if invalid. Extra dimensions are ignored."""
    return _project(
        when(
            is_valid_vector(vector),
            F.slice(vector.cast("array<double>"), 1, len(model.directions)),
        ),
        model,
    )


def _project(vector: Column, model: WhiteningModel, is_stored: bool = False) -> Column:
    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(model.variances)
        whitened = model.apply(_deserialize_vectors(vectors) if is_stored else vectors)
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )

    return project(vector)


def identity_error(
    embeddings_df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute element-wise difference between the whitened covariance and the identity matrix."""
    return _identity_error(_serialize_valid_vectors(embeddings_df, column), model)


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    num_components = len(model.variances)

    def compute_gram_matrix(batch: pa.Array) -> np.ndarray:
        augmented = np.column_stack([model.apply(batch), np.ones(len(batch))])
        return augmented.T @ augmented

    sums = _sum_batch_matrices(
        vectors, compute_gram_matrix, (num_components + 1, num_components + 1)
    )
    means = sums[:num_components] / max(sums[num_components, num_components], 1)
    covariance = means[:, :num_components] - np.outer(
        means[:, num_components], means[:, num_components]
    )
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def _to_fixed_point(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantize valid vectors to integers. Magnitudes must be below 2 ** 52, so that doubles represent them exactly."""
    for batch in batches:
        vectors = batch["embedding"]
        with np.errstate(over="ignore"):
            values = (
                np.floor(
                    STEPS
                    * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
                )
                + OFFSET
            )
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        invalid_counts = np.bincount(
            np.repeat(np.arange(len(batch)), lengths),
            ~(np.abs(values) < 2**52),
            len(batch),
        )
        quantized = pa.ListArray.from_arrays(
            np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), values
        )
        is_valid = pc.and_(vectors.is_valid(), pa.array(invalid_counts == 0))
        yield batch.set_column(1, "vector", _serialize_vectors(quantized)).filter(
            is_valid
        )


def _to_int_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return _MeanCentering(np.zeros(dimensions))(vectors).astype(np.int64)


def _squared_deviation(vectors: DataFrame, num_rows: int, dimensions: int) -> Column:
    """Return each vector's exact sum of (n x - S) ** 2, or null on 64-bit overflow."""
    shifts = range(0, 65, 13)

    # Split values into 13-bit limbs, which doubles sum exactly for a trillion rows. The last limb holds the sign.
    def sum_limbs(batch: pa.Array) -> np.ndarray:
        values = _to_int_matrix(batch, dimensions)
        limbs = [
            *(values >> shift & 8191 for shift in shifts[:-1]),
            values >> shifts[-1],
        ]
        return np.array([limb.sum(axis=0) for limb in limbs])

    limb_sums = _sum_batch_matrices(
        vectors.select("vector"), sum_limbs, (len(shifts), dimensions)
    )
    sums = [
        sum(
            int(limb) << shift
            for limb, shift in zip(dimension_limbs, shifts, strict=True)
        )
        for dimension_limbs in limb_sums.T
    ]
    quotients, remainders = np.array(
        [divmod(total, max(num_rows, 1)) for total in sums]
    ).T

    @arrow_udf("long")
    def compute_deviation(serialized: pa.Array) -> pa.Array:
        batch = _deserialize_vectors(serialized)
        is_present = _presence_mask(batch, dimensions)
        deltas = _to_int_matrix(batch, dimensions) - quotients
        exact, approximate = (
            np.sum((is_present * (n * deltas - remainders)) ** 2, axis=1)
            for n in (num_rows, float(num_rows))
        )
        return pa.array(exact, mask=(approximate > 1.5 * 2**63) | (exact < 0))

    return compute_deviation("vector")


def whitened_embeddings(
    spark: SparkSession, tables_dir: str, components: int = 32
) -> DataFrame:
    """Whiten fixed-point embeddings, returning one row per valid vector and component with its `explained` variance ratio.

    `deviation` is the exact sum of (n x - S) ** 2 over all dimensions, where n is the vector count and S the
    per-dimension sum; it is null on 64-bit overflow. Vectors with a value outside the fixed-point range are dropped.
    """
    embeddings_df = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    embeddings_df = embeddings_df.select(col("vec_id").cast("long"), "embedding")
    vectors = cut_lineage(
        embeddings_df.mapInArrow(_to_fixed_point, "vec_id long, vector binary"),
        "fixed-point",
    )
    model = _fit_serialized_vectors(vectors, components)

    deviation = _squared_deviation(vectors, model.rows, len(model.directions))
    whitened = _project(col("vector"), model, is_stored=True)
    return (
        vectors.select(
            "vec_id", deviation.alias("deviation"), whitened.alias("whitened")
        )
        .select(
            "vec_id",
            "deviation",
            posexplode_outer("whitened").alias("place", "whitened"),
        )
        .dropna(subset="place")
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            lit(model.variances / (model.total_variance or 1))[col("place")].alias(
                "explained"
            ),
            lit(_identity_error(vectors, model)).alias("identity_error"),
        )
    )
