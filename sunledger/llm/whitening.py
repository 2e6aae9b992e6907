"""PCA whitening of embeddings, using an exact covariance computed with the polarisation identity.

Vectors are quantized to integers. Tasks accumulate only sums of squares: of each centred
dimension, and of each pairwise sum of dimensions. Since var(a + b) = var(a) + var(b) + 2 cov(a, b),
those variances determine every covariance. Integer sums avoid catastrophic cancellation and do
not depend on partitioning, so the same vectors always produce the same model.

Driver and task memory is quadratic in the number of dimensions and independent of the row count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import batches as arrays
from sunledger.sources.filesystem import StoragePath
from sunledger.sources.workspace import materialized

QUANTIZATION_SCALE = 256

# Big integers are shuffled as limbs of this many bits, so sums over billions of tasks cannot overflow.
_LIMB_BITS = 31
_BLOCK_ENTRIES = 1 << 16
_DEVIATION_TYPE = pa.decimal128(38, 0)

# A function that sums an exact statistic over the rows of a matrix.
Statistic = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening transform fitted to `n` distinct quantized vectors with per-dimension `sums`.

    `axes` has one column per leading principal component with non-zero variance, and `variances`
    holds their eigenvalues. `identity_error` is the maximum absolute difference between the
    measured covariance of the whitened vectors and the identity matrix.
    """

    scale: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> WhiteningModel:
        fields = json.loads(StoragePath(spark, path).read_text())
        sums = np.array(fields.pop("sums"), object)
        variances = np.array(fields.pop("variances"))
        axes = np.reshape(fields.pop("axes"), (len(sums), len(variances)))
        return cls(sums=sums, axes=axes, variances=variances, **fields)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to a new JSON file, so later vectors get the same transform."""
        StoragePath(spark, path).create_text(
            json.dumps(vars(self), default=np.ndarray.tolist)
        )

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of quantized vectors."""
        centre = self.sums // self.n
        remainder = self.sums % self.n
        centred = _center_vectors(vectors, centre).astype(float) - (
            remainder / self.n
        ).astype(float)
        return centred @ self.axes / np.sqrt(self.variances)

    def deviation(self, vectors: np.ndarray) -> np.ndarray:
        """Return the exact squared norm of (n * x - sums) for each quantized vector x."""
        centred = _center_vectors(vectors, self.sums // self.n)
        remainder = self.sums % self.n
        centred = _to_exact_ints(
            centred, max(_max_abs(centred), self.n) * _max_abs(centred) * len(remainder)
        )
        squared_norms = (centred * centred).sum(axis=1).astype(object)
        cross_terms = (centred @ remainder.astype(centred.dtype)).astype(object)
        return (
            self.n**2 * squared_norms
            - 2 * self.n * cross_terms
            + (remainder * remainder).sum()
        )


def fit_whitening(
    embeddings: DataFrame,
    n_components: int | None = None,
    scale: int = QUANTIZATION_SCALE,
) -> WhiteningModel:
    """Fit up to `n_components` components (default: all) to the distinct `embedding` vectors.

    Each entry c is quantized to floor(`scale` * c), clamped to 64 bits, and the resulting vectors
    are deduplicated. Vectors that are null, empty, or have a null or non-finite entry are excluded,
    as are those whose length differs from the most common one (ties go to the shorter length).

    Components are sorted by descending variance and signed so that their largest-magnitude entry
    is positive; equal variances get arbitrary orthogonal axes. Zero-variance directions cannot be
    whitened and are dropped, so fewer than two vectors produce no components.
    """
    with materialized(
        _quantize(embeddings, scale).select("x").distinct()
    ) as distinct_vectors:
        width_counts = (
            distinct_vectors.groupBy(F.size("x").alias("width"))
            .count()
            .filter("width > 0")
        )
        width, n = width_counts.orderBy(F.desc("count"), "width").first() or (0, 0)
        if not n:
            return WhiteningModel(
                scale, 0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), 0.0
            )
        vectors = distinct_vectors.filter(F.size("x") == width)
        sums = _aggregate_exact(vectors, width, _column_sums)
        covariance = compute_covariance(vectors, n, sums)

        variances, axes = (np.flip(array, -1) for array in np.linalg.eigh(covariance))
        selected = np.flatnonzero(
            variances > variances[0] * width * np.finfo(float).eps
        )[:n_components]
        axes = axes[:, selected] * np.sign(
            axes[np.abs(axes).argmax(axis=0)[selected], selected]
        )
        model = WhiteningModel(
            scale, n, sums, axes, variances[selected], float(np.trace(covariance))
        )
        return replace(model, identity_error=_identity_error(vectors, model))


def compute_covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Return the population covariance of the integer vectors `x`, rounding only in the last step.

    Tasks centre on the integer part of the mean to keep intermediate values small. The fractional
    part's contribution to each sum of squares is known exactly and is subtracted here.
    """
    width, remainder = len(sums), sums % n
    rows, cols = np.triu_indices(width)
    square_sums = _aggregate_exact(
        vectors, width, partial(_centered_square_sums, centre=sums // n)
    )
    correction = remainder[rows] + np.where(rows == cols, 0, remainder[cols])
    scaled_variances = n * square_sums - correction * correction
    diagonal = scaled_variances[rows == cols]
    numerators = np.where(
        rows == cols,
        2 * scaled_variances,
        scaled_variances - diagonal[rows] - diagonal[cols],
    )
    covariance = np.empty((width, width))
    covariance[rows, cols] = covariance[cols, rows] = numerators / (2 * n * n)
    return covariance


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return each valid row's `vec_id`, `whitened` vector, and exact `deviation` from the mean.

    Rows whose vector is null or has a null or non-finite entry are dropped. Duplicates are kept,
    and ids may be null or repeated. A vector whose length differs from the model's gets nulls, and
    a deviation of over 38 digits is null. No shuffle is needed, and empty input returns no rows.
    """
    return _quantize(embeddings, model.scale).mapInArrow(
        partial(_whiten_batches, model=model),
        "vec_id long, whitened array<double>, deviation decimal(38,0)",
    )


def _quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda entry: F.abs(entry) < float("inf"))
    quantized = F.transform(vector, lambda entry: F.floor(entry * scale))
    return embeddings.filter(is_finite).select(
        F.col("vec_id").cast("long"), quantized.alias("x")
    )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _to_exact_ints(values: np.ndarray, bound: int) -> np.ndarray:
    """Cast to int64 if results up to `bound` fit, otherwise to arbitrary-precision Python ints."""
    return values.astype(np.int64 if bound < 1 << 63 else object, copy=False)


def _center_vectors(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    bound = _max_abs(vectors) + _max_abs(centre)
    return _to_exact_ints(vectors, bound) - _to_exact_ints(centre, bound)


def _column_sums(vectors: np.ndarray) -> np.ndarray:
    return _to_exact_ints(vectors, _max_abs(vectors) * len(vectors)).sum(axis=0)


def _centered_square_sums(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return sums of squares of each centred dimension and pairwise sum, in upper-triangle order."""
    centred = _center_vectors(vectors, centre)
    dimensions = _to_exact_ints(
        np.ascontiguousarray(centred.T), 4 * _max_abs(centred) ** 2 * len(centred)
    )
    totals = []
    for index, dimension in enumerate(dimensions):
        terms = dimensions[index:] + dimension
        terms[0] = dimension
        totals.append(np.einsum("ij,ij->i", terms, terms))
    return np.concatenate(totals)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _iter_matrices(batches: arrays.Batches, width: int) -> Iterator[np.ndarray]:
    rows_per_block = max(256, _BLOCK_ENTRIES // width)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            yield _to_matrix(batch["x"].slice(start, rows_per_block), width)


def _aggregate_exact(
    vectors: DataFrame, width: int, statistic: Statistic
) -> np.ndarray:
    """Sum `statistic` over all vectors in arbitrary precision, with one partial sum per partition."""

    def sum_partition(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for block_sum in map(statistic, _iter_matrices(batches, width)):
            total = (
                _to_exact_ints(total, _max_abs(total) + _max_abs(block_sum)) + block_sum
            )
        signs, magnitudes = np.sign(total), np.abs(total)
        for shift in range(0, _max_abs(total).bit_length() + 1, _LIMB_BITS):
            limbs = (signs * (magnitudes >> shift & (1 << _LIMB_BITS) - 1)).astype(
                np.int64
            )
            shifts = np.full(len(total), shift)
            yield pa.record_batch(
                {"place": np.arange(len(total)), "shift": shifts, "limb": limbs}
            )

    partial_sums = vectors.mapInArrow(
        sum_partition, "place long, shift long, limb long"
    )
    limb_sums = partial_sums.groupBy("place", "shift").agg(F.sum("limb")).toArrow()
    indices, shifts, limbs = (column.to_numpy() for column in limb_sums.columns)
    total = np.zeros(indices.max() + 1, object)
    np.add.at(total, indices, limbs.astype(object) << shifts.astype(object))
    return total


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Whitened vectors are centred on their exact mean, so their mean products are covariances.
    """
    n_components = len(model.variances)

    def compute_partition_gram(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_components, n_components))
        for whitened in map(model.project, _iter_matrices(batches, len(model.sums))):
            gram += whitened.T @ whitened
        yield pa.record_batch(
            {"place": np.arange(n_components * n_components), "product": gram.ravel()}
        )

    expected = (F.col("place") % (n_components + 1) == 0).cast("double")
    errors = (
        vectors.mapInArrow(compute_partition_gram, "place long, product double")
        .groupBy("place")
        .agg(F.abs(F.sum("product") / model.n - expected).alias("error"))
    )
    return errors.agg(F.max("error")).first()[0] or 0.0


def _whiten_batches(
    batches: arrays.Batches, model: WhiteningModel
) -> Iterator[pa.RecordBatch]:
    width = len(model.sums)
    for batch in batches:
        has_valid_width = (pc.list_value_length(batch["x"]).to_numpy() == width) & (
            width > 0
        )
        whitened = pa.array([], pa.list_(pa.float64()))
        deviations = []
        if has_valid_width.any():
            vectors = _to_matrix(batch["x"].filter(has_valid_width), width)
            whitened = arrays.matrix_to_list_array(model.project(vectors))
            limit = 10**_DEVIATION_TYPE.precision
            deviations = [
                value if value < limit else None for value in model.deviation(vectors)
            ]
        indices = pa.array(np.cumsum(has_valid_width) - 1, mask=~has_valid_width)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "whitened": whitened.take(indices),
                "deviation": pa.array(deviations, _DEVIATION_TYPE).take(indices),
            }
        )
