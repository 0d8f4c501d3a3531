"""Whitening embeddings by Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006).

The covariance V of the centred vectors X is never materialized. One pass over the table multiplies V by a
tall-skinny block Q, as Xᵀ(XQ). A recurrence of such passes applies a Chebyshev polynomial of V, which is
small on the unwanted eigenvalues and grows rapidly above them. QR and Rayleigh-Ritz then extract the
leading eigenvectors from the block. This repeats until their residuals are within tolerance.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import concat_ranges

_MIN_SPARE_COLUMNS = 8
_FIRST_DEGREE = 6
_MAX_DEGREE = 16
# If the filter amplifies one direction by more than this, QR loses the others to rounding error.
_MAX_AMPLIFICATION = 1e8
_NEGLIGIBLE_VARIANCE = 1e-13


def is_valid_vector(vector: Column | str) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


@dataclass(frozen=True)
class Centre:
    """A mean vector stored as `rough + rest` to preserve precision for data far from the origin."""

    rough: np.ndarray
    rest: np.ndarray

    def subtracted_from(self, vectors: pa.ListArray) -> np.ndarray:
        """Return one centred row per vector, after zero-padding shorter vectors and truncating longer ones."""
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        dimension = len(self.rough)
        values = vectors.flatten().to_numpy().astype(np.float64)
        if (lengths != dimension).any():
            rows = np.repeat(np.arange(len(lengths)), lengths)
            columns = concat_ranges(0, lengths)
            flat_indices = (rows * dimension + columns)[columns < dimension]
            values = values[columns < dimension]
            values = np.bincount(flat_indices, values, len(lengths) * dimension)
        return values.reshape(len(lengths), dimension) - self.rough - self.rest


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model. The columns of `components` are unit eigenvectors, sorted by descending `variances`.

    `total_variance` is the trace of the covariance V. `residual` measures convergence: the largest norm of V times
    a component outside the block's span, relative to the rounding error scale. `passes` counts products with V.
    """

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    residual: float
    passes: int

    def project(self, vectors: pa.ListArray) -> np.ndarray:
        return self.centre.subtracted_from(vectors) @ (
            self.components / np.sqrt(self.variances)
        )


def _sum_over_batches(
    vectors: DataFrame,
    batch_fn: Callable[[pa.ListArray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `batch_fn` over all batches in one pass. Spark aggregates the partition sums, so only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((batch_fn(batch["vector"]) for batch in batches), np.zeros(shape))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    return np.bincount(
        cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), math.prod(shape)
    ).reshape(shape)


class _CovarianceOperator:
    """A matrix-free operator that multiplies by the covariance of a table.

    One Lanczos vector is appended to every block to estimate the lower end of the spectrum without an extra
    pass. The narrower the damped interval, the faster the filter grows outside it.
    """

    def __init__(self, vectors: DataFrame, centre: Centre, count: int):
        self.vectors = vectors
        self.centre = centre
        self.count = count
        self.passes = 0
        self.dimension = len(centre.rough)
        self.random = np.random.default_rng(0)
        self._krylov = self._images = np.zeros((self.dimension, 0))
        self._next = self.random.standard_normal(self.dimension)

    def times(self, block: np.ndarray) -> np.ndarray:
        lanczos_vector = np.linalg.qr(np.column_stack([self._krylov, self._next]))[0][
            :, self._krylov.shape[1] :
        ]
        centre = self.centre
        columns = np.hstack([block, lanczos_vector])

        def multiply_batch(vectors: pa.ListArray) -> np.ndarray:
            centred = centre.subtracted_from(vectors)
            return centred.T @ (centred @ columns)

        images, lanczos_image = np.hsplit(
            _sum_over_batches(self.vectors, multiply_batch, columns.shape) / self.count,
            [block.shape[1]],
        )
        self._krylov, self._images = np.hstack(
            [self._krylov, lanczos_vector]
        ), np.hstack([self._images, lanczos_image])
        self._next, self.passes = self._images[:, -1], self.passes + 1
        return images

    def low_end(self) -> float:
        """Return the smallest Ritz value minus its residual. A poor estimate adds passes but never affects accuracy."""
        ritz_values, rotation = np.linalg.eigh(self._krylov.T @ self._images)
        residual = np.linalg.norm(
            (self._images - ritz_values[0] * self._krylov) @ rotation[:, 0]
        )
        return (
            max(0.0, ritz_values[0] - residual) if self.passes >= _FIRST_DEGREE else 0.0
        )


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values of an orthonormal `basis` in descending order, the Ritz vectors, and their images under V."""
    projected = basis.T @ images
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return ritz_values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _apply_polynomial_filter(
    covariance: _CovarianceOperator,
    basis: np.ndarray,
    images: np.ndarray,
    ritz_values: np.ndarray,
    residual_ratios: np.ndarray,
) -> np.ndarray:
    """Apply a Chebyshev filter that damps the spectrum below the block's smallest Ritz value.

    `residual_ratios` holds each target column's residual divided by the tolerance. Leading columns that
    have already converged are locked: they stay unchanged and are projected out of the others.
    """
    n_locked = np.argmax(residual_ratios > 1)
    lower = covariance.low_end() if covariance.low_end() < ritz_values[-1] else 0.0
    midpoint = (ritz_values[-1] + lower) / 2
    half_width = max(
        (ritz_values[-1] - lower) / 2, ritz_values[n_locked] / _MAX_AMPLIFICATION
    )
    growth_rates = np.arccosh(
        np.maximum(
            (ritz_values[n_locked : len(residual_ratios)] - midpoint) / half_width,
            1 + 1e-9,
        )
    )
    required_degree = np.ceil(
        np.log(4 * np.maximum(residual_ratios[n_locked:], 1)) / growth_rates
    ).max()
    degree_limit = _FIRST_DEGREE if covariance.passes < _FIRST_DEGREE else _MAX_DEGREE
    degree = int(
        min(
            required_degree,
            math.log(_MAX_AMPLIFICATION) / growth_rates[0],
            degree_limit,
        )
    )

    def shift_and_deflate(block: np.ndarray, image: np.ndarray) -> np.ndarray:
        shifted = (image - midpoint * block) / half_width
        return shifted - basis[:, :n_locked] @ (basis[:, :n_locked].T @ shifted)

    previous = basis[:, n_locked:]
    current = shift_and_deflate(basis[:, n_locked:], images[:, n_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, covariance.times(current)) - previous,
        )
    return np.hstack([basis[:, :n_locked], current])


def _leading_eigenpairs(
    covariance: _CovarianceOperator, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return up to `k` eigenvectors with non-negligible variance, their eigenvalues, and the largest relative residual.

    If an iteration does not halve the residual, a cluster of eigenvalues extends beyond the block, so the
    block size is doubled. A block that spans the full space is exact, which guarantees termination.
    """
    dimension = covariance.dimension
    rng = covariance.random
    block = rng.standard_normal(
        (dimension, min(dimension, k + max(k, _MIN_SPARE_COLUMNS)))
    )
    prev_residual = math.inf
    while True:
        basis = np.linalg.qr(block)[0]
        ritz_values, basis, images = _rayleigh_ritz(basis, covariance.times(basis))
        rank = np.count_nonzero(ritz_values[:k] > _NEGLIGIBLE_VARIANCE * ritz_values[0])
        residual_vectors = images[:, :rank] - basis @ (basis.T @ images[:, :rank])
        residuals = (
            np.linalg.norm(residual_vectors, axis=0)
            / np.sqrt(ritz_values[0])
            / np.sqrt(ritz_values[:rank])
        )
        if residuals.max() <= tolerance or basis.shape[1] == dimension:
            return basis[:, :rank], ritz_values[:rank], float(residuals.max())
        if residuals.max() > prev_residual / 2:
            block = np.hstack([basis, rng.standard_normal(basis.shape)])[:, :dimension]
            prev_residual = math.inf
        else:
            block = _apply_polynomial_filter(
                covariance, basis, images, ritz_values, residuals / tolerance
            )
            prev_residual = residuals.max()


def _select_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("vector")).filter(is_valid_vector("vector"))


def fit(
    df: DataFrame,
    components: int = 16,
    column: str = "embedding",
    tolerance: float = 1e-13,
) -> Whitening:
    """Fit the leading principal components of the vectors in `column`. Materialize `df` first: it is scanned repeatedly.

    Uses the population covariance and does not deduplicate rows. Vectors that are null or contain a null or
    non-finite value are excluded. Shorter vectors are zero-padded to the maximum length. Zero-variance
    directions cannot be whitened, so the result may have fewer than `components`, and none for empty input
    or identical vectors. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    Each component's largest-magnitude entry is positive. Other columns are ignored, and only tall-skinny
    blocks are collected to the driver.
    """
    if components < 1:
        raise ValueError("at least one component is needed")
    vectors = _select_valid_vectors(df, column)
    count, dimension = (
        value or 0
        for value in vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    )
    zeros = np.zeros(dimension)

    def compute_moments(origin: Centre) -> np.ndarray:
        def sum_batch(batch: pa.ListArray) -> np.ndarray:
            centred = origin.subtracted_from(batch)
            return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])

        return _sum_over_batches(vectors, sum_batch, (2, dimension)) / max(count, 1)

    approx_mean, _ = compute_moments(Centre(zeros, zeros))
    correction, mean_squares = compute_moments(Centre(approx_mean, zeros))
    centre = Centre(approx_mean, correction)
    trace = float(mean_squares.sum() - correction @ correction)
    if trace <= _NEGLIGIBLE_VARIANCE * mean_squares.sum():
        return Whitening(centre, np.zeros((dimension, 0)), np.zeros(0), 0.0, 0.0, 0)
    covariance = _CovarianceOperator(vectors, centre, count)
    eigenvectors, variances, residual = _leading_eigenpairs(
        covariance, components, tolerance
    )
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
    )
    return Whitening(
        centre, eigenvectors * signs, variances, trace, residual, covariance.passes
    )


def whitened(vector: Column | str, model: Whitening) -> Column:
    """Project a vector onto the components, each scaled to unit variance. Returns null for invalid vectors."""

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(model.variances)
        return pa.ListArray.from_arrays(
            offsets, model.project(vectors).ravel(), mask=vectors.is_null()
        )

    vector = F.col(vector) if isinstance(vector, str) else vector
    return whiten(F.when(is_valid_vector(vector), vector))


def identity_error(df: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 with no vectors."""
    n_components = len(model.variances)

    def compute_gram_matrix(vectors: pa.ListArray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(vectors)), model.project(vectors)])
        return augmented.T @ augmented

    sums = _sum_over_batches(
        _select_valid_vectors(df, column),
        compute_gram_matrix,
        (n_components + 1, n_components + 1),
    )
    if not (count := sums[0, 0]):
        return 0.0
    covariance = sums[1:, 1:] / count - np.outer(
        sums[0, 1:] / count, sums[0, 1:] / count
    )
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))
