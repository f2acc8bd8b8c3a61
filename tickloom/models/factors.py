"""Principal component analysis of hourly returns using a restarted block Krylov method.

The covariance matrix is never materialized. Trial vectors are stored as a DataFrame with one row per symbol and are
multiplied by the covariance through two joins with the returns. Only their inner products are collected to the
driver, as a matrix whose size is independent of the number of symbols.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tickloom.models.returns import symbols_with_history
from tickloom.sources.datasets import empty_dataframe
from tickloom.sources.scratch import IterationCheckpointer, materialize

FACTOR_SCHEMA = "factor int, symbol string, variance_share double, loading double"

# Number of trial vectors added per iteration. Each restart retains the leading three blocks of Ritz vectors.
BLOCK_VECTORS = 32
_RETAINED_BLOCKS = 3
_TOLERANCE = 1e-8
_ROUNDING_EPSILON = 1e-13


def _scale_vector(vector_col: str, scalar: Column) -> Column:
    return transform(vector_col, lambda x: x * scalar)


def _vector_sum(vector: Column) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))


def _column_to_matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(len(batch), -1)


def _multiply_trial_vectors(symbols: DataFrame, returns: DataFrame) -> DataFrame:
    """Append ``trials`` to ``vectors``, and their products with the returns' cross-moment matrix to ``images``."""
    log_return = col("log_return")
    projections = returns.join(
        symbols.select("symbol", "trials").hint("shuffle_hash"), "symbol"
    ).groupBy("hour")
    projections = projections.agg(
        _vector_sum(_scale_vector("trials", log_return)).alias("moves")
    )
    products = returns.join(projections.hint("shuffle_hash"), "hour").groupBy("symbol")
    products = products.agg(
        _vector_sum(_scale_vector("moves", log_return)).alias("products")
    )
    return symbols.join(products.hint("shuffle_hash"), "symbol").select(
        "symbol",
        "mean",
        concat("vectors", "trials").alias("vectors"),
        concat("images", "products").alias("images"),
    )


def _inner_products(symbols: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inner products of ``vectors`` with ``vectors``, ``images`` and ``mean``."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _column_to_matrix(batch, "vectors")
            products = vectors.T @ np.column_stack(
                [vectors, _column_to_matrix(batch, "images"), batch["mean"].to_numpy()]
            )
            yield pa.record_batch(
                {"row": np.arange(len(products)), "part": list(products)}
            )

    rows = (
        symbols.mapInArrow(multiply_batches, "row bigint, part array<double>")
        .groupBy("row")
        .agg(_vector_sum(col("part")))
    )
    products = np.array([values for _, values in sorted(rows.collect())])
    return (
        products[:, : len(products)],
        products[:, len(products) : -1],
        products[:, -1],
    )


def _solve_rayleigh_ritz(
    gram: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values (variances) in descending order and the coefficients of their unit-norm Ritz vectors.

    The vectors spanning the subspace may be linearly dependent.
    """
    scales = 1 / np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), np.inf))
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scales, scales))
    is_independent = eigenvalues > _TOLERANCE * eigenvalues[-1]
    basis = (
        scales[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )
    # Reorthonormalize, since nearly dependent vectors cause a slight loss of orthogonality.
    basis = basis @ np.linalg.inv(np.linalg.cholesky(basis.T @ gram @ basis)).T
    variances, coeffs = np.linalg.eigh(basis.T @ covariances @ basis)
    return variances[::-1], basis @ coeffs[:, ::-1]


def _update_ritz_vectors(
    symbols: DataFrame,
    coeffs: np.ndarray,
    variances: np.ndarray,
    means: np.ndarray,
    block_size: int,
) -> DataFrame:
    """Replace ``vectors`` with the Ritz vectors and use the leading vectors' residuals as the next ``trials``."""

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _column_to_matrix(batch, "vectors") @ coeffs
            images = _column_to_matrix(batch, "images") @ coeffs
            residuals = (
                images
                - np.outer(batch["mean"].to_numpy(), means @ coeffs)
                - vectors * variances
            )
            arrays = {
                "vectors": list(vectors),
                "images": list(images),
                "trials": list(residuals[:, :block_size].copy()),
            }
            yield pa.record_batch(
                {"symbol": batch["symbol"], "mean": batch["mean"], **arrays}
            )

    array_fields = ", ".join(
        f"{name} array<double>" for name in ("vectors", "images", "trials")
    )
    return symbols.mapInArrow(
        update_batches, f"symbol string, mean double, {array_fields}"
    )


def compute_principal_factors(returns: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each symbol's ``loading`` on the leading principal components, treating missing returns as 0."""
    eligible = materialize(symbols_with_history(returns), "symbols-with-history")
    returns = materialize(
        returns.join(eligible, "symbol", "left_semi"), "eligible-returns"
    )
    num_hours = returns.select("hour").distinct().count()
    if num_hours == 0:
        return empty_dataframe(returns.sparkSession, FACTOR_SCHEMA)
    # Scale the means so that covariance * num_hours = cross moments - outer(mean, mean).
    scaled_mean = col("total") / num_hours**0.5
    sum_squares, centered_sum_squares = eligible.agg(
        F.sum("squares"), F.sum(col("squares") - scaled_mean**2)
    ).first()

    block_size = max(BLOCK_VECTORS, num_factors)
    empty_array = array().cast("array<double>")
    trials = transform(
        sequence(lit(1), lit(block_size)),
        lambda index: xxhash64("symbol", index) / 2.0**63,
    )
    symbols = eligible.withColumns(
        {
            "mean": scaled_mean,
            "vectors": empty_array,
            "images": empty_array,
            "trials": trials,
        }
    )
    checkpointer = IterationCheckpointer()
    while True:
        symbols = checkpointer.advance(
            partial(_multiply_trial_vectors, symbols, returns), "factor-vectors"
        )
        gram, moments, means = _inner_products(symbols)
        variances, coeffs = _solve_rayleigh_ritz(gram, moments - np.outer(means, means))
        variances, coeffs = (
            variances[: _RETAINED_BLOCKS * block_size],
            coeffs[:, : _RETAINED_BLOCKS * block_size],
        )
        symbols = _update_ritz_vectors(symbols, coeffs, variances, means, block_size)
        factor_indices = range(min(num_factors, len(variances)))
        residual_sum_squares = F.sum(
            sum(col("trials")[factor] ** 2 for factor in factor_indices)
        )
        residual_norm, *loading_sums = symbols.agg(
            sqrt(residual_sum_squares),
            *(F.sum(col("vectors")[factor]) for factor in factor_indices),
        ).first()
        if (
            residual_norm
            <= _TOLERANCE * abs(variances[0]) + _ROUNDING_EPSILON * sum_squares
        ):
            break

    def build_factor_struct(factor: int) -> Column:
        variance_share = (
            float(max(variances[factor], 0) / centered_sum_squares)
            if centered_sum_squares > 0
            else None
        )
        loading = col("vectors")[factor] * (-1 if loading_sums[factor] < 0 else 1)
        return struct(
            lit(factor + 1), "symbol", lit(variance_share).cast("double"), loading
        )

    return symbols.select(
        inline(array(*map(build_factor_struct, factor_indices)))
    ).toDF("factor", "symbol", "variance_share", "loading")
