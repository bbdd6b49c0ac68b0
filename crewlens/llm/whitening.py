"""Whiten embeddings: centred, uncorrelated components of unit variance.

The triangular factor of the centred rows is found by shifted Cholesky QR.  Each
pass sends the rows through the triangular solves known so far and adds up one
small matrix of inner products; its Cholesky factor makes the rows more nearly
orthogonal in the next pass.  The product of the factors has the singular values
and right vectors of all rows, without the squared condition number of a
covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import staged
from crewlens.llm.vectors import finite, matrix, whole

#: One pass with a shift that always succeeds, and two that restore full precision.
PASSES = 3

_EPS = float(np.finfo(np.float64).eps)


def _summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all rows, flat; tasks add up their own rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(vector))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    found = (rows.select(vector).mapInArrow(run, f"place long, value {kind}")
             .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow())
    return found["value"].to_numpy()


def triangular_factor(inner_products: Callable[[list[np.ndarray]], np.ndarray], rows: int, dims: int) -> np.ndarray:
    """R of the QR factors of a tall matrix, by shifted Cholesky QR.

    ``inner_products`` gives QᵀQ of the matrix after the triangular solves with
    all factors in its argument.  Every pass shifts the diagonal a little, so
    dependent columns do no harm: they end with singular values near zero.
    """
    factors: list[np.ndarray] = []
    product = np.eye(dims)
    for k in range(PASSES):
        gram = inner_products(factors)
        size = max(float(np.trace(gram)), float(np.finfo(np.float64).tiny) / _EPS)
        shift = _EPS * size * (11 * dims * (min(rows, 1 << 30) + dims + 1) if k == 0 else 4 * dims)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(dims)).T)
        product = factors[-1] @ product
    return product


def whiten(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 4, scale: int = 256) -> DataFrame:
    """Principal components of every vector, each with mean 0 and variance 1 over the different vectors.

    Components of the vectors are first multiplied by ``scale`` and rounded down.
    Means and covariances count each different vector once, so copies carry no
    weight.  Columns: the id; ``n`` (different vectors); ``deviation``, the exact
    sum of (n * x - sum of all x)² over the dimensions; ``whitened``, one value
    for each component by falling variance; ``explained``, the components' shares
    of the variance; and ``identity_error``, the largest difference between the
    covariance of the result and the identity.

    Rows whose vector is null or holds null or infinite entries are left out;
    repeated rows and null ids stay.  There are at most as many components as
    directions in which the vectors differ: none for a single vector.  All
    vectors must have the same number of components.
    """
    rows = vectors.where(finite(vector_col)).select(F.col(id_col).alias("id"), whole(vector_col, scale).alias("x"))
    fit = staged(spark, rows.select("x").distinct(), "vectors")
    sums = _summed(fit, "x", lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, total = (int(sums[-1]), sums[:-1]) if len(sums) else (0, sums)
    mean, dims = total / max(n, 1), len(total)

    def inner_products(factors: list[np.ndarray]) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            q = (x - mean).T
            for factor in factors:
                q = np.linalg.solve(factor.T, q)
            return q @ q.T
        return _summed(fit, "x", part, "double").reshape(dims, dims)

    axes, deviations, share, error = np.zeros((0, dims)), np.zeros(0), np.zeros(0), 0.0
    if n > 1 and dims:
        _, sizes, axes = np.linalg.svd(triangular_factor(inner_products, n, dims))
        share = sizes ** 2 / (sizes ** 2).sum()
        noise = 16 * dims * _EPS * max(sizes[0], np.abs(mean).max() * np.sqrt(n))  # of rounding
        count = min(components, int((sizes > noise).sum()))
        axes, deviations, share = axes[:count], sizes[:count] / np.sqrt(n), share[:count]
        axes = axes * np.sign(axes[np.arange(count), np.abs(axes).argmax(axis=1)])[:, None]

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ axes.T / deviations

    if len(axes):
        covariance = _summed(fit, "x", lambda x: whitened(x).T @ whitened(x), "double") / n
        error = float(np.abs(covariance.reshape(len(axes), -1) - np.eye(len(axes))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            apart = np.abs(n * x.astype(float) - total).max(initial=0)
            exact = n * x.astype(np.int64 if apart ** 2 * max(dims, 1) < 2.0 ** 62 else object) - total
            deviation = [int(d) for d in (exact * exact).sum(axis=1)]
            out = whitened(x)
            yield pa.record_batch({
                "id": batch.column("id"), "deviation": pa.array(deviation, pa.decimal128(38, 0)),
                "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(axes), out.ravel())})

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")
            .select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit([float(s) for s in share]).cast("array<double>").alias("explained"),
                    F.lit(error).alias("identity_error")))


__all__ = ["triangular_factor", "whiten"]
