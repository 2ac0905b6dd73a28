"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without forming it: each pass over the
data multiplies a narrow block Q by the centred XᵀX. A Chebyshev polynomial of the covariance
damps all directions below the wanted ones, QR keeps the block orthonormal, and Rayleigh-Ritz
reads eigenvalues and vectors off it, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeloom.llm.vectors import is_finite_vector, matrix, sum_over_rows
from timeloom.session import staged

SCALE = 256


@dataclass
class Fit:
    """What whitening needs: the number of fitted vectors, their exact sum in each dimension, and
    per component (largest variance first) a column of `components` and its variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float | None


def whole_steps(vector: Column) -> Column:
    """Each entry c as the whole number floor(256 * c)."""
    return F.transform(vector, lambda c: F.floor(F.lit(SCALE) * c.cast("double")))


def filtered(multiply: Callable[[np.ndarray], np.ndarray], q: np.ndarray, values: np.ndarray, wanted: int, degree: int) -> np.ndarray:
    """q times a Chebyshev polynomial of the matrix that is small on [0, cut] and grows above.

    The cut lies below the wanted values, so they always gain on the rest. The degree is lowered
    where the largest value would outgrow the smallest wanted one by over 1e6, for rounding
    errors would then drown the latter.
    """
    half = min(values[-1], 0.98 * values[wanted - 1]) / 2
    if half <= 1e-14 * values[0]:
        return multiply(q)
    growth = np.arccosh(values[[0, wanted - 1]] / half - 1)
    degree = int(np.clip(np.log(1e6) / max(growth[0] - growth[1], 1e-9), 1, degree))
    before, now = q, multiply(q) / half - q
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) / half - now) - before
    return now


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, block: int = 32,
                         degree: int = 10, tolerance: float = 1e-12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(values, vectors, products) for the `wanted` largest eigenvalues of a positive semidefinite matrix.

    multiply(Q) gives the matrix times Q, by one pass over the data; products is the matrix times
    the vectors. Ends when every residual |Av - ev| is below tolerance times the largest value, or
    when the residuals have stopped falling at the level of rounding errors.
    """
    wanted = min(wanted, size)
    q = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(size, max(block, 2 * wanted)))))[0]
    last = np.inf
    while True:
        product = multiply(q)
        small = q.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = np.linalg.norm(product - q * values, axis=0)[:wanted].max()
        if residual <= tolerance * values[0] or (residual <= 1e-9 * values[0] and residual > last / 2):
            return values[:wanted], q[:, :wanted], product[:, :wanted]
        last = residual
        after = filtered(multiply, q, values, wanted, degree)
        q = np.linalg.qr(after / np.maximum(np.linalg.norm(after, axis=0), 1e-300))[0]


def fit(vectors: DataFrame, vector: str, wanted: int) -> Fit | None:
    """Fit `wanted` components to a stored table of whole-number vectors of one length; None without rows."""
    n = vectors.count()
    if n == 0:
        return None
    sums = sum_over_rows(vectors, vector, lambda x: x.astype(np.int64).sum(axis=0), "long")
    mean = sums / n
    total = float(sum_over_rows(vectors, vector, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n

    def multiply(q: np.ndarray) -> np.ndarray:
        """Covariance times q: one pass, each task centring its rows before it multiplies."""
        return sum_over_rows(vectors, vector, lambda x: (x - mean).T @ ((x - mean) @ q)).reshape(q.shape) / n

    variances, components, products = leading_eigenvectors(multiply, len(sums), wanted)
    real = variances > 1e-12 * max(total, 1e-300)
    scale = np.sqrt(variances[real])
    whitened = (components[:, real].T @ products[:, real]) / np.outer(scale, scale)
    error = float(np.abs(whitened - np.eye(len(scale))).max()) if real.any() else None
    return Fit(n, sums, components, np.where(real, variances, 0.0), total, error)


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n*x - S)^2 over the dimensions, exact; whole numbers of any size where 64 bits are too few."""
    bound = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if x.shape[1] * bound**2 >= 2**63:
        x, sums = x.astype(object), sums.astype(object)
    return pa.array([Decimal(int(v)) for v in ((n * x - sums) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def whiten(embeddings: DataFrame, key: str, vector: str, components: int = 4) -> DataFrame:
    """Whitened coordinates of every vector on the leading principal components.

    The entries c become x = floor(256 * c). The components are fitted to each distinct x once, so
    copies do not tilt them. Returns one row per vector and component: key, component (from 1),
    n (fitted vectors), deviation (sum of (n*x - S)^2, exact), whitened, explained (share of the
    variance) and identity_error (how far the whitened covariance is from the identity, at most).

    Vectors that are null or empty, hold null or non-finite entries, or are not of the most common
    length (the longer one on a tie) are left out. Repeated keys and null keys keep their rows.
    There are no more components than dimensions. On a component without variance, `whitened` is
    null; identity_error covers the others. No vectors give no rows. Other columns are not read.
    """
    spark = embeddings.sparkSession
    valid = embeddings.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(is_finite_vector(F.col("vector")))
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = valid.where(F.size("vector") == (lengths["length"] if lengths else 0)).select("key", whole_steps(F.col("vector")).alias("x"))
    found = fit(staged(rows.select("x").distinct(), "whitening-fit"), "x", components)
    out = T.StructType([rows.schema["key"]]).add("deviation", T.DecimalType(38, 0)).add("whitened", T.ArrayType(T.DoubleType()))
    if found is None:
        coordinates = spark.createDataFrame([], out)
        found = Fit(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, None)
    else:
        real = found.variances > 0
        directions = np.where(real, found.components / np.sqrt(np.where(real, found.variances, 1.0)), np.nan)
        mean = found.sums / found.n

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = matrix(batch.column(1))
                    flat = pa.array(((x - mean) @ directions).ravel(), from_pandas=True)
                    starts = pa.array(np.arange(0, len(flat) + 1, directions.shape[1], dtype=np.int32))
                    yield pa.record_batch([batch.column(0), _deviation(x.astype(np.int64), found.n, found.sums),
                                           pa.ListArray.from_arrays(starts, flat)], ["key", "deviation", "whitened"])

        coordinates = rows.mapInArrow(project, out)
    shares = F.array(*[F.lit(float(v / found.total_variance) if found.total_variance else None).cast("double") for v in found.variances])
    return coordinates.select("key", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "key", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).cast("double").alias("explained"), F.lit(found.identity_error).cast("double").alias("identity_error"))
