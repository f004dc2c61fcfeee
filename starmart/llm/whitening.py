"""Whitening of embeddings.

The centred scatter of the distinct vectors is added up over all tasks and is
only as large as the square of their dimension.  Its pivoted Cholesky factor
is then rotated by one-sided Jacobi sweeps until its columns are orthogonal:
their squared norms are the eigenvalues, and the columns divided by their
norms are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L L' equal to the positive semi-definite ``matrix``, in
    the order of its rows; one column for each dimension that adds variance
    beyond rounding."""
    size = len(matrix)
    left, factor = np.diag(matrix).astype(float), np.zeros((size, size))
    least = size * np.finfo(float).eps * max(left, default=0.0)
    for k in range(size):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        factor[:, k] = column
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal,
    the longest first."""
    columns = factor.T.copy()
    turned = True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) > tolerance * len(a) * np.sqrt(aa * bb):
                    turned = True
                    zeta = (bb - aa) / (2 * ab)
                    t = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1.0, zeta))
                    c = 1 / np.hypot(1.0, t)
                    columns[i], columns[j] = c * (a - t * b), c * (t * a + b)
    return columns[np.argsort(-(columns**2).sum(axis=1), kind="stable")].T


@dataclass
class Whitening:
    """What turns a vector into uncorrelated values of variance one: the
    number of vectors learned from, their exact sums, the components, one per
    column, and the variance and share of variance of each."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    shares: list[float]

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums.astype(float) / self.n) @ (self.components / np.sqrt(self.variances))

    def values(self, batch: pd.Series) -> pd.DataFrame:
        """The exact deviation and the whitened entries of each vector."""
        vectors = _matrix(batch, len(self.sums))
        # Python's whole numbers neither overflow nor round
        deviations = ((vectors.astype(object) * self.n - self.sums) ** 2).sum(axis=1)
        exact = [Decimal(int(d)) if d < 10**38 else None for d in deviations]
        return pd.DataFrame({"deviation": pd.Series(exact, dtype=object), "entries": list(self.apply(vectors))})


def whole_steps(vector: Column, scale: int) -> Column:
    """``vector`` in whole steps of 1 / ``scale``, rounded down; null if it is
    null or any entry is null or not finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(batch: pd.Series, size: int) -> np.ndarray:
    return np.concatenate([*batch, np.empty(0, np.int64)]).reshape(-1, size)


def covariance(vectors: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean product of every two columns of what ``centred`` makes of
    ``vectors``, arrays ``x`` of ``size`` numbers.  Tasks add up what they
    read, so one matrix per task is shuffled, by its rows."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = 0.0, 0
        for batch in batches:
            if len(batch):
                values = centred(_matrix(batch["x"], size))
                total, n = total + values.T @ values, n + len(values)
        if n and len(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "n": n, "products": list(total)})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": parts["i"][:1], "n": parts["n"].sum(), "products": [np.sum(list(parts["products"]), axis=0)]})

    schema = "i long, n long, products array<double>"
    rows = vectors.select("x").mapInPandas(add, schema).groupBy("i").applyInPandas(merge, schema).collect()
    return np.array([np.array(r["products"]) / r["n"] for r in sorted(rows)]).reshape(len(rows), len(rows))


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Learn from ``vectors``, distinct arrays ``x`` of ``size`` whole numbers."""
    sums = [F.sum(F.col("x")[i].cast("decimal(20,0)")) for i in range(size)]
    n, *sums = vectors.agg(F.count(F.lit(1)), *sums).first()
    sums = np.array([int(s) for s in sums], dtype=object)
    scatter = covariance(vectors, size, lambda matrix: matrix - sums.astype(float) / n)
    rotated = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    variances = (rotated**2).sum(axis=0)
    shares = (variances / np.trace(scatter)).tolist() if len(variances) else []
    return Whitening(n, sums, rotated / np.sqrt(variances), variances, shares)


def whiten(vectors: DataFrame, column: str, components: int = 4, scale: int = 256) -> DataFrame:
    """``vectors`` packed as ``row`` beside ``component`` (from 1), ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``: one row
    for each vector and component.

    Entries are taken in whole steps of 1 / ``scale``, and every different
    vector counts once in what is learned, however often it is repeated.
    ``deviation`` is the sum over dimensions of (n x - S)^2, S being the sum of
    the n different vectors; ``explained`` a component's share of the variance;
    ``identity_error`` how far the whitened vectors' covariance is from the
    identity at most.

    Left out are null vectors, vectors with entries that are null or not
    finite, and vectors of another length than most.  There are fewer
    components where the vectors vary in fewer dimensions, so equal vectors
    and an empty table give no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns])
    packed = vectors.select(row.alias("row"))
    steps = packed.select("row", whole_steps(F.col("row")[column], scale).alias("x")).where(F.size("x") > 0)
    distinct = stored(steps.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    fitted = distinct.where(F.size("x") == size)
    fit = fit_whitening(fitted, size, components)
    error = float(np.abs(covariance(fitted, size, fit.apply) - np.eye(len(fit.shares))).max(initial=0.0))
    whitened = F.pandas_udf(fit.values, "deviation decimal(38,0), entries array<double>")
    found = steps.where(F.size("x") == size).select("row", whitened("x").alias("found"))
    each = found.select("row", "found.deviation", F.posexplode("found.entries").alias("place", "whitened"))
    return each.select(
        "row",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fit.shares).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
