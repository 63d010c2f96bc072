"""Whitening of embeddings by shifted CholeskyQR.

The vectors, less their mean, are the rows of a tall matrix A.  One distributed pass gives its Gram matrix; with a
small shift on the diagonal that always has a Cholesky factor R1.  The rows of A R1^-1, worked out by substitution, are
nearly orthogonal, and two more passes over them give R2 and R3, with which they are so to the last digit.
A = Q R with R = R3 R2 R1, and the singular vectors of the small matrix R are those of A: the components.
No pass squares the condition of A as a plain covariance does, and only matrices of the vectors' length reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.llm.tables import checkpointed, finite

COMPONENTS = 4
PASSES = 3

_ROWS = 4096


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    rows = batch.column("x")
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and exact sum of each component, per task."""
    rows, sums = 0, 0
    for batch in batches:
        x = _matrix(batch)
        small = float(abs(x.astype(np.float64)).max(initial=0)) * len(x) < 2 ** 62
        sums = sums + (x.sum(axis=0) if small else x.astype(object).sum(axis=0)).astype(object)
        rows += len(x)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array([rows] * len(sums), pa.int64()),
                                          pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))], ["i", "n", "s"])


def _substituted(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The rows times the inverse of an upper triangular ``factor``."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(table: DataFrame, dim: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Gram matrix of the changed rows of ``table``, summed over all tasks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            x = _matrix(batch)
            for at in range(0, len(x), _ROWS):
                rows = change(x[at:at + _ROWS])
                total += rows.T @ rows
        i, j = np.triu_indices(dim)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "v"])

    out = np.zeros((dim, dim))
    for i, j, v in table.mapInArrow(partial, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = out[j, i] = v
    return out


def _triangle(fit: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of the centred rows."""
    dim, tiny = len(mean), float(np.finfo(float).eps)
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = x - mean
        for r in factors:
            rows = _substituted(rows, r)
        return rows

    whole = np.eye(dim)
    for k in range(PASSES):
        gram = _gram(fit, dim, orthogonal)
        if not gram.any():  # a single vector
            return np.zeros((dim, dim))
        # The first shift outweighs what rounding can do to the sums; later ones only matter for components without variance.
        shift = 11 * (n * dim + dim * (dim + 1)) * tiny if k == 0 else dim * tiny
        factors.append(np.linalg.cholesky(gram + min(shift, 0.1) * np.linalg.norm(gram, 2) * np.eye(dim)).T)
        whole = factors[-1] @ whole
    return whole


def whitened(vectors: DataFrame, components: int = COMPONENTS, scale: int = 256, vec_id: str = "vec_id",
             vector: str = "embedding") -> DataFrame:
    """Every vector on the first principal components, with variance 1 on each.

    Entries are multiplied by ``scale`` and rounded down.  Each distinct vector counts once for mean and covariance.  Per row and
    component, from 1 by falling variance: ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (decimal; the squared
    distance from the mean times n squared, exact, null beyond 38 digits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the whitened vectors is from the identity, at most).

    The largest entry of a component is positive.  ``whitened`` is null on a component without variance.
    Rows whose vector is null, empty or holds a null or something not finite are left out; so are vectors of another length
    than most have (of equally frequent lengths, the longest).  Repeated rows and rows without an id keep their rows.
    """
    v = vectors[f"`{vector}`"]
    rows = vectors.select(vectors[f"`{vec_id}`"].alias("vec_id"),
                          F.transform(v.cast("array<double>"), lambda c: F.floor(c * scale)).alias("x")).where(finite(v) & (F.size(v) > 0))
    length = rows.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dim = length["dim"]
    rows = rows.where(F.size("x") == dim)
    fit = checkpointed(rows.select("x").distinct())
    totals = fit.mapInArrow(_totals, "i int, n long, s decimal(38,0)").groupBy("i").agg(F.sum("n"), F.sum("s")).orderBy("i").collect()
    n, sums = totals[0][1], [int(s) for _, _, s in totals]
    mean = np.array([s / n for s in sums])
    _, sizes, axes = np.linalg.svd(_triangle(fit, n, mean))
    kept = min(components, dim)
    there = sizes[:kept] > sizes[0] * dim * np.finfo(float).eps
    axes = axes[:kept] * np.sign(axes[np.arange(kept), abs(axes[:kept]).argmax(axis=1)])[:, None]
    onto = axes.T * np.where(there, np.sqrt(n) / np.where(there, sizes[:kept], 1), np.nan)
    real = int(there.sum())
    covariance = _gram(fit, real, lambda x: (x - mean) @ onto[:, :real]) / n if real else np.zeros((0, 0))
    error = float(abs(covariance - np.eye(real)).max(initial=0))
    share = (sizes[:kept] ** 2 / ((sizes ** 2).sum() or 1)).tolist()
    squares = sum(s * s for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit, s = 10 ** 38, np.array(sums, object)
        small = max(map(abs, sums)) < 2 ** 62
        for batch in batches:
            x = _matrix(batch)
            top = int(abs(x.astype(np.float64)).max(initial=0)) * dim * max(1, *map(abs, sums), int(abs(x.astype(np.float64)).max(initial=0)))
            wide = x if small and top < 2 ** 62 else x.astype(object)
            own, shared = (wide * wide).sum(axis=1), wide @ (s.astype(np.int64) if wide is x else s)
            far = [n * n * int(a) - 2 * n * int(b) + squares for a, b in zip(own, shared)]
            on = (x - mean) @ onto
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([Decimal(f) if f < limit else None for f in far], pa.decimal128(38, 0)),
                 pa.FixedSizeListArray.from_arrays(pa.array(on.ravel(), from_pandas=True), kept).cast(pa.list_(pa.float64()))],
                ["vec_id", "deviation", "on"])

    placed = rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, "vec_id long, deviation decimal(38,0), on array<double>")
    placed = placed.select("vec_id", "deviation", F.posexplode("on").alias("k", "whitened"))
    return placed.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.element_at(F.lit(share), F.col("k") + 1).alias("explained"), F.lit(error).alias("identity_error"))
