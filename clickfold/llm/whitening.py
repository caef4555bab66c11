"""Whitening of embeddings by their principal components.

Vectors are integers in fixed point, so counts and sums are exact. Spark adds up
the centred scatter matrix, whose size depends only on the number of dimensions.
A pivoted Cholesky factor of it is rotated until its columns are orthogonal:
their squared norms are the eigenvalues, and the columns scaled to length one
are the components. The scatter matrix itself is never rotated, which keeps
small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.vectors import matrix
from clickfold.session import cut_lineage

#: Partial matrices that are added up in one task.
ADDED_AT_ONCE = 64


@dataclass
class Whitening:
    """What whitens a vector: the fitted count and sums, components as columns, and their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(factor, order)`` with ``factor @ factor.T == matrix[order][:, order]``.

    The largest remaining variance comes next. What is left once that is within
    rounding of zero gets no column.
    """
    rest, order = matrix.astype(float), np.arange(len(matrix))
    factor = np.zeros_like(rest)
    least = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    for at in range(len(rest)):
        best = at + int(np.argmax(rest.diagonal()[at:]))
        if rest[best, best] <= least:
            return factor[:, :at], order
        swap = [at, best], [best, at]
        rest[swap[0]] = rest[swap[1]]
        rest[:, swap[0]] = rest[:, swap[1]]
        factor[swap[0]], order[swap[0]] = factor[swap[1]], order[swap[1]]
        factor[at:, at] = rest[at:, at] / np.sqrt(rest[at, at])
        rest[at:, at:] -= np.outer(factor[at:, at], factor[at:, at])
    return factor, order


def pairings(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rounds in which every two of ``size`` columns meet once, each column in one pair a round."""
    seats = np.arange(size + size % 2)
    for _ in range(len(seats) - 1):
        left, right = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
        real = (left < size) & (right < size)
        yield left[real], right[real]
        seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times the rotations that make its columns orthogonal (one-sided Jacobi)."""
    w = factor.copy()
    for _ in range(sweeps):
        turned = False
        for i, j in pairings(w.shape[1]):
            a, b = w[:, i], w[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            apart = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if not apart.any():
                continue
            turned, i, j, a, b = True, i[apart], j[apart], a[:, apart], b[:, apart]
            slope = (bb - aa)[apart] / (2 * ab[apart])
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            cosine = 1 / np.hypot(1, tangent)
            w[:, i], w[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
        if not turned:
            break
    return w


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Integer vectors less the mean. The difference is taken in integers, so nothing cancels."""
    return (vectors * n - sums) / n


def centred_scatter(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The sum of the outer products of all centred vectors.

    Every task adds up its own rows and returns one matrix, row by row. These
    are added in two steps, so no task reads the matrices of all others.
    """
    def add_rows(batches):
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            rows = centred(matrix(batch.column("vector")), n, sums)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"part": pa.array(np.full(len(sums), TaskContext.get().partitionId())),
                                          "row": pa.array(np.arange(len(sums))), "total": pa.array(list(total))})

    def add_parts(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [0], "row": [part["row"].iloc[0]], "total": [np.sum(part["total"].to_list(), axis=0)]})

    schema = "part long, row long, total array<double>"
    found = vectors.select("vector").mapInArrow(add_rows, schema)
    for key in (F.floor(F.col("part") / ADDED_AT_ONCE), F.lit(0)):
        found = found.groupBy("row", key.alias("group")).applyInPandas(add_parts, schema)
    return np.array([r.total for r in found.orderBy("row").collect()])


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit on all rows of ``vector``, an array of long; repeated rows count as often as they are there.

    Null vectors and vectors that hold a null take no part, nor do vectors of
    another length than the most frequent one (of equally frequent ones, the
    longest). Directions without variance give no component, so equal vectors
    give none, and an empty table gives an empty fit.
    """
    size = F.size("vector").alias("size")
    usable = vectors.where(F.forall("vector", lambda x: x.isNotNull()))
    common = usable.groupBy(size).agg(F.count(F.lit(1)).alias("n")).where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return Whitening(0, *[np.array([])] * 4)
    usable = usable.where(size == common["size"])
    sums = usable.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    sums = np.array([r["sum"] for r in sums])
    covariance = centred_scatter(usable, common.n, sums) / common.n
    factor, order = pivoted_cholesky(covariance)
    rotated = orthogonal_columns(factor)
    norms = np.sqrt((rotated ** 2).sum(axis=0))
    best = np.argsort(-norms, kind="stable")[:components]
    axes = np.zeros((len(sums), len(best)))
    axes[order] = rotated[:, best] / norms[best]
    return Whitening(common.n, sums, axes, norms[best] ** 2, norms[best] ** 2 / max(covariance.trace(), 1e-300))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Whitened vectors: vec_id, whitened (one value for each component) and deviation.

    ``deviation`` tells how far a vector lies from the mean: the squared distance
    times n * n, an exact integer, or null where that needs more than 64 bits.
    Vectors that could not take part in a fit give no row. Other columns are not read.
    """
    def run(batches):
        for batch in batches:
            rows = matrix(batch.column("vector"))
            apart = rows * fit.n - fit.sums
            # Whole numbers wrap around, so the sum is right whenever it fits.
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            values = centred(rows, fit.n, fit.sums) @ fit.components / np.sqrt(fit.eigenvalues)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "whitened": pa.array(list(values), pa.list_(pa.float64())),
                                              "deviation": pa.array((apart * apart).sum(axis=1), mask=~fits)})

    usable = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") == len(fit.sums)) & (F.size("vector") > 0)
    return (vectors.where(usable).select(F.col("vec_id").cast("long"), "vector")
            .mapInArrow(run, "vec_id long, whitened array<double>, deviation long"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry, by size, of the covariance of ``whitened`` less the identity; 0 without rows."""
    value = lambda i: F.get("whitened", F.lit(i))
    errors = [F.abs(F.covar_pop(value(i), value(j)) - int(i == j)) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)]).first() if errors else []
    return max((x for x in found if x is not None), default=0.0)


def whitened_rows(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Fit on ``vectors`` and whiten them: one row for each vector and component, numbered from 1 by falling variance.

    Besides the value and the vector's deviation, every row carries the number
    of vectors, the component's share of all variance and the identity error of
    the whole result, so a reader can judge the fit by any part of it.
    """
    fit = fit_whitening(vectors, components)
    rows = cut_lineage(whiten(vectors, fit))
    error = identity_error(rows, len(fit.explained))
    explained = F.array(*[F.lit(float(x)) for x in fit.explained]).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
