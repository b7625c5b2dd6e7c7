"""Whitening of embeddings: principal components scaled to equal variance.

Three passes over the different vectors give their sums, their covariance and, as
a check, the covariance of the whitened vectors.  Only these small matrices, one
row and column per dimension, reach the driver.  The components are found there by
spectral divide and conquer: the polar decomposition of the covariance less a
shift tells the directions with more variance than the shift from the others, and
each of the two subspaces is then split in the same way.  The components are sent
to all tasks, which whiten every row where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import matrix, per_batch, read_table, stored, whole_vector

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray, least: float) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix whose singular values lie
    between ``least`` and 1, by the QR-based weighted Halley iteration."""
    identity, x = np.eye(len(a)), a
    while True:
        square = least**2
        d = np.cbrt(4 * (1 - square) / square**2)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, identity]))[0], 2)
        before, x = x, q / r * x + (p - q / r) / np.sqrt(r) * (upper @ lower.T)
        x = (x + x.T) / 2
        least = min(1.0, least * (p + q * square) / (1 + r * square))
        if np.linalg.norm(x - before) < np.cbrt(EPS):  # the next step would change nothing
            return x


def split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of a symmetric matrix, the one with the
    larger eigenvalues first; None if all eigenvalues are equal."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * scale:
        return None
    # all of these shifts have eigenvalues on both sides; the one farthest from any is best
    best, least = None, 0.0
    for part in range(-7, 8):
        shifted = a - (mean + part / 8 * spread / np.sqrt(n)) * np.eye(n)
        shifted /= np.linalg.norm(shifted)
        try:
            distance = 1 / np.linalg.norm(np.linalg.inv(shifted))
        except np.linalg.LinAlgError:
            continue
        if distance > least:
            best, least = shifted, distance
    projector = (polar_factor(best, least) + np.eye(n)) / 2
    size = min(n - 1, max(1, round(np.trace(projector))))
    basis = np.random.default_rng(n).normal(size=(n, size))
    for _ in range(3):
        basis = np.linalg.qr(projector @ basis)[0]
    whole = np.linalg.qr(basis, mode="complete")[0]
    return whole[:, :size], whole[:, size:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric matrix, largest first, and its unit
    eigenvectors as columns, with their largest entry positive."""
    scale, done, open_ = np.linalg.norm(a), [], [np.eye(len(a))]
    while open_:
        basis = open_.pop()
        own = basis.T @ a @ basis
        halves = split((own + own.T) / 2, scale) if basis.shape[1] > 1 else None
        if halves:
            open_ += [basis @ half for half in halves]
        else:
            done.append(basis)
    axes = np.linalg.qr(np.hstack(done))[0] if done else a
    values = np.einsum("ij,ij->j", axes, a @ axes)
    order = np.argsort(-values, kind="stable")
    axes = axes[:, order]
    return values[order], axes * np.where(axes[np.abs(axes).argmax(0), range(len(a))] < 0, -1, 1) if len(a) else axes


class Whitening(NamedTuple):
    """What is learned from the ``n`` different vectors."""
    n: int
    sums: list[int]  # of each dimension
    variances: np.ndarray  # of each component
    axes: np.ndarray  # a column per component
    total: float  # variance over all dimensions
    identity_error: float  # largest difference between the whitened covariance and the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Less the mean; whole numbers are taken off first, to lose no digits."""
        whole = [s // self.n for s in self.sums]
        return (vectors - np.array(whole, np.int64)) - np.array([s % self.n / self.n for s in self.sums])

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.axes / np.sqrt(self.variances))

    def deviation(self, vectors: np.ndarray) -> list[int]:
        """The squared distance from the mean, times the square of ``n``, exactly."""
        whole = vectors - np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        if (float(np.abs(whole).max(initial=0)) + 1)**2 * self.n**2 * len(rest) >= 1 << 63:
            whole, rest = whole.astype(object), rest.astype(object)
        return ((self.n * whole - rest)**2).sum(1).tolist()


def summed(vectors: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], float]:
    """The sum of the matrices that ``work`` makes of batches of vectors, by row and
    column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + work(matrix(batch.column(0), width, np.int64))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "entries": pa.array(total.tolist())})

    parts = vectors.mapInArrow(run, f"row int, entries array<{kind}>").select("row", F.posexplode("entries").alias("column", "entry"))
    return {(r.row, r.column): r.entry for r in parts.groupBy("row", "column").agg(F.sum("entry").alias("entry")).collect()}


def covariance(vectors: DataFrame, n: int, width: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    def products(rows: np.ndarray) -> np.ndarray:
        own = centred(rows)
        return own.T @ own

    out = np.zeros((size, size))
    for at, value in summed(vectors, width, products, "double").items():
        out[at] = value / n
    return out


def learn_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learns from each different vector in the only column of ``vectors`` once.
    None if there is none.  Directions without variance are no components."""
    vectors = stored(vectors.dropna().distinct(), "different-vectors")
    width = vectors.agg(F.max(F.size(vectors.columns[0]))).first()[0]
    if not width:
        return None
    n = vectors.count()
    sums = summed(vectors, width, lambda rows: rows.sum(0, keepdims=True), "long")
    model = Whitening(n, [sums[0, i] for i in range(width)], np.zeros(0), np.zeros((width, 0)), 0.0, 0.0)
    spread = covariance(vectors, n, width, model.centred, width)
    variances, axes = eigenvectors(spread)
    used = min(components, int((variances > width * EPS * variances[0]).sum()))
    model = model._replace(variances=variances[:used], axes=axes[:, :used], total=float(np.trace(spread)))
    error = np.abs(covariance(vectors, n, width, model.whitened, used) - np.eye(used)).max(initial=0)
    return model._replace(identity_error=float(error))


def whiten(rows: DataFrame, vector: str, components: int = 16) -> DataFrame:
    """A row for each row of ``rows`` and each component, numbered from 1 by falling
    variance, with the struct column ``white``: ``component``, ``value`` (variance 1 over
    all different vectors), ``explained`` (the component's share of all variance), ``n``
    (different vectors), ``deviation`` (squared distance from the mean times ``n`` squared;
    one beyond a long raises an error) and ``identity_error``.

    ``vector`` holds whole numbers; the end of a shorter vector counts as zeros.  Rows
    without a vector are left out, and there are no components if all vectors are equal."""
    model = learn_whitening(rows.select(vector), components)
    kind = ("array<struct<component: int, value: double, explained: double, n: long, deviation: long, identity_error: double>>")
    if model is None:
        made = F.array().cast(kind)
    else:
        numbers, shares = range(1, len(model.variances) + 1), (model.variances / (model.total or 1)).tolist()

        def run(vectors: pa.Array) -> list:
            own = matrix(vectors, len(model.sums), np.int64)
            return [[dict(component=c, value=v, explained=share, n=model.n, deviation=deviation, identity_error=model.identity_error)
                     for c, v, share in zip(numbers, values, shares)]
                    for values, deviation in zip(model.whitened(own).tolist(), model.deviation(own))]

        made = per_batch(run, kind, F.col(vector))
    return rows.where(F.col(vector).isNotNull()).withColumn("white", F.explode(made))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 directions in which embeddings vary most.  Entries
    are taken in steps of 1/64, and the added million keeps them positive."""
    rows = read_table(spark, folder, "embeddings")
    steps = F.transform(whole_vector("embedding", 64), lambda x: x + 1_000_000)
    white = F.col("white")
    return whiten(rows.select("vec_id", steps.alias("vector")), "vector").select(
        "vec_id", white.component.alias("component"), white.n.alias("n"), white.deviation.alias("deviation"),
        white.value.alias("whitened"), white.explained.alias("explained"), white.identity_error.alias("identity_error"))
