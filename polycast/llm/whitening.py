"""Whitening of embeddings along their principal components.

Spark sums an exact covariance over all distinct vectors.  Its eigenvectors are found in single precision
and then corrected by the iterations of Ogita and Aishima, which are matrix products in extended precision
and converge quadratically.  Eigenvalues too close to be told apart by such a step form a cluster, whose
subspace is solved by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast.llm.topk import quantised
from polycast.session import materialize, read_table

COMPONENTS = 4
STEPS = 20
#: Corrections below this no longer change a vector in double precision.
SETTLED = 1e-17
#: Components with a smaller share of the variance than this are rounding errors.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Mean and components of ``n`` distinct vectors; ``components`` has one column each, by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def _clusters(values: np.ndarray, apart: float) -> list[np.ndarray]:
    """Runs of two or more eigenvalues whose neighbours are no further apart than ``apart``."""
    order = np.argsort(-values)
    ends = np.flatnonzero(-np.diff(values[order]) > apart) + 1
    return [run for run in np.split(order, ends) if len(run) > 1]


def _correction(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Ogita and Aishima's step for approximate eigenvectors ``x``: the correction, eigenvalues and their uncertainty."""
    lack = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    s = (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(lack))
    unsure = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(lack.astype(float)))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > unsure
    return np.where(apart, (s + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2), values, unsure


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision."""
    a = matrix.astype(np.longdouble)
    size = np.abs(a).max() if a.size else 0
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(STEPS):
        step, values, unsure = _correction(a, x)
        x = x + x @ step
        for run in _clusters(values, unsure):
            # Shifted by their mean, close eigenvalues differ by much relative to the rest of the small matrix.
            own = x[:, run]
            small = own.T @ (a @ own - own * values[run].mean())
            scale = np.abs(small).max()
            if scale > np.finfo(np.longdouble).eps:
                x[:, run] = own @ np.linalg.eigh(((small + small.T) / (2 * scale)).astype(float))[1]
        if np.abs(step).max() < SETTLED:
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    signs = np.sign(x[np.abs(x).argmax(axis=0), range(len(a))])
    return (values[order] * size).astype(float), (x * signs).astype(float)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, moments: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all vectors of the flat array that ``moments`` gives for a batch of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = moments(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], names=["at", "value"])

    sums = vectors.select("vector").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")).alias("value"))
    return np.array([int(r["value"]) if kind == "long" else r["value"] for r in sums.orderBy("at").collect()])


def fit(distinct: DataFrame) -> Whitening | None:
    """Principal components of ``distinct`` (vector, an array of integers of one length); None without rows.

    The first pass finds the mean, the second the products of what is left after taking off the mean's whole part,
    which are whole numbers and add up exactly.  Only sums, as many as a vector has pairs of entries, reach the driver.
    """
    n = distinct.count()
    if not n:
        return None
    sums = _summed(distinct, lambda x: x.sum(axis=0), "long")
    centre = np.array([round(int(s) / n) for s in sums], dtype=np.int64)
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)], dtype=np.longdouble) / n

    def products(x: np.ndarray) -> np.ndarray:
        z = (x - centre).astype(float)
        return (z.T @ z).ravel()

    covariance = _summed(distinct, products).astype(np.longdouble).reshape(len(sums), -1) / n - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    total = float(np.trace(covariance))
    some = values > LEAST_SHARE * total
    return Whitening(n, sums, vectors[:, some], values[some], total)


def _projector(model: Whitening, components: int) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function of vectors that gives n times their difference to the mean, and the whitened components."""
    axes = model.components[:, :components] / np.sqrt(model.variances[:components])

    def project(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        exact = model.n * max(np.abs(x).max(initial=0), np.abs(model.sums).max()) < 1 << 62
        apart = model.n * (x if exact else x.astype(object)) - model.sums
        return apart, (apart / model.n).astype(float) @ axes

    return project


def whiten(vectors: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every row of ``vectors`` (vec_id, vector): vec_id, component from 1, deviation, whitened.

    deviation is the squared distance to the mean, times n squared; null if that exceeds a long.
    """
    project = _projector(model, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart, whitened = project(_matrix(batch.column(1)))
            if apart.dtype == object or float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2**63:
                squares = [sum(int(v) ** 2 for v in row) for row in apart]
                deviation = pa.array([s if s < 2**63 else None for s in squares], pa.int64())
            else:
                deviation = pa.array((apart**2).sum(axis=1))
            rows, count = whitened.shape
            again = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(again), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 deviation.take(again), pa.array(whitened.ravel())], names=["vec_id", "component", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, component int, deviation long, whitened double")


def identity_error(distinct: DataFrame, model: Whitening, components: int = COMPONENTS) -> float:
    """Largest difference between the covariance of the whitened ``distinct`` vectors and the identity."""
    project = _projector(model, components)
    count = min(components, len(model.variances))
    mean = _summed(distinct, lambda x: project(x)[1].sum(axis=0)) / model.n

    def products(x: np.ndarray) -> np.ndarray:
        z = project(x)[1] - mean
        return (z.T @ z).ravel()

    return float(np.abs(_summed(distinct, products).reshape(count, count) / model.n - np.eye(count)).max())


def whiten_all(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Fit on the distinct vectors of ``vectors`` (vec_id, vector) and whiten every row.

    Returns vec_id, component, n, deviation, whitened, explained (the component's share of the variance) and
    identity_error.  Vectors of another length than most distinct ones are left out, and so are components without
    variance: fewer than two distinct vectors give no rows.  Repeated rows are each returned, but count once in the fit.
    """
    distinct = materialize(vectors.select("vector").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else 0
    distinct, vectors = (d.where(F.size("vector") == length) for d in (distinct, vectors))
    model = fit(distinct) if length else None
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:components]])
    return whiten(vectors, model, components).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"),
        F.lit(identity_error(distinct, model, components)).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First four whitened components of every usable row of the ``embeddings`` table."""
    return whiten_all(quantised(read_table(spark, data_dir, "embeddings")))
