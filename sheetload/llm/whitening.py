"""Whitening of embeddings: uncorrelated directions of equal variance.

The covariance is summed over all vectors by Spark; only its ``d * d`` entries
reach the driver. Its eigenvectors are found in single precision and then
refined by matrix multiplications in extended precision (Ogita and Aishima),
each step about doubling the correct digits. Where eigenvalues lie so close
together that a step can't tell their vectors apart, the small problem within
that group is solved on its own first.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written

#: Refinements at most; they end once the error no longer falls.
STEPS = 12


class Whitening(NamedTuple):
    """A fitted whitening: what it takes to place a vector, and how good the fit is."""

    count: int  # vectors that the fit is over
    sums: list  # for each dimension, in the type of the vectors' entries
    components: np.ndarray  # unit eigenvectors as columns, by falling variance
    variances: np.ndarray
    trace: float  # variance over all dimensions
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _summed(vectors: DataFrame, of, kind: str) -> np.ndarray:
    """The sum over all batches of ``of(matrix of a batch's vectors)``, an array of a size bound by the dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([x.value for x in sums.orderBy("place").collect()])


def _centre(count: int, sums: list) -> tuple[np.ndarray, np.ndarray]:
    """The mean in two parts, so that a vector minus the first and then the second loses no digits."""
    near = [round(Fraction(s) / count) for s in sums]
    return np.array(near, float), np.array([float(Fraction(s) / count - m) for s, m in zip(sums, near)])


def covariance(vectors: DataFrame) -> tuple[int, list, np.ndarray]:
    """``(count, sums, covariance)`` of the only column of ``vectors``: arrays of one length, of long or double.

    Vectors are centred before they are multiplied, so a large common offset does no harm.
    """
    count = vectors.count()
    if not count:
        return 0, [], np.zeros((0, 0))
    kind = vectors.dtypes[0][1].removeprefix("array<").removesuffix(">")
    sums = _summed(vectors, lambda x: x.sum(axis=0), kind).tolist()
    near, rest = _centre(count, sums)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - near - rest
        return x.T @ x

    return count, sums, _summed(vectors, products, "double").reshape(len(sums), -1) / count


def refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the symmetric matrix ``a``, from approximate eigenvectors ``x``."""
    a, x = a.astype(np.longdouble), x.astype(np.longdouble)
    one, size = np.eye(len(a), dtype=np.longdouble), np.abs(a).sum(axis=1).max()
    values, before = np.diag(a), np.inf
    for _ in range(STEPS):
        r = one - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        unclear = 2 * (np.linalg.norm(off.astype(float)) + size * np.linalg.norm(r.astype(float)))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unclear
        # Half of ``r`` mends the lengths and angles; the rest is a pure turn, so close values can't spoil them.
        turn = np.where(apart, (s + (values[None, :] + values[:, None]) / 2 * r) / np.where(apart, gap, 1), 0)
        x = _split_groups(a, x + x @ (r / 2 + turn), values, unclear)
        if unclear > before / 2:
            break
        before = unclear
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def _split_groups(a: np.ndarray, x: np.ndarray, values: np.ndarray, unclear: float) -> np.ndarray:
    """``x`` with the vectors of each group of close eigenvalues turned to the group's own eigenvectors."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > unclear) + 1):
        if len(group) > 1:
            own = x[:, group]
            # Less the common value, what tells the group's vectors apart fills the whole precision.
            inner = own.T @ (a @ own) - values[group].mean() * (own.T @ own)
            x[:, group] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1].astype(np.longdouble)
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a covariance."""
    if not len(a):
        return np.zeros(0), a
    scale = np.abs(a).max() or 1.0
    values, x = refined(a / scale, np.linalg.eigh((a / scale).astype(np.float32))[1])
    return values * scale, x


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False))


def fit(vectors: DataFrame, most: int) -> Whitening:
    """The whitening of the only column of ``vectors`` to its ``most`` strongest components.

    Components without variance are left out, so there may be fewer, or none
    for an empty table. Vectors are read several times; pass a written table.
    """
    count, sums, a = covariance(vectors)
    values, x = eigenvectors(a)
    kept = values[:most] > len(a) * 1e-14 * values[:1]
    values, x, trace = values[:most][kept], x[:, :most][:, kept], float(np.trace(a))
    model = Whitening(count, sums, x, values, trace, 0.0)
    if not len(values):
        return model
    name = vectors.columns[0]
    after = covariance(with_whitened(vectors.select(F.col(name).alias("vector")), model).select("whitened"))[2]
    return model._replace(identity_error=float(np.abs(after - np.eye(len(values))).max()))


def with_whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` with the array ``whitened``: the place of ``vector`` on each component of ``model``."""
    near, rest = _centre(model.count, model.sums) if model.count else (0.0, 0.0)
    turn = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("vector")
            found = (_matrix(batch.column(place)) - near - rest) @ turn if batch.num_rows else np.zeros((0, turn.shape[1]))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], [*batch.schema.names, "whitened"])

    return rows.mapInArrow(run, ", ".join(f"`{c}` {kind}" for c, kind in [*rows.dtypes, ("whitened", "array<double>")]))


def whiten(rows: DataFrame, most: int) -> tuple[DataFrame, Whitening]:
    """``rows(…, vector)`` with the array ``whitened``, and the whitening, fitted on each distinct vector once.

    ``vector`` holds longs or doubles. Rows without a vector, or whose vector
    has an entry that is null or not finite, are left out, and so are vectors
    shorter than the longest. Repeated rows are kept.
    """
    rows = rows.where(usable(F.col("vector")))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.where(F.size("vector") == longest)
    model = fit(written(rows.select("vector").distinct(), "vectors"), most)
    return with_whitened(rows, model), model
