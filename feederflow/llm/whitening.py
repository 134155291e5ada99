"""Whitening of embeddings over their distinct vectors.

Equal vectors are grouped first. The covariance is fitted to the groups, each with its number of
rows or with one as its weight, every distinct vector is whitened once, and the result is joined back
to the rows. A vector shared by many rows is joined by broadcast, so no task gets them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederflow.llm.common import stored

#: Whole numbers that one unit of an embedding is cut into.
STEPS = 256
#: A vector is common if at least one row in so many has it; there can't be more common vectors than that.
COMMON = 1000
#: Vectors of a batch that are multiplied together.
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """The fit: weight and weighted sums of the vectors, and the components, the strongest first."""

    weight: int
    sums: list[int]
    eigenvalues: np.ndarray
    axes: np.ndarray  # a column for each component
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.weight for s in self.sums])

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Projections on the components in units of their deviation; 0 where there is none."""
        spread = np.sqrt(self.eigenvalues)
        return (vectors - self.mean) @ self.axes / np.where(spread > 0, spread, np.inf)

    def deviation(self, vectors: np.ndarray) -> list[int]:
        """The squared distance of each vector from the mean, times the squared weight, exactly."""
        reach = self.weight * float(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = np.int64 if reach ** 2 * max(1, vectors.shape[1]) < 2**62 else object
        away = vectors.astype(exact) * self.weight - np.array(self.sums, exact)
        return (away * away).sum(1).tolist()


def whole_steps(name: str = "embedding") -> Column:
    """The vector in whole steps, rounded down."""
    return F.transform(F.col(name), lambda c: F.floor(c.cast("double") * STEPS).cast("long"))


def usable(name: str = "embedding") -> Column:
    """The vector is there, and all of its entries are finite numbers."""
    limit = F.lit(math.inf)
    return F.col(name).isNotNull() & F.forall(name, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < limit), F.lit(False)))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors as the rows of matrices, and their weights. Shorter vectors go on with zeros."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            lists = part.column("x")
            long = lists.value_lengths().to_numpy(zero_copy_only=False)
            out = np.zeros((len(part), size), np.int64)
            out[np.arange(size) < long[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            yield out, part.column("weight").to_numpy()


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fits the ``components`` strongest directions to ``distinct`` (x, weight); nothing fits no rows.

    The sums are exact whole numbers. The covariance is that of the centred vectors: each task
    multiplies its own, and Spark adds up their entries, so only one small matrix gets to the driver.
    """
    size, weight = distinct.agg(F.max(F.size("x")), F.sum("weight")).first()
    if not weight:
        return None

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for vectors, weights in _matrices(batches, size):
            total += (vectors * weights[:, None]).sum(0)
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "s": pa.array([str(t) for t in total], pa.string())})

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((size, size))
        for vectors, weights in _matrices(batches, size):
            centred = vectors - mean
            out += (centred * weights[:, None]).T @ centred
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": out[i, j]})

    found = distinct.mapInArrow(summed, "i int, s string").groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    sums = [int(r["s"]) for r in sorted(found, key=lambda r: r["i"])]
    mean = np.array([s / weight for s in sums])
    covariance = np.zeros((size, size))
    for i, j, v in distinct.mapInArrow(multiplied, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        covariance[i, j] = covariance[j, i] = v / weight
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    variance = float(np.trace(covariance))
    # What is left of a direction without variance is rounding.
    values = np.where(values > variance * size * np.finfo(float).eps, values, 0.0)
    # Either sign would do; the largest entry is made positive so that reruns agree.
    largest = axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])] if size else np.ones(0)
    return Whitening(int(weight), sums, values, axes * np.sign(largest), variance)


def whiten_embeddings(vectors: DataFrame, components: int = 4, by_count: bool = False) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) and each of the strongest ``components``:
    ``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries count in whole steps of 1 / ``STEPS``. Equal vectors are fitted as one, with weight 1 or, if
    ``by_count``, with the number of their rows; ``n`` is the sum of the weights. ``deviation`` is the exact
    squared distance from the mean, times n squared, ``explained`` the component's part of the variance,
    and ``identity_error`` how far the covariance of the whitened vectors is from the identity at most.

    Rows without a vector, or with a missing or infinite entry, are left out; an empty table gives an
    empty result. A vector shorter than others goes on with zeros. There are no more components than
    entries. One without variance, as where all vectors are equal, has 0 in ``whitened`` and ``explained``
    and doesn't count in ``identity_error``. Repeated rows each have their result. Other columns are ignored.
    """
    rows = vectors.where(usable()).select("vec_id", whole_steps().alias("x"))
    counted = rows.groupBy("x").agg(F.count("*").alias("copies"))
    distinct = stored(counted.select("x", "copies", (F.col("copies") if by_count else F.lit(1).cast("long")).alias("weight")), "vectors")
    fit = fit_whitening(distinct, components)
    schema = "x array<long>, copies long, weight long, deviation long, whitened array<double>"
    if fit is None:
        done = vectors.sparkSession.createDataFrame([], schema)
    else:
        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(fit.deviation(v), fit.whiten(v)) for v, _ in _matrices(iter([batch]), len(fit.sums))]
                far, white = [d for f, _ in found for d in f], np.concatenate([w for _, w in found] or [np.zeros((0, 0))])
                ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("x", "copies", "weight")), pa.array(far, pa.int64()),
                                                  pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                                                 names=["x", "copies", "weight", "deviation", "whitened"])

        done = stored(distinct.mapInArrow(whiten, schema), "whitened")
    error = identity_error(done, fit) if fit else 0.0
    explained = [float(e / fit.variance) if e else 0.0 for e in fit.eigenvalues] if fit else []

    total = done.agg(F.sum("copies")).first()[0] or 0
    common = F.col("copies") * COMMON >= total
    parts = done.select("x", "deviation", "whitened", common.alias("common"))
    often = parts.where("common").drop("common")
    met = rows.join(F.broadcast(often), "x", "left")
    rest = met.where("whitened is null").select("vec_id", "x").join(parts.where("not common").drop("common"), "x")
    both = met.where("whitened is not null").unionByName(rest)
    each = both.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return each.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.weight if fit else 0).cast("long").alias("n"), "deviation",
                       "whitened", F.element_at(F.array(*map(F.lit, explained or [0.0])), F.col("i") + 1).alias("explained"),
                       F.lit(error).alias("identity_error"))


def identity_error(done: DataFrame, fit: Whitening) -> float:
    """The largest entry of the covariance of the whitened vectors less the identity, measured on all of them."""
    real = [i for i, e in enumerate(fit.eigenvalues) if e > 0]
    if not real:
        return 0.0
    w = [F.col("whitened")[i] for i in range(len(fit.eigenvalues))]
    weight, total = F.col("weight"), F.lit(float(fit.weight))
    means = done.agg(*(F.sum(w[i] * weight) / total for i in real)).first()
    centred = {i: w[i] - F.lit(m) for i, m in zip(real, means)}
    pairs = [(i, j) for i in real for j in real if i <= j]
    found = done.agg(*(F.sum(centred[i] * centred[j] * weight) / total for i, j in pairs)).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))
