"""Whiten embeddings: uncorrelated directions of unit variance, from exact sums.

The covariance of two dimensions follows from variances alone: that of their
sum less those of each.  So tasks only add up squares, of every dimension and
of every sum of two dimensions.  Entries are turned into whole numbers and
centred first; all sums are exact, and the result doesn't depend on how rows
are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table, with_workers

STEPS = 64  # whole-number steps in one unit of an entry
SHIFT = 1_000_000
COMPONENTS = 32


def whole_numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and the entries of those as whole numbers."""
    vectors = batch.column("vector")
    usable = pc.fill_null(pc.greater(pc.list_value_length(vectors), 0), False)
    vectors, usable = vectors.filter(usable), usable.to_numpy(zero_copy_only=False).copy()
    sizes = np.unique(vectors.value_lengths().to_numpy())
    if len(sizes) > 1:
        raise ValueError(f"vectors have different numbers of entries: {sizes.tolist()}")
    if not len(sizes):
        return np.zeros(len(batch), bool), np.zeros((0, 0), np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    finite = np.isfinite(entries).all(axis=1)
    usable[usable] = finite
    scaled = np.floor(STEPS * entries[finite])
    if len(scaled) and np.abs(scaled).max() >= 1 << 62:
        raise ValueError("an entry is too large for a whole number of 64 bits")
    return usable, scaled.astype(np.int64) + SHIFT


def _sums(vectors: DataFrame, add: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sum over all rows of what ``add`` returns for a batch of them: one number for each place.

    Every task returns one row for each place; their number depends on the dimensions alone.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = whole_numbers(batch)[1]
            if len(rows):
                added = add(rows).astype(object)
                if total is not None and len(added) != len(total):
                    raise ValueError("vectors have different numbers of entries")
                total = added if total is None else total + added
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(
                [Decimal(int(t)) for t in total], pa.decimal128(38, 0))], ["place", "total"])

    summed = (with_workers(vectors).mapInArrow(compute, "place int, total decimal(38,0)")
              .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place"))
    return [int(row.total) for row in summed.collect()]


def _exact(rows: np.ndarray, largest: int) -> np.ndarray:
    """The rows in a type in which sums of so large numbers stay exact."""
    return rows.astype(float if largest < 1 << 53 else object)


def _squares(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of every centred dimension, then of every sum of two dimensions."""
    rows = rows - centre
    rows = _exact(rows, 4 * int(np.abs(rows).max()) ** 2 * len(rows))
    sums = [(rows * rows).sum(axis=0)]
    for i in range(rows.shape[1] - 1):
        both = rows[:, i + 1:] + rows[:, i:i + 1]
        sums.append((both * both).sum(axis=0))
    return np.concatenate(sums)


@dataclass
class Whitening:
    """How to whiten: number of rows, sums by dimension, and components as columns with their variances."""

    n: int
    sums: list[int]
    centre: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
        """From all usable rows of the column ``vector``; None if there are none."""
        found = _sums(vectors, lambda rows: np.append(len(rows), rows.sum(axis=0)))
        if not found:
            return None
        n, *sums = found
        centre = np.array([round(s / n) for s in sums])
        squares = _sums(vectors, lambda rows: _squares(rows, centre))
        size = len(sums)
        left = [s - n * int(c) for s, c in zip(sums, centre)]  # what centring by whole numbers leaves
        variance = [n * q - r * r for q, r in zip(squares, left)]  # times n squared, like all below
        covariance = np.diag([v / n ** 2 for v in variance])
        pairs = ((i, j) for i in range(size) for j in range(i + 1, size))
        for (i, j), q in zip(pairs, squares[size:]):
            of_sum = n * q - (left[i] + left[j]) ** 2
            covariance[i, j] = covariance[j, i] = (of_sum - variance[i] - variance[j]) / (2 * n ** 2)
        values, directions = np.linalg.eigh(covariance)
        values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
        trace = np.trace(covariance)
        return cls(n, sums, centre, directions, values, np.maximum(values, 0) / trace if trace else np.zeros(len(values)))

    @property
    def scale(self) -> np.ndarray:
        """What gives each component unit variance; zero for components without variance."""
        real = self.variances > len(self.sums) * np.finfo(float).eps * max(self.variances[0], 0)
        return np.where(real, 1 / np.sqrt(np.where(real, self.variances, 1)), 0)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows, from rows of whole numbers."""
        means = np.array([(s - self.n * int(c)) / self.n for s, c in zip(self.sums, self.centre)])
        return (rows - self.centre - means) @ self.components * self.scale

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Squared distance of each row from the mean, times the squared number of rows; exact."""
        left = np.array([s - self.n * int(c) for s, c in zip(self.sums, self.centre)], object)
        rows = rows - self.centre
        largest = self.n * int(np.abs(rows).max(initial=0)) + int(max(map(abs, left)))
        kind = np.int64 if len(left) * largest ** 2 < 1 << 63 else object
        return ((self.n * rows.astype(kind) - left.astype(kind)) ** 2).sum(axis=1)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of all whitened rows and the identity matrix.

    Components without variance are left out.
    """
    size = len(whitening.variances)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = whole_numbers(batch)[1]
            if len(rows):
                white = whitening.apply(rows)
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())],
                                         ["place", "total"])

    summed = (with_workers(vectors).mapInArrow(compute, "place int, total double")
              .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place"))
    covariance = np.array([row.total for row in summed.collect()]).reshape(size, size) / whitening.n
    return float(np.abs(covariance - np.diag(whitening.scale > 0)).max())


def whiten(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the strongest components of all vectors, scaled to unit variance.

    Returns per usable row ``vec_id``, ``n`` (rows used), ``deviation`` (squared
    distance from the mean in whole-number steps, times ``n`` squared, exact),
    ``whitened`` and ``explained`` (for each component the value and its share
    of all variance) and ``identity_error``.  Rows whose vector is NULL or
    empty or holds a NULL or non-finite entry are left out, repeated rows count
    each time, and a table without usable rows gives none.  A component without
    any variance has zeros.  All vectors must have the same number of entries.
    """
    id_type = embeddings.schema[vec_id].dataType.simpleString()
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    whitening = Whitening.fit(rows.select("vector"), components)
    schema = f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>"

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if whitening else ():
            usable, found = whole_numbers(batch)
            if len(found):
                white = whitening.apply(found)
                ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").filter(pa.array(usable)),
                     pa.array([Decimal(d) for d in whitening.deviations(found).tolist()], pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])

    error = identity_error(rows.select("vector"), whitening) if whitening else 0.0
    explained = whitening.explained.tolist() if whitening else []
    return with_workers(rows).mapInArrow(compute, schema).select(
        "vec_id", F.lit(whitening.n if whitening else 0).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def run_whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All usable embeddings whitened: one row per vector and component, from 1 for the strongest.

    A deviation beyond 64 bits is NULL.
    """
    white = whiten(read_table(spark, root, "embeddings"))
    return (white.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error",
                         F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "found.whitened",
                    "found.explained", "identity_error"))
