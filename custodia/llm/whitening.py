"""Embedding whitening: the leading directions of all vectors, made uncorrelated and of variance one.

Entries are first put on a grid of whole numbers, so that sums over any number of rows are exact. Two passes over
all vectors gather their mean and covariance; the eigenvectors come from `spectrum.leading`. Only sums leave a
task: at most one number for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import words
from custodia.llm.spectrum import leading

# Entries beyond this many steps of the grid leave no room for exact sums.
_FARTHEST = 1 << 31


class Whitening(NamedTuple):
    """What all vectors have in common: their number, exact sums per dimension, and the leading directions."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vectors: DataFrame, vec_id: str, embedding: str, steps: int) -> DataFrame:
    """(id, vector) of the rows whose vector can be whitened.

    Left out are vectors that are null or empty, hold a null, non-finite or huge entry, or have another length than
    most (of equally frequent lengths, the smaller one counts).
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    small = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < _FARTHEST / steps)
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", small))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def on_grid(column: pa.Array, steps: int, offset: int) -> np.ndarray:
    """Rows of whole numbers: every entry in steps of 1 / `steps`, rounded down, plus `offset`."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(values * steps).astype(np.int64) + offset


def _products(rows: DataFrame, turned: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of the products of each two columns of `turned`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in words.smaller(batches):
            x = turned(batch.column(0))
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": np.arange(size), "values": list(total)})

    parts = rows.select("vector").mapInArrow(run, "i long, values array<double>")
    cells = parts.select("i", F.posexplode("values").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("v"))
    found, out = cells.toArrow(), np.zeros((size, size))
    out[found["i"].to_numpy(), found["j"].to_numpy()] = found["v"].to_numpy()
    return out


def _centred(model: Whitening, x: np.ndarray) -> np.ndarray:
    """The rows less the mean, which is taken apart into a whole number and a rest so that no digit is lost."""
    whole = np.array([s // model.n for s in model.sums])
    rest = np.array([s % model.n / model.n for s in model.sums])
    return (x - whole) - rest


def fit(rows: DataFrame, count: int, steps: int, offset: int) -> Whitening:
    """Mean, covariance and `count` leading directions of all rows (id, vector) of one length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in words.smaller(batches):
            n, total = n + batch.num_rows, total + on_grid(batch.column(0), steps, offset).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"i": np.arange(-1, len(total)), "total": [n, *total.tolist()]})

    parts = rows.select("vector").mapInArrow(add, "i long, total long")
    sums = [int(r.s) for r in parts.groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()]
    if not sums:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    model = Whitening(sums[0], sums[1:], np.zeros((0, len(sums) - 1)), np.zeros(0), 0.0)
    covariance = _products(rows, lambda c: _centred(model, on_grid(c, steps, offset)), len(model.sums)) / model.n
    variances, components = leading(covariance, count)
    return model._replace(components=components, variances=variances, total_variance=float(covariance.trace()))


def _whitened(model: Whitening, x: np.ndarray) -> np.ndarray:
    return _centred(model, x) @ model.components.T / np.sqrt(model.variances)


def _deviations(model: Whitening, x: np.ndarray) -> pa.Array:
    """For each row the exact sum of (n * x - sum)² over the dimensions."""
    whole, rest = np.array([s // model.n for s in model.sums]), np.array([s % model.n for s in model.sums])
    near = x - whole
    if float(np.abs(near).max(initial=0) + 1) ** 2 * model.n**2 * x.shape[1] < 2**62:
        return pa.array(((model.n * near - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38))
    exact = ((model.n * near.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
    return pa.array([Decimal(int(v)) if v < 10**38 else None for v in exact], pa.decimal128(38))


def whiten(
    vectors: DataFrame, count: int = 32, vec_id: str = "vec_id", embedding: str = "embedding", steps: int = 64, offset: int = 0
) -> tuple[DataFrame, Whitening]:
    """Whiten every usable vector along the `count` leading directions of all of them.

    Returns (id, deviation, whitened) and what was learned. `deviation` is the exact sum of (n * x - sum)² over the
    dimensions of the vector's whole numbers x, null beyond 38 digits. `usable` says which rows are left out; repeated
    rows count each time. If all vectors are equal, or there are none, no direction is left and `whitened` is empty.
    """
    rows = usable(vectors, vec_id, embedding, steps)
    model = fit(rows, count, steps, offset)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.smaller(batches):
            if batch.num_rows:
                x = on_grid(batch.column("vector"), steps, offset)
                columns = [batch.column("id"), _deviations(model, x), pa.array(list(_whitened(model, x)), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>"), model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of all whitened vectors (id, whitened) differs from the identity."""
    if not len(model.variances):
        return 0.0
    size = len(model.variances)
    matrix = lambda column: column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    found = _products(vectors.select(F.col("whitened").alias("vector")), matrix, size) / model.n
    return float(np.abs(found - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table `embeddings` along its 32 leading directions, one row for each vector and direction."""
    rows, model = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), offset=1_000_000)
    error = identity_error(rows, model)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    each = rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
