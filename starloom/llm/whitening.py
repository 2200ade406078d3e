"""Whitening of embeddings: their leading components, each with variance 1.

Vectors are rounded to steps of 1/64 and counted as whole numbers, so that
sums are exact and near copies of a vector weigh as one.  Spark sums up the
centred products of the distinct vectors; the driver takes the leading
eigenvectors of that one matrix, whose size is the vectors' length squared,
and every vector is projected on them where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.eigen import leading_eigenvectors
from starloom.llm.sums import TABLE_ROWS, add_tables, table_rows
from starloom.session import new_work_dir

COMPONENTS = 16
_STEPS, _SHIFT, _LIMIT = 64, 1_000_000, 1 << 40
_ROWS = 20_000  # vectors multiplied at a time
_LENGTHS = 1 << 32  # a table's row number is the vector's length times this, plus the dimension


def usable(vector: str) -> Column:
    """The vector isn't null and all its entries are finite numbers."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))


def whole_numbers(vector: str) -> Column:
    """The vector in steps of 1/64, moved up by 1,000,000; entries beyond 2**40 steps count as these."""
    return F.transform(vector, lambda c: F.greatest(F.lit(-_LIMIT), F.least(F.lit(_LIMIT), F.floor(c.cast("double") * _STEPS))) + _SHIFT)


@dataclass
class Whitening:
    """What is known of the vectors of one length."""

    rows: int
    sums: np.ndarray
    values: np.ndarray | None = None
    vectors: np.ndarray | None = None
    trace: float = 0.0
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The distance from the mean, rounded once."""
        whole, rest = self.sums // self.rows, self.sums % self.rows
        return (x - whole) - rest / self.rows

    def varied(self) -> np.ndarray:
        """Which components have a variance beyond rounding errors."""
        return self.values > max(self.values.max(initial=0), 0) * len(self.sums) * np.finfo(float).eps

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The projections over their standard deviations; NaN for a component without variance."""
        scale = np.where(self.varied(), np.sqrt(np.abs(self.values)), np.nan)
        return self.centred(x) @ self.vectors / scale

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (rows * x - sums)**2; None where it is beyond 64 bits."""
        if self.rows * int(np.abs(x).max(initial=0)) < 1 << 62:
            apart = self.rows * x - self.sums
            if int(np.abs(apart).max(initial=0)) ** 2 * max(1, len(self.sums)) < 1 << 63:
                return (apart * apart).sum(axis=1).tolist()
        exact = [sum((self.rows * int(v) - int(s)) ** 2 for v, s in zip(row, self.sums)) for row in x]
        return [e if e < 1 << 63 else None for e in exact]


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrices of the vectors of each length, some at a time."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values, starts = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for i in range(0, len(rows), _ROWS):
            yield rows[i:i + _ROWS], values[starts[rows[i:i + _ROWS]][:, None] + np.arange(size)]


def _gather(measure):
    """A task's tables of sums: ``measure`` gives the matrix to add for vectors of one length."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                held[x.shape[1]] = held.get(x.shape[1], 0) + measure(x)
        for size, table in held.items():
            for i, row in enumerate(table):
                yield table_rows([size * _LENGTHS + i], [row])
    return gather


def _products(fit: DataFrame, size: int, width: int, values) -> np.ndarray:
    """The sum of the products of ``values`` of all vectors of one length."""
    def measure(x: np.ndarray) -> np.ndarray:
        y = values(x)
        return y.T @ y

    rows = add_tables(fit.where(F.size("x") == size).mapInArrow(_gather(measure), TABLE_ROWS), width)
    return np.array([rows[size * _LENGTHS + i] for i in range(width)])


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> dict[int, Whitening]:
    """The leading components of the distinct vectors, by their length.

    Unusable and empty vectors are left out.  Vectors of different lengths
    have components of their own.
    """
    path = new_work_dir(df.sparkSession, "whitening")
    df.where(usable(vector) & (F.size(vector) > 0)).select(whole_numbers(vector).alias("x")).distinct().write.parquet(path)
    fit, models = df.sparkSession.read.parquet(path), {}
    for size, rows in sorted(tuple(r) for r in fit.groupBy(F.size("x")).count().collect()):
        sums = add_tables(fit.where(F.size("x") == size).mapInArrow(_gather(lambda x: x.sum(axis=0)[None]), TABLE_ROWS), size, np.int64)
        model = models[size] = Whitening(rows, sums[size * _LENGTHS])
        covariance = _products(fit, size, size, model.centred) / rows
        model.trace = float(np.trace(covariance))
        model.values, model.vectors = leading_eigenvectors(covariance, components)
        varied = model.varied()
        if varied.any():
            # Measured on the whitened vectors themselves.
            found = _products(fit, size, int(varied.sum()), lambda x: model.whitened(x)[:, varied]) / rows
            model.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return models


_WHITENED = ("struct<n: bigint, deviation: bigint, identity_error: double, "
             "components: array<struct<component: int, whitened: double, explained: double>>>")


def whiten(df: DataFrame, models: dict[int, Whitening], vector: str = "embedding", whitened: str = "whitening") -> DataFrame:
    """Rows with usable vectors, with ``whitened`` added: n, deviation, identity_error and the components.

    A component without variance has a null value.  An empty vector, or one
    of a length that wasn't fitted, has no components and a null n.  A column
    already named ``whitened`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(models)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n", pa.int64()), ("deviation", pa.int64()), ("identity_error", pa.float64()), ("components", pa.list_(
            pa.struct([("component", pa.int32()), ("whitened", pa.float64()), ("explained", pa.float64())])))])
        for vectors in batches:
            out: list = [{"components": []}] * len(vectors)
            for rows, x in _by_length(vectors):
                model = shared.value.get(x.shape[1])
                if model is None:
                    continue
                explained = [v / model.trace if model.trace else None for v in model.values.tolist()]
                for row, deviation, values in zip(rows, model.deviation(x), model.whitened(x).tolist()):
                    out[row] = {"n": model.rows, "deviation": deviation, "identity_error": model.identity_error, "components": [
                        {"component": i + 1, "whitened": None if v != v else v, "explained": e} for i, (v, e) in enumerate(zip(values, explained))]}
            yield pa.array(out, kind)

    kept = df.where(usable(vector))
    return kept.withColumn(whitened, F.arrow_udf(project, _WHITENED)(whole_numbers(vector)))


def embedding_components(spark, source_dir: str) -> DataFrame:
    """Each embedding's leading whitened components, one a row."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(embeddings, fit_whitening(embeddings)).select("vec_id", "whitening.*").select(
        "vec_id", F.inline("components"), "n", "deviation", "identity_error")
