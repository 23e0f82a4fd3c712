"""Whitening of embeddings by an incremental eigendecomposition.

Each task keeps the eigenvalues and eigenvectors of the scatter of the vectors
it has seen and changes them by rank-one updates. An update solves the secular
equation, after setting aside the directions that it leaves alone. The spectra
of the tasks are merged in the same way, a few at a time. A last pass over all
vectors measures their covariance in the basis found and turns the basis into
eigenvectors to double precision.

Vectors are integers in fixed point, so that sums over any number of rows are
exact, and each one is centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from hotgrid.jobs import run_dir
from hotgrid.sources.tables import table_path

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
_EPS = np.finfo(float).eps
_BLOCK = 4096
_MERGED_AT_ONCE = 32
_LEAST_SHARE = 1e-11  # of the variance; less is not told from rounding
_SPECTRUM = "part int, n bigint, sums array<bigint>, values array<double>, vectors array<double>"
_SPECTRUM_ARROW = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
                             ("values", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))])


def fixed_point(vector: str, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """``floor(scale * c) + shift`` of every entry; null for a vector with a null, non-finite or huge entry."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**40, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift))


def _deflate(values: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Which directions an update changes; equal eigenvalues are turned so that one of them takes it all."""
    size = max(float(np.abs(values).max()), float(weights @ weights))
    tolerance = 8 * _EPS * size
    last = 0
    for i in range(1, len(values)):
        if values[i] - values[last] <= tolerance and weights[last]:
            length = np.hypot(weights[last], weights[i])
            c, s = weights[i] / length, weights[last] / length
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            weights[last], weights[i] = 0.0, length
        last = i
    return np.abs(weights) * np.sqrt(weights @ weights) > tolerance


def _secular_roots(poles: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Root ``i`` minus pole ``j`` for the roots of ``1 + sum(squares / (poles - x))``, one above each pole.

    Each root is found by halving, measured from the nearer pole, so that small distances keep their digits.
    """
    upper = np.append(poles[1:], poles[-1] + squares.sum())
    width = upper - poles
    from_pole = poles[None, :] - poles[:, None]
    nearer_upper = 1 + (squares / (from_pole - width[:, None] / 2)).sum(axis=1) < 0
    nearer_upper[-1] = False
    distance = poles[None, :] - np.where(nearer_upper, upper, poles)[:, None]
    low = np.where(nearer_upper, -width / 2, 0.0)
    high = np.where(nearer_upper, 0.0, np.append(width[:-1] / 2, width[-1]))
    for _ in range(120):
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        with np.errstate(divide="ignore"):
            above = 1 + (squares / (distance - middle[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return np.where(nearer_upper, low, high)[:, None] - distance


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after ``added`` times its transpose joins the matrix."""
    vectors, weights = vectors.copy(), vectors.T @ added
    if not weights.any():
        return values, vectors
    changed = _deflate(values, weights, vectors)
    if changed.any():
        poles = values[changed]
        gaps = _secular_roots(poles, weights[changed] ** 2)
        # Weights for which the roots found are exact keep the new vectors orthogonal.
        i = np.arange(len(poles))
        between = np.where(i[:-1, None] < i, poles[:-1, None], poles[1:, None]) - poles
        exact = np.sqrt(gaps[-1] * np.prod(gaps[:-1] / between, axis=0))
        turned = np.copysign(exact, weights[changed])[:, None] / gaps.T
        values = values.copy()
        values[changed] = poles + np.diagonal(gaps)
        vectors[:, changed] = vectors[:, changed] @ (turned / np.linalg.norm(turned, axis=0))
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Eigenvalues and eigenvectors of the scatter around their mean of ``n`` vectors, with their exact sums."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def _join(self, n: int, sums: np.ndarray, updates: np.ndarray) -> None:
        """Take in ``n`` vectors whose scatter around their own mean is that of the rows of ``updates``."""
        if self.n:
            # The means are the same number of steps from SHIFT as the vectors are, so their difference keeps its digits.
            apart = (sums - n * SHIFT) / n - (self.sums - self.n * SHIFT) / self.n
            updates = np.vstack([updates, apart * np.sqrt(self.n * (n / (self.n + n)))])
        for added in updates:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, added)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Take in a block of vectors, first turned into no more vectors than they have entries."""
        sums = rows.sum(axis=0)
        self._join(len(rows), sums, np.linalg.qr((rows * len(rows) - sums) / len(rows), mode="r"))

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        self._join(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T[other.values > 0])

    def row(self, part: int) -> tuple:
        return part, self.n, self.sums.tolist(), self.values.tolist(), self.vectors.ravel().tolist()


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _spectra(vectors: DataFrame, size: int) -> DataFrame:
    """One spectrum for each task that has vectors."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            rows = _matrix(batch["x"], size)
            for start in range(0, len(rows), _BLOCK):
                found.add(rows[start:start + _BLOCK])
        rows = [found.row(TaskContext.get().partitionId())] if found.n else []
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["part", "n", "sums", "values", "vectors"]), _SPECTRUM_ARROW)

    return vectors.select("x").mapInArrow(gather, _SPECTRUM)


def _merged(spectra: DataFrame, size: int) -> Spectrum:
    """The spectrum of all vectors: neighbours are merged, a bounded number in a task, until one is left."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        total = Spectrum.empty(size)
        for row in rows.sort_values("part").itertuples():
            total.merge(Spectrum(row.n, row.sums, row.values, row.vectors.reshape(size, size)))
        return pd.DataFrame([total.row(int(rows["part"].min()) // _MERGED_AT_ONCE)], columns=rows.columns)

    parts = spectra.agg(F.max("part")).first()[0]
    while parts:
        group = F.floor(F.col("part") / _MERGED_AT_ONCE)
        spectra = spectra.groupBy(group).applyInPandas(merge, _SPECTRUM).checkpoint()
        parts //= _MERGED_AT_ONCE
    row = spectra.first()
    return Spectrum(row.n, np.array(row.sums), np.array(row["values"]), np.array(row.vectors).reshape(size, size))


def _covariance(vectors: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Covariance of the centred vectors after ``project``, summed by Spark from one matrix per task."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            found = project(_matrix(batch["x"], size))
            total = total + found.T @ found
        entries = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(entries))), pa.array(entries)], ["entry", "value"])

    sums = (vectors.select("x").mapInArrow(multiply, "entry bigint, value double").groupBy("entry")
            .agg(F.sum("value").alias("value")).orderBy("entry").toPandas()["value"].to_numpy())  # a row per entry of the matrix
    return sums.reshape(int(np.sqrt(len(sums))), -1) / n


@dataclass
class Whitening:
    """Directions of the largest variance, with what it takes to whiten a vector."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column for each component, by falling variance
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` minus the mean; the numerator is exact."""
        return ((rows - SHIFT) * self.n - (self.sums - self.n * SHIFT)) / self.n

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the column ``x`` of all rows, fixed-point vectors of ``size`` entries; None without rows.

    Directions without variance of their own are left out, so there can be
    fewer than ``components``, and none where all vectors are equal.
    """
    spectra = _spectra(vectors, size).checkpoint()
    if spectra.isEmpty():
        return None
    found = _merged(spectra, size)
    basis = np.linalg.qr(found.vectors)[0]
    fit = Whitening(found.n, found.sums, basis, np.ones(size), 0.0)
    covariance = _covariance(vectors, size, fit, found.n)
    variances, turned = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    kept = [i for i in range(size - 1, -1, -1) if variances[i] > _LEAST_SHARE * total][:components]
    return Whitening(found.n, found.sums, basis @ turned[:, kept], variances[kept], total)


def whiten(embeddings: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector, one row for each.

    Returns ``(key, component, n, deviation, whitened, explained,
    identity_error)``. ``n`` counts the vectors, ``deviation`` is the sum of
    ``(n * x - sum of x) ** 2`` over the entries, null where it does not fit a
    long, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of all whitened vectors, measured
    once more, is from the identity. The vectors are written to ``folder`` in
    fixed point. Dropped are vectors that are null or empty, hold a null,
    non-finite or huge entry, or are not as long as most. Rows with equal or
    null keys are kept apart; other columns are dropped.
    """
    spark = embeddings.sparkSession
    embeddings.select(F.col(key).alias("id"), fixed_point(vector).alias("x")).where(F.size("x") > 0).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = StructType([
        StructField(key, vectors.schema["id"].dataType), StructField("component", IntegerType()), StructField("n", LongType()),
        StructField("deviation", LongType()), StructField("whitened", DoubleType()), StructField("explained", DoubleType()),
        StructField("identity_error", DoubleType())])
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["size"]
    vectors = vectors.where(F.size("x") == size)
    fit = fit_whitening(vectors, size, components)
    count = len(fit.variances)
    if not count:
        return spark.createDataFrame([], schema)
    error = float(np.abs(_covariance(vectors, size, fit, fit.n) - np.eye(count)).max())
    explained = fit.variances / fit.total_variance

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["x"], size)
            steps = (rows - SHIFT) * fit.n - (fit.sums - fit.n * SHIFT)
            fits = (steps.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((steps * steps).sum(axis=1), mask=~fits)
            row = np.repeat(np.arange(len(rows)), count)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(row), fit.n)), deviation.take(pa.array(row)), pa.array(fit(rows).ravel()),
                 pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(row), error))], schema.names)

    return vectors.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of all embeddings."""
    return whiten(spark.read.parquet(table_path(tables_dir, "embeddings")), run_dir(spark, "whitening"))
