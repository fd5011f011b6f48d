"""Whitening of embeddings: leading principal components of their covariance, scaled to unit variance.

Entries are read as whole multiples of 1/256, so sums and products over the rows are whole numbers and do not
depend on the order in which tasks add them. The covariance is that of the distinct vectors: copies, however
many, weigh as one. Spark sums it up from one small matrix for each task; the eigenvectors of that matrix,
whose size is the square of the vectors' length, are found on the driver and sent back to project all rows.

Left out are vectors that are null or empty, that hold a null, infinite or NaN entry, or that have fewer entries
than the longest. Components along which the vectors do not vary have no scale and are not returned, so a table
whose vectors are all equal, or an empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import store
from panelcast.session import table_path

STEPS = 256  # whole steps to a unit
FLAT = 1e-12  # a variance of less than this part of the total is rounding


# ---------------------------------------------------------------- eigenvectors of a symmetric matrix

def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: diagonal, off-diagonal and the unit vectors of the reflections in order."""
    a, n, mirrors = a.astype(float).copy(), len(a), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= v * (v @ p)
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative pivots of the matrix shifted by it (Sturm)."""
    tiny = np.finfo(float).tiny * 1e16
    q = diagonal[0] - x
    below = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        q = d - x - e * e / np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each halved down to neighbouring numbers."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, np.nextafter((diagonal + reach).max(), np.inf))
    rank = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = b by elimination with row exchanges. Pivots are kept off zero."""
    n = len(diagonal)
    main, up, up2, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), b.copy()
    for i in range(n - 1):
        lower, here = off[i], main[i]
        if abs(lower) > abs(here):
            main[i], main[i + 1], up[i], up2[i], up[i + 1] = lower, up[i], main[i + 1], up[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
            lower = here
        main[i] = main[i] if abs(main[i]) > least else least
        part = lower / main[i]
        main[i + 1] -= part * up[i]
        up[i + 1] -= part * up2[i]
        x[i + 1] -= part * x[i]
    main[-1] = main[-1] if abs(main[-1]) > least else least
    x[-1] /= main[-1]
    for i in range(n - 2, -1, -1):
        x[i] = (x[i] - up[i] * x[i + 1] - (up2[i] * x[i + 2] if i + 2 < n else 0.0)) / main[i]
    return x


def leading_eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Inverse iteration gives the vectors. Those of a cluster of close values are kept at right angles to each
    other in each step; the first entry other than zero is positive.
    """
    diagonal, off, mirrors = tridiagonal(a)
    values = largest_values(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    start = np.random.default_rng(0).normal(size=(k, len(a)))
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        x, near = start[i], [v for v, other in zip(vectors, values) if other - value < 1e-3 * norm]
        for _ in range(5):
            x = _solve_shifted(diagonal, off, value, x / np.linalg.norm(x), norm * np.finfo(float).eps)
            for v in near * 2:
                x = x - v * (v @ x)
        vectors.append(x / np.linalg.norm(x))
    out = np.array(vectors).reshape(k, len(a)).T
    for j, v in reversed(list(enumerate(mirrors))):
        out[j + 1:] -= 2 * np.outer(v, v @ out[j + 1:])
    lead = out[(np.abs(out) > 1e-9).argmax(0), np.arange(k)]
    return values, out * np.where(lead < 0, -1.0, 1.0)


# ---------------------------------------------------------------- sums over all rows

def whole_vectors(df: DataFrame, vector: str, *keep: str) -> DataFrame:
    """``keep`` and the vector in whole steps as ``x``, for the rows whose vector is complete."""
    sound = lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))
    rows = df.select(*keep, F.col(vector).cast("array<double>").alias("x")).where(F.forall("x", sound) & (F.size("x") > 0))
    length = rows.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    return rows.where(F.size("x") == length).withColumn("x", F.transform("x", lambda e: F.floor(e * STEPS)))


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def _task_sums(df: DataFrame, terms) -> dict[int, np.ndarray]:
    """Sum of ``terms(x)``, a matrix with any number of rows, over all batches; by row of the matrix."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + terms(_matrix(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "row": list(total)})

    parts = df.mapInArrow(partial, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    sums = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("row"))
    return {r.i: np.array([c.v for c in r.row]) for r in sums.collect()}


@dataclass(frozen=True)
class Whitening:
    """What a projection needs. The mean is ``centre + rest / n``, in whole steps."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    trace: float
    values: np.ndarray
    axes: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest / self.n) @ self.axes / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Squared distance from the mean, times n * n: exact, and null where it needs more than 63 bits."""
        y = self.n * (x - self.centre) - self.rest
        exact, rough = np.sum(y * y, axis=1), np.sum(np.square(y.astype(float)), axis=1)
        return pa.array(exact, pa.int64(), mask=rough >= 2.0 ** 63)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the leading components of ``x`` over its distinct vectors; None if there are none."""
    fit = store(vectors.select("x").distinct(), "whitening")
    entries = fit.select(F.posexplode("x").alias("i", "e")).groupBy("i").agg(F.sum("e").alias("s"), F.count("e").alias("n")).orderBy("i").collect()
    if not entries:
        return None
    n, sums = entries[0].n, [r.s for r in entries]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], np.int64)

    def products(x):
        y = (x - centre).astype(float)
        return y.T @ y

    total = _task_sums(fit, products)
    covariance = np.array([total[i] for i in range(len(centre))]) / n - np.outer(rest / n, rest / n)
    trace = float(np.trace(covariance))
    values, axes = leading_eigenvectors(covariance, min(components, len(centre)))
    real = values > FLAT * trace
    if trace <= 0 or not real.any():
        return None
    found = Whitening(n, centre, rest, trace, values[real], axes[:, real])

    def whitened_products(x):
        z = found.project(x)
        return np.vstack([z.T @ z, z.sum(0)])

    total = _task_sums(fit, whitened_products)
    k = int(real.sum())
    mean = total[k] / n
    error = np.abs(np.array([total[i] for i in range(k)]) / n - np.outer(mean, mean) - np.eye(k)).max()
    return Whitening(n, centre, rest, trace, values[real], axes[:, real], float(error))


def whiten(df: DataFrame, key: str, vector: str, components: int = 4) -> DataFrame:
    """One row per complete vector and component: ``key``, ``component`` (from 1), ``n`` distinct vectors,
    ``deviation`` of the vector from their mean, ``whitened`` value, share of variance ``explained``, and the
    ``identity_error`` of the whitened covariance.
    """
    vectors = whole_vectors(df, vector, key)
    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, components)
    if model is None:
        return df.sparkSession.createDataFrame([], schema)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = len(m.values)
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            x = _matrix(batch)
            each = np.repeat(np.arange(size), k)
            part = np.tile(np.arange(k, dtype=np.int32), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(each)), pa.array(part + 1), pa.array(np.full(size * k, m.n)),
                 m.deviation(x).take(pa.array(each)), pa.array(m.project(x).ravel()),
                 pa.array((m.values / m.trace)[part]), pa.array(np.full(size * k, m.identity_error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten(spark.read.parquet(table_path(root, "embeddings")), "vec_id", "embedding", 4)
