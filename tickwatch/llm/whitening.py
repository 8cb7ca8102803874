"""Whiten vectors: project them on their strongest directions, each scaled to unit variance.

The directions are the leading eigenvectors of the covariance, found by
subspace iteration. A product of the covariance with a narrow block of
vectors takes one pass over the data, in which every task multiplies its
centred rows and sends back one small matrix, so the covariance itself is
never formed. Between two projections the block goes through a Chebyshev
polynomial of the covariance, which damps all eigenvalues of the unwanted
interval alike. The iteration ends when the residuals certify the directions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.session import work_dir

#: Rows of one stored matrix block.
BLOCK_ROWS = 2048
#: Products with the covariance between two projections.
DEGREE = 8
#: The iteration ends at residuals of this part of the largest eigenvalue, or when they stop falling.
TOLERANCE = 1e-13
MAX_CYCLES = 60
#: Above so many partial results a second step adds them up before they reach the driver.
DIRECT_PARTS = 256


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned: ``directions`` has one column per component, by falling ``variances``."""

    n: int
    sums: list
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """The part of the total variance that each component holds."""
        return (self.variances / self.total_variance).tolist()

    @property
    def projection(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def usable(vector: str) -> Column:
    """Whether a vector is there, has entries and all of them are finite numbers."""
    def finite(x: Column) -> Column:
        x = x.cast("double")
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows; all have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and sum of each length of vectors; sums of whole numbers are exact, however large."""
    found: dict[int, list] = {}
    for batch in batches:
        column = batch.column(0)
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        for d in np.unique(lengths).tolist():
            rows = _matrix(column.filter(pa.array(lengths == d)))
            if rows.dtype.kind == "f":
                sums = rows.astype(float).sum(axis=0)
            else:  # two halves, so that no sum of a batch can leave 64 bits
                sums = ((rows >> 32).sum(axis=0).astype(object) << 32) + (rows & 0xFFFFFFFF).sum(axis=0).astype(object)
            n, before = found.get(d, (0, 0))
            found[d] = [n + len(rows), before + sums]
    yield pa.RecordBatch.from_pylist([{"d": d, "n": n, "sums": [str(s) for s in sums.tolist()]} for d, (n, sums) in found.items()],
                                     schema=pa.schema({"d": pa.int64(), "n": pa.int64(), "sums": pa.list_(pa.string())}))


def _length_and_sums(vectors: DataFrame) -> tuple[int, int, list]:
    """The commonest vector length (of equal ones the larger), how many vectors have it and their sums."""
    number = int if isinstance(vectors.schema[0].dataType.elementType, T.IntegralType) else float
    kind = "decimal(38,0)" if number is int else "double"
    parts = vectors.mapInArrow(_measure, "d bigint, n bigint, sums array<string>")
    by_entry = (parts.select("d", "n", F.posexplode("sums")).groupBy("d", "pos")
                .agg(F.sum("n").alias("n"), F.sum(F.col("col").cast(kind)).alias("sum")))
    commonest = parts.groupBy("d").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    if commonest is None:
        return 0, 0, []
    sums = by_entry.where(F.col("d") == commonest.d).orderBy("pos").toPandas()["sum"]
    return commonest.d, commonest.n, [number(s) for s in sums]


def _store_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _matrix(batch.column(0)).astype(float)
        blocks = [rows[i:i + BLOCK_ROWS].tobytes() for i in range(0, len(rows), BLOCK_ROWS)]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["rows"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for part in batch.column(0):
            total = total + np.frombuffer(part.as_py())
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])


def _summed(blocks: DataFrame, mean: np.ndarray, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``product(centred rows)`` over all stored blocks, in one pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + product(np.frombuffer(block.as_py()).reshape(-1, len(mean)) - mean)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    parts = blocks.mapInArrow(run, "part binary")
    n = len(blocks.inputFiles())
    if n > DIRECT_PARTS:
        parts = parts.repartition(math.isqrt(n)).mapInArrow(_add, "part binary")
    return np.sum([np.frombuffer(p) for p in parts.toArrow()["part"].to_pylist()], axis=0)


def _chebyshev(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, low: float, high: float,
               top: float) -> np.ndarray:
    """A polynomial of the covariance times ``block``: small between ``low`` and ``high``, about 1 at ``top``.

    ``product`` is the covariance times ``block``. Each step scales the values at ``top`` back, so none overflows.
    """
    centre, half = (low + high) / 2, (high - low) / 2
    first = scale = half / (top - centre)
    before, now = block, (product - centre * block) * scale / half
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (times(now) - centre * now) - scale * following * before
        scale = following
    return now


class _LowerEnd:
    """Estimates the smallest eigenvalue from one more vector in every pass (Lanczos steps)."""

    def __init__(self, start: np.ndarray) -> None:
        self.basis, self.products = [start / np.linalg.norm(start)], []

    def take(self, product: np.ndarray) -> None:
        self.products.append(product)
        rest = product
        for _ in range(2):
            rest = rest - np.array(self.basis).T @ (np.array(self.basis) @ rest)
        size = np.linalg.norm(rest)
        if size <= 1e-10 * np.linalg.norm(product):  # the basis holds all there is to find: start over
            self.basis, self.products = self.basis[:1], []
        else:
            self.basis.append(rest / size)

    @property
    def value(self) -> float:
        """The smallest Ritz value less its residual; 0 before the first step."""
        if not self.products:
            return 0.0
        basis, products = np.array(self.basis[:len(self.products)]).T, np.array(self.products).T
        values, vectors = np.linalg.eigh(basis.T @ products)
        residual = np.linalg.norm(products @ vectors[:, 0] - values[0] * (basis @ vectors[:, 0]))
        return max(0.0, values[0] - residual)


def _leading(times: Callable[[np.ndarray], np.ndarray], d: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their vectors of the matrix that ``times`` multiplies by."""
    rng = np.random.default_rng(0)
    width = min(d, k + max(8, k // 2))  # the vectors beyond k widen the gap to the unwanted eigenvalues
    lower = _LowerEnd(rng.standard_normal(d))

    def multiply(block: np.ndarray) -> np.ndarray:
        out = times(np.c_[block, lower.basis[-1]])
        lower.take(out[:, -1])
        return out[:, :-1]

    block = np.linalg.qr(rng.standard_normal((d, width)))[0]
    best = math.inf
    for _ in range(MAX_CYCLES):
        product = multiply(block)
        projected = block.T @ product
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product[:, :k] - block[:, :k] * values[:k], axis=0).max()
        done = residual <= TOLERANCE * values[0] or width == d or (best < 1e-10 * values[0] and residual > best / 2)
        if done or values[0] <= 0:
            break
        best = min(best, residual)
        low, high = lower.value, values[-1]
        if not low < high * (1 - 1e-9):
            low = 0.0
        block = np.linalg.qr(_chebyshev(multiply, block, product, low, max(high, 1e-12 * values[0]), values[0]))[0]
    return values[:k], block[:, :k]


def fit_whitening(vectors: DataFrame, components: int = 32, vector_col: str = "vector") -> Whitening:
    """Learn the whitening of all usable vectors (see ``usable``).

    Only vectors of the commonest length take part. There are at most
    ``components`` directions, and fewer if the vectors vary in fewer: a
    variance below 10^-11 of the largest counts as none. Without any usable
    vector ``n`` is 0 and there are no directions. Repeated vectors count as
    often as they occur; ties between equal variances keep any basis of their
    common space. ``identity_error`` is measured in a last pass: how far the
    covariance of the whitened vectors is from the identity.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector_col)).select(F.col(vector_col).alias("vector"))
    d, n, sums = _length_and_sums(rows)
    mean = np.array([s / n for s in sums])
    nothing = Whitening(n, sums, mean, np.zeros((d, 0)), np.zeros(0), 0.0, 0.0)
    if not n:
        return nothing
    path = f"{work_dir(spark, 'whitening')}/blocks"
    rows.where(F.size("vector") == d).mapInArrow(_store_blocks, "rows binary").write.parquet(path)
    blocks = spark.read.parquet(path)

    total = float(_summed(blocks, mean, lambda z: np.array([(z * z).sum()]))[0]) / n
    if total == 0:
        return nothing

    def times(block: np.ndarray) -> np.ndarray:
        return _summed(blocks, mean, lambda z: (z.T @ (z @ block)).ravel()).reshape(d, -1) / n

    values, directions = _leading(times, d, min(components, d))
    kept = values > 1e-11 * values[0]
    values, directions = values[kept], directions[:, kept]
    scaled = directions / np.sqrt(values)

    def gram(z: np.ndarray) -> np.ndarray:
        white = z @ scaled
        return (white.T @ white).ravel()

    error = np.abs(_summed(blocks, mean, gram).reshape(len(values), -1) / n - np.eye(len(values))).max()
    return Whitening(n, sums, mean, directions, values, total, float(error))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> DataFrame:
    """The usable rows of ``vectors`` with ``whitened``, an array with one number per component.

    Rows without a usable vector, or with one of another length than the
    model's, are left out. A column named ``whitened`` is replaced.
    """
    kept = [f for f in vectors.schema.fields if f.name.lower() != "whitened"]
    schema = T.StructType([*kept, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    place = next(i for i, f in enumerate(kept) if f.name == vector_col)
    mean, projection = model.mean, model.projection
    k = projection.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = (_matrix(batch.column(place)).astype(float) - mean) @ projection
                lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * k, pa.int32()), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.names)

    rows = vectors.where(usable(vector_col)).where(F.size(vector_col) == len(mean))
    return rows.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(run, schema)
