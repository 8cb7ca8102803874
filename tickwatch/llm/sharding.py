"""Deal documents into shards of nearly equal size by a histogram sort.

Documents get a 64-bit sort key. Its upper bits come from the text, so equal
texts lie side by side, and its lower bits from the document id, so that even
a group of copies larger than a shard can be divided. Exact sizes below
candidate boundaries are counted over all partitions; the boundaries around
each target are probed again and again in a narrower range until they meet
the tolerance. Only then do the documents move, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.session import work_dir

_LOW = -(1 << 63)
_HIGH = (1 << 63) - 1
_ID_BITS = 24
_PROBES = 64
_MOST_PROBES = 1 << 16


@dataclass
class Splitter:
    """A boundary being sought: ``measure`` (0 rows, 1 bytes) below it should come near ``target``.

    Keys below ``low`` number ``below`` and those below ``high`` number ``above``, both as [rows, bytes].
    """

    measure: int
    target: float
    tolerance: float
    low: int
    high: int
    below: tuple[int, int]
    above: tuple[int, int]

    def best(self) -> tuple[int, tuple[int, int]]:
        """The nearer end of the range and what lies below it."""
        near_low = self.target - self.below[self.measure] <= self.above[self.measure] - self.target
        return (self.low, self.below) if near_low else (self.high, self.above)

    def settled(self) -> bool:
        """Whether an end is near enough or no key is left inside the range to split at."""
        off = min(self.target - self.below[self.measure], self.above[self.measure] - self.target)
        return off <= self.tolerance or self.above[0] - self.below[0] <= 1 or self.high - self.low <= 1

    def probes(self, n: int) -> list[int]:
        """Both ends and ``n`` evenly spaced keys between them, at borders of groups of equal texts while far apart."""
        inner = [self.low + (self.high - self.low) * k // (n + 1) for k in range(1, n + 1)]
        if self.high - self.low > (n + 1) << _ID_BITS:
            inner = [k >> _ID_BITS << _ID_BITS for k in inner]
        return [self.low, *(k for k in inner if self.low < k < self.high), self.high]


def _histogram(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Rows, bytes, smallest and largest key from each probe to the next, counted exactly over all partitions."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = np.zeros(len(probes), np.int64), np.zeros(len(probes), np.int64)
        least, most = np.full(len(probes), _HIGH), np.full(len(probes), _LOW)
        for batch in batches:
            key = batch.column(0).to_numpy()
            cell = np.searchsorted(probes, key, side="right") - 1
            np.add.at(rows, cell, 1)
            np.add.at(size, cell, batch.column(1).to_numpy())
            np.minimum.at(least, cell, key)
            np.maximum.at(most, cell, key)
        full = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (full, rows[full], size[full], least[full], most[full])],
                                         names=["cell", "n", "size", "least", "most"])

    found = (keys.mapInArrow(count, "cell bigint, n bigint, size bigint, least bigint, most bigint")
             .groupBy("cell").agg(F.sum("n"), F.sum("size"), F.min("least"), F.max("most")))
    out = np.zeros((len(probes), 4), np.int64)
    for cell, *x in found.collect():  # at most one row per probe
        out[cell] = x
    return out


def find_splitters(keys: DataFrame, targets: list[tuple[int, float, float]], totals: tuple[int, int],
                   span: tuple[int, int]) -> list[tuple[int, tuple[int, int]]]:
    """For each (measure, target, tolerance) a key and the exact (rows, bytes) below it.

    ``keys`` has the columns key and size, ``totals`` are its rows and bytes
    and ``span`` its least and largest key.
    """
    found = [Splitter(m, t, tol, span[0], min(span[1] + 1, _HIGH), (0, 0), totals) for m, t, tol in targets]
    while open_ := [s for s in found if not s.settled()]:
        n = max(2, min(_PROBES, _MOST_PROBES // len(open_)))
        probes = np.array(sorted({span[0], *(p for s in open_ for p in s.probes(n))}), np.int64)
        cells = _histogram(keys, probes)
        below = np.cumsum(cells[:, :2], axis=0) - cells[:, :2]
        for s in open_:
            # The target lies in the last cell that begins at or below it; only its keys are still in question.
            i = int(np.searchsorted(below[:, s.measure], s.target, side="right")) - 1
            n_rows, size, least, most = (int(x) for x in cells[i])
            s.below = (int(below[i, 0]), int(below[i, 1]))
            s.above = (s.below[0] + n_rows, s.below[1] + size)
            s.low, s.high = least, min(most + 1, _HIGH)
    return [s.best() for s in found]


def shard_documents(docs: DataFrame, n_shards: int = 8, tolerance: float = 0.005, cell_bytes: int = 64 << 20,
                    cell_rows: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``size, shard, slot``: shards 0 to ``n_shards`` - 1 of nearly equal size, gapless slots from 0.

    A document's size is its text's UTF-8 bytes plus 1 (a null text has none).
    A shard's border misses its ideal place by at most ``tolerance`` of a
    shard, or by less than one document where documents are larger than that.
    Equal texts share a shard unless a border must cut their group to meet the
    tolerance. Rows equal in id and text stay together. An empty table gives
    an empty result. A column named size, shard or slot is replaced.

    The exchange moves cells of about ``cell_bytes`` and at most about
    ``cell_rows`` documents, whose borders are found in the same way, so no
    task holds a whole shard.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.drop("size", "shard", "slot")
    key = (F.xxhash64(text_col).bitwiseAND(F.lit(-1 << _ID_BITS))
           .bitwiseOR(F.xxhash64(id_col).bitwiseAND(F.lit((1 << _ID_BITS) - 1))))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    path = work_dir(spark, "sharding")
    docs.select(key.alias("key"), size.alias("size")).write.parquet(path)
    keys = spark.read.parquet(path)
    rows, total, least, most = keys.agg(F.count("*"), F.sum("size"), F.min("key"), F.max("key")).first()
    if not rows:
        return docs.selectExpr("*", "0L size", "0 shard", "0L slot")

    per_shard = max(1, -(-total // (n_shards * cell_bytes)))
    parts = n_shards * per_shard
    targets = [(1, total * k / parts, tolerance * total / n_shards) for k in range(1, parts)]
    row_cells = -(-rows // cell_rows)
    targets += [(0, rows * k / row_cells, 0.05 * cell_rows) for k in range(1, row_cells)]
    found = find_splitters(keys, targets, (rows, total), (least, most))
    borders = [found[k * per_shard - 1] for k in range(1, n_shards)]
    cells = sorted({(least, (0, 0)), *found})
    starts = np.array([k for k, _ in cells], np.int64)
    shards = np.searchsorted(np.array([k for k, _ in borders], np.int64), starts, side="right")
    first_row = [0, *(under[0] for _, under in borders)]
    offsets = np.array([under[0] - first_row[s] for (_, under), s in zip(cells, shards, strict=True)], np.int64)

    @F.pandas_udf("cell int, shard int, offset bigint")
    def place(keys: pd.Series) -> pd.DataFrame:
        cell = np.searchsorted(starts, keys.to_numpy(), side="right") - 1
        return pd.DataFrame({"cell": cell, "shard": shards[cell], "offset": offsets[cell]})

    in_cell = Window.partitionBy("_at.cell").orderBy("_key")
    return (docs.withColumn("_key", key).withColumn("_at", place("_key"))
            .withColumn("_row", F.row_number().over(in_cell))
            .select(*docs.columns, size.alias("size"), F.col("_at.shard").alias("shard"),
                    (F.col("_at.offset") + F.col("_row") - 1).alias("slot")))
