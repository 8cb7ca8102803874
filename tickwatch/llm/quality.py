"""Score document quality with supervised subword embeddings.

Words and character n-grams are hashed to rows of one embedding table. A
document is the average of its rows, and a softmax layer on top gives the
probability that it is good. Table and layer are learned together by
stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.text_arrays import mix, with_text_columns

BUCKET_BITS = 17
NGRAMS = (3, 4)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows for each character of all texts in a row, and where each text starts and ends in them.

    A character stands for the n-grams that begin at it and for the word that it is part of.
    """
    gap = "\n" * max(NGRAMS)
    joined = "".join(f"{t or ''}{gap}" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(t or "") for t in texts], np.int64)
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    n = len(codes)
    padded = np.concatenate([codes, np.full(max(NGRAMS), 10, np.uint64)])
    rows = np.empty((n, len(NGRAMS) + 1), np.int32)
    shift = np.uint64(64 - BUCKET_BITS)
    for k, size in enumerate(NGRAMS):
        key = np.full(n, size, np.uint64)
        for i in range(size):
            key = key * np.uint64(1_000_003) + padded[i:i + n]
        rows[:, k] = (key * _BASE) >> shift
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    begins = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if len(begins):
        word = np.cumsum(np.r_[True, space[:-1]] & ~space) - 1
        letters = mix(codes + ((np.arange(n) - begins[np.maximum(word, 0)]).astype(np.uint64) << np.uint64(24)))
        keys = mix(np.add.reduceat(np.where(space, np.uint64(0), letters), begins))
        # A word that repeats the one before it counts as one special word, whatever it is.
        again = np.r_[False, keys[1:] == keys[:-1]]
        first = np.searchsorted(begins, starts)
        again[first[first < len(begins)]] = False
        keys[again] = 0
        # Each character of a word repeats its row, so that a word weighs as much as its n-grams.
        rows[:, -1] = np.where(space, 1, (keys[np.maximum(word, 0)] >> shift).astype(np.int64))
    else:
        rows[:, -1] = 1
    return rows, starts, starts + lengths


@dataclass(frozen=True)
class QualityModel:
    """What each embedding row adds to the log-odds of a good document, and the log-odds of one without text."""

    rows: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of a good document for each text."""
        found, starts, ends = features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.rows[found].sum(axis=1, dtype=np.float64))])
        mean = (sums[ends] - sums[starts]) / (np.maximum(ends - starts, 1) * found.shape[1])
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -500, 500)))


def _bags(labelled: DataFrame, text_col: str, label_col: str) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Embedding rows and their shares for each labelled document."""
    def prepare() -> Callable[[pa.Array], list]:
        def count(texts: pa.Array) -> list:
            out = []
            for text in texts.to_pylist():
                ids, n = np.unique(features([text])[0][:len(text or "")], return_counts=True)
                out.append((ids.astype(np.int32).tobytes(), (n / max(1, n.sum())).astype(np.float32).tobytes()))
            return [pa.array([x for x, _ in out], pa.binary()), pa.array([x for _, x in out], pa.binary())]

        return count

    bags = with_text_columns(labelled.select(text_col, label_col), text_col, "_rows binary, _shares binary", prepare)
    # Two long buffers instead of many arrays: the process gives their memory back after training.
    rows, shares, ends, found = bytearray(), bytearray(), [0], []
    for r, s, y in bags.select("_rows", "_shares", label_col).toLocalIterator():
        rows += r
        shares += s
        ends.append(len(rows) // 4)
        found.append(int(y))
    rows, shares = np.frombuffer(rows, np.int32), np.frombuffer(shares, np.float32)
    return [(rows[a:b], shares[a:b], y) for a, b, y in zip(ends[:-1], ends[1:], found, strict=True)]


def _compare(a: tuple, b: tuple) -> int:
    """Order of two bags by label, length and content, whatever order they came in."""
    x, y = (a[2], len(a[0])), (b[2], len(b[0]))
    if x == y:
        x, y = a[0].tobytes(), b[0].tobytes()
    return (x > y) - (x < y)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, epochs: int = 6, rate: float = 100.0,
                        width: int = 8, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from at most ``max_docs`` labelled documents, chosen by a hash of their id.

    Rows without a label or text are passed over. Without any labelled document
    every text scores one half.
    """
    ids = docs.where(F.col(text_col).isNotNull()).select(id_col)
    sample = (labels.where(F.col(label_col).isNotNull()).join(ids, id_col, "left_semi").select(id_col, label_col)
              .dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(max_docs))
    bags = _bags(docs.select(id_col, text_col).join(F.broadcast(sample), id_col), text_col, label_col)

    rng = np.random.default_rng(0)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, width)).astype(np.float32)
    layer, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    bags.sort(key=cmp_to_key(_compare))
    steps = epochs * len(bags)
    for step, i in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]) if bags else []):
        ids, shares, label = bags[i]
        now = 1 - step / steps
        hidden = shares @ table[ids]
        odds = hidden @ layer + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        back = layer @ error
        layer -= 0.5 * now * np.outer(hidden, error)
        bias -= 0.1 * now * error
        table[ids] -= rate * now * np.outer(shares, back)
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of a good document, from the whole text.

    Null and empty texts get the model's score of a document without text. A column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text_col, "score double",
                             lambda: lambda texts: [pa.array(shared.value.score(texts.to_pylist()))])
