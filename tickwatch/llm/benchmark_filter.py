"""Find and remove benchmark passages in training documents.

The benchmark's word windows are hashed into a set that every task gets; the
documents' windows are looked up in it, each hit is verified word by word,
and the words under a hit are marked. A benchmark that is larger than the
bound of one broadcast is scanned for in several parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwatch.llm.text_arrays import byte_table, lower_ascii, span_hashes, utf8, window_hashes, with_text_columns, word_spans

#: Letters, digits and everything outside ASCII make words.
WORD_BYTES = byte_table([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])
HITS_DDL = "n_words bigint, n_hit bigint, item_ids array<bigint>, hit_spans array<struct<start:bigint,end:bigint>>"
_TABLE_BITS = 20


class BenchmarkWindows:
    """The word windows of benchmark items: sorted hashes by window length, with the words and items behind each."""

    def __init__(self, items: list[tuple[int | None, str]], window: int) -> None:
        found: dict[int, dict[int, dict[bytes, set]]] = {}
        data, offsets = utf8(pa.array([text for _, text in items], pa.string()))
        data = lower_ascii(data)
        starts, ends, rows = word_spans(data, offsets, WORD_BYTES)
        hashes = span_hashes(data, starts, ends)
        n_words = np.bincount(rows, minlength=len(items))
        for length in {min(window, int(n)) for n in n_words if n}:
            first, keys = window_hashes(hashes, rows, length)
            whole = (n_words[rows[first]] >= window) if length == window else (n_words[rows[first]] == length)
            for i, key in zip(first[whole].tolist(), keys[whole].tolist(), strict=True):
                words = window_text(data, starts, ends, i, length)
                found.setdefault(length, {}).setdefault(key, {}).setdefault(words, set()).add(items[rows[i]][0])
        self.by_length = {}
        for length, windows in found.items():
            keys = np.array(sorted(windows), np.uint64)
            table = np.zeros(1 << _TABLE_BITS, bool)
            table[keys >> np.uint64(64 - _TABLE_BITS)] = True
            self.by_length[length] = (table, keys, windows)

    def hits(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """First word, number of words and items of every window that occurs."""
        hashes = span_hashes(data, starts, ends)
        for length, (table, keys, windows) in self.by_length.items():
            first, found = window_hashes(hashes, rows, length)
            maybe = np.flatnonzero(table[found >> np.uint64(64 - _TABLE_BITS)])
            at = np.minimum(np.searchsorted(keys, found[maybe]), len(keys) - 1)
            for i in maybe[keys[at] == found[maybe]].tolist():
                items = windows[int(found[i])].get(window_text(data, starts, ends, int(first[i]), length))
                if items:
                    yield int(first[i]), length, items


def window_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, length: int) -> bytes:
    """The words of a window, joined by spaces."""
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts[first:first + length], ends[first:first + length], strict=True))


def _parts(benchmark: DataFrame, id_col: str, text_col: str, max_bytes: int) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's items, a bounded number of bytes at a time."""
    part, held = [], 0
    rows = benchmark.select(F.col(id_col).cast("long"), text_col).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        part.append((item, text))
        held += len(text.encode())
        if held >= max_bytes:
            yield part
            part, held = [], 0
    if part:
        yield part


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13, max_bytes: int = 8 << 20,
                        text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, n_hit, item_ids, hit_spans``.

    A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer; words are compared without regard to ASCII case or
    punctuation. ``n_hit`` counts the document's words inside any occurring
    window, ``item_ids`` lists the items they belong to (sorted, each once;
    items without an id count as hits but are not listed) and ``hit_spans``
    gives the marked runs as UTF-8 byte offsets. Null and empty texts have no
    words, and an empty benchmark hits nothing. Columns with the result's
    names are replaced.

    ``max_bytes`` bounds the benchmark text of one broadcast; a larger
    benchmark is scanned for in parts, in the same pass over the documents.
    """
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(BenchmarkWindows(part, window)) for part in _parts(benchmark, item_col, item_text_col, max_bytes)]

    def prepare() -> Callable[[pa.Array], list]:
        def scan(texts: pa.Array) -> list:
            data, offsets = utf8(texts)
            data = lower_ascii(data)
            starts, ends, rows = word_spans(data, offsets, WORD_BYTES)
            change = np.zeros(len(starts) + 1, np.int64)
            items: list[set] = [set() for _ in range(len(texts))]
            for part in shared:
                for first, length, found in part.value.hits(data, starts, ends, rows):
                    change[first] += 1
                    change[first + length] -= 1
                    items[rows[first]] |= found
            hit = np.cumsum(change[:-1]) > 0
            spans: list[list] = [[] for _ in range(len(texts))]
            new_run = hit & ~(np.r_[False, hit[:-1]] & np.r_[False, rows[1:] == rows[:-1]] if len(hit) else hit)
            run_starts = np.flatnonzero(new_run)
            run = np.cumsum(new_run) - 1
            run_ends = np.zeros(len(run_starts), np.int64)
            np.maximum.at(run_ends, run[hit], ends[hit])
            for s, e in zip(run_starts.tolist(), run_ends.tolist(), strict=True):
                base = offsets[rows[s]]
                spans[rows[s]].append({"start": int(starts[s] - base), "end": int(e - base)})
            n = len(texts)
            return [pa.array(np.bincount(rows, minlength=n)), pa.array(np.bincount(rows[hit], minlength=n)),
                    [sorted(i for i in x if i is not None) for x in items], spans]

        return scan

    return with_text_columns(docs, text_col, HITS_DDL, prepare)


def contaminated(share: float = 0.05) -> F.Column:
    """Whether hit words make up at least ``share`` of a document."""
    return (F.col("n_hit") > 0) & (F.try_divide("n_hit", "n_words") >= share)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05,
                        text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that benchmark passages make up at least ``share`` of; the rest is unchanged."""
    marked = find_benchmark_text(docs, benchmark, window, text_col=text_col)
    return marked.where(~contaminated(share)).select(*docs.columns)


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts without the given UTF-8 byte spans."""
    def cut(text: str | None, found: list) -> str | None:
        if text is None or not len(found):
            return text
        raw, kept, at = text.encode(), [], 0
        for s in found:
            kept.append(raw[at:s["start"]])
            at = s["end"]
        return b"".join([*kept, raw[at:]]).decode()

    return pd.Series([cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)
