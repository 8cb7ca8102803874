"""Find stretches of words that repeat with a period, and keep their first period only.

A run that lasts two periods or more holds a whole block of words, one of
those that start at regular places, whose copy follows one period later. So
for blocks of 2, 4, 8, ... words, a query asks where the same words occur in
the windows behind it. All suffixes of the words are sorted; those that start
with a block lie next to each other, and a wavelet tree over their positions
counts and finds the ones inside a window. Occurrences this close to each
other form an arithmetic progression, whose members give the periods to try.
Each is then extended to both sides as far as the words repeat.

A task handles the texts of about a megabyte at once with whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwatch.llm.text_arrays import byte_table, span_hashes, utf8, with_text_columns, word_spans

#: Everything but space and the control characters from tab to carriage return.
WORD_BYTES = byte_table([(0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF)])
RUNS_DDL = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class Suffixes:
    """The suffixes of a list of words in order of their first words, with names for all stretches of 2**j words."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        """Stretches are named up to the first length that is ``longest`` or more."""
        n = len(words)
        self.names = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
        order = np.argsort(self.names[0])
        while 1 << (len(self.names) - 1) < longest:
            name, step = self.names[-1], 1 << (len(self.names) - 1)
            following = np.zeros(n, np.int64)
            following[:-step or None] = name[step:] + 1
            key = name.astype(np.int64) * (n + 1) + following
            order = np.argsort(key)
            longer = np.empty(n, np.int32)
            longer[order] = np.cumsum(np.r_[False, key[order][1:] != key[order][:-1]])
            self.names.append(longer)
        self.order = order

    def same(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words are equal from ``a`` and from ``b`` on (``back``: before them), at most ``limit``."""
        n = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            name, size, going = self.names[level], 1 << level, np.arange(len(a))
            while len(going):  # only the longest stretch can follow itself
                going = going[n[going] + size <= limit[going]]
                shift = -n[going] - size if back else n[going]
                going = going[name[a[going] + shift] == name[b[going] + shift]]
                n[going] += size
                if level < len(self.names) - 1:
                    break
        return n


class WaveletTree:
    """Answers how many values of a stretch are below a limit, and which is its k-th smallest."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, np.r_[0, np.cumsum(~ones)].astype(np.int32)))
            values = np.r_[values[~ones], values[ones]]

    def below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        count = np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            to_left, to_right = zeros[left], zeros[right]
            one = (limit >> bit) & 1 == 1
            count += np.where(one, to_right - to_left, 0)
            left = np.where(one, zeros[-1] + left - to_left, to_left)
            right = np.where(one, zeros[-1] + right - to_right, to_right)
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, k: np.ndarray) -> np.ndarray:
        value = np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            to_left, to_right = zeros[left], zeros[right]
            one = k >= to_right - to_left
            k = np.where(one, k - (to_right - to_left), k)
            value |= one.astype(np.int64) << bit
            left = np.where(one, zeros[-1] + left - to_left, to_left)
            right = np.where(one, zeros[-1] + right - to_right, to_right)
        return value


def _progressions(suffixes: Suffixes, tree: WaveletTree, level: int, at: np.ndarray, low: np.ndarray, high: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of 2**level words at ``at`` and the distances to their copies that start from ``low`` to before ``high``.

    A window has at most as many places as a block has words, so the copies in
    it have even distances. If one stretch with that period holds them and the
    block, the period alone is given: their distances are multiples of it.
    """
    name = suffixes.names[level]
    borders = np.r_[0, np.cumsum(np.bincount(name))]
    left, right = borders[name[at]], borders[name[at] + 1]
    several = (right - left > 1) & (low < high)
    at, low, high, left, right = (x[several] for x in (at, low, high, left, right))
    skipped = tree.below(left, right, low)
    found = tree.below(left, right, high) - skipped
    some = found > 0
    at, left, right, skipped, found = (x[some] for x in (at, left, right, skipped, found))
    first = tree.smallest(left, right, skipped)
    apart = np.where(found > 1, tree.smallest(left, right, skipped + (found > 1)) - first, 0)
    last = first + apart * (found - 1)
    one_stretch = found > 2
    some = np.flatnonzero(one_stretch)
    one_stretch[some] = suffixes.same(at[some], at[some] + apart[some], last[some] - at[some]) == last[some] - at[some]
    first, found = np.where(one_stretch, at + apart, first), np.where(one_stretch, 1, found)
    place = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return np.repeat(at, found), np.repeat(first - at, found) + place * np.repeat(apart, found)


def find_runs(words: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs of at least ``shortest`` words and two periods, by start, then period.

    ``words`` are numbers, equal for equal words; ``ends`` are the ends of the
    texts in them. No run reaches from one text into the next.
    """
    counts = np.diff(np.r_[0, ends])
    longest = int(counts.max(initial=0))
    if longest < max(2, shortest):
        return (np.zeros(0, np.int64),) * 3
    text = np.repeat(np.arange(len(ends)), counts)
    text_start, text_end = (ends - counts)[text], ends[text]
    suffixes = Suffixes(words, max(2, longest // 4))
    tree = WaveletTree(suffixes.order)

    # Runs of short periods are at least `shortest` long, so larger and fewer blocks do for them.
    half = max(1, shortest // 2)
    level = ((half + 1) // 2).bit_length() - 1
    size, period, step = 1 << level, 1, half - (1 << level) + 1
    found = []
    while 2 * period <= longest:
        # All blocks that a stretch of `step + size - 1` words must hold.
        at = np.arange(0, len(words), step)
        beyond = 4 * size - 1
        for low in range(period, beyond, size):
            high = np.minimum(at + min(low + size, beyond), text_end[at] - size + 1)
            found.append(_progressions(suffixes, tree, level, at, at + low, high))
        period, level, size = beyond, level + 1, 2 * size
        step = size
    at, period = (np.concatenate(x) for x in zip(*found, strict=True))
    end = at + period + suffixes.same(at, at + period, text_end[at] - at - period)
    start = at - suffixes.same(at, at + period, at - text_start[at], back=True)
    long = end - start >= np.maximum(shortest, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)  # the same stretch also repeats with multiples of its period
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _kept_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, kept: np.ndarray, n: int) -> pa.Array:
    """The kept words of each of ``n`` texts, joined by single spaces."""
    starts, ends, rows = starts[kept], ends[kept], rows[kept]
    more = np.r_[rows[1:] == rows[:-1], False][:len(rows)]
    data, edge = data.copy(), np.zeros(len(data) + 1, np.int8)
    data[ends[more]] = 32  # the white space behind a word
    edge[starts] += 1
    np.add.at(edge, ends + more, -1)
    lengths = np.bincount(rows, ends - starts + more, n).astype(np.int64)
    taken = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(np.r_[0, np.cumsum(lengths)]), pa.py_buffer(taken)).cast(pa.string())


def _collapse(shortest: int) -> Callable[[pa.Array], list]:
    def collapse(texts: pa.Array) -> list:
        data, offsets = utf8(texts)
        starts, ends, rows = word_spans(data, offsets, WORD_BYTES)
        n_words = np.bincount(rows, minlength=len(texts))
        text_ends = np.cumsum(n_words)
        start, end, period = find_runs(span_hashes(data, starts, ends), text_ends, shortest)
        dropped = np.zeros(len(starts) + 1, np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, end, -1)
        kept = np.cumsum(dropped[:-1]) == 0
        owner = rows[start]
        fields = [start - (text_ends - n_words)[owner], end - start, period]
        runs = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
        borders = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))]
        return [pa.array(n_words), pa.ListArray.from_arrays(pa.array(borders, pa.int32()), runs),
                _kept_text(data, starts, ends, rows, kept, len(texts))]

    return collapse


def collapse_runs(docs: DataFrame, shortest: int = 12, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    Words are what stands between white space. A run is a stretch of
    consecutive words in which words one period apart are equal, that lasts
    two periods and ``shortest`` words or more, and that no word next to it
    continues; its period is the least one. ``runs`` has ``start`` (the number
    of its first word, from 0), ``length`` and ``period`` of all of them, by
    start, then period. ``collapsed`` is the text without the words that any
    run repeats after its first period, joined by single spaces.

    Null texts and those without words have no runs and collapse to an empty
    text. Repeated rows are handled each on its own, and columns named like
    the new ones are replaced. Memory grows with the longest text.
    """
    return with_text_columns(docs, text_col, RUNS_DDL, lambda: _collapse(shortest))
