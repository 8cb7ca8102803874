"""Whole-batch text work with numpy: splitting Arrow text into words and hashing words and word windows.

A *block* is a slice of an Arrow batch whose texts hold a bounded number of
bytes (one longer text forms a block of its own), so the arrays made from it
stay small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the n + 1 offsets of the texts in them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(batch: pa.RecordBatch, text_col: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` in order, each with at most ``block_bytes`` of text or a single row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if held and held + n > block_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(docs: DataFrame, text_col: str, ddl: str,
                      prepare: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``docs`` with the columns of ``ddl`` computed from the texts, block by block.

    ``prepare`` runs once per task and returns the function that maps the
    texts of a block to one list or Arrow array per column of ``ddl``. A
    column of ``docs`` that has the name of a new one is replaced.
    """
    added = StructType.fromDDL(ddl)
    taken = {name.lower() for name in added.names}
    kept = [f for f in docs.schema.fields if f.name.lower() not in taken]
    schema = StructType(kept + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        compute, target = prepare(), to_arrow_schema(added)
        for batch in batches:
            for block in text_blocks(batch, text_col):
                new = compute(block.column(text_col))
                columns = [block.column(f.name) for f in kept]
                columns += [x if isinstance(x, pa.Array) else pa.array(x, target.field(f.name).type)
                            for f, x in zip(added.fields, new, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every longest run of word bytes; ``word_bytes`` says so for each of 256 values."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


@lru_cache(maxsize=4)
def _powers(log2: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    def row(x: int) -> np.ndarray:
        steps = np.full(1 << log2, x, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return row(base), row(pow(base, -1, 1 << 64))


def _powers_for(n: int, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(20, int(n).bit_length()), int(base))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one pass of running sums over the data."""
    power, inverse = _powers_for(len(data) + 1, _BASE)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` consecutive words of one text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    power, inverse = _powers_for(len(words) + 1, _WINDOW_BASE)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    first = np.flatnonzero(rows[:n] == rows[size - 1:])
    return first, mix((sums[first + size] - sums[first]) * inverse[first] + np.uint64(size))


def byte_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    """True for the byte values inside any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table
