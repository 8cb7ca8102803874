"""Pack tokenized documents into fixed-length training sequences with little padding.

Each document becomes its token ids and one end-of-document id. Documents
longer than a sequence are first cut into full windows; what is left over is
placed by best-fit decreasing: pieces in order of falling length, each into
the fullest open sequence that still has room. A segment tree over the
remaining capacities finds that sequence in a logarithmic number of steps.

Packing happens inside each task, over groups of pieces of bounded size, so
nothing is shuffled and a task's memory does not grow with the input.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

PIECES_DDL = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that counts them."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, sequence: int, room: int) -> None:
        """Open ``sequence`` with ``room`` free places."""
        self.at[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that holds ``length``, and that room."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.at[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: list[int], size: int) -> tuple[list[tuple[int, int]], int]:
    """Sequence and offset for each piece (1 to ``size`` long), and the number of sequences."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    tree, n = OpenSequences(size), 0
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = tree.take(lengths[i])
        if found is None:
            found, n = (n, size), n + 1
        sequence, room = found
        placed[i] = (sequence, size - room)
        if room > lengths[i]:
            tree.add(sequence, room - lengths[i])
    return placed, n


class WordIds(dict):
    """Token ids (little-endian 32-bit) of chunks without white space, encoded once and kept.

    The vocabulary splits text at white space and drops it, so a text's ids
    are those of its chunks in order. A word followed by punctuation takes the
    ids of both, since the split also falls there.

    When ``LIMIT`` chunks are held, they become the older half of the store;
    those that occur again move back, and the rest goes at the next turn.
    """

    LIMIT = 250_000
    MARKS = "!\"#$%&)*,-./:;?|"

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.encode = lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            word = chunk.rstrip(self.MARKS)
            ids = self[word] + self[chunk[len(word):]] if word != chunk and word.isalpha() else self.encode(chunk)
        if len(self) >= self.LIMIT:
            self.older = dict(self)
            self.clear()
        self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        # str.split also parts at four control characters that are not white space to the tokenizer,
        # and only a capital sigma or dotted I has a lower case that depends on more than itself.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.encode(text)
        if "Σ" not in text and "İ" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """One store for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(path))


def word_tokenizer(path: str) -> Callable[[], Callable[[str], bytes]]:
    """A maker of text-to-ids functions for a tokenizer file that splits at white space and lower-cases."""
    return lambda: _word_ids(path).of


def pack_documents(docs: DataFrame, make_encoder: Callable[[], Callable[[str], bytes]], size: int = 2048,
                   end_id: int = 1, group_bytes: int = 8 << 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pieces of packed sequences: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers,
    ``start`` counts the document's ids before it, and ``offset`` those before
    it in its sequence. Every id of every document lies in exactly one piece.
    A null or empty text gives the end id alone; repeated rows are packed as
    often as they occur. Other columns are ignored. A group is packed when its
    pieces hold ``group_bytes``, which bounds a task's memory.
    """
    if size < 1:
        raise ValueError("size must be positive")
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = make_encoder()
        next_id = TaskContext.get().partitionId() << 40
        done: list[tuple] = []
        waiting: list[tuple] = []
        held = 0

        def emit() -> pa.RecordBatch:
            nonlocal next_id, done, waiting, held
            placed, n = best_fit([len(p[2]) // 4 for p in waiting], size)
            rows = done + [(*p, next_id + s, at) for p, (s, at) in zip(waiting, placed, strict=True)]
            next_id += n
            done, waiting, held = [], [], 0
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                              names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total - size + 1, size):
                    done.append((doc_id, start, ids[4 * start:4 * (start + size)], total, next_id, 0))
                    next_id += 1
                if total % size:
                    start = total - total % size
                    waiting.append((doc_id, start, ids[4 * start:], total))
                held += len(ids)
                if held >= group_bytes:
                    yield emit()
        if done or waiting:
            yield emit()

    return docs.selectExpr(f"cast(`{id_col}` as bigint) doc_id", f"`{text_col}` text").mapInArrow(run, PIECES_DDL)
