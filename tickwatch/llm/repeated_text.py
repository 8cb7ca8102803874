"""Remove text that occurs elsewhere, to the byte: every string of 200 bytes that repeats in the corpus.

Texts are first cut into overlapping segments whose borders depend only on
their content: each window of 200 bytes belongs to its smallest 32-byte hash
(its anchor), and neighbouring windows with one anchor form a segment. Equal
windows have equal anchors wherever they stand, so segments with one anchor
can be compared apart from all others.

Segments that occur twice as a whole are repeated. Where different segments
share an anchor, as at the borders of a copied passage, one text of each goes
to a shard, whose suffix array shows which of their windows repeat. An anchor
with more text than a shard should hold, as in a passage that very many
documents copy, has its windows counted by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.suffix_arrays import long_prefixes, suffix_array
from tickwatch.llm.text_arrays import span_hashes, text_blocks, utf8, with_text_columns
from tickwatch.session import work_dir

ANCHOR = 32
#: Bytes of text whose windows form one batch.
WINDOW_BLOCK = 1 << 18
SEGMENTS_DDL = "segments array<struct<anchor:bigint,content:bigint,at:int,n:int>>"
KEPT_DDL = "doc_id bigint, kept binary, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>"


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor hash and content hash of the segments of all texts."""
    n_grams, span = len(data) - ANCHOR + 1, length - ANCHOR + 1
    sizes = np.diff(offsets)
    if n_grams <= 0 or sizes.max(initial=0) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(n_grams)
    hashes = span_hashes(data, at, at + ANCHOR)
    # The position in the lower half makes the leftmost of equal hashes the smallest.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)
    long = sizes >= length
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(inside)[:len(anchors)])
    anchors = anchors[windows]
    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)]
    first = windows[new]
    n = np.diff(np.r_[np.flatnonzero(new), len(windows)])
    return first, n, hashes[anchors[new]], span_hashes(data, first, first + n + length - 1)


def repeated_windows(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text the ranges of starts whose ``length`` bytes start anywhere else in the texts too."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]
    order = suffix_array(data)
    own = np.zeros(len(data) + 1, np.int64)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= length:
            own[a] += 1
            own[b - length + 1] -= 1
    own = np.cumsum(own)[:-1] > 0
    group = np.cumsum(~long_prefixes(data, order, length)[order])
    twice = np.bincount(group, own[order])[group] >= 2
    found = np.zeros(len(data) + 2, np.int8)
    found[order + 1] = twice & own[order]
    change = np.diff(found)
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    for row, a, b in zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True):
        out[row].append((a - int(offsets[row]), b - int(offsets[row])))
    return out


def _windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Place and hash of every window of the pieces of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "bytes", WINDOW_BLOCK):
                sizes = pc.binary_length(block.column("bytes")).to_numpy()
                data = np.frombuffer(b"".join(block.column("bytes").to_pylist()), np.uint8)
                n, offsets = sizes - length + 1, np.r_[0, np.cumsum(sizes, dtype=np.int64)[:-1]]
                row = np.repeat(np.arange(len(n)), n)
                inside = np.arange(len(row)) - np.repeat(np.r_[0, np.cumsum(n, dtype=np.int64)[:-1]], n)
                first = offsets[row] + inside
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(row)), pa.array(block.column("at").to_numpy()[row] + inside, pa.int64()),
                     pa.array(span_hashes(data, first, first + length).astype(np.int64))], names=["doc_id", "start", "hash"])

    return run


def _runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The byte spans under each document's sorted window starts, one for each run of neighbouring windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("starts")
            row, at = pc.list_parent_indices(starts).to_numpy(), starts.flatten().to_numpy()
            new = np.r_[True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)][:len(at)]
            last = np.r_[new[1:], True][:len(at)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row[new])), pa.array(at[new]),
                                              pa.array(at[last] + length)], names=["doc_id", "start", "end"])

    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans and cut them out of its text."""
    for batch in batches:
        for block in text_blocks(batch, "text"):
            kept, sizes, removed = [], [], []
            for text, spans in zip(block.column("text").to_pylist(), block.column("spans").to_pylist(), strict=True):
                data, runs, rest, at = (text or "").encode(), [], [], 0
                for s in spans or ():
                    if runs and s["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                    else:
                        runs.append(s)
                for s in runs:
                    rest.append(data[at:s["start"]])
                    at = s["end"]
                kept.append(b"".join([*rest, data[at:]]))
                sizes.append(len(data))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "kept", "n_bytes", "removed"])


def remove_repeated_text(docs: DataFrame, length: int = 200, shard_bytes: int = 2 << 20, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``doc_id, kept, n_bytes, removed``: the bytes left of each text, and the removed runs as byte spans.

    A byte goes if a string of ``length`` bytes over it also starts anywhere
    else in the corpus, in the same document too; strings are judged on the
    input. ``kept`` is binary, since a border can fall inside a character.
    Null and empty texts keep nothing. Every row is a document of its own, also
    without an id or with another row's id. Other columns are ignored.
    ``shard_bytes`` is about the text that one suffix array is made of.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "repeated-text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    told_apart = rows.groupBy("id").count().where("count > 1 or id is null").isEmpty()
    # Equal texts lose the same bytes. So rows that their ids don't tell apart get a key of id and text,
    # and rows that share it share what is found.
    rows = rows.withColumn("doc_id", F.col("id") if told_apart else F.xxhash64("id", "text"))
    one_each = rows if told_apart else rows.dropDuplicates(["doc_id"])

    def cut(texts: pa.Array) -> list:
        data, offsets = utf8(texts)
        first, n, anchor, content = segments(data, offsets, length)
        row = np.searchsorted(offsets, first, side="right") - 1
        columns = [anchor.astype(np.int64), content.astype(np.int64), (first - offsets[row]).astype(np.int32), n.astype(np.int32)]
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(c) for c in columns], names=["anchor", "content", "at", "n"]))]

    (with_text_columns(rows, "text", SEGMENTS_DDL, lambda: cut).select("doc_id", F.inline("segments"))
     .write.parquet(f"{path}/segments"))
    found = spark.read.parquet(f"{path}/segments")
    shared = (found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("content") != F.max("content")).alias("differ"))
              .where("times > 1").drop("times"))
    shared.write.parquet(f"{path}/anchors")  # apart from the join, in which Spark can then split a frequent anchor
    shared = spark.read.parquet(f"{path}/anchors")
    found.join(shared, "anchor").write.parquet(f"{path}/shared")
    found = spark.read.parquet(f"{path}/shared")
    kinds = found.groupBy("anchor", "content", "differ").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "at", "n")).alias("first"))
    kinds.write.parquet(f"{path}/kinds")
    kinds = spark.read.parquet(f"{path}/kinds")

    differ = kinds.where("differ")
    sizes = differ.groupBy("anchor").agg(F.sum(F.col("first.n") + length).alias("size"))
    sizes.where(F.col("size") > shard_bytes).select("anchor").write.parquet(f"{path}/large")
    large = F.broadcast(spark.read.parquet(f"{path}/large"))  # at most one anchor for every shard_bytes of text

    def pieces(of: DataFrame) -> DataFrame:
        """One text of each segment; a document's list is bounded by its length."""
        places = of.groupBy("first.doc_id").agg(F.collect_list(F.struct("anchor", "content", "first.at", "first.n")).alias("places"))
        piece = F.substring(F.col("text").cast("binary"), F.col("at") + 1, F.col("n") + length - 1)
        return one_each.join(places, "doc_id").select("doc_id", "text", F.inline("places")).withColumn("bytes", piece).drop("text")

    few = differ.join(large, "anchor", "left_anti")
    n_shards = -(-(few.agg(F.sum(F.col("first.n") + length)).first()[0] or 0) // shard_bytes) or 1
    sharded = pieces(few).select("anchor", "content", "bytes", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard"))

    def search(table: pa.Table) -> pa.Table:
        ranges = repeated_windows(table["bytes"].to_pylist(), length)
        row = np.repeat(np.arange(len(ranges)), [len(r) for r in ranges])
        flat = [r for rs in ranges for r in rs]
        return pa.table({"anchor": table["anchor"].take(pa.array(row)), "content": table["content"].take(pa.array(row)),
                         "low": pa.array([a for a, _ in flat], pa.int32()), "high": pa.array([b for _, b in flat], pa.int32())})

    partly = sharded.groupBy("shard").applyInArrow(search, "anchor long, content long, low int, high int")
    partly = partly.join(kinds.where("times = 1").select("anchor", "content", "first"), ["anchor", "content"])
    whole = found.join(kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"])
    spans = (whole.select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("n") + length - 1).alias("end"))
             .union(partly.select("first.doc_id", F.col("first.at") + F.col("low"), F.col("first.at") + F.col("high") + length - 1)))
    if not large.isEmpty():
        (pieces(differ.join(large, "anchor", "left_semi")).select("doc_id", "at", "bytes")
         .mapInArrow(_windows(length), "doc_id long, start long, hash long").write.parquet(f"{path}/windows"))
        windows = spark.read.parquet(f"{path}/windows")
        windows.groupBy("hash").count().where("count > 1").select("hash").write.parquet(f"{path}/repeated")
        starts = (windows.join(spark.read.parquet(f"{path}/repeated"), "hash").groupBy("doc_id")
                  .agg(F.sort_array(F.collect_list("start")).alias("starts")))
        spans = spans.union(starts.mapInArrow(_runs(length), "doc_id long, start long, end long"))
    spans = (spans if told_apart else spans.distinct()).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    found = rows.join(spans, "doc_id", "left").select(F.col("id").alias("doc_id"), "text", "spans")
    return found.mapInArrow(_cut_out, KEPT_DDL)
