"""Link near-duplicate documents: an exact Jaccard join of their word shingles.

Documents with similar shingle sets are first brought into groups: each gets
a number of short keys made of minimum hashes, and those that share a key
meet in the group of the smallest document that has it. A group is then
searched with a token-group matrix. Its members are divided into small
subgroups of similar size, whose tokens are united; a document can only be
similar to members of a subgroup whose union holds enough of its tokens, and
only those subgroups are opened and compared exactly. Documents that links
already connect are not compared again.

One task searches a whole group, unless it is very large. Then its members are
dealt out to parts, and a few hundred of them go to every part, where they
connect what is similar to them. What is still apart is linked by the rarest
shingles: two similar sets share one among the first of each in any common
order. With rare ones first, documents that only have a template in common
never meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.components import connected_components
from tickwatch.llm.text_arrays import (byte_table, lower_ascii, mix, span_hashes, utf8, window_hashes,
                                       with_text_columns, word_spans)
from tickwatch.session import work_dir

#: Everything but space and the control characters from tab to carriage return.
WORD_BYTES = byte_table([(0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF)])
#: Keys of three minimum hashes each. Two documents at a similarity of 0.8 share none of 40 with a probability of 4e-13.
KEYS, HASHES = 40, 3
SUBGROUP = 16
#: Shingles of all sets that one task searches, and how many members of a divided group go to all its parts.
PART_SHINGLES, SHARED = 8_000_000, 400
#: A task holds so much of the table of sets in memory while writing it.
ROW_GROUP_BYTES = 16 << 20
#: Shingles are counted by so many leading bits of their hashes.
COUNT_BITS = 20
SKETCH_DDL = "n_shingles bigint, _set1 bigint, _set2 bigint, _keys array<bigint>, tokens binary"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and the n + 1 offsets of the texts in them.

    A text with fewer than ``size`` words has all of them as its one shingle.
    """
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets, WORD_BYTES)
    words = span_hashes(data, starts, ends)
    counts = np.bincount(rows, minlength=len(texts))
    first, found = window_hashes(words, rows, size)
    owner = rows[first]
    for length in range(1, size):
        if (counts == length).any():
            first, short = window_hashes(words, rows, length)
            whole = counts[rows[first]] == length
            owner, found = np.r_[owner, rows[first][whole]], np.r_[found, short[whole]]
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=len(texts)))]


def _sketch(size: int) -> Callable[[pa.Array], list]:
    """The size, a fingerprint and the group keys of each text's shingle set, and the set itself."""
    rng = np.random.default_rng(0)
    factors = rng.integers(0, 1 << 63, KEYS * HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(texts: pa.Array) -> list:
        tokens, offsets = shingle_sets(texts, size)
        n, full = np.diff(offsets), np.flatnonzero(np.diff(offsets))
        sets, keys = np.zeros((2, len(n)), np.uint64), np.zeros((len(full), KEYS), np.uint64)
        if len(full):
            at = offsets[:-1][full]
            sets[0, full], sets[1, full] = np.add.reduceat(mix(tokens), at), np.bitwise_xor.reduceat(mix(~tokens), at)
            for i, factor in enumerate(factors):
                keys[:, i // HASHES] = mix(keys[:, i // HASHES] + np.minimum.reduceat(tokens * factor, at) + np.uint64(i))
        values = pa.array(keys.astype(np.int64).ravel())
        return [pa.array(n), *(pa.array(s.astype(np.int64)) for s in sets),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum((n > 0) * KEYS)].astype(np.int32)), values),
                pa.array([tokens[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())]

    return sketch


class TokenGroupMatrix:
    """Sets in order of their size, in subgroups, and which tokens occur in which subgroup.

    Tokens that only one set has say nothing about any other and are left out.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        tokens, row, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = times > 1
        row, owner = (np.cumsum(common) - 1)[row[common[row]]], owner[common[row]]
        self.n_groups = -(-len(sets) // SUBGROUP)
        self.tokens, self.starts = row, np.searchsorted(owner, np.arange(len(sets) + 1))
        entries = np.unique(row * self.n_groups + owner // SUBGROUP)
        self.row_starts = np.searchsorted(entries, np.arange(common.sum() + 1) * self.n_groups)
        self.columns = entries % self.n_groups
        self.asked = np.zeros(common.sum() + 1, np.int32)

    def open(self, query: int, wanted: np.ndarray, least: int) -> np.ndarray:
        """Those of the ``wanted`` sets whose subgroup has ``least`` or more of the query's tokens."""
        tokens = self.tokens[self.starts[query]:self.starts[query + 1]]
        lengths = self.row_starts[tokens + 1] - self.row_starts[tokens]
        place = np.repeat(self.row_starts[tokens] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(self.columns[place], minlength=self.n_groups)
        return wanted[overlap[wanted // SUBGROUP] >= least]

    def shared(self, query: int, others: np.ndarray) -> np.ndarray:
        """How many tokens the query has in common with each of the ``others``."""
        tokens = self.tokens[self.starts[query]:self.starts[query + 1]]
        self.asked[tokens] = 1
        lengths = self.starts[others + 1] - self.starts[others]
        ends = np.cumsum(lengths)
        place = np.repeat(self.starts[others] - ends + lengths, lengths) + np.arange(lengths.sum())
        sums = np.r_[0, np.cumsum(self.asked[self.tokens[place]])]
        self.asked[tokens] = 0
        return sums[ends] - sums[ends - lengths]


def link_part(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as many as it takes to connect all that are connected by them."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    ids, matrix, label = ids[order], TokenGroupMatrix([sets[i] for i in order]), np.arange(len(sets))
    last = np.searchsorted(matrix.sizes, matrix.sizes * 100 // percent, side="right")
    links = []
    for query, size in enumerate(matrix.sizes.tolist()):
        apart = query + 1 + np.flatnonzero(label[query + 1:last[query]] != label[query])
        # Similar sets share `percent` of the larger one at least, so of the query too.
        apart = matrix.open(query, apart, -(-percent * size // 100)) if len(apart) else apart
        if len(apart):
            shared = matrix.shared(query, apart)
            found = apart[100 * shared >= percent * (size + matrix.sizes[apart] - shared)]
            labels, first = np.unique(label[found], return_index=True)
            links += [(int(ids[query]), int(ids[i])) for i in found[first]]
            label[np.isin(label, labels)] = label[query]
    return links


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sorted sets is at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(b, a)
    shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _search(members: DataFrame, percent: int) -> DataFrame:
    """``a, b`` links between the members (id, tokens) of the same group and part."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        links = link_part(ids, [np.frombuffer(s, np.uint64) for s in table["tokens"].to_pylist()], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return members.select("leader", "part", "id", "tokens").groupBy("leader", "part").applyInArrow(run, "a long, b long")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's sets start with the same bits."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for tokens in batch.column("tokens"):
            np.add.at(counts, np.frombuffer(tokens.as_py(), np.uint64) >> np.uint64(64 - COUNT_BITS), 1)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bits", "n"])


def _rare_first(counts: Broadcast, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of each set, rare ones first, of which any similar set has one too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                block, found = batch.slice(row, 256), []
                for tokens in block.column("tokens"):
                    own = np.frombuffer(tokens.as_py(), np.uint64)
                    order = np.lexsort((own, counts.value[own >> np.uint64(64 - COUNT_BITS)]))
                    found.append(own[order[:len(own) - -(-percent * len(own) // 100) + 1]])
                lengths = [len(f) for f in found]
                at = pa.array(np.repeat(np.arange(len(found)), lengths))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).astype(np.int64)), pa.array(np.concatenate([np.arange(n) for n in lengths])),
                     *(block.column(c).take(at) for c in ("id", "n", "label"))], names=["token", "place", "id", "n", "label"])

    return run


def _verify(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs whose sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [_similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), percent)
                       for x, y in zip(batch.column("tokens_a"), batch.column("tokens_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return run


def _links_by_rare_shingles(sets: DataFrame, percent: int, path: str) -> DataFrame:
    """``a, b`` links between all similar ``sets`` (id, tokens, label) of different labels."""
    spark = sets.sparkSession
    found = sets.mapInArrow(_count_shingles, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["bits"].to_numpy()] = found["n"].to_numpy()
    sized = sets.withColumn("n", (F.octet_length("tokens") / 8).cast("long"))
    (sized.mapInArrow(_rare_first(spark.sparkContext.broadcast(counts), percent), "token long, place long, id long, n long, label long")
     .write.parquet(f"{path}/rare"))
    rare = spark.read.parquet(f"{path}/rare")

    # Only sets outside a shingle's most frequent label ask, so a large group of linked documents does not meet itself.
    most = (rare.groupBy("token", "label").agg(F.count("*").alias("times")).groupBy("token")
            .agg(F.max(F.struct("times", "label")).alias("most"), F.count("*").alias("labels")).where("labels > 1"))
    most.select("token", "most.label").write.parquet(f"{path}/most")
    most = spark.read.parquet(f"{path}/most").withColumnRenamed("label", "most")
    rare.join(most, "token").write.parquet(f"{path}/mixed")
    mixed = spark.read.parquet(f"{path}/mixed")
    x, y = mixed.where("label != most").alias("x"), mixed.alias("y")
    shared = f"{percent} * (x.n + y.n)"  # over 100 + percent: the least number of shingles that similar sets share
    meet = F.expr(f"x.token = y.token and x.label != y.label and (x.n - x.place) * {100 + percent} >= {shared} "
                  f"and (y.n - y.place) * {100 + percent} >= {shared}")
    pairs = x.join(y, meet).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("tokens_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("tokens_b")), "b"))
    return both.select("a", "b", "tokens_a", "tokens_b").mapInArrow(_verify(percent), "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 80, shingle: int = 5, part_rows: int = 4000,
                      broadcast_rows: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two documents are linked when their sets of ``shingle`` consecutive words
    (ASCII letters in lower case) have a Jaccard similarity of at least
    ``percent`` / 100, and ``component_id`` is the smallest id that links lead
    to. A document with fewer words is one shingle; without words, null text
    included, it has no shingle and no link. Every row counts on its own, so
    ids may be null or repeated; a row without an id has a ``component_id``
    only if a document that it is linked with has an id. Other columns are ignored.

    A task searches up to ``part_rows`` documents. Lists of rows are broadcast
    only up to ``broadcast_rows``.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "similar-documents")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))
    with_text_columns(rows, "text", SKETCH_DDL, lambda: _sketch(shingle)).drop("text").write.option(
        "parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")

    # Documents with equal sets are one node, named by the smallest row.
    same = ["n_shingles", "_set1", "_set2"]
    (sketches.where("n_shingles > 0").groupBy(*same)
     .agg(F.min("row").alias("id"), F.min("doc_id").alias("least"), F.count("*").alias("times")).write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")

    def small(table: DataFrame) -> DataFrame:
        """``table``, sent to every task if it has few rows, so that what it is joined with need not move."""
        return F.broadcast(table) if table.limit(broadcast_rows + 1).count() <= broadcast_rows else table

    # Those that share a key meet in the group of the smallest node that has it.
    keys = (sketches.select(F.col("row").alias("id"), "n_shingles", "_keys").join(nodes.select("id"), "id", "left_semi")
            .select("id", "n_shingles", F.explode("_keys").alias("key")))
    shared = keys.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared.select("key", "leader").write.parquet(f"{path}/leaders")
    keys.join(small(spark.read.parquet(f"{path}/leaders")), "key").select("leader", "id", "n_shingles").distinct().write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    def with_sets(ids: DataFrame) -> DataFrame:
        """``ids`` with the tokens."""
        return sketches.select(F.col("row").alias("id"), "tokens").join(small(ids), "id")

    parts = groups.groupBy("leader").agg(
        F.ceil(F.greatest(F.count("*") / part_rows, F.sum("n_shingles") / PART_SHINGLES)).alias("parts"),
        F.ceil(F.count("*") / SHARED).alias("every"))
    divided = parts.where("parts > 1")
    to_all = F.pmod(F.xxhash64("id", F.lit(1)), "every") == 0
    own = F.pmod(F.xxhash64("id"), "parts")
    placed = groups.join(divided, "leader", "left").select("leader", "id", F.explode(
        F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long")))
        .when(to_all, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(own))).alias("part"))
    placed.write.parquet(f"{path}/placed")
    _search(with_sets(spark.read.parquet(f"{path}/placed")), percent).write.parquet(f"{path}/links")
    component = connected_components(spark.read.parquet(f"{path}/links")).toDF("id", "component")

    if not divided.isEmpty():
        apart = groups.join(divided, "leader", "left_semi").select("id").distinct().join(component, "id", "left")
        apart.select("id", F.coalesce("component", "id").alias("label")).write.parquet(f"{path}/labels")
        labelled = with_sets(spark.read.parquet(f"{path}/labels"))
        _links_by_rare_shingles(labelled, percent, path).write.parquet(f"{path}/rare-links")
        links = component.toDF("a", "b").union(spark.read.parquet(f"{path}/rare-links"))
        component = connected_components(links).toDF("id", "component")

    linked = component.join(nodes.select("id", "least"), "id")
    least = linked.groupBy("component").agg(F.min("least").alias("of_all"))
    answers = nodes.join(linked.join(least, "component").select("id", "of_all"), "id", "left").where("times > 1 or of_all is not null")
    return (sketches.select("doc_id", *same).join(answers.select(*same, F.coalesce("of_all", "least").alias("component_id")), same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
