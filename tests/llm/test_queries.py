"""The corpus jobs over a folder of tables, against plain Python over the same rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from tickwatch.llm import queries
from .test_operators import groups_by_brute_force, sentence

BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
DOCUMENTS = "doc_id long, text string, lang string, source string"


def made_up_tables():
    rng = random.Random(11)
    items = [sentence(rng, n) for n in (30, 13, 4)] + [None, "", "..."]
    base = [sentence(rng, 60) for _ in range(12)]
    texts = base + base[:4] + [f"{t} tail" for t in base[:6]] + [None, "", " \n", "é" * 150]
    texts += [f"{base[5]} {base[6]} {sentence(rng, 40)}", f"{sentence(rng, 20)} {items[0].upper()}", f"{sentence(rng, 900)} {items[1]}",
              f"x {items[2]}, y", " ".join(items[0].split()[3:18]),
              # Invented credentials.
              f"password = 'hunter2hunter2' token:abc API_KEY=\"{'Zz9' * 9}\" AKIA{'Q7' * 10} {'0af' * 9} secret: deadbeef{'0' * 24}"]
    return [(i * 3, t, "en", "web") for i, t in enumerate(texts)], list(zip((100, 20, 3, 7, 8, 9), items))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    documents, items = made_up_tables()
    spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t, *_ in made_up_tables()[0]}


def by_document(rows):
    return {r.doc_id: r for r in rows.collect()}


def test_shards(spark, tables, texts):
    rows = queries.document_shards(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes = [0] * 8
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r.size
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s in range(8) for i in range(sum(r.shard == s for r in rows))}
    assert max(sizes) - min(sizes) <= max(len(t.encode()) + 1 for t in texts.values())


def test_near_duplicates(spark, tables, texts):
    found = by_document(queries.near_duplicates(spark, tables))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == groups_by_brute_force(texts)


def test_secrets(spark, tables, texts):
    found = by_document(queries.document_secrets(spark, tables))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGNED, text) if len(m[2]) >= 6]
        for place, kind, pattern, least in [(1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)]:
            spans += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        counts = tuple(sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex"))
        r = found[i]
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (*counts, hashlib.sha256(joined.encode()).hexdigest())
        assert set(joined.split(",")) <= set(r.spans.split(","))


def test_repeated_text(spark, tables, texts):
    seen = {}
    for t in texts.values():
        data = t.encode()
        for k in range(len(data) - 199):
            seen[data[k:k + 200]] = seen.get(data[k:k + 200], 0) + 1
    found = by_document(queries.repeated_text(spark, tables))
    for i, t in texts.items():
        data, gone = t.encode(), set()
        for k in range(len(data) - 199):
            if seen[data[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        kept = bytes(x for j, x in enumerate(data) if j not in gone)
        runs = sum(j - 1 not in gone for j in gone)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), len(gone), runs, hashlib.sha256(kept).hexdigest())


def test_benchmark_contamination(spark, tables, texts):
    def words(text):
        return re.findall(BENCHMARK_WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in made_up_tables()[1]:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(item)
    found = by_document(queries.benchmark_contamination(spark, tables))
    for i, text in texts.items():
        w, hit, items = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[tuple(w[k:k + n])]
        r = found[i]
        ids = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(w), len(hit), len(items), ids, bool(hit) and 20 * len(hit) >= len(w))


@pytest.mark.parametrize("job", [queries.document_shards, queries.near_duplicates, queries.document_secrets,
                                 queries.repeated_text, queries.benchmark_contamination])
def test_no_documents(spark, tmp_path, job):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert job(spark, str(tmp_path)).collect() == []
