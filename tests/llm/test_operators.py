"""The corpus operators against brute force and exact round trips, on small rows with odd ones among them."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from tickwatch.llm import pseudonyms, repeated_text, secrets
from tickwatch.llm import similar_documents as similar
from tickwatch.llm.benchmark_filter import contaminated, find_benchmark_text
from tickwatch.llm.html_tree import parse_page
from tickwatch.llm.main_text import extract_main_text
from tickwatch.llm.nearest_vectors import nearest_vectors
from tickwatch.llm.packing import best_fit, pack_documents, word_tokenizer
from tickwatch.llm.quality import score_quality, train_quality_model
from tickwatch.llm.repeated_text import remove_repeated_text
from tickwatch.llm.sharding import shard_documents
from tickwatch.llm.similar_documents import similar_documents
from tickwatch.llm.suffix_arrays import suffix_array

DDL = "doc_id long, text string, size string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, null, empty and one very long text."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    texts = base + base[:6] + [base[0]] * 20 + [t + " tail" for t in base[:15]] + [None, "", "  \n", "é" * 300, sentence(rng, 4000)]
    texts += [f"{sentence(rng, 30)} {base[3]} {base[7]} {sentence(rng, 30)}" for _ in range(10)]
    return spark.createDataFrame([(i, t, "other column") for i, t in enumerate(texts)], DDL).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_shards_are_even_and_slots_gapless(docs, texts):
    rows = shard_documents(docs, n_shards=4).collect()
    sizes, slots = {}, {}
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 1
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and set(sizes) <= {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len(t.encode()) + 1 for t in texts.values())
    assert max(abs(s - sum(sizes.values()) / 4) for s in sizes.values()) <= longest
    assert shard_documents(docs.limit(0)).count() == 0


def groups_by_brute_force(texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root, before = {i: i for i in sets}, None
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while root != before:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_documents_match_brute_force(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == groups_by_brute_force(texts)


def test_documents_with_one_template(spark, monkeypatch):
    rng = random.Random(6)
    template = sentence(rng, 100)
    texts = {i: f"{template} {sentence(rng, rng.choice([5, 10, 15, 20, 80]))}" for i in range(150)}
    texts |= {i + 150: f"{texts[i]} {sentence(rng, 8)}" for i in range(0, 150, 3)}

    def bounded(ids, sets, percent, search=similar.link_part):
        assert len(ids) <= 60
        return search(ids, sets, percent)

    monkeypatch.setattr(similar, "link_part", bounded)
    monkeypatch.setattr(similar, "SHARED", 10)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table, part_rows=20).collect()}
    assert got == groups_by_brute_force(texts)


@pytest.mark.parametrize("length", [30, 110, 260])
def test_near_copies_with_two_changed_words(spark, length):
    """Copies of a short, a middling and a long text: few, some and nearly all pairs are similar enough."""
    rng = random.Random(length)
    original, texts = sentence(rng, length).split(), {}
    for i in range(120):
        words = list(original)
        for at in rng.sample(range(length), 2):
            words[at] = f"changed{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == groups_by_brute_force(texts)


def test_links_of_a_part_connect_what_is_similar():
    rng = np.random.default_rng(4)
    for _ in range(60):
        base = rng.integers(0, 1 << 40, (3, 30)).astype(np.uint64)
        sets = []
        for _ in range(rng.integers(2, 70)):
            tokens = base[rng.integers(3)].copy()
            changed = rng.integers(0, 30, rng.integers(0, 6))
            tokens[changed] = rng.integers(0, 1 << 40, len(changed)).astype(np.uint64)
            sets.append(np.unique(tokens[:rng.integers(1, 31)]))
        ids = rng.permutation(1000)[:len(sets)]
        label = {int(i): int(i) for i in ids}
        links = similar.link_part(ids, sets, 80)
        pairs = [(int(ids[a]), int(ids[b])) for a in range(len(sets)) for b in range(a) if similar._similar(sets[a], sets[b], 80)]
        assert {(max(p), min(p)) for p in links} <= {(max(p), min(p)) for p in pairs}

        def labels(links):
            root = dict(label)
            for a, b in links:
                old, new = root[a], root[b]
                root = {i: new if r == old else r for i, r in root.items()}
            return {frozenset(i for i in root if root[i] == r) for r in root.values()}

        assert labels(links) == labels(pairs) and len(links) == len(ids) - len(labels(links))


def test_repeated_and_missing_ids_count_as_rows(spark):
    one, two = sentence(random.Random(1), 60), sentence(random.Random(2), 60)
    rows = [(5, one), (5, two), (8, f"{one} end"), (None, two), (None, f"{two} end"), (None, "alone"), (7, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, ((r.doc_id, r.component_id) for r in found))) == sorted(
        map(repr, [(5, 5), (5, 5), (8, 5), (None, 5), (None, 5), (None, None), (7, 7)]))


def test_one_row_of_each_group_stays(spark):
    text = [sentence(random.Random(i), 50) for i in range(4)]
    rows = [(7, text[0]), (7, text[0]), (3, text[0]), (None, text[0]), (None, text[1]), (None, text[2]), (None, text[2]),
            (9, text[3]), (9, text[3]), (4, None), (None, ""), (None, "")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    want = [(3, text[0]), (None, text[1]), (None, text[2]), (9, text[3]), (4, None), (None, ""), (None, "")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, want))


def test_suffix_array_matches_sorting():
    rng = random.Random(2)
    for text in [b"", b"a", b"aaaa", b"banana", *(bytes(rng.choices(b"ab\x00\xff", k=rng.randint(2, 80))) for _ in range(100))]:
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("shard_bytes", [2 << 20, 1000])
def test_repeated_text_matches_brute_force(docs, texts, shard_bytes):
    seen = {}
    data = {i: t.encode() for i, t in texts.items()}
    for b in data.values():
        for k in range(len(b) - 99):
            seen[b[k:k + 100]] = seen.get(b[k:k + 100], 0) + 1
    for r in remove_repeated_text(docs, length=100, shard_bytes=shard_bytes).collect():
        b = data[r.doc_id]
        gone = {j for k in range(len(b) - 99) if seen[b[k:k + 100]] > 1 for j in range(k, k + 100)}
        assert r.kept == bytes(x for j, x in enumerate(b) if j not in gone) and r.n_bytes == len(b)


@pytest.mark.parametrize("shard_bytes", [2 << 20, 300])
def test_repeated_text_of_rows_with_missing_and_repeated_ids(spark, shard_bytes):
    a, b, c, d = (sentence(random.Random(i), 60) for i in range(4))
    rows = [(None, a), (None, a), (None, b), (5, c), (5, d), (5, d), (6, f"{b[:150]} end"), (None, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(repr((r.doc_id, r.kept.decode())) for r in
                   remove_repeated_text(table, length=100, shard_bytes=shard_bytes).collect())
    assert found == sorted(map(repr, [(None, ""), (None, ""), (None, b[150:]), (5, c), (5, ""), (5, ""), (6, " end"),
                                      (None, ""), (None, "")]))


def test_no_suffix_array_exceeds_its_bound(spark, monkeypatch):
    rng = random.Random(8)
    passage = sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}") for i in range(60)]

    def bounded(texts, length, search=repeated_text.repeated_windows):
        assert sum(map(len, texts)) <= 10_000
        return search(texts, length)

    monkeypatch.setattr(repeated_text, "repeated_windows", bounded)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.kept.decode() for r in remove_repeated_text(table, length=100, shard_bytes=5000).collect()}
    assert all(len(kept[i]) <= len(text) - len(passage) and passage[:100] not in kept[i] for i, text in rows)


def test_benchmark_windows(spark):
    items = spark.createDataFrame([(1, "One two, THREE four five"), (2, "alpha beta"), (3, None), (None, "gamma delta")],
                                  "item_id long, text string")
    rows = [(1, "x one two three four y"), (2, "ALPHA-beta and one two three"), (3, None), (4, "alpha betas"), (5, "gamma delta")]
    found = find_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string"), items, window=4)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.bad) for r in found.withColumn("bad", contaminated()).collect()}
    assert got == {1: (6, 4, [1], True), 2: (6, 2, [2], True), 3: (0, 0, [], False), 4: (2, 0, [], False), 5: (2, 2, [], True)}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 40) if i % 3 else re.sub(" ", "!! ", sentence(rng, 40)).upper(), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    model = train_quality_model(table.drop("quality"), table.where("doc_id < 200").select("doc_id", "quality"))
    scored = score_quality(table, model).collect()
    right = [(r.score >= 0.7) == (r.quality == 1) for r in scored if 200 <= r.doc_id < 900]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in scored)


def test_secrets_equal_a_full_search(spark):
    # Made-up credentials.
    rows = [(1, 'é password: token: abcdefgh, API_KEY = "abc123def"'), (2, "AKIA" + "Z9" * 8 + " " + "0af" * 9), (3, None),
            (4, "ghp_" + "a1" * 20), (5, "secret=short secret=longer1")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets]
             for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        want = [(m.start(), k, m.end(), r.kind) for k, r in enumerate(secrets.BASE_RULES + secrets.PREFIX_RULES)
                for m in re.finditer(r.pattern, text or "", r.flags) if len(m[r.group]) >= r.least]
        assert found[i] == [(kind, s, e) for s, _, e, kind in sorted(want)]
    assert found[2] and found[4] and len(found[5]) == 1


def test_pseudonyms_keep_format_and_link():
    key = b"made-up key"
    for size in (1, 2, 7, 100):
        assert sorted(pseudonyms.permute(i, size, key, "t") for i in range(size)) == list(range(size))
    # Made-up personal data.
    text = "card 4418452524842581 and 4418-4525-2484-2581, 1999-02-28, not 1999-02-30, mail a.b7@example.com, id4418452524842581"
    new, found = pseudonyms.replace_personal(text, key)
    first, second = re.findall(r"[0-9]{16}|[0-9]{4}(?:-[0-9]{4}){3}", new)[:2]
    assert first == second.replace("-", "") != "4418452524842581" and int(first[-1]) == pseudonyms.check_digit(first[:-1])
    assert [f["kind"] for f in found] == ["card", "card", "date", "mail"] and "not 1999-02-30" in new and "id4418452524842581" in new


@pytest.mark.parametrize(("text", "values"), [
    # Made-up or published example numbers.
    ("pay 4111 1111 1111 1111 123 now", ["4111 1111 1111 1111"]),
    ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]),
    ("4111-1111-1111-1111 1", ["4111-1111-1111-1111"]),
    ("3782 822463 10005 1234", ["3782 822463 10005"]),
    *((f"no {n} 4111 1111 1111 1111", ["4111 1111 1111 1111"]) for n in range(10, 18)),
    ("BE68 5390 0754 7034 EUR", ["BE68 5390 0754 7034"]),
    ("BE68 5390 0754 7034 EURO 100", ["BE68 5390 0754 7034"]),
    ("born 1985-03-12T10:00", ["1985-03-12"]),
    ("1985-03-12Test", []),
])
def test_values_before_other_text_are_found(text, values):
    new, found = pseudonyms.replace_personal(text, b"made-up key")
    assert [text[f["start"]:f["end"]] for f in found] == values and not any(v in new for v in values)


def test_packed_pieces_hold_every_id_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, pieces, filled = Tokenizer.from_file(path), {}, {}
    for r in pack_documents(docs, word_tokenizer(path), size=64).collect():
        pieces.setdefault(r.doc_id, {})[r.start] = r.ids
        filled.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for i, text in texts.items():
        want = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], np.uint32).tobytes()
        assert b"".join(pieces[i][s] for s in sorted(pieces[i])) == want
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert best_fit([5, 4, 3, 2, 1], 5)[1] == 3


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 16))
    x[5:30] = x[5]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0, k=5).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for q in range(0, 600, 50):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len({int(i) for i in np.lexsort((np.arange(600), distance))[:5]} & set(found[q]))
        assert all(abs(distance[i] - s) < 1e-12 for i, s in found[q].items())
    assert set(found) == set(range(0, 600, 50)) and hits >= 0.9 * 60


@pytest.mark.parametrize("n", [2, 8, 14])
def test_few_vectors_meet_all_others(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.lit(True), k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    for q in range(n):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert [found[q][rank] for rank in sorted(found[q])] == [i for i in np.argsort(distance).tolist() if i != q][:10]


def test_vectors_beside_a_dense_cluster_meet_it(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 16))
    x[:300] = x[0] + 1e-6 * rng.normal(size=(300, 16))
    x[300:340] = x[0] + 0.3 * rng.normal(size=(40, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id").between(300, 339), k=5, curves=1).collect()
    hits = 0
    for q in range(300, 340):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(np.argsort(distance)[:5].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 100  # most of them on a single curve


def test_main_text(spark):
    html = ('<html><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>'
            "<article><h1>Title &amp; more</h1><p>First  long paragraph, with words, and more words in it.<p>Second one,\n with "
            "<b>bold</b> text and a few more words.</article><div class=comments><p>Nice post, thanks for it.</p></div>"
            "<footer>Legal text</footer></body></html>")
    rows = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<div")], "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert got[1] == ("Title & more\n\nFirst long paragraph, with words, and more words in it.\n\n"
                      "Second one, with bold text and a few more words.")
    assert got[2] == got[3] == ""



def test_dates_keep_their_form():
    """Made-up dates; the key is one for tests."""
    for text in ["28/02/1999", "2/3/1999", "2/13/1999", "12/3/1999", "02/3/1999", "10/11/2001", "5.7.1980", "05.07.1980", "1985-03-12"]:
        new = pseudonyms.date(text, b"test")
        assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", text) and new != text
        assert new == pseudonyms.date(text, b"test")
    first_days = [f"{d}/{m}/1999" for d in range(13, 29) for m in range(1, 13)]
    assert len({pseudonyms.date(t, b"test") for t in first_days}) == len(first_days)
    assert pseudonyms.date("31/02/1999", b"test") is None
    text, found = pseudonyms.replace_personal("call 0170 1234567 or write to .joe@example.com", b"test")
    assert [f["kind"] for f in found] == ["phone", "mail"] and re.fullmatch(r"call \d{4} \d{7} or write to \.[a-z]{3}@example\.com", text)


def test_long_odd_inputs_take_seconds():
    start = time.perf_counter()
    for mark in ".-+_":
        assert pseudonyms.replace_personal("7" + mark * 1_000_000, b"test") == ("7" + mark * 1_000_000, [])
    assert len(parse_page("<p><table><td>" + "<div>" * 100_000 + "x")) > 100_000
    assert len(parse_page("<p>" + "<span>" * 100_000 + "x</b><div>y")) == 3
    assert time.perf_counter() - start < 30
