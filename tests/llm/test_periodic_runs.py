"""Periodic runs against brute force over made-up word lists, and what happens with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwatch.llm.periodic_runs import collapse_runs, find_runs
from tickwatch.llm.queries import periodic_runs


def runs_by_brute_force(words, shortest):
    """``{(start, end): least period}`` from comparing all words with those one period later."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(shortest, 2 * period):
                runs.setdefault((i, j + period), period)
            i = j + 1
    return runs


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(700):
        shortest, texts = rng.choice([2, 3, 5, 12, 12, 13]), []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.choice([0, 1, 12, 30, 80]))]
            if words and rng.random() < 0.6:
                at = rng.randrange(len(words))
                period = rng.randint(1, max(1, (len(words) - at) // 2))
                words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
            texts.append(words)
        ends = np.cumsum([len(t) for t in texts])
        found = find_runs(np.array(sum(texts, []), np.int64), ends, shortest)
        want = {(a + end - len(t), b + end - len(t), p) for t, end in zip(texts, ends.tolist(), strict=True)
                for (a, b), p in runs_by_brute_force(t, shortest).items()}
        assert set(zip(*(x.tolist() for x in found), strict=True)) == want


def test_collapsed_texts_keep_one_period(spark):
    texts = {0: "x  a b c a b c\ta b c a b c y ", 1: None, 2: "", 3: " \n ", 4: "to " * 12, 5: "to " * 11, 6: "é ü " * 3000 + "end",
             7: "x  a b c a b c\ta b c a b c y "}
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()] + [(None, "one two", "mine")], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in rows[0].runs] == [(1, 12, 3)] and rows[0].collapsed == "x a b c y"
    assert rows[7].collapsed == rows[0].collapsed
    assert all(rows[i].runs == [] and rows[i].collapsed == "" and rows[i].n_words == 0 for i in (1, 2, 3))
    assert rows[4].collapsed == "to" and rows[5].collapsed == texts[5].strip() and rows[5].runs == []
    assert rows[6].collapsed == "é ü end" and rows[6].n_words == 6001
    assert rows[None].collapsed == "one two"
    assert collapse_runs(docs.limit(0)).count() == 0


def test_the_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a " * 13 + "x y " * 7 + "z"), (2, "no run")], "doc_id long, text string")
    first, second = periodic_runs(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 13, 14, 2, 7000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == docs.select(F.sha2(F.lit(""), 256)).first()[0]


@pytest.mark.parametrize("words", [np.zeros(50_000, np.int64), np.arange(50_000) % 2, np.arange(50_000) % 20_000])
def test_long_periodic_texts_have_one_run(words):
    assert [len(x) for x in find_runs(words, np.array([len(words)]), 12)] == [1, 1, 1]
