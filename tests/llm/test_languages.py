"""Language models: a worked-out Kneser-Ney example, held-out texts and odd rows."""

import random

import numpy as np
import pytest

from tickwatch.llm.languages import (LanguageModel, _quantile, calibrated, fit_languages, judge_costs, kneser_ney,
                                     language_costs, tell_language)

#: Made-up languages: the letters that words take in turn.
SOUNDS = {"aa": ("bdg", "aou"), "bb": ("ptk", "aei"), "cc": ("szf", "iéü")}


def sentence(rng, lang, n):
    first, second = SOUNDS[lang]
    return " ".join("".join(rng.choice(first) + rng.choice(second) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.randint(3, 60)).title(), lang) for i, lang in enumerate(["aa", "bb", "bb", "cc"] * 60)]
    rows += [(900, None, "aa"), (901, "12 !", "zz"), (902, "bada", None), (903, "", "aa")] + rows[:20]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled)


def test_held_out_texts_get_their_language(spark, model):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang, 8), lang, "mine") for i, lang in enumerate([*SOUNDS] * 40)]
    told = tell_language(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"), model).collect()
    assert len(told) == len(rows) and all(r.language == r.lang and 0.5 < r.score <= 1 for r in told)
    assert np.mean([r.rejected for r in told]) < 0.05


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "12 + 3 —", "xyqw wqxj " * 40, "bada " * 50_000, "bada", "bada"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    told = {r.doc_id: r for r in tell_language(docs, model).collect()}
    assert all((told[i].language, told[i].score, told[i].bits, told[i].rejected) == ("und", 0, None, True) for i in range(4))
    assert told[4].language in model.languages and told[4].rejected
    assert told[5].language == told[6].language == told[7].language == "aa" and told[6].bits == pytest.approx(told[5].bits)
    assert tell_language(docs.limit(0), model).count() == 0


def test_nothing_learned(spark, labelled):
    nothing = fit_languages(labelled.where("lang is null"))
    assert {r.language for r in tell_language(labelled, nothing).collect()} == {"und"}


def test_chances_after_each_context_add_up_to_one(spark):
    words = spark.createDataFrame([("x", "ab", 5), ("x", "abc", 2), ("x", "cab", 1), ("x", "b", 1)], "lang string, word string, n long")
    own, left = (t.toPandas() for t in kneser_ney(words, 1000))
    assert set(own.gram.str.len()) == {1, 2, 3, 4, 5}
    sums = own.groupby(own.gram.str[:-1]).own.sum()
    assert np.allclose(sums + left.set_index("gram").left.reindex(sums.index), 1)
    # "b" comes after "a" and a word's start, "a" after "c" and a word's start, "c" after "b" and a word's start, and a
    # word's end after "b" and "c": 2 of 8 each, less the discount.
    single = own[own.gram.str.len() == 1].set_index("gram").own
    assert len(single) == 4 and single.nunique() == 1


def test_a_smaller_model_leaves_out_rare_grams(labelled, model):
    small = fit_languages(labelled, max_grams=200)
    assert len(small.hashes) < 300 < len(model.hashes)
    rows = tell_language(labelled.where("lang in ('aa', 'bb', 'cc') and text > ''"), small).collect()
    assert np.mean([r.language == r.lang for r in rows]) > 0.95


def test_every_labelled_text_counts_for_the_limit(spark):
    # Made-up costs: in 30,000 texts, 100 in a row are far less usual than the others.
    usual = spark.range(30_000).selectExpr("'aa' lang", "array(if(id between 500 and 599, 900D, 200D + id % 3), 1000D, 100D) costs")
    nothing = np.zeros(1, np.uint64), np.zeros((2, 2)), np.ones((2, 2))
    model = calibrated(LanguageModel(["aa", "bb"], *nothing), usual)
    bits = np.where((np.arange(30_000) >= 500) & (np.arange(30_000) < 600), 9.0, (200 + np.arange(30_000) % 3) / 100)
    assert model.mean[0] == pytest.approx(bits.mean(), rel=1e-12)
    assert model.spread[0] == pytest.approx(np.sqrt(np.mean((bits - bits.mean()) ** 2 * 100)))
    assert model.limit == pytest.approx((9 - bits.mean()) * 10 / model.spread[0])


def test_costs_give_the_same_verdict_as_texts(labelled, model):
    told = tell_language(labelled.drop("lang"), model)
    judged = judge_costs(language_costs(labelled.drop("lang"), model), model)
    columns = ["doc_id", "language", "score", "bits", "rejected"]
    assert sorted(judged.select(columns).collect(), key=str) == sorted(told.select(columns).collect(), key=str)


@pytest.mark.parametrize("n", [1, 2, 750, 60_000])
def test_the_quantile_is_exact(spark, n):
    values = np.random.default_rng(n).normal(size=n).round(3)
    rows = spark.createDataFrame([(float(v),) for v in values], "value double").repartition(3)
    assert _quantile(rows, 0.999, n) == pytest.approx(np.quantile(values, 0.999), abs=1e-12)
