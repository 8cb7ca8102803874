"""Bounded-memory summaries against exact answers on rows built here."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tickwatch.operators.sketches import heavy_hitters, log_histogram_quantiles, nearest_rank


def test_heavy_hitters_undercount_by_at_most_n_over_k_plus_one(spark):
    rng = random.Random(7)
    keys = ["hot"] * 3000 + [f"k{rng.randint(0, 400)}" for _ in range(6000)] + ["warm"] * 900
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "e string").repartition(5)
    k = 50
    est = {r.e: r.estimate for r in heavy_hitters(df, "e", k).collect()}
    exact = {}
    for key in keys:
        exact[key] = exact.get(key, 0) + 1
    bound = len(keys) / (k + 1)
    for key, n in exact.items():
        e = est.get(key, 0)
        assert n - bound <= e <= n
    assert "hot" in est and "warm" in est


def _exact_rank(values, q):
    vals = sorted(values)
    return vals[math.ceil(q * len(vals)) - 1]


def test_log_histogram_quantiles_are_within_relative_error(spark):
    rng = random.Random(3)
    vals = [0.0] * 30 + [rng.lognormvariate(-4, 2) for _ in range(3000)] + [-rng.random() for _ in range(200)]
    df = spark.createDataFrame([(1 if i % 2 else 2, v) for i, v in enumerate(vals)], "g int, v double")
    qs = [0.01, 0.5, 0.9, 0.99]
    got = {(r.g, r.q): r.estimate for r in log_histogram_quantiles(df, ["g"], "v", qs, alpha=0.005).collect()}
    for g in (1, 2):
        group = [v for i, v in enumerate(vals) if (1 if i % 2 else 2) == g]
        for q in qs:
            exact = _exact_rank(group, q)
            est = got[(g, q)]
            if exact == 0:
                assert est == 0
            else:
                assert abs(est - exact) <= 0.005 * abs(exact) * 1.0000001


def test_nearest_rank_is_exact_with_ties_zero_and_infinity(spark):
    rng = random.Random(11)
    vals = [0.0] * 50 + [1.5] * 40 + [rng.uniform(-1, 3) for _ in range(500)] + [math.inf] * 7
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "v double")
    for q in (0.01, 0.5, 0.9, 0.99, 1.0):
        row = nearest_rank(df.withColumn("g", F.lit(0)), ["g"], "v", q).collect()
        assert len(row) == 1 and row[0].n == len(vals)
        assert row[0].value == _exact_rank(vals, q)
