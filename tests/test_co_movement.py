"""Correlations of daily changes equal a pair-by-pair computation, for any blocks."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tickwatch.plans.co_movement import co_moving_entities

FIRST_DAY = dt.date(2026, 1, 1)


def made_up_changes():
    rng = np.random.default_rng(3)
    market = rng.normal(size=40)
    series = {f"e{i}": market * (i % 3) + rng.normal(size=40) for i in range(9)}
    series["twin a"] = series["twin b"] = series["e1"]                       # a tie
    series["level"] = np.full(40, 0.25)                                       # never changes its change
    series["far"] = np.where(np.arange(40) == 39, 1e9, market * 1e-3 + 1)     # one value dwarfs the rest
    series["huge"] = market * 1e300
    rows = []
    for i, (name, changes) in enumerate(series.items()):
        for day, change in enumerate(changes):
            if (day * 7 + i) % 11 and not (name == "e8" and day > 11) and not (name == "e7" and day == 39):
                rows.append((name, FIRST_DAY + dt.timedelta(days=day), float(change)))
    return rows + [("e0", FIRST_DAY + dt.timedelta(days=99), math.inf), ("e0", FIRST_DAY + dt.timedelta(days=98), None)]


def pair_by_pair(rows, keep):
    series = {}
    for name, day, change in rows:
        if change is not None and math.isfinite(change):
            series.setdefault(name, {})[day] = change
    out = []
    for name, its in series.items():
        found = []
        for other, others in series.items():
            days = sorted(its.keys() & others.keys())
            a, b = (np.array([s[d] for d in days]) for s in (its, others))
            if other != name and len(days) >= 10 and len(set(a)) > 1 and len(set(b)) > 1:
                r = np.corrcoef(a / np.abs(a).max(), b / np.abs(b).max())[0, 1]
                found.append((-round(float(r), 9), other, len(days)))
        out += [(name, i, other, n, -r) for i, (r, other, n) in enumerate(sorted(found)[:keep], start=1)]
    return out


@pytest.mark.parametrize("block_entities", [4, 256])
def test_equal_to_pair_by_pair(spark, block_entities):
    rows = made_up_changes()
    found = co_moving_entities(spark.createDataFrame(rows, "entityname string, day date, change double"), keep=4,
                               block_entities=block_entities)
    got, expected = sorted(tuple(r) for r in found.collect()), sorted(pair_by_pair(rows, 4))
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in expected], abs=2e-9)


def test_no_changes(spark):
    assert co_moving_entities(spark.createDataFrame([], "entityname string, day date, change double")).collect() == []
