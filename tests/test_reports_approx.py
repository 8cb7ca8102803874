"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from compare import duckdb_rows
from tickwatch.plans import queries
from tickwatch.plans.oracle_sql import RELATIVE_DEVIATION_SQL

VALID = """SELECT DISTINCT seq, entityname, currentstockprice, lastupdatedate FROM price_ticks
WHERE entityname IS NOT NULL AND currentstockprice IS NOT NULL AND lastupdatedate IS NOT NULL
  AND NOT isnan(currentstockprice) AND lastupdatedate > 0 AND lastupdatedate < 10000000000"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_entities_per_day_within_five_percent(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    _, exact = duckdb_rows(base, f"""SELECT DATE '1970-01-01' + CAST(floor(lastupdatedate / 86400) AS INTEGER),
        count(*), count(DISTINCT entityname) FROM ({VALID}) GROUP BY 1""")
    got = {r.day: (r.ticks, r.entities) for r in queries.approx_distinct_entities_daily(spark, base).collect()}
    assert set(got) == {e[0] for e in exact}
    for day, ticks, entities in exact:
        assert got[day][0] == ticks
        assert abs(got[day][1] - entities) <= 0.05 * entities


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_entities_within_bounds(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    _, exact = duckdb_rows(base, f"SELECT entityname, count(*) FROM ({VALID}) GROUP BY 1 ORDER BY 2 DESC")
    n = sum(c for _, c in exact)
    counts = dict(exact)
    got = {r.entityname: r.ticks for r in queries.approx_top_entities(spark, base).collect()}
    assert len(got) == min(10, len(exact))
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n
    tenth = exact[min(10, len(exact)) - 1][1]
    for name, c in exact:
        if c > tenth + 0.002 * n:
            assert name in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deviation_quantiles_within_one_percent(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    _, devs = duckdb_rows(base, f"SELECT windowtime, deviation FROM ({RELATIVE_DEVIATION_SQL}) "
                                "WHERE deviation IS NOT NULL AND isfinite(deviation)")
    by_size = {}
    for w, d in devs:
        by_size.setdefault(w, []).append(d)
    got = {r.windowtime: r for r in queries.approx_deviation_quantiles(spark, base).collect()}
    assert set(got) == set(by_size)
    for w, values in by_size.items():
        values.sort()
        assert got[w].n == len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[math.ceil(q * len(values)) - 1]
            est = getattr(got[w], field)
            if exact == 0:
                assert est == 0
            else:
                assert abs(est - exact) <= 0.01 * abs(exact)
