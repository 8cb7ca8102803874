"""Each query with reference SQL returns exactly the rows of that SQL.

Run on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from tickwatch.plans import queries
from tickwatch.plans.oracle_sql import ORACLES

NAMES = sorted(n for n in ORACLES if hasattr(queries, n))
# The whole job's outputs are also checked on the clean smallest scale.
CORE = ["alarm_job", "average_updates_job", "dedup_stage_job", "duplicate_flag", "relative_deviation"]
CASES = [(n, "odd") for n in NAMES] + [(n, "sf0.001") for n in CORE]


@pytest.mark.parametrize("name,folder", CASES)
def test_query_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    df = getattr(queries, name)(spark, base)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(base, ORACLES[name])
    assert df.columns == cols
    extra, missing = diff(rows, expected, digits=12)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
