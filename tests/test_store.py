"""The last-tick store: compaction, upserts against a Python model, reruns."""

from __future__ import annotations

import json
import os

from tickwatch.plans import queries, store
from tickwatch.sources.releases import current_release
from tickwatch.sources.tables import read_table

STORE_SCHEMA = ("store_offset long, msg_key string, entityname string, currentstockprice double, "
                "lastupdatedate long, isduplicate boolean")
TICK_SCHEMA = "seq long, entityname string, currentstockprice double, lastupdatedate long"


def _valid(t):
    import math
    return (t[1] is not None and t[2] is not None and t[3] is not None and not math.isnan(t[2])
            and 0 < t[3] < 10**10)


def model_upsert(store_rows, ticks):
    newest = {}
    for r in sorted(store_rows, key=lambda r: r[0]):
        newest[r[1]] = r
    state = {k: (r[2], r[3], r[4]) for k, r in newest.items() if r[2] is not None}
    seen = set()
    for t in sorted(ticks, key=lambda t: t[0]):
        if not _valid(t) or t[0] in seen:
            continue
        seen.add(t[0])
        key = json.dumps(t[1], ensure_ascii=True)
        if key in state and state[key][2] == t[3]:
            continue
        state[key] = (t[1], t[2], t[3])
    return sorted((k, *v) for k, v in state.items())


def test_upsert_matches_the_model_on_built_rows(spark):
    store_rows = [
        (1, '"a"', "a", 10.0, 100, False),
        (2, '"a"', "a", 11.0, 110, False),
        (3, '"b"', None, None, None, None),          # delete marker
        (4, '"\\u00e7a"', "ça", 5.0, 50, False),
        (5, '"gone"', "gone", 1.0, 1, False),
        (6, '"gone"', None, None, None, None),
    ]
    ticks = [
        (1, "a", 12.0, 110),     # same time as the stored record: dropped
        (2, "a", 13.0, 120),
        (3, "b", 1.0, 5),
        (4, "ça", 6.0, 50),      # same time as stored: dropped
        (5, "new", 2.0, 7),
        (5, "new", 2.0, 7),      # a copy
        (6, None, 1.0, 1),
    ]
    got = sorted(tuple(r) for r in store.latest_tick_upsert(
        spark, spark.createDataFrame(store_rows, STORE_SCHEMA), spark.createDataFrame(ticks, TICK_SCHEMA)).collect())
    assert got == model_upsert(store_rows, ticks)


def test_upsert_matches_the_model_on_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        store_rows = [tuple(r) for r in read_table(spark, base, "dedup_store").select(
            "store_offset", "msg_key", "entityname", "currentstockprice", "lastupdatedate").collect()]
        ticks = [tuple(r) for r in read_table(spark, base, "price_ticks").select(
            "seq", "entityname", "currentstockprice", "lastupdatedate").collect()]
        got = sorted(tuple(r) for r in queries.latest_tick_upsert(spark, base).collect())
        assert got == model_upsert(store_rows, ticks)


def test_rerunning_an_upsert_changes_nothing(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    path = f"{scratch}/store"
    store.compact_store(spark, f"{base}/dedup_store.parquet", path)
    ticks = read_table(spark, base, "price_ticks")
    store.run_upsert(spark, path, ticks)
    first = sorted(tuple(r) for r in store.read_store(spark, path).collect())
    store.run_upsert(spark, path, ticks)
    assert sorted(tuple(r) for r in store.read_store(spark, path).collect()) == first


def test_ascii_keys_match_the_json_writer(spark):
    names = ["norvale", "ça", "naïve co", 'quote"s', "emoji \U0001F600", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(store.json_string_ascii("n")).collect()]
    assert got == [None if n is None else json.dumps(n, ensure_ascii=True) for n in names]


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, data_dir, scratch):
    path = f"{scratch}/store"
    store.compact_store(spark, os.path.join(data_dir, "sf0.001", "dedup_store.parquet"), path)
    before = current_release(spark, path).parts
    rows = {r.msg_key: r for r in store.read_store(spark, path).collect()}
    store.run_upsert(spark, path, spark.createDataFrame([(1, "made-up entity", 5.0, 77)], TICK_SCHEMA))
    after = current_release(spark, path).parts
    assert len([bucket for bucket in after if after[bucket] != before.get(bucket)]) == 1
    new = {r.msg_key: r for r in store.read_store(spark, path).collect()}
    assert new.pop('"made-up entity"').lastupdatedate == 77
    values = store.STORE_COLUMNS
    assert {k: [r[c] for c in values] for k, r in new.items()} == {k: [r[c] for c in values] for k, r in rows.items()}


def test_an_empty_store_takes_ticks(spark, scratch):
    spark.createDataFrame([], STORE_SCHEMA).write.parquet(f"{scratch}/log")
    store.compact_store(spark, f"{scratch}/log", f"{scratch}/store")
    assert store.read_store(spark, f"{scratch}/store").count() == 0
    store.run_upsert(spark, f"{scratch}/store", spark.createDataFrame([(1, "a", 5.0, 77)], TICK_SCHEMA))
    assert [r.entityname for r in store.read_store(spark, f"{scratch}/store").collect()] == ["a"]
