"""Ticks as messages and per window size, on a few made-up ticks."""

import json

from tickwatch.plans import queries

TICKS = [(1, 'a "b"', 1.5, 1_770_000_000), (1, 'a "b"', 1.5, 1_770_000_000), (2, "é", 2.0, 1_770_000_001),
         (3, "é", 9.0, 1_770_000_001), (4, None, 1.0, 1_770_000_002)]


def write_tables(spark, folder):
    spark.createDataFrame(TICKS, "seq long, entityname string, currentstockprice double, lastupdatedate long") \
        .write.parquet(f"{folder}/price_ticks.parquet")
    spark.createDataFrame([(5, 0.1, 5), (10, 0.2, 10)], "windowtime int, tolerance double, grace_minutes int") \
        .write.parquet(f"{folder}/window_specs.parquet")


def test_ticks_encode_and_fan_out(spark, scratch):
    write_tables(spark, scratch)
    sent = [(json.loads(r.key), json.loads(r.value)) for r in queries.keyed_json_encode(spark, scratch).collect()]
    fields = ("entityname", "currentstockprice", "lastupdatedate")
    assert sorted(sent, key=str) == sorted(((t[1], dict(zip(fields, t[1:], strict=True))) for t in TICKS[1:4]), key=str)

    fanned = {(r.seq, r.windowtime, r.tolerance, r.series_key) for r in queries.window_fanout(spark, scratch).collect()}
    assert fanned == {(seq, size, tolerance, f"{json.dumps(entity, ensure_ascii=False)}{size}")
                      for seq, entity in ((1, 'a "b"'), (2, "é")) for size, tolerance in ((5, 0.1), (10, 0.2))}
