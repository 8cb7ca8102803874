"""Keyed JSON messages parse back to their rows."""

from __future__ import annotations

import json
import math

from tickwatch.functions import messages
from tickwatch.functions.expressions import series_key


def test_series_keys_quote_the_entity(spark):
    df = spark.createDataFrame([("a1", 5), ("a", 15), ('q"b', 10), ("ñ", 5)], "e string, w int")
    keys = [r[0] for r in df.select(series_key("e", "w")).collect()]
    assert keys == ['"a1"5', '"a"15', '"q\\"b"10', '"ñ"5']


def test_alarm_and_average_values_round_trip(spark):
    alarms = spark.createDataFrame([(1, "a", 5, 0.5), (2, "b", 10, math.inf)],
                                   "seq long, entityname string, windowtime int, deviation double")
    rows = messages.alarm_messages(alarms).collect()
    assert [r.msg_key for r in rows] == ['"a"5', '"b"10']
    parsed = [json.loads(r.msg_value) for r in rows]
    assert parsed[0] == {"entityname": "a", "windowtime": 5, "deviation": 0.5}
    assert parsed[1]["deviation"] == "Infinity"
    averages = spark.createDataFrame([(1, "a", 5, 100, 150.25)],
                                     "seq long, entityname string, windowtime int, window_start long, "
                                     "stockpriceavg double")
    value = json.loads(messages.average_messages(averages).collect()[0].msg_value)
    assert value == {"entityname": "a", "windowtime": 5, "stockpriceavg": 150.25}


def test_dedup_messages_carry_the_flag(spark):
    ticks = spark.createDataFrame([(1, "ça", 10.5, 7)],
                                  "seq long, entityname string, currentstockprice double, lastupdatedate long")
    r = messages.dedup_messages(ticks).collect()[0]
    assert r.msg_key == '"ça"'
    assert json.loads(r.msg_value) == {"entityname": "ça", "currentstockprice": 10.5, "lastupdatedate": 7,
                                       "isduplicate": False}
