"""Wire form of the outputs: one keyed JSON message per row.

Averages and alarms are keyed by the JSON-quoted entity followed by the
window size (``"norvale"5``); deduplicated ticks by the JSON-quoted entity.
Values are JSON objects with exactly the record's fields: no window bounds,
no arrival order. An infinite deviation is written as the string
``"Infinity"``, as Spark's JSON writer does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwatch.functions.expressions import json_string, series_key


def average_messages(averages: DataFrame) -> DataFrame:
    """(seq, windowtime, msg_key, msg_value) for average updates."""
    value = F.to_json(F.struct("entityname", F.col("windowtime").cast("int").alias("windowtime"), "stockpriceavg"))
    return averages.select("seq", "windowtime", series_key("entityname", "windowtime").alias("msg_key"),
                           value.alias("msg_value"))


def alarm_messages(alarms: DataFrame) -> DataFrame:
    """(seq, windowtime, msg_key, msg_value) for alarms."""
    value = F.to_json(F.struct("entityname", F.col("windowtime").cast("int").alias("windowtime"), "deviation"))
    return alarms.select("seq", "windowtime", series_key("entityname", "windowtime").alias("msg_key"),
                         value.alias("msg_value"))


def dedup_messages(accepted: DataFrame) -> DataFrame:
    """(seq, msg_key, msg_value) for accepted ticks of the deduplicated stream."""
    value = F.to_json(F.struct("entityname", "currentstockprice", "lastupdatedate",
                               F.lit(False).alias("isduplicate")))
    return accepted.select("seq", json_string("entityname").alias("msg_key"), value.alias("msg_value"))


def keyed_messages(df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Generic (key, value) encoding: the key columns as a JSON array text when
    there are several, else the one key as a JSON string; the value as a JSON object."""
    if len(key_cols) == 1:
        key = json_string(key_cols[0])
    else:
        key = F.to_json(F.array(*[F.col(c).cast("string") for c in key_cols]))
    return df.select(key.alias("key"), F.to_json(F.struct(*value_cols)).alias("value"))
