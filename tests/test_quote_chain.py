"""The chained streams against the sequential model, with stages that stop, lag behind and get messages twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

import model
from tickwatch.schemas import WindowSpec
from tickwatch.streaming import quote_chain as chain

BASE = 1_770_000_000
SPECS = [WindowSpec(1, 0.05, 1), WindowSpec(5, 0.0, 5)]
PRICE = "struct<regularMarketPrice double, regularMarketTime bigint>"
DDL = f"snapshot_id bigint, symbol string, fetched_at timestamp, price {PRICE}, fetch_error string"


def made_up_quotes():
    """Two symbols of one entity, a busy one, repeats, late quotes, failed fetches and unusable prices and times."""
    rows = []
    for i in range(240):
        symbol = ["A", "A2", "B", "B", "B", "OFF", "NONE"][i % 7]
        price, time = 50.0 + (i * 31) % 19, BASE + i // 2 * 7 - (500 if i % 23 == 0 else 0)
        if i % 40 == 11:
            price = float("nan") if i % 80 == 11 else float("inf")
        if i % 50 == 9:
            time = [0, -5, 10**11][i // 50 % 3]
        quote = None if i % 31 == 5 else (None if i % 37 == 3 else price, time)
        # Ids do not follow the fetch times, and two quotes share each time.
        rows.append((1000 - i, symbol, dt.datetime(2026, 2, 2) + dt.timedelta(seconds=i // 2), quote, None))
    return rows


def test_a_published_batch_is_not_sent_again(spark, scratch):
    topic = chain.ChainTopics.folders(scratch).ticks
    message = spark.createDataFrame([(0, 5, "k", "v")], "kpartition int, koffset long, msg_key string, msg_value string")
    for _ in range(2):
        chain.publish_batch(message.withColumn("msg_timestamp", F.current_timestamp()), topic, 3)
    assert [r.koffset for r in chain.read_topic(spark, topic).collect()] == [5]
    assert os.listdir(topic.path) == ["batch-000000003"]
