"""Topic folders round-trip keyed messages; Kafka columns map to the message layout."""

from __future__ import annotations

import datetime as dt

from tickwatch.sources import topics


def test_folder_topic_appends_and_reads_back(spark, scratch):
    df = spark.createDataFrame([('"a"5', '{"x": 1}'), ('"b"10', '{"x": 2}')], "key string, value string")
    path = f"{scratch}/topic"
    topics.write_topic(df, topics.Topic(path=path))
    topics.write_topic(df, topics.Topic(path=path))
    back = spark.read.parquet(path).collect()
    assert sorted((bytes(r.key), bytes(r.value)) for r in back) == sorted(
        [(b'"a"5', b'{"x": 1}'), (b'"b"10', b'{"x": 2}')] * 2)
