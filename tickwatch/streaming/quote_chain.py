"""The whole system as a chain of streams, from fetched quotes to alarms.

Each stage reads the topic that the stage before it writes, and has a
checkpoint and a state of its own, so any of them can stop and go on alone:

1. ``run_poll_stage``: snapshots of watched symbols become tick messages;
2. ``run_dedup_stage``: messages that are no usable tick are set aside with
   their reason, repeats are dropped, the rest goes on;
3. ``run_average_stage``: running averages and alarms.

The first stage numbers its messages in the order of the quotes. All later
messages carry that number, which decides the order everywhere, and by which
a message that a topic holds twice counts once.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tickwatch.functions.expressions import json_string_ascii, series_key
from tickwatch.operators.scan import MonitorScan
from tickwatch.plans.monitor import invalid_ticks, valid_ticks
from tickwatch.plans.rekey import number_in_order
from tickwatch.schemas import TickLayout, WindowSpec
from tickwatch.sources import wire
from tickwatch.sources.quotes import quote_ticks
from tickwatch.sources.topics import Topic, create_folder, publish_batch, read_topic
from tickwatch.streaming.monitor_stream import StreamPaths, landed_files
from tickwatch.streaming.state_log import read_state, save_state

LAYOUT = TickLayout(order="number", extras=("snapshot_id",))


@dataclass(frozen=True)
class ChainTopics:
    """The topics between and behind the stages."""

    ticks: Topic
    accepted: Topic
    averages: Topic
    alarms: Topic

    @classmethod
    def folders(cls, root: str) -> "ChainTopics":
        return cls(*(Topic(path=f"{root}/{name}") for name in ("ticks", "accepted", "averages", "alarms")))


def _messages(rows: DataFrame, key: Column, fields: Sequence[str]) -> DataFrame:
    """Keyed JSON messages in the message layout; ``number`` is the offset in a topic of one partition."""
    return rows.select(F.lit(0).alias("kpartition"), F.col("number").alias("koffset"), key.alias("msg_key"),
                       F.to_json(F.struct(*fields, "snapshot_id", "number")).alias("msg_value"),
                       F.current_timestamp().alias("msg_timestamp"))


def _run(source: DataFrame, process: Callable[[DataFrame, int], None], paths: StreamPaths) -> None:
    query = (source.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- quotes to tick messages

def poll_batch(spark: SparkSession, snapshots: DataFrame, batch_id: int, watchlist: DataFrame, topic: Topic,
               paths: StreamPaths) -> None:
    ticks = quote_ticks(snapshots, watchlist).join(snapshots.select("snapshot_id", "fetched_at"), "snapshot_id")
    placed = number_in_order(ticks.withColumn("partition", F.lit(0)), "partition", ["fetched_at", "snapshot_id"], "place")
    sent = spark.read.parquet(paths.state(batch_id - 1)).first().sent if batch_id > 0 else 0
    numbered = placed.withColumn("number", F.col("place") + sent)
    publish_batch(_messages(numbered, json_string_ascii("entityname"), ["entityname", "currentstockprice", "lastupdatedate"]),
                  topic, batch_id)
    placed.agg((F.count(F.lit(1)) + sent).alias("sent")).write.mode("overwrite").parquet(paths.state(batch_id))


def run_poll_stage(spark: SparkSession, source_dir: str, schema: T.StructType, watchlist: DataFrame, topics: ChainTopics,
                   paths: StreamPaths, max_files_per_trigger: int | None = None) -> None:
    """Send a tick message for every good fetch of a watched symbol that has landed in ``source_dir``.

    Files must land in the order of ``fetched_at``; within a batch the quotes
    are ordered by it, then by ``snapshot_id``.
    """
    snapshots = landed_files(spark, source_dir, max_files_per_trigger, schema)
    _run(snapshots, lambda b, i: poll_batch(spark, b, i, watchlist, topics.ticks, paths), paths)


# ---------------------------------------------------------------- tick messages to accepted ticks

def decoded_with_numbers(messages: DataFrame) -> DataFrame:
    """Decoded messages with the ``number`` and ``snapshot_id`` they carry; the offset stands in for a missing number."""
    def carried(name: str) -> Column:
        return F.get_json_object(F.col("msg_value").cast("string"), f"$.{name}").try_cast("long")

    decoded = wire.decode_messages(messages)
    return decoded.select("*", F.coalesce(carried("number"), "koffset").alias("number"), carried("snapshot_id").alias("snapshot_id"))


def dedup_batch(spark: SparkSession, messages: DataFrame, batch_id: int, topic: Topic, paths: StreamPaths) -> None:
    decoded = decoded_with_numbers(messages).checkpoint()
    ticks = decoded.where(F.col("reason").isNull()).drop("reason")
    rejects = ["number", "snapshot_id", "reason", "msg_key", "msg_value"]
    (decoded.where(F.col("reason").isNotNull()).select(*rejects).union(invalid_ticks(ticks).select(*rejects))
     .write.mode("overwrite").parquet(paths.batch_output("set_aside", batch_id)))
    # One window size is enough: this stage only needs the last time of each entity.
    scan = MonitorScan(valid_ticks(ticks), [WindowSpec(1)], LAYOUT, state=read_state(spark, paths.state, batch_id - 1)).materialize()
    accepted = scan.dedup_rows()
    publish_batch(_messages(accepted, json_string_ascii("entityname"),
                            ["entityname", "currentstockprice", "lastupdatedate", "isduplicate"]), topic, batch_id)
    save_state(scan, paths.state, batch_id)


def run_dedup_stage(spark: SparkSession, topics: ChainTopics, paths: StreamPaths) -> None:
    """Send on the ticks whose time differs from their entity's last one; set aside what is no usable tick."""
    create_folder(spark, topics.ticks)
    _run(read_topic(spark, topics.ticks, stream=True), lambda b, i: dedup_batch(spark, b, i, topics.accepted, paths), paths)


# ---------------------------------------------------------------- accepted ticks to averages and alarms

def average_batch(spark: SparkSession, messages: DataFrame, batch_id: int, specs: Sequence[WindowSpec], topics: ChainTopics,
                  paths: StreamPaths) -> None:
    ticks = decoded_with_numbers(messages).drop("msg_value").checkpoint()
    scan = MonitorScan(ticks, specs, LAYOUT, state=read_state(spark, paths.state, batch_id - 1)).materialize()
    updates = scan.named(scan.updates, ["_o", "_e", "windowtime", "stockpriceavg", "deviation", "alarm", "snapshot_id"]).persist()
    try:
        key = series_key("entityname", "windowtime")
        publish_batch(_messages(updates, key, ["entityname", "windowtime", "stockpriceavg"]), topics.averages, batch_id)
        publish_batch(_messages(updates.where("alarm"), key, ["entityname", "windowtime", "deviation"]), topics.alarms, batch_id)
    finally:
        updates.unpersist()
    save_state(scan, paths.state, batch_id)


def run_average_stage(spark: SparkSession, specs: Sequence[WindowSpec], topics: ChainTopics, paths: StreamPaths) -> None:
    """Send every running average and every alarm of the accepted ticks."""
    create_folder(spark, topics.accepted)
    _run(read_topic(spark, topics.accepted, stream=True), lambda b, i: average_batch(spark, b, i, specs, topics, paths), paths)


def read_series_topic(spark: SparkSession, topic: Topic, value: str) -> DataFrame:
    """``snapshot_id, entityname, windowtime`` and ``value`` of a topic of averages (stockpriceavg) or alarms (deviation)."""
    schema = f"snapshot_id bigint, number bigint, entityname string, windowtime int, {value} double"
    rows = read_topic(spark, topic).select(F.from_json(F.col("msg_value").cast("string"), schema).alias("m")).select("m.*")
    return rows.dropDuplicates(["number", "windowtime"]).select("snapshot_id", "entityname", "windowtime", value)
