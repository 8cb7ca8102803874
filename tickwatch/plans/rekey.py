"""Rewrite a tick topic into more partitions, keyed by the entity each message names.

A wrong key splits an entity's state, and few partitions limit how far the
monitor scales out. The new topic keeps every value and timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwatch.functions.expressions import json_string_ascii
from tickwatch.session import checkpoint_root
from tickwatch.sources import wire

# Offsets have no gaps, so ranges of this many hold equally many messages.
OFFSETS_PER_RANGE = 100_000


@dataclass(frozen=True)
class RekeyOutputs:
    topic: str
    quarantine: str
    positions: str


def with_reached_time(messages: DataFrame) -> DataFrame:
    """Add ``reached``, the largest timestamp of the partition up to each message.

    The running maximum is taken within ranges of offsets and joined with the
    maximum of the ranges before, so a partition is never one task.
    """
    rows = messages.withColumn("_range", F.floor(F.col("koffset") / OFFSETS_PER_RANGE))
    earlier = Window.partitionBy("kpartition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("kpartition", "_range").agg(F.max("msg_timestamp").alias("_max")).select(
        "kpartition", "_range", F.max("_max").over(earlier).alias("_before"))
    so_far = Window.partitionBy("kpartition", "_range").orderBy("koffset").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_within", F.max("msg_timestamp").over(so_far)).join(before, ["kpartition", "_range"]).select(
        *messages.columns, F.greatest("_within", "_before").alias("reached"))


def number_in_order(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in ``order``.

    The rows are cut into sorted ranges, which the checkpoint fixes; each
    range starts at the group's count in the ranges before it.
    """
    cut = rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "_part").count().select(
        group, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return cut.withColumn("_n", within).join(starts, [group, "_part"]).select(
        *rows.columns, (F.col("_start") + F.col("_n") - 1).alias(name))


def run_rekey(spark: SparkSession, messages: DataFrame, out_dir: str, partitions: int = 16) -> RekeyOutputs:
    """Write the new topic, the messages left out with their reason, and where each message went.

    Messages keep the order in which their old partitions reached their time,
    so those of one old partition stay in order. A missing key is no fault here.
    """
    checkpoint_root(spark)
    out = RekeyOutputs(f"{out_dir}/topic", f"{out_dir}/quarantine", f"{out_dir}/positions")
    decoded = wire.decode_messages(wire.distinct_messages(messages), need_key=False)
    timed = with_reached_time(decoded.select("kpartition", "koffset", "msg_timestamp", "msg_key", "msg_value",
                                             "entityname", "reason")).checkpoint()
    timed.where("reason is not null").select("kpartition", "koffset", "reason", "msg_timestamp", "msg_key", "msg_value") \
        .write.mode("overwrite").parquet(out.quarantine)
    keyed = timed.where("reason is null").select(
        "kpartition", "koffset", "entityname", json_string_ascii("entityname").alias("new_key"),
        F.pmod(F.xxhash64("entityname"), F.lit(partitions)).cast("int").alias("new_partition"),
        "reached", "msg_timestamp", "msg_value")
    moved = number_in_order(keyed, "new_partition", ["reached", "kpartition", "koffset"], "new_offset")
    moved.drop("reached").write.mode("overwrite").parquet(out.positions)
    moved = spark.read.parquet(out.positions)
    moved.select(F.col("new_partition").alias("kpartition"), F.col("new_offset").alias("koffset"),
                 F.col("new_key").cast("binary").alias("msg_key"), "msg_value", "msg_timestamp") \
        .write.mode("overwrite").parquet(out.topic)
    return out
