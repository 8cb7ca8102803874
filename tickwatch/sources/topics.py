"""Topics as sources and sinks: Kafka, or folders of Parquet files with the same columns.

A message frame has ``kpartition, koffset, msg_key, msg_value,
msg_timestamp``. Spark's Kafka source names these ``partition, offset, key,
value, timestamp``; ``from_kafka_columns`` renames them, so every job reads
either source the same way. Writing takes ``key`` and ``value`` columns.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

KAFKA_COLUMNS = {"partition": "kpartition", "offset": "koffset", "key": "msg_key", "value": "msg_value",
                 "timestamp": "msg_timestamp"}

MESSAGE_SCHEMA = T.StructType([
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_timestamp", T.TimestampType()),
])


@dataclass(frozen=True)
class Topic:
    """Where a topic is: a Spark format, its options and, for folders, the path.

    ``Topic("kafka", options={...})`` needs the Kafka connector and options
    such as ``kafka.bootstrap.servers`` with ``subscribe`` and
    ``startingOffsets`` to read, or ``topic`` to write. ``mode`` is the save
    mode: a topic grows, but a job may replace a folder of its own.
    """

    fmt: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    mode: str = "append"


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename Spark's Kafka source columns to the message layout."""
    return df.select(*[F.col(src).alias(dst) for src, dst in KAFKA_COLUMNS.items()])


def read_topic(spark: SparkSession, topic: Topic, stream: bool = False) -> DataFrame:
    """The messages of a topic in the message layout, in batch or as a stream."""
    reader = (spark.readStream if stream else spark.read).format(topic.fmt).options(**topic.options)
    if topic.fmt == "kafka":
        return from_kafka_columns(reader.load())
    return reader.option("recursiveFileLookup", "true").schema(MESSAGE_SCHEMA).load(topic.path)


def write_topic(df: DataFrame, topic: Topic) -> None:
    """Send the (key, value) messages of ``df`` to a topic or a folder."""
    messages = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    messages.write.format(topic.fmt).options(**topic.options).mode(topic.mode).save(topic.path)


def create_folder(spark: SparkSession, topic: Topic) -> None:
    """Make the folder of a topic that is one, so that a reader can start before the first message."""
    if topic.path is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(topic.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def publish_batch(messages: DataFrame, topic: Topic, batch_id: int) -> None:
    """Send the messages of one micro-batch, in the message layout.

    In a folder they appear all at once, by a rename, and a batch that is
    already there is not sent again. A Kafka topic may get a batch that failed
    and runs again twice, so messages should carry a number of their own.
    """
    if topic.path is None:
        write_topic(messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")), topic)
        return
    spark = messages.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    target = path(f"{topic.path}/batch-{batch_id:09d}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    # Readers pass over names that start with an underscore.
    staged = f"{topic.path}/_staged-{uuid.uuid4().hex}"
    typed = messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA])
    typed.write.format(topic.fmt).options(**topic.options).save(staged)
    if not files.rename(path(staged), target):
        raise OSError(f"{staged} could not be renamed to {target}")
