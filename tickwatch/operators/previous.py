"""The row before each row of its key, with a key's rows spread over buckets.

A window over the key alone would put a hot key's whole history in one task.
Rows look back within their bucket; the first row of a key in a bucket takes
the value carried in from the key's last bucket before it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_previous(rows: DataFrame, keys: Sequence[str], bucket: str, order: str, value: Column, name: str, *,
                  before: DataFrame | None = None) -> DataFrame:
    """``rows`` with a column ``name``: ``value`` of the row before, by ``order``, with the same ``keys``.

    ``bucket`` is a number from 0 that grows with ``order``. ``keys`` and
    ``value`` must not be null. ``before`` (columns ``keys`` and ``name``)
    gives the value before a key's first row; without it that is null.
    """
    valued = rows.withColumn("_value", value)
    ends = valued.groupBy(*keys, bucket).agg(F.max_by("_value", order).alias("_end"))
    if before is not None:
        ends = ends.unionByName(before.select(*keys, F.lit(-1).cast("long").alias(bucket), F.col(name).alias("_end")))
    carried = ends.select(*keys, bucket, F.lag("_end").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_carried"))
    inside = Window.partitionBy(*keys, bucket).orderBy(order)
    return (valued.withColumn("_inside", F.lag("_value").over(inside)).join(carried, [*keys, bucket])
            .withColumn(name, F.coalesce("_inside", "_carried")).drop("_value", "_inside", "_carried"))
