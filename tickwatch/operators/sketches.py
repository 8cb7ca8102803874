"""Bounded-memory summaries: heavy hitters and quantiles.

* ``heavy_hitters``: Misra-Gries counters built per input partition and
  merged by key (Agarwal et al., *Mergeable Summaries*, PODS 2012). Each
  estimate undercounts by at most N / (k + 1).
* ``log_histogram_quantiles``: values counted in buckets whose bounds grow
  geometrically (as in DDSketch, Masson et al., VLDB 2019), so the bucket
  that holds a rank gives the value with a relative error of at most ``alpha``.
  Zero has its own bucket and is reported exactly.
* ``nearest_rank``: the exact ceil(q * n)-th smallest value: the histogram
  above locates the bucket holding the rank, and counts over ever narrower
  ranges find the value in it.

All three are aggregates whose intermediate tables are small (counters per
partition, buckets per group), so no group is ever gathered into one task.
"""

from __future__ import annotations

import math
from decimal import Decimal
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tickwatch.session import checkpoint_root

# Bucket index used for +Infinity, above every finite bucket.
INF_BUCKET = 1 << 40

# Parts that one step of ``nearest_rank`` cuts the remaining range into.
RANGE_PARTS = 1 << 16


def heavy_hitters(df: DataFrame, column: str, k: int = 2000) -> DataFrame:
    """(column, estimate) for the keys that survive Misra-Gries with ``k`` counters.

    Every key with more than N / (k + 1) rows survives; each estimate is at
    most N / (k + 1) below the true count. Null keys are ignored.
    """
    key_type = df.schema[column].dataType
    schema = T.StructType([T.StructField(column, key_type), T.StructField("estimate", T.LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[column].dropna().value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({column: counters.index.to_list(), "estimate": counters.to_numpy(dtype="int64")})

    partial = df.select(column).mapInPandas(summarize, schema)
    return partial.groupBy(column).agg(F.sum("estimate").cast("long").alias("estimate"))


def _gamma(alpha: float) -> float:
    return (1 + alpha) / (1 - alpha)


def _bucket(value: Column, gamma: float) -> Column:
    """Signed bucket of a value: 0 for zero, +/-ceil(log_gamma |v|) + offset otherwise.

    The result sorts like the values: negatives below zero below positives.
    """
    mag = F.ceil(F.log(F.abs(value)) / F.lit(math.log(gamma)))
    shift = F.lit(1 << 20)
    return (
        F.when(value == 0, F.lit(0))
        .when(F.isnan(value), F.lit(None))
        .when(value == float("inf"), F.lit(INF_BUCKET))
        .when(value == float("-inf"), F.lit(-INF_BUCKET))
        .when(value > 0, mag + shift)
        .otherwise(-(mag + shift))
    ).cast("long")


def _bucket_value(bucket: Column, gamma: float) -> Column:
    """Representative value of a bucket: relative error at most alpha."""
    shift = 1 << 20
    mag = F.abs(bucket) - F.lit(shift)
    rep = F.lit(2.0) * F.pow(F.lit(gamma), mag) / F.lit(gamma + 1)
    return (
        F.when(bucket == 0, F.lit(0.0))
        .when(bucket == INF_BUCKET, F.lit(float("inf")))
        .when(bucket == -INF_BUCKET, F.lit(float("-inf")))
        .when(bucket > 0, rep)
        .otherwise(-rep)
    )


def _rank(q: float, n: Column) -> Column:
    """ceil(q * n) computed in decimal, so 0.9 * 10 is 9 and not 9.000000000000002."""
    return F.ceil(F.lit(Decimal(str(q))) * n.cast("decimal(20,0)")).cast("long")


def _bucket_counts(df: DataFrame, groups: Sequence[str], value: str, gamma: float) -> DataFrame:
    return (
        df.where(F.col(value).isNotNull() & ~F.isnan(value))
        .select(*groups, _bucket(F.col(value), gamma).alias("_bucket"))
        .groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    )


def _locate(counts: DataFrame, groups: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Per group and q: n, the rank ceil(q n), the bucket holding it and the
    number of values in lower buckets."""
    by_group = Window.partitionBy(*groups)
    ordered = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        *groups, "_bucket", "_cnt",
        F.sum("_cnt").over(by_group).alias("n"),
        F.sum("_cnt").over(ordered).alias("_cum"),
    )
    q_rows = F.inline(F.array(*[F.struct(F.lit(float(q)).alias("q"), F.lit(i).alias("_qi"))
                                for i, q in enumerate(qs)]))
    with_q = cum.select("*", q_rows)
    rank = F.lit(None).cast("long")
    for i, q in enumerate(qs):
        rank = F.when(F.col("_qi") == i, _rank(q, F.col("n"))).otherwise(rank)
    with_q = with_q.withColumn("_k", rank)
    hit = with_q.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_cnt") < F.col("_k")))
    return hit.select(*groups, "q", "_qi", "n", "_k", "_bucket", (F.col("_cum") - F.col("_cnt")).alias("_below"))


def log_histogram_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
                            alpha: float = 0.005) -> DataFrame:
    """Per group: n and, for each q, an estimate of the ceil(q n)-th smallest
    value within relative error ``alpha`` (columns ``q`` and ``estimate``)."""
    gamma = _gamma(alpha)
    hit = _locate(_bucket_counts(df, groups, value, gamma), groups, qs)
    return hit.select(*groups, "n", "q", _bucket_value(F.col("_bucket"), gamma).alias("estimate"))


def nearest_rank(df: DataFrame, groups: Sequence[str], value: str, q: float, alpha: float = 0.005) -> DataFrame:
    """Per group: n and the exact ceil(q n)-th smallest non-null, non-NaN value.

    The range that holds the rank is narrowed in steps: to one bucket of the
    histogram, then to one of ``RANGE_PARTS`` equal parts of what is left,
    until a single value remains. Values are only counted per part, never
    sorted. The groups must be few (one row each is broadcast), and ``df``
    should be cheap to read again.
    """
    checkpoint_root(df.sparkSession)
    gamma = _gamma(alpha)
    values = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*groups, F.col(value).alias("_v"))
    hit = _locate(_bucket_counts(df, groups, value, gamma), groups, [q]).drop("q", "_qi")
    found = (
        values.withColumn("_bucket", _bucket(F.col("_v"), gamma))
        .join(F.broadcast(hit), [*groups, "_bucket"])
        .groupBy(*groups, "n", "_k", "_below").agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"))
        .checkpoint()
    )
    up_to_part = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    while not found.where("_low < _high").isEmpty():
        share = (F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low"))
        part = F.when(F.col("_low") < F.col("_high"), F.floor(share * RANGE_PARTS)).otherwise(0)
        counts = (
            values.join(F.broadcast(found), groups).where("_v between _low and _high")
            .groupBy(*groups, "n", "_k", "_below", part.alias("_part"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
            .withColumn("_cum", F.col("_below") + F.sum("_c").over(up_to_part))
        )
        found = counts.where("_cum >= _k and _cum - _c < _k").select(
            *groups, "n", "_k", (F.col("_cum") - F.col("_c")).alias("_below"), "_low", "_high").checkpoint()
    return found.select(*groups, "n", F.col("_low").alias("value"))
