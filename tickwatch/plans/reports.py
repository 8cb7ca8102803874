"""Reports over the monitor's outputs, for feed monitoring and tuning.

Each report is a small aggregate over one of the scan's outputs (flags,
accepted ticks, average updates, deviations, alarms). Rankings and
cumulative sums run over already-aggregated tables, never over tick rows.
"""

from __future__ import annotations

import unicodedata
from typing import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tickwatch.functions.expressions import epoch_seconds, tick_invalid_reason, utc_day
from tickwatch.operators.scan import MonitorScan
from tickwatch.operators.sketches import heavy_hitters, log_histogram_quantiles, nearest_rank
from tickwatch.plans.monitor import valid_ticks
from tickwatch.session import checkpoint_root

# Candidate tolerances of the what-if report.
WHAT_IF_TOLERANCES = (0.0, 0.001, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Rows sharing ``seq`` are copies; keep one."""
    return ticks.dropDuplicates(["seq"])


# ---------------------------------------------------------------- validation

def tick_validation_report(ticks: DataFrame) -> DataFrame:
    """Per (stored entity, reason): how many distinct ticks fail validation."""
    reason = tick_invalid_reason()
    return (
        distinct_ticks(ticks.select("seq", "entityname", "currentstockprice", "lastupdatedate"))
        .select("entityname", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("entityname", "reason").agg(F.count(F.lit(1)).alias("ticks"))
    )


def entity_tick_share(ticks: DataFrame) -> DataFrame:
    """Share of distinct valid ticks per entity."""
    per = distinct_ticks(valid_ticks(ticks).select("seq", "entityname")).groupBy("entityname").agg(
        F.count(F.lit(1)).alias("ticks"))
    total = per.agg(F.sum("ticks")).scalar()
    return per.select("entityname", "ticks", (F.col("ticks") / total).alias("share"))


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def entity_name_variants(ticks: DataFrame) -> DataFrame:
    """Stored names that share a canonical form with another stored name.

    Names are counted first, so the normalisation runs once per distinct name.
    """
    names = (
        distinct_ticks(ticks.select("seq", "entityname")).where(F.col("entityname").isNotNull())
        .groupBy("entityname").agg(F.count(F.lit(1)).alias("ticks"))
        .withColumn("canonical", canonical_name("entityname"))
    )
    per_canon = Window.partitionBy("canonical")
    return (
        names.withColumn("_variants", F.count(F.lit(1)).over(per_canon))
        .where(F.col("_variants") >= 2)
        .select("entityname", "canonical", "ticks")
    )


# ---------------------------------------------------------------- dedup stage

def duplicate_rate_by_entity(scan: MonitorScan) -> DataFrame:
    return scan.flagged.groupBy(F.col("_k").alias("entityname")).agg(
        F.count(F.lit(1)).alias("valid_ticks"),
        F.sum(F.col("isduplicate").cast("long")).alias("duplicates"),
    ).select("entityname", "valid_ticks", "duplicates",
             (F.col("valid_ticks") - F.col("duplicates")).alias("accepted"),
             (F.col("duplicates") / F.col("valid_ticks")).alias("duplicate_share"))


def out_of_order_ticks(scan: MonitorScan) -> DataFrame:
    """Accepted ticks older than a time already seen for the same entity."""
    return scan.accepted.where(F.col("_t") < F.col("kmax_before")).select(
        F.col("_o").alias("seq"), F.col("_k").alias("entityname"), F.col("_t").alias("lastupdatedate"),
        F.col("kmax_before").alias("entity_max_before"),
        (F.col("kmax_before") - F.col("_t")).alias("behind_seconds"),
    )


def tick_feed_delay(scan: MonitorScan) -> DataFrame:
    """Per entity: how long after the quote time the poller saw accepted ticks.

    The scan must carry ``polled_at`` as an extra column.
    """
    delay = epoch_seconds("polled_at") - F.col("_t")
    return scan.accepted.select(F.col("_k").alias("entityname"), delay.alias("delay")).groupBy("entityname").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.avg(F.col("delay").cast("double")).alias("mean_delay"),
        F.max("delay").alias("max_delay"),
        F.sum((F.col("delay") > 300).cast("long")).alias("over_300s"),
    )


def stale_entities(scan: MonitorScan, max_age_seconds: int = 86400) -> DataFrame:
    """Entities whose newest accepted quote is ``max_age_seconds`` or more behind
    the newest quote of any entity."""
    last = scan.accepted.groupBy(F.col("_k").alias("entityname")).agg(F.max("_t").alias("last_time"))
    reference = last.agg(F.max("last_time")).scalar()
    return last.where(F.col("last_time") <= reference - F.lit(max_age_seconds)).select(
        "entityname", "last_time", (reference - F.col("last_time")).alias("age_seconds"))


def daily_entity_activity(scan: MonitorScan) -> DataFrame:
    return scan.accepted.select(F.col("_k").alias("entityname"), utc_day("_t").alias("day"), "_t").groupBy(
        "entityname", "day").agg(
        F.count(F.lit(1)).alias("accepted"), F.min("_t").alias("first_time"), F.max("_t").alias("last_time"),
        F.count_distinct("_t").alias("distinct_times"),
    )


def late_tick_summary(scan: MonitorScan) -> DataFrame:
    """Per (entity, size): accepted ticks, how many the grace rule kept and dropped."""
    return scan.fanned.groupBy(F.col("_e").alias("entityname"), "windowtime").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.sum(F.col("counted").cast("long")).alias("counted"),
        F.sum((~F.col("counted")).cast("long")).alias("dropped"),
    )


# ---------------------------------------------------------------- sketches

def approx_distinct_entities_daily(ticks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact distinct valid ticks and an HLL estimate of distinct entities.

    With 2^14 registers the relative standard error is about 0.8%.
    """
    rows = distinct_ticks(valid_ticks(ticks).select("seq", "entityname", "lastupdatedate"))
    return rows.groupBy(utc_day("lastupdatedate").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.hll_sketch_estimate(F.hll_sketch_agg("entityname", lg_config_k)).cast("double").alias("entities"),
    )


def approx_top_entities(ticks: DataFrame, top: int = 10, counters: int = 2000) -> DataFrame:
    """The ``top`` entities by estimated distinct valid tick count (Misra-Gries)."""
    rows = distinct_ticks(valid_ticks(ticks).select("seq", "entityname"))
    hh = heavy_hitters(rows, "entityname", counters)
    rank = F.row_number().over(Window.orderBy(F.desc("estimate"), F.asc("entityname")))
    # The summary holds at most ``counters`` keys per input partition.
    return hh.select("entityname", F.col("estimate").cast("double").alias("ticks"), rank.alias("_r")).where(
        F.col("_r") <= top).drop("_r")


def finite_deviations(scan: MonitorScan) -> DataFrame:
    return scan.updates.where(
        F.col("deviation").isNotNull() & ~F.isnan("deviation") & (F.abs("deviation") != float("inf")))


def approx_deviation_quantiles(scan: MonitorScan, alpha: float = 0.005) -> DataFrame:
    """Per size: n and p50, p90, p99 of finite deviations within relative error ``alpha``."""
    q = log_histogram_quantiles(finite_deviations(scan), ["windowtime"], "deviation", [0.5, 0.9, 0.99], alpha)
    return q.groupBy("windowtime", "n").pivot("q", [0.5, 0.9, 0.99]).agg(F.first("estimate")).select(
        "windowtime", "n", F.col("`0.5`").alias("p50"), F.col("`0.9`").alias("p90"), F.col("`0.99`").alias("p99"))


# ---------------------------------------------------------------- alarms

def alarm_counts_daily(scan: MonitorScan) -> DataFrame:
    alarms = scan.updates.where("alarm")
    finite = F.when(F.col("deviation") != float("inf"), F.col("deviation"))
    return alarms.groupBy(F.col("_e").alias("entityname"), "windowtime", utc_day("_t").alias("day")).agg(
        F.count(F.lit(1)).alias("alarms"),
        F.sum((F.col("deviation") == float("inf")).cast("long")).alias("infinite_alarms"),
        F.max(finite).alias("max_finite_deviation"),
    )


def top_movers_daily(scan: MonitorScan, top: int = 5) -> DataFrame:
    per = finite_deviations(scan).groupBy(utc_day("_t").alias("day"), "windowtime",
                                          F.col("_e").alias("entityname")).agg(
        F.max("deviation").alias("max_deviation"))
    rank = F.row_number().over(Window.partitionBy("day", "windowtime").orderBy(F.desc("max_deviation"),
                                                                               F.asc("entityname")))
    return per.select("day", "windowtime", rank.alias("rank"), "entityname", "max_deviation").where(
        F.col("rank") <= top)


def cross_window_alarms(scan: MonitorScan) -> DataFrame:
    """Ticks that alarmed in every configured window size."""
    n_sizes = len({s.windowtime for s in scan.specs})
    return scan.updates.where("alarm").groupBy(F.col("_o").alias("seq"), F.col("_e").alias("entityname")).agg(
        F.count_distinct("windowtime").alias("_sizes"), F.min("deviation").alias("min_deviation"),
        F.max("deviation").alias("max_deviation"),
    ).where(F.col("_sizes") == n_sizes).drop("_sizes")


def alarm_episodes(scan: MonitorScan) -> DataFrame:
    """Maximal runs of consecutive alarming updates of a series.

    An update's episode is named by the last non-alarming update before it in
    its series: a running maximum, computed within arrival-order buckets and
    carried across them, so a hot series is never one task.
    """
    checkpoint_root(scan.updates.sparkSession)
    rows = scan.updates.where(F.col("previousavg").isNotNull()).select(
        "_scope", "_b", "_o", "_e", "windowtime", "deviation", "alarm").checkpoint()
    breaker = F.when(~F.col("alarm"), F.col("_o"))
    per_bucket = rows.groupBy("_scope", "_b", "_e", "windowtime").agg(F.max(breaker).alias("_bmax"))
    prior = Window.partitionBy("_scope", "_e", "windowtime").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_scope", "_b", "_e", "windowtime", F.max("_bmax").over(prior).alias("_carry"))
    in_bucket = Window.partitionBy("_scope", "_b", "_e", "windowtime").orderBy("_o").rowsBetween(
        Window.unboundedPreceding, -1)
    alarms = (
        rows.select("*", F.max(breaker).over(in_bucket).alias("_local"))
        .where("alarm")
        .join(carry, ["_scope", "_b", "_e", "windowtime"], "left")
    )
    episode = F.coalesce(F.greatest("_local", "_carry"), F.lit(-(1 << 62)))
    return alarms.groupBy(F.col("_e").alias("entityname"), "windowtime", episode.alias("_ep")).agg(
        F.min("_o").alias("first_seq"), F.max("_o").alias("last_seq"), F.count(F.lit(1)).alias("updates"),
        F.max("deviation").alias("max_deviation"),
    ).drop("_ep")


def series_summary(scan: MonitorScan) -> DataFrame:
    u = scan.updates
    finite = F.when(F.col("deviation").isNotNull() & ~F.isnan("deviation") & (F.abs("deviation") != float("inf")),
                    F.col("deviation"))
    return u.groupBy(F.col("_e").alias("entityname"), "windowtime").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_distinct("window_start").alias("windows"),
        F.sum(F.col("alarm").cast("long")).alias("alarms"),
        F.max_by("stockpriceavg", "_o").alias("last_average"),
        F.max(finite).alias("max_finite_deviation"),
    )


def busiest_windows(window_counts: DataFrame, top: int = 10) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("windowtime").orderBy(
        F.desc("tick_count"), F.asc("entityname"), F.asc("window_start")))
    return window_counts.select(
        "windowtime", rank.alias("rank"), "entityname", "window_start", "tick_count",
        (F.col("price_sum") / F.col("tick_count")).alias("average"),
    ).where(F.col("rank") <= top)


def defined_deviations(scan: MonitorScan) -> DataFrame:
    """Non-null, non-NaN deviations (+Infinity included)."""
    return scan.updates.where(F.col("deviation").isNotNull() & ~F.isnan("deviation"))


def tolerance_calibration(scan: MonitorScan, q: float = 0.99) -> DataFrame:
    """Per size: the nearest-rank q-quantile of deviations and the alarms at it and now.

    The deviations are read three times (histogram, rank bucket, counts), so
    their narrow projection is checkpointed once.
    """
    checkpoint_root(scan.updates.sparkSession)
    devs = defined_deviations(scan).select("windowtime", "deviation", "tolerance", "alarm").checkpoint()
    p = nearest_rank(devs, ["windowtime"], "deviation", q).select("windowtime", "n", F.col("value").alias("p99"))
    counts = devs.join(F.broadcast(p), "windowtime").groupBy("windowtime").agg(
        F.sum((F.col("deviation") >= F.col("p99")).cast("long")).alias("alarms_at_p99"),
        F.sum(F.col("alarm").cast("long")).alias("alarms_now"),
        F.first("tolerance").alias("current_tolerance"),
    )
    return p.join(counts, "windowtime").select("windowtime", "n", "p99", "alarms_at_p99", "current_tolerance",
                                               "alarms_now")


def tolerance_what_if(scan: MonitorScan, tolerances: Sequence[float] = WHAT_IF_TOLERANCES) -> DataFrame:
    """Alarms per (size, candidate tolerance); every pair appears, 0 when none.

    Each deviation is counted once, at the largest candidate it reaches; a
    running sum over the small (size, candidate) table then gives the count
    at or above each candidate.
    """
    tols = sorted(float(t) for t in tolerances)
    level = F.lit(-1)
    for i, t in enumerate(tols):
        level = F.when(F.col("deviation") >= t, F.lit(i)).otherwise(level)
    reached = defined_deviations(scan).select("windowtime", level.alias("_lvl")).where(F.col("_lvl") >= 0)
    counts = reached.groupBy("windowtime", "_lvl").agg(F.count(F.lit(1)).alias("_n"))
    grid = scan.accepted.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(s.windowtime).cast("int").alias("windowtime"), F.lit(i).alias("_lvl"),
                 F.lit(t).alias("tolerance"))
        for s in scan.specs for i, t in enumerate(tols)
    ])))
    full = grid.join(counts, ["windowtime", "_lvl"], "left").fillna(0, ["_n"])
    above = Window.partitionBy("windowtime").orderBy(F.desc("_lvl")).rowsBetween(Window.unboundedPreceding, 0)
    return full.select("windowtime", "tolerance", F.sum("_n").over(above).cast("long").alias("alarms"))
