"""The monitoring job over typed price ticks: dedup, running averages, alarms.

``monitor_scan`` builds the lazy plan; the ``*_rows`` functions return one
output each; ``run_monitor_job`` writes all outputs of one pass the way a
scheduled job would (rejects, deduplicated ticks, averages partitioned by
window size, alarms), which replace the earlier ones together.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwatch.functions.expressions import is_valid_tick, tick_invalid_reason
from tickwatch.operators.scan import MonitorScan, ScanState, price_total
from tickwatch.schemas import TickLayout, WindowSpec
from tickwatch.sources.releases import current_release, new_folder, publish
from tickwatch.sources.tables import read_specs, read_table

# Columns of the scan's updates that the averages and alarms outputs need.
OUTPUT_COLUMNS = ["_scope", "_o", "_e", "windowtime", "window_start", "stockpriceavg", "deviation", "alarm"]
TICK_COLUMNS = ["seq", "entityname", "currentstockprice", "lastupdatedate"]


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks the monitor uses: entity, price and time present, price not NaN,
    time strictly between 0 and 10^10."""
    return ticks.where(is_valid_tick())


def invalid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks set aside, each with the first reason it fails validation."""
    reason = tick_invalid_reason()
    return ticks.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def monitor_scan(
    spark: SparkSession,
    base_dir: str,
    *,
    specs: Sequence[WindowSpec] | None = None,
    tolerance: float | None = None,
    clock: str = "global",
    time_unit: str = "seconds",
    extras: tuple[str, ...] = (),
    ticks: DataFrame | None = None,
    state: ScanState | None = None,
    **scan_options,
) -> MonitorScan:
    """The monitor over the ``price_ticks`` table under ``base_dir``.

    ``specs`` defaults to the ``window_specs`` table; ``tolerance`` replaces
    every spec's tolerance (0.0 reproduces the shipped configuration).
    """
    if specs is None:
        specs = read_specs(spark, base_dir)
    if tolerance is not None:
        specs = [WindowSpec(s.windowtime, tolerance, s.grace) for s in specs]
    if ticks is None:
        ticks = read_table(spark, base_dir, "price_ticks")
    layout = TickLayout(extras=extras)
    return MonitorScan(valid_ticks(ticks), specs, layout, clock=clock, time_unit=time_unit, state=state,
                       **scan_options)


def duplicate_flags(scan: MonitorScan) -> DataFrame:
    """Every valid tick with ``isduplicate``: its time repeats the time of its
    entity's previous valid tick (equivalently, of its last accepted tick)."""
    return scan.named(scan.flagged, ["_o", "_k", "_p", "_t", "isduplicate"])


def accepted_ticks(scan: MonitorScan) -> DataFrame:
    return scan.dedup_rows()


def average_rows(scan: MonitorScan) -> DataFrame:
    return scan.average_rows()


def deviation_rows(scan: MonitorScan) -> DataFrame:
    return scan.deviation_rows()


def alarm_rows(scan: MonitorScan) -> DataFrame:
    return scan.alarm_rows()


def grace_dropped(scan: MonitorScan) -> DataFrame:
    """(accepted tick, size) pairs that arrived after their window's grace period."""
    return scan.named(scan.dropped, ["_o", "_e", "windowtime", "_t", "window_start", F.col("_clk").alias("clock")])


def window_count_sum(scan: MonitorScan) -> DataFrame:
    """Final count and price sum per (entity, size, window) over counted ticks."""
    size = scan.spec_value(F.col("windowtime"), "_size")
    return (
        scan.counted.groupBy("_e", "windowtime", "window_start")
        .agg(F.count(F.lit(1)).alias("tick_count"), price_total(F.sum("_pd"), F.sum("_pr")).alias("price_sum"),
             F.max("_o").alias("last_seq"))
        .select(
            F.col("_e").alias(scan.layout.entity), "windowtime", "window_start",
            (F.col("window_start") + size).alias("window_end"), "tick_count",
            "price_sum", "last_seq",
        )
    )


def window_average(scan: MonitorScan) -> DataFrame:
    """Final average per (entity, size, window): the last update the window emitted."""
    wcs = window_count_sum(scan)
    return wcs.select(
        scan.layout.entity, "windowtime", "window_start",
        (F.col("price_sum") / F.col("tick_count")).alias("stockpriceavg"), "last_seq",
    )


def latest_tick(scan: MonitorScan) -> DataFrame:
    """Last accepted tick per entity by arrival order, as the dedup lookup holds it."""
    return last_ticks(accepted_ticks(scan))


def last_ticks(accepted: DataFrame) -> DataFrame:
    """The same from accepted ticks, such as those that a job has written.

    Each column is taken on its own: Spark aggregates numbers by hashing, but
    would first sort all ticks of a task for a struct of them.
    """
    return accepted.groupBy("entityname").agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in ("currentstockprice", "lastupdatedate")])


def latest_average(scan: MonitorScan) -> DataFrame:
    """Last emitted average per (entity, size), as the alarm stage's lookup holds it."""
    return scan.updates.groupBy(F.col("_e").alias("entityname"), "windowtime").agg(
        F.max("_o").alias("seq"), *[F.max_by(c, "_o").alias(c) for c in ("window_start", "stockpriceavg")])


@dataclass(frozen=True)
class MonitorOutputs:
    """Where one run of the monitoring job wrote its tables."""

    rejects: str
    dedup: str
    store: str
    averages: str
    alarms: str


def run_monitor_job(spark: SparkSession, base_dir: str, out_dir: str, **options) -> MonitorOutputs:
    """One pass of the whole job; its outputs become those of ``out_dir`` all at once.

    Invalid ticks go to ``rejects`` with a reason; accepted ticks to
    ``dedup`` (the dataset the averaging stage reads) and the last accepted
    tick per entity to ``store``; every average update to ``averages``,
    partitioned by window size; alarms to ``alarms``. Averages and alarms
    come from one checkpointed pass. A run that fails leaves the outputs of
    the last one in place (``latest_outputs``).
    """
    last, folder = current_release(spark, out_dir), new_folder(out_dir)
    out = MonitorOutputs(*(f"{folder}/{f.name}" for f in fields(MonitorOutputs)))
    ticks = read_table(spark, base_dir, "price_ticks")
    invalid_ticks(ticks).write.parquet(out.rejects)
    scan = monitor_scan(spark, base_dir, ticks=ticks, **options).materialize()
    accepted_ticks(scan).write.parquet(out.dedup)
    last_ticks(spark.read.parquet(out.dedup)).write.parquet(out.store)
    # Both outputs come from one computation of the updates; a lost block is
    # recomputed from the checkpointed first pass.
    with scan.kept_updates(*OUTPUT_COLUMNS) as updates:
        (scan.named(updates, ["_o", "_e", "windowtime", "window_start", "stockpriceavg"])
         .write.partitionBy("windowtime").parquet(out.averages))
        (scan.named(updates.where("alarm"), ["_o", "_e", "windowtime", "deviation"])
         .write.parquet(out.alarms))
    publish(spark, out_dir, last, asdict(out))
    return out


def latest_outputs(spark: SparkSession, out_dir: str) -> MonitorOutputs:
    """The outputs of the last run that finished."""
    release = current_release(spark, out_dir)
    if not release.number:
        raise FileNotFoundError(f"no run has finished in {out_dir}")
    return MonitorOutputs(**release.parts)
