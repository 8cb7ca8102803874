"""Counts and price sums per window, kept up to date by runs that read only new ticks.

Each run adds the partial sums of its own ticks and saves the monitor's state
for the next run; both are published together, so no tick counts twice or is
lost. Reading adds up the partial sums. Every ``MERGE_EVERY``th run replaces
the partial sums by their total.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwatch.operators.scan import SUM_TYPE, MonitorScan, ScanState, price_total
from tickwatch.plans.monitor import valid_ticks
from tickwatch.schemas import WindowSpec
from tickwatch.sources.releases import current_release, new_folder, publish

MERGE_EVERY = 16
WINDOW = ["entityname", "windowtime", "window_start", "window_end"]


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*WINDOW).agg(
        F.sum("ticks").alias("ticks"), F.sum("exact").cast(SUM_TYPE).alias("exact"), F.sum("rest").alias("rest"))


def add_ticks(spark: SparkSession, ticks: DataFrame, specs: Sequence[WindowSpec], root: str, **options) -> None:
    """Count ``ticks``, those that arrived since the last run, in the totals at ``root``.

    Ticks that an earlier run has counted are passed over, so a run can be repeated.
    """
    last = current_release(spark, root)
    state = ScanState.read(spark, last.parts["state"]) if last.number else None
    scan = MonitorScan(valid_ticks(ticks), specs, state=state, **options).materialize()
    folder = new_folder(root)
    _added_up(scan.counted.select(
        F.col("_e").alias("entityname"), "windowtime", "window_start",
        (F.col("window_start") + F.col("_size")).alias("window_end"),
        F.lit(1).cast("long").alias("ticks"), F.col("_pd").alias("exact"), F.col("_pr").alias("rest"),
    )).write.parquet(f"{folder}/sums")
    scan.final_state().write(f"{folder}/state")
    sums = {part: path for part, path in last.parts.items() if part != "state"}
    newest = f"{folder}/sums"
    merge = len(sums) + 1 >= MERGE_EVERY
    if merge:
        _added_up(spark.read.parquet(*sums.values(), newest)).write.parquet(f"{folder}/merged")
        newest = f"{folder}/merged"
    publish(spark, root, last, {"state": f"{folder}/state", f"sums-{last.number + 1}": newest}, sums if merge else ())


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tick count and price sum of every window over all runs so far."""
    sums = [path for part, path in current_release(spark, root).parts.items() if part != "state"]
    return _added_up(spark.read.parquet(*sums)).select(
        *WINDOW, F.col("ticks").alias("tick_count"), price_total(F.col("exact"), F.col("rest")).alias("price_sum"))
