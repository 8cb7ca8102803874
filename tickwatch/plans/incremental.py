"""The alarms job run once per day on that day's newly polled ticks.

Each run reads only the ticks polled on its UTC day plus the state the run
for the day before saved (dedup times, clock, open windows, last averages),
and saves its own state for the next day. Its output equals the rows one
pass over all history would give for that day's ticks. A run replaces its
own day's output and state, so rerunning a day is safe.

``backfill_state`` builds the state at the start of a day from the whole
history in one pass, to start the daily chain from any day.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwatch.operators.scan import MonitorScan, ScanState
from tickwatch.plans.monitor import valid_ticks
from tickwatch.schemas import TickLayout, WindowSpec
from tickwatch.sources.tables import read_table


def _day_bounds(day: dt.date) -> tuple[F.Column, F.Column]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return F.lit(start), F.lit(end)


def ticks_polled_on(ticks: DataFrame, day: dt.date) -> DataFrame:
    """Ticks whose ``polled_at`` falls on UTC ``day`` (a range filter Parquet can push down)."""
    start, end = _day_bounds(day)
    return ticks.where((F.col("polled_at") >= start) & (F.col("polled_at") < end))


def ticks_polled_before(ticks: DataFrame, day: dt.date) -> DataFrame:
    start, _ = _day_bounds(day)
    return ticks.where(F.col("polled_at") < start)


def ticks_polled_from(ticks: DataFrame, day: dt.date) -> DataFrame:
    start, _ = _day_bounds(day)
    return ticks.where(F.col("polled_at") >= start)


def state_path(state_root: str, day: dt.date) -> str:
    """Folder of the state saved at the end of ``day``."""
    return f"{state_root}/day={day.isoformat()}"


def backfill_state(spark: SparkSession, base_dir: str, day: dt.date, specs: Sequence[WindowSpec],
                   state_root: str, **options) -> str:
    """Save the state after all ticks polled before ``day`` as the previous day's state."""
    ticks = ticks_polled_before(read_table(spark, base_dir, "price_ticks"), day)
    scan = MonitorScan(valid_ticks(ticks), specs, TickLayout(), **options).materialize()
    path = state_path(state_root, day - dt.timedelta(days=1))
    scan.final_state().write(path)
    return path


def run_day(spark: SparkSession, base_dir: str, day: dt.date, specs: Sequence[WindowSpec], state_root: str,
            out_root: str, **options) -> str:
    """Process the ticks polled on ``day`` from the state saved for the day before.

    Writes the day's alarms to ``out_root/day=<day>`` and its end state to
    ``state_root/day=<day>``; returns the alarms folder.
    """
    previous = ScanState.read(spark, state_path(state_root, day - dt.timedelta(days=1)))
    ticks = ticks_polled_on(read_table(spark, base_dir, "price_ticks"), day)
    scan = MonitorScan(valid_ticks(ticks), specs, TickLayout(), state=previous, **options).materialize()
    out = f"{out_root}/day={day.isoformat()}"
    scan.alarm_rows().write.mode("overwrite").parquet(out)
    scan.final_state().write(state_path(state_root, day))
    return out
