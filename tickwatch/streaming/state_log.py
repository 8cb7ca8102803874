"""The state of a stream between micro-batches, kept as changes with a merge now and then.

A batch saves the keys, windows and series that its ticks touched, so writing
costs as much as the batch and not as much as everything seen so far. Every
``MERGE_EVERY``th batch also saves the whole state; reading takes the last
whole state and the changes after it, of which the newest row of a key counts.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwatch.operators.scan import MonitorScan, ScanState

MERGE_EVERY = 16

KEYS = {
    "keys": ["_scope", "_k"],
    "scopes": ["_scope"],
    "windows": ["_scope", "_e", "windowtime", "window_start"],
    "series": ["_scope", "_e", "windowtime"],
    "orders": ["entityname", "windowtime"],
}


def read_part(spark: SparkSession, folder: Callable[[int], str], batch_id: int, part: str) -> DataFrame | None:
    """All rows of one table of the state after ``batch_id``; None before the first batch."""
    if batch_id < 0:
        return None
    merged = (batch_id + 1) // MERGE_EVERY * MERGE_EVERY - 1
    saved = {merged: f"{folder(merged)}/merged/{part}"} if merged >= 0 else {}
    saved |= {i: f"{folder(i)}/{part}" for i in range(merged + 1, batch_id + 1)}
    rows = None
    for i, path in saved.items():
        some = spark.read.parquet(path).withColumn("_batch", F.lit(i))
        rows = some if rows is None else rows.unionByName(some)
    if len(saved) == 1:
        return rows.drop("_batch")
    values = [c for c in rows.columns if c not in (*KEYS[part], "_batch")]
    last = rows.groupBy(*KEYS[part]).agg(F.max_by(F.struct(*values), "_batch").alias("_last"))
    return last.select(*KEYS[part], "_last.*")


def read_state(spark: SparkSession, folder: Callable[[int], str], batch_id: int) -> ScanState | None:
    """The whole state after ``batch_id``; None before the first batch. ``folder`` names each batch's folder."""
    if batch_id < 0:
        return None
    return ScanState(**{part: read_part(spark, folder, batch_id, part) for part in ScanState.PARTS})


def save_part(changes: DataFrame, previous: DataFrame | None, folder: Callable[[int], str], batch_id: int,
              part: str) -> None:
    """Save the rows that ``batch_id`` changed, and all rows if it is time to; ``previous`` is what it read."""
    changes.write.mode("overwrite").parquet(f"{folder(batch_id)}/{part}")
    if (batch_id + 1) % MERGE_EVERY == 0:
        kept = changes if previous is None else changes.unionByName(previous.join(changes, KEYS[part], "left_anti"))
        kept.write.mode("overwrite").parquet(f"{folder(batch_id)}/merged/{part}")


def save_state(scan: MonitorScan, folder: Callable[[int], str], batch_id: int) -> None:
    """Save what ``scan``, the run of batch ``batch_id``, changed, and the whole state if it is time to."""
    scan.final_state(changes_only=True).write(folder(batch_id))
    if (batch_id + 1) % MERGE_EVERY == 0:
        scan.final_state().write(f"{folder(batch_id)}/merged")
