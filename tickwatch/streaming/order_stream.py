"""Buy and sell orders on a stream of ticks.

Each micro-batch runs the monitor from the state the one before saved and
appends its orders. What each series did last is saved with that state, so
neither batch boundaries nor a restart change the orders. A replayed batch
overwrites its own folder, so no order appears twice.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwatch.operators.scan import MonitorScan
from tickwatch.plans.monitor import valid_ticks
from tickwatch.plans.orders import alarm_moves, alarm_orders, latest_orders
from tickwatch.schemas import WindowSpec
from tickwatch.streaming.monitor_stream import StreamPaths, landed_files
from tickwatch.streaming.state_log import read_part, read_state, save_part, save_state


def order_batch(spark: SparkSession, batch: DataFrame, batch_id: int, specs: Sequence[WindowSpec], paths: StreamPaths,
                **options) -> None:
    state = read_state(spark, paths.state, batch_id - 1)
    last_orders = read_part(spark, paths.state, batch_id - 1, "orders")
    scan = MonitorScan(valid_ticks(batch), specs, state=state, **options).materialize()
    # The orders and the saved state come from one computation of the updates.
    with scan.kept_updates("_scope", "_b", "_o", "_e", "_p", "windowtime", "stockpriceavg", "previousavg", "alarm"):
        moves = alarm_moves(scan).persist()
        try:
            alarm_orders(moves, last_orders).write.mode("overwrite").parquet(paths.batch_output("orders", batch_id))
            save_state(scan, paths.state, batch_id)
        finally:
            moves.unpersist()
    written = spark.read.parquet(paths.batch_output("orders", batch_id))
    save_part(latest_orders(written), last_orders, paths.state, batch_id, "orders")


def run_order_stream(spark: SparkSession, source_dir: str, specs: Sequence[WindowSpec], paths: StreamPaths, *,
                     max_files_per_trigger: int | None = 1, **options) -> None:
    """Trade on all ticks that have landed in ``source_dir`` and stop; a later call goes on from there.

    ``options`` are those of ``MonitorScan``. Read the result with ``read_output(spark, paths, "orders")``.
    """
    query = (landed_files(spark, source_dir, max_files_per_trigger).writeStream
             .foreachBatch(lambda b, i: order_batch(spark, b, i, specs, paths, **options))
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
