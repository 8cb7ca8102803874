"""Buy and sell orders of a service that follows the alarms.

Each series (entity and window size) trades on its own and holds at most one
position. An alarm whose average rose buys if nothing is held, one whose
average fell sells what is held. So an order is an alarm that points the other
way than the series' alarm before it, and the first order is always a buy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwatch.operators.previous import with_previous
from tickwatch.operators.scan import MonitorScan

SERIES = ["entityname", "windowtime"]
ORDER_COLUMNS = ["seq", *SERIES, "side", "price", "profit"]


def alarm_moves(scan: MonitorScan) -> DataFrame:
    """Alarms with their direction, the tick's price and the scan's bucket."""
    return scan.updates.where("alarm and stockpriceavg <> previousavg").select(
        F.col("_b").alias("bucket"), F.col("_o").alias("seq"), F.col("_e").alias("entityname"), "windowtime",
        F.col("_p").alias("price"), (F.col("stockpriceavg") > F.col("previousavg")).alias("rising"))


def alarm_orders(moves: DataFrame, last_orders: DataFrame | None = None) -> DataFrame:
    """One row per order. A sale's profit is relative to the price bought at; null if that was 0.

    ``last_orders`` (see ``latest_orders``) says what each series did before these moves.
    """
    this = F.struct("rising", "price")
    turns = with_previous(moves, SERIES, "bucket", "seq", this, "last", before=last_orders) \
        .where(F.col("rising") != F.coalesce("last.rising", F.lit(False))).drop("last")
    orders = with_previous(turns, SERIES, "bucket", "seq", this, "last", before=last_orders)
    bought = F.col("last.price")
    return orders.select(
        "seq", *SERIES, F.when(F.col("rising"), "buy").otherwise("sell").alias("side"), "price",
        F.when(~F.col("rising") & (bought != 0), (F.col("price") - bought) / bought).alias("profit"))


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each series' last order: whether it bought (``last.rising``) and at which price."""
    order = F.struct((F.col("side") == "buy").alias("rising"), "price")
    return orders.groupBy(*SERIES).agg(F.max_by(order, "seq").alias("last"))
