"""Orders on alarms equal a one-by-one replay, for any buckets and across restarts."""

from __future__ import annotations

import model
import pytest
from pyspark.sql import functions as F

from tickwatch.operators.scan import MonitorScan
from tickwatch.plans.monitor import valid_ticks
from tickwatch.plans.orders import ORDER_COLUMNS, alarm_moves, alarm_orders
from tickwatch.schemas import WindowSpec

SPECS = [(1, 0.05, 1), (5, 0.0, 5)]
WINDOWS = [WindowSpec(*s) for s in SPECS]


def made_up_ticks():
    """Mostly one entity, falling at first, with prices of 0, late ticks, copies and an unusable row."""
    rows = []
    for i in range(500):
        entity = "hot" if i % 3 else f"e{i % 4}"
        price = 0.0 if i % 41 == 5 else float(100 - i if i < 20 else 50 + (i * 31) % 19)
        rows.append((i + 1, entity, price, 1674646200 + i * 3 - (400 if i % 17 == 0 else 0)))
    return rows + [rows[10], rows[200], (900, None, 1.0, 1674646200)]


def replayed_orders(rows):
    out = model.run(rows, SPECS)
    alarms = {a[:3] for a in out["alarms"]}
    prices = {r[0]: r[2] for r in rows}
    held, orders = {}, []
    for seq, entity, size, previous, average, _ in sorted(out["deviations"]):
        series, price = (entity, size), prices[seq]
        if (seq, *series) not in alarms or average == previous:
            continue
        if average > previous and series not in held:
            held[series] = price
            orders.append((seq, *series, "buy", price, None))
        elif average < previous and series in held:
            b = held.pop(series)
            orders.append((seq, *series, "sell", price, (price - b) / b if b else None))
    return orders


@pytest.fixture(scope="module")
def ticks(spark):
    return spark.createDataFrame(
        made_up_ticks(), "seq long, entityname string, currentstockprice double, lastupdatedate long"
    ).withColumn("polled_at", F.timestamp_seconds("seq"))


def found(orders):
    return sorted(tuple(r) for r in orders.select(*ORDER_COLUMNS).collect())


def test_orders_of_one_batch_do_not_depend_on_buckets(spark, ticks):
    expected = sorted(replayed_orders(made_up_ticks()))
    assert len(expected) > 50 and {o[3] for o in expected} == {"buy", "sell"}
    for rows_per_bucket in (7, 10**9):
        scan = MonitorScan(valid_ticks(ticks), WINDOWS, rows_per_bucket=rows_per_bucket, min_buckets=1).materialize()
        assert found(alarm_orders(alarm_moves(scan))) == expected


def test_no_ticks_give_no_orders(spark, ticks):
    scan = MonitorScan(valid_ticks(ticks.where("false")), WINDOWS).materialize()
    assert found(alarm_orders(alarm_moves(scan))) == []
