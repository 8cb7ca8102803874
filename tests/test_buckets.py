"""Buckets of arrival order stay even, whatever the order values look like."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickwatch.operators.scan import MonitorScan
from tickwatch.schemas import SHIPPED_SPECS

N = 40_000


def bucket_sizes(scan):
    return [r["count"] for r in scan._bucketed.groupBy("_scope", "_b").count().collect()]


def check_order(scan):
    """A later tick of a scope never lies in an earlier bucket."""
    ranges = scan._bucketed.groupBy("_scope", "_b").agg(F.min("_o").alias("low"), F.max("_o").alias("high")).collect()
    ordered = sorted(ranges, key=lambda r: (r["_scope"], r["_b"]))
    for a, b in zip(ordered, ordered[1:]):
        assert a["_scope"] != b["_scope"] or a["high"] < b["low"]


@pytest.mark.parametrize("outlier", [10**15, -(10**15), 2**63 - 1])
def test_one_outlying_order_value_leaves_buckets_even(spark, outlier):
    ticks = spark.range(N).selectExpr(
        f"if(id = 7, {outlier}, id) seq", "'a' entityname", "1.0D currentstockprice", "id lastupdatedate")
    scan = MonitorScan(ticks, SHIPPED_SPECS, rows_per_bucket=1000)
    sizes = bucket_sizes(scan)
    assert sum(sizes) == N and max(sizes) <= N / 10
    check_order(scan)


def test_no_ticks_and_a_single_tick(spark):
    ticks = spark.range(1).selectExpr("5L seq", "'a' entityname", "1.0D currentstockprice", "id lastupdatedate")
    assert bucket_sizes(MonitorScan(ticks, SHIPPED_SPECS)) == [1]
    assert bucket_sizes(MonitorScan(ticks.where("seq > 5"), SHIPPED_SPECS)) == []


def test_nights_without_ticks_leave_buckets_even(spark):
    """Each day's ticks arrive within a hundredth of the day."""
    ticks = spark.range(N).selectExpr(
        "id div 2000 * 200000 + id % 2000 seq", "'a' entityname", "1.0D currentstockprice", "id lastupdatedate")
    scan = MonitorScan(ticks, SHIPPED_SPECS, rows_per_bucket=500)
    sizes = bucket_sizes(scan)
    assert sum(sizes) == N and max(sizes) <= 600
    check_order(scan)
