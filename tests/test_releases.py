"""Releases: outputs change together, and a run that dies changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from tickwatch.plans import monitor, window_totals
from tickwatch.schemas import SHIPPED_SPECS
from tickwatch.sources.releases import Release, current_release, publish
from tickwatch.sources.tables import read_table


def test_parts_keep_their_folders_until_changed(spark, scratch):
    assert current_release(spark, scratch) == Release()
    first = publish(spark, scratch, Release(), {"a": "/x/1", "b": "/x/2"})
    publish(spark, scratch, first, {"b": "/x/3", "c": "/x/4"}, removed=["a"])
    assert current_release(spark, scratch) == Release(2, {"b": "/x/3", "c": "/x/4"})


def test_a_second_writer_is_refused(spark, scratch):
    publish(spark, scratch, Release(), {"a": "/x/1"})
    with pytest.raises(Exception, match="exist"):
        publish(spark, scratch, Release(), {"a": "/x/2"})
    assert current_release(spark, scratch).parts == {"a": "/x/1"}


def test_a_run_that_dies_between_averages_and_alarms_leaves_the_last_pair(spark, data_dir, scratch, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    first = monitor.run_monitor_job(spark, base, scratch)
    write = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if path.endswith("/alarms"):
            raise OSError("the disk is full")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(OSError):
        monitor.run_monitor_job(spark, base, scratch, tolerance=0.0)
    assert monitor.latest_outputs(spark, scratch) == first
    assert spark.read.parquet(first.alarms).count() <= spark.read.parquet(first.averages).count()


def test_totals_of_several_runs_equal_one_pass(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(window_totals, "MERGE_EVERY", 3)
    ticks = read_table(spark, os.path.join(data_dir, "sf0.001"), "price_ticks")
    last = ticks.agg({"seq": "max"}).first()[0]
    cuts = [0, last // 3, last // 2, last + 1]
    for low, high in zip(cuts, cuts[1:]):
        window_totals.add_ticks(spark, ticks.where(f"seq >= {low} and seq < {high}"), SHIPPED_SPECS, scratch)
    assert len(current_release(spark, scratch).parts) == 2
    # A repeated run counts nothing twice.
    window_totals.add_ticks(spark, ticks.where(f"seq >= {cuts[2]}"), SHIPPED_SPECS, scratch)
    want = monitor.window_count_sum(monitor.MonitorScan(monitor.valid_ticks(ticks), SHIPPED_SPECS)).drop("last_seq")
    got = window_totals.read_totals(spark, scratch).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
