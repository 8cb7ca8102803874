"""Plan checks: pushdown, no Python in the batch job, no unbucketed tick windows."""

from __future__ import annotations

import os
import re

from tickwatch.plans import monitor


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alarm_plan_stays_in_the_jvm_and_prunes_the_scan(spark, data_dir):
    scan = monitor.monitor_scan(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(monitor.alarm_rows(scan))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "price_ticks" in line]
    assert scans
    for line in scans:
        assert "polled_at" not in line
        assert "IsNotNull(entityname)" in line


def test_every_window_over_ticks_is_partitioned_by_bucket(spark, data_dir):
    scan = monitor.monitor_scan(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(monitor.deviation_rows(scan))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert specs
    for spec in specs:
        if "_o#" in spec:
            assert "_b#" in spec.split("_o#")[0], spec


def test_last_ticks_and_averages_are_found_without_sorting(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    accepted = spark.read.parquet(os.path.join(folder, "price_ticks.parquet"))
    scan = monitor.monitor_scan(spark, folder)
    assert "SortAggregate" not in _plan(monitor.last_ticks(accepted))
    assert "SortAggregate" not in _plan(monitor.latest_average(scan))
