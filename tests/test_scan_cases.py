"""The monitor's semantics on small tick sequences built here.

Cases cover the original job's four examples (one entity, prices 100 and
200 at the same or a later second) and edge cases: repeated times that are
not adjacent, window boundaries, grace, a zero previous average, negative
prices, bad rows, and splits into many arrival-order buckets. Every run is
also compared with the sequential model in ``model.py``.
"""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

import model
from tickwatch.operators.scan import MonitorScan
from tickwatch.plans.monitor import valid_ticks
from tickwatch.schemas import SHIPPED_SPECS, WindowSpec

T = 1674645998          # a quote time, epoch seconds
BASE = 1674646200       # starts a window of 5, 10 and 15 minutes
SCHEMA = "seq long, entityname string, currentstockprice double, lastupdatedate long"


def run(spark, rows, specs=SHIPPED_SPECS, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    scan = MonitorScan(valid_ticks(df), specs, **options)
    averages = sorted(tuple(r) for r in scan.average_rows().collect())
    alarms = sorted(tuple(r) for r in scan.alarm_rows().collect())
    return averages, alarms


def by_size(rows, size):
    return [r for r in rows if r[2] == size]


def check_model(spark, rows, specs=SHIPPED_SPECS, **options):
    averages, alarms = run(spark, rows, specs, **options)
    ref = model.run(rows, [(s.windowtime, s.tolerance, s.grace) for s in specs],
                    clock=options.get("clock", "global"), time_unit=options.get("time_unit", "seconds"))
    assert averages == sorted(ref["averages"])
    assert alarms == sorted(ref["alarms"])
    return averages, alarms


def test_single_tick_gives_one_average_per_size_and_no_alarm(spark):
    averages, alarms = check_model(spark, [(1, "testentity1", 100.0, T)])
    assert [(r[2], r[4]) for r in averages] == [(5, 100.0), (10, 100.0), (15, 100.0)]
    assert alarms == []


def test_repeated_time_is_dropped_even_with_another_price(spark):
    averages, alarms = check_model(spark, [(1, "testentity1", 100.0, T), (2, "testentity1", 200.0, T)])
    assert [r[4] for r in averages] == [100.0, 100.0, 100.0]
    assert alarms == []


def test_later_tick_updates_the_average_and_alarms_at_half(spark):
    averages, alarms = check_model(spark, [(1, "testentity1", 100.0, T), (2, "testentity1", 200.0, T + 5)])
    assert sorted(r[4] for r in averages) == [100.0] * 3 + [150.0] * 3
    assert [(r[2], r[3]) for r in alarms] == [(5, 0.5), (10, 0.5), (15, 0.5)]


def test_times_a_b_a_all_pass(spark):
    rows = [(1, "a", 100.0, BASE), (2, "a", 200.0, BASE + 5), (3, "a", 300.0, BASE)]
    averages, alarms = check_model(spark, rows)
    assert [r[4] for r in by_size(averages, 5)] == [100.0, 150.0, 200.0]
    assert [r[3] for r in by_size(alarms, 5)] == pytest.approx([0.5, 1 / 3])


def test_window_boundary_splits_only_the_small_window(spark):
    rows = [(1, "a", 100.0, BASE + 299), (2, "a", 200.0, BASE + 300)]
    averages, alarms = check_model(spark, rows)
    assert [r[4] for r in by_size(averages, 5)] == [100.0, 200.0]
    assert [r[4] for r in by_size(averages, 10)] == [100.0, 150.0]
    assert [r[3] for r in by_size(alarms, 5)] == [1.0]
    assert [r[3] for r in by_size(alarms, 15)] == [0.5]


def test_millisecond_reading_keeps_the_boundary_inside_one_window(spark):
    rows = [(1, "a", 100.0, BASE + 299), (2, "a", 200.0, BASE + 300)]
    averages, alarms = check_model(spark, rows, time_unit="millis")
    assert [r[4] for r in by_size(averages, 5)] == [100.0, 150.0]
    assert [r[3] for r in alarms] == [0.5, 0.5, 0.5]


def test_unchanged_average_alarms_at_zero_tolerance(spark):
    _, alarms = check_model(spark, [(1, "a", 100.0, BASE), (2, "a", 100.0, BASE + 5)])
    assert [r[3] for r in alarms] == [0.0, 0.0, 0.0]


def test_tolerance_is_inclusive(spark):
    specs = [WindowSpec(5, 0.5, 5)]
    _, alarms = check_model(spark, [(1, "a", 100.0, BASE), (2, "a", 200.0, BASE + 5)], specs)
    assert [r[3] for r in alarms] == [0.5]


def test_tick_just_inside_grace_counts(spark):
    rows = [(1, "a", 100.0, BASE), (2, "b", 50.0, BASE + 599), (3, "a", 200.0, BASE + 10)]
    averages, alarms = check_model(spark, rows)
    assert [r[4] for r in by_size(averages, 5) if r[1] == "a"] == [100.0, 150.0]
    assert len(alarms) == 3


def test_tick_just_outside_grace_is_dropped_for_the_small_window_only(spark):
    rows = [(1, "a", 100.0, BASE), (2, "b", 50.0, BASE + 600), (3, "a", 200.0, BASE + 10)]
    averages, alarms = check_model(spark, rows)
    assert [r[4] for r in by_size(averages, 5) if r[1] == "a"] == [100.0]
    assert [r[4] for r in by_size(averages, 10) if r[1] == "a"] == [100.0, 150.0]
    assert sorted(r[2] for r in alarms) == [10, 15]


def test_entity_clock_ignores_other_entities(spark):
    rows = [(1, "a", 100.0, BASE), (2, "b", 50.0, BASE + 600), (3, "a", 200.0, BASE + 10)]
    _, alarms = check_model(spark, rows, clock="entity")
    assert sorted(r[2] for r in alarms) == [5, 10, 15]


def test_update_to_an_older_window_uses_the_series_previous_average(spark):
    rows = [(1, "a", 100.0, BASE), (2, "a", 200.0, BASE + 300), (3, "a", 300.0, BASE + 10)]
    averages, alarms = check_model(spark, rows)
    assert [r[4] for r in by_size(averages, 5)] == [100.0, 200.0, 200.0]
    assert [r[3] for r in by_size(alarms, 5)] == [1.0, 0.0]


def test_zero_previous_average_alarms_with_infinity_once(spark):
    rows = [(1, "a", 0.0, BASE), (2, "a", 0.0, BASE + 1), (3, "a", 30.0, BASE + 2)]
    averages, alarms = check_model(spark, rows)
    assert [r[4] for r in by_size(averages, 5)] == [0.0, 0.0, 10.0]
    assert [(r[0], r[3]) for r in by_size(alarms, 5)] == [(3, math.inf)]


def test_negative_prices_give_negative_deviations_and_no_alarm(spark):
    averages, alarms = check_model(spark, [(1, "a", -100.0, BASE), (2, "a", -200.0, BASE + 1)])
    assert [r[4] for r in by_size(averages, 5)] == [-100.0, -150.0]
    assert alarms == []


def test_invalid_rows_and_copies_are_ignored(spark):
    rows = [
        (1, "a", 100.0, BASE),
        (1, "a", 100.0, BASE),            # a copy: same seq
        (2, None, 100.0, BASE + 1),
        (3, "a", None, BASE + 2),
        (4, "a", float("nan"), BASE + 3),
        (5, "a", 100.0, -5),
        (6, "a", 100.0, 1674646200000),   # milliseconds: out of range
        (7, "a", 200.0, BASE + 4),
    ]
    averages, _ = check_model(spark, rows)
    assert [r[0] for r in by_size(averages, 5)] == [1, 7]


def test_names_compare_exactly_as_stored(spark):
    rows = [(1, "a", 100.0, BASE), (2, "A", 200.0, BASE), (3, "a ", 300.0, BASE)]
    averages, _ = check_model(spark, rows)
    assert len(by_size(averages, 5)) == 3


def test_many_buckets_give_the_same_rows_as_one(spark):
    rows = []
    for i in range(400):
        rows.append((i * 7 + 3, "hot" if i % 3 else f"e{i % 5}", float(100 + (i * 37) % 23),
                     BASE + (i * 13) % 900 - (200 if i % 11 == 0 else 0)))
    one = run(spark, rows, rows_per_bucket=10**9, min_buckets=1)
    many = run(spark, rows, rows_per_bucket=7, min_buckets=1)
    assert one == many
    check_model(spark, rows, rows_per_bucket=7, min_buckets=1)
    check_model(spark, rows, rows_per_bucket=5, min_buckets=1, clock="entity")


tick = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from([10.0, 20.0, 20.5, 0.0, -5.0]),
    st.integers(min_value=0, max_value=1500),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(tick, min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_random_sequences_match_the_sequential_model(spark, ticks, per_bucket):
    rows = [(i + 1, e, p, BASE + t) for i, (e, p, t) in enumerate(ticks)]
    specs = [WindowSpec(1, 0.1, 1), WindowSpec(5, 0.0, 2)]
    check_model(spark, rows, specs, rows_per_bucket=per_bucket, min_buckets=1)


@pytest.mark.parametrize("prices", [
    (1e-10, 3e-10), (1e12, 3e12), (1e300, 5.0), (1.0, math.inf, 2.0), (0.1234567890123456, 7.0), (1e-25, 3e-25, 100.0),
])
def test_tiny_huge_and_infinite_prices_give_the_true_mean(spark, prices):
    rows = [(i + 1, "a", p, BASE + i) for i, p in enumerate(prices)]
    means = [sum(prices[:i + 1]) / (i + 1) for i in range(len(prices))]
    whole, _ = run(spark, rows, min_buckets=1)
    split, _ = run(spark, rows, min_buckets=len(rows))
    for averages in (whole, split):
        assert [r[4] for r in by_size(averages, 5)] == pytest.approx(means, rel=1e-14)
