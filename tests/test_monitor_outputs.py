"""Everything one run of the job writes, and days run one after the other, against the one-by-one model."""

from __future__ import annotations

import datetime as dt

import model
import pytest

from tickwatch.plans import incremental, monitor
from tickwatch.schemas import WindowSpec

SPECS = [(1, 0.05, 1), (5, 0.0, 5)]
WINDOWS = [WindowSpec(*s) for s in SPECS]
MIDNIGHT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_up_ticks():
    """Three days with 100 ticks each, windows open over midnight, repeats, copies and unusable rows."""
    rows = []
    for i in range(300):
        day, at = divmod(i, 100)
        polled = MIDNIGHT + dt.timedelta(days=day, seconds=at * 3 if at < 50 else 86_400 - (100 - at) * 3)
        time = int(polled.timestamp()) - (7 if i % 9 == 0 else 0) - (3 if i % 5 == 0 else 0)
        rows.append((i + 1, "hot" if i % 3 else f"e{i % 4}", float(50 + (i * 31) % 19), time, polled))
    rows += [rows[10], (400, None, 1.0, rows[-1][3], rows[-1][4]), (401, "e1", None, 5, rows[-1][4]), (402, "e1", 1.0, 0, rows[0][4])]
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("monitor"))
    schema = "seq long, entityname string, currentstockprice double, lastupdatedate long, polled_at timestamp"
    spark.createDataFrame(made_up_ticks(), schema).write.parquet(f"{base}/price_ticks.parquet")
    return base


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_every_output_of_a_run(spark, tables, scratch):
    monitor.run_monitor_job(spark, tables, scratch, specs=WINDOWS, rows_per_bucket=40)
    out, expected = monitor.latest_outputs(spark, scratch), model.run(made_up_ticks(), SPECS)
    read = spark.read.parquet
    assert rows_of(read(out.rejects), "seq") == [(400,), (401,), (402,)]
    accepted = [t[:4] for t in expected["accepted"]]
    columns = ["seq", "entityname", "currentstockprice", "lastupdatedate"]
    assert rows_of(read(out.dedup), *columns) == sorted(accepted)
    assert rows_of(read(out.store), *columns) == sorted({t[1]: t for t in accepted}.values())
    assert rows_of(read(out.averages), "seq", "entityname", "windowtime", "window_start", "stockpriceavg") == sorted(expected["averages"])
    assert rows_of(read(out.alarms), "seq", "entityname", "windowtime", "deviation") == sorted(expected["alarms"])


def test_days_run_one_after_the_other(spark, tables, scratch):
    days = [MIDNIGHT.date() + dt.timedelta(days=i) for i in range(3)]
    incremental.backfill_state(spark, tables, days[1], WINDOWS, f"{scratch}/state")
    found = []
    for day in days[1:]:
        alarms = incremental.run_day(spark, tables, day, WINDOWS, f"{scratch}/state", f"{scratch}/alarms")
        found += rows_of(spark.read.parquet(alarms), "seq", "entityname", "windowtime", "deviation")
    assert found == sorted(a for a in model.run(made_up_ticks(), SPECS)["alarms"] if a[0] > 100)
