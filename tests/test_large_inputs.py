"""What keeps the jobs fast and their tasks small when tables grow."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwatch.operators import scan as scans
from tickwatch.operators.scan import MonitorScan
from tickwatch.plans import follow_up, rekey
from tickwatch.schemas import WindowSpec

SPECS = [WindowSpec(1, 0.0, 1), WindowSpec(5, 0.05, 5)]
START = 1_770_000_000


def made_up_ticks(spark, n=600):
    """Two entities, every fifth quote time late and used twice, with a long pause in the middle."""
    rows = [(i, "ab"[i % 7 == 0], float(50 + (i * 31) % 19), START + (i - i % 5) * 23 + (i > n / 2) * 50_000) for i in range(n)]
    return spark.createDataFrame(rows, "seq long, entityname string, currentstockprice double, lastupdatedate long")


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_outcome_of_every_alarm_without_looking_through_all_later_rows(spark):
    scan = MonitorScan(made_up_ticks(spark), SPECS).materialize()
    found = follow_up.alarm_outcomes(scan)
    assert "unboundedfollowing" not in plan(found).lower()
    ticks = [(r.entityname, r.lastupdatedate, r.seq, r.currentstockprice) for r in scan.dedup_rows().collect()]
    rows = found.collect()
    assert len(rows) == scan.alarm_rows().count() > 100
    for r in rows:
        later = [t[1:] for t in ticks if t[0] == r.entityname and t[1] >= r.quote_time + 3600]
        time, _, price = min(later, default=(None, None, None))
        assert (r.outcome_time, r.outcome_price) == (time, price)
    assert {r.outcome_time is None for r in rows} == {True, False}


def test_no_filter_works_out_the_bucket_of_every_tick(spark):
    text = plan(MonitorScan(made_up_ticks(spark), SPECS).dedup_rows()).split("== Physical Plan ==")[1]
    assert not [line for line in text.split("\n") if "Filter" in line and "knots" in line]


@pytest.mark.parametrize("written", [True, False])
def test_more_ticks_get_more_partitions_and_the_same_rows(spark, monkeypatch, written):
    ticks = made_up_ticks(spark)
    expected = sorted(MonitorScan(ticks, SPECS).average_rows().collect())
    monkeypatch.setattr(scans, "ROWS_PER_PARTITION", 50)
    scan = MonitorScan(ticks, SPECS, rows_per_bucket=100)
    if written:
        scan.materialize()
    assert scan.partitions == 12 and f", {scan.partitions})" in plan(scan.updates)
    assert sorted(scan.average_rows().collect()) == expected


def test_messages_are_read_once_to_be_rekeyed(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(offset):
        read.add(1)
        return True

    messages = spark.range(50).selectExpr(
        "0 kpartition", "id koffset", "cast('\"a\"' as binary) msg_key", "timestamp_seconds(id) msg_timestamp",
        """'{"entityname":"a","currentstockprice":1.5,"lastupdatedate":1770000000}' msg_value""")
    out = rekey.run_rekey(spark, messages.where(seen.asNondeterministic()("koffset")), scratch)
    assert spark.read.parquet(out.positions).count() == 50
    assert read.value <= 100


@pytest.mark.parametrize("clock", ["global", "entity"])
def test_only_busy_entities_are_summed_up_per_bucket(spark, monkeypatch, clock):
    ticks = made_up_ticks(spark)
    plain = MonitorScan(ticks, SPECS, clock=clock).materialize()
    assert plain._window_summary.isEmpty()
    monkeypatch.setattr(scans, "BUSY_ENTITY_ROWS", 100)
    split = MonitorScan(ticks, SPECS, clock=clock).materialize()
    assert {r._e for r in split._window_summary.collect()} == {"a"}
    assert sorted(split.average_rows().collect()) == sorted(plain.average_rows().collect())
    # The state that the earlier half leaves enters both kinds of entities.
    state = MonitorScan(ticks.where("seq < 300"), SPECS, clock=clock).materialize().final_state().checkpointed()
    later = MonitorScan(ticks, SPECS, clock=clock, state=state).materialize()
    assert sorted(later.average_rows().collect()) == sorted(plain.average_rows().where("seq >= 300").collect())


@pytest.mark.parametrize("clock", ["global", "entity"])
def test_windows_within_a_piece_are_not_summed_up_ahead(spark, monkeypatch, clock):
    ticks = made_up_ticks(spark)
    expected = sorted(MonitorScan(ticks, SPECS, clock=clock).average_rows().collect())
    monkeypatch.setattr(scans, "BUSY_ENTITY_ROWS", 100)
    scan = MonitorScan(ticks, SPECS, clock=clock, min_buckets=12).materialize()
    windows = scan.counted.where("_e = 'a'").select("windowtime", "window_start").distinct().count()
    assert 0 < scan._window_summary.count() < windows / 2
    assert sorted(scan.average_rows().collect()) == expected


def test_usual_and_unusual_prices_are_summed_exactly_together(spark):
    prices = [0.1, 0.2, 0.3, 0.1234567, 250000.25, 99999.999999, 1e-9, 0.7]
    ticks = spark.createDataFrame([(i, "a", p, START + i) for i, p in enumerate(prices)],
                                  "seq long, entityname string, currentstockprice double, lastupdatedate long")
    found = [r.stockpriceavg for r in MonitorScan(ticks, [WindowSpec(60, 0.0, 60)]).average_rows().orderBy("seq").collect()]
    assert found == [float(sum(Decimal(repr(p)) for p in prices[:n])) / n for n in range(1, len(prices) + 1)]


def test_a_few_copies_need_no_shuffle_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(scans, "COPY_RANKS", 20)
    ticks = made_up_ticks(spark)
    expected = sorted(MonitorScan(ticks, SPECS).dedup_rows().collect())
    few = MonitorScan(ticks.union(ticks.where("seq % 50 = 0")), SPECS)
    many = MonitorScan(ticks.union(ticks.where("seq = 70").withColumn("_", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("_")), SPECS)
    for scan, combined in ((few, False), (many, True)):
        assert ("Deduplicate" in plan(scan.flagged)) == combined
        assert sorted(scan.dedup_rows().collect()) == expected
