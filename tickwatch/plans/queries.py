"""Ready-to-run queries over a folder of monitor tables.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write
outputs (the whole monitoring job, its stages, the wire job, restarts, the
store) write them under a fresh folder below the session's checkpoint
directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwatch.functions import messages
from tickwatch.plans import co_movement, follow_up, incremental, monitor, rekey, reports, store, window_totals
from tickwatch.schemas import WindowSpec
from tickwatch.session import checkpoint_root, work_dir
from tickwatch.sources import quotes
from tickwatch.sources.tables import read_specs, read_table, table_path

AVERAGE_COLUMNS = ["seq", "entityname", "windowtime", "window_start", "stockpriceavg"]
ALARM_COLUMNS = ["seq", "entityname", "windowtime", "deviation"]
DEDUP_COLUMNS = ["seq", "entityname", "currentstockprice", "lastupdatedate", "isduplicate"]

# Window sizes and tolerances of the custom-window alarms job: a one-minute
# window alarming at 3% and an hourly window alarming at 1%.
CUSTOM_WINDOW_SPECS = (WindowSpec(1, 0.03, 1), WindowSpec(60, 0.01, 60))

# Day processed by the daily incremental job when none is given.
DEFAULT_DAILY_RUN = dt.date(2026, 2, 16)


def _scan(spark: SparkSession, base_dir: str, **options):
    return monitor.monitor_scan(spark, base_dir, **options)


def _materialized_scan(spark: SparkSession, base_dir: str, **options):
    """The scan with its first pass written once, for results that read it several times."""
    checkpoint_root(spark)
    return _scan(spark, base_dir, **options).materialize()


# ------------------------------------------------------------ whole job

def average_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every running window average update; the job writes all its outputs."""
    out = monitor.run_monitor_job(spark, base_dir, work_dir(spark, "monitor"))
    return spark.read.parquet(out.averages).select(*AVERAGE_COLUMNS)


def alarm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms of the whole job; averages and alarms are written from one pass."""
    out = monitor.run_monitor_job(spark, base_dir, work_dir(spark, "monitor"))
    return spark.read.parquet(out.alarms).select(*ALARM_COLUMNS)


def alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms of the whole job, without writing its outputs."""
    return monitor.alarm_rows(_materialized_scan(spark, base_dir))


def alarm_job_entity_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms with each entity's own clock for the grace rule, so one entity never makes another's ticks late."""
    return monitor.alarm_rows(_materialized_scan(spark, base_dir, clock="entity"))


def alarm_job_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms with quote times read as milliseconds, as a deployment that misread seconds computed them."""
    return monitor.alarm_rows(_materialized_scan(spark, base_dir, time_unit="millis"))


def alarm_job_shipped_tolerance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms with tolerance 0.0 for every size: every defined, non-negative deviation alarms."""
    return monitor.alarm_rows(_materialized_scan(spark, base_dir, tolerance=0.0))


def alarm_job_custom_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms for window sizes and tolerances given as parameters instead of the window_specs table."""
    return monitor.alarm_rows(_materialized_scan(spark, base_dir, specs=CUSTOM_WINDOW_SPECS))


def average_updates_entity_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average updates with each entity's own clock for the grace rule."""
    return monitor.average_rows(_materialized_scan(spark, base_dir, clock="entity"))


def average_updates_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average updates with quote times read as milliseconds."""
    return monitor.average_rows(_materialized_scan(spark, base_dir, time_unit="millis"))


def daily_incremental_alarm_job(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DAILY_RUN) -> DataFrame:
    """The daily run for ``day``, started from a one-pass backfill of the days before."""
    root = work_dir(spark, "daily")
    specs = read_specs(spark, base_dir)
    incremental.backfill_state(spark, base_dir, day, specs, f"{root}/state")
    out = incremental.run_day(spark, base_dir, day, specs, f"{root}/state", f"{root}/alarms")
    return spark.read.parquet(out).select(*ALARM_COLUMNS)


def window_totals_job(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DAILY_RUN) -> DataFrame:
    """Window counts and sums kept by two runs: one up to ``day``, and one that reads only the ticks from then on."""
    root = work_dir(spark, "window_totals")
    specs, ticks = read_specs(spark, base_dir), read_table(spark, base_dir, "price_ticks")
    window_totals.add_ticks(spark, incremental.ticks_polled_before(ticks, day), specs, root)
    window_totals.add_ticks(spark, incremental.ticks_polled_from(ticks, day), specs, root)
    return window_totals.read_totals(spark, root)


# ------------------------------------------------------------ stages

def dedup_stage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and deduplicate; writes rejects, accepted ticks and the last-tick store."""
    root = work_dir(spark, "dedup_stage")
    ticks = read_table(spark, base_dir, "price_ticks")
    monitor.invalid_ticks(ticks).write.mode("overwrite").parquet(f"{root}/rejects")
    scan = monitor.monitor_scan(spark, base_dir, ticks=ticks)
    monitor.accepted_ticks(scan).write.mode("overwrite").parquet(f"{root}/dedup")
    accepted = spark.read.parquet(f"{root}/dedup")
    monitor.last_ticks(accepted).write.mode("overwrite").parquet(f"{root}/store")
    return accepted.select(*DEDUP_COLUMNS)


def duplicate_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid tick with whether it repeats the time of its entity's previous valid tick."""
    return monitor.duplicate_flags(_scan(spark, base_dir))


def window_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final tick count and exact price sum per (entity, size, window) over counted ticks."""
    return monitor.window_count_sum(_scan(spark, base_dir)).drop("last_seq")


def window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final average per (entity, size, window), the last update that window emitted."""
    return monitor.window_average(_scan(spark, base_dir))


def latest_tick(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last accepted tick per entity, as the dedup stage's lookup holds it at the end."""
    return monitor.latest_tick(_scan(spark, base_dir))


def latest_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last emitted average per (entity, size), as the alarm stage's lookup holds it at the end."""
    return monitor.latest_average(_materialized_scan(spark, base_dir))


def relative_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every average update with the series' previous average and the relative deviation."""
    return monitor.deviation_rows(_materialized_scan(spark, base_dir))


def grace_dropped_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """(accepted tick, size) pairs ignored because their window's grace period had passed."""
    return monitor.grace_dropped(_scan(spark, base_dir))


# ------------------------------------------------------------ wire format


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = f"{work_dir(spark, job)}/messages"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def average_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The averages output as keyed JSON messages, written to a topic folder."""
    return _written(spark, messages.average_messages(monitor.average_rows(_materialized_scan(spark, base_dir))), "averages_topic")


def alarm_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alarms output as keyed JSON messages, written to a topic folder."""
    return _written(spark, messages.alarm_messages(monitor.alarm_rows(_materialized_scan(spark, base_dir))), "alarms_topic")


def dedup_stream_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted ticks as keyed JSON messages of the deduplicated stream, written to a folder."""
    return _written(spark, messages.dedup_messages(monitor.accepted_ticks(_scan(spark, base_dir))), "dedup_topic")


def topic_rekey_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the input topic into 16 partitions keyed by entity; returns where each message went."""
    out = rekey.run_rekey(spark, read_table(spark, base_dir, "tick_messages"), work_dir(spark, "rekey"))
    return spark.read.parquet(out.positions).select("kpartition", "koffset", "entityname", "new_key", "new_partition",
                                                    "new_offset")


# ------------------------------------------------------------ quotes

def quote_poll_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick messages from watched quotes, appended to a topic folder."""
    path = f"{work_dir(spark, 'input_topic')}/messages"
    quotes.quote_messages(read_table(spark, base_dir, "quote_snapshots"), read_table(spark, base_dir, "watchlist")) \
        .write.mode("append").parquet(path)
    return spark.read.parquet(path).select("snapshot_id", "msg_key", "msg_value")


def quote_fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: fetches, failures and the time of the last good quote."""
    return quotes.fetch_health(read_table(spark, base_dir, "quote_snapshots"))


def unwatched_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched symbols that are not on the watchlist."""
    return quotes.unwatched_symbols(read_table(spark, base_dir, "quote_snapshots"),
                                    read_table(spark, base_dir, "watchlist"))


def silent_watchlist_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active watchlist symbols that never produced a usable quote."""
    return quotes.silent_watchlist_symbols(read_table(spark, base_dir, "quote_snapshots"),
                                           read_table(spark, base_dir, "watchlist"))


def quote_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: age of good regular-session quotes when fetched."""
    return quotes.quote_staleness(read_table(spark, base_dir, "quote_snapshots"))


# ------------------------------------------------------------ store

def dedup_store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store log compacted into a working store."""
    root = f"{work_dir(spark, 'store')}/store"
    store.compact_store(spark, table_path(base_dir, "dedup_store"), root)
    return store.read_store(spark, root)


def latest_tick_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start a working store from the store log, then upsert all price ticks into it."""
    root = f"{work_dir(spark, 'store')}/store"
    store.compact_store(spark, table_path(base_dir, "dedup_store"), root)
    store.run_upsert(spark, root, read_table(spark, base_dir, "price_ticks"))
    return store.read_store(spark, root).select(*store.STORE_COLUMNS)


# ------------------------------------------------------------ reports

def tick_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid ticks per (entity, reason); the rejects are also written aside."""
    ticks = read_table(spark, base_dir, "price_ticks")
    monitor.invalid_ticks(ticks).write.mode("overwrite").parquet(f"{work_dir(spark, 'rejects')}/ticks")
    return reports.tick_validation_report(ticks)


def entity_tick_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of valid ticks per entity, to size partitions and spot hot entities."""
    return reports.entity_tick_share(read_table(spark, base_dir, "price_ticks"))


def entity_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored entity names that differ only in case, surrounding white space or Unicode form."""
    return reports.entity_name_variants(read_table(spark, base_dir, "price_ticks"))


def duplicate_rate_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity: how many valid ticks the consecutive dedup drops."""
    return reports.duplicate_rate_by_entity(_scan(spark, base_dir))


def out_of_order_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted ticks older than a time already seen for the same entity."""
    return reports.out_of_order_ticks(_scan(spark, base_dir))


def tick_feed_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity: delay between quote time and poll time of accepted ticks."""
    return reports.tick_feed_delay(_scan(spark, base_dir, extras=("polled_at",)))


def stale_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities whose newest accepted quote is a day or more behind the newest of all."""
    return reports.stale_entities(_scan(spark, base_dir))


def daily_entity_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity and UTC day: accepted ticks and their quote time range."""
    return reports.daily_entity_activity(_scan(spark, base_dir))


def late_tick_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (entity, size): accepted ticks the grace rule kept and dropped."""
    return reports.late_tick_summary(_scan(spark, base_dir))


def approx_distinct_entities_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: exact tick count and an HLL estimate of distinct entities."""
    return reports.approx_distinct_entities_daily(read_table(spark, base_dir, "price_ticks"))


def approx_top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most active entities by an estimated tick count (Misra-Gries)."""
    return reports.approx_top_entities(read_table(spark, base_dir, "price_ticks"))


def approx_deviation_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per size: p50, p90 and p99 of finite deviations within 0.5% relative error."""
    return reports.approx_deviation_quantiles(_materialized_scan(spark, base_dir))


def alarm_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (entity, size, UTC day): alarms, infinite alarms and the largest finite deviation."""
    return reports.alarm_counts_daily(_materialized_scan(spark, base_dir))


def top_movers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (UTC day, size): the five entities whose average moved most."""
    return reports.top_movers_daily(_materialized_scan(spark, base_dir))


def cross_window_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks that alarmed in every window size at once."""
    return reports.cross_window_alarms(_materialized_scan(spark, base_dir))


def alarm_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive alarming updates of a series, reported once each."""
    return reports.alarm_episodes(_materialized_scan(spark, base_dir))


def series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per series (entity, size): updates, windows, alarms, last average, largest deviation."""
    return reports.series_summary(_materialized_scan(spark, base_dir))


def busiest_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per size: the ten tumbling windows that counted the most ticks."""
    return reports.busiest_windows(monitor.window_count_sum(_scan(spark, base_dir)))


def tolerance_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per size: the exact 99th-percentile deviation and the alarms at it and now."""
    return reports.tolerance_calibration(_materialized_scan(spark, base_dir))


def tolerance_what_if(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarm counts per size under a grid of candidate tolerances."""
    return reports.tolerance_what_if(_materialized_scan(spark, base_dir))


# ------------------------------------------------------------ looking back

def daily_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity and UTC day: opening, highest, lowest and closing price, and the change from the previous close."""
    return follow_up.price_bars(_scan(spark, base_dir))


def co_moving_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity: the five others whose daily price changes correlate most with its own."""
    return co_movement.co_moving_entities(follow_up.price_bars(_materialized_scan(spark, base_dir)))


def series_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity and exchange: the longest stretch of trading hours without an accepted tick."""
    return follow_up.longest_gaps(_scan(spark, base_dir), read_table(spark, base_dir, "watchlist"),
                                  read_table(spark, base_dir, "trading_sessions"))


def alarm_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per size and UTC hour: average updates, alarms and their ratio."""
    return follow_up.alarm_rate_by_hour(_materialized_scan(spark, base_dir))


def alarm_outcome_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alarm with what the entity's price was an hour later."""
    return follow_up.alarm_outcomes(_materialized_scan(spark, base_dir))


def late_tick_correction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows whose stored average misses late ticks, with the corrected average; also writes the corrected table."""
    scan = _materialized_scan(spark, base_dir)
    out = follow_up.run_late_correction(spark, scan, monitor.window_average(scan), work_dir(spark, "late_ticks"))
    return spark.read.parquet(out.corrections)


# ------------------------------------------------------------ single stages

def tick_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticks as stored, in arrival order (``seq``)."""
    return read_table(spark, base_dir, "price_ticks").select(*monitor.TICK_COLUMNS).orderBy("seq")


def watchlist_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good fetches of active watched symbols with the entity each symbol maps to."""
    q = quotes.watched_quotes(read_table(spark, base_dir, "quote_snapshots"), read_table(spark, base_dir, "watchlist"))
    return q.select("snapshot_id", "symbol", "entityname", "fetched_at")


def quote_to_tick(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested quote snapshots flattened into ticks; failed fetches are skipped."""
    return quotes.quote_ticks(read_table(spark, base_dir, "quote_snapshots"), read_table(spark, base_dir, "watchlist"))


def keyed_json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ticks as (key, value) JSON messages keyed by the JSON-quoted entity."""
    ticks = monitor.valid_ticks(read_table(spark, base_dir, "price_ticks")).dropDuplicates(["seq"])
    return messages.keyed_messages(ticks, ["entityname"], ["entityname", "currentstockprice", "lastupdatedate"])


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ticks with their quote time as a UTC timestamp."""
    from tickwatch.functions.expressions import event_time as to_event_time

    ticks = monitor.valid_ticks(read_table(spark, base_dir, "price_ticks")).dropDuplicates(["seq"])
    return ticks.select("seq", "entityname", "lastupdatedate", to_event_time("lastupdatedate").alias("event_time"))


def consecutive_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted ticks: valid ticks whose time differs from their entity's previous one."""
    return monitor.accepted_ticks(_scan(spark, base_dir)).select(*DEDUP_COLUMNS)


def last_tick_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid tick with the time of its entity's previous valid tick (null for the first)."""
    scan = _scan(spark, base_dir)
    return scan.named(scan.flagged, ["_o", "_k", "_t", F.col("prev_t").alias("previous_lastupdatedate")])


def window_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted tick once per window size, keyed by (entity, size)."""
    from tickwatch.functions.expressions import series_key as key

    scan = _scan(spark, base_dir)
    return scan.named(scan.fanned, ["_o", "_e", "windowtime", "tolerance", "_t"]).withColumn(
        "series_key", key("entityname", "windowtime"))


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted tick's epoch-aligned [start, end) window for every size."""
    scan = _scan(spark, base_dir)
    return scan.named(scan.fanned, ["_o", "_e", "windowtime", "_t", "window_start",
                                   (F.col("window_start") + F.col("_size")).alias("window_end")])


def grace_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """(accepted tick, size) pairs the grace rule keeps, with the clock that decided them."""
    scan = _scan(spark, base_dir)
    return scan.named(scan.counted, ["_o", "_e", "windowtime", "window_start", F.col("_clk").alias("clock")])


def running_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every running tumbling-window average update, without writing the job's outputs."""
    return monitor.average_rows(_materialized_scan(spark, base_dir))


def multi_window_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """The averages of all window sizes in one output, one scan for all sizes."""
    return monitor.average_rows(_materialized_scan(spark, base_dir))


def previous_average_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average updates with the series' previous average; a series' first update has none."""
    dev = monitor.deviation_rows(_materialized_scan(spark, base_dir))
    return dev.select("seq", "entityname", "windowtime", "stockpriceavg", "previousavg")


def tolerance_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deviations at or above their size's tolerance, without writing the job's outputs."""
    return monitor.alarm_rows(_materialized_scan(spark, base_dir))


def series_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average updates with their series key: the JSON-quoted entity then the size."""
    from tickwatch.functions.expressions import series_key as key

    avg = monitor.average_rows(_materialized_scan(spark, base_dir))
    return avg.select("seq", "windowtime", key("entityname", "windowtime").alias("series_key"))
