"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant reads the monitor tables registered as views under their own
names (``price_ticks``, ``window_specs``, ...) and returns the rows of the
query it is named after. The SQL walks the ticks with unpartitioned window
functions, which is fine for checking results on small tables and is
exactly what the bucketed Spark scan avoids at scale. Prices are summed as
``DECIMAL(20,9)``, which holds every price of the tables exactly, so averages
agree bit for bit.
"""

from __future__ import annotations

_VALID = """
valid AS (
  SELECT DISTINCT seq, entityname, currentstockprice, lastupdatedate, polled_at
  FROM price_ticks
  WHERE entityname IS NOT NULL AND currentstockprice IS NOT NULL AND lastupdatedate IS NOT NULL
    AND NOT isnan(currentstockprice) AND lastupdatedate > 0 AND lastupdatedate < 10000000000
),
flagged AS (
  SELECT *,
    coalesce(lastupdatedate = lag(lastupdatedate) OVER (PARTITION BY entityname ORDER BY seq), false) AS isduplicate,
    max(lastupdatedate) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gclock,
    max(lastupdatedate) OVER (PARTITION BY entityname ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eclock,
    max(lastupdatedate) OVER (PARTITION BY entityname ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS emax_before
  FROM valid
),
accepted AS (SELECT * FROM flagged WHERE NOT isduplicate)"""

_WINDOW_SPECS = "SELECT windowtime, tolerance, grace_minutes FROM window_specs"
_SHIPPED_SPECS = "SELECT windowtime, CAST(0.0 AS DOUBLE) AS tolerance, grace_minutes FROM window_specs"
_CUSTOM_SPECS = ("SELECT * FROM (VALUES (1, CAST(0.03 AS DOUBLE), 1), (60, CAST(0.01 AS DOUBLE), 60)) "
                 "AS t(windowtime, tolerance, grace_minutes)")


def _monitor(clock: str = "gclock", unit: int = 60, specs: str = _WINDOW_SPECS) -> str:
    return f"""WITH {_VALID},
specs AS ({specs}),
fan AS (
  SELECT a.seq, a.entityname, a.currentstockprice, a.lastupdatedate, a.polled_at, a.{clock} AS clk,
         s.windowtime, s.tolerance, s.grace_minutes,
         a.lastupdatedate - (a.lastupdatedate % ({unit} * s.windowtime)) AS window_start,
         a.lastupdatedate - (a.lastupdatedate % ({unit} * s.windowtime)) + {unit} * s.windowtime
           > a.{clock} - {unit} * s.grace_minutes AS counted
  FROM accepted a CROSS JOIN specs s
),
counted AS (SELECT * FROM fan WHERE counted),
updates AS (
  SELECT seq, entityname, windowtime, window_start, tolerance, lastupdatedate, polled_at,
    CAST(sum(CAST(currentstockprice AS DECIMAL(20,9))) OVER w AS DOUBLE) / count(*) OVER w AS stockpriceavg
  FROM counted
  WINDOW w AS (PARTITION BY entityname, windowtime, window_start ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
devs AS (
  SELECT *,
    CASE WHEN prev IS NULL THEN NULL
         WHEN prev <> 0 THEN abs(prev - stockpriceavg) / prev
         WHEN stockpriceavg <> 0 THEN CAST('Infinity' AS DOUBLE) END AS deviation
  FROM (SELECT *, lag(stockpriceavg) OVER (PARTITION BY entityname, windowtime ORDER BY seq) AS prev FROM updates)
),
alarms AS (
  SELECT * FROM devs WHERE deviation IS NOT NULL AND NOT isnan(deviation) AND deviation >= tolerance
)
"""


_GLOBAL = _monitor()
_DAY = "(DATE '1970-01-01' + CAST(floor(lastupdatedate / 86400) AS INTEGER))"

AVERAGE_UPDATES_SQL = _GLOBAL + "SELECT seq, entityname, windowtime, window_start, stockpriceavg FROM updates"
ALARMS_SQL = _GLOBAL + "SELECT seq, entityname, windowtime, deviation FROM alarms"
ALARMS_ENTITY_CLOCK_SQL = _monitor(clock="eclock") + "SELECT seq, entityname, windowtime, deviation FROM alarms"
AVERAGE_UPDATES_ENTITY_CLOCK_SQL = (_monitor(clock="eclock")
                                    + "SELECT seq, entityname, windowtime, window_start, stockpriceavg FROM updates")
ALARMS_MILLIS_SQL = _monitor(unit=60_000) + "SELECT seq, entityname, windowtime, deviation FROM alarms"
AVERAGE_UPDATES_MILLIS_SQL = (_monitor(unit=60_000)
                              + "SELECT seq, entityname, windowtime, window_start, stockpriceavg FROM updates")
ALARMS_SHIPPED_TOLERANCE_SQL = (_monitor(specs=_SHIPPED_SPECS)
                                + "SELECT seq, entityname, windowtime, deviation FROM alarms")
ALARMS_CUSTOM_WINDOWS_SQL = (_monitor(specs=_CUSTOM_SPECS)
                             + "SELECT seq, entityname, windowtime, deviation FROM alarms")
DAILY_ALARMS_SQL = _GLOBAL + """SELECT seq, entityname, windowtime, deviation FROM alarms
WHERE polled_at >= TIMESTAMPTZ '2026-02-16 00:00:00+00' AND polled_at < TIMESTAMPTZ '2026-02-17 00:00:00+00'"""

DUPLICATE_FLAG_SQL = (f"WITH {_VALID}\n"
                      "SELECT seq, entityname, currentstockprice, lastupdatedate, isduplicate FROM flagged")
DEDUP_STAGE_SQL = (f"WITH {_VALID}\n"
                   "SELECT seq, entityname, currentstockprice, lastupdatedate, isduplicate FROM accepted")
LATEST_TICK_SQL = f"""WITH {_VALID}
SELECT entityname, max(seq) AS seq, arg_max(currentstockprice, seq) AS currentstockprice,
       arg_max(lastupdatedate, seq) AS lastupdatedate
FROM accepted GROUP BY entityname"""
OUT_OF_ORDER_TICKS_SQL = f"""WITH {_VALID}
SELECT seq, entityname, lastupdatedate, emax_before AS entity_max_before,
       emax_before - lastupdatedate AS behind_seconds
FROM accepted WHERE lastupdatedate < emax_before"""
DUPLICATE_RATE_SQL = f"""WITH {_VALID}
SELECT entityname, count(*) AS valid_ticks, count(*) FILTER (WHERE isduplicate) AS duplicates,
       count(*) FILTER (WHERE NOT isduplicate) AS accepted,
       count(*) FILTER (WHERE isduplicate) / count(*) AS duplicate_share
FROM flagged GROUP BY entityname"""
STALE_ENTITIES_SQL = f"""WITH {_VALID},
last AS (SELECT entityname, max(lastupdatedate) AS last_time FROM accepted GROUP BY entityname),
ref AS (SELECT max(last_time) AS r FROM last)
SELECT entityname, last_time, r - last_time AS age_seconds FROM last, ref WHERE last_time <= r - 86400"""
DAILY_ENTITY_ACTIVITY_SQL = f"""WITH {_VALID}
SELECT entityname, {_DAY} AS day, count(*) AS accepted, min(lastupdatedate) AS first_time,
       max(lastupdatedate) AS last_time, count(DISTINCT lastupdatedate) AS distinct_times
FROM accepted GROUP BY ALL"""
TICK_FEED_DELAY_SQL = f"""WITH {_VALID},
d AS (SELECT entityname, CAST(floor(epoch(polled_at)) AS BIGINT) - lastupdatedate AS delay FROM accepted)
SELECT entityname, count(*) AS accepted, avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 300) AS over_300s
FROM d GROUP BY entityname"""
ENTITY_TICK_SHARE_SQL = f"""WITH {_VALID}
SELECT entityname, count(*) AS ticks, count(*) / sum(count(*)) OVER () AS share FROM valid GROUP BY entityname"""
TICK_VALIDATION_REPORT_SQL = """WITH t AS (
  SELECT DISTINCT seq, entityname, currentstockprice, lastupdatedate FROM price_ticks
), r AS (
  SELECT entityname,
    CASE WHEN entityname IS NULL THEN 'null_entity'
         WHEN lastupdatedate IS NULL THEN 'null_time'
         WHEN lastupdatedate <= 0 OR lastupdatedate >= 10000000000 THEN 'bad_time'
         WHEN currentstockprice IS NULL THEN 'null_price'
         WHEN isnan(currentstockprice) THEN 'nan_price' END AS reason
  FROM t
)
SELECT entityname, reason, count(*) AS ticks FROM r WHERE reason IS NOT NULL GROUP BY ALL"""
ENTITY_NAME_VARIANTS_SQL = """WITH n AS (
  SELECT entityname, count(*) AS ticks FROM (SELECT DISTINCT seq, entityname FROM price_ticks)
  WHERE entityname IS NOT NULL GROUP BY entityname
), c AS (SELECT entityname, lower(trim(nfc_normalize(entityname))) AS canonical, ticks FROM n)
SELECT entityname, canonical, ticks FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)"""

WINDOW_COUNT_SUM_SQL = _GLOBAL + """SELECT entityname, windowtime, window_start, window_start + 60 * windowtime AS window_end,
  count(*) AS tick_count, CAST(sum(CAST(currentstockprice AS DECIMAL(20,9))) AS DOUBLE) AS price_sum
FROM counted GROUP BY entityname, windowtime, window_start"""
WINDOW_AVERAGE_SQL = _GLOBAL + """SELECT entityname, windowtime, window_start,
  CAST(sum(CAST(currentstockprice AS DECIMAL(20,9))) AS DOUBLE) / count(*) AS stockpriceavg, max(seq) AS last_seq
FROM counted GROUP BY entityname, windowtime, window_start"""
LATEST_AVERAGE_SQL = _GLOBAL + """SELECT entityname, windowtime, max(seq) AS seq, arg_max(window_start, seq) AS window_start,
  arg_max(stockpriceavg, seq) AS stockpriceavg
FROM updates GROUP BY entityname, windowtime"""
RELATIVE_DEVIATION_SQL = _GLOBAL + """SELECT seq, entityname, windowtime, prev AS previousavg, stockpriceavg, deviation
FROM devs WHERE prev IS NOT NULL"""
GRACE_DROPPED_SQL = _GLOBAL + """SELECT seq, entityname, windowtime, lastupdatedate, window_start, clk AS clock
FROM fan WHERE NOT counted"""
LATE_TICK_SUMMARY_SQL = _GLOBAL + """SELECT entityname, windowtime, count(*) AS accepted,
  count(*) FILTER (WHERE counted) AS counted, count(*) FILTER (WHERE NOT counted) AS dropped
FROM fan GROUP BY entityname, windowtime"""
ALARM_COUNTS_DAILY_SQL = _GLOBAL + f"""SELECT entityname, windowtime, {_DAY} AS day, count(*) AS alarms,
  count(*) FILTER (WHERE deviation = CAST('Infinity' AS DOUBLE)) AS infinite_alarms,
  max(deviation) FILTER (WHERE isfinite(deviation)) AS max_finite_deviation
FROM alarms GROUP BY ALL"""
TOP_MOVERS_DAILY_SQL = _GLOBAL + f""", per AS (
  SELECT {_DAY} AS day, windowtime, entityname, max(deviation) AS max_deviation
  FROM devs WHERE deviation IS NOT NULL AND isfinite(deviation) GROUP BY ALL
), ranked AS (
  SELECT day, windowtime,
    CAST(row_number() OVER (PARTITION BY day, windowtime ORDER BY max_deviation DESC, entityname ASC) AS INTEGER)
      AS rank, entityname, max_deviation
  FROM per
)
SELECT * FROM ranked WHERE rank <= 5"""
CROSS_WINDOW_ALARMS_SQL = _GLOBAL + """SELECT seq, any_value(entityname) AS entityname,
  min(deviation) AS min_deviation, max(deviation) AS max_deviation
FROM alarms GROUP BY seq HAVING count(DISTINCT windowtime) = (SELECT count(DISTINCT windowtime) FROM specs)"""
ALARM_EPISODES_SQL = _GLOBAL + """, flagged_devs AS (
  SELECT seq, entityname, windowtime, deviation,
    coalesce(deviation IS NOT NULL AND NOT isnan(deviation) AND deviation >= tolerance, false) AS alarm
  FROM devs WHERE prev IS NOT NULL
), runs AS (
  SELECT *,
    row_number() OVER (PARTITION BY entityname, windowtime ORDER BY seq)
    - row_number() OVER (PARTITION BY entityname, windowtime, alarm ORDER BY seq) AS grp
  FROM flagged_devs
)
SELECT entityname, windowtime, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS updates,
  max(deviation) AS max_deviation
FROM runs WHERE alarm GROUP BY entityname, windowtime, grp"""
SERIES_SUMMARY_SQL = _GLOBAL + """SELECT entityname, windowtime, count(*) AS updates,
  count(DISTINCT window_start) AS windows,
  count(*) FILTER (WHERE deviation IS NOT NULL AND NOT isnan(deviation) AND deviation >= tolerance) AS alarms,
  arg_max(stockpriceavg, seq) AS last_average,
  max(deviation) FILTER (WHERE deviation IS NOT NULL AND isfinite(deviation)) AS max_finite_deviation
FROM devs GROUP BY entityname, windowtime"""
BUSIEST_WINDOWS_SQL = _GLOBAL + """, wcs AS (
  SELECT entityname, windowtime, window_start, count(*) AS tick_count,
    CAST(sum(CAST(currentstockprice AS DECIMAL(20,9))) AS DOUBLE) AS price_sum
  FROM counted GROUP BY ALL
), ranked AS (
  SELECT windowtime,
    CAST(row_number() OVER (PARTITION BY windowtime ORDER BY tick_count DESC, entityname, window_start) AS INTEGER)
      AS rank, entityname, window_start, tick_count, price_sum / tick_count AS average
  FROM wcs
)
SELECT * FROM ranked WHERE rank <= 10"""
TOLERANCE_CALIBRATION_SQL = _GLOBAL + """, d AS (
  SELECT windowtime, tolerance, deviation,
    row_number() OVER (PARTITION BY windowtime ORDER BY deviation) AS rn,
    count(*) OVER (PARTITION BY windowtime) AS n
  FROM devs WHERE deviation IS NOT NULL AND NOT isnan(deviation)
), p AS (
  SELECT windowtime, n, deviation AS p99 FROM d WHERE rn = ceil(CAST(0.99 AS DECIMAL(4,2)) * n)
)
SELECT p.windowtime, p.n, p.p99,
  (SELECT count(*) FROM d WHERE d.windowtime = p.windowtime AND d.deviation >= p.p99) AS alarms_at_p99,
  (SELECT any_value(tolerance) FROM d WHERE d.windowtime = p.windowtime) AS current_tolerance,
  (SELECT count(*) FROM d WHERE d.windowtime = p.windowtime AND d.deviation >= d.tolerance) AS alarms_now
FROM p"""
TOLERANCE_WHAT_IF_SQL = _GLOBAL + """, tol AS (
  SELECT * FROM (VALUES (0.0), (0.001), (0.005), (0.01), (0.02), (0.05), (0.1), (0.2)) AS t(tolerance)
), d AS (SELECT windowtime, deviation FROM devs WHERE deviation IS NOT NULL AND NOT isnan(deviation))
SELECT s.windowtime, CAST(tol.tolerance AS DOUBLE) AS tolerance,
  (SELECT count(*) FROM d WHERE d.windowtime = s.windowtime AND d.deviation >= CAST(tol.tolerance AS DOUBLE)) AS alarms
FROM specs s CROSS JOIN tol"""

_GOOD_FETCH = ("price IS NOT NULL AND price.regularMarketPrice IS NOT NULL "
               "AND price.regularMarketTime IS NOT NULL")
QUOTE_FETCH_HEALTH_SQL = f"""SELECT symbol, count(*) AS fetches, count(*) FILTER (WHERE NOT ({_GOOD_FETCH})) AS failures,
  count(*) FILTER (WHERE NOT ({_GOOD_FETCH})) / count(*) AS failure_share,
  max(fetched_at) FILTER (WHERE {_GOOD_FETCH}) AS last_success_at
FROM quote_snapshots GROUP BY symbol"""
UNWATCHED_SYMBOLS_SQL = """SELECT symbol, count(*) AS fetches, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM quote_snapshots WHERE symbol NOT IN (SELECT symbol FROM watchlist) GROUP BY symbol"""
SILENT_WATCHLIST_SQL = f"""SELECT w.symbol, w.entityname,
  (SELECT count(*) FROM quote_snapshots q WHERE q.symbol = w.symbol) AS fetches
FROM watchlist w
WHERE w.active AND NOT EXISTS (SELECT 1 FROM quote_snapshots q WHERE q.symbol = w.symbol AND {_GOOD_FETCH})"""
QUOTE_STALENESS_SQL = f"""WITH a AS (
  SELECT symbol, CAST(floor(epoch(fetched_at)) AS BIGINT) - price.regularMarketTime AS age
  FROM quote_snapshots WHERE {_GOOD_FETCH} AND price.marketState = 'REGULAR'
)
SELECT symbol, count(*) AS fetches, avg(age) AS mean_age, max(age) AS max_age,
  count(*) FILTER (WHERE age > 60) AS over_60s
FROM a GROUP BY symbol"""
MESSAGE_REPLAY_CHECK_SQL = """SELECT kpartition, count(*) AS row_count, count(DISTINCT koffset) AS distinct_offsets,
  count(*) - count(DISTINCT koffset) AS replayed_rows, min(koffset) AS min_offset, max(koffset) AS max_offset,
  max(koffset) - min(koffset) + 1 - count(DISTINCT koffset) AS missing_offsets
FROM tick_messages GROUP BY kpartition"""
CONSUMER_RESUME_POSITIONS_SQL = """WITH g AS (SELECT DISTINCT group_id FROM consumer_commits),
p AS (SELECT kpartition FROM tick_messages UNION SELECT kpartition FROM consumer_commits),
cur AS (
  SELECT group_id, kpartition, arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
    max(committed_at) AS committed_at
  FROM consumer_commits GROUP BY group_id, kpartition
),
e AS (SELECT kpartition, max(koffset) + 1 AS end_offset FROM tick_messages GROUP BY kpartition)
SELECT g.group_id, p.kpartition, cur.committed_offset, cur.committed_at,
  coalesce(cur.committed_offset, 0) AS resume_offset, coalesce(e.end_offset, 0) AS end_offset,
  coalesce(e.end_offset, 0) - coalesce(cur.committed_offset, 0) AS lag
FROM g CROSS JOIN p
LEFT JOIN cur ON cur.group_id = g.group_id AND cur.kpartition = p.kpartition
LEFT JOIN e ON e.kpartition = p.kpartition"""
DEDUP_STORE_COMPACTION_SQL = """WITH newest AS (
  SELECT * FROM dedup_store
  QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY store_offset DESC) = 1
)
SELECT msg_key, store_offset, entityname, currentstockprice, lastupdatedate FROM newest
WHERE entityname IS NOT NULL"""

TICK_SCAN_SQL = "SELECT seq, entityname, currentstockprice, lastupdatedate FROM price_ticks"
EVENT_TIME_SQL = """SELECT DISTINCT seq, entityname, lastupdatedate, to_timestamp(lastupdatedate) AS event_time
FROM price_ticks
WHERE entityname IS NOT NULL AND currentstockprice IS NOT NULL AND lastupdatedate IS NOT NULL
  AND NOT isnan(currentstockprice) AND lastupdatedate > 0 AND lastupdatedate < 10000000000"""
LAST_TICK_LEFT_JOIN_SQL = f"""WITH {_VALID}
SELECT seq, entityname, lastupdatedate,
  lag(lastupdatedate) OVER (PARTITION BY entityname ORDER BY seq) AS previous_lastupdatedate
FROM valid"""
TUMBLING_WINDOW_SQL = _GLOBAL + """SELECT seq, entityname, windowtime, lastupdatedate, window_start,
  window_start + 60 * windowtime AS window_end FROM fan"""
GRACE_FILTER_SQL = _GLOBAL + "SELECT seq, entityname, windowtime, window_start, clk AS clock FROM counted"
PREVIOUS_AVERAGE_JOIN_SQL = _GLOBAL + """SELECT seq, entityname, windowtime, stockpriceavg, prev AS previousavg
FROM devs WHERE prev IS NOT NULL"""
WATCHLIST_LOOKUP_SQL = f"""SELECT q.snapshot_id, q.symbol, w.entityname, q.fetched_at
FROM quote_snapshots q JOIN watchlist w ON q.symbol = w.symbol
WHERE w.active AND {_GOOD_FETCH.replace("price", "q.price")}"""
QUOTE_TO_TICK_SQL = f"""SELECT q.snapshot_id, w.entityname, q.price.regularMarketPrice AS currentstockprice,
  q.price.regularMarketTime AS lastupdatedate
FROM quote_snapshots q JOIN watchlist w ON q.symbol = w.symbol
WHERE w.active AND {_GOOD_FETCH.replace("price", "q.price")}"""

# Query name -> SQL. Stream queries end with exactly the rows of their batch
# counterparts, so they share the same SQL.
DAILY_PRICE_BARS_SQL = f"""WITH {_VALID},
bars AS (
  SELECT entityname, {_DAY} AS day, first(currentstockprice ORDER BY lastupdatedate, seq) AS open_price,
         max(currentstockprice) AS high_price, min(currentstockprice) AS low_price,
         last(currentstockprice ORDER BY lastupdatedate, seq) AS close_price
  FROM accepted GROUP BY ALL
), prev AS (
  SELECT *, lag(close_price) OVER (PARTITION BY entityname ORDER BY day) AS previous_close FROM bars
)
SELECT *, CASE WHEN previous_close <> 0 THEN (close_price - previous_close) / previous_close END AS change FROM prev"""
CO_MOVING_ENTITIES_SQL = f"""WITH changes AS (
  SELECT entityname, day, change FROM ({DAILY_PRICE_BARS_SQL}) WHERE isfinite(change)
), pairs AS (
  SELECT a.entityname, b.entityname AS other_entity, count(*) AS common_days,
         round(corr(a.change, b.change), 9) AS correlation
  FROM changes a JOIN changes b ON a.day = b.day AND a.entityname <> b.entityname
  GROUP BY ALL HAVING count(*) >= 10 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT entityname, row_number() OVER (PARTITION BY entityname ORDER BY correlation DESC, other_entity) AS rank,
       other_entity, common_days, correlation
FROM pairs QUALIFY rank <= 5"""
ALARM_RATE_BY_HOUR_SQL = _GLOBAL + """SELECT windowtime, CAST(lastupdatedate % 86400 // 3600 AS INTEGER) AS hour,
  count(*) AS updates, count(*) FILTER (WHERE deviation >= tolerance) AS alarms,
  count(*) FILTER (WHERE deviation >= tolerance) / count(*) AS alarm_rate
FROM devs GROUP BY ALL"""
ALARM_OUTCOMES_SQL = _GLOBAL + """, o AS (
  SELECT a.seq, a.entityname, a.windowtime, a.stockpriceavg > a.prev AS rising, t.currentstockprice AS price,
         a.lastupdatedate AS quote_time,
         (SELECT min((n.lastupdatedate, n.seq, n.currentstockprice)) FROM accepted n
          WHERE n.entityname = a.entityname AND n.lastupdatedate >= a.lastupdatedate + 3600) AS nxt
  FROM alarms a JOIN accepted t ON t.seq = a.seq
)
SELECT seq, entityname, windowtime, rising, price, quote_time, nxt[1] AS outcome_time, nxt[3] AS outcome_price,
       CASE WHEN price <> 0 THEN (nxt[3] - price) / price END AS price_change
FROM o"""
LATE_TICK_CORRECTION_SQL = _GLOBAL + """SELECT entityname, windowtime, window_start,
  count(*) FILTER (WHERE NOT counted) AS late_ticks, avg(currentstockprice) FILTER (WHERE counted) AS reported_average,
  count(*) AS all_ticks, avg(currentstockprice) AS corrected_average
FROM fan GROUP BY ALL HAVING late_ticks > 0"""
SERIES_GAPS_SQL = f"""WITH {_VALID},
traded AS (
  SELECT DISTINCT a.entityname, s.exchange, s.session_id, s.opens_at, s.closes_at
  FROM accepted a JOIN watchlist w ON w.entityname = a.entityname AND w.active
  JOIN trading_sessions s ON s.exchange = w.exchange
), marks AS (
  SELECT entityname, exchange, session_id, opens_at AS mark FROM traded
  UNION ALL SELECT entityname, exchange, session_id, closes_at FROM traded
  UNION ALL SELECT t.entityname, exchange, session_id, lastupdatedate
  FROM traded t JOIN accepted a ON a.entityname = t.entityname AND a.lastupdatedate BETWEEN opens_at AND closes_at
), gaps AS (
  SELECT *, lag(mark) OVER (PARTITION BY entityname, exchange, session_id ORDER BY mark) AS start FROM marks
)
SELECT entityname, exchange, start AS gap_start, mark AS gap_end, mark - start AS gap_seconds
FROM gaps WHERE start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entityname, exchange ORDER BY mark - start DESC, start) = 1"""


QUOTE_TICK_COMPARISON_SQL = f"""WITH {_VALID},
quotes AS (
  SELECT q.snapshot_id, w.entityname, q.price.regularMarketTime AS quote_time, q.price.regularMarketPrice AS quote_price
  FROM quote_snapshots q JOIN watchlist w ON q.symbol = w.symbol
  WHERE w.active AND {_GOOD_FETCH.replace("price", "q.price")} AND NOT isnan(q.price.regularMarketPrice)
), newest AS (
  SELECT q.snapshot_id, max(struct_pack(t := a.lastupdatedate, s := a.seq, p := a.currentstockprice)) AS tick
  FROM quotes q JOIN accepted a ON a.entityname = q.entityname AND a.lastupdatedate <= q.quote_time
  GROUP BY q.snapshot_id
)
SELECT q.*, tick.t AS tick_time, tick.p AS tick_price,
  CASE WHEN tick.p <> 0 THEN (quote_price - tick.p) / tick.p END AS difference
FROM quotes q LEFT JOIN newest USING (snapshot_id)"""
AVERAGE_BOARD_SQL = _GLOBAL + """, means AS (
  SELECT entityname, windowtime, window_start,
    CAST(sum(CAST(currentstockprice AS DECIMAL(20,9))) AS DOUBLE) / count(*) AS stockpriceavg
  FROM counted GROUP BY ALL
), hours AS (
  SELECT DISTINCT m.entityname, m.windowtime, s.opens_at, s.closes_at
  FROM means m JOIN watchlist w ON w.entityname = m.entityname AND w.active
  JOIN trading_sessions s ON s.exchange = w.exchange
), grid AS (
  SELECT DISTINCT entityname, windowtime,
    unnest(range(opens_at // (60 * windowtime) * (60 * windowtime), closes_at, 60 * windowtime)) AS window_start
  FROM hours
)
SELECT g.entityname, g.windowtime, g.window_start, m.stockpriceavg, m.window_start AS source_window_start
FROM grid g ASOF LEFT JOIN means m
  ON m.entityname = g.entityname AND m.windowtime = g.windowtime AND m.window_start <= g.window_start"""

ORACLES = {
    "daily_price_bars": DAILY_PRICE_BARS_SQL,
    "co_moving_entities": CO_MOVING_ENTITIES_SQL,
    "alarm_rate_by_hour": ALARM_RATE_BY_HOUR_SQL,
    "alarm_outcome_job": ALARM_OUTCOMES_SQL,
    "late_tick_correction_job": LATE_TICK_CORRECTION_SQL,
    "series_gap_report": SERIES_GAPS_SQL,
    "average_updates_job": AVERAGE_UPDATES_SQL,
    "alarm_job": ALARMS_SQL,
    "alarm_job_entity_clock": ALARMS_ENTITY_CLOCK_SQL,
    "alarm_job_millis": ALARMS_MILLIS_SQL,
    "alarm_job_shipped_tolerance": ALARMS_SHIPPED_TOLERANCE_SQL,
    "alarm_job_custom_windows": ALARMS_CUSTOM_WINDOWS_SQL,
    "average_updates_entity_clock": AVERAGE_UPDATES_ENTITY_CLOCK_SQL,
    "average_updates_millis": AVERAGE_UPDATES_MILLIS_SQL,
    "daily_incremental_alarm_job": DAILY_ALARMS_SQL,
    "dedup_stage_job": DEDUP_STAGE_SQL,
    "duplicate_flag": DUPLICATE_FLAG_SQL,
    "window_count_sum": WINDOW_COUNT_SUM_SQL,
    "window_totals_job": WINDOW_COUNT_SUM_SQL,
    "window_average": WINDOW_AVERAGE_SQL,
    "latest_tick": LATEST_TICK_SQL,
    "latest_average": LATEST_AVERAGE_SQL,
    "relative_deviation": RELATIVE_DEVIATION_SQL,
    "grace_dropped_ticks": GRACE_DROPPED_SQL,
    "late_tick_summary": LATE_TICK_SUMMARY_SQL,
    "out_of_order_ticks": OUT_OF_ORDER_TICKS_SQL,
    "duplicate_rate_by_entity": DUPLICATE_RATE_SQL,
    "stale_entities": STALE_ENTITIES_SQL,
    "daily_entity_activity": DAILY_ENTITY_ACTIVITY_SQL,
    "tick_feed_delay": TICK_FEED_DELAY_SQL,
    "entity_tick_share": ENTITY_TICK_SHARE_SQL,
    "tick_validation_report": TICK_VALIDATION_REPORT_SQL,
    "entity_name_variants": ENTITY_NAME_VARIANTS_SQL,
    "alarm_counts_daily": ALARM_COUNTS_DAILY_SQL,
    "top_movers_daily": TOP_MOVERS_DAILY_SQL,
    "cross_window_alarms": CROSS_WINDOW_ALARMS_SQL,
    "alarm_episodes": ALARM_EPISODES_SQL,
    "series_summary": SERIES_SUMMARY_SQL,
    "busiest_windows": BUSIEST_WINDOWS_SQL,
    "tolerance_calibration": TOLERANCE_CALIBRATION_SQL,
    "tolerance_what_if": TOLERANCE_WHAT_IF_SQL,
    "quote_fetch_health": QUOTE_FETCH_HEALTH_SQL,
    "unwatched_symbols": UNWATCHED_SYMBOLS_SQL,
    "silent_watchlist_symbols": SILENT_WATCHLIST_SQL,
    "quote_staleness": QUOTE_STALENESS_SQL,
    "dedup_store_compaction": DEDUP_STORE_COMPACTION_SQL,
    "tick_scan": TICK_SCAN_SQL,
    "event_time": EVENT_TIME_SQL,
    "consecutive_dedup": DEDUP_STAGE_SQL,
    "dedup_stage": DEDUP_STAGE_SQL,
    "last_tick_left_join": LAST_TICK_LEFT_JOIN_SQL,
    "tumbling_window": TUMBLING_WINDOW_SQL,
    "grace_filter": GRACE_FILTER_SQL,
    "running_average": AVERAGE_UPDATES_SQL,
    "multi_window_union": AVERAGE_UPDATES_SQL,
    "averages_sink": AVERAGE_UPDATES_SQL,
    "previous_average_join": PREVIOUS_AVERAGE_JOIN_SQL,
    "tolerance_alarm": ALARMS_SQL,
    "alarms_sink": ALARMS_SQL,
    "alarm_pipeline": ALARMS_SQL,
    "watchlist_lookup": WATCHLIST_LOOKUP_SQL,
    "quote_to_tick": QUOTE_TO_TICK_SQL,
}
