"""Jobs that look back at what the monitor did: late ticks, alarms, prices and silent feeds.

They read a ``MonitorScan`` (its accepted ticks, windows or average updates).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwatch.functions.expressions import utc_day
from tickwatch.operators.scan import MonitorScan, price_total
from tickwatch.session import checkpoint_root

WINDOW_KEY = ["entityname", "windowtime", "window_start"]

# How long after an alarm its outcome is read.
OUTCOME_SECONDS = 3600


def price_bars(scan: MonitorScan) -> DataFrame:
    """Open, high, low and close per entity and UTC day of quote time, with the change from the previous close.

    Quote time decides, and arrival only among equal times, so a late tick
    counts for the day it was quoted.
    """
    quoted = F.struct("_t", "_o")
    bars = scan.accepted.groupBy(F.col("_e").alias("entityname"), utc_day("_t").alias("day")).agg(
        F.min_by("_p", quoted).alias("open_price"),
        F.max("_p").alias("high_price"),
        F.min("_p").alias("low_price"),
        # Among equal times the last arrival closes.
        F.max_by("_p", quoted).alias("close_price"),
    )
    previous = F.lag("close_price").over(Window.partitionBy("entityname").orderBy("day"))
    return bars.withColumn("previous_close", previous).withColumn(
        "change", F.when(F.col("previous_close") != 0,
                         (F.col("close_price") - F.col("previous_close")) / F.col("previous_close")))


def alarm_rate_by_hour(scan: MonitorScan) -> DataFrame:
    """Average updates and alarms per window size and UTC hour of quote time, all days together."""
    hour = F.floor(F.pmod(F.col("_t"), F.lit(86400)) / 3600).cast("int")
    return scan.updates.groupBy("windowtime", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("updates"), F.count_if("alarm").alias("alarms"),
    ).withColumn("alarm_rate", F.col("alarms") / F.col("updates"))


def alarm_outcomes(scan: MonitorScan) -> DataFrame:
    """Each alarm with its entity's first accepted quote an hour or more later.

    Alarms look forward among the ticks of their entity and hour; where that
    hour has none left, they take the first tick of the entity's next hour
    that has one. Of ticks with equal times only the first to arrive can be an
    outcome, so no task holds more than an hour's seconds and alarms of an entity.
    """
    tick = F.struct(F.col("_t").alias("time"), F.col("_o").alias("seq"), F.col("_p").alias("price"))
    ticks = scan.accepted.groupBy("_e", F.col("_t").alias("at")).agg(F.min(tick).alias("tick"))
    # Written once, since the alarms are read twice and the averages behind them are the longest part.
    checkpoint_root(scan.ticks.sparkSession)
    alarms = scan.updates.where("alarm").select(
        "_e", (F.col("_t") + OUTCOME_SECONDS).alias("at"),
        F.struct(F.col("_o").alias("seq"), "windowtime", (F.col("stockpriceavg") > F.col("previousavg")).alias("rising"),
                 F.col("_p").alias("price"), F.col("_t").alias("quote_time")).alias("alarm"),
    ).checkpoint()
    rows = ticks.unionByName(alarms, allowMissingColumns=True).withColumn("hour", F.floor(F.col("at") / 3600))
    # Both windows run backwards in time: what lies ahead of a row is then what they have
    # already seen, and each row is visited once.
    hours_ahead = Window.partitionBy("_e").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = rows.groupBy("_e", "hour").agg(F.min("tick").alias("first")).select(
        "_e", "hour", F.last("first", ignorenulls=True).over(hours_ahead).alias("later"))
    # The tick of an alarm's own second counts as ahead of it.
    ahead = Window.partitionBy("_e", "hour").orderBy(F.desc("at"), F.col("tick").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("next", F.last("tick", ignorenulls=True).over(ahead)).where("alarm is not null")
    outcome = F.coalesce("next", "later")
    return found.join(later, ["_e", "hour"]).select(
        "alarm.seq", F.col("_e").alias("entityname"), "alarm.windowtime", "alarm.rising", "alarm.price",
        "alarm.quote_time", outcome["time"].alias("outcome_time"), outcome["price"].alias("outcome_price"),
    ).withColumn("price_change", F.when(F.col("price") != 0, (F.col("outcome_price") - F.col("price")) / F.col("price")))


def late_corrections(scan: MonitorScan) -> DataFrame:
    """Windows that missed late ticks: the average reported, and the one over all their ticks."""
    def mean(counted_only: bool):
        keep = F.col("counted") if counted_only else F.lit(True)
        total = price_total(F.sum(F.when(keep, F.col("_pd"))), F.sum(F.when(keep, F.col("_pr"))))
        return F.try_divide(total, F.count_if(keep))

    return scan.fanned.groupBy(F.col("_e").alias("entityname"), "windowtime", "window_start").agg(
        F.count_if(~F.col("counted")).alias("late_ticks"),
        mean(counted_only=True).alias("reported_average"),
        F.count(F.lit(1)).alias("all_ticks"),
        mean(counted_only=False).alias("corrected_average"),
    ).where("late_ticks > 0")


def corrected_averages(averages: DataFrame, corrections: DataFrame) -> DataFrame:
    """Stored window averages with the corrected ones in place; correcting them again changes nothing."""
    new = corrections.select(*WINDOW_KEY, "corrected_average")
    return averages.select(*WINDOW_KEY, "stockpriceavg").join(new, WINDOW_KEY, "full").select(
        *WINDOW_KEY, F.coalesce("corrected_average", "stockpriceavg").alias("stockpriceavg"))


@dataclass(frozen=True)
class CorrectionOutputs:
    corrections: str
    averages: str


def run_late_correction(spark: SparkSession, scan: MonitorScan, averages: DataFrame, out_dir: str) -> CorrectionOutputs:
    """Write the corrections, and the stored ``averages`` as a new version that includes them."""
    out = CorrectionOutputs(f"{out_dir}/corrections", f"{out_dir}/averages")
    late_corrections(scan).write.mode("overwrite").parquet(out.corrections)
    corrected_averages(averages, spark.read.parquet(out.corrections)).write.mode("overwrite").parquet(out.averages)
    return out


def longest_gaps(scan: MonitorScan, watchlist: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per entity and exchange it trades on: the longest stretch of a trading session without an accepted tick.

    Each session is taken on its own, so nights and weekends never count.
    Times are made distinct first, which bounds a session's rows by its seconds.
    """
    # Written once, since both the entities and their quotes are read from it.
    checkpoint_root(scan.ticks.sparkSession)
    times = scan.accepted.select(F.col("_e").alias("entityname"), F.col("_t").alias("at")).distinct().checkpoint()
    listed = watchlist.where("active").select("entityname", "exchange").distinct()
    traded = times.select("entityname").distinct().join(listed, "entityname").join(sessions, "exchange").select(
        "entityname", "exchange", "session_id", "opens_at", "closes_at",
        F.explode(F.sequence(utc_day("opens_at"), utc_day("closes_at"))).alias("day"))
    quotes = traded.join(times.withColumn("day", utc_day("at")), ["entityname", "day"]).where(
        "at between opens_at and closes_at")
    key = ["entityname", "exchange", "session_id"]
    borders = traded.select(*key, F.explode(F.array("opens_at", "closes_at")).alias("at"))
    marks = quotes.select(*key, "at").unionByName(borders)
    before = F.lag("at").over(Window.partitionBy(*key).orderBy("at"))
    gap = F.struct((F.col("at") - F.col("start")).alias("seconds"), (-F.col("start")).alias("earliest"))
    return marks.withColumn("start", before).where("start is not null").groupBy("entityname", "exchange").agg(
        F.max(gap).alias("gap")
    ).select("entityname", "exchange", (-F.col("gap.earliest")).alias("gap_start"),
             (F.col("gap.seconds") - F.col("gap.earliest")).alias("gap_end"), F.col("gap.seconds").alias("gap_seconds"))
