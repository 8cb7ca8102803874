"""Fetched quote snapshots: health checks and the poller's tick messages.

A snapshot is one fetch for a ticker symbol; a good one carries a nested
``price`` struct with the market price and its time. The poller keeps the
good fetches of active watchlist symbols, maps each symbol to its entity and
publishes a keyed JSON tick message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwatch.functions.expressions import epoch_seconds, json_string_ascii


def is_good_fetch() -> F.Column:
    """A fetch that produced a usable quote: price and its time both present."""
    return (
        F.col("price").isNotNull()
        & F.col("price.regularMarketPrice").isNotNull()
        & F.col("price.regularMarketTime").isNotNull()
    )


def watched_quotes(snapshots: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Good fetches of active watchlist symbols (exact, case-sensitive match),
    with the entity each symbol maps to."""
    active = watchlist.where("active").select("symbol", "entityname")
    return snapshots.where(is_good_fetch()).join(active, "symbol", "inner")


def quote_ticks(snapshots: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Good watched fetches flattened into typed ticks."""
    return watched_quotes(snapshots, watchlist).select(
        "snapshot_id", "entityname",
        F.col("price.regularMarketPrice").alias("currentstockprice"),
        F.col("price.regularMarketTime").alias("lastupdatedate"),
    )


def quote_messages(snapshots: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(snapshot_id, msg_key, msg_value): one tick message per good watched fetch.

    The key is the entity as a JSON string with non-ASCII escaped, the value
    a JSON object with exactly entityname, currentstockprice, lastupdatedate.
    """
    q = watched_quotes(snapshots, watchlist)
    value = F.to_json(F.struct(
        F.col("entityname"),
        F.col("price.regularMarketPrice").alias("currentstockprice"),
        F.col("price.regularMarketTime").alias("lastupdatedate"),
    ))
    return q.select("snapshot_id", json_string_ascii("entityname").alias("msg_key"), value.alias("msg_value"))


def fetch_health(snapshots: DataFrame) -> DataFrame:
    """Per symbol as stored: fetches, failures, failure share, last good fetch time."""
    good = is_good_fetch()
    return snapshots.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.when(good, 0).otherwise(1)).cast("long").alias("failures"),
        F.max(F.when(good, F.col("fetched_at"))).alias("last_success_at"),
    ).select("symbol", "fetches", "failures", (F.col("failures") / F.col("fetches")).alias("failure_share"),
             "last_success_at")


def unwatched_symbols(snapshots: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Fetched symbols not on the watchlist (active or not), with their fetch range."""
    return (
        snapshots.join(watchlist.select("symbol"), "symbol", "left_anti")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("first_at"),
             F.max("fetched_at").alias("last_at"))
    )


def silent_watchlist_symbols(snapshots: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Active watchlist symbols without a single good fetch."""
    stats = snapshots.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(is_good_fetch().cast("int")).alias("any_good"),
    )
    return (
        watchlist.where("active").select("symbol", "entityname")
        .join(stats, "symbol", "left")
        .where(F.coalesce("any_good", F.lit(0)) == 0)
        .select("symbol", "entityname", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"))
    )


def quote_staleness(snapshots: DataFrame) -> DataFrame:
    """Per symbol: age of good regular-session quotes when fetched."""
    age = epoch_seconds("fetched_at") - F.col("price.regularMarketTime")
    return (
        snapshots.where(is_good_fetch() & (F.col("price.marketState") == "REGULAR"))
        .select("symbol", age.alias("age"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("fetches"), F.avg(F.col("age").cast("double")).alias("mean_age"),
             F.max("age").alias("max_age"), F.sum((F.col("age") > 60).cast("long")).alias("over_60s"))
    )
