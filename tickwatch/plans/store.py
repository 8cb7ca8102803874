"""The last-accepted-tick store: compaction and upserts of new ticks.

The store is a keyed table (key = entity as a JSON string with non-ASCII
escaped) written as an append-only log: a key can have several records, the
one with the largest ``store_offset`` counts, and a record whose value
fields are all null is a delete marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwatch.functions.expressions import json_string_ascii
from tickwatch.operators.scan import MonitorScan, ScanState
from tickwatch.plans.monitor import valid_ticks
from tickwatch.schemas import SHIPPED_SPECS
from tickwatch.sources.releases import current_release, new_folder, publish

STORE_COLUMNS = ["msg_key", "entityname", "currentstockprice", "lastupdatedate"]
STORE_SCHEMA = "msg_key string, store_offset long, entityname string, currentstockprice double, lastupdatedate long"

# The written store is divided by a hash of the key; changing this number needs a new store.
STORE_BUCKETS = 64


def compacted_store(store: DataFrame) -> DataFrame:
    """Newest record per key, delete markers and the keys they delete removed."""
    newest = store.groupBy("msg_key").agg(
        F.max_by(F.struct("store_offset", "entityname", "currentstockprice", "lastupdatedate"),
                 "store_offset").alias("r")
    )
    return newest.where(F.col("r.entityname").isNotNull()).select(
        "msg_key", "r.store_offset", "r.entityname", "r.currentstockprice", "r.lastupdatedate")


def _bucket(msg_key: F.Column | str) -> F.Column:
    return F.pmod(F.xxhash64(msg_key), F.lit(STORE_BUCKETS)).cast("int")


def _write_buckets(spark: SparkSession, rows: DataFrame, root: str) -> dict[str, str]:
    """Write ``rows`` by bucket into a new folder; returns the folder of each bucket that has rows."""
    folder = new_folder(root)
    rows.withColumn("bucket", _bucket("msg_key")).repartition("bucket").write.partitionBy("bucket").parquet(folder)
    written = spark.read.schema("bucket int").parquet(folder).distinct().collect()
    return {str(row.bucket): f"{folder}/bucket={row.bucket}" for row in written}


def _read_buckets(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*folders)


def compact_store(spark: SparkSession, source_path: str, root: str) -> None:
    """Make the store at ``root`` hold the compacted rows of the log at ``source_path``."""
    last = current_release(spark, root)
    buckets = _write_buckets(spark, compacted_store(spark.read.parquet(source_path)), root)
    publish(spark, root, last, buckets, removed=last.parts)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's rows, one per key; ``store_offset`` is null in buckets updated since the log was compacted."""
    return _read_buckets(spark, list(current_release(spark, root).parts.values()))


def _key_entity(msg_key: F.Column) -> F.Column:
    v = F.try_parse_json(msg_key)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def upsert_latest_ticks(prior: DataFrame, ticks: DataFrame, *, last_seq: DataFrame | None = None) -> DataFrame:
    """Merge new ticks into a compacted store, one current row per key.

    ``prior`` has STORE_COLUMNS; ``ticks`` are typed ticks. A new tick is
    accepted unless its time equals its key's last accepted time (the prior
    record included), and a key's row becomes its newest accepted tick.
    Keys are matched through the entity they encode, so the per-row JSON
    encoding runs only on the result (one row per key). ``last_seq``
    (a one-row frame with column ``last_order``) skips ticks already merged.
    """
    spark = ticks.sparkSession
    prior = prior.select(*STORE_COLUMNS).withColumn("_ent", _key_entity(F.col("msg_key")))
    prior = prior.withColumn("_canon", F.col("_ent").isNotNull() & (json_string_ascii("_ent") == F.col("msg_key")))
    matched = prior.where("_canon")
    keys_state = matched.select(
        F.lit(0).alias("_scope"), F.col("_ent").alias("_k"),
        F.col("lastupdatedate").alias("last_t"), F.col("lastupdatedate").alias("kmax"))
    scopes = (last_seq.select(F.lit(0).alias("_scope"), F.lit(None).cast("long").alias("clock"),
                              F.col("last_order").cast("long"))
              if last_seq is not None else empty_scopes(spark))
    state = ScanState(keys=keys_state, scopes=scopes, windows=empty_windows(spark), series=empty_series(spark))
    scan = MonitorScan(valid_ticks(ticks), SHIPPED_SPECS, state=state)
    newest = scan.accepted.groupBy("_k").agg(F.max_by(F.struct("_p", "_t"), "_o").alias("n"))
    merged = (
        matched.join(newest, matched["_ent"] == newest["_k"], "full_outer")
        .select(
            F.coalesce(F.col("msg_key"), json_string_ascii(F.col("_k"))).alias("msg_key"),
            F.when(F.col("n").isNotNull(), F.col("_k")).otherwise(F.col("entityname")).alias("entityname"),
            F.when(F.col("n").isNotNull(), F.col("n._p")).otherwise(F.col("currentstockprice"))
            .alias("currentstockprice"),
            F.when(F.col("n").isNotNull(), F.col("n._t")).otherwise(F.col("lastupdatedate")).alias("lastupdatedate"),
        )
    )
    return merged.unionByName(prior.where(~F.col("_canon")).select(*STORE_COLUMNS))


def latest_tick_upsert(spark: SparkSession, store: DataFrame, ticks: DataFrame) -> DataFrame:
    """The store after merging ``ticks`` into the (uncompacted) ``store`` log."""
    prior = compacted_store(store).select(*STORE_COLUMNS)
    return upsert_latest_ticks(prior, ticks)


def run_upsert(spark: SparkSession, root: str, ticks: DataFrame) -> None:
    """Update the store at ``root`` by key with ``ticks``.

    Only the buckets that hold an entity of ``ticks`` are read and written anew.
    """
    last = current_release(spark, root)
    entities = valid_ticks(ticks).select("entityname").distinct()
    touched = entities.select(_bucket(json_string_ascii("entityname")).alias("bucket")).distinct().collect()
    prior = _read_buckets(spark, [last.parts[str(r.bucket)] for r in touched if str(r.bucket) in last.parts])
    publish(spark, root, last, _write_buckets(spark, upsert_latest_ticks(prior, ticks), root))


def empty_scopes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "_scope int, clock long, last_order long")


def empty_windows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "_scope int, _e string, windowtime int, window_start long, cnt long, psum decimal(38,18), prest double")


def empty_series(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "_scope int, _e string, windowtime int, last_avg double")
