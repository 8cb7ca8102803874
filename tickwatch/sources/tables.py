"""Readers for the monitor's tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.schemas import WindowSpec, specs_from_frame

TABLES = (
    "price_ticks",
    "tick_messages",
    "quote_snapshots",
    "watchlist",
    "window_specs",
    "dedup_store",
    "consumer_commits",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_specs(spark: SparkSession, base_dir: str) -> list[WindowSpec]:
    return specs_from_frame(read_table(spark, base_dir, "window_specs"))
