"""Connected components of a graph given by its links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.session import work_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component``: the smallest node that can be reached from each node with a link.

    Each round first ties every node's larger neighbours to its smallest one,
    then its smaller neighbours; what is left is a star around the smallest
    node of each component. The number of rounds grows with the logarithm of
    the longest path. Only minima are gathered per node, so a node with very
    many neighbours is no burden, and every round is written to the shared
    working folder, which also cuts the lineage.
    """
    spark, path = links.sparkSession, work_dir(links.sparkSession, "components")

    def tie(edges: DataFrame) -> DataFrame:
        """Tie each of ``v`` to the smallest ``v`` or ``u`` that belongs to its ``u``."""
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        return edges.join(least, "u")

    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    before, step = None, 0
    while True:
        both = edges.select("u", "v").union(edges.select("v", "u"))
        larger = tie(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smaller = tie(larger)
        out = (smaller.select("v", "least").union(smaller.select("u", "least")).toDF("u", "v").where("u != v").distinct())
        out.write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
    return edges.toDF("node", "component").union(edges.select("v", "v").distinct())
