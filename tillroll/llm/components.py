"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_work_dir


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours above it, (high, low) pairs, to the lowest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "next")
    lowest = both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("lowest"))
    return both.join(lowest, "node").where("next > node").select(F.col("next").alias("high"), F.col("lowest").alias("low"))


def _to_lowest_below(edges: DataFrame) -> DataFrame:
    """Link each node and its neighbours below it to the lowest of these."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (edges.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
            .union(lowest.select("high", F.col("lowest").alias("low"))).where("high <> low").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of some links but the roots, the lowest nodes of their components.

    ``links`` has two columns of ids.  Stars are formed at the lowest neighbours until
    nothing changes, which takes few rounds; each is written to the shared work folder.
    """
    spark, folder, before, n = links.sparkSession, new_work_dir(links.sparkSession, "components"), None, 0
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    while True:
        edges.write.parquet(f"{folder}/{n}")
        edges = spark.read.parquet(f"{folder}/{n}")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before, n = state, n + 1
        edges = _to_lowest_below(_to_lowest(edges))
