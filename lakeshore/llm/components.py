"""Connected components of a graph of links, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Group nodes that links connect, directly or through others.

    ``links`` has the columns ``a`` and ``b``. Returns one row per linked node:
    ``node`` and ``root``, the smallest node of its group. Links without both
    ends, loops and repeated links change nothing.

    Every node's neighbours are tied to the smallest of them, first the larger
    neighbours, then the smaller ones, until each group is a star around its
    smallest node; the number of rounds grows with the logarithm of the
    longest chain. Each round is written under ``folder``, so a lost executor
    repeats one round, and no group is gathered in one task.
    """
    spark = links.sparkSession
    edges = links.dropna().select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.filter("u > v").distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/round-{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before, turn = state, turn + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.filter("u > v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", "m")
        )
        edges = smaller.filter("u > v").distinct()
