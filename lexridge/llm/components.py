"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexridge.session import work_path


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches, as (node, root).

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Each step is a minimum per node, which combines
    before the shuffle, and a join; the number of rounds grows with the logarithm of the longest
    path. Every round is a table in the shared checkpoint folder. Links to oneself, repeated links
    and links with a null end have no effect; an empty table gives no node.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    seen = None
    while True:
        path = work_path(spark, "components")
        edges.distinct().write.parquet(path)
        stored = spark.read.parquet(path)
        state = stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return stored.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stored.select("b", "b").distinct()
            )
        seen = state
        edges = _to_smaller(_to_larger(stored))


def _to_larger(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node next to it, itself included."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them. Every edge has a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))
