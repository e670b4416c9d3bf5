"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeptally.session import materialize


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the smallest node it can reach.

    Returns (node, component), one row per node that has an edge to another node. Each
    round links every node's larger neighbours, then its smaller ones, to the smallest
    node around it, which halves distances, so even long chains need few rounds. Nodes
    stay in the cluster; each round is written to the checkpoint folder.
    """
    edges = materialize(
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct())
    before = None
    for _ in range(max_rounds):
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                edges.select("dst", "dst").distinct())
        before = now
        both = edges.union(edges.select("dst", "src"))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = (both.join(lowest, "src").where("dst > src")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        roots = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (large.join(roots, "src").where("dst <> low")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        edges = materialize(small.union(roots).distinct())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
