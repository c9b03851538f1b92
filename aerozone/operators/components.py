"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerozone.session import cut_lineage

_MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an undirected edge list ``(a, b)`` of numbers;
    ``root`` is the smallest node of its component. Nodes without edges are not listed.

    Every node points to a smaller or equal node of its component, at first to its
    smallest neighbour. In each round it follows its pointer two steps, and it and the node
    it points to learn the smallest pointer among its neighbours. Pointers only ever fall,
    so the components are done when their sum stays. The rounds grow with the logarithm of
    the longest path. A node with very many neighbours is summed up before the shuffle.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = cut_lineage(both.distinct())
    labels = cut_lineage(links.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")))
    total = None
    for _ in range(_MAX_ROUNDS):
        now = labels.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        up = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        stepped = labels.join(up, "root").select("node", "root", "above")
        near = (
            links.join(stepped.select(F.col("node").alias("b"), "above"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("above").alias("near"))
        )
        told = stepped.join(near, "node")
        news = told.select("node", F.least("above", "near").alias("root")).union(told.select("root", "near"))
        labels = cut_lineage(news.groupBy("node").agg(F.min("root").alias("root")))
    raise RuntimeError("connected components did not converge")
