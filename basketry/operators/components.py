"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.steps import cut


def _star(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that meet ``keep`` to the smallest of them and ``a``."""
    least = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    return (
        edges.where(keep)
        .join(least, F.col("a") == F.col("hub"))
        .select(F.col("b").alias("a"), F.least("least", "hub").alias("b"))
        .where("a != b")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links`` (a, b).

    Links may be repeated, in either direction or from a node to itself; a node without any
    other link is its own component.  Every step is written to the checkpoint folder.
    """
    links = links.where("a is not null and b is not null")
    edges = cut(lambda: links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, "b > a").distinct()
        least = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("hub")).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = cut(lambda: small.where("a != b").distinct())
        last, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            break
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(edges, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("component"))
