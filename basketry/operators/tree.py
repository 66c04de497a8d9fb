"""The prefix tree of ordered baskets, kept as rows instead of linked nodes.

A node is a leading part (path) of some ordered basket; its count is the
number of ordered baskets that begin with it.  Building the tree is one
aggregation keyed by path, merging trees is a union and a sum, and reading a
conditional pattern base is a projection: no tree has to fit in one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERED = "ordered_items"


def prefix_tree(ordered: DataFrame, items: str = ORDERED) -> DataFrame:
    """One row per node: (path, item, depth, freq); depth starts at 1 and there is no root row."""
    paths = ordered.select(items, F.posexplode(items).alias("_pos", "_x")).select(
        F.slice(items, F.lit(1), F.col("_pos") + 1).alias("path")
    )
    return (
        paths.groupBy("path")
        .agg(F.count(F.lit(1)).alias("freq"))
        .select("path", F.element_at("path", -1).alias("item"), F.size("path").alias("depth"), "freq")
    )


def merge_prefix_trees(*trees: DataFrame) -> DataFrame:
    """Sum the counts of shared paths; paths in one tree keep their count.

    All trees must be built under the same ranking.
    """
    if not trees:
        raise ValueError("at least one tree is needed")
    union = trees[0].select("path", "item", "depth", "freq")
    for t in trees[1:]:
        union = union.unionByName(t.select("path", "item", "depth", "freq"))
    return union.groupBy("path", "item", "depth").agg(F.sum("freq").cast("long").alias("freq"))


def conditional_pattern_base(tree: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Per node: its item, the path before it (empty at depth 1) and its count.

    With ``items`` (a column ``item``), only the pattern bases of those items.
    """
    if items is not None:
        tree = tree.join(items.select("item").distinct(), "item", "left_semi")
    return tree.select("item", F.slice("path", F.lit(1), F.col("depth") - 1).alias("prefix"), "freq")


def expand_patterns(tree: DataFrame, max_len: int = 3) -> DataFrame:
    """Candidate itemsets of every node with a non-empty prefix.

    For each non-empty subset T of the prefix with at most ``max_len - 1``
    elements: items = T in path order followed by the node's item, carrying the
    node's count.  Subsets grow one element at a time by exploding the part of
    the prefix after the last chosen position, so no mask or power set is built.
    """
    if max_len is None or max_len < 2:
        raise ValueError("max_len must be at least 2; unbounded expansion is exponential in path length")
    nodes = tree.where(F.col("depth") >= 2).select(
        "path", F.col("item").alias("_x"), F.slice("path", F.lit(1), F.col("depth") - 1).alias("_prefix"), "freq"
    )
    level = nodes.select(
        "path", "_x", "_prefix", "freq", F.posexplode("_prefix").alias("_last", "_e")
    ).select("path", "_x", "_prefix", "freq", "_last", F.array("_e").alias("_t"))
    levels = [level]
    for _ in range(2, max_len):
        level = level.select(
            "path",
            "_x",
            "_prefix",
            "freq",
            "_last",
            "_t",
            F.posexplode(F.slice("_prefix", F.col("_last") + 2, F.size("_prefix"))).alias("_rel", "_e"),
        ).select(
            "path",
            "_x",
            "_prefix",
            "freq",
            (F.col("_last") + 1 + F.col("_rel")).alias("_last"),
            F.concat("_t", F.array("_e")).alias("_t"),
        )
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("path", F.concat("_t", F.array("_x")).alias("items"), "freq")


def mine_itemsets_from_tree(expanded: DataFrame, min_count: int | F.Column) -> DataFrame:
    """Sum expanded patterns per itemset (ascending) and keep totals of at least ``min_count``."""
    threshold = F.lit(min_count) if isinstance(min_count, int) else min_count
    return (
        expanded.groupBy(F.array_sort("items").alias("items"))
        .agg(F.sum("freq").cast("long").alias("freq"))
        .where(F.col("freq") >= threshold)
    )
