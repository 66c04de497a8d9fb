"""The tree miner: a prefix tree of ordered baskets, its pattern bases, itemsets and rules.

The tree is a table of (path, count) rows.  Itemsets of unbounded size are
mined with the level-wise miner over the ordered baskets (the tree's content),
which prunes by support at every level; the tree expansion itself is offered
for a bounded itemset size, where it is exact and cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import items as I
from basketry.operators import tree as TR
from basketry.operators.itemsets import levelwise_itemsets, union_itemsets
from basketry.operators.rules import all_split_rules
from basketry.plans.items import ordered_baskets_cte
from basketry.plans.common import TREE_CONFIDENCE, TREE_SUPPORT
from basketry.sources import tables


def _header_and_ordered(docs: DataFrame, min_support: float) -> tuple[DataFrame, DataFrame]:
    header = I.header_table(docs, min_support)
    return header, B.order_baskets(docs, header)


def _cutoff(header: DataFrame, min_count: int | None):
    """The tree miner's itemset cutoff: the smallest count among frequent items."""
    if min_count is not None:
        return int(min_count)
    return header.agg(F.min("freq")).first()[0]


def prefix_tree(spark: SparkSession, data_dir: str, min_support: float = TREE_SUPPORT) -> DataFrame:
    """How many ordered baskets start with each path."""
    _, ordered = _header_and_ordered(tables.basket_docs(spark, data_dir), min_support)
    return TR.prefix_tree(ordered)


def merge_prefix_trees(spark: SparkSession, data_dir: str, min_support: float = TREE_SUPPORT) -> DataFrame:
    """Trees of the even and odd transactions under one ranking, merged."""
    docs = tables.basket_docs(spark, data_dir)
    header = I.header_table(docs, min_support)
    even = TR.prefix_tree(B.order_baskets(docs.where(F.col("transaction_id") % 2 == 0), header))
    odd = TR.prefix_tree(B.order_baskets(docs.where(F.col("transaction_id") % 2 == 1), header))
    return TR.merge_prefix_trees(even, odd)


def conditional_pattern_base(spark: SparkSession, data_dir: str, min_support: float = TREE_SUPPORT) -> DataFrame:
    """Each item's tree paths and counts."""
    return TR.conditional_pattern_base(prefix_tree(spark, data_dir, min_support))


def expand_patterns(spark: SparkSession, data_dir: str, max_len: int = 3, min_support: float = TREE_SUPPORT) -> DataFrame:
    """Candidate itemsets of every tree node, up to ``max_len`` items."""
    return TR.expand_patterns(prefix_tree(spark, data_dir, min_support), max_len)


def mine_itemsets_from_tree(
    spark: SparkSession, data_dir: str, max_len: int = 3, min_count: int | None = None, min_support: float = TREE_SUPPORT
) -> DataFrame:
    """Itemsets of 2 to ``max_len`` items summed from the expanded tree."""
    docs = tables.basket_docs(spark, data_dir)
    header, ordered = _header_and_ordered(docs, min_support)
    cutoff = F.lit(min_count) if min_count is not None else header.select(F.min("freq")).scalar()
    expanded = TR.expand_patterns(TR.prefix_tree(ordered), max_len)
    return TR.mine_itemsets_from_tree(expanded, cutoff)


def tree_itemsets(docs: DataFrame, min_support: float = TREE_SUPPORT, min_count: int | None = None) -> DataFrame:
    """Itemsets of 2+ frequent items at the cutoff, plus single items with occurrence counts."""
    header, ordered = _header_and_ordered(docs, min_support)
    cutoff = _cutoff(header, min_count)
    if cutoff is None:
        return union_itemsets(header, header.limit(0).select(F.array("item").alias("items"), "freq"))
    sets = ordered.select(F.col("doc_id").alias("basket_id"), F.array_sort("ordered_items").alias("items"))
    mined = levelwise_itemsets(sets, int(cutoff)).where(F.size("items") >= 2)
    return union_itemsets(header, mined)


def tree_itemsets_job(
    spark: SparkSession, data_dir: str, min_support: float = TREE_SUPPORT, min_count: int | None = None
) -> DataFrame:
    """The tree miner's itemsets."""
    return tree_itemsets(tables.basket_docs(spark, data_dir), min_support, min_count)


def tree_rules_job(
    spark: SparkSession,
    data_dir: str,
    min_support: float = TREE_SUPPORT,
    min_count: int | None = None,
    min_confidence: float = TREE_CONFIDENCE,
) -> DataFrame:
    """Rules from every split of every tree itemset, confidence at least ``min_confidence``."""
    itemsets = tree_itemsets(tables.basket_docs(spark, data_dir), min_support, min_count)
    return all_split_rules(itemsets, min_confidence)


# ---------------------------------------------------------------- DuckDB statements of the results

_TREE_CTE = f"""
{ordered_baskets_cte(TREE_SUPPORT)},
paths AS (SELECT o[1:p] AS path FROM (SELECT o, unnest(range(1, len(o) + 1)) AS p FROM ordered)),
tree AS (SELECT path, path[len(path)] AS item, CAST(len(path) AS INTEGER) AS depth, count(*) AS freq FROM paths GROUP BY path),
nodes AS (SELECT path, path[1:depth - 1] AS prefix, item AS x, freq FROM tree WHERE depth >= 2),
one AS (SELECT path, prefix, x, freq, unnest(range(1, len(prefix) + 1)) AS i FROM nodes),
two AS (SELECT path, prefix, x, freq, i, unnest(range(i + 1, len(prefix) + 1)) AS j FROM one),
expanded AS (
  SELECT path, [prefix[i], x] AS items, freq FROM one
  UNION ALL SELECT path, [prefix[i], prefix[j], x] AS items, freq FROM two)
"""

PREFIX_TREE_SQL = f"WITH {_TREE_CTE} SELECT * FROM tree"

MERGE_PREFIX_TREES_SQL = PREFIX_TREE_SQL

CONDITIONAL_PATTERN_BASE_SQL = f"WITH {_TREE_CTE} SELECT item, path[1:depth - 1] AS prefix, freq FROM tree"

EXPAND_PATTERNS_SQL = f"WITH {_TREE_CTE} SELECT * FROM expanded"

MINE_ITEMSETS_FROM_TREE_SQL = f"""
WITH {_TREE_CTE}
SELECT list_sort(items) AS items, sum(freq)::BIGINT AS freq FROM expanded GROUP BY list_sort(items)
HAVING sum(freq) >= (SELECT min(freq) FROM ranked)
"""
