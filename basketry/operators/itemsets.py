"""Frequent itemset miners.

* ``fpgrowth_itemsets`` is the scalable default for unbounded itemset sizes.  It
  runs MLlib's parallel FP-Growth while the trees are small; beyond that it
  counts candidates (see ``candidates``), because a tree can't be split over tasks.
* ``levelwise_itemsets`` is an Apriori-style miner written as DataFrame joins.
  It supports a maximum size and grouping columns, so one job can mine every
  window of a stream separately with a threshold per window.  Each level is
  written to the shared checkpoint folder, which cuts the lineage between
  levels and lets a lost executor recompute only the current level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.arrays import item_set
from basketry.operators.candidates import counted_itemsets
from basketry.operators.steps import cut
from basketry.session import default_parallelism, scratch_path


#: Tree nodes that a task of FP-Growth builds at most, if its sets share no prefix.
NODES_PER_TASK = 1_000_000
#: Tree nodes of all tasks beyond which the memory of FP-Growth's largest tree would follow the data.
TREE_NODES = 10_000_000


def union_itemsets(frequent: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Single-item counts (item, freq) followed by mined itemsets (items, freq), as one itemset table."""
    singles = frequent.select(F.array("item").alias("items"), F.col("freq").cast("long").alias("freq"))
    return singles.unionByName(itemsets.select("items", F.col("freq").cast("long").alias("freq")))


def mining_baskets(baskets: DataFrame, items: str = "product_codes", keep: Sequence[str] = ()) -> DataFrame:
    """Baskets as the miners see them: non-null lists as sets of non-null items, in ``items``."""
    return baskets.where(F.col(items).isNotNull()).select(*keep, item_set(items).alias("items"))


def support_min_count(n: Column, min_support: float) -> Column:
    """ceil(min_support * N) in double precision."""
    return F.ceil(F.lit(float(min_support)) * n)


def fpgrowth_itemsets(
    sets: DataFrame, min_support: float, num_partitions: int | None = None, single: Callable[[Column], Column] | None = None
) -> DataFrame:
    """All itemsets held by at least ceil(min_support * N) of the sets: (items ascending, freq).

    ``sets`` has one row per basket with a column ``items`` of distinct items;
    N is its row count.  A task keeps its prefix trees in memory, so the number
    of tasks grows with the sets unless ``num_partitions`` fixes it, and above
    ``TREE_NODES`` candidates are counted without trees of baskets.  The sets
    are read more than once and therefore written to the checkpoint folder
    first, as are the mined itemsets, so later actions do not mine again.
    Itemsets with more than one item for which ``single`` is true are left out.
    """
    spark = sets.sparkSession
    items = cut(lambda: sets.select("items"))
    length = F.size("items").cast("long")
    nodes, n = items.agg(F.sum(F.when(length > 0, length * (length + 1) / 2)), F.count("*")).first()
    nodes = nodes or 0
    if num_partitions is None and nodes > TREE_NODES:
        parts = max(default_parallelism(spark), math.ceil(nodes / TREE_NODES))
        return counted_itemsets(items, math.ceil(float(min_support) * n), parts, single)
    parts = num_partitions or max(default_parallelism(spark), math.ceil(nodes / NODES_PER_TASK))
    model = FPGrowth(itemsCol="items", minSupport=float(min_support), numPartitions=parts).fit(items.repartition(parts))
    path = scratch_path(spark, "fpgrowth-itemsets")
    found = model.freqItemsets if single is None else model.freqItemsets.where(F.size(F.filter("items", single)) < 2)
    found.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq")).write.parquet(path)
    return spark.read.parquet(path)


def levelwise_itemsets(
    sets: DataFrame,
    min_count: int | DataFrame,
    max_len: int | None = None,
    group_cols: Sequence[str] = (),
    basket_id: str = "basket_id",
) -> DataFrame:
    """Frequent itemsets grown one item per level: (group_cols..., items, freq).

    ``sets`` has a unique ``basket_id``, optional ``group_cols`` and ``items``
    holding distinct items.  ``min_count`` is a number, or a DataFrame of
    (group_cols..., min_count) giving one threshold per group.  Level k extends
    every frequent (k-1)-itemset found in a basket by the basket's larger
    frequent items; the join is keyed by basket, so a hot item never meets a
    hot key.  Stops at ``max_len`` or when a level finds nothing.
    """
    spark = sets.sparkSession
    group = list(group_cols)
    work = scratch_path(spark, "levelwise")

    def threshold(df: DataFrame) -> DataFrame:
        if isinstance(min_count, DataFrame):
            return df.join(F.broadcast(min_count.select(*group, "min_count")), group).where(
                F.col("freq") >= F.col("min_count")
            ).drop("min_count")
        return df.where(F.col("freq") >= F.lit(int(min_count)))

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{work}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    elements = sets.select(*group, basket_id, F.explode("items").alias("item"))
    singles = save(
        threshold(elements.groupBy(*group, "item").agg(F.count(F.lit(1)).alias("freq"))), "level-1"
    )
    found = [singles.select(*group, F.array("item").alias("items"), "freq")]
    # Frequent elements are joined once per level; keep them partitioned by basket for the run.
    frequent_elements = (
        save(elements.join(singles.select(*group, "item"), group + ["item"], "left_semi"), "elements")
        .repartition(*group, basket_id)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    current = frequent_elements.select(*group, basket_id, F.array("item").alias("items"), F.col("item").alias("last"))
    k = 1
    while max_len is None or k < max_len:
        k += 1
        right = frequent_elements.select(*group, basket_id, F.col("item").alias("_next"))
        candidates = current.join(right, group + [basket_id]).where(F.col("_next") > F.col("last"))
        # Counted and then filtered by the counts: cached for the level so the join runs once.
        candidates = candidates.select(
            *group, basket_id, F.concat("items", F.array("_next")).alias("items"), F.col("_next").alias("last")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        counts = candidates.groupBy(*group, "items").agg(F.count(F.lit(1)).alias("freq"))
        level = save(threshold(counts), f"level-{k}")
        if level.isEmpty():
            candidates.unpersist()
            break
        found.append(level.select(*group, "items", "freq"))
        current = save(candidates.join(level.select(*group, "items"), group + ["items"], "left_semi"), f"baskets-{k}")
        candidates.unpersist()
    frequent_elements.unpersist()
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out
