"""The pair miner: prefixes of ordered baskets, co-occurrence counts, one-to-one rules.

Each ordered basket emits, for every item after the first, the items ranked
before it.  Counting (item, co_item) pairs is a two-phase aggregate, so hot
pairs are combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.arrays import item_set
from basketry.operators.components import connected_components
from basketry.operators.items import basket_total
from basketry.operators.steps import cut

ORDERED = "ordered_items"


def basket_prefixes(ordered: DataFrame, items: str = ORDERED) -> DataFrame:
    """For each item but the first of each ordered basket, the items before it."""
    keep = [c for c in ordered.columns if c != items]
    exploded = ordered.select(*keep, items, F.posexplode(items).alias("_pos", "item"))
    return exploded.where(F.col("_pos") >= 1).select(
        *keep, "item", F.slice(items, F.lit(1), F.col("_pos")).alias("prefix")
    )


def pair_min_count(baskets: DataFrame, support: float) -> Column:
    """The pair miner's cutoff: support * N rounded half to even."""
    return F.bround(F.lit(float(support)) * basket_total(baskets), 0).cast("long")


def pair_counts(ordered: DataFrame, min_count: int | Column, items: str = ORDERED) -> DataFrame:
    """Ordered baskets holding each pair, kept at ``min_count`` or more (and at least 1).

    ``item`` is the later-ranked item, ``co_item`` the earlier one, so each
    unordered pair appears once.
    """
    threshold = F.greatest(F.lit(min_count) if isinstance(min_count, int) else min_count, F.lit(1))
    exploded = ordered.select(items, F.posexplode(items).alias("_pos", "item")).where(F.col("_pos") >= 1)
    pairs = exploded.select("item", F.explode(F.slice(items, F.lit(1), F.col("_pos"))).alias("co_item"))
    return (
        pairs.groupBy("item", "co_item")
        .agg(F.count(F.lit(1)).alias("freq"))
        .where(F.col("freq") >= threshold)
    )


def pair_rules(
    pairs: DataFrame, counts: DataFrame, min_confidence: float = 0.05, denominator: str = "antecedent"
) -> DataFrame:
    """Rules a -> b and b -> a for every counted pair.

    Confidence divides the pair count by the count of the antecedent (the
    standard definition) or, with ``denominator="consequent"``, by the count of
    the suggested item, the pair job's own scoring.  ``counts`` is the
    frequent-item table (item, freq); it is small by construction and broadcast.
    """
    if denominator not in ("antecedent", "consequent"):
        raise ValueError("denominator must be 'antecedent' or 'consequent'")
    both = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("co_item").alias("a"), F.col("item").alias("b"), F.col("freq").alias("n_ab")),
                F.struct(F.col("item").alias("a"), F.col("co_item").alias("b"), F.col("freq").alias("n_ab")),
            )
        )
    )
    side = "a" if denominator == "antecedent" else "b"
    lookup = F.broadcast(counts.select(F.col("item").alias(side), F.col("freq").alias("_den")))
    rules = both.join(lookup, side).withColumn("confidence", F.col("n_ab") / F.col("_den"))
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence))).select(
        F.array("a").alias("antecedent"), F.array("b").alias("consequent"), "confidence"
    )


def pair_lift_table(
    baskets: DataFrame, min_pair: int | None = None, items: str = "product_codes", key: str = "doc_id"
) -> DataFrame:
    """Co-occurrence, confidences and lift of every pair held by at least ``min_pair`` baskets.

    Baskets are the non-null lists, compared as sets; ``key`` identifies a
    basket.  Items held by fewer than ``min_pair`` baskets cannot be in a
    counted pair, so lists are pruned to the items that pass before pairs are
    generated.  The passing items number at most (total items) / ``min_pair``
    and are broadcast.
    """
    sets = baskets.where(F.col(items).isNotNull()).select(key, item_set(items).alias("s"))
    n = sets.select(F.count(F.lit(1))).scalar()
    threshold = F.lit(min_pair) if min_pair is not None else F.ceil(F.lit(0.0002) * n)
    members = sets.select(key, F.explode("s").alias("item"))
    singles = members.groupBy("item").agg(F.count(F.lit(1)).alias("n_x")).where(F.col("n_x") >= threshold)
    kept = members.join(F.broadcast(singles.select("item")), "item", "left_semi")
    pruned = kept.groupBy(key).agg(F.array_sort(F.collect_list("item")).alias("s")).where(F.size("s") >= 2)
    exploded = pruned.select("s", F.posexplode("s").alias("_pos", "item_a"))
    pairs = exploded.select("item_a", F.explode(F.slice("s", F.col("_pos") + 2, F.size("s"))).alias("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_ab")).where(F.col("n_ab") >= threshold)
    a = F.broadcast(singles.select(F.col("item").alias("item_a"), F.col("n_x").alias("n_a")))
    b = F.broadcast(singles.select(F.col("item").alias("item_b"), F.col("n_x").alias("n_b")))
    joined = counted.join(a, "item_a").join(b, "item_b")
    n_ab = F.col("n_ab").cast("double")
    return joined.select(
        "item_a",
        "item_b",
        "n_ab",
        "n_a",
        "n_b",
        (n_ab / n).alias("support"),
        (n_ab / F.col("n_a")).alias("confidence_ab"),
        (n_ab / F.col("n_b")).alias("confidence_ba"),
        (n_ab * n.cast("double") / (F.col("n_a").cast("double") * F.col("n_b").cast("double"))).alias("lift"),
    )


def product_groups(pairs: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Products joined by chains of pairs that predict each other: ``item``, ``group_id`` and ``group_size``.

    ``pairs`` is a ``pair_lift_table``.  Two products are linked when both confidences reach
    ``min_confidence``, so one that is in very many baskets doesn't link everything.  A group is named
    for its smallest product; products without a link are in none.
    """
    linked = pairs.where((F.col("confidence_ab") >= min_confidence) & (F.col("confidence_ba") >= min_confidence))
    found = cut(lambda: connected_components(linked.select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))))
    sizes = found.groupBy("component").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "component").select(F.col("node").alias("item"), F.col("component").alias("group_id"), "group_size")
