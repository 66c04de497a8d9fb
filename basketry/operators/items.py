"""Item statistics: counts, supports, frequent items, the header table, top-k.

Counting explodes baskets and aggregates by item.  The aggregate runs in two
phases (partial counts per task, then a shuffle of one row per item and task),
so a hot item such as a carrier bag on a third of all receipts costs no more
shuffle than any other item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.arrays import item_label

ITEMS = "product_codes"


def basket_total(baskets: DataFrame) -> Column:
    """N, the number of basket rows, as a scalar subquery computed once per plan."""
    return baskets.select(F.count(F.lit(1))).scalar()


def basket_count(baskets: DataFrame) -> DataFrame:
    """One row ``n``: the number of baskets, empty and null lists included."""
    return baskets.agg(F.count(F.lit(1)).alias("n"))


def explode_items(baskets: DataFrame, items: str = ITEMS, item: str = "item") -> DataFrame:
    """One row per element; an empty or null list gives one row with a null item."""
    keep = [c for c in baskets.columns if c != items]
    return baskets.select(*keep, F.explode_outer(items).alias(item))


def item_counts(baskets: DataFrame, items: str = ITEMS) -> DataFrame:
    """Occurrences per item, repeats counted; the null item counts null elements and empty or null lists."""
    return (
        baskets.select(F.explode_outer(items).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def item_support(baskets: DataFrame, items: str = ITEMS) -> DataFrame:
    """``item_counts`` plus ``support = freq / N``."""
    n = basket_total(baskets)
    return item_counts(baskets, items).withColumn("support", F.col("freq") / n)


def item_occurrences(baskets: DataFrame, items: str = ITEMS) -> DataFrame:
    """Occurrences of each non-null item over all lists, repeats counted."""
    return (
        baskets.select(F.explode(items).alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def frequent_items(baskets: DataFrame, min_support: float, items: str = ITEMS) -> DataFrame:
    """Items whose support is strictly above ``min_support``: (item, freq, support).

    The result is small by construction: fewer than (mean basket length) /
    ``min_support`` items can pass, whatever the number of baskets.
    """
    n = basket_total(baskets)
    return (
        item_occurrences(baskets, items)
        .withColumn("support", F.col("freq") / n)
        .where(F.col("support") > F.lit(float(min_support)))
    )


def default_min_count(baskets: DataFrame, support: float) -> Column:
    """ceil(support * N) in double precision."""
    return F.ceil(F.lit(float(support)) * basket_total(baskets))


def frequent_items_by_count(
    baskets: DataFrame, min_count: int | None = None, default_support: float = 0.0005, items: str = ITEMS
) -> DataFrame:
    """Items with at least ``min_count`` occurrences (default ceil(default_support * N))."""
    threshold = F.lit(min_count) if min_count is not None else default_min_count(baskets, default_support)
    return item_occurrences(baskets, items).where(F.col("freq") >= threshold)


def frequent_item_summary(baskets: DataFrame, min_support: float = 0.0007, items: str = ITEMS) -> DataFrame:
    """How many items pass ``min_support`` and the smallest count among them (null when none)."""
    return frequent_items(baskets, min_support, items).agg(
        F.count(F.lit(1)).alias("n_items"), F.min("freq").alias("min_freq")
    )


def rank_items(frequent: DataFrame) -> DataFrame:
    """Zero-based rank by count descending, ties by item ascending: the header table.

    The window has no partition key, which is fine here: the input is the
    frequent-item table, whose size is bounded by the support threshold.
    """
    order = Window.orderBy(F.col("freq").desc(), F.col("item").asc())
    return frequent.select("item", "freq", (F.row_number().over(order) - 1).cast("int").alias("rank"))


def header_table(baskets: DataFrame, min_support: float, items: str = ITEMS) -> DataFrame:
    """Frequent items (support strictly above ``min_support``) with their ranks."""
    return rank_items(frequent_items(baskets, min_support, items))


def top_items(baskets: DataFrame, k: int = 10, items: str = ITEMS) -> DataFrame:
    """The k most frequent non-null items, ranked from 1 (ties by item)."""
    top = item_occurrences(baskets, items).orderBy(F.col("freq").desc(), F.col("item").asc()).limit(k)
    order = Window.orderBy(F.col("freq").desc(), F.col("item").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "item", "freq")


def item_freq_labels(baskets: DataFrame, items: str = ITEMS) -> DataFrame:
    """Each non-null item with its count and the label ("CODE",FREQ)."""
    counts = item_occurrences(baskets, items)
    return counts.withColumn("label", item_label("item", "freq"))
