"""Event-time windows for basket streams; functions work on batch and streaming frames, sliding windows on batch frames.

Sliding windows are built from panes.  A 600-second window sliding by 10
seconds is the sum of 60 ten-second panes, so the stream keeps one counter
per (pane, item) instead of sixty per event, and windows are assembled from
pane counts, which are far fewer than events.  Windows are half-open
[start, end) and aligned to multiples of the slide from the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_items(baskets: DataFrame) -> DataFrame:
    """(ts, item) per non-null list element, repeats counted."""
    return baskets.select("ts", F.explode("product_codes").alias("item")).where(F.col("item").isNotNull())


def interval_counts(baskets: DataFrame, seconds: int = 10) -> DataFrame:
    """Baskets per tumbling interval: (window_start, window_end, n); empty intervals give no row."""
    return baskets.groupBy(F.window("ts", f"{seconds} seconds").alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
    )


def pane_item_counts(baskets: DataFrame, pane_seconds: int = 10) -> DataFrame:
    """Item occurrences per tumbling pane: (pane_start, item, freq)."""
    return (
        basket_items(baskets)
        .groupBy(F.window("ts", f"{pane_seconds} seconds").getField("start").alias("pane_start"), "item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def sliding_from_panes(panes: DataFrame, length_seconds: int = 600, slide_seconds: int = 10) -> DataFrame:
    """Sliding-window counts (window_start, window_end, item, freq) summed from pane counts.

    Panes must be ``slide_seconds`` long and aligned; a pane starting at p
    belongs to the windows starting at p, p - slide, ..., p - length + slide.
    An item's count changes only where a pane enters or leaves the window, so
    these changes are summed in order and windows are listed last.  Sums start
    anew in every block of windows, so a common item spreads over many tasks.
    """
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    block = 6 * length_seconds
    pane = F.unix_seconds("pane_start")
    first, end = pane - length_seconds + slide_seconds, pane + slide_seconds
    blocks = F.explode(F.sequence(F.floor(first / block), F.floor(pane / block))).alias("_block")
    parts = panes.select("item", F.col("freq").cast("long").alias("freq"), first.alias("_first"), end.alias("_end"), blocks)
    enters = F.struct(F.greatest("_first", F.col("_block") * block).alias("at"), F.col("freq").alias("by"))
    leaves = F.struct(F.least("_end", (F.col("_block") + 1) * block).alias("at"), (-F.col("freq")).alias("by"))
    changes = parts.select("item", "_block", F.inline(F.array(enters, leaves)))
    order = Window.partitionBy("_block", "item").orderBy("at")
    counts = changes.select(
        "item", "at", F.sum("by").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("freq"), F.lead("at").over(order).alias("_until")
    ).where("freq > 0 and _until > at")
    starts = F.explode(F.sequence("at", F.col("_until") - slide_seconds, F.lit(slide_seconds).cast("long"))).alias("_start")
    return counts.select("item", "freq", starts).select(
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + length_seconds).alias("window_end"),
        "item",
        "freq",
    )


def sliding_item_counts(baskets: DataFrame, length_seconds: int = 600, slide_seconds: int = 10) -> DataFrame:
    """Item occurrences per sliding window, computed through panes (batch frames)."""
    return sliding_from_panes(pane_item_counts(baskets, slide_seconds), length_seconds, slide_seconds)


def top_k_per_window(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent items of each window, ties by item, ranked from 1.

    Few items of a window come near its first k.  How many items have each count tells the
    least count among the first k, and only items that reach it are ranked.
    """
    levels = counts.groupBy("window_start", "freq").agg(F.count("*").alias("_n"))
    above = Window.partitionBy("window_start").orderBy(F.desc("freq"))
    reached = levels.withColumn("_before", F.sum("_n").over(above) - F.col("_n")).where(F.col("_before") < k)
    least = reached.groupBy(F.col("window_start").alias("_window")).agg(F.min("freq").alias("_least"))
    counts = counts.join(F.broadcast(least), F.col("window_start") == F.col("_window")).where("freq >= _least")
    order = Window.partitionBy("window_start").orderBy(F.col("freq").desc(), F.col("item").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("window_start", "window_end", "rank", "item", "freq")


def hour_window(ts: str = "ts") -> F.Column:
    return F.window(ts, "1 hour")


def window_pairs(baskets: DataFrame) -> DataFrame:
    """(ts, item_a, item_b) for every pair a < b of distinct non-null items of each basket."""
    sets = baskets.select("ts", F.array_sort(F.array_distinct(F.filter("product_codes", lambda x: x.isNotNull()))).alias("s"))
    exploded = sets.where(F.size("s") >= 2).select("ts", "s", F.posexplode("s").alias("_p", "item_a"))
    return exploded.select("ts", "item_a", F.explode(F.slice("s", F.col("_p") + 2, F.size("s"))).alias("item_b"))
