"""A miner whose tasks need the same memory however many baskets there are.

Itemsets grow one item at a time.  Every task gets the candidates of one size as a tree, follows it
with the items of a few thousand baskets at once, and returns how many baskets reach each leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.steps import cut

#: Pairs of items that a task lists at once.
PAIRS_AT_ONCE = 1_000_000
#: Pairs of items that a task gathers before it counts them.
PAIRS_HELD = 4_000_000
#: Nodes times items up to which a level of the tree is a plain table.
TABLE_CELLS = 8_000_000

Batches = Iterator[pa.RecordBatch]


def lists(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat.astype(np.int32))


def _encoder(items) -> Callable[[Batches], Batches]:
    """Baskets as ascending places of their items among the broadcast ones; those with fewer than two are left out."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            baskets = batch.column(0)
            ids = pc.index_in(baskets.flatten(), value_set=items.value.cast(baskets.type.value_type))
            basket = pc.list_parent_indices(baskets).to_numpy()[ids.is_valid().to_numpy(zero_copy_only=False)]
            ids = ids.drop_null().to_numpy()
            sizes = np.bincount(basket, minlength=len(baskets))
            several = sizes[basket] > 1
            ids, basket = ids[several], basket[several]
            yield pa.record_batch({"ids": lists(ids[np.lexsort((ids, basket))], sizes[sizes > 1])})

    return encode


def _later(at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place how many items of its basket follow it, and the places of these."""
    later = end[at] - at - 1
    return later, np.repeat(at + 1 - np.cumsum(later) + later, later) + np.arange(later.sum())


def in_parts(end: np.ndarray) -> list[np.ndarray]:
    """All places, so many at a time that they form about ``PAIRS_AT_ONCE`` pairs with later items of their baskets."""
    at = np.arange(len(end))
    run = np.cumsum(end - at - 1) // PAIRS_AT_ONCE
    return np.split(at, np.flatnonzero(np.diff(run)) + 1)


def _places(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The items of each batch, where the basket of each item ends, and some of the places at a time."""
    for batch in batches:
        items, bounds = batch.column(0).flatten().to_numpy(), batch.column(0).offsets.to_numpy().astype(np.int64)
        end = np.repeat(bounds[1:], np.diff(bounds)) - bounds[0]
        for some in in_parts(end):
            yield items, end, some


def _pair_counter(n_items: int, n_inner: int) -> Callable[[Batches], Batches]:
    """Counts the baskets that hold each pair of items, of which the first is one of the ``n_inner`` first."""

    def counted(codes: list[np.ndarray]) -> Batches:
        pairs, freq = np.unique(np.concatenate(codes), return_counts=True)
        yield from pa.table({"a": (pairs // n_items).astype(np.int32), "b": (pairs % n_items).astype(np.int32), "freq": freq}).to_batches(10_000)

    def count(batches: Batches) -> Batches:
        table = np.zeros(n_items * n_items if n_items * n_items <= PAIRS_AT_ONCE else 0, np.int64)
        codes, held = [], 0
        for items, end, at in _places(batches):
            at = at[items[at] < n_inner]
            later, to = _later(at, end)
            code = np.repeat(items[at].astype(np.int64) * n_items, later) + items[to]
            if len(table):
                table += np.bincount(code, minlength=len(table))
                continue
            codes, held = [*codes, code], held + len(code)
            if held >= PAIRS_HELD:
                yield from counted(codes)
                codes, held = [], 0
        if codes:
            yield from counted(codes)
        met = np.flatnonzero(table)
        yield from pa.table({"a": (met // max(n_items, 1)).astype(np.int32), "b": (met % max(n_items, 1)).astype(np.int32), "freq": table[met]}).to_batches(10_000)

    return count


def tree(sets: np.ndarray, n_items: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted codes (node above * n_items + item) of each level's nodes, and every candidate's leaf."""
    node, levels = np.zeros(len(sets), np.int64), []
    for item in sets.T:
        codes, node = np.unique(node * n_items + item, return_inverse=True)
        levels.append(codes)
    return levels, node


def _finder(codes: np.ndarray, cells: int) -> Callable[[np.ndarray], np.ndarray]:
    """Gives the place of each code among the sorted ``codes``, or -1."""
    if cells <= TABLE_CELLS:
        table = np.full(cells, -1, np.int32)
        table[codes] = np.arange(len(codes))
        return lambda code: table[code]

    def search(code: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        return np.where(codes[place] == code, place, -1)

    return search


def follower(levels: list[np.ndarray], n_items: int) -> Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Follows a tree from some places of ascending baskets: the leaves reached, and the place of each one's last item."""
    find = [_finder(codes, nodes * n_items) for codes, nodes in zip(levels, [1, *map(len, levels)])]

    def follow(items: np.ndarray, end: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        node = find[0](items[at])
        for below in find[1:]:  # from each place reached to all later items of its basket
            at, node = at[node >= 0], node[node >= 0]
            later, at = _later(at, end)
            node = below(np.repeat(node.astype(np.int64) * n_items, later) + items[at])
        return node[node >= 0], at[node >= 0]

    return follow


def _counter(candidates, n_items: int) -> Callable[[Batches], Batches]:
    """Counts the baskets that hold each of the broadcast candidates."""

    def count(batches: Batches) -> Batches:
        sets = candidates.value
        levels, leaf = tree(sets, n_items)
        follow, totals = follower(levels, n_items), np.zeros(len(sets), np.int64)
        for items, end, at in _places(batches):
            totals += np.bincount(follow(items, end, at)[0], minlength=len(sets))
        freq = totals[leaf]
        yield from pa.table({"ids": lists(sets[freq > 0].ravel(), np.full((freq > 0).sum(), sets.shape[1])), "freq": freq[freq > 0]}).to_batches(10_000)

    return count


def _candidates(level: DataFrame, n_inner: int) -> DataFrame:
    """Itemsets with one item more, whose parts without the last, the last but one or the first item are frequent."""
    start, last = F.expr("slice(ids, 1, size(ids) - 1)"), F.element_at("ids", -1)
    more = level.select(start.alias("start"), last.alias("next"))
    longer = level.where(last < n_inner).withColumn("start", start).join(more, "start").where(F.col("next") > last)
    longer = longer.select(F.concat("ids", F.array("next")).alias("longer"))
    return longer.join(level, F.expr("slice(longer, 2, size(longer) - 1)") == level["ids"], "left_semi")


def counted_itemsets(sets: DataFrame, min_count: int, parts: int, single: Callable[[Column], Column] | None = None) -> DataFrame:
    """All itemsets held by at least ``min_count`` of the sets: (items ascending, freq).

    ``sets`` has a column ``items`` of distinct items and gives the same rows each time it is read; its
    baskets are counted in ``parts`` tasks.  Of the items for which ``single`` is true an itemset holds
    at most one.  The frequent items, and then the itemsets of one size, are sent to all tasks; their
    number depends on the support, not on the number of baskets.
    """
    spark = sets.sparkSession
    singles = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("freq")).where(F.col("freq") >= min_count)
    singles = singles.withColumn("alone", single(F.col("item")) if single else F.lit(False))
    # Rare items come first, so that few places of the tree are reached; single ones can only end an itemset.
    place = F.row_number().over(Window.orderBy("alone", "freq", "item")) - 1
    singles = cut(lambda: singles.withColumn("id", place))
    known = singles.orderBy("id").select("item", "alone").toArrow()
    n_items, n_inner = len(known), len(known) - (pc.sum(known["alone"]).as_py() or 0)
    items = spark.sparkContext.broadcast(known["item"].combine_chunks())
    baskets = cut(lambda: sets.select("items").mapInArrow(_encoder(items), "ids array<int>").repartition(parts))
    counts = baskets.mapInArrow(_pair_counter(n_items, n_inner), "a int, b int, freq long")
    counts = counts.groupBy("a", "b").agg(F.sum("freq").alias("freq")).select(F.array("a", "b").alias("ids"), "freq")
    found = None
    while True:
        level = cut(lambda: counts.where(F.col("freq") >= min_count))
        found = level if found is None else found.unionByName(level)
        longer = _candidates(level.select("ids"), n_inner).toArrow().column(0).combine_chunks()
        if len(longer) == 0:
            break
        candidates = spark.sparkContext.broadcast(longer.flatten().to_numpy().reshape(len(longer), -1))
        counts = baskets.mapInArrow(_counter(candidates, n_items), "ids array<int>, freq long")
        counts = counts.groupBy("ids").agg(F.sum("freq").alias("freq"))
    named = found.select("ids", "freq", F.explode("ids").alias("id")).join(F.broadcast(singles.select("id", "item")), "id")
    named = named.groupBy("ids", "freq").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return cut(lambda: singles.select(F.array("item").alias("items"), "freq").unionByName(named.select("items", "freq")))
