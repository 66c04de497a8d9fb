"""Suggested items per basket from a rule table, as a distributed containment join.

A rule applies to a basket when all its antecedent items are in the basket.
Rules are first folded into one row per distinct antecedent holding all its
consequents.  Each antecedent is keyed on its two rarest items (its only item
when it has one).  A basket's items are joined to the partners with which they
form such a key, so a basket meets only antecedents whose two rarest items it
holds, and never lists its own pairs.  Keying on one item is not selective
enough: with 50,000 antecedents, a common item is the rarest member of
thousands of them.

The probe join goes through ``lookup_join``: a broadcast when the antecedent
table is small, a salted shuffle otherwise, so a hot key cannot overload a
task.  The containment test is a JVM array expression, and every basket
(with or without a match) is assembled in a single aggregation.

Rules that fit in a task's memory are sent to all tasks instead, which follow
them as trees with thousands of baskets at once, so no basket is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from basketry.functions.arrays import is_subset, item_set
from basketry.operators.candidates import follower, in_parts, tree
from basketry.operators.joins import lookup_join
from basketry.session import scratch_path

#: Items in all antecedents and consequents up to which rules are sent to every task.
MAX_ITEMS_SENT = 4_000_000


def antecedent_groups(rules: DataFrame, item_freq: DataFrame | None = None) -> DataFrame:
    """One row per distinct antecedent: (antecedent, key, consequents), and ``scores`` if rules have a confidence.

    ``key`` holds the antecedent's two rarest items by ``item_freq`` (item,
    freq), the rarest first; without counts, its two smallest items.
    ``scores`` holds (item, score), the best confidence of each consequent item.
    """
    if "confidence" in rules.columns:
        items = rules.select("antecedent", F.explode("consequent").alias("item"), "confidence")
        items = items.groupBy("antecedent", "item").agg(F.max("confidence").alias("score"))
        groups = items.groupBy("antecedent").agg(F.collect_list(F.struct("item", "score")).alias("scores"))
        groups = groups.withColumn("consequents", F.col("scores.item"))
    else:
        groups = rules.groupBy("antecedent").agg(F.array_distinct(F.flatten(F.collect_list("consequent"))).alias("consequents"))
    if item_freq is None:
        return groups.withColumn("key", F.slice(F.array_sort("antecedent"), 1, 2))
    members = groups.select("antecedent", F.explode("antecedent").alias("item"))
    counted = members.join(item_freq.select("item", "freq"), "item", "left").fillna(0, ["freq"])
    rarest = counted.groupBy("antecedent").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("freq", "item"))), 1, 2).alias("_r")
    )
    keys = rarest.select("antecedent", F.col("_r.item").alias("key"))
    return groups.join(keys, "antecedent")


def applicable_groups(sets: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every basket set ``_set`` with each antecedent group that it holds whole."""
    lead = F.get("key", 0)
    partners = groups.where("size(key) > 0").groupBy(lead.alias("_lead")).agg(
        F.collect_set(F.get("key", 1)).alias("_partners"), F.bool_or(F.size("key") == 1).alias("_alone")
    )
    leads = sets.select(*keys, "_set", F.explode("_set").alias("_lead"))
    met = lookup_join(leads, partners, ["_lead"], salt_by=keys)
    pairs = F.transform(F.array_intersect("_partners", "_set"), lambda partner: F.array("_lead", partner))
    alone = F.when(F.col("_alone"), F.array(F.array("_lead"))).otherwise(F.array().cast("array<array<bigint>>"))
    probes = met.select(*keys, "_set", F.explode(F.concat(alone, pairs)).alias("key"))
    return lookup_join(probes, groups, ["key"], salt_by=keys).where(is_subset("antecedent", "_set"))


def _sendable(groups: DataFrame, offered: Sequence[str]) -> DataFrame | None:
    """Antecedents as ascending sets, once each, with the lists ``offered``; None if they can't be sent to every task."""
    usable = groups.where(F.size("antecedent") > 0).where(~F.exists("antecedent", F.isnull))
    usable = usable.select(item_set("antecedent").alias("antecedent"), *offered).groupBy("antecedent").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in offered)
    )
    named, unnamed = usable.agg(F.sum(F.size("antecedent") + F.size("consequents")), F.bool_or(F.exists("consequents", F.isnull))).first()
    return usable if named and named <= MAX_ITEMS_SENT and not unnamed else None


def _matcher(rules: pa.Table, k: int | None = None) -> tuple[np.ndarray, np.ndarray, Callable]:
    """All items of the rules, the place among them of each consequent item, and a function that matches baskets.

    For lists of ascending items it gives their own items, as list * number of items + place, and
    then, some at a time, the lists that hold an antecedent and the numbers of the consequents offered.
    With ``k``, each antecedent offers only so many of its first consequents that ``k`` of them are new.
    """
    bought, offered = (rules[c].combine_chunks() for c in ("antecedent", "consequents"))
    known = np.unique(np.concatenate([bought.flatten().to_numpy(), offered.flatten().to_numpy()]))
    n, sizes = len(known), bought.value_lengths().to_numpy()
    bought, given = (np.searchsorted(known, x.flatten().to_numpy()) for x in (bought, offered))
    n_given = offered.value_lengths().to_numpy().astype(np.int64)
    first, trees = np.cumsum(n_given) - n_given, []
    for size in np.unique(sizes):
        levels, leaf = tree(bought[np.repeat(sizes == size, sizes)].reshape(-1, size), n)
        trees.append((follower(levels, n), np.flatnonzero(sizes == size)[np.argsort(leaf)]))

    def match(items: pa.ListArray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        codes = items.flatten().to_numpy()
        ids = np.minimum(np.searchsorted(known, codes), n - 1)
        met = known[ids] == codes
        ids, basket = ids[met], pc.list_parent_indices(items).to_numpy()[met].astype(np.int64)
        end = np.searchsorted(basket, basket, side="right")
        n_own = np.bincount(basket, minlength=len(items))

        def offers() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for at in in_parts(end):
                for follow, group in trees:
                    leaf, last = follow(ids, end, at)
                    rule, times = group[leaf], n_given[group[leaf]]
                    if k is not None:
                        times = np.minimum(times, n_own[basket[last]] + k)
                    yield np.repeat(basket[last], times), np.repeat(first[rule] - np.cumsum(times) + times, times) + np.arange(times.sum())

        return basket * n + ids, offers()

    return known, given, match


def _suggester(rules) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the last column, a basket's ascending items, by what the broadcast antecedent groups suggest for it."""

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, given, match = _matcher(rules.value)
        n = len(known)
        for batch in batches:
            items = batch.column(batch.num_columns - 1)
            own, offers = match(items)
            found = [np.empty(0, np.int64), *(np.unique(basket * n + given[offer]) for basket, offer in offers)]
            new = np.setdiff1d(np.concatenate(found), own)
            bounds = np.searchsorted(new, np.arange(len(items) + 1) * n).astype(np.int32)
            yield pa.record_batch([*batch.columns[:-1], pa.ListArray.from_arrays(bounds, known[new % n])], names=batch.schema.names)

    return suggest


def _ranker(rules, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the last column, a basket's ascending items, by a row for each of its ``k`` best new items and their scores.

    The consequents of each antecedent must differ and stand best first.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, given, match = _matcher(rules.value, k)
        scores = rules.value["scores"].combine_chunks().flatten()
        best_first = np.lexsort((given, -scores.to_numpy(zero_copy_only=False)))
        n, n_offers, place = len(known), len(given), np.empty(len(given), np.int64)
        place[best_first] = np.arange(n_offers)
        for batch in batches:
            own, offers = match(batch.column(batch.num_columns - 1))
            found = [np.empty(0, np.int64), *(np.unique(basket * n_offers + place[offer]) for basket, offer in offers)]
            found = np.unique(np.concatenate(found))  # by basket, the best offer first
            basket, offer = found // max(n_offers, 1), best_first[found % max(n_offers, 1)]
            item, first = np.unique(basket * n + given[offer], return_index=True)
            first = np.sort(first[~np.isin(item, own)])
            basket, offer = basket[first], offer[first]
            top = np.arange(len(basket)) - np.searchsorted(basket, basket) < k
            kept = [column.take(pa.array(basket[top])) for column in batch.columns[:-1]]
            yield pa.record_batch([*kept, pa.array(known[given[offer[top]]]), scores.take(pa.array(offer[top]))], names=[*batch.schema.names[:-1], "item", "score"])

    return rank


def recommend_with_groups(
    baskets: DataFrame,
    groups: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    items: str = "product_codes",
    out: str = "prediction",
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Suggestions from prepared antecedent groups (see ``antecedent_groups``)."""
    keys = list(key_cols)
    carried = [c for c in keep_cols if c not in keys]
    base = baskets.select(*keys, *carried, item_set(items).alias("_set"))
    usable = _sendable(groups, ["consequents"])
    if usable is not None:
        rules = baskets.sparkSession.sparkContext.broadcast(usable.toArrow())
        sets = base.withColumn("_set", F.coalesce("_set", F.array().cast("array<bigint>"))).withColumnRenamed("_set", out)
        return sets.mapInArrow(_suggester(rules), sets.schema)
    hits = applicable_groups(base.select(*keys, "_set"), groups.select("key", "antecedent", "consequents"), keys)
    hits = hits.select(*keys, F.col("consequents").alias("_c"))
    everything = base.select(*keys, *carried, "_set", F.lit(None).cast("array<bigint>").alias("_c")).unionByName(
        hits.select(
            *keys,
            *[F.lit(None).cast(base.schema[c].dataType).alias(c) for c in carried],
            F.lit(None).cast("array<bigint>").alias("_set"),
            "_c",
        )
    )
    grouped = everything.groupBy(*keys).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in carried],
        F.first("_set", ignorenulls=True).alias("_set"),
        F.flatten(F.collect_list("_c")).alias("_cands"),
    )
    own = F.coalesce("_set", F.array().cast("array<bigint>"))
    prediction = F.array_sort(F.array_except(F.array_distinct("_cands"), own))
    return grouped.select(*keys, *carried, prediction.alias(out))


def recommend(
    baskets: DataFrame,
    rules: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    items: str = "product_codes",
    item_freq: DataFrame | None = None,
    out: str = "prediction",
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Per basket row: ascending distinct consequents of all applicable rules, less its own items.

    Every basket row appears once (``key_cols`` must identify it); no match,
    an empty list or a null list gives an empty array.  ``keep_cols`` are
    carried through unchanged.  ``item_freq`` (item, freq) picks selective
    keys; without it the two smallest antecedent items are used.  The
    prepared antecedent groups are written once to the checkpoint folder.
    """
    spark = baskets.sparkSession
    path = scratch_path(spark, "antecedent-groups")
    antecedent_groups(rules.select("antecedent", "consequent"), item_freq).write.parquet(path)
    return recommend_with_groups(baskets, spark.read.parquet(path), key_cols, items, out, keep_cols)


def recommend_ranked(
    baskets: DataFrame,
    rules: DataFrame,
    k: int = 5,
    key_cols: Sequence[str] = ("doc_id",),
    items: str = "product_codes",
    item_freq: DataFrame | None = None,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` best suggestions of each basket row: (``rank`` from 1, ``item``, ``score``).

    A score is the best confidence of the applicable rules that suggest the item; ties go to the
    smaller item.  Baskets without a suggestion give no row.  See ``recommend`` for the other
    parameters; ``key_cols`` and ``keep_cols`` come first in the result.
    """
    spark, keys = baskets.sparkSession, list(key_cols)
    path = scratch_path(spark, "scored-groups")
    known = rules.where(~F.exists("antecedent", F.isnull))
    antecedent_groups(known.select(item_set("antecedent").alias("antecedent"), "consequent", "confidence"), item_freq).write.parquet(path)
    carried, groups = [*keys, *keep_cols], spark.read.parquet(path)
    sets = baskets.select(*carried, item_set(items).alias("_set"))
    named = F.filter("scores", lambda s: s["item"].isNotNull())
    best_first = F.array_sort(F.transform(named, lambda s: F.struct(s["score"].isNull(), -s["score"], s["item"].alias("item"), s["score"].alias("score"))))
    offered = groups.select("antecedent", best_first.alias("_s")).select("antecedent", F.col("_s.item").alias("consequents"), F.col("_s.score").alias("scores"))
    usable = _sendable(offered, ["consequents", "scores"])
    if usable is not None:
        rules = spark.sparkContext.broadcast(usable.toArrow())
        schema = StructType([*sets.schema.fields[:-1], StructField("item", LongType()), StructField("score", DoubleType())])
        # Only the best few items of a basket are shuffled, in case that its key stands in several rows.
        scored = sets.where("size(_set) > 0").mapInArrow(_ranker(rules, k), schema).repartition(*keys)
    else:
        hits = applicable_groups(sets, groups, carried)
        scored = hits.select(*carried, "_set", F.explode("scores").alias("_s")).where(~F.array_contains("_set", F.col("_s.item")))
        scored = scored.select(*carried, "_s.item", "_s.score")
    scored = scored.groupBy(*carried, "item").agg(F.max("score").alias("score"))
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "item")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(*carried, "rank", "item", "score")
