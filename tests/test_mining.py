"""Pair, tree, itemset and rule operators on the five-basket example, plus brute-force checks."""

import random
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import baskets as B
from basketry.operators import items as I
from basketry.operators import pairs as P
from basketry.operators import tree as TR
from basketry.operators.itemsets import fpgrowth_itemsets, levelwise_itemsets, mining_baskets
from basketry.operators.recommend import recommend
from basketry.operators.rules import all_split_rules, single_consequent_rules

# Items E=1, K=2, M=3, O=4, Y=5.
E, K, M, O, Y = 1, 2, 3, 4, 5
FIVE = [[K, E, M, O, Y], [K, E, O, Y], [K, E, M], [K, M, Y], [K, E, O]]


def five(spark):
    return spark.createDataFrame([(f"d{i}", i, b) for i, b in enumerate(FIVE, 1)], schemas.BASKET_DOCS)


def ordered(spark):
    docs = five(spark)
    return B.order_baskets(docs, I.header_table(docs, 0.5))


def test_counts_ranks_prefixes_and_pairs(spark):
    docs = five(spark)
    header = {r.item: (r.freq, r.rank) for r in I.header_table(docs, 0.5).collect()}
    assert header == {K: (5, 0), E: (4, 1), M: (3, 2), O: (3, 3), Y: (3, 4)}
    assert P.basket_prefixes(ordered(spark)).count() == 13
    pairs = {(r.item, r.co_item): r.freq for r in P.pair_counts(ordered(spark), 3).collect()}
    assert pairs == {(E, K): 4, (M, K): 3, (O, K): 3, (O, E): 3, (Y, K): 3}
    # support 0.5 of 5 baskets rounds half to even: cutoff 2, nine pairs
    cutoff = spark.range(1).select(P.pair_min_count(docs, 0.5)).first()[0]
    assert cutoff == 2
    assert P.pair_counts(ordered(spark), cutoff).count() == 9


def test_pair_rule_denominators(spark):
    header = I.header_table(five(spark), 0.5).select("item", "freq")
    pairs = P.pair_counts(ordered(spark), 3)
    std = {(r.antecedent[0], r.consequent[0]): r.confidence for r in P.pair_rules(pairs, header, 0.05).collect()}
    ref = {(r.antecedent[0], r.consequent[0]): r.confidence
           for r in P.pair_rules(pairs, header, 0.05, denominator="consequent").collect()}
    assert std[(E, K)] == 1.0 and std[(K, E)] == 0.8
    assert ref[(K, E)] == 1.0 and ref[(E, K)] == 0.8


def test_tree_pattern_base_and_itemsets(spark):
    tree = TR.prefix_tree(ordered(spark))
    paths = {tuple(r.path): r.freq for r in tree.collect()}
    assert paths == {(K,): 5, (K, E): 4, (K, E, M): 2, (K, E, M, O): 1, (K, E, M, O, Y): 1, (K, E, O): 2,
                     (K, E, O, Y): 1, (K, M): 1, (K, M, Y): 1}
    base = {(r.item, tuple(r.prefix)): r.freq for r in TR.conditional_pattern_base(tree).collect()}
    assert base[(Y, (K, E, M, O))] == 1 and base[(M, (K, E))] == 2 and base[(K, ())] == 5
    mined = {tuple(r.items): r.freq for r in TR.mine_itemsets_from_tree(TR.expand_patterns(tree, 3), 3).collect()}
    assert mined == {(E, K): 4, (E, O): 3, (K, M): 3, (K, O): 3, (K, Y): 3, (E, K, O): 3}


def test_merged_halves_equal_whole_tree(spark):
    docs = five(spark)
    header = I.header_table(docs, 0.5)
    a = TR.prefix_tree(B.order_baskets(docs.where(F.col("transaction_id") <= 2), header))
    b = TR.prefix_tree(B.order_baskets(docs.where(F.col("transaction_id") > 2), header))
    merged = {tuple(r.path): r.freq for r in TR.merge_prefix_trees(a, b).collect()}
    whole = {tuple(r.path): r.freq for r in TR.prefix_tree(ordered(spark)).collect()}
    assert merged == whole


def test_split_rules_and_library_rules(spark):
    sets = mining_baskets(five(spark))
    itemsets = fpgrowth_itemsets(sets, 0.5)
    assert itemsets.count() == 11
    rules = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in all_split_rules(itemsets, 0.1).collect()}
    assert len(rules) == 16
    assert rules[((E, K), (O,))] == 0.75 and rules[((O,), (E, K))] == 1.0 and rules[((K,), (E, O))] == 0.6
    single = single_consequent_rules(itemsets, 5, 0.1).collect()
    assert len(single) == 13
    assert len([r for r in single if r.confidence >= 0.8]) == 8


def test_recommendations(spark):
    sets = mining_baskets(five(spark))
    rules = single_consequent_rules(fpgrowth_itemsets(sets, 0.5), 5, 0.05)
    got = {r.doc_id: r.prediction for r in recommend(five(spark), rules).collect()}
    assert got == {"d1": [], "d2": [M], "d3": [O, Y], "d4": [E, O], "d5": [M, Y]}
    strict = single_consequent_rules(fpgrowth_itemsets(sets, 0.5), 5, 0.8)
    got = {r.doc_id: r.prediction for r in recommend(five(spark), strict).collect()}
    assert got == {"d1": [], "d2": [], "d3": [], "d4": [E], "d5": []}


def test_recommendations_on_awkward_baskets(spark):
    docs = spark.createDataFrame(
        [("a", 1, [1, 1, 2]), ("b", 2, [2, 1]), ("c", 3, [1]), ("d", 4, []), ("e", 5, None)], schemas.BASKET_DOCS
    )
    sets = mining_baskets(docs)
    itemsets = fpgrowth_itemsets(sets, 0.5)
    rules = single_consequent_rules(itemsets, sets.count(), 0.05)
    conf = {(r.antecedent[0], r.consequent[0]): (r.confidence, round(r.lift, 9)) for r in rules.collect()}
    assert conf == {(2, 1): (1.0, round(4 / 3, 9)), (1, 2): (2 / 3, round(4 / 3, 9))}
    got = {r.doc_id: r.prediction for r in recommend(docs, rules).collect()}
    assert got == {"a": [], "b": [], "c": [2], "d": [], "e": []}


def brute_force(baskets, min_count):
    counts = {}
    for b in baskets:
        s = sorted(set(b))
        for k in range(1, len(s) + 1):
            for c in combinations(s, k):
                counts[c] = counts.get(c, 0) + 1
    return {c: n for c, n in counts.items() if n >= min_count}


basket_lists = st.lists(st.lists(st.integers(1, 7), min_size=0, max_size=6), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None)
@given(basket_lists, st.integers(1, 4))
def test_miners_equal_brute_force(spark, baskets, min_count):
    docs = spark.createDataFrame([(f"d{i}", i, b) for i, b in enumerate(baskets)], schemas.BASKET_DOCS)
    sets = mining_baskets(docs, keep=("doc_id",)).withColumnRenamed("doc_id", "basket_id")
    expected = brute_force(baskets, min_count)
    level = {tuple(r.items): r.freq for r in levelwise_itemsets(sets, min_count).collect()}
    assert level == expected
    bounded = {tuple(r.items): r.freq for r in levelwise_itemsets(sets, min_count, max_len=2).collect()}
    assert bounded == {c: n for c, n in expected.items() if len(c) <= 2}
    support = (min_count - 0.5) / len(baskets)
    if support <= 1.0:
        fp = {tuple(r.items): r.freq for r in fpgrowth_itemsets(sets, support).collect()}
        assert fp == expected


def test_fpgrowth_takes_more_tasks_for_more_sets(spark, monkeypatch):
    from basketry.operators import itemsets

    asked = []
    fit = itemsets.FPGrowth
    monkeypatch.setattr(itemsets, "FPGrowth", lambda **how: asked.append(how["numPartitions"]) or fit(**how))
    monkeypatch.setattr(itemsets, "NODES_PER_TASK", 10, raising=False)
    sets = spark.createDataFrame([([1, 2, 3],)] * 100 + [([],), ([4],)], "items array<int>")  # at most 601 tree nodes
    found = itemsets.fpgrowth_itemsets(sets, 0.5)
    assert asked == [61]
    assert {tuple(items): n for items, n in found.collect()} == {s: 100 for s in [(1,), (2,), (3,), (1, 2), (1, 3), (2, 3), (1, 2, 3)]}


def test_large_inputs_are_mined_without_trees_of_baskets(spark, monkeypatch):
    from basketry.operators import itemsets

    def no_trees(**how):
        raise AssertionError("the largest tree would not fit")

    monkeypatch.setattr(itemsets, "FPGrowth", no_trees)
    monkeypatch.setattr(itemsets, "TREE_NODES", 50, raising=False)
    rng = random.Random(5)
    sets = [rng.sample(["é", "b", "B", "a a", "z", "\U0001f34e", "k"], rng.choice([0, 1, 2, 4, 5, 7])) for _ in range(200)]
    found = itemsets.fpgrowth_itemsets(spark.createDataFrame([(x,) for x in sets], "items array<string>"), 39.5 / len(sets))
    rows = found.collect()
    assert {tuple(r.items): r.freq for r in rows} == brute_force(sets, 40) and max(len(r.items) for r in rows) > 3
    assert len(rows) == len(brute_force(sets, 40))


def test_pairs_of_many_items_are_counted_in_parts(spark, monkeypatch):
    from basketry.operators import candidates, itemsets

    monkeypatch.setattr(itemsets, "TREE_NODES", 50)
    rng = random.Random(8)
    sets = [rng.sample(range(9), rng.choice([0, 1, 3, 6])) for _ in range(150)]
    batch = candidates.pa.record_batch({"ids": candidates.lists(candidates.np.array([0, 1, 2, 0, 2]), candidates.np.array([3, 2]))})
    want = {(0, 1): 1, (0, 2): 2, (1, 2): 1}
    for at_once, held in ((1_000_000, 4_000_000), (2, 2)):  # as one table, and gathered in small parts
        monkeypatch.setattr(candidates, "PAIRS_AT_ONCE", at_once)
        monkeypatch.setattr(candidates, "PAIRS_HELD", held)
        got = {}
        for part in candidates._pair_counter(3, 3)(iter([batch])):
            for r in part.to_pylist():
                got[r["a"], r["b"]] = got.get((r["a"], r["b"]), 0) + r["freq"]
        assert got == want
    found = itemsets.fpgrowth_itemsets(spark.createDataFrame([(x,) for x in sets], "items array<long>"), 9.5 / len(sets)).collect()
    assert {tuple(r.items): r.freq for r in found} == brute_force(sets, 10)


def test_suggestions_by_sent_rules_equal_the_join_and_plain_python(spark, monkeypatch):
    from basketry.operators import recommend as R

    rng = random.Random(4)
    rules = [(rng.sample(range(12), rng.choice([1, 1, 2, 3])), rng.sample(range(15), rng.choice([1, 2]))) for _ in range(60)]
    docs = [(f"d{k}", k, rng.choice([None, [], [99]]) if k % 9 == 0 else [rng.choice([None, *range(14)]) for _ in range(rng.randint(1, 9))]) for k in range(120)]
    want = {d: sorted({c for a, cs in rules if set(a) <= set(b or []) for c in cs} - set(b or [])) for d, _, b in docs}
    frames = spark.createDataFrame(docs, schemas.BASKET_DOCS), spark.createDataFrame(rules, "antecedent array<long>, consequent array<long>")
    sent = recommend(*frames, keep_cols=("transaction_id",))
    assert "Exchange" not in sent._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(R, "MAX_ITEMS_SENT", 0)
    for found in (sent.collect(), recommend(*frames, keep_cols=("transaction_id",)).collect()):
        assert {r.doc_id: r.prediction for r in found} == want and len(found) == len(docs)
