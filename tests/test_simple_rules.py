"""Simplest rules, product groups and ranked suggestions against plain Python."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.operators.pairs import product_groups
from basketry.operators.recommend import recommend_ranked
from basketry.operators.rules import _fraction, nonredundant_rules
from basketry.plans import library
from basketry.plans.catalog import product_catalog_clean
from basketry.sources import tables
from tests.helpers import data_dir


def test_simplest_rules_equal_comparing_all(spark):
    rng = random.Random(6)
    baskets = [frozenset(rng.sample(range(7), rng.randint(0, 6))) for _ in range(90)]
    counts = Counter(frozenset(c) for b in baskets for k in range(1, len(b) + 1) for c in combinations(b, k))
    counts = {s: n for s, n in counts.items() if n >= 3}
    rules = {(s - {c}, c): Fraction(n, counts[s - {c}]) for s, n in counts.items() if len(s) > 1 for c in s}
    rules = {r: v for r, v in rules.items() if v >= 0.3}
    want = {(a, c) for (a, c), v in rules.items() if not any(c == d and b < a and w >= v for (b, d), w in rules.items())}
    frame = spark.createDataFrame([(sorted(s), n) for s, n in counts.items()], "items array<long>, freq long")
    got = nonredundant_rules(frame, 90, 0.3).collect()
    assert {(frozenset(r.antecedent), r.consequent[0]) for r in got} == want and len(got) == len(want) < len(rules)
    assert all(r.confidence == float(rules[frozenset(r.antecedent), r.consequent[0]]) for r in got)
    assert nonredundant_rules(frame.limit(0), 90, 0.3).collect() == []


def test_fractions_compare_exactly(spark):
    # The first two differ by less than a double can tell.
    pairs = [(10**15 - 1, 10**15), (10**15 - 2, 10**15 - 1), (1, 3), (2, 6), (1, 1), (7, 7)]
    got = [tuple(r[0]) for r in spark.createDataFrame(pairs, "a long, b long").select(_fraction("a", "b")).collect()]
    for x, p in zip(got, pairs):
        for y, q in zip(got, pairs):
            assert (x < y, x == y) == (Fraction(*p) < Fraction(*q), Fraction(*p) == Fraction(*q))


def test_product_groups_equal_union_find(spark):
    rng = random.Random(8)
    links = [(k, k + 1) for k in range(100, 140)] + [(1000, 1001 + k) for k in range(300)] + [tuple(sorted(rng.sample(range(50), 2))) for _ in range(25)]
    weak = [(5, 1000), (110, 1005), (60, 61)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    sizes = Counter(root(x) for x in list(parent))
    rows = [(a, b, 0.1, 0.9) for a, b in links] + [(a, b, 0.9, 0.09) for a, b in weak]
    got = product_groups(spark.createDataFrame(rows, "item_a long, item_b long, confidence_ab double, confidence_ba double")).collect()
    assert sorted(map(tuple, got)) == sorted((x, root(x), sizes[root(x)]) for x in list(parent))


def ranked(baskets, rules, k):
    for key, codes in baskets:
        own, scores = {c for c in codes or [] if c is not None}, {}
        for antecedent, consequent, confidence in rules:
            if own.issuperset(antecedent):
                for c in set(consequent) - own:
                    scores[c] = max(scores.get(c, 0), confidence)
        for rank, (c, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1):
            yield key, rank, c, s


@pytest.mark.parametrize("counted", [True, False])
def test_ranked_suggestions_of_made_up_rules(spark, counted):
    rng = random.Random(9)
    items = lambda least, most: rng.sample(range(12), rng.randint(least, most))
    rules = [(sorted(items(1, 4)), sorted(items(1, 3)), rng.randint(1, 5) / 5) for _ in range(120)]
    baskets = [(k, [*items(0, 8), None, 3][: 9 - k % 3]) for k in range(60)] + [(60, None), (61, [])]
    frame = spark.createDataFrame(baskets, "doc_id long, product_codes array<long>")
    freq = frame.select(F.explode("product_codes").alias("item")).groupBy("item").agg(F.count("*").alias("freq")) if counted else None
    got = recommend_ranked(frame, spark.createDataFrame(rules, "antecedent array<long>, consequent array<long>, confidence double"), 4, item_freq=freq)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(baskets, rules, 4))


def test_ranked_suggestions_of_stored_rules(spark):
    folder = data_dir("odd")
    rules = {}
    for r in tables.rule_docs(spark, folder).orderBy("doc_id").collect():
        rules[tuple(r.antecedent), tuple(r.consequent)] = r.confidence
    docs = tables.basket_docs(spark, folder).dropDuplicates(["doc_id"]).collect()
    names = {r.product_code: r.product_name for r in product_catalog_clean(spark, folder).collect()}
    want = {(doc, rank, c, names.get(c), s) for doc, rank, c, s in ranked([(d.doc_id, d.product_codes) for d in docs], [(*r, s) for r, s in rules.items()], 5)}
    got = library.ranked_basket_suggestions(spark, folder).collect()
    assert {(r.doc_id, r.rank, r.item, r.product_name, r.score) for r in got} == want and want


def test_ranked_suggestions_join_no_basket_to_its_rules(spark, monkeypatch):
    """Half of the made-up baskets hold an item that suggests hundreds of others, some of them theirs."""
    rules = [([1], [i], 1 / (i % 50 + 2)) for i in range(2, 300)] + [([3, 2], [i], 0.3) for i in (1, 7, 299)] + [([2, 3], [8], 0.9)]
    baskets = [(i, sorted({i % 2, i % 7, i % 50, 52, 102})) for i in range(200)]
    frame = spark.createDataFrame(baskets, "doc_id long, product_codes array<long>")
    stored = spark.createDataFrame(rules, "antecedent array<long>, consequent array<long>, confidence double")
    sent = recommend_ranked(frame, stored, 4)
    assert "Join" not in sent._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr("basketry.operators.recommend.MAX_ITEMS_SENT", 0)
    joined = recommend_ranked(frame, stored, 4)
    assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, joined.collect())) == sorted(ranked(baskets, rules, 4))
