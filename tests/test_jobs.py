"""Cross-checks of the jobs that have no SQL statement, on the sf0.01 tables."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.operators.itemsets import fpgrowth_itemsets, levelwise_itemsets, mining_baskets
from basketry.plans import catalog, library, streams, tree_job
from basketry.sources import tables
from tests.helpers import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SF)


def itemset_dict(df):
    return {tuple(r.items): r.freq for r in df.collect()}


def rules_from_itemsets(itemsets, n, min_conf):
    out = {}
    for x, fx in itemsets.items():
        if len(x) < 2:
            continue
        for c in x:
            a = tuple(i for i in x if i != c)
            conf = fx / itemsets[a]
            if conf >= min_conf:
                out[(a, (c,))] = (conf, conf / (itemsets[(c,)] / n), fx / n)
    return out


def apriori(baskets, min_count):
    """Exact frequent itemsets by candidate generation and counting (small inputs)."""
    counts = Counter(i for b in baskets for i in b)
    level = {(i,): c for i, c in counts.items() if c >= min_count}
    found = dict(level)
    while level:
        keys = sorted(level)
        candidates = {a + (b[-1],) for a in keys for b in keys if a[:-1] == b[:-1] and a[-1] < b[-1]}
        candidates = {c for c in candidates if all(s in level for s in combinations(c, len(c) - 1))}
        level = {}
        for c in candidates:
            n = sum(1 for b in baskets if b.issuperset(c))
            if n >= min_count:
                level[c] = n
        found.update(level)
    return found


def close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))


def test_library_itemsets_equal_levelwise_miner(spark, folder):
    lib = itemset_dict(library.library_frequent_itemsets(spark, folder, min_support=0.005))
    sets = mining_baskets(tables.basket_docs(spark, folder), keep=("doc_id",)).withColumnRenamed("doc_id", "basket_id")
    n = sets.count()
    min_count = math.ceil(0.005 * n)
    assert lib == itemset_dict(levelwise_itemsets(sets, min_count))
    assert all(v >= min_count for v in lib.values())
    for x in lib:
        for k in range(1, len(x)):
            assert all(s in lib for s in combinations(x, k))


def test_library_rules_preview_and_split_rules(spark, folder):
    lib = itemset_dict(library.library_frequent_itemsets(spark, folder, min_support=0.005))
    n = mining_baskets(tables.basket_docs(spark, folder)).count()
    expected = rules_from_itemsets(lib, n, 0.05)
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support)
           for r in library.library_association_rules(spark, folder, min_support=0.005).collect()}
    assert got.keys() == expected.keys()
    assert all(close(got[k], expected[k]) for k in got)
    preview = library.preview_rules(spark, folder, min_support=0.005).orderBy("rank").collect()
    order = sorted(expected, key=lambda k: (-expected[k][0], k[0], k[1]))[:100]
    assert [(tuple(r.antecedent), tuple(r.consequent)) for r in preview] == order
    split = library.all_split_rules(spark, folder, min_support=0.005, min_confidence=0.05)
    single = {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support)
              for r in split.where(F.size("consequent") == 1).collect()}
    assert single.keys() == got.keys() and all(close(single[k], got[k]) for k in got)


def test_library_predictions(spark, folder):
    lib = itemset_dict(library.library_frequent_itemsets(spark, folder, min_support=0.005))
    n = mining_baskets(tables.basket_docs(spark, folder)).count()
    rules = rules_from_itemsets(lib, n, 0.05)
    by_ante = {}
    for (a, c) in rules:
        by_ante.setdefault(a, set()).update(c)
    docs = {r.doc_id: r.product_codes for r in tables.basket_docs(spark, folder).collect()}
    got = {r.doc_id: r.prediction for r in library.library_basket_predictions(spark, folder, min_support=0.005).collect()}
    assert got.keys() == docs.keys()
    for doc_id, codes in docs.items():
        have = {c for c in (codes or []) if c is not None}
        want = set()
        for a, cons in by_ante.items():
            if set(a) <= have:
                want |= cons
        assert got[doc_id] == sorted(want - have), doc_id


def test_tree_itemsets_and_rules(spark, folder):
    docs = tables.basket_docs(spark, folder)
    from basketry.operators import baskets as B
    from basketry.operators import items as I

    header = I.header_table(docs, 0.0007)
    cutoff = header.agg(F.min("freq")).first()[0]
    ordered = B.order_baskets(docs, header).select(F.array_sort("ordered_items").alias("items"))
    n_ordered = ordered.count()
    expected = {k: v for k, v in itemset_dict(fpgrowth_itemsets(ordered, (cutoff - 0.5) / n_ordered)).items() if len(k) >= 2}
    expected.update({(r.item,): r.freq for r in header.collect()})
    got = itemset_dict(tree_job.tree_itemsets_job(spark, folder))
    assert got == expected
    rules = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in tree_job.tree_rules_job(spark, folder).collect()}
    want = {}
    for x, fx in got.items():
        for k in range(1, len(x)):
            for a in combinations(x, k):
                conf = fx / got[a]
                if conf >= 0.1:
                    want[(a, tuple(i for i in x if i not in a))] = conf
    assert rules.keys() == want.keys() and all(math.isclose(rules[k], want[k]) for k in want)


def test_rule_store_upsert_is_idempotent(spark, folder):
    from basketry.operators.rule_maintenance import upsert_rules

    merged = library.rule_store_upsert(spark, folder, min_support=0.005)
    stored = library.rule_store_dedup(spark, folder)
    fresh = library.library_association_rules(spark, folder, min_support=0.005)
    keys = lambda df: {(tuple(r.antecedent), tuple(r.consequent)) for r in df.collect()}
    assert keys(merged) == keys(stored) | keys(fresh)
    assert keys(merged.where("from_run")) == keys(fresh)
    again = upsert_rules(merged.drop("from_run"), fresh)
    row = lambda r: (tuple(r.antecedent), tuple(r.consequent), r.confidence, r.lift, r.support)
    assert {row(r) for r in again.collect()} == {row(r) for r in merged.collect()}


def test_brand_itemsets_and_rules(spark, folder):
    lines = tables.store_lines(spark, folder)
    sets = lines.groupBy("transaction_id").agg(F.array_sort(F.collect_set("brand")).alias("items"))
    n = sets.count()
    sets = sets.withColumn("basket_id", F.col("transaction_id"))
    expected = itemset_dict(levelwise_itemsets(sets, math.ceil(0.002 * n)))
    assert itemset_dict(library.brand_frequent_itemsets(spark, folder)) == expected
    want = rules_from_itemsets(expected, n, 0.15)
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support)
           for r in library.brand_association_rules(spark, folder).collect()}
    assert got.keys() == want.keys() and all(close(got[k], want[k]) for k in want)


def test_sampled_itemsets_find_the_strong_sets(spark, folder):
    sampled = library.sampled_frequent_itemsets(spark, folder)
    sets = mining_baskets(tables.basket_docs(spark, folder))
    n = sets.count()
    strong = itemset_dict(fpgrowth_itemsets(sets, 0.03))
    found = {tuple(r.items): r.est_support for r in sampled.collect()}
    assert set(strong) <= set(found)
    assert all(abs(found[k] - strong[k] / n) < 0.02 for k in strong)


def test_holdout_hit_rate(spark, folder):
    row = library.rule_holdout_hit_rate(spark, folder).first()
    sets = mining_baskets(tables.basket_docs(spark, folder), keep=("transaction_id",))
    train = sets.where(F.col("transaction_id") % 2 == 0)
    n = train.count()
    itemsets = itemset_dict(fpgrowth_itemsets(train.select("items"), 0.01))
    rules = rules_from_itemsets(itemsets, n, 0.05)
    held = [r.items for r in sets.where((F.col("transaction_id") % 2 == 1) & (F.size("items") >= 2)).collect()]
    cases = hits = 0
    for items in held:
        for x in items:
            rest = set(items) - {x}
            suggested = {c[0] for (a, c) in rules if set(a) <= rest} - rest
            cases += 1
            hits += x in suggested
    assert (row.n_cases, row.n_hits, row.n_rules) == (cases, hits, len(rules))
    assert math.isclose(row.hit_rate, hits / cases)


def test_window_rules_match_per_window_mining(spark, folder):
    got = {(r.window_start, tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support)
           for r in streams.stream_window_rules(spark, folder).collect()}
    decoded = streams.read_basket_stream(spark, folder).select(
        F.window("ts", "1 hour").start.alias("w"), "product_codes"
    ).collect()
    by_window = {}
    for r in decoded:
        by_window.setdefault(r.w, []).append(sorted({c for c in r.product_codes if c is not None}))
    want = {}
    for w, baskets in by_window.items():
        n = len(baskets)
        m = max(5, math.ceil(0.01 * n))
        freq = apriori([set(b) for b in baskets], m)
        for (a, c), v in rules_from_itemsets(freq, n, 0.5).items():
            want[(w, a, c)] = v
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_stream_library_predictions_match_batch(spark, folder):
    from basketry.operators.recommend import recommend
    from basketry.operators.messages import basket_rows
    from basketry.plans.library import library_rules

    streamed = {r.msg_offset: r.prediction for r in streams.stream_library_predictions(spark, folder, min_support=0.005).collect()}
    sets = mining_baskets(tables.basket_docs(spark, folder))
    rules = library_rules(sets, 0.005)
    baskets = basket_rows(tables.messages(spark, folder), keep=("msg_offset",))
    batch = {r.msg_offset: r.prediction for r in recommend(baskets, rules, key_cols=("msg_offset",)).collect()}
    assert streamed == batch


def test_heavy_hitters_bounds(spark, folder):
    got = {r.product_code: r.est_count for r in catalog.approx_top_items(spark, folder).collect()}
    lines = tables.store_lines(spark, folder).where("product_code is not null")
    m = lines.count()
    true = {r.product_code: r["count"] for r in lines.groupBy("product_code").count().collect()}
    for code, c in true.items():
        if c > 0.005 * m:
            assert code in got
        if c < (0.005 - 0.0005) * m:
            assert code not in got
    assert all(abs(got[k] - true[k]) <= 0.0005 * m for k in got)


def test_basket_size_quantiles_bounds(spark, folder):
    got = {r.q: r.size for r in library.approx_basket_size_quantiles(spark, folder).collect()}
    sizes = sorted(len({c for c in r.product_codes if c is not None})
                   for r in tables.basket_docs(spark, folder).where("product_codes is not null").collect())
    n = len(sizes)
    for q, s in got.items():
        lo = min(max(math.floor((q - 0.001) * n), 1), n)
        hi = min(max(math.ceil((q + 0.001) * n), 1), n)
        assert sizes[lo - 1] <= s <= sizes[hi - 1]


def test_distinct_items_per_window_bounds(spark, folder):
    got = {r.window_start: (r.approx_items, r.n_baskets) for r in streams.approx_distinct_items_per_window(spark, folder).collect()}
    decoded = streams.read_basket_stream(spark, folder).select(F.window("ts", "1 hour").start.alias("w"), "product_codes").collect()
    exact, baskets = {}, Counter()
    for r in decoded:
        baskets[r.w] += 1
        exact.setdefault(r.w, set()).update(c for c in r.product_codes if c is not None)
    exact = {w: len(s) for w, s in exact.items() if s}
    assert got.keys() == exact.keys()
    within5 = sum(abs(got[w][0] - exact[w]) <= 0.05 * exact[w] for w in exact)
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[w][0] - exact[w]) <= 0.15 * exact[w] for w in exact)
    assert all(got[w][1] == baskets[w] for w in exact)


def test_rule_confidence_drift(spark, folder):
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.stored_confidence, r.fresh_confidence, r.status)
           for r in library.rule_confidence_drift(spark, folder, min_support=0.005).collect()}
    stored = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in library.rule_store_dedup(spark, folder).collect()}
    fresh = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence
             for r in library.library_association_rules(spark, folder, min_support=0.005).collect()}
    assert got.keys() == stored.keys() | fresh.keys()
    for k, (s, f, status) in got.items():
        assert s == stored.get(k) and (f is None) == (k not in fresh)
        assert status == ("kept" if k in stored and k in fresh else "new" if k in fresh else "dropped")


def test_quarantine_outputs_complete_the_input(spark, folder):
    import tempfile as tf

    from basketry.plans import store

    q = tf.mkdtemp(prefix="quarantine-") + "/lines"
    valid = store.read_sales_lines(spark, folder, quarantine_path=q)
    lines = tables.store_lines(spark, folder)
    assert valid.count() + spark.read.parquet(q).count() == lines.count()
    assert spark.read.parquet(q).where("product_code is not null").count() == 0

    q = tf.mkdtemp(prefix="quarantine-") + "/docs"
    good = store.read_basket_store(spark, folder, quarantine_path=q)
    assert good.count() + spark.read.parquet(q).count() == tables.basket_docs(spark, folder).count()

    q = tf.mkdtemp(prefix="quarantine-") + "/unknown"
    unknown = catalog.unknown_product_lines(spark, folder, quarantine_path=q)
    known = {r.product_code for r in tables.products(spark, folder).select("product_code").distinct().collect()}
    assert unknown.count() > 0 and all(r.product_code not in known for r in unknown.collect())


def test_tree_expansion_equals_tree_itemsets(spark):
    small = data_dir("sf0.001")
    mined = itemset_dict(tree_job.mine_itemsets_from_tree(spark, small, max_len=4))
    whole = itemset_dict(tree_job.tree_itemsets_job(spark, small))
    assert mined == {k: v for k, v in whole.items() if 2 <= len(k) <= 4}
