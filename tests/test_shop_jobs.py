"""Empty shelves, replacements, next orders and missions against plain recounts."""

import itertools
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.operators.missions import shopping_missions
from basketry.operators.next_orders import next_order_rules
from basketry.operators.pairs import pair_lift_table
from basketry.operators.stock import stock_outs, substitutes
from basketry.operators.succession import numbered, with_next
from basketry.plans import shop
from basketry.sources import tables
from tests.helpers import data_dir


def test_places_and_successors_with_one_very_common_group(spark):
    rows = [(1 if k % 3 else k % 5, k * 7 % 1000) for k in range(1000)]
    frame = spark.createDataFrame(rows, "g int, v int").repartition(5)
    assert sorted((r.position, r.g, r.v) for r in numbered(frame, ["g", "v"]).collect()) == [(i, *r) for i, r in enumerate(sorted(rows))]
    got = {(r.g, r.v): r.next and r.next.v for r in with_next(frame, "g", ["v"], ["v"]).collect()}
    ordered = sorted(rows)
    assert got == {a: b[1] if b and b[0] == a[0] else None for a, b in zip(ordered, [*ordered[1:], None])}


def test_itemsets_hold_one_brand_of_the_next_order_at_most(spark, monkeypatch):
    from basketry.operators import itemsets

    rows = [(["0a", "0b", "1a", "1b"],)] * 30 + [(["0a", "1b"],)] * 5
    sets = spark.createDataFrame(rows, "items array<string>")
    want = {("0a",): 35, ("0b",): 30, ("1a",): 30, ("1b",): 35, ("0a", "0b"): 30, ("0a", "1a"): 30, ("0a", "1b"): 35,
            ("0b", "1a"): 30, ("0b", "1b"): 30, ("0a", "0b", "1a"): 30, ("0a", "0b", "1b"): 30}
    for most in (itemsets.TREE_NODES, 10):  # with prefix trees, and counted
        monkeypatch.setattr(itemsets, "TREE_NODES", most)
        found = itemsets.fpgrowth_itemsets(sets, 0.5, single=lambda item: item.startswith("1")).collect()
        assert {tuple(r.items): r.freq for r in found} == want and len(found) == len(want)


def plain_stock_outs(receipts, least):
    """``receipts``: (time, transaction, codes), in order."""
    held = defaultdict(list)
    for place, (_, _, codes) in enumerate(receipts):
        for code in codes:
            held[code].append(place)
    out = set()
    for code, places in held.items():
        for a, b in zip(places, [*places[1:], len(receipts)]):
            expected = len(places) * (b - a - 1) / len(receipts)
            if expected >= least:
                out.add((code, receipts[a][1], receipts[a][0], receipts[b][0] if b < len(receipts) else None, b - a - 1, expected))
    return out


def test_stock_outs_equal_a_recount(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 90), t, [c for c in range(6) if rng.random() < (0.9, 0.5, 0.2, 0.1, 0.05, 0.02)[c] and not (c == 1 and 100 < t < 140)]) for t in range(400)]
    got = stock_outs(spark.createDataFrame(rows, "issued int, transaction_id long, product_codes array<long>"), 2.0).collect()
    want = plain_stock_outs(sorted(rows), 2.0)
    assert set(map(tuple, got)) == want and len(got) == len(want) > 5
    assert stock_outs(spark.createDataFrame([], "issued int, transaction_id long, product_codes array<long>")).collect() == []


def test_stock_out_report_reads_the_newest_receipts(spark):
    best, first = {}, {}
    for r in tables.receipt_topic(spark, data_dir("odd")).collect():
        try:
            found = json.loads(r.value)
        except ValueError:
            continue
        found = found[0] if isinstance(found, list) and found else found
        if isinstance(found, dict) and found.get("TransactionID") is not None and found.get("ProductCode") is not None:
            t = found["TransactionID"]
            entry = ((r.ts, r.kafka_partition, r.msg_offset, r.value), {c for c in found["ProductCode"] if c is not None})
            best[t], first[t] = max(best.get(t, entry), entry, key=lambda e: e[0]), min(first.get(t, r.ts), r.ts)
    want = plain_stock_outs(sorted((first[t], t, codes) for t, (_, codes) in best.items()), 5)
    got = shop.stock_out_report(spark, data_dir("odd")).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0


def test_substitutes_equal_brute_force(spark):
    rng = random.Random(8)
    kinds = [[1, 2, 10], [1, 3, 10], [2, 11, 12], [3, 11, 12], [4, 10, 11], [5, 12, 13], [4, 13]]
    lists = [[*rng.choice(kinds), *rng.sample(range(1, 15), 2), None] for _ in range(500)] + [None, []]
    docs = spark.createDataFrame([(str(i), x) for i, x in enumerate(lists)], "doc_id string, product_codes array<long>")
    catalog = spark.createDataFrame([(c, f"p{c}") for c in range(1, 9)], "product_code long, product_name string")
    sets = [set(x) - {None} for x in lists if x is not None]
    single, pair = Counter(c for s in sets for c in s), Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    profile = defaultdict(dict)
    for (a, b), n in pair.items():
        if n >= 10 and n * len(sets) > single[a] * single[b]:
            profile[a][b] = profile[b][a] = math.log(n * len(sets) / (single[a] * single[b]))
    want = {}
    for a in profile:
        scored = []
        for b in profile:
            shared = profile[a].keys() & profile[b].keys()
            if a != b and b not in profile[a] and len(shared) >= 2:
                lengths = [math.sqrt(sum(w * w for w in profile[x].values())) for x in (a, b)]
                scored.append((-round(sum(profile[a][c] * profile[b][c] for c in shared) / math.prod(lengths), 8), b, len(shared)))
        want |= {(a, i + 1): (b, f"p{b}" if b < 9 else None, -s, n) for i, (s, b, n) in enumerate(sorted(scored)[:5])}
    got = substitutes(pair_lift_table(docs, 10), F.lit(len(sets)), catalog).collect()
    assert {(r.item, r["rank"]): (r.replacement, r.replacement_name, round(r.similarity, 8), r.n_shared) for r in got} == want
    assert len(got) == len(want) > 10


def test_next_order_rules_equal_brute_force(spark):
    rng = random.Random(5)
    orders = [(i, rng.choice([1, 1, 1, *range(2, 30)]), rng.randint(0, 9), rng.sample("abcde", rng.randint(1, 3))) for i in range(300)]
    ordered = sorted(orders, key=lambda o: (o[1], o[2], o[0]))
    cases = [(set(a[3]), set(b[3])) for a, b in itertools.pairwise(ordered) if a[1] == b[1]]
    want = {}
    for size in (1, 2, 3):
        for left in itertools.combinations("abcde", size):
            after = [b for a, b in cases if a >= set(left)]
            for c in "abcde":
                both = sum(c in b for b in after)
                if both >= math.ceil(0.02 * len(cases)) and both / len(after) >= 0.3:
                    want[left, c] = (len(after), both, round(both / len(after) / (sum(c in b for _, b in cases) / len(cases)), 9))
    frame = spark.createDataFrame(orders, "order_id long, customer long, ordered int, brands array<string>")
    got = next_order_rules(frame, 0.02, 0.3).collect()
    assert {(tuple(r.antecedent), *r.consequent): (r.n_antecedent, r.n_both, round(r.lift, 9)) for r in got} == want
    assert len(got) == len(want) > 20


def test_missions_keep_their_promises(spark):
    found = shop.shopping_missions(spark, data_dir("odd"))
    rows, docs = found.collect(), tables.basket_docs(spark, data_dir("odd"))
    assert len(rows) == docs.count()
    sizes = Counter(r.segment for r in rows if r.segment)
    assert list(sizes) and sorted(sizes) == list(range(1, 9)) and [n for _, n in sorted(sizes.items())] == sorted(sizes.values(), reverse=True)


@pytest.mark.parametrize("k", [2, 8])
def test_distances_are_from_the_mean_profile(spark, k):
    lists = [[1, 2], [1, 2], [2, 3], [4], [4, 5], [9], None, [None], [5, 5, 4], [1, 2, 3]] * 3
    brands = {1: "a", 2: "a", 3: "b", 4: "c", 5: "d"}
    docs = spark.createDataFrame([(str(i), i, x) for i, x in enumerate(lists)], "doc_id string, transaction_id long, product_codes array<long>")
    catalog = spark.createDataFrame([*brands.items(), (9, None)], "product_code long, brand string")
    rows = {int(r.doc_id): r for r in shopping_missions(docs, catalog, k)[0].collect()}
    profiles = {}
    for i, codes in enumerate(lists):
        n = Counter(brands[c] for c in set(codes or []) if c in brands)
        if n:
            profiles[i] = [n[b] / math.sqrt(sum(x * x for x in n.values())) for b in "abcd"]
        else:
            assert rows[i].segment is None and rows[i].distance is None
    centres = {}
    for s in {rows[i].segment for i in profiles}:
        own = [p for i, p in profiles.items() if rows[i].segment == s]
        centres[s] = [sum(x) / len(own) for x in zip(*own)]
    assert len(centres) == min(k, len({tuple(p) for p in profiles.values()}))
    for i, p in profiles.items():
        assert rows[i].distance == pytest.approx(math.dist(p, centres[rows[i].segment]), abs=1e-6)
        assert rows[i].distance <= 1.01 * min(math.dist(p, c) for c in centres.values()) + 1e-6
