"""Jobs that share one basket store or rule store."""

from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators.rule_maintenance import dedup_rules
from basketry.sources import basket_store, rule_store


def test_loaded_baskets_take_late_lines(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (2, 1, 30), (3, 1, None)], "transaction_id long, line_no int, product_code long")
    store = str(tmp_path / "store")
    basket_store.append_baskets(B.build_baskets(lines), store)
    docs = basket_store.read_basket_store(spark, store)
    ids = [r.doc_id for r in docs.collect()]
    assert len(set(ids)) == 3 and all(len(i) == 24 for i in ids)
    late = spark.createDataFrame([(1, 1, 99), (7, 1, 5)], "transaction_id long, line_no int, product_code long")
    late = late.withColumn("arrived_at", F.lit("2024-03-04").cast("timestamp"))
    got = {r.transaction_id: sorted(r.product_codes) for r in B.upsert_lines(docs, late).collect()}
    assert got == {1: [10, 20, 99], 2: [30], 3: [], 7: [5]}


def test_rules_appended_twice_keep_their_scores(spark, tmp_path):
    rules = spark.createDataFrame([([1], [2], 0.5, 1.5, 0.1)], "antecedent array<long>, consequent array<long>, confidence double, lift double, support double")
    for _ in range(2):
        rule_store.append_rules(rules, str(tmp_path / "rules"))
    rows = dedup_rules(rule_store.read_rule_store(spark, str(tmp_path / "rules"))).collect()
    assert [(r.confidence, r.lift, r.support) for r in rows] == [(0.5, 1.5, 0.1)]
