"""Item statistics and basket operators on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import baskets as B
from basketry.operators import items as I


def awkward(spark):
    rows = [("a", 1, [1, 1, 2]), ("b", 2, [2, 1]), ("c", 3, [1]), ("d", 4, []), ("e", 5, None)]
    return spark.createDataFrame(rows, schemas.BASKET_DOCS)


def test_sizes_explode_and_count(spark):
    docs = awkward(spark)
    sizes = {r.doc_id: r.n_items for r in B.basket_sizes(docs).collect()}
    assert sizes == {"a": 3, "b": 2, "c": 1, "d": 0, "e": None}
    exploded = I.explode_items(docs).collect()
    assert len(exploded) == 8
    assert sum(r.item is None for r in exploded) == 2
    assert I.basket_count(docs).first().n == 5


def test_item_counts_keep_the_null_group(spark):
    counts = {r.item: r.freq for r in I.item_counts(awkward(spark)).collect()}
    assert counts == {1: 4, 2: 2, None: 2}
    support = {r.item: r.support for r in I.item_support(awkward(spark)).collect()}
    assert support[1] == 4 / 5


def test_support_threshold_is_strict_and_count_threshold_inclusive(spark):
    docs = awkward(spark)
    # item 2 has support 2/5 = 0.4 exactly: dropped at 0.4, kept at 0.39
    assert {r.item for r in I.frequent_items(docs, 0.4).collect()} == {1}
    assert {r.item for r in I.frequent_items(docs, 0.39).collect()} == {1, 2}
    assert {r.item for r in I.frequent_items_by_count(docs, 2).collect()} == {1, 2}
    summary = I.frequent_item_summary(docs, 0.9).first()
    assert summary.n_items == 0 and summary.min_freq is None


def test_ranks_break_ties_by_item(spark):
    docs = spark.createDataFrame([("a", 1, [3, 2, 1]), ("b", 2, [3, 1, 4])], schemas.BASKET_DOCS)
    ranked = [(r.item, r.rank) for r in I.header_table(docs, 0.0).orderBy("rank").collect()]
    assert ranked == [(1, 0), (3, 1), (2, 2), (4, 3)]
    top = [(r.rank, r.item) for r in I.top_items(docs, 2).orderBy("rank").collect()]
    assert top == [(1, 1), (2, 3)]
    labels = {r.item: r.label for r in I.item_freq_labels(docs).collect()}
    assert labels[1] == '("1",2)'


def test_order_baskets_by_header(spark):
    # Items 31 and 8 are equally frequent; 400 is in no header; repeats, nulls and copied documents occur.
    header = spark.createDataFrame([(31, 6, 1), (8, 6, 0), (77, 2, 2)], "item long, freq long, rank int")
    baskets = [[77, None, 31, 77, 400], [31, 8], [31, 8], [400, 77, 77], [], None]
    docs = spark.createDataFrame([(f"d{k}", k // 2, codes) for k, codes in enumerate(baskets)], schemas.BASKET_DOCS)
    ordered = {r.doc_id: r.ordered_items for r in B.order_baskets(docs, header).collect()}
    assert ordered == {"d0": [31, 77], "d1": [8, 31], "d2": [8, 31]}
    kept = sorted((r.doc_id, r.item) for r in B.keep_frequent_items(docs, header).collect())
    assert kept == [("d0", 31), ("d0", 77), ("d0", 77), ("d1", 8), ("d1", 31), ("d2", 8), ("d2", 31), ("d3", 77), ("d3", 77)]


def sales_lines(spark):
    rows = [(2, 1, 30, "Tea", "Leaf"), (1, 1, 20, "Milk, whole", "Dairy"), (1, 2, 10, "Bread", "Mill"),
            (1, 3, 20, "Milk, whole", "Dairy")]
    return spark.createDataFrame(rows, schemas.STORE_LINES)


def test_build_baskets_sets_and_lists(spark):
    lines = sales_lines(spark)
    sets = {r.transaction_id: r.product_codes for r in B.build_baskets(lines).collect()}
    assert sets == {1: [10, 20], 2: [30]}
    lists = {r.transaction_id: r.product_codes for r in B.build_basket_lists(lines).collect()}
    assert lists == {1: [20, 10, 20], 2: [30]}
    assert [r.transaction_id for r in B.transaction_ids(lines).collect()] == [1, 2]


def test_upsert_appends_and_starts_baskets(spark):
    docs = spark.createDataFrame([("d1", 1, [10, 20]), ("d2", 2, [30]), ("d0", 2, [99])], schemas.BASKET_DOCS)
    late = spark.createDataFrame(
        [(1, 4, 10, "2024-03-04 00:00:01"), (3, 1, 40, "2024-03-04 00:00:02"), (3, 1, 40, "2024-03-04 00:00:02"),
         (3, 2, None, "2024-03-04 00:00:03")],
        "transaction_id long, line_no int, product_code long, arrived_at string",
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    merged = {r.transaction_id: r.product_codes for r in B.upsert_lines(docs, late).collect()}
    # transaction 2's first document is d0; the copy of the late line counts once
    assert merged == {1: [10, 20, 10], 2: [99], 3: [40]}


def test_find_and_sample(spark):
    docs = spark.createDataFrame([("d1", 1, [10]), ("d2", 2, [30]), ("d3", 2, [31])], schemas.BASKET_DOCS)
    ids = spark.createDataFrame([(2,), (9,)], "transaction_id long")
    found = [(r.transaction_id, r.doc_id) for r in B.find_transactions(docs, ids).collect()]
    assert found == [(2, "d2")]
    first = [r.doc_id for r in B.sample_baskets(docs, 2, seed=42).collect()]
    again = [r.doc_id for r in B.sample_baskets(docs, 2, seed=42).collect()]
    assert first == again and len(first) == 2


@pytest.mark.parametrize("value", ["escape!", 7, 0.5, None])
def test_with_constant(spark, value):
    rows = [(1, None), (1, None), (None, [2, None])]
    made = B.with_constant(spark.createDataFrame(rows, "transaction_id long, product_codes array<long>"), "life_goal", value)
    assert made.columns == ["transaction_id", "product_codes", "life_goal"]
    assert sorted(map(tuple, made.collect()), key=str) == sorted(((*r, value) for r in rows), key=str)
