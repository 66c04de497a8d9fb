"""Readers, writers and message codecs: round trips through fresh folders."""

import os
import tempfile

from basketry import schemas
from basketry.operators.messages import bad_messages, decode_messages, encode_messages
from basketry.sources import basket_store, rule_store, sales


def test_sales_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sales-csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w") as f:
        f.write('2,30,Tea,Leaf\n1,20,"Milk, whole",Dairy\n1,10,Bread,Mill\n1,20,"Milk, whole",Dairy\n')
    lines = sales.read_sales_csv(spark, path)
    rows = sorted(tuple(r) for r in lines.collect())
    assert rows[0] == (1, 10, "Bread", "Mill") and rows[1] == (1, 20, "Milk, whole", "Dairy")
    out = os.path.join(folder, "again")
    sales.write_sales_csv(lines, out)
    assert sorted(tuple(r) for r in sales.read_sales_csv(spark, out).collect()) == rows
    three = sales.read_sales_csv(spark, path, with_brand=False)
    assert three.where("brand is not null").count() == 0


def test_basket_store_quarantine_and_files(spark):
    docs = spark.createDataFrame(
        [("a", 1, [1, 2]), ("b", 2, None), ("c", 3, [1, None]), ("d", 4, [])], schemas.BASKET_DOCS
    )
    folder = tempfile.mkdtemp(prefix="store-")
    good = basket_store.clean_basket_store(docs, os.path.join(folder, "quarantine"))
    assert sorted(r.doc_id for r in good.collect()) == ["a", "d"]
    bad = spark.read.parquet(os.path.join(folder, "quarantine"))
    assert sorted(r.doc_id for r in bad.collect()) == ["b", "c"]
    basket_store.append_baskets(docs, os.path.join(folder, "store"))
    basket_store.append_baskets(docs, os.path.join(folder, "store"))
    assert basket_store.read_basket_store(spark, os.path.join(folder, "store")).count() == 8


def test_rule_store_append_and_overwrite(spark):
    rules = spark.createDataFrame([([1], [2], 0.5)], "antecedent array<bigint>, consequent array<bigint>, confidence double")
    path = os.path.join(tempfile.mkdtemp(prefix="rules-"), "store")
    rule_store.append_rules(rules, path)
    rule_store.append_rules(rules, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 2 and stored.where("lift is null and support is null").count() == 2
    rule_store.overwrite_rules(rules, path)
    assert spark.read.parquet(path).count() == 1


def test_decode_messages(spark):
    # Made-up message values covering the decoding cases.
    values = [
        '[{"_id":{"$oid":"a"},"TransactionID":1,"ProductCode":[1,2]},{"TransactionID":2,"ProductCode":[3]}]',
        '{"TransactionID":5,"ProductCode":[9]}',
        '[{"TransactionID":6}]',
        "[]",
        "oops",
    ]
    msgs = spark.createDataFrame([(i, 0, None, v, None) for i, v in enumerate(values)], schemas.MESSAGES)
    got = {r.msg_offset: (r.transaction_id, r.product_codes) for r in decode_messages(msgs).collect()}
    assert got == {0: (1, [1, 2]), 1: (5, [9]), 2: (6, None), 3: (None, None), 4: (None, None)}
    reasons = {r.msg_offset: r.reason for r in bad_messages(msgs).collect()}
    assert reasons == {2: "no_items", 3: "empty", 4: "unparsable"}


def test_encode_then_decode_round_trip(spark):
    docs = spark.createDataFrame(
        [("a", 1, [3, None, 3]), ("b", 2, []), ("c", 3, None)], schemas.BASKET_DOCS
    )
    encoded = {r.doc_id: r.value for r in encode_messages(docs).collect()}
    assert encoded == {
        "a": '[{"TransactionID":1,"ProductCode":[3,null,3]}]',
        "b": '[{"TransactionID":2,"ProductCode":[]}]',
        "c": '[{"TransactionID":3}]',
    }
    msgs = spark.createDataFrame([(i, 0, None, encoded[k], None) for i, k in enumerate("abc")], schemas.MESSAGES)
    back = [(r.transaction_id, r.product_codes) for r in decode_messages(msgs).orderBy("msg_offset").collect()]
    assert back == [(1, [3, None, 3]), (2, []), (3, None)]
