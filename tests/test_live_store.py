"""Stores that survive stops: corrected receipts, repeatable loads and published versions."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from basketry.plans import live_store
from basketry.session import scratch_path
from basketry.sources import basket_store, tables
from basketry.sources.commits import committed
from basketry.streaming.receipts import read_dead_letters, read_receipt_store, start_receipt_store
from basketry.streaming.source import read_message_stream
from tests.helpers import data_dir

MESSAGE = "kafka_partition int, msg_offset long, msg_key string, value string, ts timestamp"
BAD = ["[1", "", "[]", "[null]", "7", '[{"TransactionID":null,"ProductCode":[1]}]', '[{"TransactionID":1}]', '[{"TransactionID":1,"ProductCode":[1]}] x']


def receipts() -> list:
    """Made-up versions of receipts: late, out of order, with equal times, offsets and repeated rows."""
    rng = random.Random(4)
    rows = []
    for k in range(600):
        codes = [rng.choice([3, 1, 2, 9, None]) for _ in range(rng.randint(0, 4))]
        value = {"TransactionID": rng.randint(1, 60), "ProductCode": codes}
        rows.append((rng.randint(0, 3), k // 4, None, json.dumps(value if k % 7 == 0 else [value, 5][: 1 + k % 2]), rng.randint(0, 40)))
    return rows + [(9, k, None, bad, 99) for k, bad in enumerate(BAD)] + rows[:50]


def newest(rows) -> dict:
    best = {}
    for partition, offset, _, value, ts in rows:
        if value not in BAD:
            first = json.loads(value)
            first = first if isinstance(first, dict) else first[0]
            entry = ((ts, partition, offset, value), sorted({c for c in first["ProductCode"] if c is not None}))
            best[first["TransactionID"]] = max(best.get(first["TransactionID"], entry), entry)
    return {t: (codes, order[0], order[1], order[2]) for t, (order, codes) in best.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_receipts_end_alike_in_any_order_and_after_stops(spark, seed):
    rows, root = receipts(), scratch_path(spark, "receipt-test")
    random.Random(seed).shuffle(rows)
    for k in range(20):  # a batch each, so that parts are merged on the way; the stream stops after every five
        part = spark.createDataFrame([(*r[:4], None) for r in rows[k::20]], MESSAGE).drop("ts")
        times = spark.createDataFrame([(r[0], r[1], r[3], r[4]) for r in set(rows[k::20])], "kafka_partition int, msg_offset long, value string, s long")
        part = part.dropDuplicates().join(times, ["kafka_partition", "msg_offset", "value"])
        part.select("kafka_partition", "msg_offset", "msg_key", "value", F.timestamp_seconds("s").alias("ts")).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        if k % 5 == 4:
            messages = read_message_stream(spark, f"{root}/topic", max_files_per_trigger=1)
            start_receipt_store(messages, f"{root}/store", f"{root}/dead", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    got = read_receipt_store(spark, f"{root}/store").withColumn("ts", F.unix_seconds("ts")).collect()
    assert {r.transaction_id: (r.product_codes, r.ts, r.kafka_partition, r.msg_offset) for r in got} == newest(rows)
    assert len(got) == len(newest(rows)) and len(committed(spark, f"{root}/store")) == 5
    assert sorted(r.value for r in read_dead_letters(spark, f"{root}/dead").collect()) == sorted(BAD)


def test_receipts_of_the_topic_equal_plain_python(spark):
    rows = [(r.kafka_partition, r.msg_offset, None, r.value, r.ts) for r in tables.receipt_topic(spark, data_dir("odd")).collect()]
    best = {}
    for partition, offset, _, value, ts in rows:
        try:
            found = json.loads(value)
        except ValueError:
            continue
        found = found[0] if isinstance(found, list) and found else found
        if isinstance(found, dict) and found.get("TransactionID") is not None and found.get("ProductCode") is not None:
            entry = ((ts, partition, offset, value), sorted({c for c in found["ProductCode"] if c is not None}))
            best[found["TransactionID"]] = max(best.get(found["TransactionID"], entry), entry)
    got = live_store.stream_receipt_corrections(spark, data_dir("odd")).collect()
    assert {tuple(map(str, r)) for r in got} == {tuple(map(str, (t, codes, *order[:3]))) for t, (order, codes) in best.items()}
    assert len(got) == len(best) > 100


class Stopped(Exception):
    pass


def test_a_stopped_load_ends_like_an_unbroken_one(spark):
    lines, root = tables.store_lines(spark, data_dir("sf0.001")), scratch_path(spark, "load-test")
    seen = []

    def stop(rows):
        seen.append(rows.count())
        if len(seen) == 3:
            raise Stopped

    small = {"per_batch": 20, "batches_per_step": 3}
    with pytest.raises(Stopped):
        basket_store.load_sales_lines(lines, f"{root}/a", before_commit=stop, **small)
    part = basket_store.read_loaded_baskets(spark, f"{root}/a")
    assert part.count() == sum(seen[:2]) and max(seen) <= 60
    assert part.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 20
    assert basket_store.load_sales_lines(lines.repartition(7), f"{root}/a", **small) > 0
    assert basket_store.load_sales_lines(lines, f"{root}/a", **small) == 0
    basket_store.load_sales_lines(lines, f"{root}/b")
    a, b = (basket_store.read_loaded_baskets(spark, f"{root}/{x}") for x in "ab")
    assert a.count() == b.count() == a.select("doc_id").distinct().count() == lines.select("transaction_id").distinct().count()
    assert a.drop("doc_id").exceptAll(b.drop("doc_id")).isEmpty() and a.where("doc_id is null").isEmpty()


def test_a_stopped_refresh_leaves_the_old_version(spark, monkeypatch):
    root = scratch_path(spark, "refresh-test")
    docs = spark.createDataFrame([("a", 1, [1, 2]), ("b", 1, [2, 3]), ("c", 2, None), ("d", 4, [1, 2, 3])], "doc_id string, transaction_id long, product_codes array<long>")
    lines = spark.createDataFrame([(2, 1), (2, 1), (3, None), (5, 1)], "transaction_id long, product_code long")
    baskets = live_store.refreshed_baskets(docs, lines)
    assert {r.transaction_id: r.product_codes for r in baskets.collect()} == {1: [1, 2, 3], 2: [1], 3: [], 4: [1, 2, 3], 5: [1]}
    assert live_store.refresh_store(baskets, root, "1", 0.4)
    first = {r.transaction_id: r.prediction for r in live_store.read_newest(spark, root, "suggestions").collect()}
    assert first == {1: [], 2: [2, 3], 3: [], 4: [], 5: [2, 3]}

    def stop(*_, **__):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(live_store, "recommend", stop)
        with pytest.raises(Stopped):
            live_store.refresh_store(baskets.where("transaction_id < 3"), root, "2", 0.4)
    assert live_store.read_newest(spark, root, "baskets").count() == 5
    rules = live_store.read_rule_history(spark, root).count()
    assert live_store.refresh_store(baskets, root, "2", 0.4) and not live_store.refresh_store(baskets, root, "2", 0.4)
    assert {r.transaction_id: r.prediction for r in live_store.read_newest(spark, root, "suggestions").collect()} == first
    history = live_store.read_rule_history(spark, root)
    assert history.count() == 2 * rules == history.select("doc_id").distinct().count()
