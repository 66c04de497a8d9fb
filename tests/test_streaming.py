"""Windows on timed baskets, and the streaming jobs against their batch equivalents."""

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators.messages import basket_rows, encode_messages
from basketry.streaming import jobs as J
from basketry.streaming.source import read_message_stream
from basketry.streaming.windows import interval_counts, sliding_from_panes, sliding_item_counts, top_k_per_window

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def timed(spark):
    rows = [(0, [1, 2]), (9, [2, 2]), (10, [3]), (600, [1])]
    return spark.createDataFrame(
        [(i, i, [c for c in codes], T0 + dt.timedelta(seconds=s)) for i, (s, codes) in enumerate(rows)],
        "msg_offset long, transaction_id long, product_codes array<bigint>, ts timestamp",
    )


def secs(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds())


def test_interval_counts(spark):
    got = {(secs(r.window_start), secs(r.window_end)): r.n for r in interval_counts(timed(spark)).collect()}
    assert got == {(0, 10): 2, (10, 20): 1, (600, 610): 1}


def test_sliding_counts_and_top_k(spark):
    counts = sliding_item_counts(timed(spark))
    first = {r.item: r.freq for r in counts.collect() if secs(r.window_start) == 0}
    assert first == {2: 3, 1: 1, 3: 1}
    second = {r.item: r.freq for r in counts.collect() if secs(r.window_start) == 10}
    assert second == {1: 1, 3: 1}
    top = top_k_per_window(counts, 2)
    assert [r.item for r in top.where(F.col("window_start") == T0).orderBy("rank").collect()] == [2, 1]
    late = T0 + dt.timedelta(seconds=10)
    assert [r.item for r in top.where(F.col("window_start") == late).orderBy("rank").collect()] == [1, 3]


def topic_folder(spark, baskets):
    folder = tempfile.mkdtemp(prefix="topic-")
    docs = baskets.withColumn("doc_id", F.col("msg_offset").cast("string"))
    msgs = encode_messages(docs).join(docs.select("doc_id", "msg_offset", "ts"), "doc_id").select(
        "msg_offset", F.lit(0).alias("kafka_partition"), F.lit(None).cast("string").alias("msg_key"), "value", "ts"
    )
    msgs.write.parquet(f"{folder}/topic")
    return folder


def test_stream_equals_batch(spark):
    baskets = timed(spark)
    folder = topic_folder(spark, baskets)
    stream = read_message_stream(spark, f"{folder}/topic")
    q = J.start_pane_counts(stream, f"{folder}/panes", f"{folder}/ckpt", trigger=J.BOUNDED_TRIGGER,
                            top_path=f"{folder}/top", k=2)
    q.awaitTermination()
    streamed = {(secs(r.window_start), r.item, r.freq) for r in J.read_sliding_counts(spark, f"{folder}/panes").collect()}
    batch = {(secs(r.window_start), r.item, r.freq) for r in sliding_item_counts(baskets).collect()}
    assert streamed == batch
    tops = {(secs(r.window_start), r.rank, r.item) for r in J.read_window_tops(spark, f"{folder}/top").collect()}
    expected = {(secs(r.window_start), r.rank, r.item) for r in top_k_per_window(sliding_item_counts(baskets), 2).collect()}
    assert tops == expected


def test_stream_restart_and_late_row(spark):
    baskets = timed(spark)
    folder = topic_folder(spark, baskets.where("msg_offset < 3"))
    stream = lambda: read_message_stream(spark, f"{folder}/topic")
    run = lambda: J.start_pane_counts(stream(), f"{folder}/panes", f"{folder}/ckpt", trigger=J.BOUNDED_TRIGGER,
                                      top_path=f"{folder}/top", k=2).awaitTermination()
    run()
    # a second part arrives, holding a row earlier than rows already seen (within the allowed lateness)
    extra = spark.createDataFrame(
        [(3, 0, None, '[{"TransactionID":7,"ProductCode":[1]}]', T0 + dt.timedelta(seconds=600)),
         (4, 0, None, '[{"TransactionID":8,"ProductCode":[3]}]', T0 + dt.timedelta(seconds=5))],
        schemas.MESSAGES,
    )
    extra.write.mode("append").parquet(f"{folder}/topic")
    run()
    all_msgs = spark.read.parquet(f"{folder}/topic")
    batch = {(secs(r.window_start), r.item, r.freq) for r in sliding_item_counts(basket_rows(all_msgs)).collect()}
    streamed = {(secs(r.window_start), r.item, r.freq) for r in J.read_sliding_counts(spark, f"{folder}/panes").collect()}
    assert streamed == batch
    tops = {(secs(r.window_start), r.rank, r.item) for r in J.read_window_tops(spark, f"{folder}/top").collect()}
    expected = {(secs(r.window_start), r.rank, r.item)
                for r in top_k_per_window(sliding_item_counts(basket_rows(all_msgs)), 2).collect()}
    assert tops == expected


def test_drop_resent_edges(spark):
    from basketry.operators.lateness import drop_resent, late_messages

    at = lambda s: T0 + dt.timedelta(seconds=s)
    # Made-up topic rows: "a" resent after exactly 60 s and after 61 s, "b" with an earlier-offset copy
    # carrying a later ts, "c" resent across a minute boundary.
    rows = [(0, "a", at(0)), (1, "a", at(60)), (2, "a", at(121.5)), (3, "b", at(30)), (4, "b", at(20)),
            (5, "c", at(59.9)), (6, "c", at(60.1)), (7, "d", at(5))]
    msgs = spark.createDataFrame([(o, 0, None, v, t) for o, v, t in rows], schemas.MESSAGES)
    kept = sorted(r.msg_offset for r in drop_resent(msgs).collect())
    assert kept == [0, 2, 3, 4, 5, 7]
    late = {r.msg_offset: r.lateness_seconds for r in late_messages(msgs).collect()}
    expected = {3: 91.5, 4: 101.5, 5: 121.5 - 59.9, 6: 121.5 - 60.1, 7: 116.5}
    assert late.keys() == expected.keys()
    assert all(abs(late[k] - expected[k]) < 1e-6 for k in expected)


def test_stream_dedup_across_batches(spark):
    from basketry.operators.lateness import drop_resent

    at = lambda s: T0 + dt.timedelta(seconds=s)
    a = '[{"TransactionID":1,"ProductCode":[1,2]}]'
    b = '[{"TransactionID":2,"ProductCode":[2]}]'
    first = [(0, 0, None, a, at(0)), (1, 0, None, b, at(5))]
    # made-up resends: a copy of "a" 30 s later arrives in the second part, and "b" again after 90 s
    second = [(2, 0, None, a, at(30)), (3, 0, None, b, at(95)), (4, 0, None, a, at(200))]
    folder = tempfile.mkdtemp(prefix="dedup-")
    spark.createDataFrame(first, schemas.MESSAGES).write.parquet(f"{folder}/topic")
    run = lambda: J.start_dedup_pane_counts(read_message_stream(spark, f"{folder}/topic"), f"{folder}/work",
                                            f"{folder}/ckpt", trigger=J.BOUNDED_TRIGGER).awaitTermination()
    run()
    spark.createDataFrame(second, schemas.MESSAGES).write.mode("append").parquet(f"{folder}/topic")
    run()
    got = {(secs(r.window_start), r.item, r.freq) for r in J.read_dedup_sliding_counts(spark, f"{folder}/work").collect()}
    kept = drop_resent(spark.read.parquet(f"{folder}/topic"))
    assert sorted(r.msg_offset for r in kept.collect()) == [0, 1, 3, 4]
    want = {(secs(r.window_start), r.item, r.freq) for r in sliding_item_counts(basket_rows(kept)).collect()}
    assert got == want


def test_stream_upsert_independent_of_batches(spark):
    import os

    from basketry.operators.baskets import upsert_lines
    from basketry.sources.tables import basket_docs, late_lines
    from basketry.streaming.source import read_table_stream

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, lines = basket_docs(spark, data), late_lines(spark, data)
    folder = tempfile.mkdtemp(prefix="upsert-")
    # three files in reverse arrival order, one micro-batch each
    ranked = lines.withColumn("_part", F.ntile(3).over(Window.orderBy(F.desc("arrived_at"))))
    for part in (1, 2, 3):
        ranked.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(f"{folder}/lines")
    J.snapshot_store(docs, f"{folder}/base")
    stream = read_table_stream(spark, f"{folder}/lines", schemas.LATE_LINES, options={"maxFilesPerTrigger": "1"})
    q = J.start_late_line_upsert(stream, f"{folder}/base", f"{folder}/work", f"{folder}/ckpt", trigger=J.BOUNDED_TRIGGER)
    q.awaitTermination()
    assert q.lastProgress is not None
    got = {r.transaction_id: r.product_codes for r in J.read_upserted_store(spark, f"{folder}/base", f"{folder}/work").collect()}
    want = {r.transaction_id: r.product_codes for r in upsert_lines(docs, lines).collect()}
    assert got == want
    batches = spark.read.parquet(f"{folder}/work/changes").select("batch_id").distinct().count()
    assert batches == 3


def test_windows_are_listed_after_the_last_shuffle(spark):
    # Listed before it, every pane count would be shuffled once for each of its sixty windows.
    rows = [(T0 + dt.timedelta(seconds=s), item, n) for s, item, n in [(0, 1, 2), (10, 1, 1), (3590, 1, 4), (3600, 1, 3), (7190, 2, 1)]]
    counts = sliding_from_panes(spark.createDataFrame(rows, "pane_start timestamp, item bigint, freq long"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode(sequence(") < plan.index("Exchange")
    expected = {}
    for pane, item, n in rows:
        for start in range(secs(pane) - 590, secs(pane) + 10, 10):
            expected[start, item] = expected.get((start, item), 0) + n
    found = counts.collect()
    assert {(secs(r.window_start), r.item): r.freq for r in found} == expected and len(found) == len(expected)
    assert all(secs(r.window_end) - secs(r.window_start) == 600 for r in found)


def test_counts_of_a_stream_are_kept_on_disk(spark):
    folder = tempfile.mkdtemp()
    messages = spark.createDataFrame([(0, 0, None, '[{"TransactionID": 1, "ProductCode": [1, 2]}]', T0)], schemas.MESSAGES)
    messages.write.parquet(f"{folder}/topic")
    query = J.start_hourly_pair_counts(read_message_stream(spark, f"{folder}/topic"), f"{folder}/sink", f"{folder}/checkpoint", trigger=J.BOUNDED_TRIGGER)
    query.awaitTermination()
    assert any("rocksdb" in name for name in query.recentProgress[0]["stateOperators"][0]["customMetrics"])
    assert [(r.item_a, r.item_b, r.freq) for r in J.read_hourly_pair_counts(spark, f"{folder}/sink", 1).collect()] == [(1, 2, 1)]
