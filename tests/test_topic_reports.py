"""Hourly rule checks and missing offsets against plain recounts."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators.lateness import offset_gaps
from basketry.plans import streams
from basketry.session import scratch_path
from basketry.sources import tables
from basketry.streaming.rule_drift import read_rule_drift, save_rules, start_rule_drift
from basketry.streaming.source import read_message_stream
from tests.helpers import compare, data_dir, rows_of_spark, run_sql


@pytest.mark.parametrize("block", [4, 7, 1_000_000])
def test_gaps_at_block_borders_with_copies_and_late_messages(spark, block):
    rng = random.Random(block)
    rows = [(p, o, rng.randint(0, 99)) for p in range(3) for o in rng.sample(range(60), 25)]
    rows += [(p, o, rng.randint(0, 99)) for p, o, _ in rows[::5]] + [(7, 5, 1), (8, 3, 9), (8, 12, 2)]
    latest, want = {}, set()
    for p, o, ts in rows:
        latest[p, o] = max(ts, latest.get((p, o), 0))
    for p in {p for p, _ in latest}:
        seen = sorted(o for q, o in latest if q == p)
        want |= {(p, a + 1, b - 1, b - a - 1, latest[p, a], latest[p, b]) for a, b in zip(seen, seen[1:]) if b > a + 1}
    frame = spark.createDataFrame(rows, "kafka_partition int, msg_offset long, ts int").repartition(3)
    assert sorted(map(tuple, offset_gaps(frame, block).collect())) == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gaps_of_the_topic_equal_sql(spark, scale):
    found = streams.topic_gap_report(spark, data_dir(scale))
    columns, expected = run_sql(data_dir(scale), streams.TOPIC_GAP_REPORT_SQL)
    assert found.columns == columns and compare(rows_of_spark(found), expected) is None and expected


def test_rule_drift_equals_a_recount(spark):
    rng, root = random.Random(3), scratch_path(spark, "drift-test")
    rules = {(tuple(sorted(rng.sample(range(8), rng.randint(1, 3)))), tuple(rng.sample(range(10), rng.randint(1, 2)))): 0.25 for _ in range(40)}
    save_rules(spark.createDataFrame([(list(a), list(b), c) for (a, b), c in rules.items()], "antecedent array<long>, consequent array<long>, confidence double"), f"{root}/rules")
    baskets = [(rng.randint(0, 3 * 3600), [rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, None]) for _ in range(rng.randint(0, 7))]) for _ in range(300)]
    for k in range(18):  # files that arrive out of order, one batch each, and a stop after nine
        made = [(0, k, None, json.dumps([{"TransactionID": 1, "ProductCode": codes}]), ts) for ts, codes in baskets[k::18]]
        frame = spark.createDataFrame([*made, (0, 99, None, "[", 5)], "kafka_partition int, msg_offset long, msg_key string, value string, s long")
        frame.select("kafka_partition", "msg_offset", "msg_key", "value", F.timestamp_seconds("s").alias("ts")).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        if k % 9 == 8:
            messages = read_message_stream(spark, f"{root}/topic", max_files_per_trigger=1)
            start_rule_drift(messages, f"{root}/rules", f"{root}/counts", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    held, both = Counter(), Counter()
    for ts, codes in baskets:
        for a, b in rules:
            if set(codes).issuperset(a):
                held[ts // 3600, a, b] += 1
                both[ts // 3600, a, b] += set(codes).issuperset(b)
    got = read_rule_drift(spark, f"{root}/counts", 0.3).withColumn("hour", F.unix_seconds("window_start") / 3600).collect()
    assert {(r.hour, tuple(r.antecedent), tuple(r.consequent)): (r.n_antecedent, r.n_both, r.confidence, r.holds) for r in got} == {
        key: (n, both[key], both[key] / n, both[key] / n >= 0.3) for key, n in held.items()
    }
    assert len(got) == len(held) and any(r.n_both == 0 for r in got) and {r.stored_confidence for r in got} == {0.25}


def test_rule_drift_of_the_topic(spark):
    found = streams.stream_rule_drift_per_hour(spark, data_dir("odd"))
    assert found.where("n_both > n_antecedent or confidence is null").isEmpty()
    rules = tables.rule_docs(spark, data_dir("odd")).select("antecedent", "consequent").distinct()
    assert found.count() == found.dropDuplicates(["window_start", "antecedent", "consequent"]).count() > 100
    assert found.join(rules, ["antecedent", "consequent"], "left_anti").isEmpty()
