"""Command-line entry for submitted applications.

    spark-submit basketry/cli.py library-job --baskets PATH --rule-store PATH --predictions PATH
                                             [--itemsets PATH --min-support S]
    spark-submit basketry/cli.py pair-job    --baskets PATH --rule-store PATH
    spark-submit basketry/cli.py tree-job    --baskets PATH --rules PATH
    spark-submit basketry/cli.py load-sales  --csv PATH --store PATH
    spark-submit basketry/cli.py publish     --baskets PATH --topic PATH [--n 1000 --seed 42]
    spark-submit basketry/cli.py top-five    --topic PATH|--kafka-servers HOSTS --kafka-topic NAME
                                             --sink PATH --checkpoint PATH [--trigger-seconds 10]

Store locations, formats and thresholds are parameters; the checkpoint folder
comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import items as I
from basketry.operators import pairs as P
from basketry.operators.itemsets import fpgrowth_itemsets, mining_baskets
from basketry.operators.messages import encode_messages
from basketry.operators.recommend import recommend
from basketry.operators.rules import all_split_rules, preview_rules, single_consequent_rules
from basketry.plans.common import LIBRARY_SUPPORT
from basketry.plans.tree_job import tree_itemsets
from basketry.sources import basket_store, rule_store, sales, topic
from basketry.streaming import jobs as J
from basketry.streaming.source import read_message_stream


def library_job(spark: SparkSession, args) -> None:
    docs = basket_store.read_basket_store(spark, args.baskets, args.format)
    sets = mining_baskets(docs)
    itemsets = fpgrowth_itemsets(sets, args.min_support)
    print("Preview of the itemsets; all are in --itemsets")
    itemsets.show(20, truncate=False)
    if args.itemsets:
        itemsets.write.format(args.format).mode("overwrite").save(args.itemsets)
    rules = single_consequent_rules(itemsets, sets.select(F.count(F.lit(1))).scalar(), args.min_confidence)
    preview_rules(rules, 100).show(100, truncate=False)
    predictions = recommend(docs, rules, keep_cols=("transaction_id",), item_freq=I.item_occurrences(docs))
    predictions.write.format(args.format).mode("overwrite").save(args.predictions)
    print("Preview of the predictions; all are in --predictions")
    spark.read.format(args.format).load(args.predictions).show(20, truncate=False)
    rule_store.append_rules(rules, args.rule_store, args.format)


def pair_job(spark: SparkSession, args) -> None:
    docs = basket_store.read_basket_store(spark, args.baskets, args.format)
    header = I.header_table(docs, args.min_support)
    pairs = P.pair_counts(B.order_baskets(docs, header), P.pair_min_count(docs, args.min_support))
    rules = P.pair_rules(pairs, header.select("item", "freq"), args.min_confidence, denominator="consequent")
    rule_store.overwrite_rules(rules, args.rule_store, args.format)


def tree_job(spark: SparkSession, args) -> None:
    docs = basket_store.read_basket_store(spark, args.baskets, args.format)
    itemsets = tree_itemsets(docs, args.min_support, args.min_count)
    all_split_rules(itemsets, args.min_confidence).write.format(args.format).mode("overwrite").save(args.rules)
    print("The most confident rules; all are in --rules")
    preview_rules(spark.read.format(args.format).load(args.rules), 100).show(100, truncate=False)


def load_sales(spark: SparkSession, args) -> None:
    lines = sales.read_sales_csv(spark, args.csv, with_brand=not args.no_brand)
    basket_store.append_baskets(B.build_baskets(lines), args.store, args.format)


def publish(spark: SparkSession, args) -> None:
    docs = basket_store.read_basket_store(spark, args.baskets, args.format)
    encoded = encode_messages(B.sample_baskets(docs, args.n, args.seed))
    if args.kafka_servers:
        options = {"kafka.bootstrap.servers": args.kafka_servers, "topic": args.kafka_topic}
        topic.publish_messages(encoded.select("value"), fmt="kafka", options=options)
    else:
        topic.publish_messages(encoded, args.topic)


def top_five(spark: SparkSession, args) -> None:
    if args.kafka_servers:
        options = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.kafka_topic}
        messages = read_message_stream(spark, "", fmt="kafka", options=options)
    else:
        messages = read_message_stream(spark, args.topic)
    trigger = {"processingTime": f"{args.trigger_seconds} seconds"}
    counts = J.start_interval_counts(messages, f"{args.sink}/interval-counts", f"{args.checkpoint}/interval-counts",
                                     trigger=trigger, console=True)
    tops = J.start_pane_counts(messages, f"{args.sink}/panes", f"{args.checkpoint}/panes", trigger=trigger,
                               top_path=f"{args.sink}/top-five")
    tops.awaitTermination()
    counts.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry")
    sub = parser.add_subparsers(dest="command", required=True)

    def store_args(p, support, confidence):
        p.add_argument("--baskets", required=True)
        p.add_argument("--format", default="parquet")
        p.add_argument("--min-support", type=float, default=support)
        p.add_argument("--min-confidence", type=float, default=confidence)

    p = sub.add_parser("library-job")
    store_args(p, LIBRARY_SUPPORT, 0.05)
    p.add_argument("--rule-store", required=True)
    p.add_argument("--predictions", required=True)
    p.add_argument("--itemsets")
    p = sub.add_parser("pair-job")
    store_args(p, 0.0002, 0.05)
    p.add_argument("--rule-store", required=True)
    p = sub.add_parser("tree-job")
    store_args(p, 0.0007, 0.1)
    p.add_argument("--rules", required=True)
    p.add_argument("--min-count", type=int, default=None)
    p = sub.add_parser("load-sales")
    p.add_argument("--csv", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--no-brand", action="store_true")
    p = sub.add_parser("publish")
    p.add_argument("--baskets", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--topic")
    p.add_argument("--kafka-servers")
    p.add_argument("--kafka-topic")
    p.add_argument("--n", type=int, default=1000)
    p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("top-five")
    p.add_argument("--topic")
    p.add_argument("--kafka-servers")
    p.add_argument("--kafka-topic")
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger-seconds", type=int, default=10)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"basketry-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    commands = {
        "library-job": library_job, "pair-job": pair_job, "tree-job": tree_job,
        "load-sales": load_sales, "publish": publish, "top-five": top_five,
    }
    commands[args.command](spark, args)


if __name__ == "__main__":
    main()
