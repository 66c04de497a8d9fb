"""How well stored rules hold in each hour of the live stream.

A micro-batch counts, for its own baskets, how often each rule applies and is followed.  These
counts are added up over all batches, so a batch costs what it holds, late baskets count in their
own hour, and a batch that runs again after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.arrays import is_subset, item_set
from basketry.operators.messages import basket_rows
from basketry.operators.recommend import antecedent_groups, applicable_groups
from basketry.sources.commits import commit, merge_parts, read_committed

KEYS = ["hour", "antecedent", "consequent", "stored_confidence"]
COUNTS = "hour bigint, antecedent array<bigint>, consequent array<bigint>, stored_confidence double, n_antecedent bigint, n_both bigint"


def save_rules(rules: DataFrame, path: str, item_freq: DataFrame | None = None) -> None:
    """Store rules (antecedent, consequent, confidence) by antecedent, as ``start_rule_drift`` reads them."""
    followers = rules.groupBy("antecedent").agg(F.collect_list(F.struct("consequent", F.col("confidence").alias("stored_confidence"))).alias("rules"))
    keys = antecedent_groups(rules.select("antecedent", "consequent"), item_freq).select("antecedent", "key")
    followers.join(keys, "antecedent").write.parquet(path)


def rule_matches(baskets: DataFrame, groups: DataFrame) -> DataFrame:
    """Per hour and rule: the baskets (``ts``, ``product_codes``) that hold its antecedent, and those that hold all of it."""
    hour = F.floor(F.unix_seconds("ts") / 3600).cast("bigint").alias("hour")
    sets = baskets.select("kafka_partition", "msg_offset", hour, item_set("product_codes").alias("_set"))
    met = applicable_groups(sets, groups, ["kafka_partition", "msg_offset", "hour"])
    each = met.select("hour", "antecedent", "_set", F.inline("rules"))
    return each.groupBy(*KEYS).agg(F.count("*").alias("n_antecedent"), F.count_if(is_subset("consequent", "_set")).alias("n_both"))


def start_rule_drift(messages: DataFrame, rules_path: str, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the matches of the rules saved at ``rules_path`` in every hour of the stream."""
    spark = messages.sparkSession

    def add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*KEYS).agg(F.sum("n_antecedent").alias("n_antecedent"), F.sum("n_both").alias("n_both"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        baskets = basket_rows(batch, keep=("kafka_partition", "msg_offset", "ts"))
        counted = rule_matches(baskets, spark.read.parquet(rules_path))
        commit(spark, store, f"0-{batch_id:012d}", lambda folder: counted.write.parquet(folder))
        merge_parts(spark, store, COUNTS, add_up)

    query = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return query.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_rule_drift(spark: SparkSession, store: str, min_confidence: float) -> DataFrame:
    """Each rule's confidence in every hour in which it applied, beside the stored one; ``holds`` if it reaches ``min_confidence``."""
    counts = read_committed(spark, store, COUNTS).groupBy(*KEYS).agg(F.sum("n_antecedent").alias("n_antecedent"), F.sum("n_both").alias("n_both"))
    confidence = F.col("n_both") / F.col("n_antecedent")
    return counts.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
        F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("window_end"),
        "antecedent",
        "consequent",
        "n_antecedent",
        "n_both",
        confidence.alias("confidence"),
        "stored_confidence",
        (confidence >= min_confidence).alias("holds"),
    )
