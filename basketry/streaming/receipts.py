"""A basket store kept current from a topic on which corrected receipts are sent again.

Versions of a receipt are ordered by time, partition, offset and value.  Since the newest one
simply wins, a micro-batch never reads the store: it adds the newest version of each receipt that
it holds, and readers keep the newest over all parts.  The order in which messages arrive, the
borders of batches, restarts and messages read twice so change nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.arrays import item_set
from basketry.functions.messages import bad_receipt_reason, receipt
from basketry.sources.commits import commit, merge_parts, read_committed

VERSION = ["ts", "kafka_partition", "msg_offset", "value"]
STORE = "transaction_id bigint, product_codes array<bigint>, ts timestamp, kafka_partition int, msg_offset bigint, value string"
DEAD_LETTERS = "kafka_partition int, msg_offset bigint, ts timestamp, value string, reason string"


def newest_versions(receipts: DataFrame, *more: Column) -> DataFrame:
    """The newest version of each transaction; ``more`` are aggregates over all its versions."""
    newest = F.max_by(F.struct("product_codes", *VERSION), F.struct(*VERSION)).alias("newest")
    return receipts.groupBy("transaction_id").agg(newest, *more).select("*", "newest.*").drop("newest")


def receipts_of(messages: DataFrame) -> DataFrame:
    """Typed receipts of the messages that hold one: the distinct codes, ascending, and the version's order."""
    found = messages.select(receipt("value").alias("found"), *VERSION, bad_receipt_reason("value").alias("reason")).where("reason is null")
    return found.select(F.col("found.TransactionID").alias("transaction_id"), item_set("found.ProductCode").alias("product_codes"), *VERSION)


def start_receipt_store(messages: DataFrame, store: str, dead_letters: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the store current; messages without a receipt go to ``dead_letters`` with the reason.

    A batch that runs again after a failure finds its parts committed and adds nothing.  Small
    parts are merged as they gather.
    """
    spark = messages.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*VERSION).persist(StorageLevel.MEMORY_AND_DISK)
        part = f"0-{batch_id:012d}"
        bad = batch.withColumn("reason", bad_receipt_reason("value")).where("reason is not null")
        commit(spark, dead_letters, part, lambda folder: bad.write.parquet(folder))
        commit(spark, store, part, lambda folder: newest_versions(receipts_of(batch)).write.parquet(folder))
        batch.unpersist()
        merge_parts(spark, dead_letters, DEAD_LETTERS, lambda rows: rows)
        merge_parts(spark, store, STORE, newest_versions)

    query = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return query.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_receipt_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per transaction: its newest codes, and the time and place of the message that holds them."""
    return newest_versions(read_committed(spark, store, STORE)).drop("value")


def read_dead_letters(spark: SparkSession, dead_letters: str) -> DataFrame:
    """Messages without a receipt and why: 'unparsable', 'no_transaction' or 'no_items'."""
    return read_committed(spark, dead_letters, DEAD_LETTERS)
