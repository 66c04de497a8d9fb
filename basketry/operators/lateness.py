"""Event-time checks on the topic log: late messages and resent copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block of the two-level running maximum below.
OFFSET_BLOCK = 1_000_000


def prior_max_ts(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Each message with the greatest ts among messages of lower offset (null for the first).

    A running maximum over the whole log would run in one task.  Instead the
    log is cut into blocks of ``block`` offsets: a window per block gives the
    running maximum inside it, and a small table of block maxima (one row per
    block) supplies the maximum of all earlier blocks.
    """
    blocked = messages.withColumn("_block", F.floor(F.col("msg_offset") / block))
    inside = Window.partitionBy("_block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_in", F.max("ts").over(inside))
    block_max = blocked.groupBy("_block").agg(F.max("ts").alias("_bmax"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = block_max.select("_block", F.max("_bmax").over(earlier).alias("_before"))
    return within.join(F.broadcast(before), "_block").withColumn(
        "max_prior_ts", F.greatest("_in", "_before")
    ).drop("_block", "_in", "_before")


def late_messages(messages: DataFrame, allowed_seconds: float = 10.0) -> DataFrame:
    """Messages whose ts is more than ``allowed_seconds`` before the latest ts seen at a lower offset."""
    with_prior = prior_max_ts(messages.select("msg_offset", "ts"))
    lateness = (F.unix_micros("max_prior_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        with_prior.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > F.lit(float(allowed_seconds)))
        .select("msg_offset", "ts", "max_prior_ts", "lateness_seconds")
    )


def drop_resent(messages: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Drop messages repeating the value of a lower-offset message at most ``within_seconds`` earlier.

    Rows are grouped by (value, time bucket of ``within_seconds``), and each
    row is also copied into the next bucket as a reference, so every earlier
    message within reach shares a group with the message it may make a copy.
    A range window over event time then finds the lowest offset in the
    preceding interval.  A value sent very often is thus split by time, and
    the work per group is one sort, never a pairwise comparison.
    """
    span_us = within_seconds * 1_000_000
    cols = messages.columns
    tagged = messages.select(*cols, F.floor(F.unix_micros("ts") / span_us).alias("_bucket"))
    own = tagged.withColumn("_own", F.lit(True))
    reference = tagged.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    window = (
        Window.partitionBy("value", "_bucket").orderBy(F.unix_micros("ts")).rangeBetween(-span_us, 0)
    )
    judged = own.unionByName(reference).withColumn("_first", F.min("msg_offset").over(window))
    return judged.where(F.col("_own") & (F.col("_first") >= F.col("msg_offset"))).select(*cols)


def offset_gaps(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Runs of offsets that a partition lacks between two that it has, with the times around each.

    Returns ``kafka_partition``, ``first_missing``, ``last_missing``, ``n_missing``, ``ts_before`` and
    ``ts_after``.  Rows with the same offset count as one message, with the latest of their times.
    Offsets are compared in blocks of ``block`` and then from block to block, so a partition with
    most of the messages is spread over many tasks.
    """
    seen = messages.groupBy("kafka_partition", F.floor(F.col("msg_offset") / block).alias("block"), "msg_offset").agg(F.max("ts").alias("ts"))
    seen = seen.select("kafka_partition", "block", F.struct(F.col("msg_offset").alias("at"), "ts").alias("next"))
    inside = seen.withColumn("last", F.lag("next").over(Window.partitionBy("kafka_partition", "block").orderBy("next")))
    ends = seen.groupBy("kafka_partition", "block").agg(F.min("next").alias("next"), F.max("next").alias("end"))
    between = ends.withColumn("last", F.lag("end").over(Window.partitionBy("kafka_partition").orderBy("block")))
    steps = inside.select("kafka_partition", "last", "next").unionByName(between.select("kafka_partition", "last", "next"))
    return steps.where(F.col("next.at") - F.col("last.at") > 1).select(
        "kafka_partition",
        (F.col("last.at") + 1).alias("first_missing"),
        (F.col("next.at") - 1).alias("last_missing"),
        (F.col("next.at") - F.col("last.at") - 1).alias("n_missing"),
        F.col("last.ts").alias("ts_before"),
        F.col("next.ts").alias("ts_after"),
    )
