"""Streaming jobs over the basket topic and the late sales lines.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``.
Aggregates run in update mode with an event-time watermark and land in a
changelog sink (see ``sinks``); finished results are read with
``read_latest``.  ``trigger`` is passed to ``DataStreamWriter.trigger``: the
live job uses ``{"processingTime": "10 seconds"}``, bounded runs
``{"availableNow": True}``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.baskets import first_document_per_transaction, merge_codes, new_codes_per_transaction
from basketry.operators.messages import bad_messages, basket_rows
from basketry.operators.recommend import recommend_with_groups
from basketry.streaming import sinks
from basketry.streaming.windows import (
    hour_window,
    interval_counts,
    pane_item_counts,
    sliding_from_panes,
    top_k_per_window,
    window_pairs,
)

LIVE_TRIGGER = {"processingTime": "10 seconds"}
BOUNDED_TRIGGER = {"availableNow": True}
DEFAULT_LATENESS = "1 hour"

PANE_SCHEMA = "pane_start timestamp, item bigint, freq long, pane_day date"
TOP_SCHEMA = "window_start timestamp, window_end timestamp, rank int, item bigint, freq long, window_day date"


#: Spark's setting for the store of streaming state, and the store that keeps state on disk.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, fn: Callable, checkpoint: str, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    """Start the query with its state on disk: Spark's default store holds every count in memory."""
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, before or ON_DISK)
    try:
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(fn)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or LIVE_TRIGGER))
            .start()
        )
    finally:
        if before is None:
            conf.unset(STATE_STORE)


def write_stream_results(
    results: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    mode: str = "update",
    partition_cols: tuple[str, ...] = (),
    console: bool = False,
) -> StreamingQuery:
    """Write a streaming result to an exactly-once changelog sink (and the console when asked).

    Aggregates use ``mode="update"``; read the current result with
    ``sinks.read_latest``.  Row streams use ``mode="append"``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_changelog(batch, batch_id, sink_path, partition_cols)
        if console:
            batch.show(20, truncate=False)

    return _start(results, sink, checkpoint, trigger, mode)


def decoded_baskets(messages: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Messages that decode to baskets, with an event-time watermark on ``ts``."""
    return basket_rows(messages).withWatermark("ts", lateness)


# ---------------------------------------------------------------- counts per interval


def start_interval_counts(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    seconds: int = 10,
    lateness: str = DEFAULT_LATENESS,
    trigger: dict | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Baskets per tumbling interval, written to a changelog (and printed when ``console``)."""
    counts = interval_counts(decoded_baskets(messages, lateness), seconds)
    return write_stream_results(counts, sink_path, checkpoint, trigger, console=console)


def read_interval_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    return sinks.read_latest(spark, sink_path, ["window_start"], "window_start timestamp, window_end timestamp, n long")


# ---------------------------------------------------------------- sliding item counts and top five


def start_pane_counts(
    messages: DataFrame,
    pane_path: str,
    checkpoint: str,
    pane_seconds: int = 10,
    lateness: str = DEFAULT_LATENESS,
    trigger: dict | None = None,
    top_path: str | None = None,
    k: int = 5,
    length_seconds: int = 600,
) -> StreamingQuery:
    """Item counts per pane, kept in a changelog partitioned by day.

    With ``top_path``, every batch also recomputes the top ``k`` of each
    sliding window that the batch touched, from the pane counts of that time
    range only, and writes them to a second changelog.
    """
    spark = messages.sparkSession
    panes = pane_item_counts(decoded_baskets(messages, lateness), pane_seconds)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        sinks.write_changelog(batch.withColumn("pane_day", F.to_date("pane_start")), batch_id, pane_path, ["pane_day"])
        if top_path is not None:
            span = batch.agg(F.min("pane_start").alias("lo"), F.max("pane_start").alias("hi")).first()
            if span["lo"] is not None:
                write_window_tops(spark, pane_path, top_path, batch_id, span["lo"], span["hi"], k, length_seconds, pane_seconds)
        batch.unpersist()

    return _start(panes, sink, checkpoint, trigger)


def read_panes(spark: SparkSession, pane_path: str) -> DataFrame:
    return sinks.read_latest(spark, pane_path, ["pane_start", "item"], PANE_SCHEMA).drop("pane_day")


def write_window_tops(
    spark: SparkSession, pane_path, top_path, batch_id, lo, hi, k=5, length_seconds=600, pane_seconds=10
) -> None:
    """Top k of every window overlapping panes [lo, hi], from the latest pane counts."""
    first_start = F.timestamp_seconds(F.lit(int(lo.timestamp()) - length_seconds + pane_seconds))
    read_lo = F.timestamp_seconds(F.lit(int(lo.timestamp()) - length_seconds))
    read_hi = F.timestamp_seconds(F.lit(int(hi.timestamp()) + length_seconds))
    log = sinks.read_changelog(spark, pane_path, PANE_SCHEMA)
    nearby = log.where(
        (F.col("pane_day") >= F.to_date(read_lo)) & (F.col("pane_day") <= F.to_date(read_hi))
    ).where((F.col("pane_start") >= read_lo) & (F.col("pane_start") <= read_hi))
    latest = nearby.groupBy("pane_start", "item").agg(F.max_by("freq", "batch_id").alias("freq"))
    windows = sliding_from_panes(latest, length_seconds, pane_seconds).where(
        (F.col("window_start") >= first_start) & (F.col("window_start") <= F.lit(hi))
    )
    tops = top_k_per_window(windows, k).withColumn("window_day", F.to_date("window_start"))
    sinks.write_changelog(tops, batch_id, top_path, ["window_day"])


def read_window_tops(spark: SparkSession, top_path: str) -> DataFrame:
    return sinks.read_latest_groups(spark, top_path, ["window_start"], TOP_SCHEMA).drop("window_day")


def read_sliding_counts(spark: SparkSession, pane_path: str, length_seconds: int = 600, slide_seconds: int = 10) -> DataFrame:
    return sliding_from_panes(read_panes(spark, pane_path), length_seconds, slide_seconds)


def read_top_k(spark: SparkSession, pane_path: str, k: int = 5) -> DataFrame:
    return top_k_per_window(read_sliding_counts(spark, pane_path), k)


# ---------------------------------------------------------------- hourly windows


def start_hourly_distinct_items(
    messages: DataFrame, sink_path: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
    trigger: dict | None = None, rsd: float = 0.01,
) -> StreamingQuery:
    """Per hour: approximate distinct items (HyperLogLog++), exact baskets and item count."""
    baskets = decoded_baskets(messages, lateness)
    elements = baskets.select("ts", F.posexplode_outer("product_codes").alias("_pos", "item"))
    agg = elements.groupBy(hour_window().alias("w")).agg(
        F.approx_count_distinct("item", rsd).alias("approx_items"),
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), F.lit(1))).alias("n_baskets"),
        F.count("item").alias("n_items"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "approx_items", "n_baskets", "n_items")
    return write_stream_results(agg, sink_path, checkpoint, trigger)


def read_hourly_distinct_items(spark: SparkSession, sink_path: str) -> DataFrame:
    latest = sinks.read_latest(
        spark, sink_path, ["window_start"],
        "window_start timestamp, window_end timestamp, approx_items long, n_baskets long, n_items long",
    )
    return latest.where(F.col("n_items") > 0).select("window_start", "window_end", "approx_items", "n_baskets")


def start_hourly_pair_counts(
    messages: DataFrame, sink_path: str, checkpoint: str, lateness: str = DEFAULT_LATENESS, trigger: dict | None = None
) -> StreamingQuery:
    """Baskets per (hour, item pair) for pairs of distinct items."""
    pairs = window_pairs(decoded_baskets(messages, lateness))
    agg = pairs.groupBy(hour_window().alias("w"), "item_a", "item_b").agg(F.count(F.lit(1)).alias("freq")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_a", "item_b", "freq"
    )
    return write_stream_results(agg, sink_path, checkpoint, trigger)


def read_hourly_pair_counts(spark: SparkSession, sink_path: str, min_freq: int = 3) -> DataFrame:
    latest = sinks.read_latest(
        spark, sink_path, ["window_start", "item_a", "item_b"],
        "window_start timestamp, item_a bigint, item_b bigint, window_end timestamp, freq long",
    )
    return latest.where(F.col("freq") >= min_freq).select("window_start", "window_end", "item_a", "item_b", "freq")


# ---------------------------------------------------------------- decoding, dead letters, suggestions


def start_basket_decoder(
    messages: DataFrame, good_path: str, dead_letter_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Typed basket rows to ``good_path``; undecodable messages with a reason to ``dead_letter_path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        sinks.write_changelog(basket_rows(batch), batch_id, good_path)
        sinks.write_changelog(bad_messages(batch), batch_id, dead_letter_path)
        batch.unpersist()

    return _start(messages, sink, checkpoint, trigger, mode="append")


def start_recommendations(
    messages: DataFrame, groups_path: str, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Suggestions for every decoded message from rules prepared at ``groups_path``.

    The rules are folded into antecedent groups once, before the stream
    starts (``operators.recommend.antecedent_groups``), and stored, so a
    restart reuses them.  Each micro-batch is a static frame, so the batch
    recommender runs on it unchanged.
    """
    spark = messages.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        groups = spark.read.parquet(groups_path)
        baskets = basket_rows(batch, keep=("msg_offset",))
        out = recommend_with_groups(baskets, groups, key_cols=("msg_offset",), keep_cols=("transaction_id",))
        sinks.write_changelog(out.select("msg_offset", "transaction_id", "prediction"), batch_id, out_path)

    return _start(messages, sink, checkpoint, trigger, mode="append")


# ---------------------------------------------------------------- late lines into the basket store


TRANSACTION_BUCKETS = 64


def transaction_bucket(col: str = "transaction_id"):
    """Hash bucket of a transaction id, the partition column of the upsert's files."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(TRANSACTION_BUCKETS)).cast("int")


def start_late_line_upsert(
    lines: DataFrame, base_path: str, work_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Apply late sales lines to the basket store snapshot at ``base_path`` batch by batch.

    Every batch logs its lines, then rebuilds the baskets of the transactions
    it touched from the snapshot and all logged lines of those transactions.
    Snapshot and log are partitioned by a hash bucket of the transaction id,
    so a batch reads only the buckets it touches.  The rebuilt rows go to a
    changelog, so the result does not depend on how lines fall into batches
    or in which order they arrive, and a replayed batch rewrites the same
    partitions.
    """
    spark = lines.sparkSession
    log_path = f"{work_path}/lines"
    changes_path = f"{work_path}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", transaction_bucket()).repartition("bucket").persist(StorageLevel.MEMORY_AND_DISK)
        sinks.write_changelog(batch, batch_id, log_path, ["bucket"])
        buckets = [r.bucket for r in batch.select("bucket").distinct().collect()]
        touched = batch.select("transaction_id").distinct()
        logged = (
            spark.read.parquet(log_path).where(F.col("bucket").isin(buckets)).drop("batch_id", "bucket")
            .join(touched, "transaction_id", "left_semi")
        )
        stored = (
            spark.read.parquet(base_path).where(F.col("bucket").isin(buckets)).drop("bucket")
            .join(touched, "transaction_id", "left_semi")
        )
        merged = merge_codes(stored, new_codes_per_transaction(logged))
        sinks.write_changelog(merged, batch_id, changes_path)
        batch.unpersist()

    return _start(lines, sink, checkpoint, trigger, mode="append")


def snapshot_store(docs: DataFrame, base_path: str) -> None:
    """Write the store as it is at the start: the first document of each transaction, by bucket."""
    first = first_document_per_transaction(docs).select("transaction_id", "product_codes")
    first.withColumn("bucket", transaction_bucket()).repartition("bucket").write.partitionBy("bucket").parquet(base_path)


def read_upserted_store(spark: SparkSession, base_path: str, work_path: str) -> DataFrame:
    base = spark.read.parquet(base_path).drop("bucket")
    changed = sinks.read_latest(
        spark, f"{work_path}/changes", ["transaction_id"], "transaction_id bigint, product_codes array<bigint>"
    )
    return base.join(changed.select("transaction_id"), "transaction_id", "left_anti").unionByName(changed)


# ---------------------------------------------------------------- resent copies removed in the stream

DELTA_SCHEMA = "pane_start timestamp, item bigint, freq long"


def start_dedup_pane_counts(
    messages: DataFrame,
    work_path: str,
    checkpoint: str,
    within_seconds: int = 60,
    pane_seconds: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Pane item counts of the messages that are not resent copies.

    A message is a copy when a lower-offset message with the same value has a
    ts at most ``within_seconds`` earlier.  Each micro-batch reads, from a log
    of earlier messages partitioned by event day, only the hours its own
    messages reach back to, judges its messages with ``drop_resent``, and
    writes the pane counts of the survivors as increments to its own batch
    partition.  The result is the sum of increments; a replayed batch
    overwrites its partitions and ignores its own earlier log entries.
    """
    from basketry.operators.lateness import drop_resent

    spark = messages.sparkSession
    seen_path = f"{work_path}/seen"
    delta_path = f"{work_path}/pane-deltas"
    hour = F.floor(F.unix_seconds("ts") / 3600).cast("long")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("msg_offset", "value", "ts", "kafka_partition", "msg_key").persist(StorageLevel.MEMORY_AND_DISK)
        span = batch.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if span["lo"] is None:
            batch.unpersist()
            return
        lo_hour = (int(span["lo"].timestamp()) - within_seconds) // 3600
        hi_hour = int(span["hi"].timestamp()) // 3600
        earlier = (
            sinks.read_changelog(spark, seen_path, "msg_offset long, value string, ts timestamp, hour long, day long")
            .where((F.col("day") >= lo_hour // 24) & (F.col("day") <= hi_hour // 24))
            .where((F.col("hour") >= lo_hour) & (F.col("hour") <= hi_hour) & (F.col("batch_id") < batch_id))
            .join(batch.select("value").distinct(), "value", "left_semi")
            .select("msg_offset", "value", "ts", F.lit(False).alias("_own"))
        )
        candidates = batch.select("msg_offset", "value", "ts", F.lit(True).alias("_own")).unionByName(earlier)
        kept = drop_resent(candidates, within_seconds).where("_own").select("msg_offset")
        survivors = batch.join(kept, "msg_offset", "left_semi")
        deltas = pane_item_counts(basket_rows(survivors), pane_seconds)
        sinks.write_changelog(deltas, batch_id, delta_path)
        seen = batch.select("msg_offset", "value", "ts", hour.alias("hour"))
        sinks.write_changelog(seen.withColumn("day", F.floor(F.col("hour") / 24).cast("long")), batch_id, seen_path, ["day"])
        batch.unpersist()

    return _start(messages, sink, checkpoint, trigger, mode="append")


def read_dedup_sliding_counts(spark: SparkSession, work_path: str, length_seconds: int = 600, slide_seconds: int = 10) -> DataFrame:
    deltas = sinks.read_changelog(spark, f"{work_path}/pane-deltas", DELTA_SCHEMA)
    panes = deltas.groupBy("pane_start", "item").agg(F.sum("freq").cast("long").alias("freq"))
    return sliding_from_panes(panes, length_seconds, slide_seconds)


# ---------------------------------------------------------------- decoded baskets landed by hour


def start_basket_landing(
    messages: DataFrame, landing_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decoded baskets appended to a table partitioned by event day (with the hour as a column), once per batch.

    Per-window analyses that need all baskets of a window at once (such as
    mining rules per hour) read closed hours from this table instead of
    holding whole windows in streaming state.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600).cast("long")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = basket_rows(batch).withColumn("hour", hour).withColumn("day", F.floor(F.col("hour") / 24).cast("long"))
        sinks.write_changelog(rows, batch_id, landing_path, ["day"])

    return _start(messages, sink, checkpoint, trigger, mode="append")


def read_landed_baskets(spark: SparkSession, landing_path: str, before_hour: int | None = None) -> DataFrame:
    """Landed baskets, optionally only of hours before ``before_hour`` (closed hours)."""
    landed = sinks.read_changelog(
        spark, landing_path,
        "msg_offset long, ts timestamp, transaction_id long, product_codes array<bigint>, hour long, day long",
    )
    if before_hour is not None:
        landed = landed.where((F.col("day") <= before_hour // 24) & (F.col("hour") < before_hour))
    return landed.drop("batch_id", "day")
