"""Jobs over the basket topic and the late sales lines.

The streaming jobs read the topic table as a stream (``availableNow`` by
default, so a bounded table runs to completion), keep their checkpoint under
the checkpoint folder and return the sink's final content.  The analyses of
the topic log as a whole (late rows, resent copies, per-window mining) run as
batch jobs over the same table with the same decoding and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators.items import item_occurrences
from basketry.operators.itemsets import levelwise_itemsets
from basketry.operators.recommend import antecedent_groups
from basketry.operators.lateness import late_messages, offset_gaps
from basketry.operators.rule_maintenance import dedup_rules
from basketry.operators.rules import single_consequent_rules
from basketry.plans.common import LIBRARY_CONFIDENCE, LIBRARY_SUPPORT
from basketry.plans.library import library_rules
from basketry.plans.store import DECODED_MESSAGES_CTE, UPSERT_LATE_LINES_SQL
from basketry.operators.itemsets import mining_baskets
from basketry.session import scratch_path
from basketry.sources import tables
from basketry.streaming import jobs as J
from basketry.streaming.rule_drift import read_rule_drift, save_rules, start_rule_drift
from basketry.streaming.source import read_message_stream, read_table_stream

BOUNDED = J.BOUNDED_TRIGGER


def _run(query) -> None:
    query.awaitTermination()


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, tables.table_path(data_dir, "messages"))


def stream_batch_counts(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Decoded baskets per ten-second interval of the stream."""
    work = scratch_path(spark, "interval-counts")
    _run(J.start_interval_counts(_messages(spark, data_dir), f"{work}/sink", f"{work}/checkpoint",
                                 trigger=trigger or BOUNDED))
    return J.read_interval_counts(spark, f"{work}/sink")


def stream_item_window_counts(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Item occurrences in every 600-second window sliding by 10 seconds."""
    work = scratch_path(spark, "pane-counts")
    _run(J.start_pane_counts(_messages(spark, data_dir), f"{work}/panes", f"{work}/checkpoint",
                             trigger=trigger or BOUNDED))
    return J.read_sliding_counts(spark, f"{work}/panes")


def stream_rule_drift_per_hour(spark: SparkSession, data_dir: str, min_confidence: float = LIBRARY_CONFIDENCE) -> DataFrame:
    """Confidence of every stored rule in every hour of the stream, to see when a rule stops holding."""
    work = scratch_path(spark, "rule-drift")
    rules = dedup_rules(tables.rule_docs(spark, data_dir)).select("antecedent", "consequent", "confidence")
    save_rules(rules, f"{work}/rules", item_occurrences(tables.basket_docs(spark, data_dir)))
    _run(start_rule_drift(_messages(spark, data_dir), f"{work}/rules", f"{work}/counts", f"{work}/checkpoint", BOUNDED))
    return read_rule_drift(spark, f"{work}/counts", min_confidence)


def topic_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets that the receipt topic's partitions lack and when they went missing."""
    return offset_gaps(tables.receipt_topic(spark, data_dir))


def stream_top_five(spark: SparkSession, data_dir: str, trigger: dict | None = None, work_path: str | None = None) -> DataFrame:
    """The five most bought items of every sliding window, as emitted batch by batch."""
    work = work_path or scratch_path(spark, "top-five")
    _run(J.start_pane_counts(_messages(spark, data_dir), f"{work}/panes", f"{work}/checkpoint",
                             trigger=trigger or BOUNDED, top_path=f"{work}/top"))
    return J.read_window_tops(spark, f"{work}/top")


def read_basket_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Typed basket rows of every decodable message."""
    work = scratch_path(spark, "basket-stream")
    _run(J.start_basket_decoder(_messages(spark, data_dir), f"{work}/baskets", f"{work}/dead-letter",
                                f"{work}/checkpoint", trigger=trigger or BOUNDED))
    return spark.read.schema("msg_offset long, ts timestamp, transaction_id long, product_codes array<bigint>").parquet(
        f"{work}/baskets"
    ).drop("batch_id")


def stream_bad_messages(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Messages that do not decode, routed to the dead-letter output with a reason."""
    work = scratch_path(spark, "basket-stream")
    _run(J.start_basket_decoder(_messages(spark, data_dir), f"{work}/baskets", f"{work}/dead-letter",
                                f"{work}/checkpoint", trigger=trigger or BOUNDED))
    return spark.read.schema("msg_offset long, ts timestamp, value string, reason string").parquet(f"{work}/dead-letter").drop("batch_id")


def stream_recommendations(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Suggestions from the stored rules for every decoded message."""
    work = scratch_path(spark, "stream-suggestions")
    docs = tables.basket_docs(spark, data_dir)
    antecedent_groups(tables.rule_docs(spark, data_dir), item_occurrences(docs)).write.parquet(f"{work}/groups")
    _run(J.start_recommendations(_messages(spark, data_dir), f"{work}/groups", f"{work}/out", f"{work}/checkpoint",
                                 trigger=trigger or BOUNDED))
    return _read_suggestions(spark, f"{work}/out")


def _read_suggestions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("msg_offset long, transaction_id long, prediction array<bigint>").parquet(path).drop("batch_id")


def stream_library_predictions(
    spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT, trigger: dict | None = None,
    work_path: str | None = None,
) -> DataFrame:
    """Library rules fitted once on the store, then applied to every decoded message.

    The fitted rules are stored under the job's folder; a restart with the
    same folder reuses them instead of fitting again.
    """
    from basketry.streaming.sinks import path_exists

    work = work_path or scratch_path(spark, "stream-library")
    groups_path = f"{work}/rule-groups"
    if not path_exists(spark, f"{groups_path}/_SUCCESS"):
        docs = tables.basket_docs(spark, data_dir)
        sets = mining_baskets(docs)
        rules = library_rules(sets, min_support, LIBRARY_CONFIDENCE)
        antecedent_groups(rules, item_occurrences(docs)).write.mode("overwrite").parquet(groups_path)
    _run(J.start_recommendations(_messages(spark, data_dir), groups_path, f"{work}/out", f"{work}/checkpoint",
                                 trigger=trigger or BOUNDED))
    return _read_suggestions(spark, f"{work}/out")


def stream_upsert_late_lines(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Late lines applied to the basket store as they stream in."""
    work = scratch_path(spark, "late-line-upsert")
    J.snapshot_store(tables.basket_docs(spark, data_dir), f"{work}/base")
    lines = read_table_stream(spark, tables.table_path(data_dir, "late_lines"), schemas.LATE_LINES)
    _run(J.start_late_line_upsert(lines, f"{work}/base", f"{work}/upsert", f"{work}/checkpoint",
                                  trigger=trigger or BOUNDED))
    return J.read_upserted_store(spark, f"{work}/base", f"{work}/upsert")


def approx_distinct_items_per_window(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Approximate distinct items and exact baskets per hour of the stream."""
    work = scratch_path(spark, "hourly-distinct")
    _run(J.start_hourly_distinct_items(_messages(spark, data_dir), f"{work}/sink", f"{work}/checkpoint",
                                       trigger=trigger or BOUNDED))
    return J.read_hourly_distinct_items(spark, f"{work}/sink")


def stream_window_pair_counts(spark: SparkSession, data_dir: str, trigger: dict | None = None, min_freq: int = 3) -> DataFrame:
    """Item pairs bought together per hour of the stream, at least ``min_freq`` baskets."""
    work = scratch_path(spark, "hourly-pairs")
    _run(J.start_hourly_pair_counts(_messages(spark, data_dir), f"{work}/sink", f"{work}/checkpoint",
                                    trigger=trigger or BOUNDED))
    return J.read_hourly_pair_counts(spark, f"{work}/sink", min_freq)


# ---------------------------------------------------------------- analyses of the topic log


def stream_late_rows(spark: SparkSession, data_dir: str, allowed_seconds: float = 10.0) -> DataFrame:
    """Messages later than the stream's default ten-second allowance."""
    return late_messages(tables.messages(spark, data_dir), allowed_seconds)


def stream_dedup_item_counts(spark: SparkSession, data_dir: str, within_seconds: int = 60,
                             trigger: dict | None = None) -> DataFrame:
    """Sliding-window item counts of the stream after dropping resent copies of messages."""
    work = scratch_path(spark, "dedup-counts")
    _run(J.start_dedup_pane_counts(_messages(spark, data_dir), work, f"{work}/checkpoint", within_seconds,
                                   trigger=trigger or BOUNDED))
    return J.read_dedup_sliding_counts(spark, work)


def window_rules(
    baskets: DataFrame,
    min_support: float = 0.01,
    floor_count: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Many-to-one rules mined separately for every hour of decoded baskets (msg_offset, ts, product_codes).

    Each window has its own N and cutoff max(floor_count, ceil(min_support *
    N)); the level-wise miner runs all windows at once, grouped by window.
    """
    spark = baskets.sparkSession
    sets = mining_baskets(baskets, keep=("msg_offset", "ts")).select(
        F.col("msg_offset").alias("basket_id"),
        F.window("ts", "1 hour").getField("start").alias("window_start"),
        "items",
    )
    per_window = sets.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))
    thresholds = per_window.select(
        "window_start", "n",
        F.greatest(F.lit(floor_count).cast("long"), F.ceil(F.lit(float(min_support)) * F.col("n"))).alias("min_count"),
    )
    path = scratch_path(spark, "window-thresholds")
    thresholds.write.parquet(path)
    thresholds = spark.read.parquet(path)
    itemsets = levelwise_itemsets(sets, thresholds, group_cols=("window_start",))
    rules = single_consequent_rules(itemsets, thresholds.select("window_start", "n"), min_confidence, ("window_start",))
    return rules.select(
        "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + 3600).alias("window_end"),
        "antecedent", "consequent", "confidence", "lift", "support",
    )


def stream_window_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.01,
    floor_count: int = 5,
    min_confidence: float = 0.5,
    trigger: dict | None = None,
) -> DataFrame:
    """Many-to-one rules for every hour of the stream.

    The stream lands decoded baskets by event hour; once the topic is read,
    every hour is closed and all hours are mined together.
    """
    work = scratch_path(spark, "hourly-rules")
    _run(J.start_basket_landing(_messages(spark, data_dir), f"{work}/baskets", f"{work}/checkpoint",
                                trigger=trigger or BOUNDED))
    baskets = J.read_landed_baskets(spark, f"{work}/baskets")
    return window_rules(baskets, min_support, floor_count, min_confidence)


# ---------------------------------------------------------------- DuckDB statements of the results

_BASKETS_CTE = f"""{DECODED_MESSAGES_CTE},
baskets AS (SELECT * FROM decoded WHERE product_codes IS NOT NULL)
"""

_WINDOW_COUNTS_CTE = f"""{_BASKETS_CTE},
pane_items AS (SELECT floor(epoch(ts) / 10) * 10 AS p, unnest(product_codes) AS item FROM baskets),
window_items AS (SELECT p - 10 * j AS ws, item FROM pane_items, range(0, 60) t(j) WHERE item IS NOT NULL),
window_counts AS (
  SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end, item, count(*) AS freq
  FROM window_items GROUP BY ws, item)
"""

STREAM_BATCH_COUNTS_SQL = f"""
WITH {_BASKETS_CTE}
SELECT to_timestamp(floor(epoch(ts) / 10) * 10) AS window_start, to_timestamp(floor(epoch(ts) / 10) * 10 + 10) AS window_end,
       count(*) AS n
FROM baskets GROUP BY 1, 2
"""

STREAM_ITEM_WINDOW_COUNTS_SQL = f"WITH {_WINDOW_COUNTS_CTE} SELECT * FROM window_counts"

TOPIC_GAP_REPORT_SQL = """
WITH seen AS (SELECT kafka_partition, msg_offset AS o, max(ts) AS ts FROM receipt_topic GROUP BY 1, 2),
steps AS (
  SELECT kafka_partition, o, ts, lag(o) OVER w AS before, lag(ts) OVER w AS ts_before
  FROM seen WINDOW w AS (PARTITION BY kafka_partition ORDER BY o))
SELECT kafka_partition, before + 1 AS first_missing, o - 1 AS last_missing, o - before - 1 AS n_missing, ts_before, ts AS ts_after
FROM steps WHERE o - before > 1
"""

STREAM_TOP_FIVE_SQL = f"""
WITH {_WINDOW_COUNTS_CTE}
SELECT * FROM (
  SELECT window_start, window_end,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY freq DESC, item) AS INTEGER) AS rank, item, freq
  FROM window_counts)
WHERE rank <= 5
"""

READ_BASKET_STREAM_SQL = f"WITH {_BASKETS_CTE} SELECT msg_offset, ts, transaction_id, product_codes FROM baskets"

STREAM_BAD_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT msg_offset, ts, value,
       CASE WHEN NOT json_valid(value) THEN 'unparsable'
            ELSE CASE WHEN json_type(value::JSON) NOT IN ('ARRAY', 'OBJECT') THEN 'unparsable'
                      WHEN json_type(value::JSON) = 'ARRAY' AND json_array_length(value::JSON) = 0 THEN 'empty'
                      ELSE 'no_items' END END AS reason
FROM decoded WHERE product_codes IS NULL
"""

STREAM_RECOMMENDATIONS_SQL = f"""
WITH {_BASKETS_CTE},
sets AS (SELECT msg_offset, transaction_id, list_distinct(product_codes) AS s FROM baskets),
rules AS (SELECT DISTINCT antecedent, consequent FROM rule_docs),
hits AS (SELECT b.msg_offset, unnest(r.consequent) AS c FROM sets b JOIN rules r ON list_has_all(b.s, r.antecedent))
SELECT b.msg_offset, b.transaction_id,
       coalesce(list_sort(list_distinct(list(h.c) FILTER (WHERE h.c IS NOT NULL AND NOT list_contains(b.s, h.c)))),
                []::BIGINT[]) AS prediction
FROM sets b LEFT JOIN hits h USING (msg_offset) GROUP BY b.msg_offset, b.transaction_id
"""

STREAM_UPSERT_LATE_LINES_SQL = UPSERT_LATE_LINES_SQL

STREAM_WINDOW_PAIR_COUNTS_SQL = f"""
WITH {_BASKETS_CTE},
sets AS (SELECT msg_offset, floor(epoch(ts) / 3600) * 3600 AS ws, list_distinct(product_codes) AS s FROM baskets),
members AS (SELECT msg_offset, ws, unnest(s) AS item FROM sets)
SELECT to_timestamp(a.ws) AS window_start, to_timestamp(a.ws + 3600) AS window_end, a.item AS item_a, b.item AS item_b,
       count(*) AS freq
FROM members a JOIN members b ON a.msg_offset = b.msg_offset AND a.item < b.item
GROUP BY a.ws, a.item, b.item HAVING count(*) >= 3
"""

STREAM_LATE_ROWS_SQL = """
WITH prior AS (
  SELECT msg_offset, ts, max(ts) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM messages)
SELECT msg_offset, ts, max_prior_ts, (epoch_us(max_prior_ts) - epoch_us(ts)) / 1000000.0 AS lateness_seconds
FROM prior WHERE epoch_us(max_prior_ts) - epoch_us(ts) > 10000000
"""

STREAM_DEDUP_ITEM_COUNTS_SQL = "WITH kept AS (\n" + """
  SELECT * FROM messages m WHERE NOT EXISTS (
    SELECT 1 FROM messages o
    WHERE o.value = m.value AND o.msg_offset < m.msg_offset AND o.ts <= m.ts AND o.ts >= m.ts - INTERVAL 60 SECOND)),
""" + _WINDOW_COUNTS_CTE.replace("FROM messages)", "FROM kept)") + " SELECT * FROM window_counts"
