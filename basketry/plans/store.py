"""Jobs on the sales export and the basket store: loading, cleaning, lookups, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas
from basketry.operators import baskets as B
from basketry.operators import items as I
from basketry.operators.messages import decode_messages as decode_rows
from basketry.operators.messages import encode_messages as encode_rows
from basketry.session import scratch_path
from basketry.sources import basket_store, sales, tables, topic


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in every stored basket, repeats and null elements counted."""
    return B.basket_sizes(tables.basket_docs(spark, data_dir))


def explode_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basket element; empty and null lists give one null-item row."""
    return I.explode_items(tables.basket_docs(spark, data_dir))


def basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of stored baskets, the denominator of every support."""
    return I.basket_count(tables.basket_docs(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per list length."""
    return B.basket_size_histogram(tables.basket_docs(spark, data_dir))


def load_sales_baskets(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Build one basket per transaction (distinct codes, ascending) and append it to the basket store."""
    lines = tables.store_lines(spark, data_dir)
    store = store_path or scratch_path(spark, "basket-store")
    basket_store.append_baskets(B.build_baskets(lines), store)
    return spark.read.schema(schemas.BASKETS).parquet(store)


def load_sales_basket_lists(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Build baskets keeping every scanned code in receipt order and append them to the store."""
    lines = tables.store_lines(spark, data_dir)
    store = store_path or scratch_path(spark, "basket-list-store")
    basket_store.append_baskets(B.build_basket_lists(lines), store)
    return spark.read.schema(schemas.BASKETS).parquet(store)


def read_sales_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Sales lines with a product code; lines without one go to the quarantine output."""
    lines = tables.store_lines(spark, data_dir)
    return sales.read_sales_lines(lines, quarantine_path or scratch_path(spark, "sales-quarantine"))


def transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction ids of the export, ascending."""
    return B.transaction_ids(tables.store_lines(spark, data_dir))


def upsert_late_lines(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge late lines into the basket store and write the merged store."""
    merged = B.upsert_lines(tables.basket_docs(spark, data_dir), tables.late_lines(spark, data_dir))
    store = store_path or scratch_path(spark, "merged-store")
    basket_store.replace_baskets(merged, store)
    return spark.read.schema(schemas.BASKETS).parquet(store)


def basket_store_compaction(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Rewrite the store with one document per transaction (the first loaded)."""
    compacted = B.first_document_per_transaction(tables.basket_docs(spark, data_dir))
    store = store_path or scratch_path(spark, "compacted-store")
    basket_store.replace_baskets(compacted, store)
    return basket_store.read_basket_store(spark, store)


def find_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored basket of every transaction named in the late lines."""
    late = tables.late_lines(spark, data_dir)
    return B.find_transactions(tables.basket_docs(spark, data_dir), late)


def read_basket_store(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Well-formed basket documents; malformed ones go to the quarantine output."""
    docs = basket_store.read_basket_store(spark, tables.table_path(data_dir, "basket_docs"))
    return basket_store.clean_basket_store(docs, quarantine_path or scratch_path(spark, "basket-quarantine"))


def drop_short_baskets(spark: SparkSession, data_dir: str, min_size: int = 2) -> DataFrame:
    """Stored baskets with at least ``min_size`` elements."""
    return B.drop_short_baskets(tables.basket_docs(spark, data_dir), min_size)


def distinct_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baskets compared as sets."""
    return B.distinct_baskets(tables.basket_docs(spark, data_dir))


def distinct_basket_item_counts(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Distinct basket sets holding each item, at least ``min_count``."""
    return B.distinct_basket_item_counts(tables.basket_docs(spark, data_dir), min_count)


def sample_baskets(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of stored baskets."""
    return B.sample_baskets(tables.basket_docs(spark, data_dir), n, seed)


def with_constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row with a literal ``life_goal`` column."""
    return B.with_constant(tables.products(spark, data_dir), "life_goal", "escape!")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored basket as the topic's JSON message."""
    return encode_rows(tables.basket_docs(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction id and product list of every message, nulls where unreadable."""
    return decode_rows(tables.messages(spark, data_dir))


def publish_basket_messages(spark: SparkSession, data_dir: str, topic_path: str | None = None,
                            n: int = 1000, seed: int = 42) -> DataFrame:
    """Publish a sample of stored baskets as messages to a file topic the stream reader can read.

    Returns (doc_id, value) as read back from the topic.
    """
    sampled = encode_rows(B.sample_baskets(tables.basket_docs(spark, data_dir), n, seed))
    topic_path = topic_path or scratch_path(spark, "basket-topic")
    topic.publish_messages(sampled, topic_path)
    return spark.read.parquet(topic_path).select("doc_id", "value")


# ---------------------------------------------------------------- DuckDB statements of the results

BASKET_SIZES_SQL = """
SELECT doc_id, transaction_id, CAST(len(product_codes) AS INTEGER) AS n_items FROM basket_docs
"""

EXPLODE_BASKET_ITEMS_SQL = """
SELECT doc_id, transaction_id,
       unnest(CASE WHEN len(coalesce(product_codes, [])) = 0 THEN [NULL::BIGINT] ELSE product_codes END) AS item
FROM basket_docs
"""

BASKET_COUNT_SQL = "SELECT count(*) AS n FROM basket_docs"

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT CAST(len(product_codes) AS INTEGER) AS n_items, count(*) AS n_baskets FROM basket_docs GROUP BY 1
"""

LOAD_SALES_BASKETS_SQL = """
SELECT transaction_id, coalesce(list_sort(list_distinct(list(product_code))), []::BIGINT[]) AS product_codes
FROM store_lines GROUP BY transaction_id
"""

LOAD_SALES_BASKET_LISTS_SQL = """
SELECT transaction_id,
       coalesce(list(product_code ORDER BY line_no, product_code) FILTER (WHERE product_code IS NOT NULL), []::BIGINT[])
         AS product_codes
FROM store_lines GROUP BY transaction_id
"""

READ_SALES_LINES_SQL = "SELECT * FROM store_lines WHERE product_code IS NOT NULL"

TRANSACTION_IDS_SQL = "SELECT DISTINCT transaction_id FROM store_lines ORDER BY transaction_id"

FIRST_DOCUMENTS_CTE = """
first_docs AS (
  SELECT doc_id, transaction_id, product_codes FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY doc_id) AS rn FROM basket_docs)
  WHERE rn = 1)
"""

UPSERT_LATE_LINES_SQL = f"""
WITH {FIRST_DOCUMENTS_CTE},
new_lines AS (SELECT DISTINCT * FROM late_lines WHERE product_code IS NOT NULL),
new AS (
  SELECT transaction_id, list(product_code ORDER BY arrived_at, line_no, product_code) AS new_codes
  FROM new_lines GROUP BY transaction_id)
SELECT coalesce(s.transaction_id, n.transaction_id) AS transaction_id,
       CASE WHEN n.new_codes IS NULL THEN s.product_codes
            ELSE list_concat(coalesce(s.product_codes, []::BIGINT[]), n.new_codes) END AS product_codes
FROM first_docs s FULL OUTER JOIN new n ON s.transaction_id = n.transaction_id
"""

BASKET_STORE_COMPACTION_SQL = f"WITH {FIRST_DOCUMENTS_CTE} SELECT * FROM first_docs"

FIND_TRANSACTIONS_SQL = f"""
WITH {FIRST_DOCUMENTS_CTE}
SELECT transaction_id, doc_id, product_codes FROM first_docs
WHERE transaction_id IN (SELECT transaction_id FROM late_lines)
"""

READ_BASKET_STORE_SQL = """
SELECT * FROM basket_docs
WHERE product_codes IS NOT NULL AND len(list_filter(product_codes, lambda x: x IS NULL)) = 0
"""

DROP_SHORT_BASKETS_SQL = "SELECT * FROM basket_docs WHERE len(product_codes) >= 2"

DISTINCT_BASKETS_SQL = """
SELECT DISTINCT list_sort(list_distinct(product_codes)) AS items FROM basket_docs WHERE product_codes IS NOT NULL
"""

DISTINCT_BASKET_ITEM_COUNTS_SQL = f"""
WITH sets AS ({DISTINCT_BASKETS_SQL})
SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM sets) GROUP BY item HAVING count(*) >= 3
"""

SAMPLE_BASKETS_SQL = """
SELECT * FROM basket_docs ORDER BY md5('42:' || doc_id), doc_id LIMIT 1000
"""

WITH_CONSTANT_COLUMN_SQL = "SELECT *, 'escape!' AS life_goal FROM products"

ENCODE_MESSAGES_SQL = """
SELECT doc_id,
       CASE WHEN product_codes IS NULL THEN to_json([{'TransactionID': transaction_id}])
            ELSE to_json([{'TransactionID': transaction_id, 'ProductCode': product_codes}]) END::VARCHAR AS value
FROM basket_docs
"""

DECODED_MESSAGES_CTE = """
elements AS (
  SELECT msg_offset, ts, value,
         CASE WHEN NOT json_valid(value) THEN NULL
              WHEN json_type(value::JSON) = 'ARRAY' THEN json_extract(value, '$[0]')
              WHEN json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS el
  FROM messages),
decoded AS (
  SELECT msg_offset, ts, value,
         CAST(json_extract(el, '$.TransactionID') AS BIGINT) AS transaction_id,
         from_json(json_extract(el, '$.ProductCode'), '["BIGINT"]') AS product_codes
  FROM elements)
"""

DECODE_MESSAGES_SQL = f"WITH {DECODED_MESSAGES_CTE} SELECT msg_offset, transaction_id, product_codes FROM decoded"

PUBLISH_BASKET_MESSAGES_SQL = f"""
WITH sampled AS ({SAMPLE_BASKETS_SQL})
SELECT doc_id,
       CASE WHEN product_codes IS NULL THEN to_json([{{'TransactionID': transaction_id}}])
            ELSE to_json([{{'TransactionID': transaction_id, 'ProductCode': product_codes}}]) END::VARCHAR AS value
FROM sampled
"""
