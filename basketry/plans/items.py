"""Jobs on item statistics of the basket store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import items as I
from basketry.plans.common import PAIR_SUPPORT, TREE_SUPPORT
from basketry.session import scratch_path
from basketry.sources import tables


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every item, the null item included."""
    return I.item_counts(tables.basket_docs(spark, data_dir))


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and share of all stored baskets."""
    return I.item_support(tables.basket_docs(spark, data_dir))


def frequent_items_by_support(spark: SparkSession, data_dir: str, min_support: float = PAIR_SUPPORT) -> DataFrame:
    """Items with support strictly above ``min_support``."""
    return I.frequent_items(tables.basket_docs(spark, data_dir), min_support)


def frequent_items_by_count(spark: SparkSession, data_dir: str, min_count: int | None = None) -> DataFrame:
    """Items with at least ``min_count`` occurrences (default ceil(0.0005 * N))."""
    return I.frequent_items_by_count(tables.basket_docs(spark, data_dir), min_count)


def frequent_item_summary(spark: SparkSession, data_dir: str, min_support: float = TREE_SUPPORT) -> DataFrame:
    """Number of items passing the tree miner's support and their smallest count."""
    return I.frequent_item_summary(tables.basket_docs(spark, data_dir), min_support)


def rank_items(spark: SparkSession, data_dir: str, min_support: float = PAIR_SUPPORT) -> DataFrame:
    """The header table: frequent items ranked by count."""
    return I.header_table(tables.basket_docs(spark, data_dir), min_support)


def top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling items."""
    return I.top_items(tables.basket_docs(spark, data_dir), k)


def item_freq_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable ("CODE",FREQ) labels."""
    return I.item_freq_labels(tables.basket_docs(spark, data_dir))


def keep_frequent_items(spark: SparkSession, data_dir: str, min_support: float = PAIR_SUPPORT) -> DataFrame:
    """Basket elements whose item is frequent, one row each."""
    docs = tables.basket_docs(spark, data_dir)
    return B.keep_frequent_items(docs, I.header_table(docs, min_support))


def order_baskets(spark: SparkSession, data_dir: str, min_support: float = PAIR_SUPPORT) -> DataFrame:
    """Baskets as distinct frequent items in header order, two or more."""
    docs = tables.basket_docs(spark, data_dir)
    return B.order_baskets(docs, I.header_table(docs, min_support))


def incremental_item_counts(spark: SparkSession, data_dir: str, counts_path: str | None = None) -> DataFrame:
    """Item counts brought up to date with late lines, then stored.

    The increments are the distinct late lines, so applying the same lines
    again yields the same counts.
    """
    base = I.item_counts(tables.basket_docs(spark, data_dir)).where(F.col("item").isNotNull())
    late = tables.late_lines(spark, data_dir).where(F.col("product_code").isNotNull()).distinct()
    increments = late.groupBy(F.col("product_code").alias("item")).agg(F.count(F.lit(1)).alias("_inc"))
    updated = base.join(increments, "item", "full_outer").select(
        "item", (F.coalesce("freq", F.lit(0)) + F.coalesce("_inc", F.lit(0))).cast("long").alias("freq")
    )
    path = counts_path or scratch_path(spark, "item-counts")
    updated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- DuckDB statements of the results

_EXPLODED = """
exploded AS (
  SELECT doc_id, transaction_id,
         unnest(CASE WHEN len(coalesce(product_codes, [])) = 0 THEN [NULL::BIGINT] ELSE product_codes END) AS item
  FROM basket_docs)
"""

# Occurrences of non-null items, N and support; shared by the frequent-item statements.
OCCURRENCES_CTE = """
n_baskets AS (SELECT count(*)::DOUBLE AS n FROM basket_docs),
occurrences AS (
  SELECT item, count(*) AS freq FROM (SELECT unnest(product_codes) AS item FROM basket_docs)
  WHERE item IS NOT NULL GROUP BY item),
supported AS (SELECT item, freq, freq / (SELECT n FROM n_baskets) AS support FROM occurrences)
"""

ITEM_COUNTS_SQL = f"WITH {_EXPLODED} SELECT item, count(*) AS freq FROM exploded GROUP BY item"

ITEM_SUPPORT_SQL = f"""
WITH {_EXPLODED}
SELECT item, count(*) AS freq, count(*) / (SELECT count(*)::DOUBLE FROM basket_docs) AS support
FROM exploded GROUP BY item
"""

FREQUENT_ITEMS_BY_SUPPORT_SQL = f"WITH {OCCURRENCES_CTE} SELECT * FROM supported WHERE support > 0.0002::DOUBLE"

FREQUENT_ITEMS_BY_COUNT_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT item, freq FROM occurrences WHERE freq >= ceil(0.0005::DOUBLE * (SELECT n FROM n_baskets))
"""

FREQUENT_ITEM_SUMMARY_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT count(*) AS n_items, min(freq) AS min_freq FROM supported WHERE support > 0.0007::DOUBLE
"""

RANK_ITEMS_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT item, freq, CAST(row_number() OVER (ORDER BY freq DESC, item) - 1 AS INTEGER) AS rank
FROM supported WHERE support > 0.0002::DOUBLE
"""

TOP_ITEMS_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT CAST(row_number() OVER (ORDER BY freq DESC, item) AS INTEGER) AS rank, item, freq
FROM occurrences ORDER BY freq DESC, item LIMIT 10
"""

ITEM_FREQ_LABELS_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT item, freq, '("' || item::VARCHAR || '",' || freq::VARCHAR || ')' AS label FROM occurrences
"""

KEEP_FREQUENT_ITEMS_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT doc_id, transaction_id, item FROM (SELECT doc_id, transaction_id, unnest(product_codes) AS item FROM basket_docs)
WHERE item IN (SELECT item FROM supported WHERE support > 0.0002::DOUBLE)
"""


def ordered_baskets_cte(support: float) -> str:
    """CTEs ``ranked`` (header table) and ``ordered`` (doc_id, transaction_id, o) at ``support``."""
    return f"""
{OCCURRENCES_CTE},
ranked AS (
  SELECT item, freq, row_number() OVER (ORDER BY freq DESC, item) - 1 AS rank
  FROM supported WHERE support > {float(support)!r}::DOUBLE),
basket_items AS (
  SELECT DISTINCT doc_id, transaction_id, item
  FROM (SELECT doc_id, transaction_id, unnest(product_codes) AS item FROM basket_docs)),
ordered AS (
  SELECT doc_id, transaction_id, list(item ORDER BY rank) AS o
  FROM basket_items JOIN ranked USING (item) GROUP BY doc_id, transaction_id HAVING count(*) >= 2)
"""


ORDER_BASKETS_SQL = f"WITH {ordered_baskets_cte(0.0002)} SELECT doc_id, transaction_id, o AS ordered_items FROM ordered"

INCREMENTAL_ITEM_COUNTS_SQL = f"""
WITH {OCCURRENCES_CTE},
inc AS (
  SELECT product_code AS item, count(*) AS n
  FROM (SELECT DISTINCT * FROM late_lines WHERE product_code IS NOT NULL) GROUP BY product_code)
SELECT coalesce(o.item, i.item) AS item, coalesce(o.freq, 0) + coalesce(i.n, 0) AS freq
FROM occurrences o FULL OUTER JOIN inc i ON o.item = i.item
"""
