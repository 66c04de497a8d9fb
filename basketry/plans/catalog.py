"""Jobs on the product catalogue and the raw sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import catalog as C
from basketry.operators.sketches import heavy_hitters
from basketry.session import scratch_path
from basketry.sources import tables


def find_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entry of every code sold in the export."""
    return C.find_products(tables.products(spark, data_dir), tables.store_lines(spark, data_dir))


def product_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean catalogue row per product code."""
    return C.product_catalog_clean(tables.products(spark, data_dir))


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes written with more than one name."""
    return C.product_name_conflicts(tables.products(spark, data_dir))


def unknown_product_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Sales lines whose code is not in the catalogue, also written to a quarantine output."""
    path = quarantine_path or scratch_path(spark, "unknown-lines")
    C.unknown_product_lines(tables.store_lines(spark, data_dir), tables.products(spark, data_dir), path)
    return spark.read.parquet(path)


def top_items_per_brand(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each brand's best-selling products by sales lines."""
    catalog = C.product_catalog_clean(tables.products(spark, data_dir))
    return C.top_items_per_brand(tables.store_lines(spark, data_dir), catalog, k)


def sales_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines and receipts per product code."""
    return C.sales_item_counts(tables.store_lines(spark, data_dir))


def repeated_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on several lines of one receipt, real repeats told from copies."""
    return C.repeated_item_lines(tables.store_lines(spark, data_dir))


def named_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rules with clean product names."""
    catalog = C.product_catalog_clean(tables.products(spark, data_dir))
    return C.named_rules(tables.rule_docs(spark, data_dir), catalog)


def approx_top_items(spark: SparkSession, data_dir: str, phi: float = 0.005, eps: float = 0.0005) -> DataFrame:
    """Heavy-hitter products of the export, from mergeable per-partition summaries."""
    return heavy_hitters(tables.store_lines(spark, data_dir), "product_code", phi, eps)


# ---------------------------------------------------------------- DuckDB statements of the results

# DuckDB's \s is ASCII white space; catalogue names hold no other kind.
_CLEAN = "regexp_replace(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g'), '^ | $', '', 'g')"

CLEAN_CATALOG_CTE = f"""
cleaned AS (
  SELECT product_code, {_CLEAN.format(c="product_name")} AS name, {_CLEAN.format(c="brand")} AS brand FROM products),
name_counts AS (SELECT product_code, name, count(*) AS c FROM cleaned WHERE name IS NOT NULL GROUP BY ALL),
brand_counts AS (SELECT product_code, brand, count(*) AS c FROM cleaned WHERE brand IS NOT NULL GROUP BY ALL),
best_name AS (
  SELECT product_code, name FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY c DESC, name) AS rn FROM name_counts) WHERE rn = 1),
best_brand AS (
  SELECT product_code, brand FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY c DESC, brand) AS rn FROM brand_counts) WHERE rn = 1),
catalog AS (
  SELECT codes.product_code, best_name.name AS product_name, best_brand.brand
  FROM (SELECT DISTINCT product_code FROM products) codes
  LEFT JOIN best_name USING (product_code) LEFT JOIN best_brand USING (product_code))
"""

PRODUCT_CATALOG_CLEAN_SQL = f"WITH {CLEAN_CATALOG_CTE} SELECT * FROM catalog"

FIND_PRODUCTS_SQL = """
SELECT product_code, min(product_name) AS product_name FROM products
WHERE product_code IN (SELECT product_code FROM store_lines WHERE product_code IS NOT NULL)
GROUP BY product_code
"""

PRODUCT_NAME_CONFLICTS_SQL = f"""
SELECT product_code, count(DISTINCT product_name) AS n_names,
       count(DISTINCT {_CLEAN.format(c="product_name")}) AS n_clean,
       count(DISTINCT lower({_CLEAN.format(c="product_name")})) AS n_folded
FROM products WHERE product_name IS NOT NULL GROUP BY product_code HAVING count(DISTINCT product_name) >= 2
"""

UNKNOWN_PRODUCT_LINES_SQL = """
SELECT * FROM store_lines
WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products)
"""

TOP_ITEMS_PER_BRAND_SQL = f"""
WITH {CLEAN_CATALOG_CTE},
per_code AS (SELECT product_code, count(*) AS n_lines FROM store_lines WHERE product_code IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT brand, CAST(row_number() OVER (PARTITION BY brand ORDER BY n_lines DESC, product_code) AS INTEGER) AS rank,
         product_code, n_lines
  FROM per_code JOIN catalog USING (product_code) WHERE brand IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 3
"""

SALES_ITEM_COUNTS_SQL = """
SELECT product_code, count(*) AS n_lines, count(DISTINCT transaction_id) AS n_transactions
FROM store_lines GROUP BY product_code
"""

REPEATED_ITEM_LINES_SQL = """
WITH rows AS (SELECT * FROM store_lines WHERE product_code IS NOT NULL),
counted AS (
  SELECT transaction_id, product_code, count(*) AS n_lines, count(DISTINCT line_no) AS n_line_numbers
  FROM rows GROUP BY ALL HAVING count(*) >= 2),
distinct_rows AS (
  SELECT transaction_id, product_code, count(*) AS d FROM (SELECT DISTINCT * FROM rows) GROUP BY ALL)
SELECT transaction_id, product_code, n_lines, n_line_numbers, n_lines - d AS exact_copies
FROM counted JOIN distinct_rows USING (transaction_id, product_code)
"""

NAMED_RULES_REPORT_SQL = f"""
WITH {CLEAN_CATALOG_CTE},
ante AS (
  SELECT doc_id, list(c.product_name ORDER BY i) AS names
  FROM (SELECT doc_id, unnest(antecedent) AS code, generate_subscripts(antecedent, 1) AS i FROM rule_docs) a
  LEFT JOIN catalog c ON c.product_code = a.code GROUP BY doc_id),
cons AS (
  SELECT doc_id, list(c.product_name ORDER BY i) AS names
  FROM (SELECT doc_id, unnest(consequent) AS code, generate_subscripts(consequent, 1) AS i FROM rule_docs) a
  LEFT JOIN catalog c ON c.product_code = a.code GROUP BY doc_id)
SELECT r.doc_id, antecedent, consequent, confidence, ante.names AS antecedent_names, cons.names AS consequent_names
FROM rule_docs r LEFT JOIN ante USING (doc_id) LEFT JOIN cons USING (doc_id)
"""
