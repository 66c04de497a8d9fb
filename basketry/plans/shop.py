"""Jobs for running a shop: empty shelves, replacements, next orders and shopping missions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import missions, next_orders, stock
from basketry.operators.catalog import product_catalog_clean
from basketry.operators.pairs import pair_lift_table
from basketry.operators.steps import cut
from basketry.plans.library import BRAND_CONFIDENCE, BRAND_SUPPORT
from basketry.session import scratch_path
from basketry.sources import tables
from basketry.streaming.receipts import newest_versions, receipts_of


def stock_out_report(spark: SparkSession, data_dir: str, min_expected: float = 5.0) -> DataFrame:
    """Products that went unsold for unusually long, by the newest version of every receipt."""
    versions = receipts_of(tables.receipt_topic(spark, data_dir))
    return stock.stock_outs(newest_versions(versions, F.min("ts").alias("issued")), min_expected)


def substitute_products(spark: SparkSession, data_dir: str, min_pair: int | None = None) -> DataFrame:
    """Up to five replacements of each product, with their names."""
    docs = tables.basket_docs(spark, data_dir)
    n = docs.where("product_codes is not null").select(F.count("*")).scalar()
    pairs = cut(lambda: pair_lift_table(docs, min_pair))
    return stock.substitutes(pairs, n, product_catalog_clean(tables.products(spark, data_dir)))


def next_order_rules(
    spark: SparkSession, data_dir: str, min_support: float = BRAND_SUPPORT, min_confidence: float = BRAND_CONFIDENCE
) -> DataFrame:
    """Brands that predict a brand of the customer's next order."""
    brands = tables.order_brand_lines(spark, data_dir).where("brand is not null")
    brands = brands.groupBy(F.col("transaction_id").alias("order_id")).agg(F.collect_set("brand").alias("brands"))
    orders = tables.read_table(spark, data_dir, "orders").where("o_custkey is not null and o_orderdate is not null")
    orders = orders.select(F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("customer"), F.col("o_orderdate").alias("ordered"))
    return next_orders.next_order_rules(orders.join(brands, "order_id"), min_support, min_confidence)


def shopping_missions(spark: SparkSession, data_dir: str, k: int = 8, report_path: str | None = None) -> DataFrame:
    """The mission of every stored basket; each mission's size and ten leading brands go to ``report_path``."""
    found, brands = missions.shopping_missions(tables.basket_docs(spark, data_dir), product_catalog_clean(tables.products(spark, data_dir)), k)
    leading = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("weight"), "brand"))
    report = brands.withColumn("rank", leading).where("rank <= 10")
    report.write.parquet(report_path or scratch_path(spark, "missions"))
    return found
