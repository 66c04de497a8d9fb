"""Tables of a data folder: one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of the folder, with its declared schema when one is known."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def basket_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_docs")


def store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_lines")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "late_lines")


def rule_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_docs")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def receipt_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipt_topic")


def order_brand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the brand of their part: ``(transaction_id, brand)``.

    Lines whose part is missing from ``part`` drop out in the inner join.
    """
    lines = spark.read.parquet(table_path(data_dir, "lineitem")).select("l_orderkey", "l_partkey")
    parts = spark.read.parquet(table_path(data_dir, "part")).select("p_partkey", "p_brand")
    return lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).select(
        F.col("l_orderkey").cast("long").alias("transaction_id"), F.col("p_brand").alias("brand")
    )
